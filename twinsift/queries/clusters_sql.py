"""DuckDB statements for the queries in :mod:`twinsift.queries.clusters`."""

from twinsift.queries.inputs_sql import build_cluster_ctes

PAIR_CLUSTERS = f"WITH {build_cluster_ctes('2')} SELECT page_id, cluster_id, cluster_size FROM clustered"

CLUSTER_LEVELS = f"WITH {build_cluster_ctes('0.1, 0.2, 0.3')} FROM clustered"
