"""DuckDB statements for the final results of the queries in :mod:`twinsift.queries.changes`."""

from twinsift.queries.inputs_sql import (
    ARTICLES_CTE,
    article_text_condition,
    build_cluster_ctes,
    overlapping_pairs,
    token_set,
)

_EDITS_CTE = f"""edits AS (
    SELECT DISTINCT *, coalesce(change_kind <> 'delete' AND ns = 0 AND {article_text_condition("text")}, false) AS qualifies
    FROM page_edits
)"""

_VERSIONS_CTE = f"""{_EDITS_CTE},
versions AS (
    SELECT rev_id, page_id, {token_set("text")} AS tokens,
           row_number() OVER (PARTITION BY page_id ORDER BY edited_at, rev_id) AS place
    FROM edits WHERE text IS NOT NULL
)"""

_EDITED_ARTICLES_CTE = f"""{ARTICLES_CTE}, {_EDITS_CTE},
latest AS (FROM edits QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY edited_at DESC, rev_id DESC) = 1),
edited AS (
    SELECT page_id, title, text, rev_id FROM latest WHERE qualifies
    UNION ALL SELECT id, title, text, NULL FROM articles WHERE id NOT IN (SELECT page_id FROM latest)
)"""

EDIT_DISTANCES = f"""
    WITH {_VERSIONS_CTE},
    steps AS (
        SELECT v.rev_id, v.page_id, p.rev_id AS previous_rev_id, len(v.tokens) AS n_now, len(p.tokens) AS n_before,
               len(list_intersect(v.tokens, p.tokens)) AS n_common
        FROM versions v JOIN versions p ON v.page_id = p.page_id AND v.place = p.place + 1
    )
    SELECT rev_id, page_id, previous_rev_id,
           (n_now - n_common)::INT AS n_added, (n_before - n_common)::INT AS n_removed,
           if(n_now + n_before = 0, 0, 1 - n_common / (n_now + n_before - n_common)) AS jaccard_dist
    FROM steps
"""

ARTICLE_TABLE_UPSERT = f"WITH {_EDITED_ARTICLES_CTE} FROM edited"

PAIR_TABLE_REFRESH = f"""
    WITH {_EDITED_ARTICLES_CTE},
    sets AS (SELECT page_id AS id, {token_set("text")} AS elements FROM edited)
    SELECT id_a AS page_id_a, id_b AS page_id_b, was.jaccard_dist AS old_dist, now.jaccard_dist AS new_dist,
           CASE WHEN old_dist IS NULL THEN 'added' WHEN new_dist IS NULL THEN 'removed'
                WHEN old_dist = new_dist THEN 'same' ELSE 'changed' END AS status
    FROM (FROM {overlapping_pairs("articles", "articles")} WHERE jaccard_dist < 0.3) was
    FULL JOIN (FROM {overlapping_pairs("sets", "sets")} WHERE jaccard_dist < 0.3) now USING (id_a, id_b)
"""

STREAM_INTAKE_COUNTS = f"""
    WITH {_EDITS_CTE}
    SELECT make_timestamp(made - (made % 3600000000 + 3600000000) % 3600000000) AS hour_start,
           count(*) FILTER (NOT late) AS n_edits, count(*) FILTER (qualifies AND NOT late) AS n_qualifying,
           count(DISTINCT page_id) FILTER (NOT late) AS n_pages, count(*) FILTER (late) AS n_late
    FROM (SELECT *, epoch_us(edited_at) AS made, epoch_us(received_at) - made > 86400000000 AS late FROM edits)
    GROUP BY hour_start
"""

STREAM_REVERTS = f"""
    WITH {_VERSIONS_CTE}
    SELECT v.rev_id, v.page_id, arg_max(p.rev_id, p.place) AS restored_rev_id, v.place - max(p.place) - 1 AS n_undone
    FROM versions v JOIN versions p ON v.page_id = p.page_id AND v.tokens = p.tokens AND p.place < v.place
    GROUP BY v.rev_id, v.page_id, v.place HAVING n_undone > 0
"""

STREAM_CLUSTER_UPKEEP = f"""
    WITH {build_cluster_ctes("2")}
    SELECT cluster_id, cluster_size AS n_pages, count(*) AS n_links
    FROM links JOIN clustered ON page_id = low GROUP BY ALL
"""
