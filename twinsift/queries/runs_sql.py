"""DuckDB statements for the queries in :mod:`twinsift.queries.runs`."""

_RUN_LINKS_CTE = """run_links AS (
    SELECT run_id, least(page_id_a, page_id_b) AS low, greatest(page_id_a, page_id_b) AS high, min(jaccard_dist) AS dist
    FROM run_pairs WHERE page_id_a <> page_id_b GROUP BY ALL
)"""

_DIFFERENCES_CTE = f"""{_RUN_LINKS_CTE},
compared AS (SELECT run_id, baseline_run_id FROM job_runs WHERE baseline_run_id IS NOT NULL),
differences AS (
    SELECT run_id, baseline_run_id, low AS page_id_a, high AS page_id_b,
           CASE WHEN base.dist IS NULL THEN 'fp' WHEN own.dist IS NULL THEN 'fn' ELSE 'tp' END AS outcome
    FROM (SELECT c.*, low, high, dist FROM compared c JOIN run_links l ON l.run_id = c.run_id) own
    FULL JOIN (SELECT c.*, low, high, dist FROM compared c JOIN run_links l ON l.run_id = c.baseline_run_id) base
    USING (run_id, baseline_run_id, low, high)
)"""

PAIR_RUN_SUMMARY = """
    SELECT run_id, count(jaccard_dist) AS total_pairs, avg(jaccard_dist) AS avg_dist, min(jaccard_dist) AS min_dist
    FROM run_pairs FULL JOIN (SELECT run_id FROM job_runs WHERE job_kind = 'pairs') USING (run_id) GROUP BY run_id
"""

PAIR_RUN_TOP100 = """
    SELECT run_id, (row_number() OVER closest_first)::INT AS pair_rank,
           page_id_a, title_a, page_id_b, title_b, jaccard_dist
    FROM run_pairs
    WINDOW closest_first AS (
        PARTITION BY run_id ORDER BY jaccard_dist, page_id_a, page_id_b, title_a NULLS FIRST, title_b NULLS FIRST
    )
    QUALIFY pair_rank <= 100
"""

PAIR_CSV_EXPORT = """
    SELECT run_id, page_id_a, nullif(title_a, '') AS title_a, page_id_b, nullif(title_b, '') AS title_b, jaccard_dist
    FROM run_pairs
"""

PAIR_OUTPUT_VALIDATION = """
    SELECT run_id, job_kind IS NOT NULL AS known_run, count(*) AS n_rows,
           count(*) FILTER (page_id_a = page_id_b) AS n_self, count(*) FILTER (page_id_a > page_id_b) AS n_mirrored,
           count(*) - count(DISTINCT list_sort([page_id_a, page_id_b])) AS n_repeats,
           count(*) FILTER (jaccard_dist >= coalesce(max_distance, 0.3)) AS n_over_limit,
           job_kind IS NOT NULL AND n_self + n_mirrored + n_repeats + n_over_limit = 0 AS is_valid
    FROM run_pairs LEFT JOIN job_runs USING (run_id) GROUP BY run_id, job_kind
"""

RUN_PAIR_DIFFERENCES = f"WITH {_DIFFERENCES_CTE} FROM differences"

RUN_PRECISION_RECALL = f"""
    WITH {_DIFFERENCES_CTE},
    counts AS (
        SELECT run_id, baseline_run_id, count(*) FILTER (outcome = 'tp') AS tp, count(*) FILTER (outcome = 'fp') AS fp,
               count(*) FILTER (outcome = 'fn') AS fn
        FROM compared LEFT JOIN differences USING (run_id, baseline_run_id) GROUP BY ALL
    )
    SELECT *, if(tp + fp > 0, tp / (tp + fp), NULL) AS "precision",
           if(tp + fp > 0, tp / greatest(tp + fn, 1), NULL) AS recall,
           if(tp = 0, recall, 2 * "precision" * recall / ("precision" + recall)) AS f1
    FROM counts
"""

PAIR_DISTANCE_HISTOGRAM = f"""
    WITH {_RUN_LINKS_CTE},
    bins AS (SELECT run_id, least(floor(dist * 20), 19)::INT AS bin_no, count(*) AS n_pairs FROM run_links GROUP BY ALL)
    SELECT *, (sum(n_pairs) OVER (PARTITION BY run_id ORDER BY bin_no))::BIGINT AS n_up_to,
           n_up_to / sum(n_pairs) OVER (PARTITION BY run_id) AS share_up_to
    FROM bins
"""

PAGE_PARTNER_PROFILE = f"""
    WITH {_RUN_LINKS_CTE},
    directed(run_id, page_id, partner, dist) AS (FROM run_links UNION ALL SELECT run_id, high, low, dist FROM run_links)
    SELECT page_id, count(DISTINCT partner) AS n_partners, first(partner ORDER BY dist, partner) AS closest_page_id,
           min(dist) AS closest_dist, count(DISTINCT run_id) AS n_runs
    FROM directed GROUP BY page_id
"""

PAIR_HISTORY_MERGE = f"""
    WITH {_RUN_LINKS_CTE}
    SELECT low AS page_id_a, high AS page_id_b, first(run_id ORDER BY started_at, run_id) AS first_run_id,
           last(run_id ORDER BY started_at, run_id) AS last_run_id, count(*) AS n_runs,
           last(dist ORDER BY started_at, run_id) AS last_dist
    FROM run_links JOIN job_runs USING (run_id) GROUP BY low, high
"""
