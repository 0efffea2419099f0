"""DuckDB statements for the queries in :mod:`twinsift.queries.duplicates`."""

from twinsift.queries.inputs_sql import (
    ARTICLES_CTE,
    overlapping_pairs,
    overlapping_or_empty_pairs,
)

_PAIRS_CTE = f"""{ARTICLES_CTE},
pairs AS (FROM {overlapping_pairs("articles", "articles")} WHERE jaccard_dist <= 0.5),
directed AS (FROM pairs UNION ALL SELECT id_b, id_a, n_common, n_union, jaccard_dist FROM pairs)"""

_GROUPS_CTE = f"""RECURSIVE {_PAIRS_CTE},
reach(id, origin) AS (
    SELECT id_a, id_a FROM pairs WHERE jaccard_dist < 0.3
    UNION SELECT id_b, origin FROM reach JOIN directed ON id = id_a WHERE jaccard_dist < 0.3 AND origin < id_b
),
members AS (FROM articles JOIN (SELECT id, min(origin) AS group_id FROM reach GROUP BY id) USING (id))"""

EXACT_TOKEN_PAIRS = f"""
    WITH {ARTICLES_CTE}
    SELECT id_a AS page_id_a, id_b AS page_id_b, jaccard_dist, n_common::INT AS n_common,
           list_filter(a.elements, lambda token: NOT list_contains(b.elements, token)) AS only_a,
           list_filter(b.elements, lambda token: NOT list_contains(a.elements, token)) AS only_b
    FROM {overlapping_or_empty_pairs("articles")} JOIN articles a ON a.id = id_a JOIN articles b ON b.id = id_b
    WHERE jaccard_dist <= 0.3
"""

NEAREST_ARTICLES = f"""
    WITH {_PAIRS_CTE}
    SELECT id_a AS page_id, (row_number() OVER (PARTITION BY id_a ORDER BY jaccard_dist, id_b))::INT AS neighbour_rank,
           id_b AS neighbour_id, jaccard_dist
    FROM directed QUALIFY neighbour_rank <= 5
"""

EQUAL_TOKEN_SET_GROUPS = f"""
    WITH {ARTICLES_CTE}
    SELECT id AS page_id, min(id) OVER same AS group_id, count(*) OVER same AS group_size,
           len(elements)::INT AS n_tokens
    FROM articles WHERE len(elements) > 0 WINDOW same AS (PARTITION BY elements) QUALIFY group_size > 1
"""

ARTICLE_MERGE_GROUPS = f"""
    WITH {_GROUPS_CTE},
    targets AS (
        SELECT group_id, id, elements, count(*) OVER (PARTITION BY group_id) AS group_size FROM members
        QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY len(elements) DESC, id) = 1
    )
    SELECT m.id AS page_id, title, t.id AS target_page_id, group_size,
           1 - len(list_intersect(m.elements, t.elements)) / len(list_distinct(m.elements || t.elements))
               AS dist_to_target
    FROM members m JOIN targets t USING (group_id)
"""

FORM_FAMILY_TOKENS = f"""
    WITH {_GROUPS_CTE},
    sizes AS (SELECT group_id, count(*) AS n_articles FROM members GROUP BY group_id HAVING count(*) >= 3),
    held AS (SELECT *, count(*) AS n FROM (SELECT group_id, unnest(elements) AS token FROM members) GROUP BY ALL)
    SELECT group_id, n_articles, coalesce(list(token ORDER BY token) FILTER (n = n_articles), []) AS shared_tokens,
           count(*) AS n_union, len(shared_tokens) / n_union AS group_similarity
    FROM held JOIN sizes USING (group_id) GROUP BY group_id, n_articles
"""

THRESHOLD_SWEEP = f"""
    WITH {_PAIRS_CTE}
    SELECT pct::INT AS threshold_pct, count(id_a) // 2 AS n_pairs, count(DISTINCT id_a) AS n_articles
    FROM range(5, 51, 5) AS thresholds(pct) LEFT JOIN directed ON (n_union - n_common) * 100 < pct * n_union
    GROUP BY pct
"""

SHARD_PAIR_MATRIX = f"""
    WITH {_PAIRS_CTE}
    SELECT least(a.shard, b.shard) AS shard_a, greatest(a.shard, b.shard) AS shard_b, count(*) AS n_pairs,
           avg(jaccard_dist) AS avg_dist, count(*) / sum(count(*)) OVER () AS pair_share
    FROM pairs JOIN articles a ON a.id = id_a JOIN articles b ON b.id = id_b WHERE jaccard_dist < 0.3 GROUP BY 1, 2
"""

CONTRIBUTOR_DUPLICATE_SHARE = f"""
    WITH {_PAIRS_CTE}
    SELECT a.contributor, count(DISTINCT a.id) AS n_articles, count(DISTINCT id_a) AS n_duplicated,
           count(DISTINCT id_a) FILTER (a.contributor IS NOT DISTINCT FROM b.contributor) AS n_self_duplicated,
           n_duplicated / n_articles AS duplicate_share
    FROM articles a LEFT JOIN directed ON a.id = id_a AND jaccard_dist < 0.3 LEFT JOIN articles b ON b.id = id_b
    GROUP BY a.contributor
"""

THRESHOLD_FROM_REVIEWS = f"""
    WITH {ARTICLES_CTE},
    labels AS (
        SELECT least(page_id_a, page_id_b) AS low, greatest(page_id_a, page_id_b) AS high, is_duplicate
        FROM pair_reviews WHERE is_duplicate IS NOT NULL AND page_id_a <> page_id_b
        QUALIFY row_number() OVER (PARTITION BY low, high ORDER BY reviewed_at DESC, review_id DESC) = 1
    ),
    judged AS (
        SELECT is_duplicate, len(list_intersect(a.elements, b.elements)) AS n_common,
               len(list_distinct(a.elements || b.elements)) AS n_union
        FROM labels JOIN articles a ON a.id = low JOIN articles b ON b.id = high
    ),
    scored AS (
        SELECT pct::INT AS threshold_pct, count(*) FILTER (is_duplicate AND flagged) AS tp,
               count(*) FILTER (NOT is_duplicate AND flagged) AS fp,
               count(*) FILTER (is_duplicate AND NOT flagged) AS fn,
               if(tp + fp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS f1
        FROM (
            SELECT *, (n_union - n_common) * 100 < pct * n_union AS flagged
            FROM range(5, 101, 5) AS thresholds(pct) LEFT JOIN judged ON true
        ) GROUP BY pct
    )
    SELECT *, f1 IS NOT NULL AND row_number() OVER (ORDER BY f1 DESC NULLS LAST, threshold_pct) = 1 AS is_best
    FROM scored
"""
