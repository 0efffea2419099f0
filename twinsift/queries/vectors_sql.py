"""DuckDB statements for the queries in :mod:`twinsift.queries.vectors`."""

from twinsift.queries.inputs_sql import overlapping_or_empty_pairs

_SETS = """sets AS (
    SELECT page_id AS id, title, list_sort(list_distinct(coalesce(if(
        features.kind = 'sparse',
        features.indices,
        list_transform(features.weights, lambda weight, place: if(weight <> 0, place - 1, NULL))
    ), [])))::INT[] AS elements
    FROM page_features WHERE features.kind IN ('sparse', 'dense')
)"""

_HASHES = f"""{_SETS},
functions AS (SELECT *, row_number() OVER (ORDER BY function_no) - 1 AS place FROM hash_functions QUALIFY place < 64),
hashes AS (
    SELECT id, place, min(((element::BIGINT + 1) * coef_a + coef_b) % 2038074743) AS value
    FROM (SELECT id, unnest(elements) AS element FROM sets), functions GROUP BY ALL
)"""

_CLOSE_PAIRS = f"""{_HASHES},
signatures AS (SELECT id, list(value ORDER BY place) AS signature FROM hashes GROUP BY id),
pairs AS (
    SELECT p.*, list_filter(range(64), lambda place: a.signature[place + 1] = b.signature[place + 1]) AS agreeing
    FROM {overlapping_or_empty_pairs("sets")} p LEFT JOIN signatures a ON a.id = id_a LEFT JOIN signatures b ON b.id = id_b
    WHERE jaccard_dist <= 0.5
)"""

VECTOR_INDEX_SETS = f"""
    WITH {_SETS} SELECT id AS page_id, elements AS feature_indices, len(elements)::INT AS n_indices FROM sets
"""

MINHASH_SIGNATURES = f"""
    WITH {_HASHES} SELECT id AS page_id, list(value ORDER BY place) AS signature FROM hashes GROUP BY id
"""

LSH_BUCKET_PROFILE = f"""
    WITH {_HASHES}
    SELECT function_no, count(n) AS n_buckets, count(*) FILTER (n = 1) AS n_singletons,
           coalesce(max(n), 0) AS largest_bucket, coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS n_collisions
    FROM functions LEFT JOIN (SELECT place, value, count(*) AS n FROM hashes GROUP BY ALL) USING (place)
    WHERE place < 20 GROUP BY function_no
"""

LSH_BANDED_CANDIDATES = f"""
    WITH {_HASHES},
    bands AS (
        SELECT a.id AS page_id_a, b.id AS page_id_b, a.place // 8 AS band, count(*) AS n_equal
        FROM hashes a JOIN hashes b ON a.place = b.place AND a.value = b.value AND a.id < b.id GROUP BY ALL
    )
    SELECT page_id_a, page_id_b, (count(*) FILTER (n_equal = 8))::INT AS n_bands, sum(n_equal) / 64 AS est_similarity
    FROM bands GROUP BY ALL HAVING n_bands > 0
"""

LSH_PAIRS_SAVED_MODEL = f"""
    WITH {_CLOSE_PAIRS}
    SELECT id_a AS page_id_a, a.title AS title_a, id_b AS page_id_b, b.title AS title_b, jaccard_dist
    FROM pairs JOIN sets a ON a.id = id_a JOIN sets b ON b.id = id_b WHERE jaccard_dist < 0.3 AND agreeing[1] < 5
"""

EXACT_FEATURE_PAIRS = f"""
    WITH {_SETS}
    SELECT id_a AS page_id_a, id_b AS page_id_b, jaccard_dist
    FROM {overlapping_or_empty_pairs("sets")} WHERE jaccard_dist <= 0.3
"""

LSH_PAIR_OUTCOMES = f"""
    WITH {_CLOSE_PAIRS}
    SELECT id_a AS page_id_a, id_b AS page_id_b, jaccard_dist,
           CASE WHEN n_union = 0 THEN 'missed_empty' WHEN jaccard_dist = 0.25 THEN 'missed_boundary'
                WHEN agreeing[1] < 2 THEN 'found' ELSE 'missed_no_collision' END AS outcome
    FROM pairs WHERE jaccard_dist <= 0.25
"""

RECALL_BY_HASH_TABLES = f"""
    WITH {_CLOSE_PAIRS}
    SELECT k::INT AS num_hash_tables, count(id_a) AS n_true, count(*) FILTER (agreeing[1] < k) AS n_found,
           n_found / nullif(n_true, 0) AS recall, avg(1 - pow(jaccard_dist, k)) AS expected_recall
    FROM range(1, 21) AS counts(k) LEFT JOIN (FROM pairs WHERE n_union > 0 AND jaccard_dist < 0.3) ON true GROUP BY k
"""

BAND_LAYOUT_COMPARISON = f"""
    WITH {_CLOSE_PAIRS},
    layouts AS (SELECT unnest([1, 2, 4, 8, 16]) AS width),
    bands AS (
        SELECT width, id, place // width AS band, list(value ORDER BY place) AS key FROM hashes, layouts GROUP BY ALL
    ),
    buckets AS (SELECT width, band, key, count(*) AS n FROM bands GROUP BY ALL),
    truth AS (FROM pairs WHERE n_union > 0 AND jaccard_dist < 0.3),
    met AS (
        SELECT DISTINCT a.width, id_a, id_b FROM truth JOIN bands a ON a.id = id_a
        JOIN bands b ON b.id = id_b AND a.width = b.width AND a.band = b.band AND a.key = b.key
    )
    SELECT width AS rows_per_band,
           (SELECT coalesce(sum(n * (n - 1) // 2), 0) FROM buckets WHERE width = l.width)::BIGINT AS n_collisions,
           (SELECT count(*) FROM truth) AS n_true, count(id_a) AS n_found,
           count(id_a) / (SELECT nullif(count(*), 0) FROM truth) AS recall
    FROM layouts l LEFT JOIN met USING (width) GROUP BY l.width
"""

SIGNATURE_ESTIMATE_ERROR = f"""
    WITH {_CLOSE_PAIRS},
    errors AS (
        SELECT n, abs(len(list_filter(agreeing, lambda place: place < n)) / n - n_common / n_union) AS error
        FROM unnest([5, 10, 20, 64]) AS lengths(n) LEFT JOIN (FROM pairs WHERE n_union > 0) ON true
    )
    SELECT n AS signature_length, count(error) AS n_pairs, avg(error) AS mean_error, max(error) AS max_error
    FROM errors GROUP BY n
"""
