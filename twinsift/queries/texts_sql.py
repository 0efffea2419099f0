"""DuckDB statements for the queries in :mod:`twinsift.queries.texts`."""

from twinsift.queries.inputs_sql import (
    ARTICLES_CTE,
    overlapping_pairs,
    overlapping_or_empty_pairs,
    token_set,
    word_set,
)

TEXT_PAIR_SIMILARITY = f"""
    WITH sets AS (
        SELECT request_id, {word_set("text_a")} AS a, {word_set("text_b")} AS b,
               list_sort(list_intersect(a, b)) AS common_words, list_sort(list_distinct(a || b)) AS all_words
        FROM text_pairs
    )
    SELECT request_id, len(a)::INT AS n_words_a, len(b)::INT AS n_words_b, len(common_words)::INT AS n_common,
           n_common / len(all_words) AS similarity, 1 - similarity AS jaccard_dist, common_words, all_words
    FROM sets WHERE len(all_words) > 0
"""

DOCUMENT_BATCH_COMPARISON = f"""
    WITH sets AS (SELECT *, {word_set("text")} AS words FROM pasted_docs),
    batches AS (
        SELECT batch_id, coalesce(max(max_distance) FILTER (max_distance BETWEEN 0 AND 1), 0.5) AS threshold
        FROM sets GROUP BY batch_id HAVING max(len(words)) > 0
    ),
    pairs AS (
        SELECT a.batch_id, a.doc_id AS doc_id_a, b.doc_id AS doc_id_b,
               len(list_distinct(a.words || b.words)) AS n_union,
               if(n_union = 0, 1, len(list_intersect(a.words, b.words)) / n_union) AS similarity
        FROM sets a JOIN sets b ON a.batch_id = b.batch_id AND a.doc_id < b.doc_id
    )
    SELECT batch_id, doc_id_a, doc_id_b, similarity, 1 - similarity AS jaccard_dist
    FROM pairs JOIN batches USING (batch_id) WHERE 1 - similarity <= threshold
"""

PASTED_TEXT_LOOKUP = f"""
    WITH {ARTICLES_CTE},
    pasted AS (SELECT doc_id AS id, {token_set("text")} AS elements FROM pasted_docs),
    best AS (
        FROM {overlapping_pairs("pasted", "articles", "true")} WHERE jaccard_dist <= 0.5
        QUALIFY row_number() OVER (PARTITION BY id_a ORDER BY jaccard_dist, id_b) = 1
    )
    SELECT doc_id, id_b AS page_id, title, jaccard_dist
    FROM pasted_docs LEFT JOIN best ON doc_id = id_a LEFT JOIN articles ON id = id_b
"""

PASTED_WORD_SETS = f"SELECT doc_id, {word_set('text')} AS words, len(words)::INT AS n_words FROM pasted_docs"

VOCABULARY_INDEX = f"""
    SELECT word, row_number() OVER (ORDER BY word) - 1 AS word_index, count(*) AS n_docs
    FROM (SELECT unnest({word_set("text")}) AS word FROM pasted_docs) GROUP BY word
"""

DOCUMENT_INDEX_SETS = f"""
    WITH entries AS (
        SELECT doc_id, dense_rank() OVER (ORDER BY word) - 1 AS word_index
        FROM (SELECT doc_id, unnest({word_set("text")}) AS word FROM documents)
    )
    SELECT doc_id, coalesce(list_sort(list(word_index) FILTER (word_index IS NOT NULL)), []) AS word_indices
    FROM documents LEFT JOIN entries USING (doc_id) GROUP BY doc_id
"""

COLLECTION_WORD_COMPARISON = f"""
    WITH sets AS (SELECT doc_id AS id, {word_set("text")} AS elements FROM documents WHERE text IS NOT NULL)
    SELECT id_a AS doc_id_a, id_b AS doc_id_b, if(n_union = 0, 1, n_common / n_union) AS similarity, jaccard_dist
    FROM {overlapping_or_empty_pairs("sets")} WHERE jaccard_dist <= 0.5
"""
