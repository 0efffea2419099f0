"""Search stored vectors with a given MinHash model and evaluate the model's accuracy and cost.

Input rows have an ID and ``elements``, as returned by :func:`twinsift.operators.features.vectors_to_index_sets`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.frames import explode_records, require_columns
from twinsift.functions.minhash import MinHashModel, signature_matches
from twinsift.operators.features import vectors_to_index_sets
from twinsift.operators.similarity.buckets import find_pairs_sharing_key
from twinsift.operators.similarity.corpus import (
    Corpus,
    expand_set_pairs,
    with_pair_count,
)
from twinsift.operators.similarity.exact import exact_pairs
from twinsift.settings import MAX_DISTANCE


def signatures(sets: DataFrame, model: MinHashModel) -> DataFrame:
    """Return the ``page_id`` and MinHash ``signature`` of each non-empty set."""
    page_signatures = sets.select(
        "page_id", F.explode(F.array(model.signature("elements"))).alias("signature")
    )
    return page_signatures.filter(F.size("signature") > 0)


def compute_hash_values(sets: DataFrame, model: MinHashModel) -> DataFrame:
    """Return one row per non-empty set and hash table, with the table's coefficients and the set's hash value."""
    hash_values = signatures(sets, model).select(
        "page_id", F.posexplode("signature").alias("table_no", "hash_value")
    )
    coefficients = (
        model.values_of(name)[F.col("table_no")].alias(name)
        for name in ("coef_a", "coef_b")
    )
    return hash_values.select("page_id", "table_no", *coefficients, "hash_value")


def profile_buckets(sets: DataFrame, model: MinHashModel) -> DataFrame:
    """Compute bucket size statistics and the number of pairwise collisions for each hash function."""
    buckets = (
        signatures(sets, model)
        .select(F.posexplode("signature"))
        .groupBy("pos", "col")
        .count()
    )
    profile = buckets.groupBy(
        model.values_of("function_no")[F.col("pos")].alias("function_no")
    ).agg(
        F.expr("count(*) AS n_buckets"),
        F.expr("count_if(count = 1) AS n_singletons"),
        F.expr("max(count) AS largest_bucket"),
        F.expr("sum(count * (count - 1) div 2) AS n_collisions"),
    )
    return (
        model.to_table(sets.sparkSession)
        .select("function_no")
        .join(profile, "function_no", "left")
        .fillna(0)
    )


def _split_into_bands(
    array_column: str, n_functions: int, rows_per_band: int
) -> Column:
    """Split an array with one entry per hash function into LSH bands, dropping any incomplete final band."""
    return F.expr(
        f"transform(sequence(0, {n_functions // rows_per_band - 1}),"
        f" band -> slice({array_column}, band * {rows_per_band} + 1, {rows_per_band}))"
    )


def _count_matching_bands(n_functions: int, rows_per_band: int) -> Column:
    return F.size(
        F.filter(
            _split_into_bands("agrees", n_functions, rows_per_band),
            lambda band: ~F.array_contains(band, False),
        )
    )


def _estimated_similarity(n_functions: int) -> Column:
    return F.expr(
        f"size(array_remove(slice(agrees, 1, {n_functions}), false)) / {n_functions}"
    )


def find_banded_candidates(
    sets: DataFrame, model: MinHashModel, rows_per_band: int
) -> DataFrame:
    """Return unverified candidate pairs that match in at least one band, with their MinHash similarity estimate."""
    n_functions = len(model.functions)
    corpus = Corpus.of(
        sets.select("page_id", model.signature("elements").alias("elements")), "page_id"
    )
    band_keys = F.transform(
        _split_into_bands("elements", n_functions, rows_per_band),
        lambda band, i: F.xxhash64(i, band),
    )
    candidates = find_pairs_sharing_key(
        corpus.sets, band_keys, corpus.n_sets, corpus.n_elements // rows_per_band
    )
    scored = (
        candidates.unionByName(corpus.pairs_of_copies().select(candidates.columns))
        .withColumn(
            "agrees", F.explode(F.array(signature_matches("elements_a", "elements_b")))
        )
        .withColumn("n_bands", _count_matching_bands(n_functions, rows_per_band))
        .withColumn("est_similarity", _estimated_similarity(n_functions))
        .filter("n_bands > 0")
    )
    return expand_set_pairs(scored, corpus.members()).select(
        "page_id_a", "page_id_b", "n_bands", "est_similarity"
    )


def _build_signature_corpus(
    sets: DataFrame, model: MinHashModel, keep_empty: bool = False
) -> Corpus:
    sets_with_signatures = sets.withColumn("signature", model.signature("elements"))
    return Corpus.of(
        sets_with_signatures, "page_id", keep_empty=keep_empty, per_set=["signature"]
    )


def _find_true_pairs(corpus: Corpus, max_distance: float, inclusive: bool) -> DataFrame:
    """Return ground-truth set pairs with their page pair count (``n_pairs``) and per-hash match flags (``agrees``)."""
    pairs = with_pair_count(exact_pairs(corpus, max_distance, inclusive=inclusive))
    return pairs.withColumn("agrees", signature_matches("signature_a", "signature_b"))


def find_model_pairs(
    vectors: DataFrame,
    model: MinHashModel,
    max_distance: float = MAX_DISTANCE,
    id_column: str = "page_id",
) -> DataFrame:
    """Return the pairs, with titles, that an LSH search finds using one hash table per function of the model.

    These are the pairs strictly below ``max_distance`` that collide on at least one hash function. A single function
    puts most pages into a few buckets, so this runs the exact join first and then filters for collisions. The result
    is the same with far fewer comparisons. ``vectors`` must contain ``id_column``, ``title`` and ``features``.
    """
    require_columns(vectors, [id_column, "title", "features"])
    corpus = _build_signature_corpus(
        vectors_to_index_sets(
            vectors.select(F.col(id_column).alias("page_id"), "title", "features")
        ),
        model,
    )
    matches = _find_true_pairs(corpus, max_distance, inclusive=False).filter(
        "array_contains(agrees, true)"
    )
    return expand_set_pairs(matches, corpus.members("title")).select(
        "page_id_a", "title_a", "page_id_b", "title_b", "jaccard_dist"
    )


def classify_pair_outcomes(
    sets: DataFrame, model: MinHashModel, max_distance: float
) -> DataFrame:
    """Label each pair at most ``max_distance`` apart as found by the model, or with the reason it was missed."""
    corpus = _build_signature_corpus(sets, model, keep_empty=True)
    outcome = (
        F.when(F.col("n_union") == 0, "missed_empty")
        .when(F.col("jaccard_dist") == max_distance, "missed_boundary")
        .when(F.array_contains("agrees", True), "found")
        .otherwise("missed_no_collision")
    )
    labeled_pairs = _find_true_pairs(corpus, max_distance, inclusive=True).withColumn(
        "outcome", outcome
    )
    return expand_set_pairs(labeled_pairs, corpus.members()).select(
        "page_id_a", "page_id_b", "jaccard_dist", "outcome"
    )


def compute_recall_by_tables(
    sets: DataFrame, model: MinHashModel, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Compute measured and expected recall for the model's first 1, 2, ... hash functions, with one table each."""
    pairs = _find_true_pairs(
        _build_signature_corpus(sets, model), max_distance, inclusive=False
    )
    recall_aggregates = explode_records(
        {
            "num_hash_tables": n_tables,
            "n_true": F.expr("coalesce(sum(n_pairs), 0)"),
            "n_found": F.expr(
                f"coalesce(sum(n_pairs) FILTER (WHERE first_hit BETWEEN 1 AND {n_tables}), 0)"
            ),
            "expected_recall": F.expr(
                f"sum(n_pairs * (1 - pow(jaccard_dist, {n_tables}))) / sum(n_pairs)"
            ),
        }
        for n_tables in range(1, len(model.functions) + 1)
    )
    return (
        pairs.withColumn("first_hit", F.array_position("agrees", True))
        .select(recall_aggregates)
        .selectExpr(
            "num_hash_tables",
            "n_true",
            "n_found",
            "try_divide(n_found, n_true) AS recall",
            "expected_recall",
        )
    )


def compare_band_layouts(
    sets: DataFrame,
    model: MinHashModel,
    layouts: Sequence[int],
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Compute the bucket collision count and recall for each rows-per-band value in ``layouts``."""
    n_functions = len(model.functions)
    corpus = _build_signature_corpus(sets, model)
    bands = explode_records(
        {
            "rows_per_band": n_rows,
            "bands": _split_into_bands("signature", n_functions, n_rows),
        }
        for n_rows in layouts
    )
    collision_counts = (
        corpus.sets.select("copies", bands)
        .select(
            "copies", "rows_per_band", F.posexplode("bands").alias("band_no", "band")
        )
        .groupBy("rows_per_band", "band_no", "band")
        .agg(F.sum("copies").alias("n_pages"))
        .groupBy("rows_per_band")
        .agg(F.expr("sum(n_pages * (n_pages - 1) div 2) AS n_collisions"))
    )
    recall_aggregates = explode_records(
        {
            "rows_per_band": n_rows,
            "n_true": F.sum("n_pairs"),
            "n_found": F.sum(
                F.when(_count_matching_bands(n_functions, n_rows) > 0, F.col("n_pairs"))
            ),
        }
        for n_rows in layouts
    )
    return (
        _find_true_pairs(corpus, max_distance, inclusive=False)
        .select(recall_aggregates)
        .join(collision_counts, "rows_per_band", "left")
        .fillna(0)
        .selectExpr(
            "rows_per_band",
            "n_collisions",
            "n_true",
            "n_found",
            "try_divide(n_found, n_true) AS recall",
        )
    )


def measure_estimation_errors(
    sets: DataFrame, model: MinHashModel, lengths: Sequence[int], max_distance: float
) -> DataFrame:
    """Compute the mean and maximum absolute error in the estimated similarity of close pairs, per signature length."""
    pairs = _find_true_pairs(
        _build_signature_corpus(sets, model), max_distance, inclusive=True
    )
    true_similarity = F.expr("n_common / n_union")
    errors = {
        f"error_{length}": F.abs(_estimated_similarity(length) - true_similarity)
        for length in lengths
    }
    return pairs.withColumns(errors).select(
        explode_records(
            {
                "signature_length": length,
                "n_pairs": F.expr("coalesce(sum(n_pairs), 0)"),
                "mean_error": F.expr(f"sum(n_pairs * error_{length}) / sum(n_pairs)"),
                "max_error": F.max(f"error_{length}"),
            }
            for length in lengths
        )
    )
