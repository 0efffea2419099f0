"""SimHash near-duplicate detection using exact, tiled fingerprint comparison.

Distinct fingerprints are grouped into tiles by popcount. The Hamming distance between two fingerprints is at least
the difference of their popcounts, so only tiles with popcounts within the radius are compared exhaustively in NumPy.

That alone would take quadratic time, so large inputs are first bucketed, and tiles are only compared within a
bucket. When split into blocks, two matching fingerprints differ in at most ``radius`` blocks, so bucketing each
fingerprint once per combination of matching blocks misses no pair (Manku, Jain and Das Sarma, 2007). Larger inputs
use more blocks, which gives longer keys and keeps the buckets equally small.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.frames import (
    broadcast_if_small,
    force_shuffle_join,
    join_group_aggregates,
)
from twinsift.functions import ragged
from twinsift.llm.columns import document_key, unique_column_name, with_batch_columns
from twinsift.llm.hashing import xxh64
from twinsift.llm.texts import Texts, non_whitespace_mask
from twinsift.operators.graph.components import find_component_roots, label_components
from twinsift.runtime import materialize_and_count, materialize, store

SHINGLE_WORDS = 3
RADIUS = 3
TILE_SIZE = 2048
TILES_PER_BUCKET = 16
MAX_MASKS = 64
ROWS_PER_BATCH = 32

# Lowercases A-Z and maps ASCII whitespace to spaces.
NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def _shingle_hashes(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all space-joined shingles and the shingle count per text."""
    mask = non_whitespace_mask(texts.data)
    words = texts.runs(mask)
    mask[words.starts + words.lengths] = True
    normalized = np.frombuffer(
        texts.data[mask].tobytes().translate(NORMALIZATION_TABLE), np.uint8
    )
    word_starts = np.append(0, np.cumsum(words.lengths + 1))
    widths = np.minimum(words.per_text, shingle_words)
    n_shingles = np.where(widths > 0, words.per_text - widths + 1, 0)
    first_words = ragged.concat_ranges(ragged.starts(words.per_text), n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, n_shingles)] - 1
    return xxh64(normalized, starts, ends - starts), n_shingles


def _majority_bits(hashes: np.ndarray, n_hashes: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of the hashes of each segment. Segments must be non-empty.

    Each 64-bit sum packs eight one-byte counters, so hashes are summed in chunks of 255 to avoid overflow.
    """
    n_chunks = -(-n_hashes // 255)
    chunk_starts = np.repeat(
        ragged.starts(n_hashes), n_chunks
    ) + 255 * ragged.concat_ranges(0, n_chunks)
    majority = np.zeros(len(n_hashes), np.uint64)
    for bit in range(8):
        counters = (
            np.add.reduceat((hashes >> bit) & 0x0101010101010101, chunk_starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        votes = np.add.reduceat(counters, ragged.starts(n_chunks), dtype=np.int64)
        majority |= (2 * votes > n_hashes[:, None]).view(np.uint64).ravel() << bit
    return majority


def _compute_fingerprints(
    shingle_words: int, values: pa.Array
) -> dict[str, np.ndarray]:
    hashes, n_shingles = _shingle_hashes(Texts.of(values), shingle_words)
    fingerprints = np.zeros(len(values), np.uint64)
    fingerprints[n_shingles > 0] = _majority_bits(hashes, n_shingles[n_shingles > 0])
    return {"fingerprint": fingerprints.view(np.int64)}


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of the full ``text``: the bits set in over half of its shingle hashes.

    Shingles are word n-grams with A-Z lowercased, including duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")
    return with_batch_columns(
        docs,
        "text",
        "fingerprint long",
        lambda: partial(_compute_fingerprints, shingle_words),
    )


def build_bucket_masks(radius: int, n_buckets: int) -> list[int]:
    """Build bit masks such that fingerprints within Hamming distance ``radius`` match under at least one mask.

    Each mask partitions the fingerprints into ``n_buckets`` buckets, or as many as its bits can distinguish. The mask
    set with the fewest candidate pairs is chosen; for small inputs this is the zero mask, which gives one bucket.
    """

    def build_masks(n_blocks: int) -> list[int]:
        bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
        blocks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        return [
            sum(matching_blocks)
            for matching_blocks in combinations(blocks, n_blocks - radius)
        ]

    mask_sets = [
        build_masks(n_blocks)
        for n_blocks in range(radius + 1, 65)
        if math.comb(n_blocks, radius) <= MAX_MASKS
    ]
    return min(
        [[0], *mask_sets],
        key=lambda masks: sum(
            1 / min(n_buckets, 1 << mask.bit_count()) for mask in masks
        ),
    )


def _bucket_keys(radius: int, n_buckets: int) -> Column:
    """Return a fingerprint's bucket ids, one per mask. Each mask has its own range of ``n_buckets`` ids."""
    signed_masks = (
        np.array(build_bucket_masks(radius, n_buckets), np.uint64)
        .view(np.int64)
        .tolist()
    )
    keys = (F.xxhash64(F.col("fingerprint").bitwiseAND(mask)) for mask in signed_masks)
    return F.array(
        *(F.pmod(key, F.lit(n_buckets)) + i * n_buckets for i, key in enumerate(keys))
    )


def _spanning_links(
    tile: np.ndarray, other: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that preserve the connectivity of two tiles' matching pairs, at most one edge per fingerprint."""
    # Use unsigned views: NumPy counts the bits of a signed integer's absolute value, not its two's complement.
    left = tile.view(np.uint64)
    right = other.view(np.uint64)
    matches = [
        np.flatnonzero(
            np.bitwise_count(left[row : row + ROWS_PER_BATCH, None] ^ right) <= radius
        )
        + row * len(other)
        for row in range(0, len(tile), ROWS_PER_BATCH)
    ]
    rows, columns = np.divmod(np.concatenate(matches), len(other))
    nodes = np.concatenate([tile, other])
    roots = nodes[label_components(rows, columns + len(tile), len(nodes))]
    return (
        np.minimum(nodes, roots)[nodes != roots],
        np.maximum(nodes, roots)[nodes != roots],
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_pairs = zip(batch["tile"], batch["visitor"])
        edges = [
            _spanning_links(tile.values.to_numpy(), other.values.to_numpy(), radius)
            for tile, other in tile_pairs
        ]
        yield pa.record_batch(
            [np.concatenate(endpoints) for endpoints in zip(*edges)],
            names=["low", "high"],
        )


def fingerprint_links(
    fingerprints: DataFrame, n_distinct: int, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``low``, ``high``) with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. ``n_distinct`` and ``tile_size`` only affect
    the execution plan.
    """
    n_buckets = max(1, math.ceil(n_distinct / (TILES_PER_BUCKET * tile_size)))
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("n_bits"),
        F.explode(_bucket_keys(radius, n_buckets)).alias("shelf"),
    )
    sizes = bucketed.groupBy("shelf", "n_bits").count()
    sizes = sizes.groupBy("shelf").agg(
        F.ceil(F.max("count") / tile_size).alias("n_slots")
    )
    salted = join_group_aggregates(bucketed, sizes, "shelf").withColumn(
        "slot", F.pmod(F.xxhash64("fingerprint"), "n_slots")
    )
    tile_keys = ["shelf", "n_bits", "slot"]
    tiles = materialize(
        salted.groupBy(*tile_keys, "n_slots").agg(
            F.collect_list("fingerprint").alias("tile")
        )
    )
    probe_tiles = tiles.withColumn(
        "step", F.explode(F.lit(list(range(radius + 1))))
    ).selectExpr(
        "shelf",
        "n_bits + step AS n_bits",
        "explode(sequence(if(step = 0, slot, 0), n_slots - 1)) AS slot",
        "tile AS visitor",
    )
    tile_pairs = probe_tiles.join(force_shuffle_join(tiles), tile_keys).select(
        "tile", "visitor"
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius), "low long, high long"
    ).distinct()


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, each fingerprint's ``root``, and each root's minimum key as ``first``."""
    if not 0 <= radius < 64:
        raise ValueError(f"radius must lie between 0 and 63, got {radius}")
    keyed = docs.select(document_key().alias("key"), "text")
    hashed_docs = store(
        with_fingerprint(keyed, shingle_words).drop("text"), "fingerprints"
    )
    distinct, n_distinct = materialize_and_count(
        hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("key")), store
    )
    roots = find_component_roots(
        *materialize_and_count(
            fingerprint_links(distinct, n_distinct, radius, tile_size), store
        )
    )
    components = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = store(
        components.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )
    return (
        hashed_docs,
        components.drop("key"),
        components.groupBy("root").agg(F.min("key").alias("first")),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match if they differ in at most ``radius`` bits, including the fingerprint of blank texts. They are
    deduplicated before comparison, but duplicate rows are preserved in the output. ``component_id`` is null only if
    every id in the group is null.
    """
    hashed_docs, components, min_keys = _cluster_fingerprints(
        docs, shingle_words, radius, tile_size
    )
    labels = join_group_aggregates(components, min_keys, "root").selectExpr(
        "fingerprint", "first.doc_id AS component_id"
    )
    return hashed_docs.join(labels, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each ``near_duplicate_groups`` group, unchanged.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    key = unique_column_name(docs, "key")
    min_keys = _cluster_fingerprints(docs, shingle_words, radius, TILE_SIZE)[2].select(
        F.col("first").alias(key)
    )
    return (
        docs.withColumn(key, document_key())
        .dropDuplicates([key])
        .join(min_keys, key, "left_semi")
        .drop(key)
    )


def find_duplicate_members(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``key``, ``leader`` (the group's minimum key) and ``n_members`` for documents in non-singleton groups."""
    hashed_docs, components, min_keys = _cluster_fingerprints(
        docs, shingle_words, radius, TILE_SIZE
    )
    leaders = join_group_aggregates(components, min_keys, "root").selectExpr(
        "fingerprint", "first AS leader"
    )
    members = store(
        hashed_docs.join(leaders, "fingerprint").select("key", "leader").distinct(),
        "members",
    )
    sizes = (
        members.groupBy("leader")
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return store(join_group_aggregates(members, sizes, "leader"), "copies")


def find_diverged_duplicates(
    edited_docs: DataFrame,
    copies: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return the ``key`` of each duplicate whose fingerprint is over ``radius`` bits from its leader's after editing.

    ``copies`` is the output of ``find_duplicate_members``. ``edited_docs`` holds each document's new ``text`` under
    the ``key`` it had when it was grouped.
    """
    members = edited_docs.join(
        broadcast_if_small(*materialize_and_count(copies.select("key", "leader"))),
        "key",
    )
    members = store(
        with_fingerprint(members, shingle_words).drop("text"), "edited-copies"
    )
    leaders = (
        members.filter("key = leader")
        .selectExpr("leader", "fingerprint AS leading_print")
        .distinct()
    )
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("leading_print"))
    )
    return (
        join_group_aggregates(members, leaders, "leader")
        .filter(hamming_distance > radius)
        .select("key")
    )
