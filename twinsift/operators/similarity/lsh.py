"""Approximate similarity join using MinHash LSH with banding.

With one MinHash function per hash table, all pages whose minimum hash comes from the same common word share a
bucket, making nearly every pair a candidate. Each table therefore uses multiple bands of multiple hash functions,
with just enough bands to match the recall of a single function at the threshold.
Unrelated pages then rarely collide. All reported distances are computed on the full sets.
"""

import logging
import math
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.ragged import apply_in_batches, pack, mix64, starts, unpack
from twinsift.operators.similarity.buckets import (
    KEY_COST,
    KeyedSets,
    join_across,
    join_within,
)
from twinsift.operators.similarity.corpus import Corpus
from twinsift.operators.similarity.screening import TOLERANCE, UNLIMITED_REACH, sketch
from twinsift.settings import SearchSettings

MAX_ROWS_PER_BAND = 12
# Baseline similarity between unrelated pages due to common words alone.
CHANCE_SIMILARITY = 0.2
# Cost of applying one hash function to one set, relative to comparing one candidate pair.
HASH_FUNCTION_COST = 2
# Banding is always tuned for this many sets, so whether a pair is found never depends on the rest of the input.
PLANNED_SETS = 10_000_000
# At high distance thresholds, longer bands would need so many keys that sets become expensive to shuffle.
MAX_BANDS_PER_TABLE = 200

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: two sets are candidates if all ``rows`` hashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def of(cls, settings: SearchSettings) -> "Banding":
        """Choose the cheapest banding for a large input that achieves the recall required by the settings."""
        if not 0 < settings.max_distance < 1:
            return cls(
                settings.num_hash_tables,
                1 if settings.max_distance else MAX_ROWS_PER_BAND,
            )
        if settings.rows_per_band:
            return cls._with_rows(settings, settings.rows_per_band)
        choices = (
            cls._with_rows(settings, rows) for rows in range(1, MAX_ROWS_PER_BAND + 1)
        )
        max_bands = MAX_BANDS_PER_TABLE * settings.num_hash_tables
        return min(
            (banding for banding in choices if banding.bands <= max_bands),
            key=cls._cost,
        )

    @classmethod
    def _with_rows(cls, settings: SearchSettings, rows: int) -> "Banding":
        bands_per_table = math.log(settings.max_distance) / math.log1p(
            -((1 - settings.max_distance) ** rows)
        )
        return cls(
            math.ceil(settings.num_hash_tables * bands_per_table - TOLERANCE), rows
        )

    def _cost(self) -> float:
        """Estimate the per-set cost of hashing, shuffling keys and comparing false positive candidates."""
        false_positives = PLANNED_SETS / 2 * CHANCE_SIMILARITY**self.rows
        return self.bands * (
            self.rows * HASH_FUNCTION_COST + KEY_COST + false_positives
        )

    def miss_chance(self, distance: float) -> float:
        """Return the false negative probability: the chance that two sets at this distance match in no band."""
        return (1 - (1 - distance) ** self.rows) ** self.bands


def _compute_band_keys(
    sets: pa.Array, salts: np.ndarray, multipliers: np.ndarray
) -> pa.Array:
    """Compute one key per set and band. Each function multiplies the hashed element by an odd number, modulo 2 ** 32."""
    values, lengths = unpack(sets)
    hashes = mix64(values ^ multipliers[0, 0]).astype(np.uint32)
    offsets = starts(lengths)
    keys = salts + np.arange(len(multipliers))[:, None]
    for row in multipliers.T:
        keys = mix64(keys) ^ [
            np.minimum.reduceat(hashes * multiplier, offsets) for multiplier in row
        ]
    return pack(mix64(keys).T.ravel(), np.full(len(lengths), len(multipliers)))


def with_band_keys(sets: DataFrame, banding: Banding, seed: int) -> DataFrame:
    """Add ``keys``, one per band, to non-empty sets."""
    rng = random.Random(seed)
    odd_values = [rng.getrandbits(32) | 1 for _ in range(banding.bands * banding.rows)]
    multipliers = np.array(odd_values, np.uint32).reshape(banding.bands, banding.rows)

    @F.arrow_udf("array<bigint>")
    def band_keys(elements: pa.Array, salts: pa.Array) -> pa.Array:
        return apply_in_batches(
            lambda *batch: _compute_band_keys(*batch, multipliers),
            elements,
            salts.to_numpy(),
        )

    return sets.withColumn("keys", band_keys("elements", F.xxhash64("scope")))


def build_lsh_index(
    sets: DataFrame, banding: Banding, settings: SearchSettings
) -> DataFrame:
    """Return the non-empty sets with ``sketch`` and ``keys`` added. The index can be persisted for later searches."""
    sketched = sets.filter("size(elements) > 0").withColumn(
        "sketch", sketch("elements", settings.max_distance)
    )
    return with_band_keys(sketched, banding, settings.seed)


def index_to_keyed_sets(
    index: DataFrame, n_sets: int, banding: Banding, max_distance: float
) -> KeyedSets:
    """Convert the result of :func:`build_lsh_index` into a join input."""
    reach = f"int(least(try_divide(size(elements) + {TOLERANCE}, 1 - max_distance), {UNLIMITED_REACH}))"
    rows = index.selectExpr(
        "*",
        f"{max_distance}D AS max_distance",
        f"array_repeat({reach}, size(keys)) AS reaches",
    )
    return KeyedSets(rows, n_sets, n_sets * banding.bands, mostly_lone=True)


def _keyed(corpus: Corpus, banding: Banding, settings: SearchSettings) -> KeyedSets:
    _log.info(
        "hashing %d sets into %d bands of %d functions",
        corpus.n_sets,
        banding.bands,
        banding.rows,
    )
    return index_to_keyed_sets(
        build_lsh_index(corpus.sets, banding, settings),
        corpus.n_sets,
        banding,
        settings.max_distance,
    )


def find_minhash_pairs(
    corpus: Corpus, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find pairs of non-empty sets strictly below ``settings.max_distance``. Exact duplicates are never missed."""
    pairs = join_within(_keyed(corpus, Banding.of(settings), settings), inclusive=False)
    self_pairs = corpus.pairs_of_copies().filter(
        (F.col("n_union") > 0) & (F.col("jaccard_dist") < settings.max_distance)
    )
    return pairs.unionByName(self_pairs)


def find_minhash_matches(
    corpus: Corpus, other: Corpus, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Like :func:`find_minhash_pairs`, for set pairs between ``corpus`` (side ``a``) and ``other``."""
    banding = Banding.of(settings)
    return join_across(
        _keyed(corpus, banding, settings),
        _keyed(other, banding, settings),
        inclusive=False,
    )
