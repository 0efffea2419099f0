"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Pieces are hash-partitioned into shards of bounded size. Each shard is a representative sample of the lengths, so
packing shards independently costs less than one extra sequence per shard. An island-model genetic algorithm packs
each shard. After every epoch, a shuffle migrates each island's best packing to the next island. The search uses
only lengths; token IDs are joined back at the end.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from twinsift.frames import force_shuffle_join
from twinsift.functions import ragged
from twinsift.llm.bin_evolution import Island
from twinsift.llm.columns import unique_column_name
from twinsift.llm.texts import (
    Texts,
    cut,
    flatten_bytes,
    non_whitespace_mask,
    iter_slices,
)
from twinsift.llm.token_chunks import (
    ID_TYPE,
    PUNCTUATION,
    ChunkCache,
    punctuation_after_letters,
)
from twinsift.runtime import materialize, measured, store, compute_num_tasks

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
ISLANDS_PER_TASK = 32
WORDS_PER_CALL = 256

# Sample text for checking that a tokenizer encodes words independently of their context.
TOKENIZER_PROBE_TEXT = "One, two.  Three's\n\tfour... é.g., 5.0 (six), " + "x".join(
    PUNCTUATION.decode()
)

PACKING_SCHEMA = (
    "shard long, island int, lengths array<int>, bins array<int>, cost array<long>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island generates ``n_children`` packings per epoch and retains ``population``."""

    shard_size: int = 8192
    n_islands: int = 3
    n_epochs: int = 3
    population: int = 4
    n_children: int = 16
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.shard_size, self.n_islands, self.n_epochs, self.population) < 1:
            raise ValueError(f"sizes and numbers must be at least 1, got {self}")


class _WordEncoder:
    """Caching wrapper for a word-level tokenizer that only tokenizes words on a cache miss."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self._cache = ChunkCache(self._encode_words)
        self._folds_case = (
            self._tokenizer.normalizer
            and self._tokenizer.normalizer.normalize_str("AZ") == "az"
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, delimited by newlines, which cannot occur within a word."""
        batch_texts = [
            b"\n".join(batch).decode(errors="replace") + "\n"
            for batch in batched(words, WORDS_PER_CALL)
        ]
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in batch_texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        delimiter_indices = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        offsets = np.append(0, delimiter_indices - np.arange(len(delimiter_indices)))
        return (
            cut(np.delete(ids, delimiter_indices), offsets * ID_TYPE.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def ids(self, values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        texts = Texts.of(values)
        non_whitespace = non_whitespace_mask(texts.data)
        is_word_start = non_whitespace & ~np.roll(non_whitespace, 1)
        is_word_start[punctuation_after_letters(texts.data)] = True
        data = texts.data[non_whitespace]
        words = cut(
            data, np.append(np.flatnonzero(is_word_start[non_whitespace]), len(data))
        )
        if self._folds_case:
            words = words.view(pa.large_string())
            words = pc.if_else(
                pc.ascii_is_alpha(words), pc.ascii_lower(words), words
            ).view(pa.large_binary())
        packed_ids, offsets = flatten_bytes(
            self._cache.ids(
                words, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)
            )
        )
        return packed_ids.view(ID_TYPE), np.diff(offsets) // ID_TYPE.itemsize


def _require_word_level(tokenizer_json: str) -> None:
    expected_ids = (
        Tokenizer.from_str(tokenizer_json)
        .encode(TOKENIZER_PROBE_TEXT, add_special_tokens=False)
        .ids
    )
    if (
        _WordEncoder(tokenizer_json)
        .ids(pa.array([TOKENIZER_PROBE_TEXT], pa.large_binary()))[0]
        .tolist()
        != expected_ids
    ):
        raise ValueError(
            "the tokenizer must drop white space and part words from punctuation"
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id``, and split into pieces of at most ``capacity`` tokens.

    Requires a word-level tokenizer. Output columns are ``doc_id``, the zero-based ``piece`` index, its ``start``
    offset in the document, ``length`` and binary-packed ``token_ids``. A null or empty text yields one piece containing
    only the EOS token. Every row yields its own pieces, even if its ``doc_id`` is null or duplicated.
    """
    _require_word_level(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _WordEncoder(tokenizer_broadcast.value)
        for batch in batches:
            row_offset = 0
            for values in iter_slices(batch["text"]):
                ids, token_counts = encoder.ids(values)
                ids = np.insert(ids, np.cumsum(token_counts), eos_token_id)
                n_pieces = token_counts // capacity + 1
                row_indices = ragged.parent_indices(n_pieces)
                piece_indices = ragged.concat_ranges(0, n_pieces)
                lengths = np.minimum(
                    capacity, token_counts[row_indices] + 1 - piece_indices * capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices + row_offset),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "token_ids": cut(
                            ids, np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
                        ).cast(pa.binary()),
                    }
                )
                row_offset += len(values)

    texts = docs.select("doc_id", "text")
    fields = StructType.fromDDL("piece int, start long, length long, token_ids binary")
    return texts.mapInArrow(
        tokenize_partition, StructType([texts.schema["doc_id"], *fields])
    )


def _run_epoch(
    packings: DataFrame,
    epoch: int,
    capacity: int,
    config: EvolutionConfig,
    n_tasks: int,
) -> DataFrame:
    """Evolve each island for one epoch and migrate a copy of its best packing to the next island."""

    def evolve_island(table: pa.Table) -> pa.Table:
        shard_id = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard_id, island_id, epoch]),
        )
        if epoch:
            population = [bins.values.to_numpy() for bins in table["bins"]]
        else:
            population = [
                island.founder(noise=0.01 * (island_id + i))
                for i in range(config.population)
            ]
        population = island.evolve(population, config.population, config.n_children)
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % config.n_islands
        ]
        population.append(population[0])
        return pa.table(
            {
                "shard": [shard_id] * len(target_islands),
                "island": np.array(target_islands, np.int32),
                "lengths": [lengths] * len(target_islands),
                "bins": population,
                "cost": [island.cost(bins) for bins in population],
            }
        )

    return (
        packings.repartition(n_tasks, "shard", "island")
        .groupBy("shard", "island")
        .applyInArrow(evolve_island, PACKING_SCHEMA)
    )


def _assign_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each item's sequence ID and offset from its shard's packing. A sequence takes the ID of its first item."""
    for batch in batches:
        for shard in zip(batch["items"], batch["lengths"], batch["bins"]):
            items, lengths, bins = (column.values.to_numpy() for column in shard)
            order = np.argsort(bins, kind="stable")
            bin_sizes = np.bincount(bins)
            items = items[order]
            offsets = ragged.starts(lengths[order])
            bin_starts = np.repeat(ragged.starts(bin_sizes), bin_sizes)
            yield pa.record_batch(
                {
                    "item": items,
                    "sequence_id": items[bin_starts],
                    "offset": offsets - offsets[bin_starts],
                }
            )


def _places(
    items: DataFrame, n_items: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Bin-pack rows with a unique ``item`` ID and a ``length``, returning ``item``, ``sequence_id`` and ``offset``."""
    n_shards = max(1, math.ceil(n_items / config.shard_size))
    members = F.sort_array(
        F.collect_list(F.struct(F.col("length").cast("int").alias("length"), "item"))
    )
    shards = items.groupBy(
        F.pmod(F.xxhash64("item"), F.lit(n_shards)).alias("shard")
    ).agg(members.alias("members"))
    shards = materialize(
        shards.selectExpr("shard", "members.item AS items", "members.length AS lengths")
    )
    n_tasks = compute_num_tasks(
        items.sparkSession, n_shards * config.n_islands, ISLANDS_PER_TASK
    )
    packings = shards.select(
        "shard",
        F.explode(F.lit(list(range(config.n_islands)))).alias("island"),
        "lengths",
    )
    for epoch in range(config.n_epochs):
        packings = _run_epoch(packings, epoch, capacity, config, n_tasks)
    best_packings = packings.groupBy("shard").agg(
        F.min(F.struct("cost", "bins"))["bins"].alias("bins")
    )
    return shards.join(force_shuffle_join(best_packings), "shard").mapInArrow(
        _assign_placements, "item long, sequence_id long, offset long"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack pieces into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Pieces are contiguous from offset 0. No shard uses more sequences than best-fit-decreasing would. Every row,
    including duplicates, gets its own placement, except that rows whose length is null or outside 1 to ``capacity``
    get nulls. The result is deterministic for the same input and partitioning.
    """
    pieces, item_col = pieces.drop("sequence_id", "offset"), unique_column_name(
        pieces, "item"
    )
    indexed_pieces = pieces.withColumn(item_col, F.monotonically_increasing_id())
    is_short = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    indexed_pieces, metrics = measured(
        indexed_pieces, store, n_short=F.count_if(is_short)
    )
    items = indexed_pieces.filter(is_short).select(
        F.col(item_col).alias("item"), "length"
    )
    placements = _places(items, metrics["n_short"], capacity, config).withColumnRenamed(
        "item", item_col
    )
    is_full = F.col("length") == capacity
    full_piece_columns = {
        "sequence_id": F.when(is_full, F.col(item_col)),
        "offset": F.when(is_full, F.lit(0).cast("long")),
    }
    short_pieces = (
        indexed_pieces.filter(is_short)
        .join(force_shuffle_join(placements), item_col)
        .drop(item_col)
    )
    return short_pieces.union(
        indexed_pieces.filter(~is_short).withColumns(full_piece_columns).drop(item_col)
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``token_ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped = (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return grouped.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
