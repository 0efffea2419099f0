"""Tests comparing tokenized pieces with the ``tokenizers`` library and sequence packing with best-fit-decreasing."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.definitions import (
    count_best_fit_decreasing_bins,
    validate_and_count_sequences,
    pieces,
    tokenizer,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    edge_case_documents,
    with_conflicting_columns,
)
from twinsift.llm.bin_evolution import Island
from twinsift.llm.packing import (
    EvolutionConfig,
    pack_pieces,
    build_sequences,
    tokenize_into_pieces,
)
from twinsift.llm.token_chunks import BYTE_TOKENIZER, WORD_TOKENIZER

PLACEMENT_COLUMNS = ["sequence_id", "offset", "length"]


def generate_triplet_lengths(count: int) -> list[int]:
    """Generate triplets of lengths that exactly fill bins of size 1000, an optimum that best-fit-decreasing misses."""
    rng = random.Random(1)
    pairs = [
        (first := rng.randint(380, 490), rng.randint(250, (1000 - first) // 2))
        for _ in range(count)
    ]
    return [length for pair in pairs for length in (*pair, 1000 - sum(pair))]


def test_piece_token_ids_match_tokenizer_and_packed_sequences(spark):
    rng = random.Random(1)
    fragments = [*"  \n aZé5.,!)“Σ́", "'s", "<|endoftext|>"]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(1000)
    ]
    rows += [(n, "a " * n) for n in (2047, 2048, 4095)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2), "length", "piece"
    )
    packed = pack_pieces(tokenize_into_pieces(docs, tokenizer(WORD_TOKENIZER).to_str()))
    assert_same_rows(packed.drop("sequence_id", "offset"), pieces(rows))
    sequences = dict(
        collect_rows(build_sequences(packed).select("sequence_id", "token_ids"))
    )
    placements = collect_rows(packed.select(*PLACEMENT_COLUMNS, "token_ids"))
    assert validate_and_count_sequences(row[:3] for row in placements) == len(sequences)
    assert all(
        sequences[seq_id][4 * offset : 4 * (offset + length)] == ids
        for seq_id, offset, length, ids in placements
    )


def test_evolution_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(200)
    lengths_df = spark.createDataFrame([(length,) for length in lengths], "length long")
    first_run, second_run = (
        collect_rows(
            pack_pieces(lengths_df, 1000, EvolutionConfig(shard_size=200)).select(
                PLACEMENT_COLUMNS
            )
        )
        for _ in range(2)
    )
    assert (
        200
        <= validate_and_count_sequences(first_run, 1000)
        < count_best_fit_decreasing_bins(lengths, 1000) - 10
    )
    assert sorted(first_run) == sorted(second_run) and sorted(
        row[2] for row in first_run
    ) == sorted(lengths)


def test_offspring_is_valid_packing_and_inherits_donor_bins():
    island = Island(
        np.array(generate_triplet_lengths(40)), 1000, np.random.default_rng(1)
    )
    assert island.fewest_bins() == 40
    for _ in range(30):
        donor = np.arange(120, dtype=np.int32) // 3
        child = island.crossover(island.founder(0.3), donor)
        assert any(len(set(bins)) == 1 for bins in child.reshape(-1, 3).tolist())
        for bins in (child, island.mutation(child)):
            assert (
                bins.min() == 0 < island.loads(bins).min()
                and island.loads(bins).max() <= 1000
            )


def test_invalid_lengths_get_null_offset(spark):
    lengths_df = spark.createDataFrame(
        [(length,) for length in (None, 0, 11, 10, 10, 5, 5)], "length long"
    )
    packed = pack_pieces(with_conflicting_columns(lengths_df, "offset"), 10)
    expected = [(None, None), (0, None), (11, None), (10, 0), (10, 0), (5, 0), (5, 5)]
    assert_same_rows(packed.select("length", "offset"), expected)
    assert_columns_preserved(packed)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_null_input(spark, rows):
    packed = pack_pieces(
        tokenize_into_pieces(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA),
            tokenizer(WORD_TOKENIZER).to_str(),
        )
    )
    assert_same_rows(packed.drop("sequence_id", "offset"), pieces(rows))


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="drop white space"):
        tokenize_into_pieces(
            spark.createDataFrame([], DOCUMENT_SCHEMA),
            tokenizer(BYTE_TOKENIZER).to_str(),
        )
