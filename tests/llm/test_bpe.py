"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.definitions import pack_token_ids, tokenizer
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    edge_case_documents,
    with_conflicting_columns,
)
from twinsift.llm import token_chunks
from twinsift.llm.bpe import (
    ByteVocabulary,
    merge_symbols,
    with_decoded_text,
    with_token_ids,
)
from twinsift.llm.token_chunks import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.from_json(tokenizer(BYTE_TOKENIZER).to_str())


def reference_token_ids(text):
    return pack_token_ids(
        tokenizer(BYTE_TOKENIZER).encode(text or "", add_special_tokens=False).ids
    )


def test_merge_symbols_skips_stale_entries():
    merges = {(0, 0): (0, 2), (2, 2): (1, 3), (0, 1): (2, 4)}
    assert merge_symbols([0] * 7 + [1], merges) == [3, 2, 4]
    assert merge_symbols([0] * 6 + [1], merges) == [3, 2, 1]
    assert merge_symbols([], merges) == []


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(text=st.text())
def test_encode_matches_reference_tokenizer(vocabulary, text):
    assert vocabulary.encode(text.encode()) == reference_token_ids(text)


def test_chunked_encoding_round_trips(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(token_chunks, "MAX_CACHED_CHUNKS", 100)
    rng = random.Random(1)
    fragments = [*"  \n\t 　\x85aé5.!)“", "'s", "'ll", "<|endoftext|>", "\U000323b0"]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(2000)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1), "token_ids", "decoded"
    )
    result = with_decoded_text(with_token_ids(docs, vocabulary), vocabulary)
    expected = [
        (doc_id, reference_token_ids(text), text or "") for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "token_ids", "decoded"), expected)
    assert_columns_preserved(with_token_ids(docs.limit(1), vocabulary))
    assert with_decoded_text(
        with_token_ids(docs.limit(0), vocabulary), vocabulary
    ).isEmpty()


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary):
    rng = random.Random(2)
    id_lists = [
        [rng.choice((rng.randrange(300), 50256, 99_999)) for _ in range(30)]
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        [(None,), *((pack_token_ids(ids),) for ids in id_lists)], "token_ids binary"
    )
    expected = [
        (tokenizer(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False),)
        for ids in [[], *id_lists]
    ]
    assert_same_rows(with_decoded_text(df, vocabulary).select("decoded"), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary.from_json(tokenizer(WORD_TOKENIZER).to_str())
