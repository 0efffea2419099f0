"""Byte-level BPE encoding and decoding. Merges use a priority queue over a linked list of symbols."""

import json
import struct
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from twinsift.llm.columns import BatchFunction, with_batch_columns
from twinsift.llm.texts import SPACE, byte_lookup_table, cut, flatten_bytes
from twinsift.llm.token_chunks import ID_TYPE, ChunkCache, punctuation_after_letters

# Splits text into pre-tokens. Merges never cross a pre-token boundary.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Leading bytes of UTF-8 whitespace characters.
WHITESPACE_LEAD_BYTES = byte_lookup_table(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

# Vocabulary files store visible Latin-1 bytes as is and map the rest to code points starting at U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
]
UNICODE_TO_BYTE = dict(enumerate(NON_PRINTABLE_BYTES, 256))


def _token_to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


def _pretokenize(text: str) -> list[bytes]:
    """Split text into pre-tokens, using ``tokenizers`` for unassigned code points, where regex engines disagree."""
    if (
        text.isascii()
        or text.isprintable()
        or "Cn" not in map(unicodedata.category, text)
    ):
        return [pretoken.encode() for pretoken in PRETOKENIZE_PATTERN.findall(text)]
    return [
        _token_to_bytes(pretoken)
        for pretoken, _ in pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str(text)
    ]


def merge_symbols(
    symbols: Iterable[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges, given as (left, right) -> (rank, merged), lowest rank first with ties broken left to right.

    A heap entry is skipped as stale if the pair at its position has changed since it was pushed.
    """
    symbols = [*symbols, None]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    while heap:
        merge, pos = heappop(heap)
        right = next_pos[pos]
        if merges.get((symbols[pos], symbols[right])) is not merge:
            continue
        symbols[pos], symbols[right] = merge[1], None
        left, right = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[right] = right, pos
        if new_merge := merges.get((symbols[left], symbols[pos])):
            heappush(heap, (new_merge, left))
        if new_merge := merges.get((symbols[pos], symbols[right])):
            heappush(heap, (new_merge, pos))
    return [symbol for symbol in symbols if symbol is not None]


@dataclass(frozen=True)
class ByteVocabulary:
    """A BPE vocabulary: token ``strings`` by id, single-byte token ids, merge rules and packed special token ids."""

    strings: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, bytes]
    special_pattern: "regex.Pattern"

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "ByteVocabulary":
        """Parse a ``tokenizers`` JSON file, rejecting settings for which our ids would differ from the library's."""
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = [
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True),
            spec["normalizer"] or pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            ),
            *(token["content"].strip().isalpha() for token in added_tokens),
            len(
                _split_chunks(
                    pa.array(
                        [token["content"] for token in added_tokens], pa.large_binary()
                    )
                )[0]
            )
            > len(added_tokens),
        ]
        if any(unsupported):
            raise ValueError(
                "only plain byte-level BPE is supported, without normaliser, affixes or prefix space"
            )
        vocab = model["vocab"]
        special = {token["content"]: token["id"] for token in added_tokens}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        bytes_to_id = {
            _token_to_bytes(token): token_id
            for token, token_id in vocab.items()
            if token not in special
        }
        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in bytes_to_id.items()
        }
        id_to_bytes |= {token_id: token.encode() for token, token_id in special.items()}
        special_pattern = (
            "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
            or "(?!)"
        )
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            [bytes_to_id[bytes([byte])] for byte in range(256)],
            {
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            {token: struct.pack("<I", token_id) for token, token_id in special.items()},
            regex.compile(f"({special_pattern})"),
        )

    def encode(self, chunk: bytes) -> bytes:
        """Encode a UTF-8 chunk as packed token ids."""
        if chunk.removeprefix(b" ").isalpha():
            return self._merged(chunk)
        parts = self.special_pattern.split(chunk.decode(errors="replace"))
        return b"".join(
            [
                self.special.get(part)
                or b"".join(map(self._merged, _pretokenize(part)))
                for part in parts
            ]
        )

    def _merged(self, pretoken: bytes) -> bytes:
        ids = merge_symbols(map(self.byte_ids.__getitem__, pretoken), self.merges)
        return struct.pack(f"<{len(ids)}I", *ids)


def _split_chunks(
    values: pa.LargeBinaryArray,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries: before a space not followed by whitespace, and after a word."""
    data, offsets = flatten_bytes(values)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary[spaces[~WHITESPACE_LEAD_BYTES[data[spaces + 1]]]] = is_boundary[
        punctuation_after_letters(data)
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return cut(data, boundaries), np.searchsorted(boundaries, offsets)


def _make_encoder(vocabulary: ByteVocabulary) -> BatchFunction:
    cache = ChunkCache(lambda chunks: list(map(vocabulary.encode, chunks)))
    return lambda values: {"token_ids": cache.ids(*_split_chunks(values))}


def _make_decoder(strings: list[bytes]) -> BatchFunction:
    lookup_table = pa.array([*strings, b""], pa.large_binary())

    def decode(values: pa.Array) -> dict[str, list[str]]:
        packed, row_offsets = flatten_bytes(values)
        data, token_offsets = flatten_bytes(
            lookup_table.take(np.minimum(packed.view(ID_TYPE), len(strings)))
        )
        texts = cut(data, token_offsets[row_offsets // ID_TYPE.itemsize])
        return {
            "decoded": [text.decode(errors="replace") for text in texts.to_pylist()]
        }

    return decode


def with_token_ids(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Tokenize ``text`` into a packed ``token_ids`` column, matching the output of the ``tokenizers`` library.

    No tokens are inserted and there is no truncation or padding. Special tokens in the text map to their ids.
    Null or empty text yields no ids. Encoding an n-byte word takes O(n log n) time. Rows are encoded independently,
    without a shuffle.
    """
    return with_batch_columns(
        docs, "text", "token_ids binary", partial(_make_encoder, vocabulary)
    )


def with_decoded_text(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode the packed ``token_ids``, including special tokens, into a ``decoded`` column.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return with_batch_columns(
        df, "token_ids", "decoded string", partial(_make_decoder, vocabulary.strings)
    )


def with_round_trip(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Fuse :func:`with_token_ids` and :func:`with_decoded_text` to use one Python worker per task instead of two."""

    def make_batch_fn() -> BatchFunction:
        encode = _make_encoder(vocabulary)
        decode = _make_decoder(vocabulary.strings)
        return lambda values: (encoded := encode(values)) | decode(encoded["token_ids"])

    return with_batch_columns(
        docs, "text", "token_ids binary, decoded string", make_batch_fn
    )
