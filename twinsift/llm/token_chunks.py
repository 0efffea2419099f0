"""Chunk-level token caching, so that a task tokenizes each distinct word only once.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa

from twinsift.llm.texts import byte_lookup_table, cut, flatten_bytes

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

ID_TYPE = np.dtype("<u4")
MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 48
LETTERS = byte_lookup_table(ascii_letters.encode())
PUNCTUATION = b'.,;:!?")*#$%&'


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON text from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name).read_text(encoding="utf-8")


def punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Return the offsets of punctuation after ASCII letters. Splitting there lets all uses of a word share a chunk."""
    prev_offsets = np.flatnonzero(byte_lookup_table(PUNCTUATION)[data[1:]])
    return prev_offsets[LETTERS[data[prev_offsets]]] + 1


class ChunkCache:
    """Bounded cache of token ids by chunk. ``encode`` returns the token ids for a list of uncached chunks."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def ids(
        self, chunks: pa.LargeBinaryArray, text_bounds: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Return the token ids of each text. Consecutive ``text_bounds`` delimit a text's chunks."""
        if len(self._known) > MAX_CACHED_CHUNKS:
            self._known.clear()
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        token_ids = list(map(self._known.get, distinct_chunks))
        miss_indices = [i for i, ids in enumerate(token_ids) if ids is None]
        uncached_chunks = distinct_chunks[miss_indices].tolist()
        for i, chunk, ids in zip(
            miss_indices, uncached_chunks, self._encode(uncached_chunks), strict=True
        ):
            token_ids[i] = ids
            if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
                self._known[chunk] = ids
        data, offsets = flatten_bytes(
            pa.array(token_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return cut(data, offsets[text_bounds])
