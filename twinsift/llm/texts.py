"""Flat NumPy representations of the bytes, words and lines in a slice of a text column."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.functions import ragged

SLICE_BYTES = 1 << 20
NEWLINE, SPACE = 10, 32


def iter_slices(column: pa.Array) -> Iterator[pa.LargeBinaryArray]:
    """Yield consecutive slices of whole values, sized so working arrays fit in cache. Nulls become empty values."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    slice_ids = ragged.starts(pc.binary_length(column).to_numpy() + 1) // SLICE_BYTES
    for start, length in zip(
        *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
    ):
        yield column.slice(start, length)


def flatten_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their start offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into values between consecutive byte offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != SPACE) & ((data < 9) | (data > 13))


class Spans(NamedTuple):
    """Ordered byte ranges in the flat buffer, with the span count per text."""

    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Count the given byte positions in each span. Every position must fall within a span."""
        return np.bincount(
            np.searchsorted(self.starts, positions, "right") - 1,
            minlength=len(self.starts),
        )


class Texts(NamedTuple):
    """Concatenated UTF-8 texts, each followed by a newline so that words and lines never cross text boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.LargeBinaryArray) -> "Texts":
        """Build the flat representation of one column slice."""
        empty, newline = (pa.scalar(value, values.type) for value in (b"", b"\n"))
        return cls(*flatten_bytes(pc.binary_join_element_wise(values, empty, newline)))

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the given byte positions in each text. Positions must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true."""
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Spans(starts, ends - starts, self.per_text(starts))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(non_whitespace_mask(self.data))

    def lines(self) -> Spans:
        """Return the spans of LF-delimited lines, including empty lines."""
        ends = np.flatnonzero(self.data == NEWLINE)
        starts = np.append(0, ends[:-1] + 1)
        return Spans(starts, ends - starts, self.per_text(starts))


def words_per_line(words: Spans, lines: Spans) -> np.ndarray:
    """Count the words in each line."""
    return np.diff(
        np.searchsorted(words.starts, lines.starts), append=len(words.starts)
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths, which may be 0. Unsigned sums wrap on overflow."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[np.append(0, np.cumsum(lengths))])
