"""Vectorized XXH64 hashing of many short slices of a single buffer."""

import numpy as np
import xxhash

SEED = 42

# The five XXH64 primes, and the input length at which the algorithm switches to four lanes.
P1 = 0x9E3779B185EBCA87
P2 = 0xC2B2AE3D27D4EB4F
P3 = 0x165667B19E3779F9
P4 = 0x85EBCA77C2B2AE63
P5 = 0x27D4EB2F165667C5
STRIPE_BYTES = 32


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 through ``len(data)``, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the unsigned hash of each slice, bit-for-bit identical to Spark's ``xxhash64``."""
    windows = uint64_windows(data)
    hashes = lengths.astype(np.uint64) + (SEED + P5)
    for offset in range(0, STRIPE_BYTES - 8, 8):
        idx = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(windows[starts[idx] + offset] * P2, 31) * P1
        hashes[idx] = _rotate_left(hashes[idx] ^ lane, 27) * P1 + P4
    tails = windows[starts + (lengths & ~7)]
    idx = np.flatnonzero((lengths & 4) > 0)
    hashes[idx] = (
        _rotate_left(hashes[idx] ^ ((tails[idx] & 0xFFFFFFFF) * P1), 23) * P2 + P3
    )
    tails[idx] >>= 32
    for offset in range(3):
        idx = np.flatnonzero((lengths & 3) > offset)
        hashes[idx] = (
            _rotate_left(hashes[idx] ^ (((tails[idx] >> (8 * offset)) & 0xFF) * P5), 11)
            * P1
        )
    hashes = (hashes ^ (hashes >> 33)) * P2
    hashes = (hashes ^ (hashes >> 29)) * P3
    hashes ^= hashes >> 32

    idx = np.flatnonzero(lengths >= STRIPE_BYTES)
    view = memoryview(data)
    long_slices = zip(starts[idx].tolist(), lengths[idx].tolist())
    hashes[idx] = np.fromiter(
        (xxhash.xxh64_intdigest(view[s : s + n], SEED) for s, n in long_slices),
        np.uint64,
    )
    return hashes
