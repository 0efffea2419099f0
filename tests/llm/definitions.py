"""Pure-Python reference implementations of the training-data operators. They favor clarity over speed."""

import os
import re
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest
import xxhash
from tokenizers import Tokenizer

from tests.brute_force import ReferenceGraph

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name: str) -> Tokenizer:
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR does not name the tokenizer files"
    )
    return Tokenizer.from_file(f"{folder}/{name}")


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def words_in_repeated_ngrams(text: str | None, n: int) -> list[str]:
    tokens = words(text)
    ngrams = list(zip(*(tokens[offset:] for offset in range(n))))
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [tokens[position] for position in positions]


def compute_repetition_metrics(text: str | None) -> tuple:
    tokens = words(text)
    n_repeated = len(words_in_repeated_ngrams(text, 5))
    lines = [line for line in (text or "").split("\n") if words(line)]
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(tokens[i : i + shingle_words])
        for i in range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * bits[position::64].count("1") > len(shingles)]
            for position in range(64)
        ),
        2,
    )


def fingerprint_components(fingerprints, radius: int) -> dict[int, int]:
    edges = (
        (a, b, 0)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return {value: value for value in fingerprints} | ReferenceGraph(edges).cluster_of


def simhash_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    roots = fingerprint_components([value for _, value in fingerprints], 3)
    ids_by_root = defaultdict(set)
    for doc_id, value in fingerprints:
        ids_by_root[roots[value]].add(doc_id)
    return [
        (doc_id, f"{value:016x}", min(ids_by_root[roots[value]] - {None}, default=None))
        for doc_id, value in fingerprints
    ]


def find_strong_secrets(text: str | None, group: int = 1) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in STRONG_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def pieces(rows, capacity: int = 2048) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(piece), pack_token_ids(piece))
        for doc_id, text in rows
        for ids in [
            [
                *tokenizer("word_bpe_49k.json")
                .encode(text or "", add_special_tokens=False)
                .ids,
                0,
            ]
        ]
        for start in range(0, len(ids), capacity)
        for piece in [ids[start : start + capacity]]
    ]


def validate_and_count_sequences(placements, capacity: int = 2048) -> int:
    """Count the sequences in ``(sequence_id, offset, length)`` rows, asserting each is contiguous and within capacity."""
    end_offsets = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


def count_best_fit_decreasing_bins(lengths, capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)
