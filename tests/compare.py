"""Assertion helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with arrays as tuples and timestamps as naive UTC datetimes."""
    return [_normalize_value(tuple(row.values())) for row in df.toArrow().to_pylist()]


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, within a small floating-point tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_count_within_tolerance(n_actual: int, n_expected: int) -> None:
    """Assert that an approximate search undercounts by at most 2% (rounded up) and never overcounts."""
    assert n_expected - math.ceil(0.02 * n_expected) <= n_actual <= n_expected


def assert_high_recall(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert high recall with no false positives, no duplicates and no missed rows at distance 0 (the last column)."""
    actual, expected = collect_rows(df), set(expected)
    assert len(actual) == len(set(actual))
    assert not set(actual) - expected
    assert_count_within_tolerance(len(actual), len(expected))
    assert all(row[-1] > 0 for row in expected - set(actual))
