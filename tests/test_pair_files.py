"""Round-trip tests for pair output files."""

import random

from tests.compare import collect_rows
from twinsift.sources.pair_files import read_pairs, read_pairs_csv, write_pairs_csv


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    rng = random.Random(1)

    def make_random_title():
        """Generate a random title from characters that CSV readers and writers treat specially."""
        return "".join(
            rng.choices(
                ",\"'\\\n\r\t #a\0\x1a\x85\N{ZERO WIDTH NO-BREAK SPACE}😀",
                k=rng.randrange(6),
            )
        )

    rows = [
        (page_id, make_random_title(), -page_id, make_random_title(), rng.random() ** 9)
        for page_id in range(5000)
    ]
    schema = "page_id_a long, title_a string, page_id_b long, title_b string, jaccard_dist double"
    write_pairs_csv(spark.createDataFrame(rows, schema), str(tmp_path))
    expected = [
        (a, title_a or None, b, title_b or None, distance)
        for a, title_a, b, title_b, distance in rows
    ]
    assert sorted(collect_rows(read_pairs_csv(spark, str(tmp_path)))) == expected


def test_read_pairs_returns_no_rows_for_empty_directory(spark, tmp_path):
    assert read_pairs(spark, str(tmp_path)).isEmpty()
