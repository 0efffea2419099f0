"""Tests for the XML dump jobs, checked against an independent XML parser and a brute-force all-pairs comparison."""

import bz2
import json
import math
import re
from collections import defaultdict
from itertools import combinations
from xml.dom import minidom

import pytest

from tests.awkward_tables import build_dump_xml, numbered_tokens, page_xml
from tests.brute_force import (
    find_similar_pairs,
    jaccard_distance,
    dump_articles,
    dump_features,
    dump_pairs,
    first_revision_text,
    in_sample,
    parse_page,
    load_article_texts,
    table,
    tokens,
)
from tests.compare import (
    assert_count_within_tolerance,
    assert_high_recall,
    assert_same_rows,
)
from twinsift.plans.deduplication import deduplicate_dump
from twinsift.plans.tuning import build_settings_grid, tune_search
from twinsift.queries import dump_jobs


def pairs_with_titles(data_dir, fraction=1.0):
    pages = dump_articles(data_dir)
    return [
        (a, pages[a]["title"], b, pages[b]["title"], dist)
        for (a, b), dist in dump_pairs(data_dir, fraction).items()
    ]


def n_true_pairs(data_dir, fraction):
    n_empty = sum(
        not features for features in dump_features(data_dir, fraction).values()
    )
    return len(dump_pairs(data_dir, fraction)) + math.comb(n_empty, 2)


def test_dump_to_near_duplicate_pairs(spark, data_dir):
    assert_high_recall(
        dump_jobs.dump_to_near_duplicate_pairs(spark, data_dir),
        pairs_with_titles(data_dir),
    )


def test_sample_run_report(spark, data_dir):
    report = (
        dump_jobs.dump_sample_run_report(spark, data_dir).orderBy("pair_rank").collect()
    )
    expected = pairs_with_titles(data_dir, 0.5)
    n_found = report[0].total_pairs if report else 0
    assert_count_within_tolerance(n_found, len(expected))
    assert [row.pair_rank for row in report] == list(range(1, min(n_found, 100) + 1))
    closest_pairs = sorted(expected, key=lambda pair: (pair[4], pair[0], pair[2]))[
        : 100 + len(expected) - n_found
    ]
    reported_pairs = [row[1:6] for row in report]
    assert reported_pairs == [pair for pair in closest_pairs if pair in reported_pairs]
    for row in report:
        assert row.min_dist == report[0].jaccard_dist
        assert row.avg_dist == pytest.approx(
            sum(pair[4] for pair in expected) / len(expected), abs=0.01
        )


def test_accuracy_on_full_dump(spark, data_dir):
    (row,) = dump_jobs.dump_accuracy_evaluation(spark, data_dir).collect()
    n_true = n_true_pairs(data_dir, 1.0)
    assert_count_within_tolerance(row.n_lsh_pairs, len(dump_pairs(data_dir)))
    assert row[:6] == (
        len(dump_articles(data_dir)),
        n_true,
        row.tp,
        row.tp,
        0,
        n_true - row.tp,
    )
    assert row[6:] == (
        pytest.approx((1.0, row.tp / n_true, 2 * row.tp / (row.tp + n_true)))
        if row.tp
        else (None,) * 3
    )


def test_accuracy_on_sample_respects_max_docs(spark, data_dir):
    rows = sorted(dump_jobs.dump_accuracy_on_sample(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [(0.05, 5000), (1.0, 400)]
    for row in rows:
        assert row.n_docs == len(dump_features(data_dir, row.sample_fraction))
        if row.n_docs > row.max_docs:
            assert row[3:] == (
                True,
                f"sample size {row.n_docs} > max_docs_for_bruteforce {row.max_docs}",
                None,
                None,
                None,
            )
        else:
            n_true = n_true_pairs(data_dir, row.sample_fraction)
            assert row[3:6] == (False, None, n_true)
            assert_count_within_tolerance(
                row.n_lsh_pairs, len(dump_pairs(data_dir, row.sample_fraction))
            )
            assert row.recall == (row.n_lsh_pairs / n_true if row.n_lsh_pairs else None)


def test_search_outcomes(spark, data_dir):
    outcomes = dump_jobs.dump_search_outcomes(spark, data_dir)
    detectable_pairs = [(*pair, dist) for pair, dist in dump_pairs(data_dir).items()]
    empty_ids = sorted(
        page_id for page_id, features in dump_features(data_dir).items() if not features
    )
    assert_same_rows(
        outcomes.filter("outcome != 'fp'").drop("outcome"),
        detectable_pairs + [(*pair, 0.0) for pair in combinations(empty_ids, 2)],
    )
    assert_high_recall(
        outcomes.filter("outcome != 'fn'").drop("outcome"), detectable_pairs
    )


def test_scaling_study(spark, data_dir):
    rows = sorted(dump_jobs.dump_scaling_study(spark, data_dir).collect())
    assert [row.sample_fraction for row in rows] == [0.01, 0.02, 0.05, 0.1]
    for row in rows:
        assert row.n_docs == len(dump_features(data_dir, row.sample_fraction))
        assert_count_within_tolerance(
            row.n_candidate_pairs, len(dump_pairs(data_dir, row.sample_fraction))
        )
        assert min(row[3:]) > 0 and row.time_total_sec >= sum(row[3:6]) - 1e-9


def test_tuning_recommends_fastest_setting_meeting_recall_target(spark, data_dir):
    trials = dump_jobs.search_settings_tuning(spark, data_dir).collect()
    final_trials = [trial for trial in trials if trial.sample_fraction == 1.0]
    assert len(final_trials) == 8 == len(trials) / 2
    (best,) = [trial for trial in trials if trial.recommended]
    assert best == min(
        final_trials,
        key=lambda trial: (
            0 if trial.reaches_target else 2 - trial.recall,
            trial.seconds,
        ),
    )
    assert best.n_true_pairs == len(
        find_similar_pairs(
            {
                page_id: tokens(first_revision_text(page))
                for page_id, page in dump_articles(data_dir).items()
            }
        )
    )
    assert best.reaches_target and (best.recall is None or 0.98 <= best.recall <= 1)


def test_tuning_rejects_settings_that_pass_only_on_small_sample(spark, tmp_path):
    """The small sample contains no near-duplicate pairs, so every setting trivially meets the recall target on it."""
    ids = [page_id for page_id in range(300) if not in_sample(page_id, 0.1)]
    texts = (
        numbered_tokens(f"pair{n // 2}_", 0, 100 if n % 2 else 73) for n in range(200)
    )
    (tmp_path / "dump.xml").write_bytes(build_dump_xml(*map(page_xml, ids, texts)))
    trials = tune_search(
        spark,
        str(tmp_path),
        build_settings_grid(num_hash_tables=(1, 2, 20)),
        (0.1, 1.0),
        0.99,
    )
    final_trials = trials.filter("sample_fraction = 1").select(
        "num_hash_tables", "reaches_target", "recommended"
    )
    assert_same_rows(
        final_trials, [(1, False, False), (2, False, False), (20, True, True)]
    )


def test_dump_without_duplicates(spark, data_dir, tmp_path):
    features = dump_features(data_dir)
    pages = dump_articles(data_dir)
    kept_ids = []
    for page_id in sorted(features):
        if not any((kept_id, page_id) in dump_pairs(data_dir) for kept_id in kept_ids):
            kept_ids.append(page_id)
    dropped = {
        page_id: min(
            (jaccard_distance(features[page_id], features[kept_id]), kept_id)
            for kept_id in kept_ids
        )
        for page_id in features.keys() - set(kept_ids)
    }
    replacement_ids = [kept_id for _, kept_id in dropped.values()]
    expected = [
        (
            page_id,
            pages[page_id]["title"],
            first_revision_text(pages[page_id]),
            replacement_ids.count(page_id),
        )
        for page_id in kept_ids
    ]
    assert_same_rows(
        dump_jobs.dump_without_duplicates(spark, data_dir, str(tmp_path)), expected
    )
    output_dir = f"{tmp_path}/deduplication/clean"
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/dropped"),
        [(page_id, kept_id, dist) for page_id, (dist, kept_id) in dropped.items()],
    )
    deduplicate_dump(spark, f"{output_dir}/dump", f"{tmp_path}/again")
    assert spark.read.parquet(f"{tmp_path}/again/dropped").isEmpty()


def test_schema_profile(spark, data_dir, tmp_path):
    nodes_by_path = defaultdict(list)

    def visit(page_index, element, path, n_same_tag):
        children = [
            child for child in element.childNodes if isinstance(child, minidom.Element)
        ]
        text = "".join(
            child.data
            for child in element.childNodes
            if isinstance(child, minidom.Text)
        )
        nodes_by_path[path].append(
            (page_index, n_same_tag, "no value" if children else text.strip(" \t\r\n"))
        )
        for name, value in element.attributes.items():
            if not name.startswith("xmlns"):
                nodes_by_path[f"{path}/@{name}"].append((page_index, 1, value.strip()))
        for child in children:
            visit(
                page_index,
                child,
                f"{path}/{child.tagName}",
                sum(sibling.tagName == child.tagName for sibling in children),
            )

    records = [
        record["page_xml"]
        for record in table(data_dir, "dump_pages")
        if record["page_xml"].startswith("<page")
    ]
    valid_records = list(filter(parse_page, records))
    for page_index, xml in enumerate(valid_records):
        visit(page_index, minidom.parseString(xml).documentElement, "page", 1)

    def compute_path_stats(page_indices, same_tag_counts, values):
        n_integers = sum(bool(re.fullmatch("-?[0-9]{1,18}", value)) for value in values)
        return (
            len(set(page_indices)),
            len(page_indices),
            max(same_tag_counts),
            values.count(""),
            n_integers,
        )

    expected = [
        (path, *compute_path_stats(*zip(*nodes)))
        for path, nodes in nodes_by_path.items()
    ]
    assert_same_rows(
        dump_jobs.dump_schema_profile(spark, data_dir, str(tmp_path)), expected
    )
    counts = json.loads((tmp_path / "profile/pages.json").read_text())
    assert counts == {
        "n_pages": len(valid_records),
        "n_malformed": len(records) - len(valid_records),
    }


def test_article_table(spark, data_dir):
    expected = [
        (page_id, page["title"], page["revision"][0]["id"], first_revision_text(page))
        for page_id, page in dump_articles(data_dir).items()
    ]
    assert_same_rows(dump_jobs.dump_to_article_table(spark, data_dir), expected)


def test_page_validation(spark, data_dir):
    expected, valid_records = [], []
    for record in table(data_dir, "dump_pages"):
        page = parse_page(record["page_xml"])
        if page is None or page["id"] is None:
            expected.append(
                (record["record_id"], None, "bad_id" if page else "malformed")
            )
        elif page["ns"] is None or not page["revision"]:
            expected.append(
                (
                    record["record_id"],
                    page["id"],
                    "bad_ns" if page["ns"] is None else "no_revision",
                )
            )
        else:
            valid_records.append(
                (-page["revision"][0]["id"], record["record_id"], page["id"])
            )
    seen = set()
    for _, record_id, page_id in sorted(valid_records):
        expected.append((record_id, page_id, "repeat" if page_id in seen else "ok"))
        seen.add(page_id)
    assert_same_rows(dump_jobs.dump_pages_validate(spark, data_dir), expected)


def parse_fetched_file(file):
    """Return a fetched file's status and one parsed page per ``<page>`` tag (``None`` if malformed)."""
    if not file["file_bytes"]:
        return "empty", []
    try:
        xml = (
            bz2.decompress(file["file_bytes"])
            if file["file_name"].endswith(".bz2")
            else file["file_bytes"]
        )
    except (OSError, ValueError):
        return "unreadable", []
    pages = [
        parse_page(b"".join((b"<page>", *fragment.partition(b"</page>")[:2])))
        for fragment in xml.split(b"<page>")[1:]
    ]
    return "complete" if xml.rstrip().endswith(b"</export>") else "cut", pages


def test_reads_pages_from_fetched_files(spark, data_dir):
    expected = [
        (
            file["file_id"],
            page["id"],
            page["title"],
            page["ns"],
            len(page["revision"]),
            first_revision_text(page),
        )
        for file in table(data_dir, "dump_files")
        for page in filter(None, parse_fetched_file(file)[1])
    ]
    assert_same_rows(dump_jobs.dump_files_read(spark, data_dir), expected)


def test_audits_fetched_files(spark, data_dir):
    expected, first_id_by_content = [], {}
    for file in sorted(table(data_dir, "dump_files"), key=lambda file: file["file_id"]):
        status, pages = parse_fetched_file(file)
        expected.append(
            (
                file["file_id"],
                status,
                len(pages) - pages.count(None),
                pages.count(None),
                first_id_by_content.get(file["file_bytes"]),
            )
        )
        if file["file_bytes"]:
            first_id_by_content.setdefault(file["file_bytes"], file["file_id"])
    assert_same_rows(dump_jobs.dump_files_audit(spark, data_dir), expected)


def test_cross_dump_matches(spark, data_dir):
    mirror_tokens = {
        page_id: tokens(first_revision_text(page))
        for page_id, page in dump_articles(data_dir).items()
    }
    site_tokens = {
        page_id: tokens(text) for page_id, text in load_article_texts(data_dir).items()
    }
    expected = [
        (a, b, dist)
        for a in mirror_tokens
        for b in site_tokens
        if mirror_tokens[a]
        and (dist := jaccard_distance(mirror_tokens[a], site_tokens[b])) < 0.3
    ]
    assert_high_recall(dump_jobs.cross_dump_matches(spark, data_dir), expected)
