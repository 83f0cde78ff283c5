"""Validate query results: exact results against DuckDB or brute force, and estimates against their error bounds."""

import math
import sys
from collections import Counter
from itertools import combinations

from keyloom.cli import get_builtin_queries
from tests.brute_force import get_match_flags, group_by, shard
from tests.plain_codecs import encode, fill_nulls_with_defaults
from tests.result_columns import EXPECTED_SCHEMAS

QUERIES = get_builtin_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def check_approx_distinct_keys(tables, rows):
    groups = {("all", ""): [record for _, record in tables.feed]}
    for grain in ("country", "industry"):
        groups |= group_by(
            groups["all", ""],
            lambda record, grain=grain: (grain, getattr(record, grain)),
        )
    assert Counter(row[:3] for row in rows) == Counter(
        (*group, len(records)) for group, records in groups.items()
    )
    for grain, entry, _, estimate in rows:
        exact_count = len({record.org for record in groups[grain, entry]})
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def check_approx_key_filter(tables, rows):
    assert Counter(row[:2] for row in rows) == Counter(
        Counter(key for _, key in tables.probes).items()
    )
    stored_keys = {record.org for record in tables.store}
    assert all(maybe_stored for key, _, maybe_stored in rows if key in stored_keys)
    false_positive_flags = [
        maybe_stored for key, _, maybe_stored in rows if key not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 2


def check_approx_hot_keys(tables, rows):
    counts = Counter(record.org for _, record in tables.feed)
    assert sorted(rows) == sorted(
        (key, shard(key), n) for key, n in counts.items() if 200 * n >= len(tables.feed)
    )


def check_approx_record_size_quantiles(tables, rows):
    shards = group_by(
        (record for _, record in tables.feed), lambda record: shard(record.org)
    )
    assert sorted(row[:3] for row in rows) == [
        (s, pct, len(shards[s])) for s in sorted(shards) for pct in (50, 90, 99)
    ]
    for shard_id, percentile, count, estimate in rows:
        sizes = [len(encode(record)) for record in shards[shard_id]]
        assert estimate in sizes
        assert (
            sum(size < estimate for size in sizes)
            <= (percentile + 0.5) / 100 * count + 1
        )
        assert (
            sum(size <= estimate for size in sizes)
            >= (percentile - 0.5) / 100 * count - 1
        )


def check_approx_key_overlap(tables, rows):
    keys_by_table = {
        "key_probes": {key for _, key in tables.probes},
        "kv_entries": set(tables.dump),
        "org_feed": {record.org for _, record in tables.feed},
        "org_store": {record.org for record in tables.store},
    }
    assert sorted(row[:2] for row in rows) == list(combinations(keys_by_table, 2))
    for left, right, union, intersection in rows:
        tolerance = 0.05 * len(keys_by_table[left] | keys_by_table[right]) + 2
        assert abs(union - len(keys_by_table[left] | keys_by_table[right])) <= tolerance
        assert (
            abs(intersection - len(keys_by_table[left] & keys_by_table[right]))
            <= tolerance
        )
        assert 0 <= intersection <= union


def check_predict_missing_industry(tables, rows):
    def assign_split(record):
        if not record.industry or ("Ind", record.industry) not in tables.stored_lists:
            return "fill"
        return "train" if shard(record.org, 5) else "test"

    splits = group_by(tables.store, assign_split)
    expected = [
        (record.org, split, record.industry)
        for split in ("test", "fill")
        for record in splits[split]
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row[3] for row in rows} <= (
        {record.industry for record in splits["train"]} or {None}
    )
    if len(splits["train"]) >= 1000:
        assert sum(row[1] == "test" and row[2] == row[3] for row in rows) >= 0.7 * len(
            splits["test"]
        )


def check_flag_implausible_records(tables, rows):
    all_records = {*tables.feed, *((None, record) for record in tables.store)}
    valid = {
        (seq, record)
        for seq, record in all_records
        if all(get_match_flags(record, tables.stored_lists))
    }
    flagged = [(row[1], row[2:11]) for row in rows]
    assert len(set(flagged)) == len(flagged) and set(flagged) <= valid
    assert all(reasons and 1 < score < math.inf for *_, reasons, score, _ in rows)
    if len(valid) >= 1000:
        assert {
            (seq, record) for seq, record in valid if is_implausible(record)
        } <= set(flagged)
        assert len(flagged) < 0.05 * len(valid)
    assert not any(
        "year" in reasons for *_, founded, _, _, reasons, _, _ in rows if not founded
    )


def check_review_submissions(tables, rows):
    submitted = {
        submission_id: fill_nulls_with_defaults(fields)
        for submission_id, *fields in tables.rows("org_submissions")
    }
    flagged = {row[0]: row[1:10] for row in rows}
    assert len(flagged) == len(rows) and flagged.items() <= submitted.items()
    assert all(reasons and 1 < score < math.inf for *_, reasons, score, _ in rows)
    if len(submitted) >= 1000:
        assert {
            submission_id
            for submission_id, record in submitted.items()
            if is_implausible(record)
        } <= flagged.keys()
        assert len(flagged) < 0.15 * len(submitted)


def is_implausible(record):
    return (
        not (record.founded == 0 or 1500 < record.founded < 2100)
        or not 0 <= record.no_emp < 10**8
    )


def check_corrupt_input_report(tables, rows):
    assert Counter(row[:3] for row in rows) == Counter(tables.corrupt_input_report())
    assert all(row[3] for row in rows)


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in globals().items()
    if name.startswith("check_")
}


def assert_matches_expected(name, tables, dtypes, rows):
    assert ", ".join(map(" ".join, dtypes)) == EXPECTED_SCHEMAS[name]
    if name in CHECKS:
        CHECKS[name](tables, rows)
        return
    if name in STATEMENTS:
        expected_columns, expected = tables.sql(STATEMENTS[name])
        assert [column for column, _ in dtypes] == expected_columns
    else:
        expected = list(getattr(tables, name)())
    unexpected_rows = Counter(rows) - Counter(expected)
    missing_rows = Counter(expected) - Counter(rows)
    assert (list(unexpected_rows)[:3], list(missing_rows)[:3]) == ([], [])
