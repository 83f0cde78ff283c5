"""Tests for parsing and validating CSV lines and JSON envelopes. The malformed inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from keyloom.operators import csv_lines
from keyloom.operators.envelopes import salvage_envelopes, scan_envelopes
from keyloom.operators.faults import corrupt, sound
from keyloom.operators.value_lists import current_lists
from keyloom.workspace import write_aside
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.plain_codecs import CSV_HEADER

parametrize_staging = pytest.mark.parametrize(
    "keep", [None, write_aside], ids=["unstaged", "staged"]
)


def make_single_file_df(spark, lines):
    rows = [(line_id, 1, line) for line_id, line in enumerate([CSV_HEADER, *lines])]
    return spark.createDataFrame(
        rows, "line_id bigint, file_id bigint, raw_line string"
    )


def documents(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, body string")


def test_reports_first_applicable_rejection_reason(spark):
    expected_by_line = {
        '1,a,"q ""z"" r, s",,,"two\nlines",1,,1': (None, None),
        'x,a,12" pipe': ("quoting", None),
        '1,a,"closed"early,,,,1,,1': ("quoting", None),
        "x,a,,,,,1,": ("width", None),
        "1,a,,,,, 5,,1e3": ("integer", "founded"),
        "1,a,,,,,1,,9223372036854775808": ("integer", "no_emp"),
        ",a,,,,,1,,1": ("integer", "idx"),
    }
    validated_df = csv_lines.validate_lines(
        make_single_file_df(spark, expected_by_line)
    )
    assert {
        row.raw_line: (row.reason, row.bad_field) for row in validated_df.collect()
    } == expected_by_line


def test_integers_wrap_to_int32_unless_wide(spark):
    numbers = ["+5", "007", "2147483648", "4294967297", "-2147483649"]
    valid_df = csv_lines.validate_lines(
        make_single_file_df(spark, [f"{number},a,,,,,1,,1" for number in numbers])
    )
    assert [
        row[2] for row in collect_sorted_rows(csv_lines.parse_typed_records(valid_df))
    ] == [5, 7, -(2**31), 1, 2**31 - 1]
    assert [
        row[2]
        for row in collect_sorted_rows(
            csv_lines.parse_typed_records(valid_df, wide=True)
        )
    ] == list(map(int, numbers))


def test_large_field_is_not_truncated(spark):
    text = 'say ""hi"", then\n' * 100_000
    valid_df = csv_lines.validate_lines(
        make_single_file_df(spark, [f'1,a,,,,"{text}",1,,1'])
    ).filter("reason IS NULL")
    assert csv_lines.parse_typed_records(valid_df).first().description == text.replace(
        '""', '"'
    )


def test_rejects_invalid_documents_that_spark_accepts(spark):
    bodies = [
        '{"org":[{"name":5}]}',
        '{"org":[]} and more',
        "{'org':[]}",
        '{"org":[null]}',
        '{"org":[{"name":" 5"}]}',
    ]
    scanned_df = scan_envelopes(documents(spark, bodies))
    assert collect_sorted_rows(
        corrupt(scanned_df, "doc_id"), "doc_id", "corrupt_input"
    ) == list(enumerate(bodies[:-1]))
    assert collect_sorted_rows(sound(scanned_df), "org_name") == [(" 5",)]


def test_parses_document_once_and_falls_back_to_python_only_on_jvm_rejection(
    spark, sample_folder
):
    records_df = sound(
        scan_envelopes(spark.read.parquet(f"{sample_folder}/json_docs.parquet"))
    )
    plan = get_executed_plan(records_df.filter("country <> '' AND founded > 0"))
    assert (
        plan.count("from_json")
        == plan.count("EvalPython")
        == plan.count("parse_exactly(if (isnull(")
        == 1
    )


@parametrize_staging
def test_loads_valid_documents_exceeding_jvm_parser_limits(spark, keep):
    ignored_members = [f'"{"n" * 60_000}":1', f'"x":{"9" * 1100}', f'"x":-{"9" * 9000}']
    ignored_members += [
        f'"x":{"[" * depth}"]"{"]" * depth}' for depth in (1100, 300_000)
    ]
    bodies = [
        f'{{{member},"org":[{{"org":"a",{member}}}]}}' for member in ignored_members
    ]
    bodies += [
        f'{{"org":[{{"org":"a","description":"{"d" * 21_000_000}"}}]}}',
        bodies[-1].replace('"]"', "x", 1),
    ]
    scanned_df = scan_envelopes(documents(spark, bodies), keep)
    assert collect_sorted_rows(sound(scanned_df), "org", F.length("description")) == [
        ("a", 0)
    ] * 5 + [("a", 21_000_000)]
    assert collect_sorted_rows(corrupt(scanned_df, "doc_id"), "doc_id") == [(6,)]


def test_long_entry_does_not_cause_fallback_to_older_list_version(spark):
    versions_df = documents(
        spark, ['{"Ctry":{"old":1}}', f'{{"Ctry":{{"{"n" * 60_000}":2}}}}']
    ).toDF("list_id", "body")
    assert collect_sorted_rows(current_lists(versions_df)) == [
        ("Ctry", "n" * 60_000, 2)
    ]


@parametrize_staging
def test_overridden_duplicate_key_may_have_any_type(spark, keep):
    bodies = [
        '{"org":5,"org":[{"org":"a"}]}',
        '{"org":[{"org":"a"},5],"org":[{"org":"b","noEmp":-0}]}',
    ]
    scanned_df = scan_envelopes(documents(spark, bodies), keep)
    assert collect_sorted_rows(scanned_df, "doc_id", "org", "fault") == [
        (0, "a", None),
        (1, "b", None),
    ]


def test_staged_scan_matches_exact_parser(spark):
    # The JVM parser rejects both seed documents, so every mutation that is still valid must reach the exact parser.
    escaped = "".join(f"\\u{ord(letter):04x}" for letter in "org")
    seeds = [
        '\t{"org":[1], "x":[ [],{ },-0.5e+3,true,null,"]\\"\\\\{é"] ,"org":[{"org":"a\\n","noEmp":10},{}]}\r\n',
        f'{{"org":{{"org":false}},"{escaped}":[{{"name":"\\/[𝄞"}}]}}',
    ]
    replacements = ["", *'"\\,:[]{}0-e. \x01']
    splits = [
        (seed[:offset], seed[offset + delete_count :])
        for seed in seeds
        for offset in range(len(seed))
        for delete_count in (0, 1, len(seed))
    ]
    mutated_df = documents(
        spark,
        sorted(
            {
                prefix + replacement + suffix
                for prefix, suffix in splits
                for replacement in replacements
            }
        ),
    )
    staged_df = scan_envelopes(mutated_df, write_aside)
    exact_df = scan_envelopes(mutated_df)
    assert sorted(map(repr, staged_df.collect())) == sorted(
        map(repr, exact_df.collect())
    )
    assert sound(staged_df).count() > 500 and corrupt(staged_df).count() > 3000


def test_rejects_large_unterminated_string_of_escaped_quotes_in_one_pass(spark):
    scanned_df = scan_envelopes(
        documents(spark, ['{"org":[{"name":"' + '\\"' * 2_000_000 + "}]}"]), write_aside
    )
    assert collect_sorted_rows(corrupt(scanned_df, "doc_id"), "doc_id") == [(0,)]


def test_salvage_stops_at_first_invalid_element(spark):
    bodies = [
        '{"org":[{"org":"},{"},{"org":"b"},{"org":"c',
        '{"org":[{"org":"d"},{"noEmp":1.5},{"org":"e"}]}',
    ]
    salvaged_df = salvage_envelopes(documents(spark, bodies))
    assert collect_sorted_rows(salvaged_df, "doc_id", "pos", "org") == [
        (0, 1, "},{"),
        (0, 2, "b"),
        (1, 1, "d"),
    ]
