"""Tests for sketches at cardinalities high enough that their results are approximate."""

import pytest

from keyloom.operators import sketches
from tests.helpers import collect_sorted_rows


def keys(spark, start, end, column_name="org"):
    return spark.range(start, end).selectExpr(f"concat('key', id) AS {column_name}")


def test_estimates_distinct_keys(spark):
    records_df = keys(spark, 0, 300_000).selectExpr(
        "*", "explode(array('Benin', 'Chad')) AS country", "'' AS industry"
    )
    estimates = collect_sorted_rows(
        sketches.distinct_key_estimates(records_df), "approx_keys"
    )
    assert estimates == [(pytest.approx(300_000, rel=0.03),)] * 4


def test_estimates_key_overlap(spark):
    overlap_df = sketches.key_overlap_estimates(
        {"old": keys(spark, 0, 200_000), "fresh": keys(spark, 150_000, 300_000)}
    )
    assert collect_sorted_rows(overlap_df) == [
        (
            "fresh",
            "old",
            pytest.approx(300_000, abs=9000),
            pytest.approx(50_000, abs=9000),
        )
    ]


def test_key_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    key_filter = sketches.KeyFilter.build(keys(spark, 0, 100_000))
    key_filter.blocks.write.parquet(str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 3 * 100_000
    )
    assert (
        key_filter.screen(keys(spark, 0, 100_000, "probe_key"))
        .filter("NOT maybe_stored")
        .isEmpty()
    )
    assert (
        key_filter.screen(keys(spark, 100_000, 200_000, "probe_key"))
        .filter("maybe_stored")
        .count()
        < 300
    )


def test_finds_heavy_hitter_at_end_of_input(spark):
    key_expr = "CASE WHEN id >= 99500 THEN 'a' WHEN id < 499 THEN 'b' ELSE string(id) END AS org"
    assert collect_sorted_rows(
        sketches.find_heavy_hitters(spark.range(100_000).selectExpr(key_expr))
    ) == [("a", 12, 500)]
