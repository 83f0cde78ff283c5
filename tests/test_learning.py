"""Tests for the industry classifier and outlier detection, using synthetic records with injected anomalies."""

import random

from keyloom.operators.plausibility import find_outliers
from keyloom.plans import learning_jobs
from keyloom.record import record_schema
from keyloom.sources.snapshots import require_latest_snapshot
from tests.helpers import collect_sorted_rows
from tests.odd_tables import write_table
from tests.plain_codecs import Record

TOPICS = {
    "Glass": "pane lens kiln mirror",
    "Farming": "wheat barn plough harvest",
    "Banking": "loan vault credit straße",
    "Shipping": "cargo dock freight hull",
    "Printing": "ink press type paper",
    "Mining": "ore shaft drill seam",
}


def make_plausible_records(count):
    rng, records = random.Random(2), []
    for i in range(count):
        industry = rng.choice([*TOPICS, "Glass"])
        words = rng.sample(TOPICS[industry].split(), 2) + rng.sample(
            ["fine", "global", "modern", "trusted"], 2
        )
        employee_count = int(rng.lognormvariate(8 if industry == "Banking" else 4, 0.5))
        website = f"https://firm{i}.example/"
        year = rng.randint(1970, 2020)
        records.append(
            Record(
                i,
                f"k{i}",
                "Plain Name",
                website,
                "Benin",
                " ".join(words),
                year,
                industry,
                employee_count,
            )
        )
    return records


def test_saved_model_predicts_industries_for_new_records(spark, tmp_path):
    training_path, inference_path, lists_path, model_path = (
        str(tmp_path / name)
        for name in ("s.parquet", "l.parquet", "v.parquet", "model")
    )
    write_table(training_path, "org_store", make_plausible_records(500))
    write_table(
        lists_path, "domain_values", [("Ind", industry, 1) for industry in TOPICS]
    )
    descriptions = {"a": "Modern WHEAT", "b": "STRASSE", "c": "", "d": "global unheard"}
    write_table(
        inference_path,
        "org_store",
        [Record(org=key, description=text) for key, text in descriptions.items()],
    )

    learning_jobs.train_industry_model(spark, training_path, lists_path, model_path)
    assert (
        require_latest_snapshot(spark, model_path).properties["report"]["accuracy"] == 1
    )
    predictions_df = learning_jobs.propose_industries(
        spark, inference_path, lists_path, model_path
    )
    assert [industry for *_, industry in collect_sorted_rows(predictions_df)] == [
        "Farming",
        "Banking",
        "Glass",
        "Glass",
    ]


def test_each_injected_anomaly_is_flagged_with_expected_reason(spark):
    baseline_record = Record(
        0,
        "",
        "Plain Name",
        "https://firm100.example/",
        "Benin",
        "pane lens fine global",
        1995,
        "Glass",
        55,
    )
    anomalies = {
        "year": {"founded": 9999},
        "size": {"no_emp": -1},
        "size_for_industry": {"no_emp": 3000},
        "name_length": {"org_name": "Name " * 30},
        "description_length": {"description": "pane " * 500},
        "symbols": {"description": "#$%&/()=?+*#$%&/()=?+"},
        "description_for_industry": {"description": "wheat barn plough harvest"},
        "combination": {"founded": 1937, "org_name": "A Rather Longer Firm Name"},
    }
    records = make_plausible_records(600) + [
        baseline_record._replace(org=reason, **overrides)
        for reason, overrides in anomalies.items()
    ]
    records.append(baseline_record._replace(org="absent values", founded=0, no_emp=0))
    df = spark.createDataFrame(
        [(None, *record) for record in records], f"seq bigint, {record_schema()}"
    )
    outliers = collect_sorted_rows(find_outliers(df, df), "org", "reasons")
    assert outliers == [(reason, reason) for reason in sorted(anomalies)]
