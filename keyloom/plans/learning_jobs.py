"""Jobs that learn from valid records to impute missing industries and detect outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.industry_model import IndustryModel, with_row_role
from keyloom.operators.keyed import latest_by_key
from keyloom.operators.plausibility import find_outliers
from keyloom.operators.value_lists import validate
from keyloom.record import FIELD_NAMES, fill_zero_values
from keyloom.sources.snapshots import Snapshot, publish, require_latest_snapshot
from keyloom.sources.tables import read_feed, read_keyed_table
from keyloom.sources.value_list_files import read_lookup_tables
from keyloom.workspace import materialize


def train_industry_model(
    spark: SparkSession, store: str, lookup_tables: str, output: str
) -> DataFrame:
    """Train an industry classifier on descriptions, save it, and predict for test and unlabelled records."""
    records = materialize(_read_with_roles(spark, store, lookup_tables))
    with publish(spark, output) as draft:
        for name, table in (
            IndustryModel.train(records.filter("row_role = 'train'"))._asdict().items()
        ):
            draft.write_table(name, table)
        predicted = _load_model(draft).predict(
            records.filter("row_role <> 'train'"), ["org", "row_role", "industry"]
        )
        predictions = draft.write_table("predictions", predicted)
        test_set = predictions.filter("row_role = 'test'")
        metrics = test_set.selectExpr(
            "count(*) AS held_out",
            "avg(int(industry = predicted_industry)) AS accuracy",
        )
        draft.report(**metrics.first().asDict())
    return predictions


def propose_industries(
    spark: SparkSession, store: str, lookup_tables: str, model: str
) -> DataFrame:
    """Use a saved model to predict an industry for each record of a later load that lacks a valid one."""
    unlabelled = _read_with_roles(spark, store, lookup_tables).filter(
        "row_role = 'fill'"
    )
    return _load_model(require_latest_snapshot(spark, model)).predict(
        unlabelled, ["org", "industry"]
    )


def _read_with_roles(spark: SparkSession, store: str, lookup_tables: str) -> DataFrame:
    records = with_row_role(
        read_keyed_table(spark, store), read_lookup_tables(spark, lookup_tables)
    )
    return records.select("org", "row_role", "industry", "description")


def _load_model(snapshot: Snapshot) -> IndustryModel:
    return IndustryModel(*map(snapshot.table, IndustryModel._fields))


def flag_implausible(
    spark: SparkSession,
    store: str,
    feed: str,
    lookup_tables: str,
    max_deviations: float = 4.0,
) -> DataFrame:
    """Flag store and feed records that pass validation but are outliers in year, size, text or their combination.

    Every valid record is scored. The baseline is computed from the latest record per key, so that frequently
    repeated keys do not bias it.
    """
    feed_records = read_feed(spark, feed).select("seq", *FIELD_NAMES).distinct()
    all_records = feed_records.unionByName(
        read_keyed_table(spark, store), allowMissingColumns=True
    )
    valid = validate(all_records, read_lookup_tables(spark, lookup_tables)).filter(
        "country_found AND industry_found"
    )
    candidates = materialize(valid.select("seq", *FIELD_NAMES))
    outliers = find_outliers(
        candidates,
        materialize(latest_by_key(candidates, ["org"], ["seq"])),
        max_deviations,
    )
    return outliers.select(F.expr("if(seq IS NULL, 'store', 'feed') AS origin"), "*")


def review_submissions(
    spark: SparkSession,
    submissions: str,
    store: str,
    lookup_tables: str,
    max_deviations: float = 4.0,
) -> DataFrame:
    """Return the manually entered submissions that need review before loading, with the reasons.

    The baseline is computed from the valid stored records, so data entry errors in the submissions do not bias it.
    """
    candidates = fill_zero_values(
        spark.read.parquet(submissions).select("submission_id", *FIELD_NAMES)
    )
    stored = validate(
        read_keyed_table(spark, store), read_lookup_tables(spark, lookup_tables)
    )
    baseline = materialize(
        stored.filter("country_found AND industry_found").select(*FIELD_NAMES)
    )
    return find_outliers(candidates, baseline, max_deviations)
