"""A sparse naive Bayes classifier that predicts industry from description, trained and applied with joins.

The model is stored as two tables, so it has no vocabulary limit. A word-industry pair is kept only if it
co-occurs far more often than expected by chance. This drops stop words, which removes most of the noise
and nearly all of the rows that scoring would otherwise shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.hashing import shard_for_key
from keyloom.functions.text import distinct_words
from keyloom.operators.skew import lookup_join, materialize_summary
from keyloom.operators.value_lists import validate
from keyloom.workspace import write_aside

# Log-odds are stored as integer millionths, so sums and ties don't depend on the order of addition.
SCORE_UNIT = 1_000_000

# A word must raise an industry's share significantly. The minimum gain limits each word to at most 20 industries.
_MIN_DEVIATIONS = 3
_MIN_GAIN = 0.05
_SMOOTHING = 2
_HOLDOUT_FOLDS = 5


def with_row_role(records: DataFrame, value_lists: DataFrame) -> DataFrame:
    """Add ``row_role``: ``fill`` if the industry is missing or invalid, else ``test`` (20% of keys) or ``train``."""
    role = (
        F.when(F.expr("industry = '' OR NOT industry_found"), "fill")
        .when(shard_for_key("org", _HOLDOUT_FOLDS) == 0, "test")
        .otherwise("train")
    )
    return validate(records, value_lists).select(
        *records.columns, role.alias("row_role")
    )


class IndustryModel(NamedTuple):
    """``priors`` has a ``label`` and its ``prior`` per industry; ``weights`` adds a ``word`` and its ``weight``."""

    priors: DataFrame
    weights: DataFrame

    @classmethod
    def train(cls, records: DataFrame) -> "IndustryModel":
        """Fit the model on the ``description`` and ``industry`` of all ``records``."""
        # An empty-string sentinel is added once per record, so the same aggregation also counts records per industry.
        words = F.explode(F.array_append(distinct_words("description"), "")).alias(
            "word"
        )
        counts = write_aside(
            records.select(F.col("industry").alias("label"), words)
            .groupBy("label", "word")
            .count()
        )
        label_counts = counts.filter("word = ''")
        (total,) = label_counts.selectExpr("coalesce(sum(count), 1)").first()
        priors = label_counts.selectExpr(
            "label", f"count / {total} AS share"
        ).withColumn("prior", _scale_log_odds("ln(share)"))
        word_counts = counts.filter("word <> ''").withColumn(
            "uses", F.expr("sum(count) OVER (PARTITION BY word)")
        )
        weights = (
            lookup_join(word_counts, priors, ["label"], "inner")
            .filter(
                f"count - uses * share >= {_MIN_DEVIATIONS} * sqrt(uses * share * (1 - share))"
            )
            .filter(f"count / uses - share >= {_MIN_GAIN} * (1 - share)")
            .select(
                "word",
                "label",
                "prior",
                _scale_log_odds(
                    f"log1p(count / ((uses + {_SMOOTHING}) * share))"
                ).alias("weight"),
            )
        )
        return cls(priors.drop("share"), materialize_summary(weights))

    def scores(self, records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return a ``score`` per ``label`` associated with a record's words. ``key_columns`` must be a unique key."""
        words = records.select(
            *key_columns, F.explode(distinct_words("description")).alias("word")
        )
        weighted_words = lookup_join(words, self.weights, ["word"], "inner")
        return weighted_words.groupBy(*key_columns, "label").agg(
            F.expr("max(prior) + sum(weight) AS score")
        )

    def predict(self, records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return ``key_columns`` and ``predicted_industry``, falling back to the most common industry."""
        top_prior = self.priors.orderBy(F.desc("prior"), "label").select(
            "label", "prior"
        ).first() or (None, 0)
        fallback = records.select(
            *key_columns, F.lit(top_prior[0]).cast("string"), F.lit(top_prior[1])
        )
        prediction = F.expr("min(struct(-score, label)).label AS predicted_industry")
        return (
            self.scores(records, key_columns)
            .union(fallback)
            .groupBy(*key_columns)
            .agg(prediction)
        )


def _scale_log_odds(log_odds: str) -> Column:
    return F.expr(f"bigint({SCORE_UNIT} * {log_odds})")
