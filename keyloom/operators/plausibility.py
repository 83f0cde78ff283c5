"""Records that pass list validation and still don't look like the others.

What is ordinary is learned from the data as the median and the spread of a few measures, overall and within
each industry, and as the words that go with each industry. Quantiles are not swayed by the outliers that
they are meant to find, so the training records need no cleaning.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.industry_model import SCORE_UNIT, IndustryModel
from keyloom.operators.skew import lookup_join, materialize_summary


class _Feature(NamedTuple):
    """A number that describes a record, null if there is nothing to measure, and the least spread assumed for it."""

    sql: str
    least_spread: float


_TEXT_SQL = "concat(org_name, description)"
# A zero value means that the field is absent, which leaves nothing to measure.
_FEATURES = {
    "year": _Feature("double(nullif(founded, 0))", 5),
    # A negative head count has no logarithm and is placed far below every real one.
    "size": _Feature("if(no_emp < 0, -20, log1p(nullif(no_emp, 0)))", 0.5),
    "name_length": _Feature("ln(nullif(length(org_name), 0))", 0.25),
    "website_length": _Feature("ln(nullif(length(website), 0))", 0.25),
    "description_length": _Feature("ln(nullif(length(description), 0))", 0.25),
    "symbols": _Feature(
        rf"try_divide(regexp_count({_TEXT_SQL}, r'[^\p{{L}}\p{{M}}\s]'), length({_TEXT_SQL}))",
        0.1,
    ),
}
_PER_INDUSTRY_FEATURES = ("year", "size")
_MIN_PEERS = 30
_DESCRIPTION_KEYS = ["digest", "industry"]

# The central 80% of a normal distribution span this many standard deviations.
_DECILE_RANGE = 2.563

# All measures together may stray this much further than one alone.
_COMBINED_ALLOWANCE = 1.25

# The log-odds by which a description must favour another industry for the stated one to be implausible.
_MISMATCH_LOG_ODDS = 6


def find_outliers(
    candidates: DataFrame, ordinary: DataFrame, max_deviations: float = 4
) -> DataFrame:
    """The ``candidates`` that are unlike the ``ordinary`` records, with their ``reasons``.

    A reason is a measure beyond ``max_deviations`` robust standard deviations, overall or only for the
    record's industry; a ``combination`` of measures that are each within bounds; or a description that
    points to a ``likelier_industry``. ``score`` is the worst finding as a multiple of its limit.
    """
    # A digest stands in for the description, which would otherwise be copied once for each of its words.
    digested = candidates.withColumn("digest", F.unhex(F.md5("description")))
    mismatches = _find_industry_mismatches(digested, IndustryModel.train(ordinary))
    rows = lookup_join(
        _with_deviation_scores(digested, ordinary, max_deviations),
        mismatches,
        _DESCRIPTION_KEYS,
    )

    findings = {name: f"{name}_stray" for name in _FEATURES}
    findings |= {
        f"{name}_for_industry": f"if({name}_stray <= 1, {name}_peer_stray, 0)"
        for name in _PER_INDUSTRY_FEATURES
    }
    together = f"sqrt({' + '.join(f'pow({name}_stray, 2)' for name in _FEATURES)}) / {_COMBINED_ALLOWANCE}"
    findings["combination"] = (
        f"if(greatest({', '.join(findings.values())}) <= 1, {together}, 0)"
    )
    findings["description_for_industry"] = "coalesce(mismatch, 0)"
    reasons = ", ".join(
        f"if({finding} > 1, '{name}', NULL)" for name, finding in findings.items()
    )
    scored = rows.selectExpr(
        *candidates.columns,
        f"concat_ws(',', {reasons}) AS reasons",
        # As the output of a generator the score is computed once, instead of again inside the filter.
        f"explode(array(greatest({', '.join(findings.values())}))) AS score",
        "likelier_industry",
    )
    return scored.filter("score > 1")


def _with_deviation_scores(
    candidates: DataFrame, ordinary: DataFrame, max_deviations: float
) -> DataFrame:
    """Add how far each measure strays from all records and from its industry's, with 1 as the limit."""

    def stray(name: str, deciles: str) -> str:
        spread = f"greatest(({deciles}[2] - {deciles}[0]) / {_DECILE_RANGE}, {_FEATURES[name].least_spread})"
        return f"coalesce(abs({name} - {deciles}[1]) / {spread} / {max_deviations}, 0)"

    training = _with_features(ordinary)
    overall = (
        training.agg(*(_deciles(name).alias(f"{name}_overall") for name in _FEATURES))
        .first()
        .asDict()
    )
    industries = training.groupBy("industry").agg(
        F.count("*").alias("peers"),
        *(_deciles(name).alias(f"{name}_of_peers") for name in _PER_INDUSTRY_FEATURES),
    )
    rows = lookup_join(
        candidates,
        materialize_summary(industries.filter(f"peers >= {_MIN_PEERS}")),
        ["industry"],
    )
    rows = rows.withColumns(
        {
            name: F.lit(deciles).cast("array<double>")
            for name, deciles in overall.items()
        }
    )
    return _with_features(rows).selectExpr(
        *candidates.columns,
        *(f"{stray(name, f'{name}_overall')} AS {name}_stray" for name in _FEATURES),
        *(
            f"{stray(name, f'{name}_of_peers')} AS {name}_peer_stray"
            for name in _PER_INDUSTRY_FEATURES
        ),
    )


def _with_features(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "*", *(f"{measure.sql} AS {name}" for name, measure in _FEATURES.items())
    )


def _deciles(measure: str) -> Column:
    return F.percentile_approx(measure, [0.1, 0.5, 0.9], accuracy=10_000)


def _find_industry_mismatches(candidates: DataFrame, model: IndustryModel) -> DataFrame:
    """The pairs of description and industry whose words speak strongly for another industry and not for their own."""
    verdicts = (
        model.scores(
            candidates.select(*_DESCRIPTION_KEYS, "description").distinct(),
            _DESCRIPTION_KEYS,
        )
        .groupBy(*_DESCRIPTION_KEYS)
        .agg(
            F.expr("bool_or(label = industry) AS supported"),
            F.expr("max(struct(score, label)) AS best"),
        )
        .withColumn("mismatch", F.col("best.score") / (SCORE_UNIT * _MISMATCH_LOG_ODDS))
    )
    mismatched = verdicts.filter("NOT supported AND mismatch > 1")
    return materialize_summary(
        mismatched.selectExpr(
            *_DESCRIPTION_KEYS, "best.label AS likelier_industry", "mismatch"
        )
    )
