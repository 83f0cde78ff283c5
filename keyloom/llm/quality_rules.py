"""Quality rules, evaluated once into a ledger on which policies are then tried. Only built-in functions are used.

The ledger holds each document's measurements, and in ``failures`` one bit for each rule that it breaks. A policy
is no more than two masks over those bits. So a new policy, a comparison of two, or the question what a rule is
worth never reads a text again, and neither does a new threshold. Most rules follow Rae et al., 2021 (Gopher).
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.words import WORD_PATTERN

WINDOW_WORDS = 8

# Each rule, with the condition on the measurements under which it is broken. Its position is its bit in stored
# ledgers, so a new rule goes at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "letterless_words": "100 * n_letterless_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "mostly_symbols": "100 * n_symbols > 25 * word_chars",
}


def rule_mask(names: Iterable[str]) -> int:
    """The bits of the named rules."""
    names = set(names)
    if unknown := sorted(names - RULES.keys()):
        raise ValueError(f"Unknown rules {unknown}; choose from {', '.join(RULES)}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in names)


@dataclass(frozen=True)
class Policy:
    """Rejects a document that breaks one of the ``hard`` rules, or more than ``tolerated`` of the ``soft`` ones."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Whether a document with these failure bits stays."""
        hard, soft = (
            failures.bitwiseAND(rule_mask(names)) for names in (self.hard, self.soft)
        )
        return (hard == 0) & (F.bit_count(soft) <= self.tolerated)


BASE_POLICY = Policy(1, hard=("too_short", "repeated_passages"))

# A table, a list or a refrain breaks one soft rule in an otherwise good text. Junk breaks several.
STANDARD_POLICY = Policy(
    2,
    hard=(*BASE_POLICY.hard, "capitals", "mostly_symbols"),
    soft=(
        "symbols",
        "letterless_words",
        "repeated_lines",
        "word_length",
        "bullet_lines",
        "ellipsis_lines",
    ),
    tolerated=1,
)

POLICIES = {policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY)}


def build_ledger(docs: DataFrame) -> DataFrame:
    """Add the measurements of each whole ``text`` and its ``failures``, without a shuffle. Store the result.

    Words are runs of anything but ASCII white space, and lines end at line feeds and count if they hold a word.
    ``word_chars`` are the code points in words, ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` the
    lines equal to an earlier one, and ``n_repeat_words`` the words in runs of eight that the text holds more than
    once. All counts are exact, and a very long text costs no more than sorting its words.

    Every row comes back once, repeated ones too. A null text measures as an empty one, which is only too short.
    The new columns replace any of the same names, others pass through, and an empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), _regex_matcher(WORD_PATTERN))
    measurements = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": F.regexp_count(text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": F.size(F.filter("lines", _regex_matcher(r"\A\s*+[-*•]"))),
        "n_ellipsis_lines": F.regexp_count(
            text, F.lit(r"(?:\.\.\.|…)[^\S\n]*+(?:\n|\z)")
        ),
    }
    split = alias_passthrough_columns(docs, "text").withColumns(
        {"words": words, "lines": lines}
    )
    measured = split.withColumns(
        {name: value.cast("long") for name, value in measurements.items()}
    )
    return restore_passthrough_columns(
        recompute_failures(measured), docs, *measurements, "failures"
    )


def recompute_failures(
    ledger: DataFrame, changed_rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Set ``failures`` from the stored measurements, with other conditions for the ``changed_rules``."""
    conditions = RULES | dict(changed_rules or {})
    bits = [
        f"if({broken}, {rule_mask([name])}L, 0L)" for name, broken in conditions.items()
    ]
    return ledger.withColumn("failures", F.expr(" | ".join(bits)))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the verdict ``kept``, the ``policy_version`` and the names of the ``broken_rules``, replacing namesakes."""
    failures = F.col("failures")
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": F.lit(policy.version),
            "broken_rules": _rule_names(failures),
        }
    )


def ablate_rules(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """What each ``rule`` is worth under a policy, for each value of the columns ``by``, null being one.

    ``broken`` counts the documents that break the rule and ``broken_alone`` those that break no other. Without the
    rule, the policy would keep ``regained`` more documents with ``regained_words``. As a hard rule it would cost
    another ``lost_if_hard``. The ``implied_rules`` are broken wherever it is. An empty ledger gives no rows.
    """
    failures = F.col("failures")
    bit = F.expr("shiftleft(1L, rule_number)")
    is_broken = failures.bitwiseAND(bit) != 0
    others = failures.bitwiseAND(F.bitwise_not(bit))
    is_regained = policy.keeps(others) & ~policy.keeps(failures)

    def total(condition: Column, amount: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0))

    by_rule = _aggregate_by_mask(ledger, by).select(
        "*", F.posexplode(F.lit(list(RULES))).alias("rule_number", "rule")
    )
    figures = by_rule.groupBy("slice", "rule").agg(
        total(is_broken).alias("broken"),
        total(failures == bit).alias("broken_alone"),
        total(is_regained).alias("regained"),
        total(is_regained, "words").alias("regained_words"),
        total(is_broken & policy.keeps(failures)).alias("lost_if_hard"),
        _rule_names(F.bit_and(F.when(is_broken, others))).alias("implied_rules"),
    )
    return figures.select("slice.*", *figures.columns[1:])


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """The ``documents`` and ``words`` for each pair of verdicts that occurs, and the rules that any of them break."""
    failures = F.col("failures")
    return (
        _aggregate_by_mask(ledger)
        .groupBy(
            old.keeps(failures).alias("kept_before"),
            new.keeps(failures).alias("kept_now"),
        )
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("words").alias("words"),
            _rule_names(F.bit_or(failures)).alias("broken_rules"),
        )
    )


def _aggregate_by_mask(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Documents with the same bits fare alike under every policy, so each task sends on one row per mask."""
    grouped = ledger.select(
        F.struct(*by).alias("slice"), "failures", "n_words"
    ).groupBy("slice", "failures")
    return grouped.agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))


def _rule_names(mask: Column) -> Column:
    """The names of the rules in ``mask``, parted by commas."""
    return F.concat_ws(
        ",",
        *(
            F.when(F.getbit(mask, F.lit(bit)) == 1, name)
            for bit, name in enumerate(RULES)
        ),
    )


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda text: text.rlike(pattern)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once. Inside an array function it would be, for every element."""
    return F.transform(F.array(value), use)[0]


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    A text whose windows all hash differently has none. In the others, sorting puts equal windows side by side, where
    their words are compared. Each repeated window then adds the words by which it starts after the one before.
    """

    def window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def entry(start: Column) -> Column:
        return F.struct(
            F.xxhash64(window(start)),
            window(start).alias("window"),
            start.alias("start"),
        )

    def repeated(entries: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return own["window"].isin(
                F.get(entries, at - 1)["window"], F.get(entries, at + 1)["window"]
            )

        return F.sort_array(F.filter(entries, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    n_windows = F.size(words) - WINDOW_WORDS + 1
    starts = F.sequence(F.lit(1), n_windows)
    n_hashes = F.size(
        F.array_distinct(F.transform(starts, lambda start: F.xxhash64(window(start))))
    )
    exact = _evaluate_once(
        _evaluate_once(F.sort_array(F.transform(starts, entry)), repeated), covered
    )
    return F.when(n_windows < 2, 0).when(n_hashes == n_windows, 0).otherwise(exact)
