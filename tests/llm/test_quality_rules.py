"""Tests for quality metrics, policies and ablations against per-document reference results on synthetic data."""

import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyloom.llm import quality_rules
from keyloom.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    Policy,
    apply_policy,
    build_ledger,
)
from keyloom.workspace import write_aside
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.made_up import make_edge_case_documents, prose, table, words_of


def compute_text_metrics(text):
    text, words = text or "", words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(unicodedata.category(character) == "Lu" for character in text),
        sum(not any(map(str.isalpha, word)) for word in words),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
        ),
        len(lines),
        len(lines) - len(set(lines)),
        sum(words_of(line)[0][0] in "-*•" for line in lines),
        sum(words_of(line)[-1].endswith(("...", "…")) for line in lines),
    )


def passes_policy(policy, failed_rules):
    return (
        not failed_rules & set(policy.hard)
        and len(failed_rules & set(policy.soft)) <= policy.tolerated
    )


def test_metrics_match_reference_implementation(large_spark):
    rng = random.Random(2)
    pieces = [
        "a ",
        "a ",
        "a ",
        "b ",
        "É\n",
        "- ",
        "...\r\n",
        "…",
        "\n",
        "\t",
        "#<",
        "1 ",
        "\xa0",
        "🙂",
        "\x0b",
        "\x85",
    ]
    texts = [
        "".join(rng.choices(pieces[: rng.randint(3, 16)], k=rng.randrange(120)))
        for _ in range(400)
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        "a " * 60_000,
        "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7\n8",
        "1 2 3 4 5 6 7 x 1 2 3 4 5 6 7",
    ]
    rows = [*enumerate(texts, 1000), *(row[:2] for row in make_edge_case_documents())]
    ledger = build_ledger(table(large_spark, rows)).drop("failures").collect()
    assert Counter(map(tuple, ledger)) == Counter(
        (*row, *compute_text_metrics(row[1])) for row in rows
    )


def test_rules_flag_low_quality_text_and_policy_tolerates_one_soft_failure(spark):
    rng = random.Random(6)
    lines = [prose(rng, 10) for _ in range(10)]
    cases = {
        "\n".join(lines): ("", True),
        None: ("too_short", False),
        " ".join(lines + lines[:3]): ("repeated_passages", False),
        "\n".join(lines).upper(): ("capitals", False),
        "\n".join(f"<{line}>" for line in lines): ("symbols", True),
        "\n".join(f"{line} 1 2 3" for line in lines): ("letterless_words", True),
        "\nrefrain\n".join(lines): ("repeated_lines", True),
        "\n".join(lines).replace(" ", "abcdefgh "): ("word_length", True),
        "\n".join(f"- {line}" for line in lines): ("bullet_lines", True),
        "\n".join(f"- {line}…" for line in lines): (
            "bullet_lines,ellipsis_lines",
            False,
        ),
        "\n".join(lines).replace(" ", " | "): ("symbols,letterless_words", False),
        "\n".join(lines).replace(" ", "### "): ("symbols,mostly_symbols", False),
    }
    result_df = apply_policy(build_ledger(table(spark, enumerate(cases))))
    assert {
        row.text: (row.broken_rules, row.kept) for row in result_df.collect()
    } == cases


def test_ledger_avoids_shuffles_and_python_udfs_and_replaces_conflicting_columns(spark):
    docs = spark.range(3).selectExpr(
        "string(id) AS Text", "'x' AS words", "'x' AS N_Words", "'x' AS `a.b`"
    )
    ledger = build_ledger(docs)
    assert (
        collect_sorted_rows(ledger, "words", "`a.b`", "n_words") == [("x", "x", 1)] * 3
    )
    plan = get_executed_plan(ledger)
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
    )


def test_threshold_can_be_changed_without_text_column(spark):
    ledger = write_aside(
        build_ledger(table(spark, [(1, prose(random.Random(1), 30))])).drop("text")
    )
    stricter_ledger = quality_rules.recompute_failures(
        ledger, {"too_short": "n_words < 50"}
    )
    assert [
        apply_policy(df).first().broken_rules for df in (ledger, stricter_ledger)
    ] == ["", "too_short"]
    with pytest.raises(ValueError, match="Unknown rules"):
        Policy(3, hard=("too_long",)).keeps(F.col("failures"))


def test_ablations_and_policy_comparisons_match_brute_force(large_spark):
    rng = random.Random(9)
    entries = [
        (
            rng.choice(["web", None]),
            rng.randrange(99),
            {rule for rule in list(RULES)[:-1] if rng.random() < 0.15},
        )
        for _ in range(600)
    ] + [("books", 5, {"symbols", "capitals"})] * 2
    rows = [
        (source, n_words, quality_rules.rule_mask(failures))
        for source, n_words, failures in entries
    ]
    ledger = table(large_spark, rows, "source string, n_words long, failures long")

    ablations = quality_rules.ablate_rules(ledger, by=["source"]).collect()
    assert len({row[:2] for row in ablations}) == len(ablations) == 3 * len(RULES)
    for source, rule, *metrics in ablations:
        flagged = [
            (n_words, failures)
            for doc_source, n_words, failures in entries
            if doc_source == source and rule in failures
        ]
        recovered = [
            n
            for n, failures in flagged
            if passes_policy(STANDARD_POLICY, failures - {rule})
            > passes_policy(STANDARD_POLICY, failures)
        ]
        implied_rules = [
            other
            for other in RULES
            if flagged and all(other in failures - {rule} for _, failures in flagged)
        ]
        n_passed = sum(
            passes_policy(STANDARD_POLICY, failures) for _, failures in flagged
        )
        n_single_failure = sum(len(failures) == 1 for _, failures in flagged)
        assert metrics == [
            len(flagged),
            n_single_failure,
            len(recovered),
            sum(recovered),
            n_passed,
            ",".join(implied_rules),
        ]

    comparison_df = quality_rules.compare_policies(ledger, BASE_POLICY, STANDARD_POLICY)
    expected = Counter(
        (passes_policy(BASE_POLICY, failures), passes_policy(STANDARD_POLICY, failures))
        for *_, failures in entries
    )
    assert {row[:2]: row.documents for row in comparison_df.collect()} == expected
    assert comparison_df.filter("kept_now").first().broken_rules.split(",") == list(
        STANDARD_POLICY.soft
    )
    assert quality_rules.ablate_rules(ledger.limit(0)).isEmpty()
