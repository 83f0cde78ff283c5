"""Tests for substring deduplication against a reference implementation that compares word n-grams directly."""

import random
from collections import Counter
from itertools import groupby

import pytest

from keyloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import make_edge_case_documents, prose, table, words_of


def deduplicate_substrings_brute_force(rows, width):
    def get_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words_of(text)))
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + width)
        }
        runs = [
            list(run)
            for removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if removed
        ]
        kept_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, kept_words, len(words), len(removed_positions), tuple(
            (run[0], run[-1] + 1) for run in runs
        )


@pytest.mark.parametrize("width", [1, 4, 35])
def test_matches_brute_force(large_spark, width):
    rng = random.Random(1)
    passage = prose(rng, 60)
    short_passage = prose(rng, 34)
    texts = [
        f"{prose(rng, rng.randrange(50))} {passage}\n{prose(rng, 3)}" for _ in range(12)
    ]
    texts += [
        f"a {short_passage} b",
        f"c {short_passage} d",
        passage.upper(),
        "la " * 35,
        "lo " * 36,
    ]
    rows = [*enumerate(texts, 1000), *(row[:2] for row in make_edge_case_documents())]
    actual = remove_repeated_passages(table(large_spark, rows), width).collect()
    assert Counter(
        (
            row.doc_id,
            tuple(words_of(row.text)),
            row.n_words,
            row.n_removed,
            tuple(map(tuple, row.removed)),
        )
        for row in actual
    ) == Counter(deduplicate_substrings_brute_force(rows, width))


def test_whitespace_is_preserved_and_ngrams_do_not_span_documents(spark):
    texts = [" é\tp  q\nr s\n\nend ", "p q r", "u v", "w x u v w", None]
    deduped_df = remove_repeated_passages(
        table(spark, enumerate(texts), partitions=1), 3
    ).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == [
        " é\ts\n\nend ",
        "",
        "u v",
        "w x u v w",
        None,
    ]


def test_crafted_hash_collisions_are_not_treated_as_duplicates(spark):
    # The last words of the two documents are crafted to collide under hash key 0.
    prefix = prose(random.Random(24), 34)
    docs = table(
        spark, [(1, f"{prefix} passwordraapAaTP"), (2, f"{prefix} qahgbqcc9q538A86")]
    )
    assert [row.n_removed for row in remove_repeated_passages(docs).collect()] == [0, 0]
