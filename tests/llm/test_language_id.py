"""Tests for language identification: marginal likelihoods over segmentations and held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm.language_id import identify_languages, train_language_models
from keyloom.llm.piece_lattice import Lattice, Vocabulary
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_edge_case_documents,
    prose,
    table,
    words_of,
)

VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bbb", "é".encode()])
WORDS = ["ababab", "b", "abbbaé", "aba"]


def enumerate_segmentations(word):
    if not word:
        yield ()
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def models(large_spark):
    rng = random.Random(9)
    rows = [(prose(rng, 40, lang), lang) for lang in [*SYLLABLES, "north"] * 30] + [
        (None, "lost"),
        ("text", None),
    ]
    return train_language_models(
        table(large_spark, rows, "text string, lang string"),
        Vocabulary.from_ranks(),
        sample_texts=12,
    )


def test_lattice_marginalizes_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T
    lattice = Lattice(pa.array(["skipped", *WORDS])[1:], VOCABULARY)
    expected_counts = np.zeros(len(VOCABULARY))
    paths = [
        {
            path: probabilities[list(path)].prod(axis=0)
            for path in enumerate_segmentations(word.encode())
        }
        for word in WORDS
    ]
    assert np.exp(lattice.log_likelihoods(np.log(probabilities))) == pytest.approx(
        np.array([sum(word_paths.values()) for word_paths in paths]), rel=1e-9, abs=0
    )
    for word_paths in paths:
        for path, weight in word_paths.items():
            np.add.at(
                expected_counts, list(path), weight[0] / sum(word_paths.values())[0]
            )
    posteriors = lattice.arc_posteriors(np.log(probabilities[:, 0]))
    assert np.bincount(lattice.pieces, posteriors, len(VOCABULARY)) == pytest.approx(
        expected_counts
    )


def compute_reference_log_likelihoods(text, models):
    piece_ids = {
        piece: piece_id for piece_id, piece in enumerate(models.vocabulary.pieces)
    }
    total = 0
    for word in (f" {word.lower()}".encode() for word in words_of(text)):
        forward = [np.zeros(len(models.log_priors))]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - 100, 0), end)
                if word[start:end] in piece_ids
            ]
            paths = [
                forward[start] + models.log_probabilities[piece_ids[word[start:end]]]
                for start in starts
            ]
            forward.append(np.logaddexp.reduce(paths))
        total += forward[-1]
    return total


def test_predictions_match_reference_forward_algorithm_for_any_word_length(
    spark, models
):
    rng = random.Random(22)
    boundary = 1024 + models.vocabulary.longest
    texts = [
        "a",
        "on os",
        "the ja ка",
        prose(rng, 30, "south"),
        prose(rng, 300, "east").replace(" ", ""),
    ]
    texts += [
        f"an {'e' * size} os"
        for size in (boundary - 2, boundary - 1, boundary, boundary + 1023, 3000)
    ]
    expected = np.array(
        [compute_reference_log_likelihoods(text, models) for text in texts]
    )
    assert models.log_likelihoods(pa.array(texts)) == pytest.approx(expected, rel=1e-9)
    for row, joint in zip(
        identify_languages(table(spark, enumerate(texts)), models).collect(),
        expected,
        strict=True,
    ):
        joint = joint + models.log_priors
        assert row.lang_pred == models.languages[joint[:-1].argmax()]
        assert row.score == pytest.approx(
            math.exp(joint[:-1].max() - np.logaddexp.reduce(joint))
        )


def test_held_out_predictions_use_full_text_and_ignore_case(spark, models):
    rng = random.Random(10)
    rows = [
        (transform(prose(rng, 6, lang)), lang)
        for lang in [*SYLLABLES] * 40
        for transform in (str, str.upper)
    ]
    rows.append((f"{prose(rng, 3000, 'north')} {prose(rng, 9000, 'south')}", "south"))
    rows.append(
        (
            f"{prose(rng, 3000, 'north')}{prose(rng, 200_000, 'east')}".replace(
                " ", ""
            ),
            "east",
        )
    )
    predictions = identify_languages(
        table(spark, rows, "text string, truth string"), models
    ).collect()
    assert models.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.truth and 0.9 < row.score <= 1 for row in predictions
    )


def test_unknown_language_scores_near_zero(spark, models):
    unknown_df = table(
        spark,
        enumerate(
            [
                "これは日本語の文章です",
                "Αυτό είναι ένα κείμενο",
                "qzx9f jjkqv zzyzx xkcd",
            ]
        ),
    )
    assert all(
        row.lang_pred in SYLLABLES and row.score < 0.01
        for row in identify_languages(unknown_df, models).collect()
    )


def test_texts_without_letters_are_undetermined(large_spark, models):
    predictions = identify_languages(
        table(large_spark, make_edge_case_documents(), DOCUMENTS_SCHEMA), models
    ).collect()
    assert Counter(row[:5] for row in predictions) == Counter(
        make_edge_case_documents()
    )
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and math.isfinite(row.score))
            if has_letters
            else row[5:] == ("und", 0)
        )


def test_scores_text_with_invalid_utf8(spark, models):
    malformed_df = spark.sql("SELECT concat('Ñación osado ', string(X'FFC3')) AS text")
    assert identify_languages(malformed_df, models).select("lang_pred").first() == (
        "south",
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = table(spark, [("some words", None)], "text string, lang string")
    assert identify_languages(docs, train_language_models(docs, VOCABULARY)).first()[
        2:
    ] == ("und", 0)


def test_duplicates_do_not_shrink_training_sample(spark):
    rng = random.Random(19)
    rows = [(prose(rng, 5), "north") for _ in range(40)]
    unique_df, skewed_df = (
        table(spark, data, "text string, lang string")
        for data in (rows, rows + rows[:1] * 20_000)
    )
    fitted = [
        train_language_models(docs, VOCABULARY, sample_texts=40, iterations=1)
        for docs in (unique_df, skewed_df)
    ]
    assert fitted[1].log_probabilities == pytest.approx(fitted[0].log_probabilities)
