"""Tests for the language model: exact token counts, normalized probabilities and gains on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm.language_model import score_texts, train_language_model
from keyloom.llm.log_bilinear import LogBilinear
from keyloom.llm.words import Words
from tests.llm.made_up import make_edge_case_documents, table, words_of

END = None


def make_cyclic_texts(seed, count):
    """Yield synthetic texts whose words follow a fixed cycle, with occasional rare words as noise."""
    rng = random.Random(seed)
    for _ in range(count):
        start = rng.randrange(30)
        yield " ".join(
            (
                f"W{(start + n) % 30}"
                if rng.random() < 0.95
                else f"rare{rng.randrange(500)}"
            )
            for n in range(200)
        )


def random_network():
    network = LogBilinear(np.arange(23.0, 0, -1), dimensions=4, context=2, seed=0)
    network.parameters += (
        np.random.default_rng(1)
        .normal(0, 0.5, len(network.parameters))
        .astype(np.float32)
    )
    return network


@pytest.fixture(scope="module")
def training():
    return [*make_cyclic_texts(0, 300), None, "", "Ünï one"]


@pytest.fixture(scope="module")
def model(large_spark, training):
    return train_language_model(
        table(large_spark, enumerate(training)), own_symbols=40, epochs=2
    )


def test_network_probabilities_sum_to_one_for_any_context():
    network = random_network()
    for context in ([0, 5], [22, network.start]):
        log_probs = network.log_probabilities(np.tile(context, (23, 1)), np.arange(23))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_frequent_symbols_are_assigned_to_small_classes():
    masses = 1 / np.arange(1, 4097)
    classes = LogBilinear(masses, dimensions=2, context=1, seed=0).classes
    sizes = np.bincount(classes)
    cost_of_equal_classes = 64 + 64
    assert (
        len(sizes) + np.average(sizes[classes], weights=masses)
        < 0.7 * cost_of_equal_classes
    )


def test_noise_contrastive_training_recovers_distribution():
    rng = np.random.default_rng(2)
    true_probs = np.array([[0.7, 0.1, 0.1, 0.05, 0.05], [0.05, 0.15, 0.2, 0.1, 0.5]])
    contexts = np.repeat([[0], [1]], 200_000, axis=0)
    targets = np.concatenate([rng.choice(5, 200_000, p=row) for row in true_probs])
    network = LogBilinear(np.ones(5), dimensions=4, context=1, seed=0)
    network.fit(contexts, targets, np.ones_like(network.parameters), rng)
    log_probs = network.log_probabilities(
        np.repeat([[0], [1]], 5, axis=0), np.tile(np.arange(5), 2)
    )
    assert np.exp(log_probs) == pytest.approx(true_probs.ravel(), abs=0.02)


def test_counts_and_base_scores_match_brute_force(large_spark, model, training):
    counts = Counter(
        token for text in training for token in [*words_of(text, fold_case=True), END]
    )
    rows = [
        *(row[:2] for row in make_edge_case_documents()),
        *enumerate(make_cyclic_texts(1, 5), 1000),
    ]
    scored = score_texts(table(large_spark, rows), model).collect()
    assert model.n_tokens == counts.total() and Counter(
        row[:2] for row in scored
    ) == Counter(rows)
    for row in scored:
        token_counts = [
            counts[token] for token in [*words_of(row.text, fold_case=True), END]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (counts.total() + len(counts) + 1))
                for n in token_counts
            )
        )
        assert -math.inf < row.score < 0


def compute_reference_score(text, model, counts):
    network = model.network
    lexicon = model.lexicon
    total = 0
    inputs, positions, outputs, biases = network._parts(network.parameters)
    context = [network.start] * network.context
    for token in [*words_of(text, fold_case=True), END]:
        symbol = (
            lexicon.end
            if token is END
            else lexicon.symbols(Words.of(pa.array([token])).distinct())[0]
        )
        target = symbol if counts[token] else lexicon.unknown
        prediction = sum(
            inputs[context_symbol] * scale
            for context_symbol, scale in zip(context, positions)
        )
        symbol_exp, class_exp = np.split(
            np.exp(outputs @ prediction.astype(float) + biases), [network.n_symbols]
        )
        class_id = network.classes[target]
        prob = (
            class_exp[class_id]
            / class_exp.sum()
            * symbol_exp[target]
            / symbol_exp[network.classes == class_id].sum()
        )
        total += math.log10(prob * (counts[token] + 1) / lexicon.masses[target])
        context = [symbol, *context[:-1]]
    return total


def test_trained_scores_match_per_token_softmax(large_spark, model, training):
    counts = Counter(
        token for text in training for token in [*words_of(text, fold_case=True), END]
    )
    texts = [*make_cyclic_texts(4, 3), None, "w1", "never seen W2 w3 Ünï"]
    for row in score_texts(table(large_spark, enumerate(texts)), model).collect():
        assert row.score == pytest.approx(
            compute_reference_score(row.text, model, counts), rel=1e-4
        )


def test_untrained_network_matches_unigram_model(spark, training):
    untrained = train_language_model(
        table(spark, enumerate(training)), own_symbols=10, epochs=0
    )
    scored = score_texts(
        table(spark, enumerate([*make_cyclic_texts(1, 5), "never seen", None])),
        untrained,
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [row.base_score for row in scored], rel=1e-5
    )


def test_word_order_is_learned(large_spark, model):
    (text,) = make_cyclic_texts(2, 1)
    shuffled_text = " ".join(random.Random(3).sample(text.split(), 200))
    ordered, shuffled, duplicate = (
        score_texts(table(large_spark, enumerate([text, shuffled_text, text])), model)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered.base_score == pytest.approx(
        shuffled.base_score
    ) and ordered.score == pytest.approx(duplicate.score)
    assert (
        ordered.score > 0.5 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scored_df = score_texts(
        table(spark, [(1, "two words")]), train_language_model(table(spark, []))
    )
    assert scored_df.first()[2:] == (3, 0, 0, 0)
