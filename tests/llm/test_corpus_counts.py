"""Tests for word tokenization and corpus-wide key counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from keyloom.llm import corpus_counts
from keyloom.llm.words import Words, split_by_weight
from tests.llm.made_up import prose, get_shingles, table, words_of

TEXTS = st.lists(st.none() | st.text("aAbÉ \t\n\x0b\x1c ", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_shingles_match_reference(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], fold_case=True)
    hashes, offsets = words.shingle_sets(3)
    distinct = words.distinct()
    decoded_words = distinct.spellings.take(distinct.codes).to_pylist()
    assert [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [words_of(text, fold_case=True) for text in texts]
    assert np.diff(offsets).tolist() == [len(get_shingles(text, 3)) for text in texts]
    assert len(set(hashes)) == len(
        set().union(*(get_shingles(text, 3) for text in texts))
    )


def test_word_hash_depends_on_every_byte_and_length():
    tokens = {
        "\0" * left + char + "\0" * right
        for left in range(80)
        for char in "\0aé"
        for right in range(80)
    }
    words = Words.of(pa.array([" ".join(tokens), "\n".join(sorted(tokens))]))
    assert Counter(Counter(words.hashes.tolist()).values()) == {2: len(tokens)}


def test_split_by_weight_bounds_chunk_weight_excluding_first_item():
    weights = np.array([3, 50, 1, 4, 4, 4, 0, 9])
    chunks = list(split_by_weight(weights, 10))
    assert [index for start, end in chunks for index in range(start, end)] == list(
        range(8)
    )
    assert all(weights[start + 1 : end].sum() < 10 for start, end in chunks)


@pytest.mark.parametrize("fan_out_bits", [12, 1], ids=["direct", "through relays"])
def test_every_batch_receives_corpus_counts_despite_task_failures(
    large_spark, monkeypatch, fan_out_bits
):
    def extract_keys(batch):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("executor lost")
        return Words.of(batch["text"]).hashes

    def attach_counts(batch, lookup_counts):
        words = Words.of(batch["text"])
        return pa.record_batch(
            {"word": words.spellings, "n": lookup_counts(words.hashes)}
        )

    monkeypatch.setattr(corpus_counts, "FAN_OUT_BITS", fan_out_bits)
    rng = random.Random(0)
    texts = [None] * 8 + [f"hot {prose(rng, 20)} hot" for _ in range(60)]
    expected_counts = Counter(word for text in texts for word in words_of(text))
    counts_df = corpus_counts.map_with_counts(
        table(large_spark, enumerate(texts)),
        extract_keys,
        attach_counts,
        "word string, n long",
    )
    assert Counter(map(tuple, counts_df.collect())) == {
        (word, n): n for word, n in expected_counts.items()
    }
