"""Score texts with a log-bilinear language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by one end token. The most frequent words and the end
token get dedicated symbols. Every other word maps to a suffix bucket symbol and shares that symbol's probability
with the rest of the bucket, in proportion to its add-one smoothed corpus count. All unseen words map to a single
unknown symbol. For any context, the probabilities of the full vocabulary and the unknown symbol therefore sum to one.

Training uses every token. Each task trains a copy of the network on its own partition, and Spark averages the
copies several times per epoch (iterative parameter mixing). The vocabulary stays in a DataFrame, so it can be any size.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.buffers import get_bytes_and_offsets
from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.corpus_counts import CountLookup, map_with_counts
from keyloom.llm.log_bilinear import LogBilinear
from keyloom.llm.words import DistinctWords, Words, sum_runs, slice_batches
from keyloom.operators.skew import shuffle_width
from keyloom.workspace import write_aside

_SUFFIX_BUCKETS = 251
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class Lexicon:
    """A network's symbols, most frequent first. ``masses`` holds each symbol's total add-one smoothed count."""

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        suffix_masses: np.ndarray,
        n_texts: int,
    ):
        key_order = np.argsort(keys)
        suffixes = np.flatnonzero(suffix_masses)
        masses = np.concatenate(
            [
                counts[key_order] + 1,
                suffix_masses[suffixes],
                [n_texts + 1] * (n_texts > 0),
                [1],
            ]
        )
        frequency_order = np.argsort(-masses, kind="stable")
        symbols = np.argsort(frequency_order)
        self.masses = masses[frequency_order].astype(np.float64)
        self.unknown = symbols[-1]
        self.end = symbols[-2 if n_texts else -1]
        self._keys = keys[key_order]
        self._word_symbols = symbols[: len(keys)]
        self._ending_symbols = np.full(_SUFFIX_BUCKETS, self.unknown)
        self._ending_symbols[suffixes] = symbols[len(keys) : len(keys) + len(suffixes)]

    def symbols(self, words: DistinctWords) -> np.ndarray:
        """Return the symbol ID for each word occurrence in the texts."""
        symbols = self._ending_symbols[_hash_suffixes(words)]
        indices = np.searchsorted(self._keys, words.hashes)
        matched = np.flatnonzero(indices < len(self._keys))
        matched = matched[self._keys[indices[matched]] == words.hashes[matched]]
        symbols[matched] = self._word_symbols[indices[matched]]
        return symbols[words.codes]


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` with its ``lexicon``, ``word_counts`` (``key``, ``n``) and corpus size statistics."""

    network: LogBilinear
    lexicon: Lexicon
    word_counts: DataFrame
    n_texts: int
    n_tokens: int


def train_language_model(
    docs: DataFrame,
    own_symbols: int = 4096,
    dimensions: int = 16,
    context_size: int = 3,
    epochs: int = 1,
    rounds_per_epoch: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Count the words in the ``text`` column and train a network on the full corpus.

    At most ``own_symbols`` words get dedicated embeddings, which bounds the data collected and sent to tasks. Null
    texts are treated as empty, duplicate rows count each time, and empty input yields a model with no vocabulary.
    Training is deterministic for the same data and partitioning.
    """
    texts = docs.select(F.col("text").alias("text"))
    batch_counts = texts.mapInArrow(_count_words, "key long, ending long, n long")
    word_counts = write_aside(
        batch_counts.groupBy("key").agg(
            F.min("ending").alias("ending"), F.sum("n").alias("n")
        )
    )
    top_words = word_counts.orderBy(F.desc("n"), "key").limit(own_symbols).toArrow()
    keys, suffixes, counts = (
        top_words[name].to_numpy() for name in ("key", "ending", "n")
    )
    suffix_masses = np.zeros(_SUFFIX_BUCKETS, np.int64)
    n_texts = texts.count()
    suffix_stats = word_counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    for suffix, n_tokens, n_distinct in suffix_stats:
        suffix_masses[suffix] = n_tokens + n_distinct
    np.subtract.at(suffix_masses, suffixes, counts + 1)
    lexicon = Lexicon(keys.view(np.uint64), counts, suffix_masses, n_texts)
    network = LogBilinear(lexicon.masses, dimensions, context_size, seed)
    grad_squares = np.ones_like(network.parameters)
    for epoch, shard_id in np.ndindex(epochs, rounds_per_epoch):
        shard = texts.filter(
            F.pmod(F.xxhash64(F.lit(seed + epoch), "text"), F.lit(rounds_per_epoch))
            == shard_id
        )
        network.parameters, grad_squares = _train_and_average(
            shard, network, lexicon, grad_squares, [seed, epoch, shard_id]
        )
    return LanguageModel(
        network,
        lexicon,
        word_counts,
        n_texts,
        n_texts + sum(count for _, count, _ in suffix_stats),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the full ``text``), ``n_tokens``, ``n_known`` and ``base_score``.

    ``n_known`` counts the tokens seen in training, and ``base_score`` is the log10 probability under an add-one
    smoothed unigram model. A null or empty text is scored as just the end token. Returns one row per input row,
    including duplicates, so empty input yields empty output. Existing columns with these four names are overwritten.
    """
    network = model.network
    lexicon = model.lexicon
    n_texts = model.n_texts
    aliased = alias_passthrough_columns(docs, "text")
    scores_schema = StructType.fromDDL(_SCORES_SCHEMA)

    def get_word_keys(batch: pa.RecordBatch) -> np.ndarray:
        return Words.of(batch["text"], fold_case=True).distinct().hashes

    def score_batch(
        batch: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        words = Words.of(batch["text"], fold_case=True)
        distinct = words.distinct()
        counts = _insert_end_tokens(
            words, lookup_counts(distinct.hashes)[distinct.codes], n_texts
        )
        contexts, targets = _build_examples(
            words, lexicon.symbols(distinct), lexicon, network
        )
        targets = np.where(counts > 0, targets, lexicon.unknown)
        offsets = words.offsets + np.arange(len(words.offsets))
        log_masses = sum_runs(np.log10(counts + 1.0), offsets)
        log_ratios = (
            network.log_probabilities(contexts, targets) / np.log(10)
            - np.log10(lexicon.masses)[targets]
        )
        scores = [
            np.diff(offsets),
            sum_runs(counts > 0, offsets),
            log_masses - np.diff(offsets) * np.log10(lexicon.masses.sum()),
            log_masses + sum_runs(log_ratios, offsets),
        ]
        return pa.record_batch(
            [*batch.columns, *scores], [*batch.column_names, *scores_schema.names]
        )

    schema = StructType(aliased.schema.fields + scores_schema.fields)
    return restore_passthrough_columns(
        map_with_counts(aliased, get_word_keys, score_batch, schema, model.word_counts),
        docs,
        *scores_schema.names
    )


def _hash_suffixes(words: DistinctWords) -> np.ndarray:
    """Hash the last two bytes of each distinct word into a suffix bucket."""
    data, offsets = get_bytes_and_offsets(words.spellings)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (prev_byte.astype(np.int64) * 37 + last_byte) % _SUFFIX_BUCKETS


def _insert_end_tokens(
    words: Words, word_values: np.ndarray, end_value: int
) -> np.ndarray:
    return np.insert(word_values, words.offsets[1:], end_value)


def _build_examples(
    words: Words, symbols: np.ndarray, lexicon: Lexicon, network: LogBilinear
) -> tuple[np.ndarray, ...]:
    """Return each token's context (the preceding symbols in its text, nearest first) and target symbol."""
    tokens = _insert_end_tokens(words, symbols, lexicon.end)
    text_starts = words.offsets[:-1] + np.arange(len(words.counts))
    contexts = np.empty((len(tokens), network.context), np.int32)
    shifted = tokens
    for distance in range(network.context):
        shifted = np.roll(shifted, 1)
        shifted[text_starts] = network.start
        contexts[:, distance] = shifted
    return contexts, tokens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], fold_case=True).distinct()
        keys = words.hashes.view(np.int64)
        yield pa.record_batch(
            {
                "key": keys,
                "ending": _hash_suffixes(words),
                "n": np.bincount(words.codes),
            }
        )


def _train_and_average(
    texts: DataFrame,
    network: LogBilinear,
    lexicon: Lexicon,
    grad_squares: np.ndarray,
    seeds: list[int],
) -> list[np.ndarray]:
    """Train one replica per partition and average the parameters and squared gradients, weighted by token count.

    Each task's state is split into stripes that are averaged separately, so no single node receives every full replica.
    """
    n_stripes = shuffle_width(texts)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, replica, local_grad_squares, n_tokens = (
            TaskContext.get().partitionId(),
            copy.deepcopy(network),
            grad_squares.copy(),
            0,
        )
        rng = np.random.default_rng([*seeds, partition_id])
        for batch in slice_batches(batches):
            words = Words.of(batch["text"], fold_case=True)
            contexts, targets = _build_examples(
                words, lexicon.symbols(words.distinct()), lexicon, replica
            )
            replica.fit(contexts, targets, local_grad_squares, rng)
            n_tokens += len(targets)
        if n_tokens:
            stripes = np.array_split(
                np.append(replica.parameters, local_grad_squares), n_stripes
            )
            rows = [
                {
                    "stripe": stripe_id,
                    "task": partition_id,
                    "tokens": n_tokens,
                    "state": stripe.tobytes(),
                }
                for stripe_id, stripe in enumerate(stripes)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def average_stripe(replicas: pa.Table) -> pa.Table:
        replicas = replicas.sort_by("task")
        states = np.stack(
            [
                np.frombuffer(state, np.float32)
                for state in replicas["state"].to_pylist()
            ]
        )
        mean = np.average(states, axis=0, weights=replicas["tokens"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"stripe": replicas["stripe"][:1], "state": [mean.tobytes()]})

    replicas = texts.mapInArrow(
        train_partition, "stripe long, task long, tokens long, state binary"
    )
    stripes = sorted(
        replicas.groupBy("stripe")
        .applyInArrow(average_stripe, "stripe long, state binary")
        .collect()
    )
    if not stripes:
        return [network.parameters, grad_squares]
    return np.split(
        np.concatenate([np.frombuffer(row.state, np.float32) for row in stripes]), 2
    )
