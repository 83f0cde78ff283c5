"""Language identification with unigram models that marginalise over all segmentations.

Each language assigns a probability to every piece of a fixed public vocabulary. The likelihood of a text is the
sum over all its segmentations into those pieces, and the probabilities are fitted to that same sum by expectation
maximisation (Kudo, ACL 2018). The vocabulary itself is never trained.

Text is normalised to lowercase words, each prefixed with one space. No piece spans two words, so the sum factorises
and each distinct word in a batch is scored once. A background model with uniform piece probabilities is scored
alongside the languages, so that a text in an unknown language gets a score near zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.buffers import get_bytes_and_offsets, gather_spans
from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.piece_lattice import Lattice, Vocabulary
from keyloom.llm.words import (
    Words,
    split_by_weight,
    map_slices,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    sum_runs,
    slice_batches,
)
from keyloom.workspace import materialize

UNDETERMINED = "und"

# The model is shipped to every task and takes 200 kB per language with a vocabulary of 50,000 pieces.
MAX_LANGUAGES = 512

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 1e-3

# Longer words, as in scripts without spaces, are processed in segments of this length. Scoring carries the forward
# state across segments and is exact; training counts the pieces of each segment independently.
_SEGMENT_BYTES = 1024

# Size limits: bytes times languages per lattice, and distinct words times languages per score matrix.
_LATTICE_CELLS = 1 << 20
_SCORE_CELLS = 1 << 23


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models with one log prior and one ``log_probabilities`` column per language, background model last."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood per language, with the background model in the last column."""
        words = Words.of(texts)
        distinct = words.distinct()
        spellings = _normalize_words(distinct.spellings)
        batch_size = max(1, _SCORE_CELLS // max(len(spellings), 1))
        totals = []
        for start in range(0, len(self.languages) + 1, batch_size):
            columns = np.ascontiguousarray(
                self.log_probabilities[:, start : start + batch_size]
            )
            word_scores = _compute_word_likelihoods(spellings, self.vocabulary, columns)
            totals += [
                sum_runs(scores.take(distinct.codes), words.offsets)
                for scores in word_scores.T
            ]
        return np.column_stack(totals)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language ``lang_pred`` and its posterior probability ``score``."""
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letters.any():
            log_joint = (
                self.log_likelihoods(texts.filter(has_letters)) + self.log_priors
            )
            language_ids[has_letters] = log_joint[:, :-1].argmax(axis=1)
            scores[has_letters] = np.exp(
                log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_models(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    sample_texts: int = 2000,
    iterations: int = 3,
) -> LanguageModels:
    """Fit piece probabilities to the rows of ``labelled`` with non-null ``text`` and ``lang``.

    Each language is trained on a hash-based sample of about ``sample_texts`` distinct texts, or on all of them if it
    has no more than that. Texts are not truncated. Priors use row counts before sampling. Input with no valid rows
    produces a model with no languages.
    """
    texts = labelled.select(
        F.col("lang").cast("string").alias("lang"), F.col("text").alias("text")
    ).dropna()
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    language_stats = texts.groupBy("lang").agg(
        F.count("*").alias("n"),
        F.count_distinct(sample_key).alias("n_texts"),
        F.min(sample_key).alias("lowest"),
    )
    language_stats = language_stats.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # The background model is an extra language with one empty text, so its probabilities come only from smoothing.
    languages = [row.lang for row in language_stats]
    counts = np.array([*(row.n for row in language_stats), 1])
    log_probabilities = np.full(
        (len(vocabulary), len(counts)), -np.log(len(vocabulary)), np.float32
    )
    if languages:
        language_id = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast(
            "int"
        )
        cutoff = F.get(
            F.lit(
                [max(sample_texts / row.n_texts, row.lowest) for row in language_stats]
            ),
            language_id,
        )
        sample = (
            texts.filter(sample_key <= cutoff)
            .select(language_id.alias("language"), "text")
            .distinct()
        )
        word_counts = sample.mapInArrow(
            _count_words, "language int, word string, n long"
        )
        word_counts = materialize(
            word_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            log_probabilities = _run_em_step(word_counts, vocabulary, log_probabilities)
    return LanguageModels(
        vocabulary, languages, np.log(counts / counts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, predicted from the full ``text`` alone.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties
    are broken by language name. Returns one row per input row, including duplicates, without a shuffle. Existing
    columns with these two names are overwritten, and empty input produces empty output.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        return map_slices(texts, models.predict)

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    predictions = alias_passthrough_columns(docs, "text").withColumn(
        "verdict", predict_language.asNondeterministic()("text")
    )
    return restore_passthrough_columns(
        predictions.select("*", "verdict.*"), docs, "lang_pred", "score"
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and prefix it with a space. Invalid UTF-8 bytes are left unchanged."""
    try:
        lowered = pc.utf8_lower(words)
    except pa.ArrowInvalid:
        decoded = (
            word.decode(errors="surrogateescape")
            for word in words.cast(pa.large_binary()).to_pylist()
        )
        lowered = pa.array(
            [word.lower().encode(errors="surrogateescape") for word in decoded]
        ).view(pa.string())
    return pc.binary_replace_slice(lowered, 0, 0, " ")


def _compute_word_likelihoods(
    spellings: pa.Array, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm on words of any length, using lattices of bounded size.

    Each segment overlaps the previous one by the maximum piece length and resumes from the forward values there.
    """
    data, offsets = get_bytes_and_offsets(spellings)
    n_columns = log_probabilities.shape[1]
    overlap = vocabulary.longest
    segment_size = _SEGMENT_BYTES + overlap
    lengths = np.diff(offsets)
    totals = np.zeros((len(spellings), n_columns))
    for first, last in split_by_weight(
        np.minimum(lengths, segment_size), _LATTICE_CELLS // n_columns
    ):
        word_ids = np.arange(first, last)
        short_ids = word_ids[lengths[word_ids] <= segment_size]
        word_ids = word_ids[lengths[word_ids] > segment_size]
        if len(short_ids):
            lattice = Lattice(
                gather_spans(data, offsets[short_ids], offsets[short_ids + 1]),
                vocabulary,
            )
            totals[short_ids] = lattice.log_likelihoods(log_probabilities)
        starts = offsets[word_ids]
        states = np.zeros((len(word_ids), 1, n_columns))
        while len(word_ids):
            ends = np.minimum(starts + segment_size, offsets[word_ids + 1])
            lattice = Lattice(gather_spans(data, starts, ends), vocabulary)
            states = lattice.last_states(log_probabilities, states, overlap + 1)
            totals[word_ids], unfinished = states[:, -1], ends < offsets[word_ids + 1]
            word_ids = word_ids[unfinished]
            starts = ends[unfinished] - overlap
            states = states[unfinished]
    return totals


def _build_lattices(
    spellings: pa.Array, vocabulary: Vocabulary, n_languages: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Split words into segments and yield lattices of bounded size, each with the word index of its segments."""
    data, offsets = get_bytes_and_offsets(spellings)
    segment_counts = -(-np.diff(offsets) // _SEGMENT_BYTES)
    word_ids = offsets_to_run_ids(sizes_to_offsets(segment_counts))
    starts = offsets[word_ids] + _SEGMENT_BYTES * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    ends = np.minimum(starts + _SEGMENT_BYTES, offsets[word_ids + 1])
    for first, last in split_by_weight(ends - starts, _LATTICE_CELLS // n_languages):
        yield word_ids[first:last], Lattice(
            gather_spans(data, starts[first:last], ends[first:last]), vocabulary
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        distinct = words.distinct()
        language_ids = (
            batch["language"]
            .to_numpy()
            .astype(np.int64)[offsets_to_run_ids(words.offsets)]
        )
        pairs, counts = np.unique(
            language_ids << 32 | distinct.codes, return_counts=True
        )
        spellings = _normalize_words(distinct.spellings).take(pairs & 0xFFFFFFFF)
        yield pa.record_batch(
            {"language": (pairs >> 32).astype(np.int32), "word": spellings, "n": counts}
        )


def _run_em_step(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one expectation-maximisation step, collecting at most one row per language and piece to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language_id in pc.unique(batch["language"]):
                rows = batch.filter(pc.equal(batch["language"], language_id))
                for word_ids, lattice in _build_lattices(rows["word"], vocabulary, 1):
                    posteriors = lattice.arc_posteriors(
                        log_probabilities[:, language_id.as_py()].copy()
                    )
                    counts = np.bincount(
                        lattice.pieces,
                        posteriors * rows["n"].to_numpy()[word_ids[lattice.words]],
                    )
                    pieces = np.flatnonzero(counts)
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language_id, len(pieces)),
                            "piece": pieces,
                            "uses": counts[pieces],
                        }
                    )

    expected_counts = word_counts.mapInArrow(
        compute_expected_counts, "language int, piece long, uses double"
    )
    totals = (
        expected_counts.groupBy("language", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(log_probabilities.shape)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    smoothed = (1 - _SMOOTHING) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _SMOOTHING / len(vocabulary)
    return np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
