"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate, then mix sources.

Each stage takes a session, the previous stage's output, and the table directory. All but the last preserve their
input columns, regardless of column names. Duplicate rows, null ids, very long texts and empty tables are handled
as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from keyloom.llm.decontamination import find_contamination
from keyloom.llm.jaccard_join import drop_near_duplicates
from keyloom.llm.language_id import identify_languages, train_language_models
from keyloom.llm.line_dedup import remove_repeated_chunks
from keyloom.llm.piece_lattice import Vocabulary
from keyloom.llm.queries import read_table, plan_standard_mix
from keyloom.llm.words import WORD_PATTERN
from keyloom.operators.skew import lookup_join, prefilter_by_keys
from keyloom.workspace import allocate_scratch_path, scratch_run, write_aside

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or cannot be confidently assigned a known language.

    The models are trained on documents with a ``lang`` label. If there are none, any text containing a letter is kept.
    """
    models = train_language_models(docs, Vocabulary.from_ranks())
    if not models.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(alias_passthrough_columns(docs, "text"), models)
    return restore_passthrough_columns(
        scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, drop documents left with no words as a result, and update ``n_chars``."""
    deduped_df = remove_repeated_chunks(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    is_unchanged = F.col("n_removed_lines") == 0
    if "n_chars" in deduped_df.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    return restore_passthrough_columns(
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Line deduplication can reduce a near duplicate to a fragment that no longer resembles its original. Documents
    with removed lines are therefore compared using both their current text and their text in the ``documents`` table.
    """
    return drop_near_duplicates(
        docs,
        other_versions=_get_original_texts(
            docs, read_table(spark, sf_dir, "documents")
        ),
    )


def _get_original_texts(docs: DataFrame, original_df: DataFrame) -> DataFrame:
    """Return the original ``text`` of documents with removed lines. Text from ``docs`` is shuffled only as hashes."""
    text_hash = F.xxhash64("text")
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    current_hashes_df = docs.select(
        "doc_id", text_hash.alias("text_hash"), line_hashes.alias("lines")
    ).distinct()
    original_hashes_df = original_df.select(
        "doc_id", text_hash.alias("text_hash")
    ).distinct()
    changed_df = write_aside(
        current_hashes_df.join(original_hashes_df, ["doc_id", "text_hash"], "left_anti")
    )
    # Prefilter on ids alone, which can still be broadcast when the line hashes are far too large.
    candidates_df = prefilter_by_keys(
        original_df.select("doc_id", "text"),
        write_aside(changed_df.select("doc_id")),
        "doc_id",
    )
    versions_df = lookup_join(candidates_df, changed_df, ["doc_id"], "inner")
    return write_aside(
        versions_df.filter(F.size(F.array_except("lines", line_hashes)) == 0).drop(
            "lines"
        )
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    annotated_df = find_contamination(
        alias_passthrough_columns(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return restore_passthrough_columns(
        annotated_df.filter(F.size("matches") == 0), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the standard mix: one row per document occurrence, with its ``epoch``, ``shard`` and ``position``."""
    return plan_standard_mix(docs).rows()


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared scratch storage and read back, and its intermediate data is cleaned up.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = allocate_scratch_path(spark)
        with scratch_run():
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(output_path)
        docs = spark.read.schema(output_df.schema).parquet(output_path)
    return docs
