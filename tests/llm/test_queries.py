"""Tests for the predefined corpus queries on sample, edge-case and empty tables."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.decontamination import find_contamination
from keyloom.llm.language_model import score_texts, train_language_model
from keyloom.llm.line_dedup import remove_repeated_chunks
from keyloom.llm.substring_dedup import remove_repeated_passages
from keyloom.workspace import write_aside
from tests.helpers import collect_sorted_rows
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.llm.made_up import make_edge_case_documents

EXPECTED_SCHEMAS = {
    "deduplicated_lines": "doc_id bigint, text string, n_lines bigint, n_removed_lines bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, shards array<int>",
    "near_duplicate_components": "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint",
    "near_duplicate_groups": "doc_id bigint, n_shingles bigint, component_id bigint",
    "benchmark_contamination": "doc_id bigint, contaminated boolean, item_ids array<bigint>, containment double",
    "repeated_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "predicted_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "nearest_embeddings": "query_id bigint, rank int, vec_id bigint, score double",
    "page_articles": "page_id bigint, url string, text string, n_chars bigint",
    "language_model_scores": (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    "filter_interactions": (
        "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
        "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
    ),
    "quality_verdicts": (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, broken_rules string"
    ),
}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_handles_edge_case_and_empty_tables(
    large_spark, odd_corpus, empty_corpus, name
):
    n_rows = {
        "nearest_embeddings": 1,
        "page_articles": 3,
        "filter_interactions": 2400,
    }.get(name, len(make_edge_case_documents()))
    for folder, expected_rows in ((odd_corpus, n_rows), (empty_corpus, 0)):
        result_df = getattr(queries, name)(large_spark, folder)
        rows = result_df.collect()
        assert (", ".join(map(" ".join, result_df.dtypes)), len(rows)) == (
            EXPECTED_SCHEMAS[name],
            expected_rows,
        )
        computed_columns = [
            column
            for column in result_df.columns
            if not column.endswith(("id", "url", "text"))
        ]
        assert all(
            row[column] is not None for row in rows for column in computed_columns
        )


@pytest.mark.parametrize(
    "name",
    [name for name in EXPECTED_SCHEMAS if hasattr(queries, f"{name.upper()}_SQL")],
)
def test_exact_results_match_reference_sql(spark, sample_folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark"):
            connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL")).fetchall()
    assert collect_sorted_rows(getattr(queries, name)(spark, sample_folder)) == sorted(
        expected
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_folder):
    predictions_df = write_aside(queries.predicted_languages(spark, sample_folder))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out in collect_sorted_rows(
            predictions_df, "doc_id", "held_out"
        )
    )
    held_out_df = predictions_df.filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, sample_folder, "documents"), "doc_id"
    )
    assert labelled_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] >= 0.95


def test_network_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_folder
):
    scored_df = write_aside(queries.language_model_scores(spark, sample_folder))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 7 == 2)
        for doc_id, held_out in collect_sorted_rows(scored_df, "doc_id", "held_out")
    )
    held_out_df = scored_df.filter("held_out")
    assert held_out_df.agg(F.sum("score") / F.sum("base_score")).first()[0] < 0.97


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_chunks,
        remove_repeated_passages,
        lambda docs: find_contamination(
            docs, docs.selectExpr("doc_id AS item_id", "text")
        ),
        lambda docs: score_texts(docs, train_language_model(docs)),
    ],
    ids=["chunks", "passages", "contamination", "scores"],
)
def test_extra_columns_pass_through_unless_overwritten_by_output(
    spark, odd_corpus, operator
):
    result_df = operator(queries.read_table(spark, odd_corpus, "documents"))
    passthrough_columns = [
        f"`{name}`"
        for name, dtype in result_df.dtypes
        if name in CONFLICTING_COLUMNS and dtype == "string"
    ]
    assert (
        len(set(map(str.lower, result_df.columns))) == len(result_df.columns)
        and len(passthrough_columns) >= len(CONFLICTING_COLUMNS) - 1
    )
    assert set(result_df.select(passthrough_columns).collect()) == {
        ("extra",) * len(passthrough_columns)
    }
