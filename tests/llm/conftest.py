"""Fixtures providing directories of edge-case and empty corpus tables."""

import pytest

from tests.llm.made_up import DOCUMENTS_SCHEMA, make_edge_case_documents

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "Score lang_pred matches document lines place size n_removed_lines held_out shard carried_0 a.b".split()


def write_tables(spark, output_dir, tables):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema).coalesce(2)
        extra_columns = (f"'extra' AS `{column}`" for column in CONFLICTING_COLUMNS)
        df.selectExpr("*", *extra_columns).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    contaminated_text = next(
        text for doc_id, text, *_ in make_edge_case_documents() if doc_id == 100
    )
    tables = {
        "documents": make_edge_case_documents(),
        "labels": [(100, 1, 0), (100, 1, 0), (300, None, 1), (None, 1, None)],
        "benchmark": [(1, " ".join(contaminated_text.split()[10:30])), (None, None)],
        "pages": [
            (1, "http://a/", "<p>Text 🙂"),
            (1, "http://a/", "<p>Text 🙂"),
            (None, None, None),
        ],
        "embeddings": [(0, [1.0]), (0, [1.0]), (1, [2.0]), (100, None), (None, [1.0])],
    }
    return write_tables(spark, tmp_path_factory.mktemp("odd corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty corpus"), {})
