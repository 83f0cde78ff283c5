"""Tests for which input documents each corpus pipeline stage retains."""

import random
from collections import Counter

import corpus_pipeline
from keyloom.llm.queries import read_table
from keyloom.workspace import write_aside
from tests.llm.conftest import CONFLICTING_COLUMNS, write_tables
from tests.llm.made_up import (
    apply_random_edits,
    make_edge_case_documents,
    prose,
    words_of,
)


def get_dropped_ids_and_mix_input(spark, data_dir):
    """Run the stages before source mixing and return the ids dropped per stage and the remaining documents."""
    docs_df, dropped_ids = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_aside(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        before, after = (
            Counter(row.doc_id for row in df.select("doc_id").collect())
            for df in (docs_df, output_df)
        )
        assert after <= before
        docs_df, dropped_ids[name] = output_df, before - after
    return dropped_ids, docs_df


def test_injected_documents_are_dropped_at_expected_stage(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = ["\n".join(prose(rng, 15) for _ in range(12)) for _ in range(40)]
    benchmark_text = prose(rng, 25)
    injected = {
        49: "これは日本語の文章です",
        50: "1234 5678",
        51: clean_texts[1],
        52: apply_random_edits(rng, clean_texts[2].replace("\n", " "), 2),
        53: f"{prose(rng, 500)} {benchmark_text}",
        54: f"{prose(rng, 200)}\n{clean_texts[3]}",
    }
    texts = dict(enumerate(clean_texts)) | injected
    rows = [
        (n, text, None if n in injected else "north", f"source {n % 3}", len(text))
        for n, text in texts.items()
    ]
    data_dir = write_tables(
        spark, tmp_path, {"documents": rows, "benchmark": [(1, benchmark_text)]}
    )
    dropped_ids, docs_df = get_dropped_ids_and_mix_input(spark, data_dir)
    assert [sorted(ids) for ids in dropped_ids.values()] == [[49, 50], [51], [52], [53]]
    docs = {row.doc_id: row for row in docs_df.collect()}
    assert [docs[n].text for n in range(40)] == clean_texts and len(
        docs[54].text
    ) == docs[54].n_chars < len(injected[54])

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(row.text == docs[row.doc_id].text for row in mixed_rows)
    word_counts = [
        sum(len(words_of(row.text)) for row in rows)
        for rows in (mixed_rows, docs.values())
    ]
    assert 1.45 < word_counts[0] / word_counts[1] < 1.55


def test_multiline_near_duplicates_leave_no_fragments(spark, tmp_path):
    rng = random.Random(20)
    originals = [" \n".join(prose(rng, 60) for _ in range(12)) for _ in range(30)]
    texts = [
        *originals,
        *(apply_random_edits(rng, text, 1) for text in originals),
        f"{prose(rng, 900)}\n{originals[0]}",
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        {"documents": [(n, text, None, None, 0) for n, text in enumerate(texts)]},
    )
    line_deduped_df = write_aside(
        corpus_pipeline.remove_repeated_lines(
            spark, read_table(spark, data_dir, "documents"), data_dir
        )
    )
    assert line_deduped_df.filter("n_chars > 0").count() > 25
    deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, line_deduped_df, data_dir
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [*range(30), 60]


def test_handles_edge_case_rows_and_conflicting_columns(large_spark, odd_corpus):
    dropped_ids, docs_df = get_dropped_ids_and_mix_input(large_spark, odd_corpus)
    non_alpha_ids = Counter(
        row[0]
        for row in make_edge_case_documents()
        if not any(map(str.isalpha, row[1] or ""))
    )
    assert list(dropped_ids.values()) == [
        non_alpha_ids,
        {301: 1},
        {3: 1, 300: 1},
        {100: 1},
    ]
    assert set(
        docs_df.select([f"`{name}`" for name in CONFLICTING_COLUMNS]).collect()
    ) == {("extra",) * len(CONFLICTING_COLUMNS)}
    assert (
        corpus_pipeline.mix_sources(large_spark, docs_df, odd_corpus).count()
        >= docs_df.count()
    )


def test_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
