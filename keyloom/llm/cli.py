"""Command-line interface for text corpus jobs."""

from collections.abc import Sequence

from keyloom.commands import Job, build_parser, run_command
from keyloom.llm import jobs

_ARGUMENT_HELP = {
    "archives": "a WARC file, or a folder of them",
    "pages": "a Parquet table with page_id, url and html",
    "documents": "a Parquet table with doc_id and text, or another job's output",
    "labelled": "documents with a lang to learn from",
    "training": "documents to learn from",
    "benchmark": "a Parquet table with item_id and text",
    "labels": "a Parquet table with doc_id, quality and toxic",
    "part": "the column whose values are reported apart",
    "ledger": "the output of record-quality",
    "policy": "the version of the quality policy",
    "ratio": "how many times commoner a word must be than its variants",
    "embeddings": "a Parquet table with vec_id and embedding",
    "index": "the output of index-embeddings",
    "output": "where the result is published, replacing what was published there",
    "vocabulary": "a tiktoken rank file, if not the multilingual one in TOKENIZER_DIR",
    "threshold": "the least share of five-word shingles in common",
    "measure_recall": "also search by brute force, and report the recall",
    "weights": "NAME=WEIGHT for each value of the column source; others are left out",
    "budget": "the words of the mix, as a multiple of the input's",
    "max_epochs": "how often a document may be used",
}

JOBS: Sequence[Job] = (
    jobs.restore_revisits,
    jobs.extract_articles,
    jobs.label_languages,
    jobs.deduplicate_lines,
    jobs.deduplicate_passages,
    jobs.deduplicate_documents,
    jobs.decontaminate,
    jobs.score_documents,
    jobs.record_quality,
    jobs.judge_quality,
    jobs.audit_filters,
    jobs.group_spellings,
    jobs.index_embeddings,
    jobs.search_embeddings,
    jobs.mix_sources,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(
        "keyloom.llm",
        "Prepare text corpora for training language models.",
        JOBS,
        _ARGUMENT_HELP,
    )
    run_command(parser.parse_args(argv))
