"""Jobs that apply one corpus operator to stored data, publish the result and report metrics.

Each input is a Parquet table or the output of another job, so jobs can be chained and a failed pipeline can resume
from the failed step. See each operator for how it handles nulls, duplicates and column name collisions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import quality_rules
from keyloom.llm.decontamination import find_contamination
from keyloom.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filter_orders,
    compute_failure_masks,
)
from keyloom.llm.html_extraction import extract_main_text
from keyloom.llm.jaccard_join import drop_near_duplicates
from keyloom.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_models,
)
from keyloom.llm.language_model import score_texts, train_language_model
from keyloom.llm.line_dedup import remove_repeated_chunks
from keyloom.llm.mixing import named_weights, plan_mix
from keyloom.llm.neighbours import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    compute_recall,
)
from keyloom.llm.piece_lattice import Vocabulary
from keyloom.llm.revisits import resolve_revisits
from keyloom.llm.spelling_variants import group_variants, extract_letter_runs
from keyloom.llm.substring_dedup import remove_repeated_passages
from keyloom.llm.warc import read_warc
from keyloom.operators.skew import spread_for_parsing
from keyloom.sources.filesystem import escape_glob
from keyloom.sources.snapshots import publish, resolve_location


def restore_revisits(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Populate a crawl's "not modified" revisit records with the payload and headers of the referenced response."""
    revisits = resolve_revisits(read_warc(spark, archives))
    return _publish_with_metrics(
        revisits, output, "revisits", resolved="count_if(outcome = 'resolved')"
    )


def extract_articles(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Convert web pages to documents containing the page id, URL and main text."""
    articles = extract_main_text(
        _read_dataset(spark, pages, "pages").select("page_id", "url", "html")
    )
    return _publish_with_metrics(
        articles.selectExpr("page_id AS doc_id", "url", "text"),
        output,
        empty="count_if(text = '')",
    )


def label_languages(
    spark: SparkSession,
    documents: str,
    labelled: str,
    output: str,
    vocabulary: str = "",
) -> DataFrame:
    """Add each document's predicted language ``lang_pred`` and its probability ``score``."""
    models = train_language_models(
        _read_dataset(spark, labelled), Vocabulary.from_ranks(vocabulary)
    )
    predictions = identify_languages(_read_dataset(spark, documents), models)
    return _publish_with_metrics(
        predictions, output, undetermined=f"count_if(lang_pred = '{UNDETERMINED}')"
    )


def deduplicate_lines(
    spark: SparkSession, documents: str, output: str, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate chunks of lines."""
    deduped = remove_repeated_chunks(_read_dataset(spark, documents), keep_first)
    return _publish_with_metrics(
        deduped, output, lines="sum(n_lines)", removed_lines="sum(n_removed_lines)"
    )


def deduplicate_passages(
    spark: SparkSession, documents: str, output: str, window_words: int = 35
) -> DataFrame:
    """Remove every occurrence of each duplicated passage."""
    deduped = remove_repeated_passages(_read_dataset(spark, documents), window_words)
    return _publish_with_metrics(
        deduped, output, words="sum(n_words)", removed_words="sum(n_removed)"
    )


def deduplicate_documents(
    spark: SparkSession, documents: str, output: str, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return _publish_with_metrics(
        drop_near_duplicates(_read_dataset(spark, documents), threshold), output
    )


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    threshold: float = 0.8,
) -> DataFrame:
    """Filter out documents that contain a benchmark item.

    Removed documents are written to the ``contaminated`` dataset with their ``matches``.
    """
    annotated = find_contamination(
        _read_dataset(spark, documents),
        _read_dataset(spark, benchmark, "benchmark"),
        threshold,
    )
    with publish(spark, output) as draft:
        annotated = draft.cached(annotated)
        contaminated = draft.write_table(
            "contaminated", annotated.filter("size(matches) > 0")
        )
        clean = draft.write_table(
            "documents", annotated.filter("size(matches) = 0").drop("matches")
        )
        draft.report(documents=clean.count(), contaminated=contaminated.count())
    return clean


def score_documents(
    spark: SparkSession, documents: str, training: str, output: str, epochs: int = 1
) -> DataFrame:
    """Add each document's log10 probability ``score`` under a language model fitted to the training texts."""
    model = train_language_model(_read_dataset(spark, training), epochs=epochs)
    scored = score_texts(_read_dataset(spark, documents), model)
    return _publish_with_metrics(
        scored, output, perplexity="pow(10, -sum(score) / sum(n_tokens))"
    )


def record_quality(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Record each document's quality metrics and rule violations in a ledger that any policy can be applied to."""
    return _publish_with_metrics(
        quality_rules.build_ledger(_read_dataset(spark, documents)),
        output,
        flawless="count_if(failures = 0)",
    )


def judge_quality(
    spark: SparkSession,
    ledger: str,
    output: str,
    policy: int = quality_rules.STANDARD_POLICY.version,
) -> DataFrame:
    """Filter a quality ledger to the documents accepted by the given policy version.

    Also writes the datasets ``rejected`` (metrics and reasons for rejected documents), ``ablations`` (the impact of
    each rule) and ``changes`` (differences from the previous policy version).
    """
    if policy not in quality_rules.POLICIES:
        raise ValueError(
            f"Unknown policy {policy}; choose from {sorted(quality_rules.POLICIES)}"
        )
    entries = _read_dataset(spark, ledger)
    active_policy = quality_rules.POLICIES[policy]
    evaluated = quality_rules.apply_policy(entries, active_policy)
    changes = quality_rules.compare_policies(
        entries, quality_rules.POLICIES.get(policy - 1, active_policy), active_policy
    )
    with publish(spark, output) as draft:
        draft.alongside(
            draft.write_table,
            "ablations",
            quality_rules.ablate_rules(entries, active_policy),
        )
        draft.alongside(draft.write_table, "changes", changes)
        rejected = draft.write_table(
            "rejected", evaluated.filter("NOT kept").drop("text", "kept")
        )
        accepted = draft.write_table("documents", evaluated.filter("kept").drop("kept"))
        draft.report(
            policy=policy, documents=accepted.count(), rejected=rejected.count()
        )
    return accepted


def audit_filters(
    spark: SparkSession,
    documents: str,
    output: str,
    labels: str = "",
    part: str = "lang",
) -> DataFrame:
    """Report what the standard filters would keep and drop at each step of every possible filter order."""
    masks = compute_failure_masks(
        _read_dataset(spark, documents), STANDARD_FILTERS, part
    )
    audit = audit_filter_orders(
        masks,
        STANDARD_FILTERS,
        _read_dataset(spark, labels, "labels") if labels else None,
    )
    return _publish_with_metrics(audit, output, "steps", parts="count(DISTINCT part)")


def group_spellings(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
) -> DataFrame:
    """List the corpus's long words, each with a much more frequent spelling at edit distance 1, if there is one."""
    words = group_variants(
        extract_letter_runs(_read_dataset(spark, documents), min_length),
        min_length,
        min_count,
        ratio,
    )
    return _publish_with_metrics(words, output, "words", variants="count(form)")


def index_embeddings(
    spark: SparkSession, embeddings: str, output: str, shard_size: int = 4096
) -> DataFrame:
    """Build and publish a nearest-neighbour index, and return the vector count per shard."""
    shards = build_index(_read_dataset(spark, embeddings, "embeddings"), shard_size)
    published = _publish_with_metrics(
        shards, output, "graphs", vectors="sum(size(ids))"
    )
    return published.selectExpr("dimensions", "shard", "size(ids) AS vectors")


def search_embeddings(
    spark: SparkSession,
    index: str,
    embeddings: str,
    output: str,
    k: int = 10,
    measure_recall: bool = False,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding in a stored index."""
    graphs = _read_dataset(spark, index, "graphs")
    queries = _read_dataset(spark, embeddings, "embeddings")
    with publish(spark, output) as draft:
        neighbours = draft.write_table(
            "neighbours", nearest_neighbours(graphs, queries, k)
        )
        draft.report(neighbours=neighbours.count())
        if measure_recall:
            draft.report(
                recall=compute_recall(neighbours, exact_neighbours(graphs, queries, k))
            )
    return neighbours


def mix_sources(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: Sequence[str],
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample a training mix into shuffled shards, with each source's share of the words set by its weight."""
    source_weights = {
        name: float(weight)
        for name, weight in (pair.rsplit("=", 1) for pair in weights if "=" in pair)
    }
    if len(source_weights) < len(weights):
        raise ValueError("Give each source's weight once, as NAME=WEIGHT")
    mix = plan_mix(
        _read_dataset(spark, documents),
        named_weights(source_weights),
        budget,
        max_epochs,
        seed=seed,
    )
    return _publish_with_metrics(mix.rows(), output, repeats="count_if(epoch > 0)")


def _read_dataset(
    spark: SparkSession, location: str, dataset: str = "documents"
) -> DataFrame:
    return spread_for_parsing(
        spark.read.parquet(escape_glob(resolve_location(spark, location, dataset)))
    )


def _publish_with_metrics(
    df: DataFrame, output: str, dataset: str = "documents", **metrics: str
) -> DataFrame:
    """Publish ``df`` and report its row count along with ``metrics``, given as SQL aggregate expressions."""
    with publish(df.sparkSession, output) as draft:
        published = draft.write_table(dataset, df)
        agg_exprs = (
            F.expr(aggregate).alias(name)
            for name, aggregate in ({dataset: "count(*)"} | metrics).items()
        )
        draft.report(**published.agg(*agg_exprs).first().asDict())
    return published
