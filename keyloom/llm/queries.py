"""Predefined corpus queries. Each takes a SparkSession and a directory of the tables listed in :func:`read_table`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.decontamination import find_contamination
from keyloom.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filter_orders,
    compute_failure_masks,
)
from keyloom.llm.html_extraction import extract_main_text
from keyloom.llm.jaccard_join import find_jaccard_components
from keyloom.llm.language_id import identify_languages, train_language_models
from keyloom.llm.language_model import score_texts, train_language_model
from keyloom.llm.line_dedup import remove_repeated_chunks
from keyloom.llm.mixing import MixPlan, cycled_weights, plan_mix
from keyloom.llm.neighbours import build_index, nearest_neighbours
from keyloom.llm.piece_lattice import Vocabulary
from keyloom.llm.quality_rules import (
    BASE_POLICY,
    STANDARD_POLICY,
    apply_policy,
    build_ledger,
)
from keyloom.llm.substring_dedup import remove_repeated_passages
from keyloom.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from keyloom.operators.skew import spread_for_parsing
from keyloom.workspace import write_aside


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it for parallelism if it is small and has too few files.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
    ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
    """
    return spread_for_parsing(spark.read.parquet(f"{folder}/{name}.parquet"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, cycling source weights 5, 2 and 1, with at most two epochs each."""
    return plan_mix(docs, cycled_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids match every fold, which excludes them from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines, returning each document's remaining text and removed line count."""
    return remove_repeated_chunks(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments under the standard mix."""
    return plan_standard_mix(read_table(spark, sf_dir, "documents")).usage()


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_jaccard_components(read_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return :func:`near_duplicate_components` without link counts, which is much cheaper on large, loose clusters."""
    return find_jaccard_components(
        read_table(spark, sf_dir, "documents"), count_links=False
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and maximum containment."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.col("matches.item_id").alias("item_ids"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word windows, returning each document's removed word count and a hash of the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using models trained with one of five folds held out."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(0, of=5).alias("held_out")
    )
    models = train_language_models(docs.filter("NOT held_out"), Vocabulary.from_ranks())
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each vector whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model and a unigram baseline, trained with one of seven folds held out."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", _in_fold(2, of=7).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    scored = score_texts(docs, model).withColumn(
        "train_tokens", F.lit(model.n_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-language kept and removed counts at each step of all 120 orderings of the five standard filters."""
    masks = compute_failure_masks(
        read_table(spark, sf_dir, "documents"), STANDARD_FILTERS, part="lang"
    )
    return audit_filter_orders(
        masks, STANDARD_FILTERS, read_table(spark, sf_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails the base policy and whether it passes the standard one."""
    ledger = write_aside(
        build_ledger(
            read_table(spark, sf_dir, "documents").select("doc_id", "text")
        ).drop("text")
    )
    base_failed = (~BASE_POLICY.keeps(F.col("failures"))).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_policy(ledger, STANDARD_POLICY).select(
        "doc_id", *metric_cols, base_failed, "kept", "broken_rules"
    )


# DuckDB reference SQL for the queries with exact results. Assumes that each table's ids are unique.

_SHINGLES_SQL = f"""
    SELECT DISTINCT id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (
        SELECT id, words, unnest(range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)) AS start
        FROM (
            SELECT {{id}} AS id, regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}'
            ) AS words
            FROM {{table}}
        )
    )
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS ({_SHINGLES_SQL.format(id="doc_id", table="documents")}),
sizes AS (SELECT id, count(*) AS n FROM shingles GROUP BY id),
shared AS (
    SELECT a.id AS a, b.id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.id <> b.id GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce((SELECT n FROM sizes WHERE id = doc_id), 0) AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = (
    f"SELECT doc_id, n_shingles, component_id FROM ({NEAR_DUPLICATE_COMPONENTS_SQL})"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH held AS ({_SHINGLES_SQL.format(id="doc_id", table="documents")}),
items AS ({_SHINGLES_SQL.format(id="item_id", table="benchmark")}),
wanted AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM items),
matches AS (
    SELECT held.id AS doc_id, wanted.id AS item_id, count(*) / n AS containment
    FROM held JOIN wanted USING (shingle) GROUP BY held.id, wanted.id, n HAVING 100 * count(*) >= 80 * n
    UNION SELECT held.id, short.id, 1 FROM held, (FROM items WHERE len(string_split(shingle, ' ')) < 5) AS short
    WHERE contains(' ' || held.shingle || ' ', ' ' || short.shingle || ' ')
)
SELECT doc_id, count(item_id) > 0 AS contaminated,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS passage
    FROM placed
),
counted AS (SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS cut FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

FILTER_INTERACTIONS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
    ) AS failed
    FROM (SELECT *, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM texts) LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
applied AS (
    SELECT *, strpos(filter_order, letter)::INT AS step,
        length(regexp_extract(filter_order, '^[^ ' || failed || ']*')) + 1 AS removed_at
    FROM judged, orders, letters WHERE length(filter_order) = 5
)
SELECT part, filter_order, step, count(*) FILTER (removed_at > step) AS kept,
    count(*) FILTER (removed_at = step) AS removed,
    count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
    count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM applied GROUP BY part, filter_order, step, letter
"""

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '{WORD_PATTERN}') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING)
        AS passage
    FROM placed
),
counted AS (SELECT *, place + 8 <= n AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS hit FROM counted),
by_words AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (hit) AS n_repeat_words, count(*) FILTER (NOT regexp_matches(word, '\pL')) AS letterless
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
),
judged AS (
    SELECT *, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '^({WHITESPACE_PATTERN})?[-*•]'))) AS bullets,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)({WHITESPACE_PATTERN})?$'))) AS ellipses,
        list_filter([
            if(n_words < 20, 'too_short', NULL),
            if(100 * n_repeat_words > 30 * n_words, 'repeated_passages', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(2 * len(regexp_extract_all(text, '\p{{Lu}}')) > word_chars, 'capitals', NULL),
            if(5 * letterless > n_words, 'letterless_words', NULL),
            if(10 * n_dup_lines > 3 * len(lines), 'repeated_lines', NULL),
            if(word_chars < 3 * n_words OR word_chars > 10 * n_words, 'word_length', NULL),
            if(10 * bullets > 9 * len(lines), 'bullet_lines', NULL),
            if(10 * ellipses > 3 * len(lines), 'ellipsis_lines', NULL),
            if(4 * n_symbols > word_chars, 'mostly_symbols', NULL)
        ], lambda rule: rule IS NOT NULL) AS broken
    FROM texts JOIN by_words USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_has_any(broken, ['too_short', 'repeated_passages']) AS base_failed,
    NOT base_failed AND NOT list_has_any(broken, ['capitals', 'mostly_symbols']) AND len(broken) <= 1 AS kept,
    coalesce(array_to_string(broken, ','), '') AS broken_rules
FROM judged
"""
