"""Synthetic test corpora and shared pure-Python reference implementations."""

import random
import re
import string
from collections import Counter

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "th an er on re ing ble sh ea wh".split(),
    "south": "ción os ña rr ll ue ado ja ez ó".split(),
    "east": "ка ро ми да ну ст ов ли же пр".split(),
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(rng, n_words, lang="north"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text, fold_case=False):
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").translate(_LOWER) if fold_case else text or "",
    )


def get_shingles(text, width=5):
    words = words_of(text, fold_case=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def make_edge_case_documents():
    """Return normal rows plus edge cases: nulls in every column, empty and very long texts, duplicate ids and rows."""
    rng = random.Random(11)
    paragraphs = "\n".join(prose(rng, 12) for _ in range(9))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n\n",
        "42 !?",
        "one",
        "ONE",
        "Ünï cödé 日本語 🙂\x00",
        "x" * 20_000,
    ]
    rows = [(doc_id, text, "north", "odd") for doc_id, text in enumerate(texts, -3)]
    rows += [
        (100 + n, prose(rng, 60, lang), lang, f"source {n % 3}")
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    rows += [(200, "\n".join(prose(rng, 10) for _ in range(6000)), None, None)]
    rows += [(300, paragraphs, "north", "odd")] * 2 + [
        (301, paragraphs, "north", "odd")
    ]
    rows += [
        (300, prose(rng, 50), "north", "odd"),
        (None, prose(rng, 50), "north", "odd"),
        (None, None, None, None),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def table(spark, rows, schema="doc_id long, text string", partitions=3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), partitions), schema
    )


def make_skewed_documents(spark, n_rows):
    """Return single-source documents, 75% of which are duplicates of one row with a null id."""
    ids_df = spark.range(0, n_rows, 1, 16).selectExpr(
        "if(id % 4 = 0, id, NULL) AS doc_id", "'web' AS source"
    )
    return ids_df.selectExpr(
        "*", "concat_ws(' ', 'page', coalesce(doc_id, -1)) AS text"
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_sizes = Counter(
        row.task for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
