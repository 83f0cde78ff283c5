"""Text helpers, mainly for normalizing keys, names and websites to match near duplicates."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to Unicode lowercase."""
    return F.lower(F.trim(text))


def normalize_ascii_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def website_host(website: Column | str) -> Column:
    """Extract the normalized host: strip the scheme and ``www.``, and stop at the first slash."""
    return F.regexp_extract(
        normalize_text(website), r"\A(?:https?://)?+(?:www\.)?+([^/]*+)", 1
    )


def distinct_words(text: Column | str) -> Column:
    """Return distinct alphanumeric tokens, uppercased so German sharp s matches SS and both Greek sigmas match."""
    return F.array_distinct(
        F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    )


def lower_hex(data: Column | str) -> Column:
    """Encode bytes as lowercase hexadecimal."""
    return F.lower(F.hex(data))
