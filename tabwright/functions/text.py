"""Extract categories, flags and tokens from free text. Null text is treated as empty."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def prefix_code(text: Column, length: int, default: str) -> Column:
    """Return the first ``length`` characters as a category, or ``default`` for null."""
    return F.coalesce(F.substring(text, 1, length), F.lit(default))


def keyword_category(
    text: Column, rules: Mapping[str, object], default: object
) -> Column:
    """Return the value of the first rule whose keyword occurs in ``text`` (case-sensitive)."""
    cases = [F.when(text.contains(keyword), value) for keyword, value in rules.items()]
    return F.coalesce(*cases, F.lit(default))


def contains_flag(text: Column, keyword: str) -> Column:
    """Return 1 if ``text`` contains ``keyword``, otherwise 0."""
    return null_to_empty(text).contains(keyword).cast("int")


def presence_flag(text: Column) -> Column:
    """Return 0 for null or empty text, otherwise 1."""
    return (null_to_empty(text) != "").cast("int")


def tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase tokens, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(TOKEN_PATTERN), 0)


def bigrams(tokens: Column) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""
    num_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, num_bigrams),
        F.slice(tokens, 2, num_bigrams),
        lambda first, second: F.concat_ws(" ", first, second),
    )


def keyword_counts(tokens: Column, keywords: Sequence[str]) -> Column:
    """Count the occurrences of each keyword in ``tokens``, in keyword order."""
    return F.array(
        *[F.size(tokens) - F.size(F.array_remove(tokens, word)) for word in keywords]
    )
