"""String helpers for case conversion, whitespace trimming and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)

# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def upper_case(text: Column | str) -> Column:
    """Uppercase with full Unicode case mapping (sharp s becomes SS), regardless of JVM locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def lower_case(text: Column | str) -> Column:
    """Lowercase with full Unicode case mapping, regardless of JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase the text, for matching manually entered values."""
    return lower(trim(text))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and line breaks."""
    return regexp_replace(text, OUTER_WHITESPACE_PATTERN, "")


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null input returns an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{N}]+"), 0)
