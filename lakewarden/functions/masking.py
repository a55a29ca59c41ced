"""Hash-based pseudonymization of PII.

A mask is the truncated SHA-256 hash of the value's UTF-8 text, so masked columns still work as join
keys. Without a secret salt, short values such as four-digit numbers can be brute-forced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, substring, transform_values, when

from lakewarden.functions.columns import to_column
from lakewarden.functions.json_values import json_text

MASK_LENGTH = 12
# Placeholder that is hashed in place of an explicit JSON null.
NULL_TEXT = "None"


def mask(value: Column | str, salt: str = "", length: int = MASK_LENGTH) -> Column:
    """Return the first `length` hex digits of SHA-256(salt + value), preserving nulls."""
    if not 1 <= length <= 64:
        raise ValueError(f"A mask has 1 to 64 hex digits, not {length}")
    text = to_column(value).cast("string")
    return substring(sha2(concat(lit(salt), text) if salt else text, 256), 1, length)


def mask_json_fields(
    record: str, fields: Sequence[str], salt: str = "", length: int = MASK_LENGTH
) -> Column:
    """Mask `fields` in a record (a map of raw JSON values), leaving other fields unchanged.

    Missing fields are not added, but explicit nulls are masked.
    """

    def mask_entry(key: Column, value: Column) -> Column:
        for field in fields:
            plaintext_sql = json_text(f"{record}[string(X'{field.encode().hex()}')]")
            digest = mask(f"coalesce({plaintext_sql}, '{NULL_TEXT}')", salt, length)
            value = when(key == field, concat(lit('"'), digest, lit('"'))).otherwise(
                value
            )
        return value

    return transform_values(record, mask_entry)
