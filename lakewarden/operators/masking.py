"""Data masking for DataFrame columns and JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakewarden.functions.masking import MASK_LENGTH, mask, mask_json_fields


def mask_columns(
    rows: DataFrame, columns: Sequence[str], salt: str = "", length: int = MASK_LENGTH
) -> DataFrame:
    """Replace `columns` with their masked values, preserving nulls.

    Raises ValueError if a column is missing, as its values could be exposed under another name.
    """
    if missing := [name for name in columns if name not in rows.columns]:
        raise ValueError(f"Cannot mask missing columns: {missing}")
    return rows.withColumns(
        {name: mask(rows[f"`{name}`"], salt, length) for name in columns}
    )


def mask_records(
    records: DataFrame, fields: Sequence[str], salt: str = "", length: int = MASK_LENGTH
) -> DataFrame:
    """Mask `fields` where present in each JSON `record` and drop the unmasked `record_text`."""
    if not fields:
        return records
    masked_record = mask_json_fields("record", fields, salt, length)
    return records.withColumn("record", masked_record).drop("record_text")
