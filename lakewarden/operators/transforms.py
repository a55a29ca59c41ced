"""Raw-to-processed transforms. Each is a single projection with no shuffles or Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit, month, year
from pyspark.sql.types import AtomicType, NumericType, StringType, StructType

from lakewarden.functions.masking import MASK_LENGTH
from lakewarden.functions.rules import is_high_value, is_ongoing, is_severe
from lakewarden.functions.text import lower_case, upper_case
from lakewarden.lake import Run
from lakewarden.operators.masking import mask_columns
from lakewarden.schemas import TABLES, Table


def derive_claims(claims: DataFrame) -> DataFrame:
    return claims.withColumns(
        {
            "claim_year": year(_try_cast_date(claims, "claim_date")),
            "claim_month": month(_try_cast_date(claims, "claim_date")),
            "is_high_value": is_high_value(),
        }
    )


def derive_policies(policies: DataFrame) -> DataFrame:
    duration_days = datediff(
        _try_cast_date(policies, "end_date"), _try_cast_date(policies, "start_date")
    )
    return policies.withColumn("policy_duration_days", duration_days)


def derive_adverse_events(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "is_severe": is_severe(),
            "is_ongoing": is_ongoing(),
            "report_year": year(_try_cast_date(events, "report_date")),
            "report_month": month(_try_cast_date(events, "report_date")),
        }
    )


def derive_drugs(drugs: DataFrame) -> DataFrame:
    return drugs.withColumns(
        {"drug_name": upper_case("drug_name"), "drug_class": lower_case("drug_class")}
    )


DERIVATIONS = {
    "claims": derive_claims,
    "policies": derive_policies,
    "adverse_events": derive_adverse_events,
    "drugs": derive_drugs,
}


def get_float_amount_columns(table: Table) -> list[str]:
    """Return the amount columns the transform reads, which the processed zone stores as doubles."""
    return [name for name in table.amounts if name in table.needed]


def can_transform(schema: StructType, table: Table) -> bool:
    """Return whether the table's columns are atomic and its needed amounts numeric or string."""
    allowed_types = dict.fromkeys(table.columns, AtomicType)
    allowed_types |= dict.fromkeys(
        get_float_amount_columns(table), (NumericType, StringType)
    )
    return all(
        isinstance(schema[name].dataType, types)
        for name, types in allowed_types.items()
    )


def stamp_lineage(rows: DataFrame, run: Run, pii_masked: bool) -> DataFrame:
    """Add the `processed_at` and `pii_masked` lineage columns."""
    return rows.withColumns(
        {"processed_at": lit(run.iso_time), "pii_masked": lit(pii_masked)}
    )


def transform_table(
    rows: DataFrame,
    table_name: str,
    run: Run,
    salt: str = "",
    mask_length: int = MASK_LENGTH,
) -> DataFrame:
    """Mask PII and add derived and lineage columns. Unknown tables are returned unchanged."""
    table = TABLES.get(table_name)
    if table is None:
        return rows
    if missing_columns := [name for name in table.needed if name not in rows.columns]:
        raise ValueError(
            f"Cannot transform {table_name} without columns {missing_columns}"
        )
    return (
        rows.transform(mask_columns, table.personal, salt, mask_length)
        .withColumns(
            {name: col(name).cast("double") for name in get_float_amount_columns(table)}
        )
        .transform(DERIVATIONS[table_name])
        .transform(stamp_lineage, run, pii_masked=bool(table.personal))
    )


def _try_cast_date(rows: DataFrame, name: str) -> Column:
    """Cast a column to date if needed. Unparseable values, and anything derived from them, are null."""
    is_date = dict(rows.dtypes)[name] == "date"
    return col(name) if is_date else col(name).cast("string").try_cast("date")
