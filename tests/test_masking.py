from __future__ import annotations

import json
from datetime import date

import pytest

from lakewarden import Run
from lakewarden.operators.masking import mask_columns, mask_records
from lakewarden.operators.transforms import transform_table
from lakewarden.sources.feeds import parse_documents
from tests.plain_zone import reference_mask
from tests.support import assert_rows_equal


def test_mask_columns_matches_known_hashes(spark):
    # Synthetic PII values.
    expected_hashes = {
        "0042": "1e20f383137a",
        "José": "24c2ab65b7ad",
        "": "e3b0c44298fc",
        None: None,
    }
    df = spark.createDataFrame(
        [(value, value) for value in expected_hashes], "clear string, `a.b` string"
    )
    assert_rows_equal(mask_columns(df, ["a.b"]), expected_hashes.items())


def test_salt_is_prepended_to_value(spark):
    masked_df = mask_columns(
        spark.sql("SELECT 'b' AS name"), ["name"], salt="it's ${a}", length=64
    )
    [[digest]] = masked_df.collect()
    assert len(digest) == 64 and digest.startswith(reference_mask("it's ${a}b"))


@pytest.mark.parametrize(
    "columns, length", [(["NAME"], 12), (["name"], 0), (["name"], 65)]
)
def test_mask_columns_rejects_invalid_arguments(spark, columns, length):
    with pytest.raises(ValueError):
        mask_columns(spark.sql("SELECT 'a' AS name"), columns, length=length)


def test_mask_records_distinguishes_missing_from_null_and_preserves_other_fields(spark):
    def mask_fields(record: dict, fields: list[str]) -> dict:
        document = spark.createDataFrame([(json.dumps([record]),)], "json_text string")
        members = mask_records(parse_documents(document), fields).first().record
        return {name: json.loads(value) for name, value in members.items()}

    record = {"a": None, "b": 42, "more": {"x": [1]}}
    assert mask_fields(record, ["a", "b", "absent"]) == record | {
        "a": "dc937b598926",
        "b": reference_mask("42"),
    }
    assert mask_fields(record, []) == record


def test_high_value_flag_uses_exclusive_threshold_and_is_never_null(spark):
    expected_flags = {10000.0: False, 10000.004: True, None: False}
    claims = spark.createDataFrame(
        [(None, None, date(2024, 2, 29), amount, None) for amount in expected_flags],
        "claimant_name string, ssn_last4 string, claim_date date, amount_claimed double, "
        "medical_expenses double",
    )
    processed_df = transform_table(claims, "claims", Run())
    assert_rows_equal(
        processed_df.select("amount_claimed", "is_high_value"), expected_flags.items()
    )


def test_transform_passes_through_unknown_table_and_requires_columns_for_known_table(
    spark,
):
    df = spark.sql("SELECT 'a' AS DRUG_NAME, 'b' AS drug_class")
    assert transform_table(df, "payments", Run()) is df
    with pytest.raises(ValueError, match="drug_name"):
        transform_table(df, "drugs", Run())
