"""Tests for generalization and suppression in k-anonymous adverse event releases."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from lakewarden import Run
from lakewarden.governance import release
from tests.support import assert_rows_equal, create_df

# Synthetic patients: age group, gender and country.
PATIENTS = [
    *[("18-44", "F", None)] * 5,
    *(("18-44", "F", country) for country in ("US", "US", "DE", "*", "FR")),
    *(("45-64", gender, "US") for gender in ("F", "F", "M", "M", None)),
    *((age, "M", "US") for age in ("0-17", "18-44", "65+", "65+", None)),
]


@pytest.fixture
def events(spark):
    rows = [
        dict(zip(release.QUASI_IDENTIFIERS[2:], demographics), drug_name=" Cy")
        for demographics in PATIENTS
    ]
    rows += [{"drug_name": "Bexat"}] * 4
    report_fields = [
        {"event_id": f"A{i}", "report_date": date(2025, 1, 1)} for i in range(len(rows))
    ]
    return create_df(
        spark,
        "adverse_events",
        [row | fields for row, fields in zip(rows, report_fields)],
    )


def test_generalizes_quasi_identifiers_by_level_and_withholds_small_groups(
    spark, events, lake
):
    release.release_events(events, lake, run := Run())
    released_df = spark.read.parquet(release.release_folder(lake, run))
    assert "event_id" not in released_df.columns
    assert_rows_equal(
        released_df.groupBy("release_level", *release.QUASI_IDENTIFIERS).count(),
        [
            (0, "cy", 2025, "18-44", "F", None, 5),
            (1, "cy", 2025, "18-44", "F", "*", 5),
            (2, "cy", 2025, "45-64", "*", "*", 5),
            (3, "cy", 2025, "*", "*", "*", 5),
        ],
    )
    withheld_df = spark.read.parquet(lake.control_path("withheld_reports"))
    assert_rows_equal(
        withheld_df.select("event_id"), [[f"A{i}"] for i in range(20, 24)]
    )


def test_release_violating_k_anonymity_is_not_published(events, lake, monkeypatch):
    under_generalized_df = release.generalize(events, least_group=2)
    monkeypatch.setattr(release, "generalize", lambda *_: under_generalized_df)
    with pytest.raises(ValueError, match="fewer than 5"):
        release.release_events(events, lake, Run())
    assert not list(Path(lake.processed).rglob("*.parquet"))
