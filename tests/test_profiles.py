"""Column profiles are exact, and the number of values per task stays bounded as the table grows."""

from __future__ import annotations

import re

import pytest

from lakewarden.governance.quality import profile_columns
from lakewarden.schemas import DRUGS
from lakewarden.session import session_settings
from tests.support import assert_rows_equal, get_physical_plan


def drugs(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "string(id) AS ndc_code",
        "array('a', 'A', 'a ', '', '  ', '😀😀😀', NULL)[int(id % 7)] AS drug_name",
        "repeat('é', 62) || id % 150 AS manufacturer",
        "string(NULL) AS drug_class",
        "date_add(date'2024-01-01', int(id % 9)) AS approval_date",
        "'active' AS status",
        "timestampadd(MICROSECOND, nullif(id % 70, 0), timestamp_ntz'2024-03-10 02:30') created_at",
    )


@pytest.mark.parametrize("rows", [10_000_000, 100_000_000])
def test_repartitions_into_bounded_partitions_before_aggregating(spark, rows):
    lines = get_physical_plan(profile_columns(drugs(spark, rows), DRUGS)).splitlines()
    first_shuffle = max(
        i for i, line in enumerate(lines) if re.search("Exchange.*value#", line)
    )
    assert not any("Aggregate" in line for line in lines[first_shuffle:])
    [num_partitions] = re.findall(r"(\d+)\), REPARTITION_BY_NUM", lines[first_shuffle])
    assert rows / int(num_partitions) < 1_000_000


@pytest.mark.parametrize("chunk_bytes", [1, 20_000, 2**30])
def test_counts_are_independent_of_chunk_size(
    spark, as_on_a_cluster, monkeypatch, chunk_bytes
):
    monkeypatch.setattr("lakewarden.governance.quality.CHUNK_BYTES", chunk_bytes)
    expected = {
        "ndc_code": (0, 700, 0, 3),
        "drug_name": (100, 6, 200, 3),
        "manufacturer": (0, 150, 0, 65),
        "drug_class": (700, 0, 0, None),
        "approval_date": (0, 9, None, None),
        "status": (0, 1, 0, 6),
        "created_at": (10, 69, None, None),
    }
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        assert_rows_equal(
            profile_columns(drugs(spark, 700), DRUGS),
            [("drugs", name, 700, *counts) for name, counts in expected.items()],
        )
