from __future__ import annotations

import pytest

from lakewarden.operators import sketches
from lakewarden.session import session_settings
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("fan_in", [3, sketches.FAN_IN])
def test_counts_frequent_values_across_all_partitions(spark, monkeypatch, fan_in):
    monkeypatch.setattr(sketches, "FAN_IN", fan_in)
    df = spark.range(30_000, numPartitions=10)
    value_exprs = ["if(id % 3 = 0, -1, id)", "if(id % 2 = 0, 7L, NULL)", "bigint(NULL)"]
    result_df = sketches.approx_top_values(df, value_exprs, listed=1, tracked=1000)
    assert "Coalesce" not in get_physical_plan(
        result_df
    ) and "hashpartitioning(lane" in get_physical_plan(result_df)
    (_, total, [(item, count)]), *other_rows = sorted(result_df.collect())
    assert (total, item) == (30_000, -1) and count == pytest.approx(10_000, rel=0.01)
    assert other_rows == [(1, 15_000, [(7, 15_000)]), (2, 0, [])]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_empty_table_has_no_frequent_values(spark, adaptive):
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert_rows_equal(
            sketches.approx_top_values(spark.range(0), ["id"], 1, 10), [(0, 0, [])]
        )
