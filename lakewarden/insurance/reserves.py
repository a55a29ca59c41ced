"""Reserve estimates for incurred but not reported (IBNR) claims."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, lit, product

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.money import total
from lakewarden.functions.text import normalize_text
from lakewarden.functions.times import month_index


def chain_ladder(claims_df: DataFrame, as_of: date) -> DataFrame:
    """Compute reported and estimated IBNR amounts per claim type and loss month at `as_of`.

    Age-to-age factor k is the growth in cumulative amount from k to k + 1 months of reporting
    delay, over loss months older than k. It defaults to 1 if its denominator is not positive. A
    month's `development` is its cumulative development factor: the product of the factors from its
    current age onward. Claims with a null `created_at` are excluded.

    The full triangle is never materialized. Each amount is added to the denominator at its delay
    and subtracted at its loss month's age, so one running sum per claim type yields all the
    denominators.
    """
    as_of_sql = f"DATE '{as_of}'"
    group_cols = alias_columns(
        claim_type=normalize_text("claim_type"),
        age=month_index(as_of_sql) - month_index("claim_date"),
        delay=greatest(month_index("created_at") - month_index("claim_date"), lit(0)),
    )
    steps_df = (
        claims_df.filter(
            f"claim_date <= {as_of_sql} AND date(created_at) <= {as_of_sql}"
        )
        .groupBy(*group_cols)
        .agg(*alias_columns(claims="count(*)", amount=total("amount_claimed")))
        .withColumn(
            "step", expr("explode(array_distinct(array(delay - 1, delay, age)))")
        )
        .groupBy("claim_type", "step")
        .agg(
            *alias_columns(
                growth=total("if(step = delay - 1, amount, 0)"),
                entering=total("if(step = delay, amount, 0)"),
                reported_amount=total("if(step = age, amount, 0)"),
                reported_claims="sum(if(step = age, claims, 0))",
            )
        )
    )
    type_window = Window.partitionBy("claim_type")
    divisor = F.sum(expr("entering - reported_amount")).over(
        type_window.orderBy("step")
    )
    factor = expr("if(divisor > 0, double(divisor + growth) / double(divisor), 1)")
    return (
        steps_df.withColumn("divisor", divisor)
        .withColumn(
            "development", product(factor).over(type_window.orderBy(desc("step")))
        )
        .filter("reported_claims > 0")
        .selectExpr(
            "claim_type",
            f"add_months(trunc({as_of_sql}, 'month'), -step) AS loss_month",
            "reported_claims",
            "reported_amount",
            "development",
            "reported_amount * (development - 1) AS unreported_amount",
        )
    )
