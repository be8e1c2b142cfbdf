"""Next-month revenue forecast per product category from the monthly sales history.

A least-squares linear trend over all months of each category (built-in
regression aggregates, one group per category), clipped at zero, alongside the
monthly mean as a flat baseline.  Lines without a category form one of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import MONEY


def next_month_forecast(category_monthly: DataFrame) -> DataFrame:
    """Per category: the month after its last dated month and the forecast revenue for it."""
    m = category_monthly.where(F.col("YearMonth").isNotNull() & F.col("TotalRevenue").isNotNull()).select(
        "CategoryName",
        (F.substring("YearMonth", 1, 4).cast("int") * 12 + F.substring("YearMonth", 6, 2).cast("int") - 1).alias("t"),
        F.col("TotalRevenue").cast("double").alias("y"),
    )
    fit = m.groupBy("CategoryName").agg(
        F.max("t").alias("t_last"),
        F.count(F.lit(1)).cast("bigint").alias("history_months"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.avg("y").alias("mean"),
    )
    t_next = F.col("t_last") + 1
    trend = F.coalesce(F.col("intercept") + F.col("slope") * t_next, F.col("mean"))
    return fit.select(
        "CategoryName",
        F.format_string("%04d-%02d", (t_next / 12).cast("int"), (t_next % 12 + 1).cast("int")).alias("ForecastYearMonth"),
        "history_months",
        F.greatest(trend, F.lit(0.0)).cast(MONEY).alias("ForecastRevenue"),
        F.col("mean").cast(MONEY).alias("MeanRevenue"),
        F.col("slope").cast("double").alias("MonthlyTrend"),
    )
