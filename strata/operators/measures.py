"""Mart measures: exact money sums, distinct order counts, quantities and half-up means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import MONEY, half_up_ratio


def revenue(col: str = "LineRevenue") -> Column:
    """Sum of money, NULLs skipped, NULL when nothing is summed."""
    return F.sum(col).cast(MONEY)


def orders(col: str = "OrderID") -> Column:
    """Exact count of distinct non-NULL order IDs."""
    return F.count_distinct(F.col(col)).cast("bigint")


def quantity(col: str = "Quantity") -> Column:
    return F.sum(col).cast("bigint")


def group_measures(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """groupBy(keys).agg(measures) with measures in the given order; NULL is a group of its own."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])


def line_mean(total_alias: str, count_alias: str) -> tuple[Column, Column]:
    """Partial measures of a mean per line: the sum and the count of non-NULL LineRevenue."""
    return F.sum("LineRevenue").alias(total_alias), F.count("LineRevenue").alias(count_alias)


def with_line_mean(df: DataFrame, keys: list[str], measures: dict[str, Column], mean_name: str) -> DataFrame:
    """Group with ``measures`` plus ``mean_name``: mean LineRevenue per line, rounded half-up to cents."""
    aggs = [c.alias(n) for n, c in measures.items()]
    out = df.groupBy(*keys).agg(*aggs, *line_mean("__sum", "__n"))
    return out.withColumn(mean_name, half_up_ratio("__sum", "__n")).drop("__sum", "__n")
