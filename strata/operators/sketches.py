"""Approximate aggregates with bounded error: distinct counts, quantiles, heavy hitters.

All are Spark's own sketches, merged map-side: HyperLogLog++, the
Greenwald-Khanna summary and the frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values, as a double."""
    return F.approx_count_distinct(col, rsd=relative_error).cast("double")


def approx_quantiles(col: str, probabilities: list[float], rank_error: float = 0.001) -> Column:
    """Greenwald-Khanna quantiles of ``col``; each is a value of the column within the rank error."""
    return F.percentile_approx(col, probabilities, int(round(1.0 / rank_error)))


def heavy_hitters(df: DataFrame, col: str, share: float, k: int = 10_000) -> DataFrame:
    """Non-NULL values of ``col`` holding more than ``share`` of all rows, with estimated counts.

    The sketch tracks ``k`` values, which bounds the error of a count by about 3.5 N / k.  Values a little below the
    share are listed too, so that none above it is missed.
    """
    least = share - 0.5 / 1000.0
    listed = min(k, int(1 / least) + 1)
    found = df.agg(F.count(F.lit(1)).alias("n")).crossJoin(
        df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {listed}, {k})").alias("top")))
    return found.select("n", F.explode("top").alias("t")).where(F.col("t.count") > F.col("n") * least).select(
        F.col("t.item").alias(col), F.col("t.count").cast("double").alias("estimated_lines"))
