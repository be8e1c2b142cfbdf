"""Exact discrete distributions as Spark column expressions."""

from __future__ import annotations

from math import log, pi

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_factorial(n: Column) -> Column:
    """Natural log of n!, by Stirling's series after shifting n up by eight; the error is below 1e-12 for small n."""
    n = n.cast("double")
    x = n + 9
    rising = (n + 1) * (n + 2) * (n + 3) * (n + 4) * (n + 5) * (n + 6) * (n + 7) * (n + 8)
    series = 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    return (x - 0.5) * F.log(x) - x + 0.5 * log(2 * pi) + series - F.log(rising)


def log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean; 1.0 from the mean on.

    Below the mean the terms shrink from k downwards.  Beyond 40 standard deviations they vanish in double precision.
    """
    first = F.exp(log_choose(n, k) + k * log(p) + (n - k) * log(1 - p))
    reach = F.least(k, (F.sqrt(n * p * (1 - p)) * 40 + 40).cast("bigint"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] * (k - j + 1) * (1 - p) / ((n - k + j) * p)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    tail = F.when(k > 0, F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.greatest(reach, F.lit(1))), start, add,
                                     lambda acc: acc["total"])).otherwise(1.0)
    return F.when(k < n * p, first * tail).otherwise(1.0)


def hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``drawn`` items taken from ``total`` are among the ``marked``, by inversion at ``u`` in (0, 1).

    The search covers twelve standard deviations around the mean; what lies outside has no weight in double precision.
    """
    low, high = F.greatest(F.lit(0), drawn - (total - marked)), F.least(drawn, marked)
    share = marked / F.greatest(total, F.lit(1))
    mean = drawn * share
    spread = F.sqrt(mean * (1 - share)) * 12 + 12
    start = F.greatest(low, F.floor(mean - spread)).cast("bigint")
    end = F.greatest(start, F.least(high, F.ceil(mean + spread))).cast("bigint")
    every = log_choose(total, drawn)

    def step(acc: Column, x: Column) -> Column:
        mass = acc["mass"] + F.exp(log_choose(marked, x) + log_choose(total - marked, drawn - x) - every)
        return F.when(acc["mass"] >= u, acc).otherwise(F.struct(mass.alias("mass"), x.alias("x")))

    begin = F.struct(F.lit(0.0).alias("mass"), start.alias("x"))
    return F.when(low == high, low.cast("bigint")).otherwise(
        F.aggregate(F.sequence(start, end), begin, step, lambda acc: acc["x"]))
