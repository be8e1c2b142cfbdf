"""Batch job runs, CSV round trips and approximate results against exact ones."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata import published
from tests.compare import norm


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def test_approx_distinct_orders_within_five_percent(spark, sf001):
    exact = {r.YearMonth: r.TotalOrders for r in published.gold_sales_overview(spark, sf001).collect()}
    for r in published.approx_monthly_orders(spark, sf001).collect():
        assert abs(r.estimated_orders - exact[r.YearMonth]) <= 0.05 * exact[r.YearMonth]


def test_quantiles_within_rank_error(spark, sf001):
    items = published.silver_order_items_enriched(spark, sf001).where(F.col("LineRevenue").isNotNull())
    values = {}
    for r in items.select("CategoryName", "LineRevenue").collect():
        values.setdefault(r.CategoryName, []).append(r.LineRevenue)
    for r in published.approx_line_revenue_quantiles(spark, sf001).collect():
        vs = values[r.CategoryName]
        n = len(vs)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    state = published.bronze_ordersdetails_upsert(spark, sf001)
    n = state.count()
    exact = {r.ProductID: r["count"] for r in state.groupBy("ProductID").count().collect() if r.ProductID is not None}
    got = {r.ProductID: r.estimated_lines for r in published.approx_top_products_by_lines(spark, sf001).collect()}
    for pid, c in exact.items():
        if c > 0.01 * n:
            assert pid in got
        if c <= 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    """With two counters per task the summary still finds a value holding most rows."""
    from strata.operators.sketches import heavy_hitters

    rows = [(7,)] * 600 + [(i,) for i in range(400)]
    df = spark.createDataFrame(rows, "ProductID long").repartition(4)
    got = {r.ProductID: r.estimated_lines for r in heavy_hitters(df, "ProductID", share=0.3, k=2).collect()}
    assert 7 in got and got[7] >= 600 - 1000 / 3


def test_quarantine_law_and_reconciliation(spark, sf001):
    items = published.silver_order_items_enriched(spark, sf001).count()
    bad = published.quarantine_order_items(spark, sf001).count()
    good = published.drop_failing_order_items(spark, sf001)
    assert good.count() + bad == items
    assert good.where("LineRevenue <= 0").count() == 0
    assert all(r.matches for r in published.gold_mart_reconciliation(spark, sf001).collect())
