"""Month-end revenue from version intervals equals rebuilding the marts from the deliveries before each month end."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import published
from strata.sources.landing import read_all_landed


@pytest.mark.parametrize("month", ["2023-03", "2024-02"])
def test_first_revenue_matches_rebuild(spark, sf0001, month):
    y, m = map(int, month.split("-"))
    cutoff = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    root = tempfile.mkdtemp(prefix="cut-")
    for name, df in read_all_landed(spark, sf0001).items():
        df.where(F.col("LandedAt") < F.lit(cutoff)).write.parquet(f"{root}/{name}.parquet")
    rebuilt = {r.YearMonth: r.TotalRevenue for r in published.gold_sales_overview(spark, root).collect()}
    got = {r.YearMonth: r for r in published.month_restatement_diff(spark, sf0001).collect()}
    assert got[month].first_revenue == rebuilt.get(month)
    final = {r.YearMonth: r.TotalRevenue for r in published.gold_sales_overview(spark, sf0001).collect()}
    assert got[month].final_revenue == final.get(month)
    assert len(got) == 24
