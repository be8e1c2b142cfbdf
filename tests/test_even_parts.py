"""Large tables are shuffled into parts of a bounded number of rows, however well these compress."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators import joins
from strata.operators.replay import DeliveryReplay
from strata.specs import TABLES


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)


@pytest.fixture
def no_broadcast(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def _lines(spark):
    """2,000 lines of 100 products; every tenth has no product."""
    spec = TABLES["ordersdetails"]
    n = F.col("id")
    product = F.when(n % 10 != 0, n % 100)
    return spark.range(2000).select(
        n.alias("OrderDetailID"), (n % 500).alias("OrderID"), product.alias("ProductID"), F.lit(1).alias("Quantity"),
        F.lit("f").alias("SourceFile"), F.lit(dt.datetime(2024, 1, 1)).alias("LandedAt")).select(*spec.all_columns)


def _largest_part(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_small_tables_are_left_to_spark(spark):
    assert joins.tasks_for(_lines(spark)) is None


def test_replay_spreads_the_rows_of_a_large_table(spark, small_parts):
    state = DeliveryReplay(_lines(spark), TABLES["ordersdetails"]).state()
    assert state.count() == 2000
    assert _largest_part(state) < 300


def test_lookup_spreads_the_rows_of_a_large_table(spark, small_parts, no_broadcast):
    lines = _lines(spark)
    products = spark.range(90).select(F.col("id").alias("ProductID"), F.concat(F.lit("p"), "id").alias("ProductName"))
    found = joins.lookup(lines, products, "ProductID", columns=["ProductName"], tasks=joins.tasks_for(lines))
    assert found.count() == 2000
    assert found.where("ProductName = concat('p', ProductID)").count() == lines.where("ProductID < 90").count()
    assert _largest_part(found) < 400


def test_keys_alone_spread_rows_without_a_key(spark):
    spread = joins.spread_null_keys(_lines(spark).where("ProductID is null"), "ProductID")
    assert spread.select("__jk").distinct().count() == 200
