"""Landed rows are shuffled once for all that a replay does with them, and order lines while they are narrow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.replay import DeliveryReplay
from strata.plans import silver
from strata.plans.history import keyed_versions, late_lines_by_month, repricing_impact_by_month
from strata.sources.landing import read_landed
from strata.specs import TABLES


@pytest.fixture
def fixed_plans(spark):
    """Plans as they will run, with shared shuffles marked."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(spark, table: str, n: int):
    """``n`` rows whose numbers all equal their position and whose texts name it."""
    def value(f):
        kind = f.dataType.simpleString()
        return F.lit(dt.datetime(2024, 1, 1)) if kind == "timestamp" else F.concat(F.lit(f.name), "id") if kind == "string" else F.col("id").cast(f.dataType)

    return spark.range(n).select(*[value(f).alias(f.name) for f in TABLES[table].schema()])


@pytest.fixture
def replay(spark, tmp_path):
    _rows(spark, "ordersdetails", 50).write.parquet(f"{tmp_path}/ordersdetails.parquet")
    return DeliveryReplay(read_landed(spark, str(tmp_path), "ordersdetails"), TABLES["ordersdetails"])


def test_versions_and_rejected_deliveries_share_one_shuffle(replay, fixed_plans):
    versions = keyed_versions(replay, ["OrderDetailID", "OrderID", "ProductID", "Quantity"])
    assert versions.count() == 50
    # The rows with a key are read once, those without one once more.
    assert _plan(versions).count("FileScan") == 2


def test_load_report_shares_one_shuffle_of_the_landed_rows(replay, fixed_plans):
    report = replay.report()
    assert report.agg(F.sum("new_rows")).first()[0] == 50
    # File names alone are read once more for the incoming rows.
    assert _plan(report).count("FileScan") == 3


def test_lines_meet_their_orders_before_their_products(spark, fixed_plans):
    t = {name: _rows(spark, name, n) for name, n in (("ordersdetails", 20), ("products", 11), ("categories", 12), ("suppliers", 13))}
    orders = spark.range(7).select(F.col("id").alias("OrderID"), *[F.concat(F.lit(c), "id").alias(c) for c in silver.ORDER_HEADER_ATTACHED])
    lines, *products = t.values()
    master = silver.sales_master_of_lines(lines, orders, *products)
    expected = silver.sales_master(silver.order_items_enriched(lines, *products), orders)
    assert master.columns == expected.columns
    assert sorted(master.collect(), key=str) == sorted(expected.collect(), key=str)
    assert master.where("CustomerName is not null").count() == 7
    plan = _plan(master)
    assert plan.index("Range (0, 7,") < plan.index("Range (0, 11,")


def _moved(df) -> list[set[str]]:
    """The columns that each shuffle of a plan moves."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append({c.split("#")[0] for c in node.output().mkString(",").split(",")})
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


@pytest.fixture
def no_broadcast(spark, fixed_plans):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_move_only_what_their_revenue_needs(spark, no_broadcast):
    t = [_rows(spark, name, 9) for name in ("ordersdetails", "products", "categories", "suppliers")]
    orders = spark.range(7).select(F.col("id").alias("OrderID"), *[F.lit(c).alias(c) for c in silver.ORDER_HEADER_ATTACHED])
    revenue = silver.sales_master_of_lines(t[0], orders, *t[1:]).select("OrderDate", "LineRevenue")
    assert revenue.count() == 9
    lines = [columns for columns in _moved(revenue) if "Quantity" in columns]
    assert len(lines) >= 2 and not any("OrderDetailID" in columns for columns in lines)
    # On the way to the orders the join column stands for the key itself.
    assert [columns for columns in lines if "ProductID" in columns and "OrderID" not in columns]


def test_only_lines_landed_after_the_close_are_looked_up(spark, no_broadcast):
    spec = TABLES["ordersdetails"]
    early, late, later = (dt.datetime(2024, m, 5) for m in (1, 2, 3))
    rows = [(i, 1, 1, 1, "a", early) for i in range(20)] + [(1, 1, 1, 2, "b", late), (30, 1, 1, 1, "b", late), (30, 1, 1, 1, "c", later)]
    spark.createDataFrame(rows, spec.schema()).createOrReplaceTempView("landed_lines")
    replay = DeliveryReplay(spark.table("landed_lines"), spec)
    master = replay.state().selectExpr("*", "date'2024-01-31' as OrderDate", "cast(10 as decimal(38,2)) as LineRevenue")
    counts = late_lines_by_month(master, replay)
    assert [(r[0], r[1], float(r[2])) for r in counts.collect()] == [("2024-01", 1, 10.0)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "first_stored" in plan and "last_stored" in plan


def test_lines_reach_the_price_history_without_labels_and_sums(spark, no_broadcast):
    lines = _rows(spark, "ordersdetails", 5).selectExpr("*", "date'2024-01-31' as OrderDate", "cast(3 as decimal(12,2)) as Price",
                                                        "cast(3 * Quantity as decimal(38,2)) as LineRevenue")
    prices = spark.range(4).selectExpr("id as ProductID", "cast(2 as decimal(12,2)) as Price", "timestamp'2023-01-01' as valid_from",
                                       "cast(null as timestamp) as valid_to")
    impact = repricing_impact_by_month(lines, prices)
    assert [(r[0], float(r[1]), float(r[2])) for r in impact.collect()] == [("2024-01", 30.0, 12.0)]
    moved = [columns for columns in _moved(impact) if "Quantity" in columns]
    assert moved and not any(columns & {"YearMonth", "LineRevenue"} for columns in moved)
