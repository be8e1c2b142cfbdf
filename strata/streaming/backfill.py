"""Results over the streamed tables of a run history: late lookups, first arrivals, sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans import cube, gold, silver
from strata.sources.store import WarehouseStore
from strata.specs import GOLD_TABLES, LANDED_AT, SILVER_TABLES, SOURCE_FILE, TABLES
from strata.streaming.runs import StreamedTables


def _late(facts: DataFrame, dims: DataFrame, key: str, fact_id: str, lookup: str) -> DataFrame:
    first_run = dims.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("run_date").alias("dim_run_date"))
    f = facts.where(F.col(key).isNotNull())
    return f.join(first_run, key).where(F.col("dim_run_date") > F.col("run_date")).select(
        F.lit(lookup).alias("lookup"),
        F.col(fact_id).cast("bigint").alias("fact_id"),
        F.col(key).cast("bigint").alias("dim_id"),
        F.col("run_date").alias("fact_run_date"),
        "dim_run_date",
        SOURCE_FILE,
    )


def late_lookups(s: StreamedTables) -> DataFrame:
    """Streamed facts whose customer or product landed only in a later run."""
    a = s.appended
    return _late(a("order_headers"), a("customers"), "CustomerID", "OrderID", "customer").unionByName(
        _late(a("ordersdetails"), a("products"), "ProductID", "OrderDetailID", "product")
    )


def first_arrivals(lines: DataFrame) -> DataFrame:
    """The first arrival of each non-NULL OrderDetailID (earliest landing, then file name)."""
    first = lines.where(F.col("OrderDetailID").isNotNull()).groupBy("OrderDetailID").agg(
        F.min(F.struct(LANDED_AT, SOURCE_FILE, "OrderID", "ProductID", "Quantity")).alias("f")
    )
    return first.select("OrderDetailID", "f.OrderID", "f.ProductID", "f.Quantity", f"f.{SOURCE_FILE}", f"f.{LANDED_AT}")


def refreshed(s: StreamedTables, store: WarehouseStore) -> DataFrame:
    """Write the two silver tables from the raw ones, then the five marts from them; returns the row counts of all tables."""
    store.write("silver", "orders_enriched", s.orders())
    store.write("silver", "order_items_enriched", s.order_items())
    orders, items = (store.read("silver", t) for t in SILVER_TABLES)
    # Lines are summed up by order and joined with their orders once; the four marts that need both are read from the result.
    store.write("checked", "header_groups", cube.header_groups(items, orders, several_headers=True))
    marts = cube.header_marts(store.read("checked", "header_groups")) | {"product_performance": gold.product_performance(items)}
    for name, mart in marts.items():
        store.write("gold", name, mart)
    parts = [("bronze", t, s.appended(t)) for t in TABLES]
    parts += [(layer, t, store.read(layer, t)) for layer, names in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)) for t in names]
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(layer).alias("layer"), F.lit(t).alias("table"), "rows") for layer, t, df in parts]
    return reduce(DataFrame.unionByName, counts)


def _split_late(facts: DataFrame, dims: DataFrame, key: str, keep_run: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(facts whose key had landed by their run or never lands, facts whose key landed only later).

    ``keep_run`` names a column for the run that brought a late key; it is NULL for the other facts.
    """
    first = dims.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("run_date").alias("__first_run"))
    tagged = facts.join(first, key, "left")
    late = F.coalesce(F.col("__first_run") > F.col("run_date"), F.lit(False))
    if keep_run:
        tagged = tagged.withColumn(keep_run, F.when(late, F.col("__first_run")))
    return tagged.where(~late).drop("__first_run"), tagged.where(late).drop("__first_run")


def _first_run_rows(dims: DataFrame, key: str) -> DataFrame:
    """Each key's rows of the first run that appended it, dated so early that every fact sees them."""
    first = F.min("run_date").over(Window.partitionBy(key))
    return dims.where(F.col(key).isNotNull()).withColumn("__first", first).where("run_date = __first").drop("__first").withColumn(
        "run_date", F.lit("0001-01-01").cast("date"))


def repaired_orders(appended: dict[str, DataFrame]) -> DataFrame:
    """Streamed orders; those whose customer landed after them get it from the run that first brought it.

    ``backfill_date`` is that run, and NULL for all other orders.  Employee and shipper keep the values of the order's own
    run, and later customer changes alter nothing, so repeating the repair gives the same rows.
    """
    facts, dims = appended["order_headers"], appended["customers"]
    on_time, late = _split_late(facts, dims, "CustomerID", keep_run="backfill_date")
    known = _first_run_rows(dims, "CustomerID")
    kept = silver.orders_enriched(on_time, dims, appended["employees"], appended["shippers"])
    fixed = silver.orders_enriched(late, known, appended["employees"], appended["shippers"])
    return kept.unionByName(fixed)


def repaired_order_items(appended: dict[str, DataFrame]) -> DataFrame:
    """Streamed order lines; those whose product landed after them get it from the run that first brought it.

    Category and supplier hang on the product, so they too were missing; they are those known in the product's own run.
    """
    a = appended
    on_time, late = _split_late(a["ordersdetails"], a["products"], "ProductID", keep_run="backfill_date")
    kept = silver.order_items_enriched(on_time, a["products"], a["categories"], a["suppliers"]).drop("backfill_date")
    # Lookups compare with the run in which the line is completed; its own run is put back afterwards.
    moved = late.withColumnRenamed("run_date", "repair_run_date").withColumnRenamed("backfill_date", "run_date")
    fixed = silver.order_items_enriched(moved, _first_run_rows(a["products"], "ProductID"), a["categories"], a["suppliers"])
    return kept.unionByName(fixed.drop("run_date").withColumnRenamed("repair_run_date", "run_date"))
