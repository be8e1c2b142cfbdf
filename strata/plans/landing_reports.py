"""Reports over landed deliveries: freshness, re-sent files, key problems, load reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.scalar import utc_date
from strata.operators.replay import DeliveryReplay
from strata.specs import LANDED_AT, SOURCE_FILE, TABLES

_DELIVERY = [SOURCE_FILE, LANDED_AT]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def deliveries(landed: DataFrame) -> DataFrame:
    """One row per delivery (SourceFile, LandedAt) with its row count; pre-aggregated map-side."""
    return landed.groupBy(*_DELIVERY).agg(F.count(F.lit(1)).alias("rows"))


def table_freshness(landed: dict[str, DataFrame]) -> DataFrame:
    """Files, deliveries, rows, first and latest landing, and landing days per table."""
    frames = []
    for name, df in landed.items():
        d = deliveries(df)
        frames.append(d.agg(
            F.count_distinct(SOURCE_FILE).cast("bigint").alias("files"),
            F.count(F.lit(1)).cast("bigint").alias("deliveries"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.min(LANDED_AT).alias("first_landed_at"),
            F.max(LANDED_AT).alias("last_landed_at"),
            F.count_distinct(utc_date(LANDED_AT)).cast("bigint").alias("landing_days"),
        ).select(F.lit(name).alias("table"), "*"))
    return _union(frames)


def resent_files(landed: dict[str, DataFrame]) -> DataFrame:
    """Files landed more than once under one name, and whether every landing held the same rows.

    Exact multiset comparison without collecting a file: rows are counted per
    (file, row content, landing); a file's landings agree when every distinct
    row appears in every landing with one and the same count.
    """
    frames = []
    for name, df in landed.items():
        spec = TABLES[name]
        per_landing = deliveries(df)
        files = per_landing.groupBy(SOURCE_FILE).agg(
            F.count(F.lit(1)).cast("bigint").alias("landings"),
            F.min(LANDED_AT).alias("first_landed_at"),
            F.max(LANDED_AT).alias("last_landed_at"),
            F.min(F.struct(LANDED_AT, "rows")).alias("_first"),
        ).where(F.col("landings") >= 2)
        content = df.groupBy(SOURCE_FILE, *spec.column_names, LANDED_AT).agg(F.count(F.lit(1)).alias("n"))
        per_row = content.groupBy(SOURCE_FILE, *spec.column_names).agg(
            F.count(F.lit(1)).alias("in_landings"), F.min("n").alias("lo"), F.max("n").alias("hi")
        )
        agree = per_row.join(files.select(SOURCE_FILE, "landings"), SOURCE_FILE).groupBy(SOURCE_FILE).agg(
            F.bool_and((F.col("in_landings") == F.col("landings")) & (F.col("lo") == F.col("hi"))).alias("same_rows")
        )
        frames.append(files.join(agree, SOURCE_FILE, "left").select(
            F.lit(name).alias("table"), SOURCE_FILE, "landings", "first_landed_at", "last_landed_at",
            F.col("_first.rows").cast("bigint").alias("rows_first"),
            F.coalesce("same_rows", F.lit(True)).alias("same_rows"),
        ))
    return _union(frames)


def key_validation(replays: dict[str, DeliveryReplay]) -> DataFrame:
    """Per delivery: NULL keys and keys carried by conflicting rows (which block an upsert)."""
    return _union([r.key_issues() for r in replays.values()])


def key_quarantine(landed: DataFrame, replay: DeliveryReplay) -> DataFrame:
    """The offending rows of a table's deliveries, each with its issue."""
    key = replay.key
    conflicts = replay.per_key.where("_conflict").select(*_DELIVERY, key)
    bad_keyed = landed.join(conflicts, [*_DELIVERY, key], "left_semi").withColumn("issue", F.lit("conflicting_key"))
    nulls = landed.where(F.col(key).isNull()).withColumn("issue", F.lit("null_key"))
    return bad_keyed.unionByName(nulls)


def batch_load_report(replays: dict[str, DeliveryReplay]) -> DataFrame:
    """Per delivery of every table: status, incoming, new and total rows."""
    return _union([r.report(name) for name, r in replays.items()])


def run_totals(report: DataFrame) -> DataFrame:
    """Per landing date: deliveries applied and rejected, rows received, added and stored.

    ``report`` holds one row per delivery; the window spans landing days, never data rows.
    """
    r = report.withColumn("run_date", utc_date(LANDED_AT))
    per_day = r.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_if(F.col("status") == "rejected").cast("bigint").alias("rejected"),
        F.sum("incoming_rows").cast("bigint").alias("incoming_rows"),
        F.sum("new_rows").cast("bigint").alias("new_rows"),
    )
    # A table's stored count is the running sum of its new rows, so the sum over
    # all tables after a day is the running sum of every table's new rows.
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "run_date", "deliveries", "rejected", "incoming_rows", "new_rows",
        F.sum("new_rows").over(w).cast("bigint").alias("total_rows"),
    )


_TYPE_NAMES = {"bigint": "bigint", "int": "int", "string": "string", "decimal(12,2)": "decimal(12,2)",
               "timestamp": "timestamp"}


def table_profile(states: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, type, row count and NULL count, in one pass per table.

    Landing tables are profiled in landing column order; any other table (a
    silver or gold table, say) in its own column order.
    """
    frames = []
    for name, df in states.items():
        cols = TABLES[name].all_columns if name in TABLES else df.columns
        types = dict(df.dtypes)
        agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"__n{i}")
                                                          for i, c in enumerate(cols)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(_TYPE_NAMES.get(types[c], types[c])).alias("data_type"), F.col(f"__n{i}").alias("nulls"))
            for i, c in enumerate(cols)
        ])).alias("c")
        frames.append(agg.select(stacked, "__rows").select(
            F.lit(name).alias("table"), "c.column_name", F.col("c.position").cast("int").alias("position"),
            "c.data_type", F.col("__rows").cast("bigint").alias("rows"), F.col("c.nulls").cast("bigint").alias("nulls"),
        ))
    return _union(frames)


#: Child table, its column, and the table whose key it names.
FOREIGN_KEYS = [
    ("order_headers", "CustomerID", "customers"), ("order_headers", "EmployeeID", "employees"), ("order_headers", "ShipperID", "shippers"),
    ("ordersdetails", "OrderID", "order_headers"), ("ordersdetails", "ProductID", "products"),
    ("products", "CategoryID", "categories"), ("products", "SuppliersID", "suppliers"),
]


def foreign_key_report(states: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key of the raw layer: stored rows, those without a value, and those whose value matches nothing.

    Rows are counted per value before the join, so a value held by very many rows is one row there.
    """
    reports = []
    for child, column, parent in FOREIGN_KEYS:
        values = states[child].groupBy(F.col(column).alias("v")).agg(F.count("*").alias("n"))
        keys = states[parent].select(F.col(TABLES[parent].key).alias("v"), F.lit(True).alias("known")).where("v is not null").distinct()
        lost = F.col("v").isNotNull() & F.col("known").isNull()
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        reports.append(values.join(keys, "v", "left").agg(
            total("n").alias("rows"), total(F.when(F.col("v").isNull(), F.col("n"))).alias("null_rows"),
            total(F.when(lost, F.col("n"))).alias("unmatched_rows"), F.count_if(lost).alias("unmatched_keys"),
        ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "*"))
    return reduce(DataFrame.unionByName, reports)
