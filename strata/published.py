"""Every published table and report as a function of (spark, landing folder).

The folder holds one Parquet table per landing table (the union of its
landed deliveries).  Each function builds its result from those tables with
the library's plans and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalar import MONEY, month_label, utc_date
from strata.operators import quality, sketches
from strata.operators.joins import tasks_for
from strata.operators.replay import DeliveryReplay
from strata.plans import cube, dashboard, forecast, gold, history, landing_reports, releases, silver, withdrawal
from strata.plans.raw import RawLayer
from strata.session import work_dir
from strata.sources.landing import landed_path, read_all_landed, read_landed
from strata.sources.store import WarehouseStore
from strata.specs import SHIPMENTS, SOURCE_FILE, TABLES
from strata.streaming import backfill
from strata.streaming.ingest import CatchUpIngest
from strata.streaming.runs import StreamedTables

ORDER_TABLES = ("order_headers", "customers", "employees", "shippers")
ITEM_TABLES = ("ordersdetails", "products", "categories", "suppliers")


def _raw(spark: SparkSession, folder: str, tables) -> RawLayer:
    return RawLayer.from_folder(spark, folder, tables)


def _state(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _raw(spark, folder, [table]).state(table).select(*TABLES[table].all_columns)


# -- bronze: replayed raw tables ----------------------------------------
def bronze_categories_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "categories")


def bronze_customers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "customers")


def bronze_employees_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "employees")


def bronze_order_headers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "order_headers")


def bronze_ordersdetails_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "ordersdetails")


def bronze_products_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "products")


def bronze_shippers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "shippers")


def bronze_suppliers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "suppliers")


# -- silver ---------------------------------------------------------------
def orders_enriched_from(raw: RawLayer, even: bool = False) -> DataFrame:
    return silver.orders_enriched(*(raw.state(t) for t in ORDER_TABLES), even=even)


def order_items_enriched_from(raw: RawLayer, even: bool = False) -> DataFrame:
    return silver.order_items_enriched(*(raw.state(t) for t in ITEM_TABLES), even=even)


def sales_master_from(raw: RawLayer) -> DataFrame:
    lines, *products = (raw.state(t) for t in ITEM_TABLES)
    return silver.sales_master_of_lines(lines, orders_enriched_from(raw), *products)


def silver_orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return orders_enriched_from(_raw(spark, folder, ORDER_TABLES))


def silver_order_items_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return order_items_enriched_from(_raw(spark, folder, ITEM_TABLES))


def silver_employees_clean(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_employees(_state(spark, folder, "employees"))


def sales_master(spark: SparkSession, folder: str) -> DataFrame:
    return sales_master_from(_raw(spark, folder, None))


# -- gold -------------------------------------------------------------------
def gold_sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    return gold.sales_overview(sales_master(spark, folder))


def gold_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return gold.product_performance(order_items_enriched_from(_raw(spark, folder, ITEM_TABLES), even=True))


def gold_customer_geography(spark: SparkSession, folder: str) -> DataFrame:
    return gold.customer_geography(sales_master(spark, folder))


def gold_employee_performance(spark: SparkSession, folder: str) -> DataFrame:
    return gold.employee_performance(sales_master(spark, folder))


def gold_shipper_performance(spark: SparkSession, folder: str) -> DataFrame:
    return gold.shipper_performance(sales_master(spark, folder))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return gold.category_monthly_revenue(sales_master(spark, folder))


def country_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return gold.country_monthly_revenue(sales_master(spark, folder))


def supplier_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return gold.supplier_country_revenue(silver_order_items_enriched(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The sales cube over lines and orders that are stored clustered by order; written as a mart of its own and read back."""
    raw = _raw(spark, folder, None)
    store = WarehouseStore(spark, work_dir(spark, "cube"))
    files = tasks_for(raw.state("ordersdetails")) or int(spark.conf.get("spark.sql.shuffle.partitions"))
    items = store.write_clustered("silver", "order_items_enriched", order_items_enriched_from(raw), "OrderID", files)
    orders = store.write_clustered("silver", "orders_enriched", orders_enriched_from(raw), "OrderID", files)
    store.write("gold", "sales_cube", cube.sales_cube(items, orders))
    return store.read("gold", "sales_cube")


def gold_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, None)
    items = order_items_enriched_from(raw)
    return gold.mart_reconciliation(gold.all_marts(items, sales_master_from(raw)), items)


# -- dashboard --------------------------------------------------------------
def dash_sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.sales_kpis(gold_sales_overview(spark, folder))


def dash_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.monthly_trend(gold_sales_overview(spark, folder))


def dash_revenue_by_shipper(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.revenue_by_shipper(gold_shipper_performance(spark, folder))


def dash_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.revenue_by_category(gold_product_performance(spark, folder))


def dash_top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_products_by_revenue(gold_product_performance(spark, folder))


def dash_top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_products_by_quantity(gold_product_performance(spark, folder))


def dash_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.country_summary(gold_customer_geography(spark, folder))


def dash_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_customers(gold_customer_geography(spark, folder))


def dash_employee_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.employee_summary(gold_employee_performance(spark, folder))


def shipping_delay_by_shipper(spark: SparkSession, folder: str) -> DataFrame:
    """Late shipments per shipper, from the raw shipments table that this writes."""
    raw = _raw(spark, folder, ["order_headers", "shippers"])
    store = WarehouseStore(spark, work_dir(spark, "shipments"))
    store.write("bronze", SHIPMENTS.name, DeliveryReplay(read_landed(spark, folder, SHIPMENTS), SHIPMENTS).state())
    return dashboard.shipping_delay_by_shipper(store.read("bronze", SHIPMENTS.name), raw.state("order_headers"), raw.state("shippers"))


# -- data quality -------------------------------------------------------------
def expect_orders_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rule_counts(silver_orders_enriched(spark, folder), quality.order_rules()).drop("rows")


def expect_order_items_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rule_counts(silver_order_items_enriched(spark, folder), quality.order_item_rules()).drop("rows")


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of orders, written together with the table of valid ones."""
    store = WarehouseStore(spark, work_dir(spark, "judged"))
    orders = orders_enriched_from(_raw(spark, folder, ORDER_TABLES), even=True)
    _, bad = quality.write_split(store, "silver", "orders_judged", orders, quality.order_rules())
    return bad


def quarantine_release_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay of an order line in quarantine, by a check at the end of each day."""
    raw = _raw(spark, folder, ["ordersdetails", "products"])
    return releases.quarantine_stays(raw.replay("ordersdetails"), raw.replay("products"))


QUARANTINED_ITEM_COLUMNS = [
    "OrderDetailID", "OrderID", "ProductID", "Quantity", "Price", "ProductName", "LineRevenue", "SourceFile",
]


def quarantine_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of order lines, written together with the table of valid ones."""
    store = WarehouseStore(spark, work_dir(spark, "judged"))
    items = order_items_enriched_from(_raw(spark, folder, ITEM_TABLES), even=True)
    _, bad = quality.write_split(store, "silver", "order_items_judged", items, quality.order_item_rules())
    return bad.select(*QUARANTINED_ITEM_COLUMNS, "LandedAt", "failed_rules")


def drop_failing_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drop_failing(silver_order_items_enriched(spark, folder), quality.order_item_rules())


# -- landing reports ---------------------------------------------------------


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.table_freshness(read_all_landed(spark, folder))


def resent_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.resent_files(read_all_landed(spark, folder))


def landing_key_validation(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, None)
    return landing_reports.key_validation({t: raw.replay(t) for t in TABLES})


def bronze_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, None)
    return landing_reports.batch_load_report({t: raw.replay(t) for t in TABLES})


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.run_totals(bronze_batch_load(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, None)
    return landing_reports.table_profile({t: raw.state(t).select(*TABLES[t].all_columns) for t in TABLES})


# -- history -------------------------------------------------------------------
def customer_change_detect(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_change_detect(_raw(spark, folder, ["customers"]).replay("customers"))


def delivery_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return history.delivery_change_counts(_raw(spark, folder, ["customers"]).replay("customers"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_cohort_retention(_state(spark, folder, "order_headers"))


def foreign_key_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, None)
    return landing_reports.foreign_key_report({t: raw.state(t) for t in TABLES})


def customer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_version_history(_raw(spark, folder, ["customers"]).replay("customers"))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_price_history(_raw(spark, folder, ["products"]).replay("products"))


def late_rows_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.late_rows_by_month(sales_master(spark, folder))


def repricing_impact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, None)
    return history.repricing_impact_by_month(sales_master_from(raw), history.product_price_history(raw.replay("products")))


def month_restatement_diff(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, None)
    final = gold.sales_overview(sales_master_from(raw))
    months = history.landing_months(raw.landed["order_headers"])
    return history.month_restatement_diff(
        raw.replay("order_headers"), raw.replay("ordersdetails"), raw.replay("products"), final, months
    )


def month_close_report(spark: SparkSession, folder: str) -> DataFrame:
    late = history.late_lines_by_month(sales_master(spark, folder), _raw(spark, folder, ["ordersdetails"]).replay("ordersdetails"))
    return history.month_close_report(month_restatement_diff(spark, folder), late)


# -- line and customer reports --------------------------------------------------
def orphan_line_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, ["ordersdetails", "order_headers", "products"])
    return history.orphan_lines(raw.state("ordersdetails"), raw.state("order_headers"), raw.state("products"))


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, ["order_headers", "ordersdetails"])
    return history.orders_without_lines(raw.state("order_headers"), raw.state("ordersdetails"))


def namesake_customers(spark: SparkSession, folder: str) -> DataFrame:
    return history.namesake_customers(_state(spark, folder, "customers"))


def hot_product_share(spark: SparkSession, folder: str) -> DataFrame:
    return history.hot_products(_state(spark, folder, "ordersdetails"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return history.products_bought_together(_state(spark, folder, "ordersdetails"))


# -- approximate ----------------------------------------------------------------
def approx_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    m = sales_master(spark, folder).withColumn("YearMonth", month_label("OrderDate"))
    return m.groupBy("YearMonth").agg(sketches.approx_distinct("OrderID").alias("estimated_orders"))


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder, ["order_headers", "customers"])
    oc = history.customer_countries_of_orders(raw.state("order_headers"), raw.state("customers"))
    return oc.groupBy("Country").agg(sketches.approx_distinct("CustomerID").alias("estimated_customers"))


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    items = silver_order_items_enriched(spark, folder).where(F.col("LineRevenue").isNotNull())
    q = items.groupBy("CategoryName").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        sketches.approx_quantiles("LineRevenue", [0.5, 0.9, 0.99]).alias("q"),
    )
    return q.select("CategoryName", "lines", *[F.col("q")[i].cast(MONEY).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(_state(spark, folder, "ordersdetails"), "ProductID", share=0.01)


def revenue_forecast_next_month(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.next_month_forecast(category_monthly_revenue(spark, folder))


# -- incremental (streamed) tables, built for a whole run history -------------
def _streamed(spark: SparkSession, folder: str, tables=None, **schedule) -> StreamedTables:
    return StreamedTables(read_all_landed(spark, folder, tables), **schedule)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _ingested(spark: SparkSession, folder: str, tables=None) -> CatchUpIngest:
    """Raw tables that a stream over the landed files has appended to, in a new warehouse."""
    ingest = CatchUpIngest(spark, work_dir(spark, "stream"))
    ingest.run({t: landed_path(folder, t) for t in tables or TABLES})
    return ingest


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """What the stream noted of every landing file: the landing that it appended and those that it ignored."""
    ingest = _ingested(spark, folder)
    return _union_all([ingest.files(t).select(F.lit(t).alias("table"), SOURCE_FILE, "first_landed_at", "rows_appended", "ignored_landings") for t in TABLES])


def silver_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _streamed(spark, folder, ORDER_TABLES).orders()


def silver_order_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _streamed(spark, folder, ITEM_TABLES).order_items()


def stream_gold_sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    return gold.sales_overview(_streamed(spark, folder).master())


def stream_rule_failures_by_run(spark: SparkSession, folder: str) -> DataFrame:
    s = _streamed(spark, folder)
    o = quality.rule_counts(s.orders(), quality.order_rules(), keys=("run_date",)).withColumn("table_name", F.lit("orders"))
    i = quality.rule_counts(s.order_items(), quality.order_item_rules(), keys=("run_date",)).withColumn(
        "table_name", F.lit("order_items"))
    return o.unionByName(i).select("run_date", "table_name", "rule", "rows", "failed")


def stream_quarantine_order_items(spark: SparkSession, folder: str) -> DataFrame:
    _, bad = quality.quarantine(_streamed(spark, folder, ITEM_TABLES).order_items(), quality.order_item_rules())
    return bad.select(*QUARANTINED_ITEM_COLUMNS, "run_date", "failed_rules")


def late_lookup_backfill(spark: SparkSession, folder: str) -> DataFrame:
    s = _streamed(spark, folder, ["order_headers", "customers", "ordersdetails", "products"])
    return backfill.late_lookups(s)


def stream_customer_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed orders after late customers are filled in, with the run that brought each."""
    s = _streamed(spark, folder, ORDER_TABLES)
    return backfill.repaired_orders({t: s.appended(t) for t in ORDER_TABLES})


def dedup_order_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines as a stream keeps them: the first arrival of each."""
    ingest = CatchUpIngest(spark, work_dir(spark, "stream"), keep_first_lines=True)
    ingest.run({"ordersdetails": landed_path(folder, "ordersdetails")})
    return ingest.first_lines().select("OrderDetailID", "OrderID", "ProductID", "Quantity", SOURCE_FILE, "LandedAt")


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed files into raw tables, refresh silver and gold from them, and report all sizes."""
    ingest = _ingested(spark, folder)
    return backfill.refreshed(StreamedTables.stored({t: ingest.appended(t) for t in TABLES}), ingest.store)


# -- jobs that write: batch refresh and landing files -------------------------
def daily_batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily batch job and report table sizes: one run catches up to the day before the last, the next adds the last day."""
    from strata.plans.batch import DailyBatchJob

    landed = read_all_landed(spark, folder)
    last = _union_all([df.agg(F.max(utc_date("LandedAt")).alias("day")) for df in landed.values()]).agg(F.max("day")).first()[0]
    warehouse = work_dir(spark, "warehouse")
    job = DailyBatchJob(spark, warehouse)
    for through in [last - dt.timedelta(days=1), last]:
        job.run(landed, through)
    return job.table_sizes()


def withdraw_faulty_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """What each month's sales gain or lose when all deliveries of March 2024 are taken back."""
    from strata.plans.batch import DailyBatchJob

    day = utc_date("LandedAt")
    faulty = (day >= F.lit("2024-03-01").cast("date")) & (day < F.lit("2024-04-01").cast("date"))
    after = withdrawal.withdraw(read_all_landed(spark, folder), faulty, DailyBatchJob(spark, work_dir(spark, "withdrawn")))
    return withdrawal.monthly_changes(gold_sales_overview(spark, folder), after)


def csv_landing_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write customers' first landings as headed CSV files and read them back with a declared schema."""
    from strata.sources import csv_landing
    from strata.streaming.runs import appended_rows

    spec = TABLES["customers"]
    root = work_dir(spark, "landing")
    csv_landing.write_landing_files(appended_rows(read_all_landed(spark, folder, ["customers"])["customers"]), root, spec)
    return csv_landing.read_landing_files(spark, root, spec)


def landing_schema_report(spark: SparkSession, landing_root: str, tables=None) -> DataFrame:
    """Infer each landing folder's CSV schema once, store it beside the data, and reuse it.

    ``landing_root`` holds one folder of landing files per table.  One row per
    table and column of the stored schema, with whether a second lookup was
    served from the store.
    """
    from strata.sources import csv_landing

    rows = []
    for name in tables or TABLES:
        folder = f"{landing_root.rstrip('/')}/{name}"
        location = f"{landing_root.rstrip('/')}/_schemas/{name}"
        schema, _ = csv_landing.schema_for(spark, folder, location)
        _, reused = csv_landing.schema_for(spark, folder, location)
        rows += [(name, f.name, i + 1, f.dataType.simpleString(), reused) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "table string, column_name string, position int, data_type string, reused boolean")
