"""The incremental (streaming) job over a landing folder of CSV files.

Each run, for one UTC day:

1. ingest: one file stream per table reads every CSV file not read before
   (file names are remembered in the stream's checkpoint, so a file rewritten
   under an old name is never read again) with the table's stored schema, and
   appends its rows to an append-only raw table, tagged with the run date;
2. enrich: new order and order-line rows stream from the raw tables and are
   looked up in the raw dimension rows appended up to their run
   (stream-static joins), then appended to the streamed silver tables;
   order lines are also split into valid and quarantined tables, and
   de-duplicated by OrderDetailID;
3. refresh: the five marts are recomputed in full from the streamed silver tables.

Streams use ``availableNow`` triggers and checkpoints under the warehouse
folder (outside the landing folders); a restart resumes from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans import gold, silver
from strata.sources import csv_landing
from strata.specs import GOLD_TABLES, LANDED_AT, SOURCE_FILE, TABLES
from strata.sources.store import WarehouseStore
from strata.streaming.ingest import add_first_lines

FACTS = ("order_headers", "ordersdetails")


class IncrementalJob:
    def __init__(self, spark: SparkSession, landing: str, warehouse: str, bucket_keys: int = 1_000_000):
        self.spark = spark
        self.bucket_keys = bucket_keys
        self.landing = landing.rstrip("/")
        self.root = warehouse.rstrip("/")
        self.store = WarehouseStore(spark, self.root)

    # -- paths -------------------------------------------------------------
    def raw_path(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver_path(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def _schema_location(self, table: str) -> str:
        return f"{self.root}/_schemas/{table}"

    # -- 1. ingest ---------------------------------------------------------
    def _schema(self, table: str):
        """The stored schema of a landing folder; the declared one is stored on first use."""
        loc = self._schema_location(table)
        stored = csv_landing.load_schema(self.spark, loc)
        if stored is None:
            stored = TABLES[table].csv_schema()
            csv_landing.store_schema(self.spark, stored, loc)
        return stored

    def ingest(self, run_date: dt.date) -> None:
        for table, spec in TABLES.items():
            stream = (
                self.spark.readStream.schema(self._schema(table))
                .options(**csv_landing.CSV_READ_OPTIONS)
                .csv(f"{self.landing}/{table}")
            )
            rows = stream.select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.csv_schema().fields],
                F.concat_ws("/", F.lit(table), F.col("landing_day").cast("string"), F.col("landing_part")).alias(SOURCE_FILE),
                F.col("_metadata.file_modification_time").alias(LANDED_AT),
                F.lit(run_date).alias("run_date"),
            )
            self._append(rows, self.raw_path(table), f"bronze_{table}")

    def _append(self, df: DataFrame, path: str, name: str) -> None:
        q = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", self._checkpoint(name))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    # -- 2. enrich ---------------------------------------------------------
    def _raw_static(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.raw_path(table))

    def _raw_stream(self, table: str) -> DataFrame:
        return self.spark.readStream.schema(self._raw_static(table).schema).parquet(self.raw_path(table))

    def enrich(self) -> None:
        d = self._raw_static
        orders = silver.orders_enriched(self._raw_stream("order_headers"), d("customers"), d("employees"), d("shippers"))
        self._append(orders, self.silver_path("orders_enriched"), "silver_orders")
        items = silver.order_items_enriched(self._raw_stream("ordersdetails"), d("products"), d("categories"),
                                            d("suppliers"))
        self._append(items, self.silver_path("order_items_enriched"), "silver_order_items")
        self._quarantine_items()
        self._dedup_lines()

    def _quarantine_items(self) -> None:
        items = self.spark.readStream.schema(self.spark.read.parquet(self.silver_path("order_items_enriched")).schema) \
            .parquet(self.silver_path("order_items_enriched"))
        valid, bad = quality.quarantine(items, quality.order_item_rules())
        self._append(valid, self.silver_path("order_items_valid"), "silver_order_items_valid")
        self._append(bad, self.silver_path("order_items_quarantine"), "silver_order_items_quarantine")

    def _dedup_lines(self) -> None:
        """Keep the first arrival of each OrderDetailID; later copies are dropped, across restarts."""
        q = (
            self._raw_stream("ordersdetails")
            .writeStream.foreachBatch(lambda batch, _: add_first_lines(self.store, batch, self.bucket_keys))
            .option("checkpointLocation", self._checkpoint("silver_order_lines_dedup"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    # -- 3. refresh ----------------------------------------------------------
    def refresh(self) -> None:
        items = self.spark.read.parquet(self.silver_path("order_items_enriched"))
        orders = self.spark.read.parquet(self.silver_path("orders_enriched"))
        for name, df in gold.all_marts(items, silver.sales_master(items, orders)).items():
            self.store.write("gold", name, df)

    def repair_late_lookups(self) -> None:
        """Write repaired copies of the streamed silver tables in which facts whose customer or
        product landed after them carry the lookups known now."""
        from strata.streaming.backfill import repaired_order_items, repaired_orders

        appended = {t: self._raw_static(t) for t in TABLES}
        self.store.write("silver", "orders_enriched_repaired", repaired_orders(appended))
        self.store.write("silver", "order_items_enriched_repaired", repaired_order_items(appended))

    def run(self, run_date: dt.date) -> None:
        self.ingest(run_date)
        self.enrich()
        self.refresh()

    # -- reports -------------------------------------------------------------
    def rule_failures(self) -> DataFrame:
        """Per run, table and rule: rows appended to the streamed silver tables and rule failures."""
        o = quality.rule_counts(self.spark.read.parquet(self.silver_path("orders_enriched")), quality.order_rules(),
                                keys=("run_date",)).withColumn("table_name", F.lit("orders"))
        i = quality.rule_counts(self.spark.read.parquet(self.silver_path("order_items_enriched")),
                                quality.order_item_rules(), keys=("run_date",)).withColumn("table_name", F.lit("order_items"))
        return o.unionByName(i).select("run_date", "table_name", "rule", "rows", "failed")

    def table_sizes(self) -> DataFrame:
        parts = [("bronze", t, self.raw_path(t)) for t in TABLES]
        parts += [("silver", n, self.silver_path(n)) for n in ("orders_enriched", "order_items_enriched")]
        parts += [("gold", n, self.store.current_path("gold", n)) for n in GOLD_TABLES]
        frames = [self.spark.read.parquet(p).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                  .select(F.lit(layer).alias("layer"), F.lit(t).alias("table"), "rows") for layer, t, p in parts]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
