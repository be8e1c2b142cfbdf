"""Catching up with landed files: a checkpointed stream appends each file name once to a raw table.

The landing folder of a table holds Parquet files with the rows of one or more
landings, each row with its landing file and time.  A run reads the Parquet files
that no run before it has read.  Of every landing file new to the table it appends
the first landing, whole; what lands later under the same name is only noted.
Rows carry the date of the run that was due for them: the day on which they landed,
or the day on which runs resumed after a pause.

Each micro-batch is one snapshot of the raw table, written together with a log of
its landings.  A batch that is repeated after a failure finds itself in the log.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.scalar import utc_date
from strata.sources.store import WarehouseStore, key_bucket
from strata.specs import LANDED_AT, ORDERS_DETAILS, SOURCE_FILE, TABLES
from strata.streaming.backfill import first_arrivals
from strata.streaming.runs import run_date_of

LAYER = "appended"
FIRST_LINES = "first_lines"


def add_first_lines(store: WarehouseStore, batch: DataFrame, bucket_keys: int) -> None:
    """Add the order lines of a micro-batch to the table of first arrivals; lines that it has stay as they are.

    The table is kept in buckets of neighbouring keys, and a batch reads and writes only those that its lines fall into.
    Repeating a batch changes nothing.
    """
    keyed = batch.where(F.col(ORDERS_DETAILS.key).isNotNull()).select(*ORDERS_DETAILS.all_columns)
    touched = [r[0] for r in keyed.select(key_bucket(ORDERS_DETAILS.key, bucket_keys)).distinct().collect()]
    if touched:
        kept = store.read_buckets(FIRST_LINES, ORDERS_DETAILS, touched)
        store.write_buckets(FIRST_LINES, ORDERS_DETAILS, first_arrivals(kept.unionByName(keyed)), bucket_keys)


class CatchUpIngest:
    def __init__(self, spark: SparkSession, warehouse: str, paused_after: dt.date | None = None, resumed_on: dt.date | None = None,
                 keep_first_lines: bool = False, bucket_keys: int = 1_000_000):
        """``warehouse`` holds tables and checkpoints.  No runs were due between ``paused_after`` and ``resumed_on``.

        With ``keep_first_lines``, each batch also goes into a table of order lines that has every line once.
        """
        self.spark, self.root = spark, warehouse.rstrip("/")
        self.store = WarehouseStore(spark, self.root)
        self.pause = (paused_after, resumed_on)
        self.keep_first_lines, self.bucket_keys = keep_first_lines, bucket_keys

    def run(self, landing: dict[str, str]) -> None:
        """Append what is new in the landing folders, given by table; the tables are read side by side."""
        with ThreadPoolExecutor(max_workers=max(1, len(landing))) as pool:
            list(pool.map(self._ingest, landing, landing.values()))

    def _ingest(self, table: str, path: str) -> None:
        # As a pattern, the path may also be that of a single file.
        stream = self.spark.readStream.schema(TABLES[table].schema()).parquet(f"{path.rstrip('/')}*")
        stream.writeStream.foreachBatch(lambda batch, number: self._append(table, batch, number)).option(
            "checkpointLocation", f"{self.root}/_checkpoints/{table}").trigger(availableNow=True).start().awaitTermination()

    def _append(self, table: str, batch: DataFrame, number: int) -> None:
        landings = batch.groupBy(SOURCE_FILE, LANDED_AT).agg(F.count("*").alias("rows"))
        known = self.store.read_companions(LAYER, [table])
        if known is None:
            seen = landings.select(SOURCE_FILE).limit(0)
        elif not known.where(F.col("batch") == number).isEmpty():
            return
        else:
            seen = known.select(SOURCE_FILE).distinct()
        # The log has one row per landing: its size follows the number of files, not of rows.
        earliest = F.min(LANDED_AT).over(Window.partitionBy(SOURCE_FILE)) == F.col(LANDED_AT)
        judged = landings.join(seen.withColumn("old", F.lit(True)), SOURCE_FILE, "left").withColumn("first", earliest & F.col("old").isNull())
        log = judged.select(SOURCE_FILE, LANDED_AT, "rows", "first", F.lit(number).cast("bigint").alias("batch"),
                            run_date_of(utc_date(LANDED_AT), *self.pause).alias("run_date"))
        rows = batch.join(log.where("first").select(SOURCE_FILE, LANDED_AT, "run_date"), [SOURCE_FILE, LANDED_AT])
        if self.keep_first_lines and table == ORDERS_DETAILS.name:
            add_first_lines(self.store, rows, self.bucket_keys)
        self.store.write(LAYER, table, rows, companion=log)

    def first_lines(self) -> DataFrame:
        """The appended order lines without later copies of a line; needs ``keep_first_lines``."""
        found = self.store.read(FIRST_LINES, ORDERS_DETAILS.name)
        return self.spark.createDataFrame([], ORDERS_DETAILS.schema()) if found is None else found

    def appended(self, table: str) -> DataFrame:
        """All rows of a raw table, with their ``run_date``."""
        return self.store.read_all(LAYER, [table])

    def files(self, table: str) -> DataFrame:
        """One row per landing file: its first landing, the run and the rows that it brought, and how often it landed again."""
        log = self.store.read_companions(LAYER, [table])
        first = lambda c: F.max(F.when(F.col("first"), F.col(c)))
        return log.groupBy(SOURCE_FILE).agg(first(LANDED_AT).alias("first_landed_at"), first("run_date").alias("run_date"),
                                            first("rows").alias("rows_appended"), F.count_if(~F.col("first")).alias("ignored_landings"))
