"""The catch-up stream across restarts, and marts built in one pass."""

import datetime as dt
import tempfile
from strata.published import silver_order_items_enriched, silver_orders_enriched
from strata.specs import TABLES
from strata.streaming.ingest import CatchUpIngest
from tests.compare import spark_rows

SPEC = TABLES["ordersdetails"]


def land(spark, folder: str, day: int, name: str, rows: list[tuple]) -> None:
    landed = dt.datetime(2024, 1, day, 5, 0, 0, 7)
    spark.createDataFrame([(*r, f"ordersdetails/{name}", landed) for r in rows], SPEC.schema()).coalesce(1).write.mode("append").parquet(folder)


def test_a_restart_reads_each_file_name_once(spark):
    folder, warehouse = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    paused = dt.date(2024, 1, 3), dt.date(2024, 1, 6)
    start = lambda: CatchUpIngest(spark, warehouse, *paused, keep_first_lines=True, bucket_keys=10)
    land(spark, folder, 2, "a.csv", [(1, 1, 1, 5), (1, 1, 1, 5), (None, 1, 1, 5)])
    start().run({"ordersdetails": folder})
    assert start().first_lines().count() == 1
    land(spark, folder, 4, "a.csv", [(9, 9, 9, 9)])  # a made-up file that lands again with other rows
    land(spark, folder, 4, "b.csv", [(1, 1, 1, 7), (25, 2, 1, 1)])
    land(spark, folder, 5, "b.csv", [(1, 1, 1, 7), (25, 2, 1, 1)])
    start().run({"ordersdetails": folder})
    files = {r["SourceFile"][-5:]: (str(r["run_date"]), r["rows_appended"], r["ignored_landings"]) for r in start().files("ordersdetails").collect()}
    assert files == {"a.csv": ("2024-01-02", 3, 1), "b.csv": ("2024-01-06", 2, 1)}
    before = spark_rows(start().appended("ordersdetails"))
    assert sum(before.values()) == 5
    start().run({"ordersdetails": folder})  # nothing new has landed
    again = start()
    assert spark_rows(again.appended("ordersdetails")) == before
    batch = spark.read.schema(SPEC.schema()).parquet(folder)
    again._append("ordersdetails", batch, 1)  # a batch repeated after a failure
    assert spark_rows(again.appended("ordersdetails")) == before
    lines = {r["OrderDetailID"]: r["Quantity"] for r in start().first_lines().collect()}
    assert lines == {1: 5, 25: 1}
