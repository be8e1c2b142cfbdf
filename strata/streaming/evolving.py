"""Catching up with CSV files whose layout changes: new columns join the table, values that do not fit are set aside.

Every file names its columns in its first line, in any order.  A checkpointed
stream reads each file once and matches columns by name.  The schema, stored
beside the landing files, grows by every column that it does not have yet.
Lines that repeat the first one are no data.
A value that its column's parser cannot read becomes NULL there and is kept,
unchanged, in ``rescued``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.csv_landing import CSV_READ_OPTIONS
from strata.sources.store import WarehouseStore
from strata.specs import SOURCE_FILE

LAYER = "evolving"
SCHEMAS = "_schemas"
RESCUED = "rescued"


class EvolvingIngest:
    def __init__(self, spark: SparkSession, landing: str, warehouse: str, table: str,
                 parsers: dict[str, tuple[T.DataType, Callable[[Column], Column]]], most_columns: int = 64):
        """``landing/<table>/landing_day=<day>/landing_part=<part>/`` holds the files, ``warehouse`` the table and its checkpoint.

        ``parsers`` gives the type of a column and how its text is read, NULL meaning that it does not fit.  Columns
        without one stay texts.  A file may have at most ``most_columns``; one with more stops the run.
        """
        self.spark, self.table, self.parsers, self.most_columns = spark, table, parsers, most_columns
        self.folder, self.root = f"{landing.rstrip('/')}/{table}", warehouse.rstrip("/")
        self.schemas, self.store = WarehouseStore(spark, landing), WarehouseStore(spark, warehouse)

    def schema(self) -> T.StructType:
        """The stored schema: all columns seen so far, in the order in which they appeared."""
        stored = self.schemas.read(SCHEMAS, self.table)
        fields = [] if stored is None else sorted(stored.collect(), key=lambda r: r["position"])
        return T.StructType([T.StructField(r["name"], self.parsers.get(r["name"], (T.StringType(), None))[0]) for r in fields])

    def _widened(self, heads: DataFrame) -> T.StructType:
        """The stored schema after it has taken in the columns that ``heads`` adds."""
        known = self.schema().names
        seen = heads.select(F.posexplode("names").alias("at", "name")).where("name is not null").groupBy("name").agg(F.min("at").alias("at"))
        new = [r["name"] for r in sorted(seen.collect(), key=lambda r: (r["at"], r["name"])) if r["name"] not in known]
        if new:
            rows = [(i, n) for i, n in enumerate([*known, *new])]
            self.schemas.write(SCHEMAS, self.table, self.spark.createDataFrame(rows, "position int, name string").coalesce(1))
        return self.schema()

    def run(self) -> None:
        """Append the rows of all files that no run before has read."""
        texts = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(self.most_columns + 1)])
        options = CSV_READ_OPTIONS | {"header": "false", "mode": "PERMISSIVE"}
        stream = self.spark.readStream.schema(texts).options(**options).csv(self.folder)
        rows = stream.select(F.array(*texts.names).alias("values"),
                             F.concat_ws("/", F.lit(self.table), F.col("landing_day").cast("string"), "landing_part").alias(SOURCE_FILE),
                             F.col("_metadata.file_path").alias("file"))
        rows.writeStream.foreachBatch(self._append).option("checkpointLocation", f"{self.root}/_checkpoints/{self.table}").trigger(
            availableNow=True).start().awaitTermination()

    def _append(self, batch: DataFrame, number: int) -> None:
        log = self.store.read_companions(LAYER, [self.table])
        if log is not None and not log.where(F.col("batch") == number).isEmpty():
            return  # the batch was written before the run stopped
        # One task reads a whole file in order, so the first line has the smallest number.
        lines = batch.withColumn("line", F.monotonically_increasing_id())
        heads = lines.groupBy("file").agg(F.min_by("values", "line").alias("names")).withColumn("batch", F.lit(number).cast("bigint")).persist()
        if not heads.where(F.get("names", F.lit(self.most_columns)).isNotNull()).isEmpty():
            raise ValueError(f"a file of {self.table} has more than {self.most_columns} columns")
        schema = self._widened(heads)
        rows = batch.join(heads.select("file", "names"), "file").where(~F.col("values").eqNullSafe(F.col("names")))
        self.store.write(LAYER, self.table, rows.select(*self._parsed(schema), SOURCE_FILE), companion=heads)
        heads.unpersist()

    def _parsed(self, schema: T.StructType) -> list[Column]:
        """The columns of ``schema``, and the values that do not fit them, in the order of the file."""
        columns, misfits = [], []
        for name in schema.names:
            at = F.array_position("names", F.lit(name)).cast("int")
            text = F.when(at > 0, F.get("values", at - 1))
            value = self.parsers[name][1](text) if name in self.parsers else text
            columns.append(value.alias(name))
            misfits.append(F.when(text.isNotNull() & value.isNull(), F.struct(at.alias("at"), F.concat(F.lit(f"{name}="), text).alias("text"))))
        found = F.transform(F.sort_array(F.array_compact(F.array(*misfits))), lambda m: m["text"])
        return [*columns, F.when(F.size(found) > 0, found).alias(RESCUED)]

    def rows(self) -> DataFrame:
        """All rows read so far; columns that a row's file did not have are NULL."""
        extra = [T.StructField(RESCUED, T.ArrayType(T.StringType())), T.StructField(SOURCE_FILE, T.StringType())]
        schema = T.StructType([*self.schema().fields, *extra])
        found = self.store.read_all(LAYER, [self.table], schema)
        return self.spark.createDataFrame([], schema) if found is None else found
