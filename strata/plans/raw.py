"""The raw (bronze) layer as replayed from landed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.replay import DeliveryReplay
from strata.sources.landing import landed_path, read_landed
from strata.specs import TABLES

# Written raw states, keyed by (landed table path, its size, file count and modification time).
_WRITTEN: dict[tuple, str] = {}


def _signature(spark: SparkSession, path: str) -> tuple:
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jp.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(jp)
    return (path, int(summary.getLength()), int(summary.getFileCount()), int(fs.getFileStatus(jp).getModificationTime()))


class RawLayer:
    """Landed tables and their replayed raw states, built lazily per table."""

    def __init__(self, landed: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None):
        self.landed = landed
        self.stored = stored or {}
        self._replays: dict[str, DeliveryReplay] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, tables=None, write_states: bool = True) -> "RawLayer":
        """Raw layer of a folder of landed tables.

        With ``write_states`` each replayed raw table is written once (per
        version of its landed input) under the shared checkpoint folder and
        read back, as the bronze layer of a warehouse would be: later plans
        start from the stored table instead of replaying the deliveries.
        """
        names = list(tables or TABLES)
        layer = cls(_LazyLanded(spark, folder, names))
        if write_states:
            layer._spark = spark
            layer._paths = {t: landed_path(folder, t) for t in names}
        return layer

    _spark = None

    def replay(self, table: str) -> DeliveryReplay:
        if table not in self._replays:
            keep = None
            if self._spark is not None and not self.stored:
                def keep(name, df, table=table):
                    return self._written(table, name, df)
            self._replays[table] = DeliveryReplay(
                self.landed[table], TABLES[table], self.stored.get(table), keep=keep)
        return self._replays[table]

    def state(self, table: str) -> DataFrame:
        """The stored raw table after every delivery: latest version per key, nothing deleted."""
        if self._spark is None or self.stored:
            return self.replay(table).state()
        key = (_signature(self._spark, self._paths[table]), "state")
        if _WRITTEN.get(key) is None or not _exists(self._spark, _WRITTEN[key] + "/_SUCCESS"):
            return self._written(table, "state", self.replay(table).state())
        return self._spark.read.parquet(_WRITTEN[key])

    def _written(self, table: str, name: str, df: DataFrame) -> DataFrame:
        """``df`` written once per version of the table's landed input, read back."""
        from strata.session import work_dir

        spark = self._spark
        key = (_signature(spark, self._paths[table]), name)
        path = _WRITTEN.get(key)
        if path is None or not _exists(spark, path + "/_SUCCESS"):
            path = work_dir(spark, f"raw-{table}-{name}") + "/data"
            df.write.parquet(path)
            _WRITTEN[key] = path
        return spark.read.parquet(path)


class _LazyLanded(dict):
    """Landed tables read on first use."""

    def __init__(self, spark: SparkSession, folder: str, names: list[str]):
        super().__init__()
        self._spark, self._folder, self._names = spark, folder, names

    def __missing__(self, table: str) -> DataFrame:
        if table not in self._names:
            raise KeyError(table)
        df = read_landed(self._spark, self._folder, table)
        self[table] = df
        return df

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def items(self):
        return [(t, self[t]) for t in self._names]

    def keys(self):
        return list(self._names)

    def values(self):
        return [self[t] for t in self._names]


def _exists(spark: SparkSession, path: str) -> bool:
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jp.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jp))
