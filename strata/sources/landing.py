"""Reading landed tables: every row of every delivery of one raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.specs import TABLES, TableSpec


def landed_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, folder: str, table: str | TableSpec) -> DataFrame:
    """The union of every landed delivery of ``table`` stored as Parquet under ``folder``.

    Columns are selected and cast to the declared types, so a file with extra
    or reordered columns still yields the declared layout; a missing column fails.
    """
    spec = TABLES[table] if isinstance(table, str) else table
    df = spark.read.parquet(landed_path(folder, spec.name))
    missing = [c for c in spec.all_columns if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: landed data lacks columns {missing}")
    # A column that has its type already is taken as it is: a renamed copy could keep plans that read a table twice from sharing a shuffle.
    return df.select(*[F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in spec.schema().fields])


def read_all_landed(spark: SparkSession, folder: str, tables=None) -> dict[str, DataFrame]:
    return {t: read_landed(spark, folder, t) for t in (tables or TABLES)}
