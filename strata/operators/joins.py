"""Lookup joins from a fact table into a dimension.

A dimension of fixed size (a few hundred rows whatever the data volume) is
broadcast.  Any other dimension is left to the planner: a broadcast when its
measured size is small, otherwise a sort-merge join whose skewed partitions
(a hot key such as one very large customer) adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a task should get to sort at once.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int | None:
    """The number of parts into which to shuffle ``df``, so that none has many more than ``ROWS_PER_TASK`` rows.

    Landed rows take ten times their compressed size in memory.  Adaptive execution merges parts by compressed size, so
    a task of a large table would get millions of rows to sort and spill them.  None for a table that is too small for that.
    """
    if df.isStreaming:
        return None
    spark, tasks = df.sparkSession, -(-df.count() // ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _numbers_hash(df: DataFrame) -> Column:
    """A hash of the row's whole numbers: its keys and quantities."""
    return F.xxhash64(*[F.col(c) for c, kind in df.dtypes if kind in ("bigint", "int")])


def dealt_out(df: DataFrame, tasks: int | None) -> DataFrame:
    """``df`` in ``tasks`` even parts, for plans that sort or group each part of a wide result; unchanged without ``tasks``.

    Rows are cheap to move before lookups widen them.  A file of them, read as one part, can hold many millions.
    """
    return df.repartition(tasks, _numbers_hash(df)) if tasks else df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str | None = None,
    columns: dict[str, str] | Sequence[str] = (),
    fixed_size: bool = False,
    condition: Column | None = None,
    tasks: int | None = None,
    salt: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``dim`` onto ``fact`` by equal non-NULL keys, adding renamed columns.

    ``columns`` maps dimension column -> output name (or lists names kept as is).
    ``condition`` is an extra predicate over the aliased sides ``f`` and ``d``.
    ``tasks`` is the number of parts of the join, if it is not broadcast: the dimension is dealt out so and the facts follow.
    ``salt`` names the columns that spread rows with a NULL key, see ``spread_null_keys``.
    Every fact row is kept; a NULL or unknown key gives NULLs; several matching
    dimension rows repeat the fact row.
    """
    dim_key = dim_key or fact_key
    mapping = dict(columns) if isinstance(columns, dict) else {c: c for c in columns}
    d = dim.select(
        F.lit(False).alias("__nk"), F.col(dim_key).alias("__k"),
        *[F.col(src).alias(dst) for src, dst in mapping.items()],
        *([F.col("run_date").alias("__dim_run")] if condition is not None and "run_date" in dim.columns else []),
    )
    if fixed_size:
        d = F.broadcast(d)
    elif tasks:
        d = d.repartition(tasks, "__k")
    f = spread_null_keys(fact, fact_key, salt).alias("f")
    d = d.alias("d")
    cond = (F.col("f.__nk") == F.col("d.__nk")) & (F.col("f.__jk") == F.col("d.__k"))
    if condition is not None:
        cond = cond & condition
    joined = f.join(d, cond, "left")
    # The join column tells the key, so a shuffle need not move it twice.
    key = F.when(~F.col("f.__nk"), F.col("f.__jk")).cast(fact.schema[fact_key].dataType).alias(fact_key)
    kept = [key if c == fact_key and not fixed_size else F.col(f"f.{c}") for c in fact.columns]
    return joined.select(*kept, *[F.col(f"d.{dst}") for dst in mapping.values()])


def spread_null_keys(fact: DataFrame, key: str, salt: Sequence[str] = ()) -> DataFrame:
    """Add join columns (__nk, __jk) that keep rows with a NULL ``key`` out of any single partition.

    A NULL key never matches, yet a plain equi-join hashes every such row to
    one partition.  Here such rows get __nk = true (so they still match
    nothing) and a deterministic salt from their own values as __jk, which
    spreads them over all partitions of the shuffle.  Whole numbers (the other
    keys and quantities) are enough for that; text would have to be carried
    along for it by plans that need none.  ``salt`` names fewer columns, for
    lookups that follow another one: its shuffle then carries only these.
    """
    k = F.col(key)
    salted = F.xxhash64(*salt) if salt else _numbers_hash(fact)
    return fact.withColumns({"__nk": k.isNull(), "__jk": F.when(k.isNull(), salted).otherwise(k.cast("bigint"))})


def stream_lookup_condition() -> Column:
    """Dimension rows appended in runs up to the fact row's own run."""
    return F.col("d.__dim_run") <= F.col("f.run_date")
