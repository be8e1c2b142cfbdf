"""Word, shingle and table helpers shared by the text operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  ``bytes.split()`` cuts UTF-8 text at exactly
these characters and ``bytes.lower()`` lower-cases exactly A-Z, so Python and
Spark code agree on words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import work_dir

WORD_GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def shingle_hashes(w: Column, n: int) -> Column:
    """64-bit hashes of all runs of ``n`` words, repeats included.

    A shorter text has one shingle, its whole word sequence; a wordless one has none.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))
    return F.when(F.size(w) >= n, runs).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(
        F.array().cast("array<bigint>"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later plans start from the files, so a lost executor costs a reread and nothing is computed twice.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """A broadcast hint for a stored table of at most ``most_rows`` short rows; beyond that the planner chooses the join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
