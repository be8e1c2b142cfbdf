"""Replaying landed deliveries into a keyed raw table (an upsert by key).

A delivery is the set of rows of one table that share (SourceFile, LandedAt).
Deliveries are applied in order of LandedAt, then SourceFile:

* rows equal in every column count once;
* a delivery holding two different rows for one non-NULL key is rejected
  whole and changes nothing;
* otherwise each row replaces the stored row with its key, or is added; a row
  whose key is NULL never matches and is always added; nothing is deleted.

Because rejection depends only on a delivery's own rows, the sequential replay
has a declarative equivalent: the stored row of a key is its row in the latest
applied delivery that carries it.  That is one aggregation per (delivery, key),
a join with the (few) rejected deliveries and one aggregation per key, so a
single day's deliveries and the whole landing history are handled by the same
plan, on any number of executors.  Rows are shuffled and sorted once, by key; all
these steps work on that order.  A stored table can be given as the state
before the deliveries; it then acts as an applied delivery that precedes them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import tasks_for
from strata.specs import LANDED_AT, SOURCE_FILE, TableSpec

_DELIVERY = [SOURCE_FILE, LANDED_AT]


class DeliveryReplay:
    """Applies ``deliveries`` (landed rows of one table) on top of ``stored``."""

    def __init__(
        self,
        deliveries: DataFrame,
        spec: TableSpec,
        stored: DataFrame | None = None,
        keep=None,
        stored_rows: int | None = None,
    ):
        self.spec = spec
        self.key = spec.key
        self.values = spec.value_columns
        self.deliveries = deliveries.select(*spec.all_columns)
        self.stored = stored.select(*spec.all_columns) if stored is not None else None
        # ``stored`` may be the part of a table that the deliveries can touch; this is then the size of the whole.
        self._stored_rows = stored_rows
        # keep(name, df) -> df may store a report and return it read back.
        self._keep = keep

    # -- building blocks -------------------------------------------------
    def _row(self) -> Column:
        return F.struct(*[F.col(c) for c in self.values])

    @cached_property
    def per_key(self) -> DataFrame:
        """One row per delivery and non-NULL key: the row, a conflict flag and the row count.

        Few rows of a delivery share a key, so summing them up before the shuffle would only sort all rows twice.
        """
        row, tasks = self._row(), tasks_for(self.deliveries)
        return (
            self.deliveries.where(F.col(self.key).isNotNull())
            .repartition(*([tasks] if tasks else []), self.key)
            .groupBy(self.key, LANDED_AT, SOURCE_FILE)
            .agg(F.min(row).alias("_row"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("_rows"))
            .withColumn("_conflict", ~F.col("_row").eqNullSafe(F.col("_hi")))
            .drop("_hi")
        )

    @cached_property
    def rejected(self) -> DataFrame:
        """(SourceFile, LandedAt) of every delivery holding conflicting rows for one key."""
        return self.per_key.where("_conflict").select(*_DELIVERY).distinct()

    def _without_rejected(self, df: DataFrame) -> DataFrame:
        """Drop rows of rejected deliveries.

        Their names are broadcast: they are landing files, few beside their rows, which would otherwise all be shuffled by file.
        """
        names = F.broadcast(self.rejected.select(*[F.col(c).alias(f"_{c}") for c in _DELIVERY]))
        # Null-safe, so that both sides read the same rows and share one shuffle.
        return df.join(names, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _DELIVERY], "left_anti")

    def applied_deliveries(self) -> DataFrame:
        """(SourceFile, LandedAt) of every delivery that is not rejected."""
        return self._without_rejected(self.deliveries.select(*_DELIVERY).distinct())

    @cached_property
    def applied_new(self) -> DataFrame:
        """Keyed rows of applied deliveries: key, SourceFile, LandedAt, _row, _seq=1."""
        kept = self.per_key.where(~F.col("_conflict")).select(self.key, *_DELIVERY, "_row")
        return self._without_rejected(kept).withColumn("_seq", F.lit(1))

    @cached_property
    def applied(self) -> DataFrame:
        """Keyed versions of the stored table (``_seq`` 0) and of the applied deliveries."""
        if self.stored is None:
            return self.applied_new
        old = self.stored.where(F.col(self.key).isNotNull()).select(
            self.key, *_DELIVERY, self._row().alias("_row"), F.lit(0).alias("_seq")
        )
        return old.unionByName(self.applied_new)

    @cached_property
    def null_key_rows_new(self) -> DataFrame:
        """Distinct rows with a NULL key from each applied delivery."""
        rows = self.deliveries.where(F.col(self.key).isNull()).dropDuplicates()
        return self._without_rejected(rows)

    def _flatten(self, df: DataFrame, row: str = "_row") -> DataFrame:
        return df.select(
            *[F.col(self.key if c == self.key else f"{row}.{c}").alias(c) for c in self.spec.column_names],
            *_DELIVERY,
        )

    # -- results ---------------------------------------------------------
    def state(self) -> DataFrame:
        """The stored table after the replay, columns as landed."""
        latest = self.applied.groupBy(self.key).agg(
            F.max(F.struct("_seq", LANDED_AT, SOURCE_FILE, "_row")).alias("_w")
        )
        keyed = self._flatten(
            latest.select(self.key, F.col("_w._row").alias("_row"), F.col("_w.SourceFile").alias(SOURCE_FILE),
                          F.col("_w.LandedAt").alias(LANDED_AT))
        )
        nulls = self.null_key_rows_new
        if self.stored is not None:
            nulls = self.stored.where(F.col(self.key).isNull()).unionByName(nulls)
        return keyed.unionByName(nulls.select(*self.spec.all_columns))

    def versions(self) -> DataFrame:
        """Every applied keyed row with the row stored before it and the time it was superseded.

        Columns: key, SourceFile, LandedAt, _seq, _row, _prev (row stored just before, or NULL),
        _next_from (LandedAt of the next applied delivery of the key, or NULL).
        The window holds the versions of one key: at most one per delivery.
        """
        order = [LANDED_AT, SOURCE_FILE] if self.stored is None else ["_seq", LANDED_AT, SOURCE_FILE]
        w = Window.partitionBy(self.key).orderBy(*order)
        return self.applied.select(
            "*", F.lag("_row").over(w).alias("_prev"), F.lead(LANDED_AT).over(w).alias("_next_from")
        )

    def report(self, table: str | None = None) -> DataFrame:
        """One row per delivery: status, incoming_rows, new_rows, total_rows (after the delivery)."""
        table = table or self.spec.name
        incoming = self.deliveries.groupBy(*_DELIVERY).agg(F.count(F.lit(1)).alias("incoming_rows"))
        first = self.applied_new.groupBy(self.key).agg(F.min(F.struct(LANDED_AT, SOURCE_FILE)).alias("_f"))
        if self.stored is not None:
            first = first.join(self.stored.select(self.key).where(F.col(self.key).isNotNull()), self.key, "left_anti")
        new_keys = first.groupBy(F.col("_f.SourceFile").alias(SOURCE_FILE), F.col("_f.LandedAt").alias(LANDED_AT)).agg(
            F.count(F.lit(1)).alias("_new_keys")
        )
        new_nulls = self.null_key_rows_new.groupBy(*_DELIVERY).agg(F.count(F.lit(1)).alias("_new_nulls"))
        base = self._stored_rows
        if base is None:
            base = self.stored.count() if self.stored is not None else 0
        # Null-safe, so that no filter on the names keeps the rejected deliveries from sharing the shuffle of the new keys.
        rejected = self.rejected.select(*[F.col(c).alias(f"_{c}") for c in _DELIVERY], F.lit(True).alias("_rejected"))
        summary = (
            incoming.join(rejected, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _DELIVERY], "left")
            .join(new_keys, _DELIVERY, "left")
            .join(new_nulls, _DELIVERY, "left")
            .select(
                *_DELIVERY,
                "incoming_rows",
                F.coalesce("_rejected", F.lit(False)).alias("_rejected"),
                F.when(F.col("_rejected"), F.lit(0))
                .otherwise(F.coalesce("_new_keys", F.lit(0)) + F.coalesce("_new_nulls", F.lit(0)))
                .cast("bigint")
                .alias("new_rows"),
            )
        )
        # One row per delivery of one table: bounded by the landing-file layout.
        w = Window.orderBy(LANDED_AT, SOURCE_FILE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        applied_so_far = F.sum(F.when(~F.col("_rejected"), 1).otherwise(0)).over(w)
        created = (~F.col("_rejected")) & (applied_so_far == 1) & F.lit(self.stored is None)
        df = summary.select(
            F.lit(table).alias("table"),
            *_DELIVERY,
            F.when(F.col("_rejected"), "rejected").when(created, "created").otherwise("merged").alias("status"),
            F.col("incoming_rows").cast("bigint").alias("incoming_rows"),
            "new_rows",
            (F.lit(base).cast("bigint") + F.sum("new_rows").over(w)).cast("bigint").alias("total_rows"),
        )
        return self._keep(f"report-{table}", df) if self._keep else df

    def change_types(self, compare: list[str] | None = None) -> DataFrame:
        """Each non-NULL key of each applied delivery classified against the row stored before it.

        'new' when nothing was stored for the key, 'changed' when one of ``compare`` differs
        (NULL equals NULL), otherwise 'unchanged'.
        """
        compare = compare or self.values
        v = self.versions().where(F.col("_seq") == 1)
        same = F.lit(True)
        for c in compare:
            same = same & F.col(f"_prev.{c}").eqNullSafe(F.col(f"_row.{c}"))
        return v.select(
            *_DELIVERY,
            self.key,
            F.when(F.col("_prev").isNull(), "new").when(same, "unchanged").otherwise("changed").alias("change_type"),
        )

    def history(self, compare: list[str]) -> DataFrame:
        """Versions of each key that start whenever one of ``compare`` changes (or the key first appears).

        Columns: key, the ``compare`` values, valid_from, valid_to (next version's start, or NULL).
        """
        v = self.versions()
        same = F.lit(True)
        for c in compare:
            same = same & F.col(f"_prev.{c}").eqNullSafe(F.col(f"_row.{c}"))
        starts = v.where(F.col("_prev").isNull() | ~same)
        w = Window.partitionBy(self.key).orderBy("_seq", LANDED_AT, SOURCE_FILE)
        return starts.select(
            self.key,
            *[F.col(f"_row.{c}").alias(c) for c in compare],
            F.col(LANDED_AT).alias("valid_from"),
            F.lead(LANDED_AT).over(w).alias("valid_to"),
        )

    def key_issues(self) -> DataFrame:
        """Per delivery: NULL keys and keys carried by conflicting rows."""
        nulls = (
            self.deliveries.where(F.col(self.key).isNull())
            .groupBy(*_DELIVERY)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(*_DELIVERY, F.lit("null_key").alias("issue"), F.lit(None).cast("bigint").alias("key_value"), "rows")
        )
        conflicts = self.per_key.where("_conflict").select(
            *_DELIVERY,
            F.lit("conflicting_key").alias("issue"),
            F.col(self.key).cast("bigint").alias("key_value"),
            F.col("_rows").cast("bigint").alias("rows"),
        )
        return nulls.unionByName(conflicts).select(F.lit(self.spec.name).alias("table"), "*")


def in_force_at(valid_from: Column, valid_to: Column, cutoff: Column) -> Column:
    """A version stored by deliveries landed strictly before ``cutoff``."""
    return (valid_from < cutoff) & (valid_to.isNull() | (valid_to >= cutoff))
