"""Mixing sources to target weights by a hypergeometric splitting tree, in Spark expressions only.

Each source is cut into blocks of documents in a random but repeatable order.
How many blocks the mix draws of each source is exact.  A binary tree then
splits these quotas among the output shards: at every node a multivariate
hypergeometric draw decides how many blocks of each source go left, just as if
all drawn blocks had been shuffled together.  Shards take disjoint runs of each
source's permuted blocks and are shuffled within themselves.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.exact import hypergeometric
from strata.llm.text import broadcast_if_small, let, stored

BLOCK_WORDS = 1_000_000
SHARD_WORDS = 8_000_000
#: A source is repeated at most so many times.
MOST_REPEATS = 3
#: After so many levels the nodes of the splitting tree are spread over the cluster.
ONE_TASK_LEVELS = 6


def keyed(rows: DataFrame, digest: Column) -> DataFrame:
    """``rows`` with ``key``, a fixed random number that no other row has, however many equal rows there are.

    The key comes from ``digest``, a hash of the row, and from a count of the rows that share it.  So the same table gives
    the same keys, however it is partitioned.
    """
    first = stored(rows.withColumn("_digest", digest).withColumn("_n", F.monotonically_increasing_id()), "mix-rows")
    # Equal rows are counted within each partition first, so that no task holds all of them.
    part = F.shiftright("_n", 33).alias("_part")
    parts = first.groupBy("_digest", part).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("_digest").orderBy("_part")) - F.col("rows")
    crowded = parts.withColumn("before", before).where("rows > 1 or before > 0").drop("rows")
    inside = F.row_number().over(Window.partitionBy("_digest", "_part").orderBy("_n")) - 1
    again = first.select("_digest", "_n", part).join(crowded, ["_digest", "_part"]).select("_n", (inside + F.col("before")).alias("_copy"))
    copies = stored(again.where("_copy > 0"), "mix-copies")
    return first.join(broadcast_if_small(copies), "_n", "left").withColumn(
        "key", F.xxhash64("_digest", F.coalesce("_copy", F.lit(0).cast("bigint")))).drop("_digest", "_n", "_copy")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and its position ``at``, NULL being a source of its own.

    Sources in code point order, NULL last, take the weights in turn and share the size of all documents.  A target
    stops at MOST_REPEATS times the source's size; what is over goes to the other sources by weight, until none is above.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    cap = F.col("source_size") * F.lit(float(MOST_REPEATS))
    listed = sums.withColumn("at", turn).withColumn(
        "weight", F.element_at(F.lit([float(w) for w in weights]), (F.pmod(F.col("at") - 1, F.lit(len(weights))) + 1).cast("int")))
    # Filling all sources at one level per weight, those with the lowest cap per weight stop first.
    order = Window.orderBy(cap / F.col("weight"), "at")
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    stopped = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(stopped), F.lit(0.0))) / F.sum("weight").over(rest)
    return (listed.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= cap)
            .withColumn("final", F.max(F.when(F.col("fits"), F.col("level"))).over(Window.partitionBy()))
            .withColumn("target", F.least(cap, F.coalesce(F.col("final") * F.col("weight"), cap)))
            .select("source", "source_size", "target", "at"))


def _place(salt: int) -> Column:
    """The fixed random place of a row."""
    return F.xxhash64("key", F.lit(salt))


def _block(source_size: Column, block_words: int) -> Column:
    return F.pmod(_place(1), F.greatest(F.ceil(source_size / block_words), F.lit(1)))


def _shards(quotas: DataFrame, shards: int) -> DataFrame:
    """(``shard``, ``quota``): the array of block quotas dealt to the leaves of the splitting tree."""
    nodes = quotas.select(F.lit(0).alias("first"), F.lit(shards).alias("count"), F.col("quota"))
    for level in range((shards - 1).bit_length()):
        if level == ONE_TASK_LEVELS:
            nodes = nodes.repartition("first")
        half = F.floor(F.col("count") / 2).cast("int")
        total = F.aggregate("quota", F.lit(0).cast("bigint"), lambda a, q: a + q)
        start = F.struct(F.array().cast("array<bigint>").alias("left"), total.alias("total"),
                         F.floor(total * half / F.col("count")).cast("bigint").alias("drawn"))

        def draw(acc: Column, q: Column) -> Column:
            u = (F.pmod(F.xxhash64("first", "count", F.size(acc["left"])), F.lit(1 << 52)) + 0.5) / float(1 << 52)
            taken = hypergeometric(u, acc["total"], q, acc["drawn"])
            return let(taken, lambda x: F.struct(F.concat(acc["left"], F.array(x)).alias("left"),
                                                 (acc["total"] - q).alias("total"), (acc["drawn"] - x).alias("drawn")))

        left = F.aggregate("quota", start, draw, lambda acc: acc["left"])
        split = nodes.withColumn("left", F.when(F.col("count") > 1, left))
        children = F.array(
            F.struct(F.col("first"), half.alias("count"), F.col("left").alias("quota")),
            F.struct((F.col("first") + half).alias("first"), (F.col("count") - half).alias("count"),
                     F.zip_with("quota", "left", lambda q, x: q - x).alias("quota")))
        nodes = split.select(F.explode(F.when(F.col("count") > 1, children).otherwise(
            F.array(F.struct("first", "count", "quota")))).alias("n")).select("n.*")
    return nodes.select(F.col("first").alias("shard"), "quota")


def _fill(inside: DataFrame, passes: int = 5) -> DataFrame:
    """(``at``, ``block``, ``cuts``): which documents fill the room that the target leaves in a source's last block.

    Each pass takes documents in random order while they fit, and the next one goes on with those that fit what is left.
    A document is taken if, for one of the ``cuts``, it is no larger than ``room`` and no later than ``place``.
    """
    block = Window.partitionBy("at", "block")
    state = inside.withColumn("place", _place(2)).withColumn("taken", F.lit(False)).withColumn("cuts", F.array())
    for n in range(passes):
        free = ~F.col("taken") & (F.col("size") <= F.col("room"))
        state = state.withColumn("sum", F.sum(F.when(free, F.col("size"))).over(block.orderBy("place")))
        hit = F.coalesce(free & (F.col("sum") <= F.col("room")), F.lit(False))
        cut = F.array(F.struct("room", F.max(F.when(hit, F.col("place"))).over(block).alias("place")))
        state = state.select("at", "block", "size", "place", (F.col("taken") | hit).alias("taken"),
                             (F.concat("cuts", cut) if n else cut).alias("cuts"),
                             (F.col("room") - F.coalesce(F.max(F.when(hit, F.col("sum"))).over(block), F.lit(0))).alias("room"))
    return state.groupBy("at", "block").agg(F.first("cuts").alias("cuts"))


def _with_targets(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Each row with the size, target and position of its source."""
    by_name = targets.select(F.col("source").alias("of"), "at", "source_size", "target")
    return sized.join(broadcast_if_small(by_name), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def draw_blocks(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row per block that the mix takes: its ``draws`` (repeat and shard) and ``cuts``.

    ``sized`` has ``source``, ``size`` and the ``key`` of each row.
    Whole repeats of a source take all its blocks.  The rest of the target takes blocks in order; of the block that
    crosses it, the last repeat takes only the documents within the ``cuts`` (NULL for other blocks).
    """
    rows = _with_targets(sized, targets).withColumn("block", _block(F.col("source_size"), block_words))
    blocks = rows.groupBy("at", "target", "source_size", "block").agg(F.sum("size").alias("words"))
    repeats = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    before = F.sum("words").over(Window.partitionBy("at").orderBy("block")) - F.col("words")
    left = F.col("target") - repeats * F.col("source_size") - before
    blocks = stored(blocks.withColumn("repeats", repeats).withColumn("left", left), "mix-blocks")
    crossed = blocks.where("left > 0 and left < words").select("at", "block", F.col("left").alias("room"))
    cuts = _fill(rows.join(broadcast_if_small(crossed), ["at", "block"]).select("at", "block", "key", "size", "room"))
    times = F.col("repeats") + F.when(F.col("left") > 0, 1).otherwise(0)
    drawn = (blocks.join(cuts, ["at", "block"], "left").withColumn("times", times.cast("bigint")).where("times > 0")
             .withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times")))))
    turn = Window.partitionBy("at").orderBy("repeat", F.xxhash64("at", "repeat", "block"), "block")
    drawn = stored(drawn.withColumn("slot", F.row_number().over(turn)), "mix-draws")
    words = targets.agg(F.sum("target")).first()[0] or 0
    quotas = drawn.groupBy("at").agg(F.count("*").alias("n")).agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("q"))
    shards = _shards(quotas.select(F.col("q.n").alias("quota"), "q.at"), max(1, ceil(words / shard_words)))
    names = quotas.select(F.posexplode("q.at").alias("pos", "at"))
    runs = shards.select("shard", F.posexplode("quota").alias("pos", "n")).join(names, "pos")
    end = F.sum("n").over(Window.partitionBy("at").orderBy("shard"))
    slots = runs.withColumn("end", end).where("n > 0").select(
        "at", "shard", F.explode(F.sequence(F.col("end") - F.col("n") + 1, F.col("end"))).alias("slot"))
    return stored(drawn.join(slots, ["at", "slot"]).groupBy("at", "block").agg(
        F.sort_array(F.collect_list(F.struct("repeat", "shard"))).alias("draws"),
        F.first("cuts").alias("cuts"), F.max("times").alias("times")), "mix-plan")


def assign(sized: DataFrame, targets: DataFrame, plan: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``draws``: the array of (repeat, shard) in which the mix takes the row."""
    at = _with_targets(sized, targets).withColumn("block", _block(F.col("source_size"), block_words))
    found = at.join(broadcast_if_small(plan), ["at", "block"], "left")
    within = F.exists("cuts", lambda c: (F.col("size") <= c["room"]) & (_place(2) <= F.coalesce(c["place"], F.lit(-(1 << 63)))))
    whole = F.col("cuts").isNull() | within
    draws = F.filter(F.coalesce("draws", F.array().cast("array<struct<repeat:bigint,shard:int>>")),
                     lambda d: whole | (d["repeat"] < F.col("times")))
    return found.withColumn("draws", draws).drop("at", "block", "cuts", "times")


def mixed(docs: DataFrame, size: Column) -> DataFrame:
    """The mix itself: rows of ``docs`` (``doc_id``, ``source``, ...) as often as they are drawn, shuffled within shards.

    ``size`` is a document's size in words.  A partition holds whole shards, ordered by a fixed random key.  The
    columns are those of ``docs``.  Empty tables give an empty mix, documents without words are never drawn.
    """
    rows = keyed(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", size.cast("bigint").alias("size")),
                 F.xxhash64("row.doc_id", "source", "row.text"))
    narrow = stored(rows.drop("row"), "mix-sizes")
    targets = stored(source_targets(narrow), "mix-targets")
    taken = assign(rows, targets, draw_blocks(narrow, targets)).where("size > 0").select("row", "key", F.explode("draws").alias("d"))
    order = F.xxhash64("key", "d.repeat", "d.shard")
    return taken.withColumn("order", order).repartition("d.shard").sortWithinPartitions("d.shard", "order").select("row.*")
