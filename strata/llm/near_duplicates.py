"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Fingerprints are cut into so few segments that two of them within the distance
must agree in one segment but for at most one bit.  Each fingerprint is indexed
under every segment with every single bit of it masked out; an equality
grouping on these keys brings all candidates together, and their full distance
is checked.  Copies share a fingerprint and are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.graph import components
from strata.llm.text import broadcast_if_small, stored

BITS = 64
SEED = 42
#: Most fingerprints compared in one group; larger groups are dealt out as pairs of blocks.
BLOCK = 20_000
#: Neighbours on either side, in the order of a group, that Spark compares at once; this settles groups of up to one more.
NEIGHBOURS = 3
#: Groups up to this size are compared together, a whole batch at a time.
SMALL = 32


def simhash(text: bytes, shingle_words: int) -> int:
    """Majority vote, bit by bit, of the XXH64 hashes of all word shingles of A-Z lower-cased UTF-8 text, as a signed long."""
    w = text.lower().split()
    if not w:
        return 0
    n = min(shingle_words, len(w))
    joined = b" ".join(w)
    ends = list(accumulate(len(x) + 1 for x in w))
    starts = [0, *ends]
    votes, count = np.zeros(BITS, np.int64), len(w) - n + 1
    for at in range(0, count, 1 << 16):
        h = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in
                         zip(starts[at:min(count, at + (1 << 16))], ends[at + n - 1:])), np.uint64)
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text; zero for NULL and wordless ones."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(``doc_id``, ``fp``) for every row; NULL and wordless texts have fingerprint zero."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), fingerprint(F.col("text"), shingle_words).alias("fp"))


def _wildcard_keys(distance: int) -> Column:
    """Array of (masked bit, other bits of its segment) for all bits of a fingerprint ``fp``."""
    segments = distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    keys = []
    for low, high in zip(edges, edges[1:]):
        whole = (1 << high) - (1 << low)
        keys += [F.struct(F.lit(bit).alias("bit"), F.col("fp").bitwiseAND(F.lit(signed(whole & ~(1 << bit)))).alias("rest"))
                 for bit in range(low, high)]
    return F.array(*keys)


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance


def _spread(fps: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join what hangs together in one group: each fingerprint is reached once and then left out."""
    rest = fps
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop()
            hit = _near(rest, x, distance)
            if hit.any():
                reached, rest = rest[hit], rest[~hit]
                yield x, reached
                front.extend(reached)


def _linked(f: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links within each group of ``f``, whose rows are sorted by group: at most one less than its fingerprints."""
    fp = f["fp"].to_numpy()
    first = np.flatnonzero(np.r_[True, (np.diff(f[["bit", "rest", "pair"]].to_numpy(), axis=0) != 0).any(1)])
    sizes = np.diff(np.r_[first, len(fp)])
    group = np.repeat(np.arange(len(first)), sizes)
    small = np.repeat(sizes <= SMALL, sizes)
    root = np.arange(len(fp))
    near = []
    for d in range(1, int(sizes[sizes <= SMALL].max(initial=1))):
        i = np.flatnonzero(small[:-d] & (group[:-d] == group[d:]))
        i = i[_near(fp[i], fp[i + d], distance)]
        near.append(np.stack([i, i + d]))
    a, b = np.concatenate(near, axis=1) if near else np.zeros((2, 0), int)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
    tied = np.flatnonzero(root != np.arange(len(fp)))
    links = [(fp[tied], fp[root[tied]])]
    for g in np.flatnonzero(sizes > SMALL):
        links += [(reached, np.full(len(reached), x)) for x, reached in
                  _spread(fp[first[g]:first[g] + sizes[g]], distance)]
    return pd.DataFrame({"a": np.concatenate([x for x, _ in links]), "b": np.concatenate([x for _, x in links])})


def links(fps: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints ``fp`` that join exactly those within reach of each other.

    Two fingerprints are within reach if a chain of steps of at most ``distance`` bits leads from one to the other.
    """
    keyed = fps.select("fp", F.explode(_wildcard_keys(distance)).alias("k")).select("fp", "k.*")
    key = Window.partitionBy("bit", "rest")
    order = key.orderBy("fp")
    beside = [f("fp", d).over(order) for f in (F.lag, F.lead) for d in range(1, NEIGHBOURS + 1)]
    near = reduce(Column.__or__, [F.coalesce(F.bit_count(F.col("fp").bitwiseXOR(o)) <= distance, F.lit(False)) for o in beside])
    # Most small groups are chance meetings; a fingerprint with nothing near it in a fully compared group is done.
    ranked = keyed.select("fp", "bit", "rest", F.row_number().over(order).alias("rank"), F.count("*").over(key).alias("n"),
                          near.alias("near")).where(F.col("near") | (F.col("n") > NEIGHBOURS + 1))
    blocks, own = F.ceil(F.col("n") / BLOCK), F.floor((F.col("rank") - 1) / BLOCK)
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda o: o != own)
    pairs = F.when(blocks == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.transform(others, lambda o: F.least(o, own) * blocks + F.greatest(o, own)))
    dealt = ranked.select("fp", "bit", "rest", F.explode(pairs).alias("pair")).repartition("bit", "rest", "pair") \
        .sortWithinPartitions("bit", "rest", "pair")

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the rows of a group that may go on in the next batch
        for f in frames:
            last = f[["bit", "rest", "pair"]].to_numpy()
            begun = int(np.argmax((last == last[-1]).all(1)))
            if begun or (held and (held[0][["bit", "rest", "pair"]].to_numpy()[0] != last[0]).any()):
                yield _linked(pd.concat([*held, f[:begun]]), distance)
                held = []
            held.append(f[begun:])
        if held:
            yield _linked(pd.concat(held), distance)

    return dealt.mapInPandas(batches, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(``doc_id``, ``fp``, ``component_id``) for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the smallest
    non-NULL ``doc_id`` reachable over links, its own included (NULL if there is none).  Repeated rows stay repeated.
    Wordless texts share fingerprint zero, which is linked like any other.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    roots = components(links(distinct, distance)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_fp = rooted.join(least, "root").select("fp", "component_id")
    return marked.join(by_fp, "fp").select("doc_id", "fp", "component_id")


def hex_digits(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def _numbered(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with its fingerprint ``fp`` and a number ``row`` of its own; stored, so that numbers stay."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return stored(docs.select(whole.alias("doc"), fingerprint(F.col("text"), shingle_words).alias("fp"),
                              F.monotonically_increasing_id().alias("row")), "simhash-rows")


def clustered(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with ``cluster``, a number that exactly the rows of one group of near-duplicates share, whatever their ``doc_id``.

    A column named ``cluster`` is replaced.
    """
    rows = _numbered(docs, shingle_words)
    # A fingerprint without links is a group of its own, so only linked ones are looked up.
    roots = stored(components(links(rows.select("fp").distinct(), distance)).where("node <> root"), "simhash-roots")
    found = rows.join(broadcast_if_small(roots), F.col("fp") == F.col("node"), "left")
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "cluster"], F.coalesce("root", "fp").alias("cluster"))


def one_of_each(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each group one row stays, with all its columns.

    It is the one with the smallest ``doc_id``, or any of these if several share it.  Rows without a ``doc_id`` are compared
    like all others and stay if no row of their group has one.  Different texts stay, even under one ``doc_id``.
    """
    rows = _numbered(docs, shingle_words)
    first = F.min(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row"))
    distinct = stored(rows.groupBy("fp").agg(first.alias("first")), "simhash-distinct")
    roots = components(links(distinct, distance)).withColumnRenamed("node", "fp")
    keep = distinct.join(roots, "fp", "left").groupBy(F.coalesce("root", "fp")).agg(F.min("first").alias("first")).select("first.row")
    return rows.join(keep, "row", "left_semi").select("doc.*")
