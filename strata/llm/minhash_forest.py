"""Near-duplicate documents by the share of word shingles they have in common.

A MinHash signature of a document's shingles is sorted in several orders, each
of which starts at another byte.  Documents with long common prefixes stand side
by side, so every document looks at its neighbours in each order.  How deep a
prefix must be to bring two documents together follows from how crowded their
region is.  Neighbours with rather similar signatures form loose groups.  Within
a loose group, full shingle sets decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import components
from strata.llm.text import broadcast_if_small, stored

#: Bytes of a signature, one for each hash function, and sorted orders of it; an order starts ``BYTES // ORDERS`` after the one before.
BYTES, ORDERS = 128, 16
#: Following rows that a document is compared with in each order, if they share the first two bytes.
NEIGHBOURS = 128
#: Equal signature bytes that put two documents in one loose group: four standard errors below a similarity of 0.8.
LOOSE = 83
#: Documents of a loose group compared at once; larger groups are dealt out as pairs of blocks.
BLOCK = 500

_rng = np.random.default_rng(20)
_FACTORS, _SHIFTS = (_rng.integers(0, 1 << 63, BYTES, np.uint64)[:, None] * np.uint64(2) + np.uint64(1) for _ in range(2))
_PLACES = _rng.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of A-Z lower-cased UTF-8 text; one for a shorter text, none without words."""
    w = text.lower().split()
    if not w:
        return np.zeros(0, np.uint64)
    n = min(shingle_words, len(w))
    h = np.fromiter(map(xxhash.xxh64_intdigest, w), np.uint64, len(w))
    return np.unique(_mixed(sum((h[i:len(w) - n + 1 + i] * _PLACES[i] for i in range(n)), np.full(1, n, np.uint64))))


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the smallest hash under each hash function."""
    least = np.full(BYTES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[at:at + 2048] * _FACTORS + _SHIFTS).min(1))
    return (_mixed(least) >> np.uint64(56)).astype(np.uint8).tobytes()


def _measured(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("n_shingles bigint, digest binary, signature binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, shingle_words) for t in texts]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], "digest": [xxhash.xxh128_digest(s.tobytes()) for s in sets],
                             "signature": [signature(s) for s in sets]})

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the numbers below ``n`` that each reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        for end in (root[a], root[b], a, b):
            np.minimum.at(root, end, low)
        root = root[root]
    return root


def _near(order: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of neighbours with similar signatures, in rows sorted by order and signature."""
    head = order.astype(np.int64) << 16 | signatures[:, 0].astype(np.int64) << 8 | signatures[:, 1]
    at, found = np.arange(len(head)), []
    for d in range(1, NEIGHBOURS + 1):
        at = at[:np.searchsorted(at, len(head) - d)]
        at = at[head[at] == head[at + d]]
        if not len(at):
            break
        found.append([np.concatenate([i[(signatures[i] == signatures[i + d]).sum(1) >= LOOSE] for i in np.array_split(at, len(at) // 8192 + 1)])] * 2)
        found[-1][1] = found[-1][0] + d
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, int) for k in (0, 1))


def loose_links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join rows of ``sets`` (``row``, ``signature``) with similar signatures into loose groups.

    Each order is cut into sorted ranges, one for each task.  Neighbours parted by a cut in one order meet in the others.
    """
    step = BYTES // ORDERS
    turned = [F.struct(F.lit(k).alias("order"), F.concat(F.substring("signature", k * step + 1, BYTES), F.substring("signature", 1, k * step)).alias("signature"))
              for k in range(ORDERS)]
    orders = sets.select("row", F.explode(F.array(*turned)).alias("o")).select("row", "o.*")

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for frame in frames:
            frame = frame if before is None else pd.concat([before, frame])
            before = frame[-NEIGHBOURS:]
            signatures = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(-1, BYTES)
            root = _roots(*_near(frame["order"].to_numpy(), signatures), len(frame))
            tied, rows = np.flatnonzero(root != np.arange(len(root))), frame["row"].to_numpy()
            yield pd.DataFrame({"a": rows[tied], "b": rows[root[tied]]})

    ranged = orders.repartitionByRange("order", "signature", "row").sortWithinPartitions("order", "signature", "row")
    return ranged.mapInPandas(neighbours, "a bigint, b bigint")


def set_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly those sets that reach each other in steps of at least ``percent`` similarity.

    Sets that share most with the others go first.  Each set is reached once and then left out, so links stay few.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    central = np.add.reduceat(np.bincount(codes)[codes], starts[:-1]) / sizes
    rest, a, b = np.argsort(-central, kind="stable"), [], []
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop(0)
            held = np.zeros(len(codes), bool)
            held[codes[starts[x]:starts[x + 1]]] = True
            shared = np.add.reduceat(held[codes], starts[:-1], dtype=np.int64)[rest]
            hit = 100 * shared >= percent * (sizes[x] + sizes[rest] - shared)
            reached, rest = rest[hit], rest[~hit]
            a.append(reached)
            b.append(np.full(len(reached), x))
            front.extend(reached)
    return np.concatenate([*a, np.zeros(0, int)]), np.concatenate([*b, np.zeros(0, int)])


def _confirmed(rows: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) by full shingle sets within the loose ``groups`` (``node``, ``root``) of ``rows`` (``row``, ``text``)."""
    sized = groups.join(groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "root")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda o: o != own)
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.transform(others, lambda o: F.least(o, own) * F.col("blocks") + F.greatest(o, own)))
    # Most documents resemble no other, so their texts stay where they are while the groups are few.
    dealt = rows.join(broadcast_if_small(stored(sized, "minhash-blocks")), F.col("row") == F.col("node")).select("row", "root", F.explode(pairs).alias("pair"), F.col("text").cast("binary").alias("text"))

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        a, b = set_links([shingle_set(t, shingle_words) for t in group["text"]], percent)
        ids = group["row"].to_numpy()
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return dealt.groupBy("root", "pair").applyInPandas(compared, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) for every row of ``docs`` (``doc_id``, ``text``; other columns are left out).

    Documents are linked if the shingles that both have make up at least ``percent`` of those that either has.  ``component_id``
    is the smallest non-NULL ``doc_id`` reachable over links, its own included (NULL if there is none).  Texts with equal
    shingles are compared once, and each of their rows, repeated ones too, gets the result.  A text shorter than a shingle has one,
    its words.  NULL, empty and wordless texts have none and are linked with nothing.
    """
    measured = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", _measured(F.col("text"), shingle_words).alias("m"))
    rows = stored(measured.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "m.*"), "minhash-rows")
    worded = rows.where("n_shingles > 0")
    sets = stored(worded.groupBy("digest").agg(F.min("doc_id").alias("least"), F.min(F.struct("row", "signature")).alias("first")).select(
        "digest", "least", "first.*"), "minhash-sets")
    groups = stored(components(loose_links(sets)), "minhash-groups")
    linked = components(_confirmed(rows.select("row", "text"), groups, shingle_words, percent))
    rooted = sets.join(linked, F.col("row") == F.col("node"), "left").select("digest", "least", F.coalesce("root", "row").alias("root"))
    found = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("digest", "component_id")
    grouped = worded.select("doc_id", "n_shingles", "digest").join(found, "digest").select("doc_id", "n_shingles", "component_id")
    return grouped.unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
