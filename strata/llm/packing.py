"""Best-fit packing of documents into sequences of a fixed number of words.

Documents are packed where they are read, window by window, so nothing is
shuffled.  Open sequences are kept in order of the room they have left.  A piece
goes to the tightest one that it fits and does not conflict with: a sequence holds
at most a few documents of one source and never two of one duplicate cluster.
Both are bitmaps, and the search for a successor goes on until one is compatible.
Texts without words take no room and conflict with nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPACITY = 2048
#: Documents of one source that a sequence may hold.  Where a source is so common that this would leave sequences unfilled,
#: its documents go beyond the limit once no other sequence takes them.
PER_SOURCE = 4
#: Words gathered before they are packed, and the number of sequences that stay open from one window to the next.
WINDOW_WORDS = 1_000_000
STAY_OPEN = 64
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Piece(NamedTuple):
    doc_id: str | None
    first_word: int
    words: int
    text: str
    source: Hashable
    cluster: Hashable


class Sequence:
    """An open sequence: its pieces, the room left, and bitmaps of the sources and clusters that it holds."""

    def __init__(self, room: int) -> None:
        self.room, self.pieces, self.sources, self.clusters = room, [], 0, 0

    def add(self, piece: Piece, source_bits: int, cluster_bit: int) -> None:
        free = source_bits & ~self.sources
        self.sources |= free & -free  # one more document of this source: its lowest free bit
        self.clusters |= cluster_bit
        self.pieces.append(piece)
        self.room -= piece.words


class Packer:
    """Packs one window of pieces after another."""

    def __init__(self, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> None:
        self.capacity, self.per_source = capacity, per_source
        self.open: list[Sequence] = []

    def pack(self, window: list[Piece]) -> list[Sequence]:
        """Places the pieces, largest first, and returns the finished sequences.  Those with most room stay open."""
        worded = [p for p in window if p.words]
        known = [*worded, *(p for s in self.open for p in s.pieces if p.words)]
        fewest = -(-sum(p.words for p in known) // self.capacity)
        per_source = Counter(p.source for p in known)
        common = {s for s, n in per_source.items() if n > fewest * self.per_source}
        sources = {s: ((1 << self.per_source) - 1) << (self.per_source * i) for i, s in enumerate(per_source)}
        repeated = (c for c, n in Counter(p.cluster for p in known).items() if n > 1)
        clusters = {c: 1 << i for i, c in enumerate(repeated)}

        def bits(p: Piece) -> tuple[int, int]:
            return (sources[p.source], clusters.get(p.cluster, 0)) if p.words else (0, 0)

        def suits(n: int, source_bits: int, cluster_bit: int) -> bool:
            full = source_bits and every[n].sources & source_bits == source_bits
            return not full and not every[n].clusters & cluster_bit

        every: list[Sequence] = []
        by_room: list[tuple[int, int]] = []
        for old in self.open:  # bits are numbered anew for each window
            every.append(Sequence(self.capacity))
            for p in old.pieces:
                every[-1].add(p, *bits(p))
            insort(by_room, (every[-1].room, len(every) - 1))
        alike, n = None, None
        for p in sorted(worded, key=lambda p: (-p.words, *bits(p))):
            source_bits, cluster_bit = bits(p)
            if alike != (p.words, source_bits, cluster_bit):
                alike, n = (p.words, source_bits, cluster_bit), None
                passed = [(p.words, -1)] * 2  # sequences before these suit no piece of this kind
            if n is None or every[n].room < p.words or not suits(n, source_bits, cluster_bit):
                n = None
                for loose, limit in enumerate((source_bits, 0) if p.source in common else (source_bits,)):
                    at = bisect_left(by_room, passed[loose] if cluster_bit or not loose else (p.words, -1))
                    while at < len(by_room) and not suits(by_room[at][1], limit, cluster_bit):
                        at += 1
                    if at < len(by_room):
                        passed[loose] = by_room[at]
                        n = by_room[at][1]
                        break
                    passed[loose] = (self.capacity + 1, 0)
            if n is None:
                n = len(every)
                every.append(Sequence(self.capacity))
            else:
                by_room.pop(bisect_left(by_room, (every[n].room, n)))
            every[n].add(p, source_bits, cluster_bit)
            insort(by_room, (every[n].room, n))
        n = 0
        for p in window:
            if not p.words:
                while n < len(every) and len(every[n].pieces) >= self.capacity:
                    n += 1
                if n == len(every):
                    every.append(Sequence(self.capacity))
                    insort(by_room, (self.capacity, n))
                every[n].add(p, 0, 0)
        roomy = {n for room, n in by_room[-STAY_OPEN:] if room}
        self.open = [every[n] for n in sorted(roomy)]
        return [s for n, s in enumerate(every) if n not in roomy]


def cut(doc_id: str | None, text: str, source: Hashable, cluster: Hashable, capacity: int) -> Iterator[Piece]:
    """The pieces of a document, each of at most ``capacity`` words.  Their texts, joined, are the whole text."""
    size = len(text.encode().split())
    starts = [m.start() for i, m in enumerate(_WORD.finditer(text)) if i and i % capacity == 0] if size > capacity else []
    for i, (a, b) in enumerate(zip([0, *starts], [*starts, len(text)])):
        yield Piece(doc_id, i * capacity, min(capacity, size - i * capacity), text[a:b], source, cluster)


def pack(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, cluster: Column | None = None) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``n_words`` and the arrays ``doc_ids``, ``first_words``, ``texts``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Longer documents are cut into pieces
    at word starts, and ``first_words`` tells where in its document a piece begins.  ``cluster`` names the duplicate
    cluster of a row; by default equal texts form one.  A NULL text is packed as an empty one and a NULL source is a
    source of its own.  Every word of every row, repeated rows included, is in exactly one sequence.  Wordless texts join
    any sequence.
    """
    cluster = F.xxhash64(F.coalesce("text", F.lit(""))) if cluster is None else cluster
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("sequence_id", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("doc_ids", T.ArrayType(T.StringType())),
        T.StructField("first_words", T.ArrayType(T.LongType())), T.StructField("texts", T.ArrayType(T.StringType()))])

    def rows(done: list[Sequence], first: int) -> pd.DataFrame:
        return pd.DataFrame({
            "sequence_id": range(first, first + len(done)), "n_words": [capacity - s.room for s in done],
            "doc_ids": [[p.doc_id for p in s.pieces] for s in done], "first_words": [[p.first_word for p in s.pieces] for s in done],
            "texts": [[p.text for p in s.pieces] for s in done]})

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, window, words = Packer(capacity, per_source), [], 0
        at = TaskContext.get().partitionId() << 33
        for f in frames:
            for row in zip(f["doc_id"], f["text"], f["source"], f["cluster"]):
                new = list(cut(*row, capacity))
                window += new
                words += sum(p.words for p in new) + 1
                if words >= WINDOW_WORDS:
                    done = packer.pack(window)
                    if done:
                        yield rows(done, at)
                    at, window, words = at + len(done), [], 0
        done = packer.pack(window) + packer.open
        if done:
            yield rows(done, at)

    rows_in = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), "source", cluster.alias("cluster"))
    packed = rows_in.mapInPandas(batches, schema)
    return packed.withColumn("doc_ids", F.col("doc_ids").cast(T.ArrayType(id_type)))
