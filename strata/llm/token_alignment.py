"""Aligning the tokens that two tokenizers cut from the same text.

Every token covers a run of bytes.  As sparse rows these runs are a token-byte
matrix for each tokenizer, A and B.  The product A·Bᵀ holds how many bytes each
pair of tokens shares; its entries are the overlap links.  Byte offsets at which
tokens of both end cut the text into groups.  The product of the two token-group
matrices links all tokens of a group with each other.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import stored

#: How byte-level tokenizers cut text before merging: endings, words, numbers, signs and blanks.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts aligned at once, and entries of a product computed at once.
TEXTS, ENTRIES = 200, 1_000_000
#: Most pairs of token ids whose counts are sent to all tasks; the counts of rarer pairs are joined.
COMMON_PAIRS = 500_000


class Tokenizer(NamedTuple):
    """``encode`` gives the token ids of texts, a space put before each; ``tokens`` holds the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


class Sparse(NamedTuple):
    """Compressed sparse rows of ones: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is printable, else the next one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_level(path: str) -> Tokenizer:
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    letters, ids = _byte_letters(), whole["model"]["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in whole["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    special = {t["content"] for t in whole["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in ids.items() if t not in special}
    tokens = [b""] * (max(ids.values()) + 1)
    for t, i in ranks.items():
        tokens[i] = t
    cut = tiktoken.Encoding("byte-level", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda texts: [cut.encode_ordinary(" " + t) for t in texts], tokens)


def _pieces(path: str) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), tokens)


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file: byte-level merges (``.json``) or pieces that mark blanks (``.model``)."""
    return _pieces(path) if path.endswith(".model") else _byte_level(path)


def spans(lengths: np.ndarray) -> Sparse:
    """Token-byte matrix of consecutive tokens."""
    starts = np.r_[0, np.cumsum(lengths)]
    return Sparse(starts, np.arange(starts[-1]))


def members(groups: np.ndarray) -> Sparse:
    """Token-group matrix: one column for each token."""
    return Sparse(np.arange(len(groups) + 1), groups)


def transposed(m: Sparse, columns: int) -> Sparse:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    return Sparse(np.r_[0, np.cumsum(np.bincount(m.columns, minlength=columns))], rows[np.argsort(m.columns, kind="stable")])


def product(a: Sparse, b: Sparse) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Entries (row, column, value) of the product a·b in blocks of rows.

    Row by row: row i gathers the rows of ``b`` that its columns name, and adds up equal columns.
    """
    widths = np.diff(b.starts)
    sizes = np.r_[0, np.cumsum(widths[a.columns])][a.starts]
    begin, rows = 0, len(a.starts) - 1
    while begin < rows:
        end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + ENTRIES, side="right")) - 1)
        inner = a.columns[a.starts[begin]:a.starts[end]]
        width = widths[inner]
        row = np.repeat(np.repeat(np.arange(begin, end), np.diff(a.starts[begin:end + 1])), width)
        within = np.arange(len(row)) - np.repeat(np.cumsum(width) - width, width)
        column = b.columns[np.repeat(b.starts[inner], width) + within]
        if (np.diff(column)[np.diff(row) == 0] < 0).any():
            order = np.lexsort((column, row))
            row, column = row[order], column[order]
        first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(column) != 0)][:len(row)])
        yield row[first], column[first], np.diff(np.r_[first, len(row)])
        begin = end


class Alignment(NamedTuple):
    """Token ids of both tokenizers with their lengths in bytes, and the group of every token."""

    a: np.ndarray
    b: np.ndarray
    a_bytes: np.ndarray
    b_bytes: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Links (place of the A token, place of the B token, shared bytes)."""
        return product(spans(self.a_bytes), transposed(spans(self.b_bytes), int(self.b_bytes.sum())))

    def shared_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Links between all tokens of a group."""
        return product(members(self.a_group), transposed(members(self.b_group), int(self.b_group[-1]) + 1))


class Aligner:
    """Aligns texts for the tokenizers in two files; made once in every task."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = tokenizer(a_path), tokenizer(b_path)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x.tokens]) for x in (self.a, self.b))
        count = max(len(self.a_sizes), len(self.b_sizes))
        self._count, self._written = count, [f"{i}{mark}" for mark in ",|;" for i in range(count)]

    def align(self, texts: list[str | None]) -> Iterator[Alignment | None]:
        """The alignment of every text; None if it is empty or NULL, or if the tokens of A or B do not spell it."""
        texts = [t or "" for t in texts]
        for text, a, b in zip(texts, self.a.encode(texts), self.b.encode(texts)):
            whole = b" " + text.encode()
            spelled = text and all(b"".join(map(x.tokens.__getitem__, ids)) == whole for x, ids in ((self.a, a), (self.b, b)))
            if not spelled:
                yield None
                continue
            a, b = np.array(a), np.array(b)
            a_bytes, b_bytes = self.a_sizes[a], self.b_sizes[b]
            a_ends, b_ends = np.cumsum(a_bytes), np.cumsum(b_bytes)
            cuts = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]
            yield Alignment(a, b, a_bytes, b_bytes, np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends))

    def written(self, x: Alignment) -> str:
        """The groups as text: ids of A, a bar, ids of B; groups are parted by semicolons."""
        a_before, b_before = (np.r_[0, np.cumsum(np.bincount(g))] for g in (x.a_group, x.b_group))
        out = np.empty(len(x.a) + len(x.b), np.int64)
        out[np.arange(len(x.a)) + b_before[x.a_group]] = x.a + self._count * np.r_[np.diff(x.a_group) != 0, True]
        out[np.arange(len(x.b)) + a_before[x.b_group + 1]] = x.b + 2 * self._count * np.r_[np.diff(x.b_group) != 0, True]
        return "".join(map(self._written.__getitem__, out.tolist()))[:-1]


def aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``; other columns are left out): counts of tokens, groups and links, the groups and
    the linked id pairs.

    ``groups`` is their text (see ``Aligner.written``).  ``pairs`` holds every pair of ids on an overlap link once, as
    A id times the size of B's vocabulary plus B id; ``times`` says how many links hold it.  ``n_shared`` counts the pairs
    of tokens that share a group.  NULL and empty texts, and those that a tokenizer alters, have zeros and nothing else.
    Texts are cut whole, however long; repeated rows stay repeated.
    """
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        other = len(aligner.b_sizes)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part, out = batch.slice(at, TEXTS), []
                for x in aligner.align(part["text"].to_pylist()):
                    if x is None:
                        out.append((0, 0, 0, 0, 0, "", [], []))
                        continue
                    linked = np.concatenate([x.a[i] * other + x.b[j] for i, j, _ in x.overlaps()])
                    shared = int(np.bincount(x.a_group) @ np.bincount(x.b_group))
                    out.append((len(x.a), len(x.b), int(x.a_group[-1]) + 1, len(linked), shared, aligner.written(x),
                                *np.unique(linked, return_counts=True)))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int64())] * 2)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", *counts, "groups", "pairs", "times"])

    schema = f"doc_id bigint, {', '.join(f'{c} bigint' for c in counts)}, groups string, pairs array<bigint>, times array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(rows, schema)


def token_links(docs: DataFrame, a_path: str, b_path: str, within_groups: bool = False) -> DataFrame:
    """One row for each link: ``doc_id``, places and ids of both tokens, and the bytes that they share.

    With ``within_groups``, tokens are linked if they share a group; ``shared`` is then 1.
    """
    names = ["doc_id", "a_at", "b_at", "a_id", "b_id", "shared"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            for doc_id, x in zip(batch["doc_id"].to_pylist(), aligner.align(batch["text"].to_pylist())):
                for i, j, n in () if x is None else x.shared_groups() if within_groups else x.overlaps():
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(i), pa.int64()), *map(pa.array, (i, j, x.a[i], x.b[j], n))], names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(rows, ", ".join(f"{n} bigint" for n in names))


def pair_counts(found: DataFrame, b_vocabulary: int) -> DataFrame:
    """(``pair``, ``links``, ``best``) over all rows of ``found``: how many links hold a pair of ids, and whether no other pair of its B id has more."""
    each = found.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = stored(each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("links")), "pair-counts")
    b = (F.col("pair") % b_vocabulary).alias("b")
    return counts.select("*", b).join(counts.groupBy(b).agg(F.max("links").alias("most")), "b").select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best"))


def with_link_strength(found: DataFrame, b_vocabulary: int) -> DataFrame:
    """Rows of ``found`` (a stored result of ``aligned``, without ``groups`` if they are not needed) with two sums over their links.

    ``count_sum`` adds up how many links of all rows hold the same pair of ids; ``n_best`` counts the links whose pair is the
    most frequent one of its B id, ties included.  Each pair of a text is looked up once.
    """
    counts = stored(pair_counts(found, b_vocabulary), "pair-strength")
    kept = [c for c in found.columns if c not in ("pairs", "times")]
    rows = found.withColumn("row", F.monotonically_increasing_id())
    each = rows.select("row", *kept, F.explode_outer(F.arrays_zip("pairs", "times")).alias("p")).select(
        "row", *kept, F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    common = counts
    rare = counts.count() > COMMON_PAIRS
    if rare:
        least = counts.select("links").orderBy(F.desc("links")).limit(COMMON_PAIRS).agg(F.min("links")).first()[0]
        common = counts.where(F.col("links") > least)
    looked = each.join(F.broadcast(common), "pair", "left")
    if rare:
        rest = looked.where("links is null and pair is not null").drop("links", "best").join(counts, "pair")
        looked = looked.where("links is not null or pair is null").unionByName(rest)
    sums = looked.groupBy("row", *kept).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("links")), F.lit(0)).alias("count_sum"))
    return sums.drop("row")
