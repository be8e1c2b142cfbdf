"""Text likelihood under a hidden Markov model trained on the corpus.

Baum-Welch training runs over all training tokens: every partition adds up its
expected counts of transitions and emissions, Spark sums them, and the new
parameters go back out.  A text's likelihood is exact, by the scaled forward
recursion.

The model emits classes.  Each of the most frequent words is a class of its own;
the rest share classes by their last letters, and a word's probability within its
class comes from its own count.  So the parameters have a fixed size, while counts
cover the whole vocabulary and stay distributed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import stored

STATES = 8
ITERATIONS = 6
#: Words with a class of their own, and words whose counts are sent to all tasks.  The rest is joined.
OWN_CLASS = 20_000
HEAD = 200_000
SUFFIX_CLASSES = 1024
#: The end of a text; no word contains a blank.
END = b" "
#: Training runs over stretches of this many tokens, side by side.
STRETCH = 256
_SIDE_BY_SIDE = 2000
_TOKENS_AT_ONCE = 500_000


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def suffix_class(word: bytes) -> int:
    return OWN_CLASS + crc32(word[-3:]) % SUFFIX_CLASSES


def _suffix_class(word: Column) -> Column:
    return F.crc32(F.substring(word, F.greatest(F.length(word) - 2, F.lit(1)), F.lit(3))) % SUFFIX_CLASSES + OWN_CLASS


def token_counts(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``) for all tokens of ``text``, ends included; added up per batch before the shuffle."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for f in frames:
            for t in f["text"]:
                seen.update(tokens(t))
            if len(seen) > 1_000_000:
                yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.mapInPandas(batches, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """What every task needs of the counts: the HEAD most frequent words by rank, and totals of the classes."""

    rank: dict[bytes, int]
    log_count: np.ndarray
    class_of: np.ndarray
    frequency: np.ndarray
    log_total: np.ndarray
    tokens: int
    words: int

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Rank (-1 beyond the head) and class of each word."""
        ranks = np.fromiter(map(self.rank.get, words, repeat(-1)), np.int32, len(words))
        classes = self.class_of[ranks]  # that of an unknown word is set below
        for i in np.flatnonzero(ranks < 0):
            classes[i] = suffix_class(words[i])
        return ranks, classes


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The bounded part of a stored count table."""
    tokens_seen, words_seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Word counts by magnitude tell from which count on at most HEAD words are left; only those are fetched.
    magnitude = F.floor(F.log2("n") * 16).cast("int")
    by_size = sorted(counts.groupBy(magnitude.alias("m")).agg(F.count("*").alias("v")).collect(), reverse=True)
    within = [r["m"] for r, total in zip(by_size, accumulate(r["v"] for r in by_size)) if total <= HEAD]
    head = counts.where(magnitude >= (within[-1] if within else 1 << 30)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    names, n = [bytes(w) for w in head["word"]], head["n"].to_numpy(np.int64)
    class_of = np.array([*(i if i < OWN_CLASS else suffix_class(w) for i, w in enumerate(names)), 0], np.int16)
    shared = counts.groupBy(_suffix_class(F.col("word")).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    total = np.zeros((OWN_CLASS + SUFFIX_CLASSES, 2))
    total[:len(names)][:OWN_CLASS, 0] = n[:OWN_CLASS]
    for r in shared:
        total[r["class"]] = r["n"], r["v"]
    for w, c in zip(names[:OWN_CLASS], n):
        total[suffix_class(w)] -= c, 1
    log_total = np.log10(total[:, 0] + 0.5 * (total[:, 1] + 1))
    log_total[:OWN_CLASS] = 0
    return Vocabulary({w: i for i, w in enumerate(names)}, np.log10(n + 0.5), class_of, total[:, 0], log_total, tokens_seen, words_seen)


class Model(NamedTuple):
    """``start`` by state, ``move`` by state and next state, ``emit`` by class and state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_model(frequency: np.ndarray) -> Model:
    """States that differ a little at random, and mostly stay as they are."""
    rng = np.random.default_rng(11)
    emit = (frequency[:, None] + 1e-9) * rng.gamma(2.0, 0.5, (len(frequency), STATES))
    move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
    return Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))


def expected_counts(model: Model, stretches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, moves and emissions of class sequences, and their log likelihood (forward-backward, side by side)."""
    order = sorted(stretches, key=len, reverse=True)
    sizes = np.array([len(s) for s in order])
    active = len(order) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    at = np.r_[0, np.cumsum(active)]  # the rows of step t: one for each sequence that is that long
    seen = np.empty(at[-1], np.int64)
    for i, s in enumerate(order):
        seen[at[:len(s)] + i] = s
    start, move, emit = (x.astype(np.float32) for x in model)
    seemed = emit[seen]
    forward, scale = np.empty_like(seemed), np.empty((at[-1], 1), np.float32)
    for t, k in enumerate(active):
        now = forward[at[t]:at[t + 1]]
        np.multiply(forward[at[t - 1]:at[t - 1] + k] @ move if t else start, seemed[at[t]:at[t + 1]], out=now)
        scale[at[t]:at[t + 1], 0] = now @ np.ones(STATES, np.float32)
        now /= scale[at[t]:at[t + 1]]
    seemed /= scale
    moves, later = np.zeros((STATES, STATES)), np.ones((len(order), STATES), np.float32)
    for t in range(len(active) - 1, 0, -1):
        k = active[t]
        ahead = later[:k] * seemed[at[t]:at[t + 1]]
        moves += forward[at[t - 1]:at[t - 1] + k].T @ ahead
        forward[at[t]:at[t + 1]] *= later[:k]
        later[:k] = ahead @ move.T
    forward[:at[1]] *= later
    emissions = np.stack([np.bincount(seen, column, len(emit)) for column in np.ascontiguousarray(forward.T)], 1)
    return forward[:at[1]].sum(0), moves * model.move, emissions, float(np.log(scale, dtype=np.float64).sum())


def log10_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Exact log10 likelihood of each class sequence, by the scaled forward recursion over its whole length."""
    out = np.zeros(len(sequences))
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    at = 0
    while at < len(order):
        longest = len(sequences[order[at]])
        group = order[at:at + max(1, _TOKENS_AT_ONCE // longest)]
        at += len(group)
        sizes = np.array([len(sequences[i]) for i in group])
        seen = np.zeros((longest, len(group)), np.int32)
        for k, i in enumerate(group):
            seen[:len(sequences[i]), k] = sequences[i]
        active = (len(group) - np.searchsorted(sizes[::-1], np.arange(longest), side="right"))
        now, total = None, np.zeros(len(group))
        for t, k in enumerate(active):
            now = (now[:k] @ model.move if t else model.start) * model.emit[seen[t, :k]]
            scale = now.sum(1)
            total[:k] += np.log10(scale)
            now /= scale[:, None]
        out[group] = total
    return out


def train(texts: DataFrame, words: Vocabulary) -> Model:
    """Baum-Welch over all tokens of ``text``, stored once as classes; each pass sums its counts by class in a shuffle."""
    size = OWN_CLASS + SUFFIX_CLASSES
    share = words.frequency / max(1, words.tokens)
    model = first_model(share)
    if not words.tokens:
        return model
    sent = texts.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("binary")
    def classes(text: pd.Series) -> pd.Series:
        return pd.Series([sent.value.look_up(tokens(t))[1].tobytes() for t in text])

    encoded = stored(texts.select(classes("text").alias("classes")), "token-classes")
    for _ in range(ITERATIONS):
        now = texts.sparkSession.sparkContext.broadcast(model)

        def batches(frames: Iterator[pd.DataFrame], now=now) -> Iterator[pd.DataFrame]:
            start, moves, emissions, held = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((size, STATES)), []

            def add() -> None:
                s, m, e, _ = expected_counts(now.value, held)
                start[:] += s
                moves[:] += m
                emissions[:] += e
                held.clear()

            for f in frames:
                for row in f["classes"]:
                    c = np.frombuffer(row, np.int16)
                    held += [c[i:i + STRETCH] for i in range(0, len(c), STRETCH)]
                    if len(held) >= _SIDE_BY_SIDE:
                        add()
            if held:
                add()
            rows = np.concatenate([emissions, moves, start[None]])
            used = np.flatnonzero(rows.sum(1))
            yield pd.DataFrame({"row": used, **{f"s{k}": rows[used, k] for k in range(STATES)}})

        parts = encoded.mapInPandas(batches, "row bigint, " + ", ".join(f"s{k} double" for k in range(STATES)))
        summed = parts.groupBy("row").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)]).toPandas()
        rows = np.zeros((size + STATES + 1, STATES))
        rows[summed["row"]] = summed.drop(columns="row").to_numpy()
        emit = rows[:size] + share[:, None] + 1e-6
        move, start = rows[size:-1] + 0.1, rows[-1] + 0.1
        model = Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
        now.unpersist()
    return model


def scored(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: Model) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): its log10 likelihood, and that of a smoothed unigram model.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.  A NULL text is
    an empty one, whose only token is its end.  Repeated rows are scored one by one.  Frequent words are looked up where
    the text is read; the others are joined with ``counts``.
    """
    context = docs.sparkSession.sparkContext
    sent, now = context.broadcast(words), context.broadcast(model)
    schema = "row bigint, doc_id string, word binary, times bigint, n_tokens bigint, n_known bigint, base double, score double"

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, row = sent.value, TaskContext.get().partitionId() << 33
        for f in frames:
            for at in range(0, len(f), 2000):
                part = f[at:at + 2000]
                seen = [tokens(t) for t in part["text"]]
                found = [v.look_up(s) for s in seen]
                likely = log10_likelihoods(now.value, [classes for _, classes in found])
                out = []
                for doc_id, s, (ranks, classes), score in zip(part["doc_id"], seen, found, likely):
                    row += 1
                    known = ranks[ranks >= 0]
                    score += v.log_count[known[known >= OWN_CLASS]].sum() - v.log_total[classes].sum()
                    out.append((row, doc_id, b" %d" % row, 0, len(s), len(known), v.log_count[known].sum(), score))
                    rare = Counter(s[i] for i in np.flatnonzero(ranks < 0))
                    out += [(row, None, w, n, 0, 0, 0.0, 0.0) for w, n in rare.items()]
                yield pd.DataFrame(out, columns=["row", "doc_id", "word", "times", "n_tokens", "n_known", "base", "score"])

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Rows of whole documents carry a word that no text contains, so they spread over all partitions and match nothing.
    joined = rows.mapInPandas(batches, schema).join(counts, "word", "left")
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    part = F.when(F.col("times") > 0, rare).otherwise(0.0)
    total = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + part).alias("base"), F.sum(F.col("score") + part).alias("score"))
    every = float(np.log10(words.tokens + 0.5 * (words.words + 1)))
    return total.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_tokens", "n_known",
                        (F.col("base") - F.col("n_tokens") * every).alias("base_score"), "score")


def learn(texts: DataFrame) -> tuple[DataFrame, Vocabulary, Model]:
    """Counts (stored), vocabulary and model of the training texts in ``texts.text``; NULL counts as empty."""
    training = texts.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = stored(token_counts(training), "token-counts")
    words = vocabulary(counts)
    return counts, words, train(training, words)
