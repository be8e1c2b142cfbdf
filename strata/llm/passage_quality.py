"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, yet a few passages can make one bad.  Every
passage is encoded, a gated attention network learns from the document labels
how much each passage counts, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 100
#: The network is fitted on all passages of at most so many labelled documents.
TRAINING_DOCUMENTS = 4000
HIDDEN = 16
EPOCHS = 40
BATCH = 64
RATE = 0.01
WIDTH = 101


def encode(text: bytes) -> np.ndarray:
    """One row of shares per passage: printable ASCII characters, other bytes, repeated words, and the length of words.

    A wordless text is one passage of zeros.
    """
    w = text.split()
    out = np.zeros((max(1, -(-len(w) // PASSAGE_WORDS)), WIDTH), np.float32)
    for i in range(0, len(w), PASSAGE_WORDS):
        part = w[i:i + PASSAGE_WORDS]
        joined = b" ".join(part)
        counts = np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
        row = out[i // PASSAGE_WORDS]
        row[:95] = counts[32:127]
        row[95] = counts[128:].sum()
        row[:96] /= len(joined)
        row[96] = 1 - len(set(part)) / len(part)
        row[97] = part.count(part[len(part) // 2]) / len(part)
        row[98] = len(joined) / len(part) / 20
        row[99] = len(part) / PASSAGE_WORDS
        row[100] = 1.0
    return np.sqrt(out)


class Network(NamedTuple):
    """Encoder, the two halves of the attention gate, its weights, and the output layer."""

    encoder: np.ndarray
    tone: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of documents whose passages are the rows of ``x`` from ``first`` on, and what training needs besides."""
        h = np.tanh(x @ self.encoder)
        t, s = np.tanh(h @ self.tone), 1 / (1 + np.exp(-h @ self.gate))
        e = (t * s) @ self.focus
        sizes = np.diff(np.r_[first, len(x)])
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, first), sizes))
        a /= np.repeat(np.add.reduceat(a, first), sizes)
        z = np.add.reduceat(a[:, None] * h, first)
        p = 1 / (1 + np.exp(-np.clip(z @ self.output[:-1] + self.output[-1], -30, 30)))
        return p, h, t, s, a, z, sizes

    def slopes(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        p, h, t, s, a, z, sizes = self.forward(x, first)
        d = (p - y) / len(y)
        dz = np.repeat(d[:, None] * self.output[:-1], sizes, 0)
        da = (dz * h).sum(1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, first), sizes))
        dg = de[:, None] * self.focus
        dt, ds = dg * s * (1 - t * t), dg * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ self.tone.T + ds @ self.gate.T) * (1 - h * h)
        return [x.T @ dh, h.T @ dt, h.T @ ds, (t * s).T @ de, np.r_[z.T @ d, d.sum()]]


def fit(bags: list[np.ndarray], labels: np.ndarray) -> Network:
    """Fits the network with Adam; the same input gives the same weights."""
    rng = np.random.default_rng(7)
    shapes = [(WIDTH, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,)]
    w = [rng.normal(0, 0.3, s) for s in shapes]
    m, v, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(bags), BATCH):
            pick = order[at:at + BATCH]
            x = np.concatenate([bags[i] for i in pick])
            first = np.r_[0, np.cumsum([len(bags[i]) for i in pick])[:-1]]
            step += 1
            for k, g in enumerate(Network(*w).slopes(x, first, labels[pick])):
                g = g + 1e-4 * w[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                w[k] = w[k] - RATE * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return Network(*w)


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Fits the network on a bounded sample of ``docs`` (``doc_id``, ``text``) with a 0 or 1 in ``labels.quality``.

    The sample is chosen by a hash of the document id.  Ids with contradictory labels are left out.  Where several texts
    share a labelled id, one of them, chosen by a hash, stands for it.  Without labelled documents all scores are near one half.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")).where("quality = highest")
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = present.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    @F.pandas_udf("binary")
    def bags(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(t).tobytes() for t in texts])

    text = F.coalesce("text", F.lit("")).cast("binary")
    one = docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min_by("text", F.xxhash64("text")).alias("text"), F.first("quality").alias("quality"))
    seen = sorted(one.select("doc_id", "quality", bags("text").alias("bag")).collect(), key=lambda r: r["doc_id"])
    return fit([np.frombuffer(r["bag"], np.float32).reshape(-1, WIDTH) for r in seen], np.array([float(r["quality"]) for r in seen]))


def scored(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``score``: how likely, from 0 to 1, its text is of good quality.

    All passages of a text count.  NULL and wordless texts get the score of an empty passage.  Other columns and repeated
    rows pass through; a column named ``score`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for at in range(0, len(texts), 500):
            bags = [encode(t) for t in texts[at:at + 500]]
            first = np.r_[0, np.cumsum([len(b) for b in bags])[:-1]]
            out[at:at + 500] = network.forward(np.concatenate(bags), first)[0]
        return pd.Series(out)

    return docs.withColumn("score", score(F.coalesce("text", F.lit("")).cast("binary")))
