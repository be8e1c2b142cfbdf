"""Personal data in texts, by format rules and a skip-chain conditional random field.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual spellings.  The random field labels all tokens with a digit or an @.
Neighbouring tokens share potentials, and so do distant ones that repeat or
resemble each other; loopy message passing makes their labels agree across the
document.  So a number that is clearly a phone number in one place is also found
where it stands without its prefix.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Digits that the words of one card or phone number have at most; other kinds are single words.
LONGEST = {"card": 19, "phone": 15}
#: The field is trained on the tokens of at most so many documents.
TRAINING_DOCUMENTS = 4000
TRAINING_TOKENS = 40_000
STEPS = 400
ROUNDS = 8
#: A span takes in words from the lower probability on; one of its words must reach the higher.
LIKELY, SURE = 0.5, 0.9
_FEATURES = 40
_CONTEXT = 16


def luhn(digits: str) -> bool:
    """Whether a digit string has a valid check digit."""
    turned = [int(d) for d in reversed(digits)]
    return (sum(turned[::2]) + sum(sum(divmod(2 * d, 10)) for d in turned[1::2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int, str]]:
    """Leftmost e-mail addresses, found from their @, so that texts without blanks take linear time."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _MAIL_NAME.match(text[start - 1]):
            start -= 1
        host = _MAIL_HOST.match(text, at + 1)
        if start < at and host:
            spans.append((start, host.end(), "email"))
        done = host.end() if start < at and host else at + 1
        at = text.find("@", done)
    return spans


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all matches of the format rules that pass their checks, by start and kind."""
    spans = _emails(text)
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12:
            digits = re.sub(r"[\x20-]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


class Token(NamedTuple):
    start: int
    end: int
    text: str
    before: str


_MARK = re.compile(r"[0-9@]")
_GAP = re.compile(r"[\x20\x09-\x0D]")


def tokens(text: str) -> list[Token]:
    """The words with a digit or an @, and the word before each; no other word can be part of such data."""
    found, at = [], 0
    while m := _MARK.search(text, at):
        start = m.start()
        while start > at and not _GAP.match(text[start - 1]):
            start -= 1
        gap = _GAP.search(text, m.end())
        end = gap.start() if gap else len(text)
        found.append(Token(start, end, text[start:end], (text[max(0, start - 40):start].split() or [""])[-1]))
        at = end
    return found


def features(t: Token) -> list[int]:
    """Numbers of the features that hold for a token: its shape, and the word before it."""
    digits = re.sub(r"[^0-9]", "", t.text)
    core = t.text.strip(".,;:!?\"'()[]|#*$%&")
    n = len(digits)
    on = [0, 1 + min(n, 19)]
    on += [21] * ("@" in core[1:-1]) + [22] * (re.fullmatch(r"[0-9]+(\.[0-9]+){3}", core) is not None)
    on += [23] * (12 <= n <= 19 and luhn(digits)) + [24] * core.isdigit() + [25] * t.text.startswith("+")
    on += [26] * t.text.startswith("(") + [27] * (re.fullmatch(r"[0-9]{3}-[0-9]{4}", core) is not None)
    on += [28] * any(c.isalpha() for c in core) + [29] * (re.fullmatch(r"[0-9]{2,4}([.-][0-9]{2,4})+", core) is not None)
    return [*on, _FEATURES + sum(t.before.lower().encode()) % _CONTEXT]


def edges(found: list[Token]) -> list[tuple[int, int, int]]:
    """(earlier, later, type): type 0 for words in a row, 1 for a word and the last earlier one that it repeats or resembles."""
    out = [(i, i + 1, 0) for i, (a, b) in enumerate(pairwise(found)) if b.start == a.end + 1]
    last: dict[str, int] = {}
    for i, t in enumerate(found):
        digits = re.sub(r"[^0-9]", "", t.text)
        keys = [t.text.lower().strip(".,;:")] if len(t.text) > 3 else []
        keys += [digits[-7:]] if len(digits) >= 7 else []
        out += [(j, i, 1) for j in {last[k] for k in keys if k in last}]
        last |= dict.fromkeys(keys, i)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


class Field(NamedTuple):
    """Weights: ``single`` by feature and label, ``pair`` by edge type, label and label.  Label 0 is no personal data."""

    single: np.ndarray
    pair: np.ndarray

    def marginals(self, on: list[list[int]], links: list[tuple[int, int, int]]) -> np.ndarray:
        """Label probabilities of each token after ROUNDS of loopy message passing."""
        alone = np.array([self.single[f].sum(0) for f in on])
        if not links:
            return _softmax(alone)
        a, b, kind = np.array(links).T
        source, target = np.r_[a, b], np.r_[b, a]
        power = np.concatenate([self.pair[kind], self.pair[kind].transpose(0, 2, 1)])
        back = np.r_[np.arange(len(a)) + len(a), np.arange(len(a))]
        sent = np.zeros((len(source), alone.shape[1]))
        for _ in range(ROUNDS):
            belief = alone.copy()
            np.add.at(belief, target, sent)
            new = np.log(np.exp((belief[source] - sent[back])[:, :, None] + power - 30).sum(1) + 1e-300)
            sent = 0.5 * sent + 0.5 * (new - new.max(1, keepdims=True))
        belief = alone.copy()
        np.add.at(belief, target, sent)
        return _softmax(belief)


def first_touched(ranges: Iterable[tuple[int, int]], spans: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str] | None]:
    """For each range, the first span that overlaps it.  Both are in order of their starts, so one walk along both is enough."""
    at = 0
    for start, end in ranges:
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        yield spans[at] if at < len(spans) and spans[at][0] < end else None


def _training_rows(text: str) -> list[dict]:
    """Each token's features, the label that the rules give it, and the labels of its neighbours by edge type."""
    found = tokens(text)
    labels = [1 + KINDS.index(s[2]) if s else 0 for s in first_touched(((t.start, t.end) for t in found), rule_spans(text))]
    near: list[list[int]] = [[] for _ in found]
    for i, j, kind in edges(found):
        near[i].append((kind * 2 + 1) * 8 + labels[j])
        near[j].append(kind * 2 * 8 + labels[i])
    return [{"label": y, "features": features(t), "near": n} for t, y, n in zip(found, labels, near)]


def train(docs: DataFrame) -> Field:
    """Fits the field by pseudo-likelihood on a bounded sample: each label is predicted from its token and its neighbours' labels.

    The tokens of TRAINING_DOCUMENTS documents, chosen by a hash of their id, are labelled by the format rules.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    @F.pandas_udf("array<struct<label:int,features:array<int>,near:array<int>>>")
    def rows(texts: pd.Series) -> pd.Series:
        return pd.Series([_training_rows(t) for t in texts])

    sample = docs.where("text is not null").join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", rows("text").alias("r"))
    seen = sample.select(F.posexplode("r"), "doc_id").orderBy(F.xxhash64("doc_id", "pos")).limit(TRAINING_TOKENS).select("col.*").collect()
    labels = 1 + len(KINDS)
    width = _FEATURES + _CONTEXT
    x, y = np.zeros((len(seen), width + 32)), np.zeros(len(seen), int)
    for i, r in enumerate(seen):
        x[i, r["features"]] = 1
        np.add.at(x[i], [width + n for n in r["near"]], 1)
        y[i] = r["label"]
    w = np.zeros((width + 32, labels))
    w[0, 0] = 2.0  # without evidence, no personal data
    speed = np.zeros_like(w)
    for _ in range(STEPS if len(seen) else 0):
        slope = x.T @ (np.eye(labels)[y] - _softmax(x @ w)) / len(seen) - 1e-5 * w
        speed = 0.9 * speed + slope
        w += speed
    near = w[width:].reshape(2, 2, 8, labels)[:, :, :labels]  # edge type, side of the neighbour, its label, own label
    pair = (near[:, 0] + near[:, 1].transpose(0, 2, 1)) / 2
    return Field(w[:width], pair)


def find(text: str, field: Field) -> list[tuple[int, int, str]]:
    """All spans: those of the rules, and those of the field that touch none of them."""
    known = rule_spans(text)
    found = tokens(text)
    if not found:
        return known
    p = field.marginals([features(t) for t in found], edges(found))
    likely = p.max(1)
    label = np.where(likely >= LIKELY, p.argmax(1), 0)
    spans: list[tuple[int, int, str]] = []
    surest: list[float] = []
    for t, y, sure in zip(found, label, likely):
        if y:
            start = t.start + len(t.text) - len(t.text.lstrip(".,;:!?\"'[]|#*$%&"))
            end = t.end - len(t.text) + len(t.text.rstrip(".,;:!?\"'[]|#*$%&"))
            kind = KINDS[y - 1]
            joined = spans and spans[-1][2] == kind and start == spans[-1][1] + 1
            if joined and len(re.sub(r"[^0-9]", "", text[spans[-1][0]:end])) <= LONGEST.get(kind, 0):
                spans[-1] = (spans[-1][0], end, kind)
                surest[-1] = max(surest[-1], sure)
            elif end > start:
                spans.append((start, end, kind))
                surest.append(sure)
    added = [s for s, sure, hit in zip(spans, surest, first_touched((s[:2] for s in spans), known)) if sure >= SURE and not hit]
    return sorted(known + added, key=lambda s: (s[0], KINDS.index(s[2])))


def scan(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``personal``: an array of (``kind``, ``start``, ``end``, ``by_rule``), in code points, the end excluded.

    NULL and empty texts have none.  All other columns and repeated rows pass through; a column named ``personal`` is replaced.
    """
    def rows(text: str) -> list[dict]:
        known = set(rule_spans(text))
        return [{"kind": k, "start": a, "end": b, "by_rule": (a, b, k) in known} for a, b, k in find(text, field)]

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,by_rule:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([rows(t) for t in texts])

    return docs.withColumn("personal", spans(F.coalesce("text", F.lit(""))))
