"""Secrets in texts: known formats, and strings too random to be words.

Known formats are assignments to a secret-like name, access key ids and long hex
strings.  Beyond them, a window slides over every long string; counts of its
characters are updated as it moves and give its Shannon entropy.  What counts as
random depends on the alphabet of the string and on the window.  Allow-listed
parts of a string pass; what stands beside them is judged for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
#: Window for strings too short for the long one; still shorter ones are not examined.
SHORT_WINDOW = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORT_WINDOW},}}")
_SEPARATOR = re.compile(r"[+/_=-]+")
#: Bits per character from which a short and a long window are random, by the smallest class that holds the whole string.
#: About 1 in 500 random strings of a class stays below.  Letters of one case have no limit: words run together reach the same entropy.
CLASSES = ((re.compile(r"[0-9]*"), None), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), (2.5, 2.74)), (re.compile(r"[a-z]+|[A-Z]+"), None),
           (re.compile(r"[A-Za-z]+"), (3.15, 3.47)), (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), (2.94, 3.19)), (re.compile(r"[A-Za-z0-9+/_=-]+"), (3.2, 3.53)))
_WORD = r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{2,}|By|Id|In|Is|Of|On|To)*[0-9]*|[A-Z]+|[0-9]*)"
_ORDERED = "abcdefghijkl" + "".join(f"(?:{c}" for c in "mnopqrstuvwxyz") + ")?" * 14
#: Parts that look random and are none: UUIDs, alphabets and digits in order, and strings made of words and numbers only, as in paths and names.
ALLOWED = (r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])", _ORDERED, _ORDERED.upper(), "0123456789",
           rf"\A{_WORD}(?:[+/_=-]{_WORD})*\Z")

_CLOGC = [0.0, *[c * log2(c) for c in range(1, WINDOW + 1)]]


def highest_entropy(s: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row; 0 for shorter strings."""
    if len(s) < window:
        return 0.0
    counts: dict[str, int] = {}
    total, lowest = 0.0, float("inf")
    for i, c in enumerate(s):
        if i >= window:
            gone = s[i - window]
            n = counts[gone]
            counts[gone] = n - 1
            total += _CLOGC[n - 1] - _CLOGC[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _CLOGC[n + 1] - _CLOGC[n]
        if i >= window - 1:
            lowest = min(lowest, total)
    return log2(window) - lowest / window


def is_random(s: str) -> bool:
    """Whether ``s`` without its separators, or any part between them, has a window with the entropy of random strings.

    Separators stay in if too little is left without them.
    """
    parts = _SEPARATOR.split(s)
    joined = "".join(parts)
    for part in {joined if len(joined) >= SHORT_WINDOW else s, *parts}:
        if len(part) >= SHORT_WINDOW:
            limits = next(bits for kind, bits in CLASSES if kind.fullmatch(part))
            long = len(part) >= WINDOW
            if limits and highest_entropy(part, WINDOW if long else SHORT_WINDOW) >= limits[long]:
                return True
    return False


def _judged(candidate: re.Match, allowed: re.Pattern) -> Iterator[tuple[int, int]]:
    """The spans that the allowed parts of a candidate leave over; the whole candidate if there are none."""
    at = 0
    for m in allowed.finditer(candidate[0]):
        if m.end() > m.start():
            yield candidate.start() + at, candidate.start() + m.start()
            at = m.end()
    yield candidate.start() + at, candidate.end()


def find(text: str, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start and kind.  Random strings are left out only where known formats cover them whole."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    known, at = sorted(spans), 0
    for start, end in (span for m in _CANDIDATE.finditer(text) for span in _judged(m, allowed)):
        if end - start >= SHORT_WINDOW and is_random(text[start:end]):
            while at < len(known) and known[at][1] <= start:
                at += 1
            covered, i = start, at
            while i < len(known) and known[i][0] <= covered:
                covered, i = max(covered, known[i][1]), i + 1
            if covered < end:
                spans.append((start, end, "entropy"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _any_of(patterns: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"(?:{p})" for p in patterns) or r"(?!)")


def scan(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: an array of (``kind``, ``start``, ``end``), in code points, the end excluded.

    ``allowed`` are patterns of parts that are no secrets, however random they look.
    NULL and empty texts have none.  All other columns and repeated rows pass through; a column named ``secrets`` is replaced.
    """
    allow = _any_of(allowed)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in find(t, allow)] for t in texts])

    return docs.withColumn("secrets", spans(F.coalesce("text", F.lit(""))))


def redacted(docs: DataFrame, mask: str = "[secret]", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, and ``n_chars``, if there is one, counted anew."""
    allow = _any_of(allowed)

    def clean(text: str) -> str:
        parts, at = [], 0
        for a, b, _ in find(text, allow):
            if a >= at:
                parts += [text[at:a], mask]
            at = max(at, b)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else clean(t) for t in texts], dtype=object)

    out = docs.withColumn("text", cleaned("text"))
    kind = dict(docs.dtypes).get("n_chars")
    return out.withColumn("n_chars", F.length("text").cast(kind)) if kind else out
