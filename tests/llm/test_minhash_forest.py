"""Near-duplicates by shared shingles against a comparison of all pairs, on made-up texts."""

import random
import re

import numpy as np
import pytest

from strata.llm import minhash_forest as forest

SCHEMA = "doc_id bigint, text string, row string, signature string, n_shingles string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, n: int) -> frozenset:
    w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(" ".join(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


def groups(rows: list[tuple], n: int) -> list[tuple]:
    sets = [shingles(t, n) for _, t in rows]
    group = list(range(len(rows)))
    changed = True
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    least = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    return sorted(((d, len(s), least.get(g)) for (d, _), s, g in zip(rows, sets, group)), key=str)


def prose(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(9)
    texts = [" ".join(prose(rng, rng.randint(30, 300))) for _ in range(30)]
    for base in texts[:6]:  # copies that resemble the original more than each other
        for _ in range(25):
            words = base.split()
            for _ in range(max(1, len(words) // rng.choice([35, 45, 60]))):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[1].replace(" ", " \n"), "", None, " \t", "one", "ONE", "one two", "É ü \U0001F600 x y", "É ü \U0001F600 x y", " ".join(prose(rng, 30_000))]
    out = [(i, t) for i, t in enumerate(texts)]
    return [*out, *out[:5], (None, texts[2]), (None, "alone here"), (3, "another text under an id in use"), (2**60, texts[4])]


@pytest.mark.parametrize("words, block", [(4, 500), (5, 7)])
def test_groups_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch, words, block):
    monkeypatch.setattr(forest, "BLOCK", block)
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(3)
    found = forest.near_duplicates(docs, shingle_words=words).collect()
    assert sorted(map(tuple, found), key=str) == groups(rows, words)


def test_an_empty_table_has_no_groups(spark):
    assert forest.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_signature_bytes_estimate_similarity():
    rng = np.random.default_rng(3)
    shared = []
    for _ in range(60):
        h = rng.integers(0, 1 << 63, 1100, np.uint64)
        a, b = (np.frombuffer(forest.signature(x), np.uint8) for x in (h[:1000], h[100:]))
        shared.append((a == b).mean())
    assert abs(np.mean(shared) - 900 / 1100) < 0.015
