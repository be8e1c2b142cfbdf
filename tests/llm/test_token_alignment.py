"""Token alignment against a comparison byte by byte, with two public tokenizers."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from strata.llm import token_alignment as alignment

SCHEMA = "doc_id bigint, text string, row string, pair string, links string"
TEXTS = ["Plain words, 12345 of them.", "", None, " ", "  two  blanks\n\n\tand tabs ", "Ünïcödé \U0001F600 中文 text", "a▁b", "<|endoftext|> <s> <0x41>",
         "Plain words, 12345 of them.", "x" * 3000 + " end", "word " * 5000, "\x00\x01 odd", "one"]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def by_hand(text: str | None, paths) -> tuple | None:
    """Ids of both tokenizers, links and groups, found from the set of bytes of each token."""
    reference = tokenizers.Tokenizer.from_file(paths[0])
    reference.encode_special_tokens = True
    a, b = alignment.tokenizer(paths[0]), alignment.tokenizer(paths[1])
    ids = reference.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode([text or ""])[0]
    spelled = [b"".join(x.tokens[i] for i in own) for x, own in zip((a, b), ids)]
    if not text or spelled != [b" " + text.encode()] * 2:
        return None
    ends = [np.cumsum([len(x.tokens[i]) for i in own]).tolist() for x, own in zip((a, b), ids)]
    links, j = [], 0
    for i, end in enumerate(ends[0]):
        begin = ends[0][i - 1] if i else 0
        while ends[1][j] <= begin:
            j += 1
        k = j
        while k < len(ends[1]) and (ends[1][k - 1] if k else 0) < end:
            links.append((i, k, min(end, ends[1][k]) - max(begin, ends[1][k - 1] if k else 0)))
            k += 1
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[n for n, e in zip(range(len(own)), end) if last < e <= cut] for own, end in zip(ids, ends)])
        last = cut
    return ids, links, groups


def test_counts_links_and_groups_equal_those_found_by_hand(spark, paths, monkeypatch):
    rows = [(i if i != 4 else None, t, "clash", "clash", "clash") for i, t in enumerate(TEXTS)] + [(2**60, TEXTS[0], "", "", "")] * 2
    hand = {t: by_hand(t, paths) for t in TEXTS}
    assert hand["a▁b"] is None and hand[TEXTS[7]] is not None
    count, size = Counter(), len(alignment.tokenizer(paths[1]).tokens)
    for _, t, *_ in rows:
        count.update((hand[t][0][0][i], hand[t][0][1][j]) for i, j, _ in hand[t][1]) if hand[t] else None
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    wanted = []
    for doc_id, t, *_ in rows:
        if hand[t] is None:
            wanted.append((doc_id, 0, 0, 0, 0, 0, "", 0, 0))
            continue
        (a, b), links, groups = hand[t]
        pairs = [(a[i], b[j]) for i, j, _ in links]
        text = ";".join("|".join(",".join(str(ids[n]) for n in part) for ids, part in zip((a, b), g)) for g in groups)
        wanted.append((doc_id, len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups), text,
                       sum(count[p] == most[p[1]] for p in pairs), sum(count[p] for p in pairs)))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = alignment.aligned(docs, *paths)
    for common in (500_000, 5):
        monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
        got = alignment.with_link_strength(alignment.stored(found, "aligned"), size).collect()
        assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_links_are_the_entries_of_the_matrix_products(spark, paths, monkeypatch, block):
    monkeypatch.setattr(alignment, "ENTRIES", block)
    aligner = alignment.Aligner(*paths)
    for text, x in zip(TEXTS, aligner.align(TEXTS)):
        if x is None or len(x.a) > 2000:
            continue
        _, links, groups = by_hand(text, paths)
        assert [tuple(map(int, e)) for block in x.overlaps() for e in zip(*block)] == links
        assert sorted((int(i), int(j)) for i, j, n in ((*e,) for block in x.shared_groups() for e in zip(*block))) == sorted(
            (i, j) for g in groups for i in g[0] for j in g[1])


def test_each_link_is_a_row(spark, paths):
    docs = spark.createDataFrame([(1, TEXTS[0], "", "", ""), (2, None, "", "", "")], SCHEMA)
    assert alignment.token_links(docs, *paths).count() == len(by_hand(TEXTS[0], paths)[1])
    assert alignment.token_links(docs, *paths, within_groups=True).agg({"shared": "max"}).first()[0] == 1
    empty = spark.createDataFrame([], SCHEMA)
    assert alignment.with_link_strength(alignment.stored(alignment.aligned(empty, *paths), "none"), 32_000).count() == 0
