"""The text operators against brute-force versions, on small tables that hold odd rows."""

import math
import random
import re
import string
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import (exact, fingerprints, hidden_states, mixing, near_duplicates, packing, passage_quality, personal_data,
                        quality_rules, secret_scan, url_rules)
from strata.llm.queries import packed_sequences, word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, host string, score string"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(rng.paretovariate(1)) % vocabulary}x" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up texts: plain ones, near copies, exact copies, empty, blank, NULL, very long, and other scripts."""
    rng = random.Random(5)
    out = [prose(rng, rng.randint(60, 200)) for _ in range(40)]
    out += [f"{t} tail{i}" for i, t in enumerate(out[:10])] + out[:5]
    for i in range(30):
        words = out[0].split()
        words[rng.randrange(len(words))] = f"edit{i}"
        out.append(" ".join(words))
    return [*out, "", " \t\n ", None, "one", "One two\u00a0three", "É Ünï\u2003çode \U0001F600 text", prose(rng, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "c"][i % 4 if i % 3 else 1], len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def simhash(text: str) -> int:
    lower = "".join(c.lower() if c.isascii() else c for c in text)
    w = WORD.findall(lower)
    shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [20_000, 3])
def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    prints = [simhash(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in group:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(docs)
    rows = found.select("doc_id", near_duplicates.hex_digits(F.col("fp")).alias("h"), "component_id").collect()
    assert {tuple(r) for r in rows} == {(i, f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert {r["doc_id"] for r in near_duplicates.one_of_each(docs).collect()} == set(group)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 150) for _ in range(4))
    rows = [(7, a), (7, b), (7, b), (3, b), (None, c), (None, c), (None, d), (9, d), (7, a)]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert sorted(kept, key=lambda r: [a, b, c, d].index(r["text"])) == [(7, a), (3, b), (None, c), (9, d)]


def test_large_groups_are_joined_without_all_pairs():
    rng = np.random.default_rng(1)
    fps = np.unique(np.bitwise_xor.reduce(np.where(rng.random((500, 3)) < 0.9, 1 << rng.integers(0, 62, (500, 3)), 0), axis=1))
    links = [(x, y) for x, reached in near_duplicates._spread(fps, 4) for y in reached]
    assert len(links) <= len(fps) - 1
    assert {int(fps[0])} | {int(y) for _, y in links} == {int(f) for f in fps}


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("x.a.com", "/en/", "allow"), ("x.a.com", "/en/p", "block"),
             ("net", "/fr/", "block"), ("b.net", "/", "allow"), ("b.net", "/", "allow"), (None, "/", "block")]
    urls = [None, "", "no scheme", "http://", "http://com", "https://X.A.com/en/page?q#f", "http://notcom/", "http://y.x.a.com/en/", "s://z://a.com/",
            "http://a.com/en", "http://a.com/en/é", "http://c.b.net/fr/", "http://com./", "http://.com/", "http://d.net/fr/?x=/en/", "http://a.com?/en/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls * 2)], "page_id int, url string, rule string")
    for r in url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["url"] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, False, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, best[3], best[4])


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(2)
    norm = lambda x, axis: x / x.sum(axis, keepdims=True)
    k = hidden_states.STATES
    model = hidden_states.Model(norm(rng.random(k), 0), norm(rng.random((k, k)), 1), norm(rng.random((5, k)), 0))
    seen = [np.array([1, 4, 0]), np.array([2]), np.array([3, 3])]
    for s, got in zip(seen, hidden_states.log10_likelihoods(model, seen)):
        paths = np.array(np.meshgrid(*[range(k)] * len(s))).reshape(len(s), -1)
        p = model.start[paths[0]] * model.emit[s[0], paths[0]]
        for t in range(1, len(s)):
            p = p * model.move[paths[t - 1], paths[t]] * model.emit[s[t], paths[t]]
        assert got == pytest.approx(math.log10(p.sum()))
    starts, moves, emissions, total = hidden_states.expected_counts(model, seen)
    assert (starts.sum(), moves.sum(), emissions.sum()) == pytest.approx((3, 3, 6), rel=1e-5)
    assert total / math.log(10) == pytest.approx(sum(hidden_states.log10_likelihoods(model, seen)), rel=1e-5)


def test_language_model_scores(spark, monkeypatch):
    """Two made-up languages: knowing the language must make held-out texts likelier; rare words are counted over the join."""
    monkeypatch.setattr(hidden_states, "HEAD", 120)
    rng = random.Random(3)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(80)}" for _ in range(60))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "Unseen a1"), (902, "Unseen a1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    counts, words, model = hidden_states.learn(docs.where("doc_id < 150"))
    got = hidden_states.scored(docs, counts, words, model).toPandas()
    seen = Counter(w for i, t in rows[:150] for w in [*t.split(), " "])
    n, v = sum(seen.values()), len(seen)
    assert len(got) == len(rows) and words.tokens == n
    for r in got.itertuples():
        tokens = [*(dict(rows)[r.doc_id] or "").lower().split(), " "]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in seen for w in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens))
    held = got[(got.doc_id >= 150) & (got.doc_id < 200)]
    assert held.score.mean() > held.base_score.mean() + 10


def test_quality_network_gradient_and_held_out_accuracy(spark):
    rng = np.random.default_rng(4)
    shapes = [(passage_quality.WIDTH, 3), (3, 3), (3, 3), (3,), (4,)]
    w, x, first, y = [rng.normal(size=s) for s in shapes], rng.random((5, passage_quality.WIDTH)), np.array([0, 3]), np.array([1.0, 0.0])

    def loss() -> float:
        p = passage_quality.Network(*w).forward(x, first)[0]
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())

    for k, g in enumerate(passage_quality.Network(*w).slopes(x, first, y)):
        at = (0,) * w[k].ndim
        w[k][at] += 1e-6
        up = loss()
        w[k][at] -= 2e-6
        assert g[at] == pytest.approx((up - loss()) / 2e-6, abs=1e-6)
        w[k][at] += 1e-6
    words = random.Random(6)
    rows = [(i, prose(words, 300) + (" $$$ ###" * 60 if i % 3 == 0 else ""), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:160]], "doc_id bigint, quality int")
    got = {r["doc_id"]: r["score"] for r in passage_quality.scored(docs, passage_quality.train(docs, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == q for i, _, q in rows[160:]]) > 0.95
    assert 0 <= got[900] == got[901] <= 1


def test_quality_training_reads_whole_texts_and_few_rows_of_a_shared_id(spark, monkeypatch):
    """What makes these made-up texts bad is one passage, late in a long text."""
    fitted = []
    fit = passage_quality.fit
    monkeypatch.setattr(passage_quality, "fit", lambda bags, labels: fitted.append((bags, labels)) or fit(bags, labels))
    words = random.Random(16)
    rows = [(i, prose(words, 4000) + " $$$ ###" * 50 * (i % 2)) for i in range(40)] + [(900, f"w{i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)] + [(900, 1)] * 5 + [(3, 1)], "doc_id bigint, quality int")
    passage_quality.train(docs, labels)
    bags, marks = fitted[0]
    assert len(bags) == 40 and sorted(map(len, bags)) == [1] + [40] * 20 + [41] * 19 and marks.sum() == 21


def test_mix_meets_targets_and_splits_blocks_exactly(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([0, 5, 50, 100])) for i in range(3000)]
    sized = mixing.keyed(spark.createDataFrame([*rows, (5000, "tiny", 7)], "doc_id bigint, source string, size bigint"), F.xxhash64("doc_id"))
    targets = mixing.source_targets(sized).cache()
    t = {r["source"]: r for r in targets.collect()}
    assert sum(r["target"] for r in t.values()) == pytest.approx(sum(r["source_size"] for r in t.values()))
    assert t["tiny"]["target"] == 21 and t["b"]["target"] == min(3 * t["b"]["source_size"], 2 * t["a"]["target"])
    plan = mixing.draw_blocks(sized, targets, block_words=2000, shard_words=20_000)
    taken = mixing.assign(sized, targets, plan, block_words=2000).selectExpr("*", "size(draws) as times").collect()
    assert len(taken) == 3001 and max(r["times"] for r in taken) <= 3
    for source, r in t.items():
        assert sum(x["size"] * x["times"] for x in taken if x["source"] == source) == pytest.approx(r["target"], rel=0.02)
    shards = Counter(d["shard"] for r in plan.collect() for d in r["draws"])
    assert len(shards) > 3 and max(shards.values()) - min(shards.values()) <= 2


def test_mix_meets_targets_when_rows_share_an_id(spark):
    rows = [(7, "a", 100)] * 3000 + [(7, "b", 90 + i % 20) for i in range(2000)] + [(i, "c", 50) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    results = []
    for parts in (3, 5):
        sized = mixing.keyed(table.repartition(parts), F.xxhash64("doc_id", "source", "size")).cache()
        assert sized.select("key").distinct().count() == len(rows)
        targets = mixing.source_targets(sized)
        plan = mixing.draw_blocks(sized, targets, block_words=20_000, shard_words=50_000)
        blocks = sized.groupBy("source", mixing._block(F.lit(300_000), 20_000)).count().where("source = 'a'").collect()
        assert len(blocks) == 15 and max(r["count"] for r in blocks) < 300
        taken = mixing.assign(sized, targets, plan, block_words=20_000).groupBy("source").agg(
            F.sum(F.col("size") * F.size("draws")).alias("taken"), F.first("target").alias("target")).orderBy("source").collect()
        assert all(r["taken"] == pytest.approx(r["target"], rel=0.01) for r in taken)
        results.append(taken)
    assert results[0] == results[1]


def test_exact_distributions(spark):
    n, p = 300, 0.02
    got = spark.range(6).select(exact.binomial_at_most(F.col("id"), F.lit(n), p)).collect()
    for k, (x,) in enumerate(got):
        assert x == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)), rel=1e-9)
    u = (F.col("id") + 0.5) / 2000
    drawn = Counter(r[0] for r in spark.range(2000).select(exact.hypergeometric(u, F.lit(20), F.lit(8), F.lit(5))).collect())
    for k in range(6):
        assert drawn[k] / 2000 == pytest.approx(math.comb(8, k) * math.comb(12, 5 - k) / math.comb(20, 5), abs=0.001)


def test_quality_measures_equal_direct_counts(spark, texts):
    odd = [*texts, "a b c a b c", "a a a a", "x y z\n\nx y z\n \nx y z q", "a b c d a b c", "| $$$ A##"]
    rows = spark.createDataFrame(list(enumerate(odd)), "i int, text string").select("i", quality_rules.measures(F.col("text")).alias("m")).collect()
    for i, m in rows:
        t = odd[i] or ""
        w = WORD.findall(t)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        often = Counter(windows)
        inside = {k + d for k, x in enumerate(windows) if often[x] > 1 for d in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(inside))
        assert m["lines"]["repeated"] == len(lines) - len(set(lines))


def test_safe_thresholds_keep_good_documents(spark):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(3000):
        bad = i % 5 == 0
        plain = " ".join(f"w{rng.randrange(10_000)}" for _ in range(60))
        docs.append((i, plain + (" ### $$$" * 10 if bad else " #" * (i % 7 == 0)), "en" if i % 100 else "rare"))
        labels.append((i, 0 if bad else 1))
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int")
    limits = quality_rules.thresholds(quality_rules.measured(table), known)
    assert {r["stratum"] for r in limits.collect()} == {"en"}  # too few labels elsewhere to be sure of anything
    kept = {r["doc_id"] for r in quality_rules.accepted(table, known).collect()}
    assert all(i in kept for i, q in labels if q) and not any(i in kept for i, q in labels if not q and i % 100)


def test_a_shared_id_is_one_piece_of_evidence(spark):
    """Thousands of rows and labels with one id must not make any cutoff look safe."""
    table = spark.createDataFrame([(7, f"w{i} " * 60 + "### $$$" * (i % 2), "en") for i in range(2000)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(7, 1)] * 2000 + [(8, 0), (8, 1), (None, 1)], "doc_id bigint, quality int")
    assert quality_rules.thresholds(quality_rules.measured(table), labels).isEmpty()
    assert quality_rules.accepted(table, labels).isEmpty()  # each text repeats one word


def test_personal_data_rules_and_repeats(spark):
    """All names, addresses and numbers here are made up."""
    rng = random.Random(10)
    phone = lambda: f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    docs = [(i, f"{prose(rng, 20)} +1 {phone()} {prose(rng, 5)} j{i}@mail.example.com, 10.0.0.{i % 256} item {i} of {i * 7} {prose(rng, 5)}") for i in range(300)]
    docs += [(900, None), (901, ""), (902, "call +1 (212) 555-7788 now or later (212) 555-7788 today"), (903, "4111 1111 1111 1111 and 300.1.1.1"), (904, "é.x@y @ a@b.c@d.e")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = {r["doc_id"]: [(dict(docs)[r["doc_id"]][s["start"]:s["end"]], s["kind"], s["by_rule"]) for s in r["personal"]]
             for r in personal_data.scan(table, personal_data.train(table)).collect()}
    assert found[900] == found[901] == []
    assert ("(212) 555-7788", "phone", False) in found[902] and ("+1 (212) 555-7788", "phone", True) in found[902]
    assert found[903] == [("4111 1111 1111 1111", "card", True)]
    assert [x[0] for x in found[904] if x[2]] == ["a@b.c"]
    assert all([k for _, k, _ in found[i]] == ["phone", "email", "ip"] for i in range(300))


def test_first_touched_span_equals_a_search_of_all_spans():
    rng = random.Random(12)
    for _ in range(300):
        spans = sorted((a, a + rng.randint(1, 12), "ip") for a in rng.sample(range(60), 6))
        cuts = sorted(rng.sample(range(70), 12))
        ranges = list(zip(cuts[::2], cuts[1::2]))
        direct = [next((s for s in spans if s[0] < b and a < s[1]), None) for a, b in ranges]
        assert list(personal_data.first_touched(ranges, spans)) == direct


def test_secrets_and_entropy(spark):
    """All credentials here are made up."""
    random_text = "q7Zk2LmX9vB4tR8wN3cY6h"
    docs = [(1, f'PassWord: "abc123" {random_text} end'), (2, "token=abc AKIA" + "Q" * 16), (3, "f" * 23 + " " + "0123456789abcdef" * 2), (4, None), (5, ""),
            (6, "averyveryverylongwordwithoutdigits 123e4567-e89b-12d3-a456-426614174000 4111111111111111111111")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.scan(table).collect()}
    assert found == {1: [("assign", 0, 17), ("entropy", 19, 41)], 2: [("access", 10, 30)], 3: [("hex", 24, 56)], 4: [], 5: [], 6: []}
    assert secret_scan.redacted(table).where("doc_id = 1").first()["text"] == '[secret]" [secret] end'
    windows = [random_text[i:i + 20] for i in range(3)]
    direct = max(-sum(c / 20 * math.log2(c / 20) for c in Counter(w).values()) for w in windows)
    assert secret_scan.highest_entropy(random_text) == pytest.approx(direct)


@pytest.mark.parametrize("alphabet", [string.ascii_letters, string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
                                      string.ascii_uppercase + "234567", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"])
def test_random_strings_of_every_alphabet_are_secrets(alphabet):
    """All credentials here are made up."""
    rng, allowed = random.Random(3), secret_scan._any_of(secret_scan.ALLOWED)
    for n in (16, 20, 24):
        drawn = ["".join(rng.choices(alphabet, k=n)) for _ in range(1000)]
        assert sum(not secret_scan.find(x, allowed) for x in drawn) < 50
    for plain in ("getElementsByTagName", "/wiki/Some_Article_Title_2019", "article-12345678-overview", "Donaudampfschiffahrtsgesellschaft"):
        assert not secret_scan.find(plain, allowed)


def test_only_the_allowed_part_of_a_string_passes():
    """All credentials here are made up."""
    key, allowed = "q7Zk2LmX9vB4tR8wN3cY6hJ1sD5fG0pKaUeWiOyT", secret_scan._any_of(secret_scan.ALLOWED)
    masked = lambda text: [text[a:b].strip("/-_") for a, b, _ in secret_scan.find(text, allowed)]
    for plain in ("0123456789", "abcdefghijklmnop", "123e4567-e89b-12d3-a456-426614174000"):
        assert masked(f"{plain}/{key}") == masked(f"{key}/{plain}") == masked(f"see {plain}-{key}_{plain}") == [key]
    assert not masked(string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/")


def test_secrets_joined_to_known_formats_are_masked_whole(spark):
    """All credentials here are made up."""
    key_id, key, digest = "AKIA" + "QX7MZ2LKW9TB4RVN", "q7Zk2LmX9vB4tR8wN3cY6hJ1sD5fG0pKaUeWiOyT", "3f9a1c7e5b2d8046" * 2
    texts = [f"{key_id}/{key} end", *[f"{digest}{by}{key} end" for by in "-_=/"], f"{key}/{key_id} end", f"{digest} end", f"token={key} end"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r["text"] for r in secret_scan.redacted(table).collect()} == {"[secret] end"}
    assert [len(r["secrets"]) for r in secret_scan.scan(table).orderBy("doc_id").collect()] == [2] * 6 + [1] * 2


def test_fingerprints_estimate_common_shingles(spark, texts):
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [WORD.findall(t or "")] for i in range(max(1, len(w) - 4)) if w}
    pairs = [(a, b) for i, a in enumerate(texts) for b in texts[i:i + 12:4]]
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    marked = table.select("i", fingerprints.fingerprint(F.col("a")).alias("fa"), fingerprints.fingerprint(F.col("b")).alias("fb"))
    errors = []
    for i, fa, fb, like in marked.select("*", fingerprints.likeness(F.col("fa"), F.col("fb"))).collect():
        a, b = map(shingles, pairs[i])
        assert (fa == fb) if pairs[i][0] == pairs[i][1] else True
        errors.append(like - (len(a & b) / len(a | b) if a | b else 1.0))
    assert max(map(abs, errors)) < 0.15 and abs(np.mean(errors)) < 0.02


def test_packing_keeps_every_word_and_all_constraints(docs, texts, monkeypatch):
    packed = packing.pack(docs.unionByName(docs.where("doc_id < 4")), capacity=256, per_source=2).collect()
    pieces = defaultdict(list)
    for s in packed:
        assert s["n_words"] == sum(len(WORD.findall(t)) for t in s["texts"]) <= 256
        assert max(Counter(t for t in s["texts"] if WORD.search(t)).values(), default=1) == 1
        for d, first, t in zip(s["doc_ids"], s["first_words"], s["texts"]):
            pieces[d].append((first, t))
    for i, t in enumerate(texts):
        assert "".join(x for _, x in sorted(pieces[i])) == (t or "") * (2 if i < 4 else 1)
    assert len({s["sequence_id"] for s in packed}) == len(packed)


def test_packed_sequences_hold_one_of_near_copies(spark, tmp_path):
    rng = random.Random(9)
    base = prose(rng, 120)
    texts = [base, base.upper(), base.replace(" ", "  ", 1), *[prose(rng, 120) for _ in range(5)]]
    table = spark.createDataFrame([(7, t, f"s{i}") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    table.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    packed = [s["texts"] for s in packed_sequences(spark, str(tmp_path)).collect()]
    assert sorted(t for s in packed for t in s) == sorted(texts)
    assert all(len(set(s) & set(texts[:3])) <= 1 for s in packed)


def test_packer_takes_the_tightest_compatible_sequence():
    p = lambda words, source, cluster: packing.Piece("x", 0, words, "", source, cluster)
    packer = packing.Packer(capacity=10, per_source=1)
    packer.pack([p(8, "a", 1), p(7, "b", 2), p(2, "a", 3)])
    assert sorted(sorted(x.words for x in s.pieces) for s in packer.open) == [[2, 7], [8]]
    done = packer.pack([p(1, "c", 2), p(1, "d", 4)])  # the tightest one already holds cluster 2
    assert [sorted(x.words for x in s.pieces) for s in done] == [[1, 1, 8]]
    assert [sorted(x.words for x in s.pieces) for s in packer.open] == [[2, 7]]


def test_packer_equals_a_search_of_all_sequences():
    rng = random.Random(14)
    for _ in range(100):
        window = [packing.Piece(str(i), 0, rng.randint(1, 9), "", rng.choice("abcdef"), rng.randrange(25)) for i in range(40)]
        packer = packing.Packer(capacity=20, per_source=3)
        done = packer.pack(window) + packer.open
        order = [p for s in done for p in s.pieces]
        assert sorted(order) == sorted(window)
        # Every sequence but the one that took a piece was fuller than it could be, less tight, or in conflict.
        repeated = {c for c, n in Counter(p.cluster for p in window).items() if n > 1}
        sources, clusters = list(dict.fromkeys(p.source for p in window)), [c for c in dict.fromkeys(p.cluster for p in window) if c in repeated]
        direct: list[list[packing.Piece]] = []
        rank = lambda p: (-p.words, sources.index(p.source), clusters.index(p.cluster) if p.cluster in repeated else -1)
        for p in sorted(window, key=rank):
            fits = [(20 - sum(x.words for x in s), i) for i, s in enumerate(direct) if sum(x.words for x in s) + p.words <= 20
                    and sum(x.source == p.source for x in s) < 3 and all(x.cluster != p.cluster for x in s)]
            if fits:
                direct[min(fits)[1]].append(p)
            else:
                direct.append([p])
        if max(Counter(p.source for p in window).values()) <= 3 * -(-sum(p.words for p in window) // 20):
            assert sorted(map(sorted, direct)) == sorted(sorted(s.pieces) for s in done)


def test_packing_copies_wordless_texts_and_one_source():
    piece = lambda i, words, cluster: packing.Piece(str(i), 0, words, "", "a", cluster)
    packer = packing.Packer()
    alone = packer.pack([piece(i, 20, i) for i in range(8000)]) + packer.open
    assert len(alone) <= 80  # 160,000 words
    packer = packing.Packer()
    began = time.monotonic()
    assert len(packer.pack([piece(i, 5, 1) for i in range(100_000)]) + packer.open) == 100_000
    assert time.monotonic() - began < 30  # trying all sequences for each copy would take many minutes
    packer = packing.Packer()
    empty = packer.pack([piece(i, 0, 1) for i in range(5000)] + [piece(1, 9, 2)]) + packer.open
    assert sorted(len(s.pieces) for s in empty) == [905, 2048, 2048]
