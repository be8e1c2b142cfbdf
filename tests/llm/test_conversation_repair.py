"""Conversation repair against an exhaustive search, on small made-up conversations."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from strata.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edits string, place string"
BLANKS = " \t\n\v\f\r"


def expected(rows: list[tuple]) -> tuple:
    """The report of one conversation whose rows (turn, role, text) are in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.rstrip(BLANKS)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @lru_cache(None)
    def best(i: int, state: str, inserts: int) -> tuple:
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        step = lambda cost, edit, line, rest: (cost + rest[0], edit + rest[1], (line, *rest[2]) if line is not None else rest[2])
        if inserts < 3:
            ways += [step(5, "I", {"u": "user:", "a": "assistant:"}[to], best(i, to, inserts + 1)) for to in after[state].values() if to != "s"]
        if i < len(rows):
            _, role, text = rows[i]
            ways.append(step(2, "D", None, best(i + 1, state, 0)))
            if faults[i] not in ("blank", "duplicate"):
                stays = 5 if faults[i] else 0
                for to in after[state].values():
                    if role[:1] == to:
                        ways.append(step(stays, "K", f"{role}:{text}", best(i + 1, to, 0)))
                    if to != "s":
                        ways.append(step(stays + 1, "R", f"{'user' if to == 'u' else 'assistant'}:{text}", best(i + 1, to, 0)))
        return min(ways, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] or " " for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(rng: random.Random) -> list[tuple]:
    out = []
    for conv in [None, 2**60, *range(60)]:
        roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool", None], ["user"], ["system", "assistant"]])
        for turn in range(rng.randint(1, 14)):
            text = rng.choice(["", " \n", None, "yes.", "no", f"a {turn}.", f"b {turn}!\n", f"c {turn}", f"d {turn}?", f"É {turn}."])
            row = (conv, rng.choice([turn, turn, turn + 1, None]), rng.choice(roles), text)
            out += [row] * rng.choice([1, 1, 1, 2])
    return out


@pytest.mark.parametrize("piece", [65_536, 3])
def test_cheapest_edits_equal_exhaustive_search(spark, monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE", piece)
    rows = conversations(random.Random(4))
    by_id = defaultdict(list)
    for conv, turn, role, text in rows:
        by_id[conv].append((turn, role or "", text or ""))
    wanted = {c: expected(sorted(r, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))) for c, r in by_id.items()}
    frame = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    edited = repair.edits(frame).persist()
    assert {r[0]: tuple(r[1:]) for r in repair.report(edited).collect()} == wanted
    lines = defaultdict(list)
    for r in repair.repaired(edited).orderBy("place", "step").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert {c: hashlib.sha256("\n".join(lines[c]).encode()).hexdigest() for c in wanted} == {c: w[-1] for c, w in wanted.items()}


def test_an_empty_table_gives_an_empty_report(spark):
    assert repair.report(repair.edits(spark.createDataFrame([], SCHEMA))).count() == 0


def test_later_passes_stop_where_costs_run_parallel():
    rng = random.Random(2)
    for _ in range(300):
        turns = "".join(rng.choice("suaxSUAX") for _ in range(rng.randint(1, 30)))
        a, b = (repair.costs_before(rng.choice("suaX"), repair.AT_END) for _ in range(2))
        assert repair.solve(turns, a, b, repair.solve(turns, b)) == repair.solve(turns, a)


def test_one_long_conversation_is_solved_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(repair, "PIECE", 500)
    # Made-up chat turns; few end with a full stop, so choices depend on turns far away.
    frame = spark.range(6000).select(F.lit(1).cast("bigint").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "user").otherwise(
        "assistant").alias("role"), F.concat(F.lit("turn "), F.col("id").cast("string"), F.when(F.col("id") % 7 == 0, ".").otherwise("")).alias("text"))
    turns = "".join(c if i % 7 == 0 else c.upper() for i in range(6000) for c in ("u" if i % 3 == 0 else "a"))
    way, state = repair.trace(turns, repair.AT_END, repair.NOTHING)
    row = repair.report(repair.edits(frame)).first()
    assert row["audit"] == "".join(e for e, _ in way) + {repair.USER: "I", repair.SYSTEM: "II"}.get(state, "")
    assert row["cost"] == repair.solve(turns, repair.AT_END)[repair.NOTHING]
