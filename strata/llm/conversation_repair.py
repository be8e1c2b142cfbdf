"""Repairing the structure of conversations with the fewest changes.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Each turn can be kept, given another role or deleted, and
empty turns can be inserted.  Which turns must go is known first.  The cheapest
edits of all others are a shortest path over four states, found from the end of
the conversation backwards.

Long conversations are cut into pieces that are solved side by side.  Each piece
starts from assumed costs of what follows it.  Where the piece after it then
reports other costs, its end is solved again, until the new costs differ from the
old ones by a constant only: from there on, all choices stay as they were.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import WORD_GAP, stored

#: Turns solved together.
PIECE = 65_536
#: What edits cost.  A turn that breaks off costs more if it stays.
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
#: States of a repaired conversation: nothing yet, after a system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a user or assistant turn leads to, whichever the state before it asks for.
NEXT = (USER, USER, ASSISTANT, USER)
#: The state after a turn kept with its role, by the first letter of the role.
KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
#: Costs of ending in each state: what is missing is inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLES = {"u": "user", "a": "assistant"}

Costs = tuple[int, ...]


def _choices(turn: str, state: int, after: Costs) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state, with the cost up to the end and the next state.

    ``turn`` is the first letter of its role, in upper case if it breaks off; ``after`` holds the costs of what follows.
    """
    stays = BROKEN if turn.isupper() else 0
    out = [("D", DELETE + after[state], state), ("R", REROLE + stays + after[NEXT[state]], NEXT[state])]
    kept = KEPT.get(turn.lower(), (None,) * 4)[state]
    return out if kept is None else [*out, ("K", stays + after[kept], kept)]


def costs_before(turn: str, after: Costs) -> Costs:
    """Cheapest costs from each state on, the turn included."""
    cost = [min(c for _, c, _ in _choices(turn, s, after)) for s in range(4)]
    for _ in range(2):  # two insertions lead from any state to any other that insertions reach
        cost = [min(c, INSERT + cost[NEXT[s]]) for s, c in enumerate(cost)]
    return tuple(cost)


def _parallel(a: Costs, b: Costs) -> bool:
    return len({x - y for x, y in zip(a, b)}) == 1


def solve(turns: str, after: Costs, old_after: Costs | None = None, old_before: Costs | None = None) -> Costs:
    """Costs at the start of a piece from those ``after`` it.

    With the costs of an earlier pass, this stops as soon as the new ones run parallel to them.
    """
    for turn in reversed(turns):
        if old_after and _parallel(after, old_after):
            return tuple(c + after[0] - old_after[0] for c in old_before)
        after = costs_before(turn, after)
        old_after = old_after and costs_before(turn, old_after)
    return after


def trace(turns: str, after: Costs, state: int) -> tuple[list[tuple[str, str]], int]:
    """The cheapest edits from ``state`` on, per turn, with the roles that they give, and the state after the piece.

    Of equally cheap edits those whose letters come first in the alphabet are taken.
    """
    costs = [after]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    out = []
    for turn, before, after in zip(turns, costs[:0:-1], costs[-2::-1]):
        edits = roles = ""
        while not edits or edits[-1] == "I":
            insert = ("I", INSERT + before[NEXT[state]], NEXT[state])
            edit, _, state = min(c for c in [*_choices(turn, state, after), insert] if c[1] == before[state])
            edits += edit
            roles += "" if edit == "D" else "-sua"[state]
        out.append((edits, roles))
    return out, state


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in a global order by conversation, turn, role and text; equal rows are spread over tasks."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.substring(F.regexp_replace(text, WORD_GAP + r"\z", ""), -1, 1)
    same = F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length(role), role, text))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), same.alias("same"), last.alias("last"),
                        F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", "role", "text", "row"]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")


def _judged(placed: DataFrame) -> DataFrame:
    """Turns with their first ``fault``: blank, duplicate (role and text came before) or truncated (no final full stop)."""
    first = placed.groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(
        ~F.col("last").isin(".", "!", "?"), "truncated")
    return stored(placed.join(first, "same", "left").select("conv_id", "turn", "role", "text", "place", fault.alias("fault")), "judged")


def _solved(pieces: DataFrame) -> DataFrame:
    """``pieces`` (``conv_id``, ``piece``, ``turns``) with the costs ``after`` each that hold once all of its conversation is known."""
    @F.pandas_udf("array<int>")
    def first_pass(turns: pd.Series) -> pd.Series:
        return pd.Series([solve(t, AT_END) for t in turns])

    @F.pandas_udf("array<int>")
    def again(turns: pd.Series, after: pd.Series, old_after: pd.Series, old_before: pd.Series) -> pd.Series:
        return pd.Series([solve(t, *(tuple(map(int, v)) for v in x)) for t, *x in zip(turns, after, old_after, old_before)])

    relative = lambda costs: F.transform(costs, lambda c: c - costs[0])
    following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("piece"))
    known = pieces.withColumns({"after": F.lit(list(AT_END)), "before": first_pass("turns")})
    while True:
        known = stored(known, "piece-costs")
        checked = known.withColumn("next", following)
        wrong = F.col("next").isNotNull() & (relative(F.col("next")) != relative(F.col("after")))
        if checked.where(wrong).isEmpty():
            return known
        redone, fine = checked.where(wrong), checked.where(~wrong).drop("next")
        known = fine.unionByName(redone.withColumn("before", again("turns", "next", "after", "before")).withColumn("after", F.col("next")).drop("next"))


def edits(conversations: DataFrame) -> DataFrame:
    """The cheapest edits of every turn: ``conv_id``, ``place``, ``turn``, ``role``, ``text``, ``fault``, ``edits``, ``roles``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.  Turns are taken in the order of
    ``turn`` (NULLs first), then of role and text; rows without ``conv_id`` are one conversation.  NULL roles and texts count as
    empty.  ``edits`` holds a letter for each edit: K(eep), R(erole), D(elete), or I(nsert) for an empty turn before this one;
    ``roles`` the first letters of the resulting roles.  Blank and duplicate turns are deleted.  What has to be inserted at the end
    of a conversation comes as a last row without ``role``.
    """
    judged = _judged(_placed(conversations))
    letter = F.lower(F.substring("role", 1, 1))
    letter = F.when(letter.isin("s", "u", "a") & (F.substring("role", 1, 1) == letter), letter).otherwise("x")
    code = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    rest = judged.where("fault is null or fault = 'truncated'")
    listed = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    pieces = rest.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(listed.alias("t")).select(
        "conv_id", "piece", F.col("t.place").alias("places"), F.array_join("t.code", "").alias("turns"))
    solved = _solved(stored(pieces, "pieces"))

    @F.pandas_udf("array<int>")
    def ends(turns: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([[trace(t, tuple(map(int, a)), s)[1] for s in range(4)] for t, a in zip(turns, after)])

    @F.pandas_udf("edits array<string>, roles array<string>, state int")
    def traced(turns: pd.Series, after: pd.Series, state: pd.Series) -> pd.DataFrame:
        found = [trace(t, tuple(map(int, a)), int(s)) for t, a, s in zip(turns, after, state)]
        return pd.DataFrame([([e for e, _ in way], [r for _, r in way], end) for way, end in found], columns=["edits", "roles", "state"])

    # The state in which a piece begins follows from those before it, each of which maps four states to four.
    maps = F.array_sort(F.collect_list(F.struct("piece", ends("turns", "after").alias("ends"))))
    ways = solved.groupBy("conv_id").agg(maps.alias("m"))
    begin = F.struct(F.lit(NOTHING).alias("state"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate("m", begin, lambda s, m: F.struct(F.get(m["ends"], s["state"]).alias("state"), F.concat(s["starts"], F.array(s["state"])).alias("starts")))
    entered = ways.select("conv_id", F.explode(F.arrays_zip(F.col("m.piece").alias("piece"), starts["starts"].alias("state"))).alias("e"),
                          F.array_max("m.piece").alias("last")).select(F.col("conv_id").alias("id"), "e.*", "last")
    here = F.col("conv_id").eqNullSafe(F.col("id")) & (solved["piece"] == entered["piece"])
    found = stored(solved.join(entered, here).select("conv_id", solved["piece"], "last", "places", traced("turns", "after", "state").alias("t")), "traced")
    each = found.select(F.explode(F.arrays_zip("places", F.col("t.edits").alias("edits"), F.col("t.roles").alias("roles"))).alias("e")).select(
        F.col("e.places").alias("place"), "e.edits", "e.roles")
    turns = judged.join(each, "place", "left").select("conv_id", "place", "turn", "role", "text", "fault", F.coalesce("edits", F.lit("D")).alias("edits"),
                                                       F.coalesce("roles", F.lit("")).alias("roles"))
    missing = F.when(F.col("t.state") == SYSTEM, "ua").when(F.col("t.state") == USER, "a")
    tail = found.where(F.col("piece") == F.col("last")).withColumn("roles", missing).where("roles is not null").select(
        "conv_id", F.lit((1 << 63) - 1).alias("place"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("fault"), F.repeat(F.lit("I"), F.length("roles")).alias("edits"), "roles")
    return turns.unionByName(tail)


def repaired(edited: DataFrame) -> DataFrame:
    """The repaired turns (``conv_id``, ``place``, ``step``, ``role``, ``text``), in the order of ``place`` and ``step``, from ``edits``."""
    letters = F.split(F.regexp_replace("edits", "D", ""), "")
    each = edited.where("roles <> ''").select("conv_id", "place", "role", "text", F.posexplode(F.arrays_zip(letters.alias("edit"), F.split("roles", "").alias("to"))).alias("step", "e"))
    named = F.when(F.col("e.to") == "u", ROLES["u"]).when(F.col("e.to") == "a", ROLES["a"])
    return each.select("conv_id", "place", "step", F.when(F.col("e.edit") == "K", F.col("role")).otherwise(named).alias("role"),
                       F.when(F.col("e.edit") == "I", "").otherwise(F.col("text")).alias("text"))


class _Report:
    """Sums up one conversation from its turns in order, holding none of them."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.low, self.high, self.faults = conv_id, 0, None, None, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.before, self.audit, self.text = None, [], hashlib.sha256()
        self.begun = False

    def add(self, turn, role, text, fault, edits, roles) -> None:
        if role is not None:
            if turn is not None and turn != self.high:
                self.turns, self.low, self.high = self.turns + 1, turn if self.low is None else self.low, turn
            if fault:
                self.faults[fault] += 1
            letter = role[:1] or " "
            self.illegal += self.before is not None and self.before + letter not in ("su", "ua", "au")
            self.before = letter
        self.audit.append(edits)
        self.cost += sum({"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[e] for e in edits)
        self.cost += BROKEN if fault == "truncated" and edits[-1] != "D" else 0
        for edit, to in zip(edits.replace("D", ""), roles):
            line = f"{role if edit == 'K' else ROLES[to]}:{'' if edit == 'I' else text}"
            self.text.update(("\n" * self.begun + line).encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def report(edited: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``: missing turn numbers, faults, illegal neighbours, and the edits with their cost.

    ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``.  It can only be computed in order, so the turns
    of a conversation pass through one task, sorted and one at a time.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for turn in batch.to_pylist():
                conv_id = turn.pop("conv_id")
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Report(conv_id)
                now.add(**turn)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, now.row()))], schema)

    ordered = edited.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    types = ", ".join(f"{c} {'string' if c in ('audit', 'repaired_sha256') else 'bigint'}" for c in schema.names)
    return ordered.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), "role", "text", "fault",
                          "edits", "roles").mapInArrow(rows, types)
