"""Replayed upserts on small hand-made deliveries, including odd rows."""

import datetime as dt
import re

import pytest

from strata.operators.replay import DeliveryReplay
from strata.specs import SHIPPERS

T0 = dt.datetime(2024, 1, 1, 1, 0, 0)


def _t(days):
    return T0 + dt.timedelta(days=days)


def _df(spark, rows):
    return spark.createDataFrame(rows, SHIPPERS.schema())


def _state(replay):
    return sorted(((r.ShipperID, r.ShipperName, r.SourceFile) for r in replay.state().collect()),
                  key=lambda x: (x[0] is None, x[0] or 0, x[1] or ""))


@pytest.fixture()
def deliveries(spark):
    a, b, c, d = "shippers/a.csv", "shippers/b.csv", "shippers/c.csv", "shippers/d.csv"
    return _df(spark, [
        (1, "Swift", a, _t(0)), (2, "Slow", a, _t(0)), (3, None, a, _t(0)), (5, "Kept", a, _t(0)),
        (5, "Kept", a, _t(0)),  # an exact repeat counts once
        (1, "Swift", b, _t(1)), (2, "Steady", b, _t(1)), (3, None, b, _t(1)), (4, "New", b, _t(1)),
        (None, "NoKey", b, _t(1)), (None, "NoKey", b, _t(1)),
        (2, "X", c, _t(2)), (2, "Y", c, _t(2)), (6, "Blocked", c, _t(2)),  # two rows for key 2: rejected whole
        (None, "NoKey", d, _t(3)), (2, None, d, _t(3)),  # an update to NULL is stored
    ])


def test_final_state(deliveries):
    r = DeliveryReplay(deliveries, SHIPPERS)
    assert _state(r) == [
        (1, "Swift", "shippers/b.csv"), (2, None, "shippers/d.csv"), (3, None, "shippers/b.csv"),
        (4, "New", "shippers/b.csv"), (5, "Kept", "shippers/a.csv"),
        (None, "NoKey", "shippers/b.csv"), (None, "NoKey", "shippers/d.csv"),
    ]


def test_report(deliveries):
    rows = DeliveryReplay(deliveries, SHIPPERS).report().orderBy("LandedAt").collect()
    assert [(r.status, r.incoming_rows, r.new_rows, r.total_rows) for r in rows] == [
        ("created", 5, 4, 4), ("merged", 6, 2, 6), ("rejected", 3, 0, 6), ("merged", 2, 1, 7),
    ]


def test_change_types(deliveries):
    rows = DeliveryReplay(deliveries, SHIPPERS).change_types().where("SourceFile = 'shippers/b.csv'").collect()
    assert sorted((r.ShipperID, r.change_type) for r in rows) == [
        (1, "unchanged"), (2, "changed"), (3, "unchanged"), (4, "new"),
    ]


def test_history_starts_only_on_change(deliveries):
    rows = DeliveryReplay(deliveries, SHIPPERS).history(["ShipperName"]).where("ShipperID = 2").orderBy("valid_from").collect()
    assert [(r.ShipperName, r.valid_from, r.valid_to) for r in rows] == [
        ("Slow", _t(0), _t(1)), ("Steady", _t(1), _t(3)), (None, _t(3), None),
    ]


def test_key_issues(deliveries):
    rows = DeliveryReplay(deliveries, SHIPPERS).key_issues().collect()
    assert sorted((r.SourceFile, r.issue, r.key_value, r.rows) for r in rows) == [
        ("shippers/b.csv", "null_key", None, 2), ("shippers/c.csv", "conflicting_key", 2, 2),
        ("shippers/d.csv", "null_key", None, 1),
    ]


def test_incremental_equals_all_at_once(spark, deliveries):
    """Applying the deliveries in two runs on top of the stored table gives the same table."""
    first = deliveries.where("LandedAt < '2024-01-02 12:00:00'")
    second = deliveries.where("LandedAt >= '2024-01-02 12:00:00'")
    stored = DeliveryReplay(first, SHIPPERS).state()
    stored = spark.createDataFrame(stored.collect(), SHIPPERS.schema())
    two_runs = DeliveryReplay(second, SHIPPERS, stored)
    assert _state(two_runs) == _state(DeliveryReplay(deliveries, SHIPPERS))
    totals = [r.total_rows for r in two_runs.report().orderBy("LandedAt").collect()]
    assert totals == [6, 7]


def test_key_quarantine_holds_the_offending_rows(deliveries):
    from strata.plans.landing_reports import key_quarantine

    r = DeliveryReplay(deliveries, SHIPPERS)
    rows = key_quarantine(deliveries, r).collect()
    assert sorted((x.SourceFile, x.ShipperID, x.issue) for x in rows if x.issue == "conflicting_key") == [
        ("shippers/c.csv", 2, "conflicting_key"), ("shippers/c.csv", 2, "conflicting_key"),
    ]
    assert sum(1 for x in rows if x.issue == "null_key") == 3


def test_all_rows_are_shuffled_once(deliveries):
    """The rejected deliveries are found in the same shuffled rows as the latest version of each key."""
    state = DeliveryReplay(deliveries, SHIPPERS).state()
    state._jdf.collectAsList()
    plan = state._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(ShipperID#\d+L, \d+\)", plan)) == 1 and "ReusedExchange" in plan
