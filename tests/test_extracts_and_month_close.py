"""Repeated full extracts loaded by key, and lines that arrive after their month closed."""

import datetime as dt

from strata.operators.replay import DeliveryReplay
from strata.plans import history
from strata.specs import TABLES

DAYS = [dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30)]


def test_lines_first_stored_after_their_month_closed(spark):
    spec = TABLES["ordersdetails"]
    january, closed, later = dt.datetime(2024, 1, 9), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 5)
    # 1 is corrected after the close, 2 arrives at the very close, 3 has no key, 4 came in time but only in a rejected delivery
    rows = [(1, 1, 1, 1, "a", january), (1, 1, 1, 2, "b", later), (2, 1, 1, 1, "c", closed), (None, 1, 1, 1, "b", later), (None, 1, 1, 1, "a", january),
            (4, 1, 1, 1, "bad", january), (5, 1, 1, 1, "bad", january), (5, 1, 1, 2, "bad", january), (4, 1, 1, 1, "b", later)]
    replay = DeliveryReplay(spark.createDataFrame(rows, spec.schema()), spec)
    master = replay.state().selectExpr("*", "date'2024-01-31' as OrderDate", "cast(10 as decimal(38,2)) as LineRevenue")
    assert [(r[0], r[1], float(r[2])) for r in history.late_lines_by_month(master, replay).collect()] == [("2024-01", 3, 30.0)]
