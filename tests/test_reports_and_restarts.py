"""Hand-made deliveries with known answers: late customers, change counts, keys, cohorts, forecast, schemas, restarts."""

import datetime as dt
import os
import tempfile

import pytest

from strata.operators.replay import DeliveryReplay
from strata.plans import dashboard, forecast, history, landing_reports
from strata.specs import TABLES
from strata.streaming.backfill import repaired_orders

DAY = [dt.datetime(2024, 1, d, 6) for d in range(1, 9)]


def _customers(spark, rows):
    return spark.createDataFrame([(k, n, "c", city, "X", f"customers/f{d}", DAY[d]) for k, n, city, d in rows], TABLES["customers"].schema())


def test_late_customer_is_filled_in_once_and_nothing_else_is_looked_up_again(spark):
    def run(df, d):
        return df.selectExpr("*", f"date'2024-01-0{d}' as run_date")

    employee = lambda name, d: run(spark.createDataFrame([(5, name, "E", None, None, None, "e", DAY[d])], TABLES["employees"].schema()), d)
    appended = {
        "order_headers": run(spark.createDataFrame([(1, 7, 5, "2024-01-01", 3, "o", DAY[1]), (2, 8, 5, "2024-01-01", 3, "o", DAY[1])],
                                                   TABLES["order_headers"].schema()), 2),
        "customers": run(_customers(spark, [(8, "On time", "A", 1)]), 1).union(run(_customers(spark, [(7, "Late", "A", 3)]), 3)).union(
            run(_customers(spark, [(7, "Late", "Moved", 4)]), 4)),
        "employees": employee("Old", 1).union(employee("New", 4)),
        "shippers": run(spark.createDataFrame([(3, "S", "s", DAY[0])], TABLES["shippers"].schema()), 1),
    }
    got = repaired_orders(appended).select("OrderID", "CustomerName", "CustomerCity", "EmployeeName", "backfill_date").collect()
    assert sorted(map(tuple, got)) == [(1, "Late", "A", "Old E", dt.date(2024, 1, 3)), (2, "On time", "A", "Old E", None)]


def test_change_counts_per_applied_delivery(spark):
    rows = [(1, "a", "A", 0), (2, "b", "B", 0), (1, "a", "A", 1), (2, "b", "C", 1), (3, "c", "C", 1), (None, "n", "N", 2), (1, "x", "A", 3), (1, "y", "A", 3)]
    got = history.delivery_change_counts(DeliveryReplay(_customers(spark, rows), TABLES["customers"])).collect()
    assert sorted((r["SourceFile"][-1], *r[2:]) for r in got) == [("0", 2, 0, 0), ("1", 1, 1, 1), ("2", 0, 0, 0)]


def test_foreign_keys_and_cohorts(spark):
    states = {t: spark.createDataFrame([], s.schema()) for t, s in TABLES.items()}
    orders = [(1, 7, None, "2024-01-05", 3), (2, 7, None, "2024-03-01 10:00:00", 3), (None, 9, None, "2024-01-09", 4), (4, None, None, "2024-01-09", 4), (5, 9, None, "n/a", 4)]
    states["order_headers"] = spark.createDataFrame([(*o, "o", DAY[0]) for o in orders], TABLES["order_headers"].schema())
    states["customers"] = _customers(spark, [(7, "a", "A", 0), (None, "n", "N", 0)])
    got = {tuple(r)[:2]: tuple(r)[3:] for r in landing_reports.foreign_key_report(states).collect()}
    assert len(got) == 7 and got["products", "CategoryID"] == (0, 0, 0, 0)
    assert got["order_headers", "CustomerID"] == (5, 1, 2, 1) and got["order_headers", "ShipperID"] == (5, 0, 5, 2)
    cohorts = history.customer_cohort_retention(states["order_headers"]).collect()
    assert sorted(map(tuple, cohorts)) == [("2024-01", "2024-01", 2, 2, 1.0), ("2024-01", "2024-03", 2, 1, 0.5)]


def test_forecast_uses_all_months_and_keeps_lines_without_category(spark):
    rows = [(c, f"{2022 + m // 12}-{m % 12 + 1:02d}", 100.0 + 10 * m) for m in range(24) for c in (None, "Tea")]
    got = forecast.next_month_forecast(spark.createDataFrame(rows, "CategoryName string, YearMonth string, TotalRevenue double")).collect()
    assert {r["CategoryName"]: (r["ForecastYearMonth"], r["history_months"], float(r["ForecastRevenue"])) for r in got} == {
        None: ("2024-01", 24, 340.0), "Tea": ("2024-01", 24, 340.0)}


def test_shipper_shares_add_up(spark):
    marts = spark.createDataFrame([("a", 30, 1), (None, 10, 2), ("c", None, 1)], "ShipperName string, TotalRevenue int, TotalOrders int")
    assert {r["ShipperName"]: r["RevenueShare"] for r in dashboard.revenue_by_shipper(marts).collect()} == {"a": 0.75, None: 0.25, "c": None}
