"""Marts and rules over a tiny hand-made warehouse (all rows made up for the test).

It holds namesake customers, a nameless employee, an order without lines,
dangling keys, a NULL date, a NULL order ID, a zero price and a zero quantity.
"""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from strata import published
from strata.specs import TABLES

T = dt.datetime(2024, 1, 1, 1, 0, 0)

ROWS = {
    "categories": [(1, "Drinks", "Hot and cold"), (2, "Snacks", "Dry goods")],
    "customers": [(1, "Acme", "Ann Lee", "Oslo", "Norway"), (2, "Acme", "Bo Kim", "Oslo", "Norway"),
                  (3, "Zenith", "Cy Ode", "Lima", "Peru")],
    "employees": [(1, "Dana", "Fox", "1980-02-29", "a.png", "note"), (2, None, None, None, None, None)],
    "shippers": [(1, "Swift"), (2, "Slow")],
    "suppliers": [(1, "Northco", "Bergen", "Norway")],
    "products": [(1, "Tea", 1, 1, "10 bags", D("2.50")), (2, "Nuts", 1, 2, "1 kg", D("10.05")),
                 (3, "Sample", 9, 9, "1 pc", D("0.00"))],
    "order_headers": [(10, 1, 1, "2024-01-15", 1), (11, 2, 1, "2024-01-31", 1), (12, 3, 2, "2024-02-01", 1),
                      (13, 99, 1, None, 9), (14, 3, 1, "2024-03-01", 2)],
    "ordersdetails": [(1, 10, 1, 4), (2, 10, 2, 1), (3, 11, 1, 2), (4, 12, 2, 3), (5, 12, 99, 5), (6, 13, 3, 1),
                      (7, 77, 1, 1), (8, None, 1, 0)],
}


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="edge-")
    for name, rows in ROWS.items():
        landed = [tuple(r) + (f"{name}/2024-01-01/part-000.csv", T) for r in rows]
        spark.createDataFrame(landed, TABLES[name].schema()).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_silver_row_counts(spark, folder):
    assert published.silver_orders_enriched(spark, folder).count() == 5
    assert published.silver_order_items_enriched(spark, folder).count() == 8


def test_sales_overview(spark, folder):
    got = _rows(published.gold_sales_overview(spark, folder),
                ["YearMonth", "TotalRevenue", "TotalOrders", "TotalItemsSold", "AvgOrderValue"])
    assert got == sorted([
        (None, D("2.50"), 2, 2, D("0.83")), ("2024-01", D("25.05"), 2, 7, D("8.35")),
        ("2024-02", D("30.15"), 1, 8, D("30.15")),
    ], key=repr)


def test_employee_groups_keep_empty_name_apart_from_unknown(spark, folder):
    got = _rows(published.gold_employee_performance(spark, folder),
                ["EmployeeName", "TotalRevenue", "TotalOrders", "TotalItemsSold", "AvgRevenuePerOrder"])
    assert got == sorted([
        ("", D("30.15"), 1, 8, D("30.15")), ("Dana Fox", D("25.05"), 3, 8, D("6.26")),
        (None, D("2.50"), 1, 1, D("1.25")),
    ], key=repr)


def test_product_and_customer_marts(spark, folder):
    p = _rows(published.gold_product_performance(spark, folder),
              ["ProductID", "TotalRevenue", "TotalOrders", "TotalQuantitySold"])
    assert p == sorted([(2, D("40.20"), 2, 4), (1, D("17.50"), 3, 7), (3, D("0.00"), 1, 1), (99, None, 1, 5)], key=repr)
    c = _rows(published.gold_customer_geography(spark, folder), ["CustomerName", "TotalRevenue", "TotalOrders"])
    assert c == sorted([("Zenith", D("30.15"), 1), ("Acme", D("25.05"), 2), (None, D("2.50"), 2)], key=repr)


def test_kpis_and_shippers(spark, folder):
    k = published.dash_sales_kpis(spark, folder).collect()[0]
    assert (k.TotalRevenue, k.TotalOrders, k.TotalItemsSold, k.RevenuePerOrder) == (D("57.70"), 5, 17, D("11.54"))
    s = _rows(published.gold_shipper_performance(spark, folder), ["ShipperName", "TotalRevenue", "TotalOrders"])
    assert s == sorted([("Swift", D("55.20"), 3), (None, D("2.50"), 2)], key=repr)


def test_rule_failures(spark, folder):
    o = {r.rule: r.failed for r in published.expect_orders_rules(spark, folder).collect()}
    assert o == {"valid_order_id": 0, "valid_order_date": 1, "valid_customer": 1}
    i = {r.rule: r.failed for r in published.expect_order_items_rules(spark, folder).collect()}
    assert i == {"valid_order_id": 1, "valid_product": 1, "positive_price": 2, "positive_quantity": 1}
    q = sorted(r.OrderDetailID for r in published.quarantine_order_items(spark, folder).collect())
    assert q == [5, 6, 8]
    assert [r.OrderID for r in published.quarantine_orders(spark, folder).collect()] == [13]


def test_profile_of_gold_and_preview(spark, folder):
    from strata.plans import dashboard, landing_reports

    mart = published.gold_shipper_performance(spark, folder)
    prof = {r.column_name: (r.position, r.rows, r.nulls)
            for r in landing_reports.table_profile({"shipper_performance": mart}).collect()}
    assert prof["ShipperName"] == (1, 2, 1)
    top = dashboard.preview(dashboard.by_revenue(mart), 1, [F.col("TotalRevenue").desc_nulls_last()]).collect()
    assert top[0].ShipperName == "Swift"
