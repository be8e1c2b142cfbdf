"""Gold layer: the five marts and further sales breakdowns.

Each mart is a grouped aggregation with partial (map-side) aggregation; the
exact distinct order count adds one shuffle keyed by (group, OrderID), which
spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import month_label
from strata.operators.measures import group_measures, orders, quantity, revenue, with_line_mean


def sales_overview(master: DataFrame) -> DataFrame:
    """Revenue, orders, items and mean line revenue per calendar month of the order date.

    Orders are counted by the month's first day alone; year, month and label are added to the result.
    """
    out = with_line_mean(
        master.withColumn("first_day", F.trunc("OrderDate", "month")),
        ["first_day"],
        {"TotalRevenue": revenue(), "TotalOrders": orders(), "TotalItemsSold": quantity()},
        "AvgOrderValue",
    )
    return out.select(
        F.year("first_day").alias("Year"), F.month("first_day").alias("Month"), month_label("first_day").alias("YearMonth"),
        "TotalRevenue", "TotalOrders", "TotalItemsSold", "AvgOrderValue",
    )


def product_performance(items: DataFrame) -> DataFrame:
    """Quantity, revenue and orders per product with its name, category, unit and current price."""
    return group_measures(
        items,
        ["ProductID", "ProductName", "CategoryName", "Unit", "Price"],
        {"TotalQuantitySold": quantity(), "TotalRevenue": revenue(), "TotalOrders": orders()},
    )


def customer_geography(master: DataFrame) -> DataFrame:
    """Revenue, orders and items per customer name, city and country."""
    return group_measures(
        master,
        ["CustomerName", "CustomerCity", "CustomerCountry"],
        {"TotalRevenue": revenue(), "TotalOrders": orders(), "TotalItemsBought": quantity()},
    )


def employee_performance(master: DataFrame) -> DataFrame:
    """Revenue, orders, items and mean line revenue per employee display name."""
    return with_line_mean(
        master,
        ["EmployeeName"],
        {"TotalRevenue": revenue(), "TotalOrders": orders(), "TotalItemsSold": quantity()},
        "AvgRevenuePerOrder",
    )


def shipper_performance(master: DataFrame) -> DataFrame:
    """Revenue, orders and items per shipper name."""
    return group_measures(
        master,
        ["ShipperName"],
        {"TotalRevenue": revenue(), "TotalOrders": orders(), "TotalItemsShipped": quantity()},
    )


MARTS = {
    "sales_overview": (sales_overview, "master", "TotalItemsSold"),
    "product_performance": (product_performance, "items", "TotalQuantitySold"),
    "customer_geography": (customer_geography, "master", "TotalItemsBought"),
    "employee_performance": (employee_performance, "master", "TotalItemsSold"),
    "shipper_performance": (shipper_performance, "master", "TotalItemsShipped"),
}


def all_marts(items: DataFrame, master: DataFrame) -> dict[str, DataFrame]:
    inputs = {"items": items, "master": master}
    return {name: fn(inputs[src]) for name, (fn, src, _) in MARTS.items()}


def category_monthly_revenue(master: DataFrame) -> DataFrame:
    """Revenue, items and orders per month and product category."""
    df = master.withColumn("YearMonth", month_label("OrderDate"))
    return group_measures(
        df, ["YearMonth", "CategoryName"],
        {"TotalRevenue": revenue(), "TotalItemsSold": quantity(), "TotalOrders": orders()},
    )


def country_monthly_revenue(master: DataFrame) -> DataFrame:
    """Revenue and orders per customer country and month."""
    df = master.withColumn("YearMonth", month_label("OrderDate"))
    return group_measures(df, ["CustomerCountry", "YearMonth"], {"TotalRevenue": revenue(), "TotalOrders": orders()})


def supplier_country_revenue(items: DataFrame) -> DataFrame:
    """Revenue, quantity, distinct products and orders per supplier country."""
    return group_measures(
        items, ["SupplierCountry"],
        {
            "TotalRevenue": revenue(),
            "TotalQuantity": quantity(),
            "Products": F.count_distinct("ProductID").cast("bigint"),
            "TotalOrders": orders(),
        },
    )


def mart_reconciliation(marts: dict[str, DataFrame], items: DataFrame) -> DataFrame:
    """Each mart's revenue and quantity totals against those of the cleaned order lines."""
    lines = items.agg(revenue().alias("lines_revenue"), quantity().alias("lines_items"))
    parts = []
    for name, (_, _, qty_col) in MARTS.items():
        parts.append(
            marts[name].agg(revenue("TotalRevenue").alias("mart_revenue"), quantity(qty_col).alias("mart_items"))
            .select(F.lit(name).alias("mart"), "*")
        )
    totals = parts[0]
    for p in parts[1:]:
        totals = totals.unionByName(p)
    # Both sides are single-row aggregates; the line totals ride along as a scalar subquery.
    out = totals.select(
        "mart", "mart_revenue", "mart_items",
        lines.select("lines_revenue").scalar().alias("lines_revenue"),
        lines.select("lines_items").scalar().alias("lines_items"),
    )
    return out.withColumn(
        "matches",
        F.col("mart_revenue").eqNullSafe(F.col("lines_revenue")) & F.col("mart_items").eqNullSafe(F.col("lines_items")),
    )


def assert_reconciled(recon: DataFrame) -> None:
    """Fail the run when any mart does not account for exactly the line totals."""
    bad = [r["mart"] for r in recon.where(~F.col("matches")).select("mart").collect()]
    if bad:
        raise AssertionError(f"marts out of balance with the order lines: {bad}")
