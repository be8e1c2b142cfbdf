"""Dashboard views, each read from one gold mart only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.scalar import half_up_ratio, parse_iso_date
from strata.operators.joins import lookup
from strata.operators.measures import quantity, revenue


def sales_kpis(sales_overview: DataFrame) -> DataFrame:
    """One row: total revenue, orders, items and true revenue per order over all months."""
    t = sales_overview.agg(
        revenue("TotalRevenue").alias("TotalRevenue"),
        F.coalesce(F.sum("TotalOrders"), F.lit(0)).cast("bigint").alias("TotalOrders"),
        quantity("TotalItemsSold").alias("TotalItemsSold"),
    )
    return t.withColumn("RevenuePerOrder", half_up_ratio("TotalRevenue", "TotalOrders"))


def monthly_trend(sales_overview: DataFrame) -> DataFrame:
    """Dated months in calendar order with their revenue and orders."""
    return (
        sales_overview.where(F.col("YearMonth").isNotNull())
        .select("Year", "Month", "YearMonth", "TotalRevenue", "TotalOrders")
        .orderBy("YearMonth")
    )


def revenue_by_shipper(shipper_performance: DataFrame) -> DataFrame:
    """Each shipper's revenue, orders and share of all revenue."""
    total = F.sum("TotalRevenue").over(Window.partitionBy())  # one row per shipper name
    share = F.when(total != 0, F.col("TotalRevenue").cast("double") / total.cast("double"))
    return shipper_performance.select("ShipperName", "TotalRevenue", "TotalOrders", share.alias("RevenueShare"))


def revenue_by_category(product_performance: DataFrame) -> DataFrame:
    """Revenue and quantity rolled up from products to categories."""
    return product_performance.groupBy("CategoryName").agg(
        revenue("TotalRevenue").alias("TotalRevenue"),
        quantity("TotalQuantitySold").alias("TotalQuantitySold"),
        F.count(F.lit(1)).cast("bigint").alias("Products"),
    )


def _top(df: DataFrame, order, columns: list[str], k: int) -> DataFrame:
    """The first k rows by ``order`` with their rank; planned as a top-k without a global sort."""
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns).orderBy("rank")


def top_products_by_revenue(product_performance: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("TotalRevenue").desc_nulls_last(), F.col("ProductID").asc_nulls_last()]
    cols = ["ProductID", "ProductName", "CategoryName", "TotalRevenue", "TotalQuantitySold", "TotalOrders"]
    return _top(product_performance, order, cols, k)


def top_products_by_quantity(product_performance: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("TotalQuantitySold").desc_nulls_last(), F.col("ProductID").asc_nulls_last()]
    cols = ["ProductID", "ProductName", "CategoryName", "TotalQuantitySold", "TotalRevenue", "TotalOrders"]
    return _top(product_performance, order, cols, k)


def country_summary(customer_geography: DataFrame) -> DataFrame:
    """Revenue, orders and customer groups per customer country."""
    return customer_geography.groupBy("CustomerCountry").agg(
        revenue("TotalRevenue").alias("TotalRevenue"),
        F.coalesce(F.sum("TotalOrders"), F.lit(0)).cast("bigint").alias("TotalOrders"),
        F.count(F.lit(1)).cast("bigint").alias("CustomerGroups"),
    )


def top_customers(customer_geography: DataFrame, k: int = 10) -> DataFrame:
    order = [
        F.col("TotalRevenue").desc_nulls_last(),
        F.col("CustomerName").asc_nulls_first(),
        F.col("CustomerCity").asc_nulls_first(),
        F.col("CustomerCountry").asc_nulls_first(),
    ]
    cols = ["CustomerName", "CustomerCity", "CustomerCountry", "TotalRevenue", "TotalOrders", "TotalItemsBought"]
    return _top(customer_geography, order, cols, k)


def employee_summary(employee_performance: DataFrame) -> DataFrame:
    """Revenue, orders, mean line revenue and true revenue per order by employee."""
    return employee_performance.select(
        "EmployeeName", "TotalRevenue", "TotalOrders", "AvgRevenuePerOrder",
        half_up_ratio("TotalRevenue", "TotalOrders").alias("RevenuePerOrder"),
    )


def preview(df: DataFrame, n: int = 3, order=None) -> DataFrame:
    """The first n rows in a repeatable order (by ``order``, else by every column)."""
    return df.orderBy(*(order or [F.col(c).asc_nulls_first() for c in df.columns])).limit(n)


def by_revenue(mart: DataFrame) -> DataFrame:
    """A mart presented by revenue, highest first, NULL last."""
    return mart.orderBy(F.col("TotalRevenue").desc_nulls_last())


def shipping_delay_by_shipper(shipments: DataFrame, order_headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Per shipper name: shipments, those with both dates, those that left late, and the mean delay of the late ones in days.

    Shipments without a known order or shipper form the NULL group.
    """
    sent = lookup(shipments, order_headers, "OrderID", columns=["ShipperID"])
    sent = lookup(sent, shippers, "ShipperID", columns=["ShipperName"])
    delay = F.date_diff(parse_iso_date("ShippedDate"), parse_iso_date("RequiredDate"))
    return sent.select("ShipperName", delay.alias("days")).groupBy("ShipperName").agg(
        F.count("*").alias("Shipments"), F.count("days").alias("DatedShipments"), F.count_if(F.col("days") > 0).alias("LateShipments"),
        F.avg(F.when(F.col("days") > 0, F.col("days"))).alias("AvgDelayDays"))
