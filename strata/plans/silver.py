"""Silver layer: cleaned tables and the two enriched fact tables.

Every function takes DataFrames and returns a DataFrame, so the same code
builds the batch tables from raw states and the streamed tables from newly
appended rows.  In the streaming form the facts and dimensions carry a
``run_date`` and a fact only sees dimension rows appended up to its own run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import full_name, line_revenue, parse_iso_date
from strata.operators.joins import dealt_out, lookup, stream_lookup_condition, tasks_for
from strata.specs import LANDED_AT, SOURCE_FILE

ORDERS_ENRICHED_COLUMNS = [
    "OrderID", "OrderDate", "CustomerName", "ContactName", "CustomerCity", "CustomerCountry",
    "EmployeeName", "ShipperName", SOURCE_FILE, LANDED_AT,
]
ORDER_ITEMS_COLUMNS = [
    "ProductID", "OrderDetailID", "OrderID", "Quantity", "ProductName", "Unit", "Price", "CategoryName",
    "Description", "SupplierName", "SupplierCity", "SupplierCountry", "LineRevenue", SOURCE_FILE, LANDED_AT,
]
ORDER_HEADER_ATTACHED = [
    "OrderDate", "CustomerName", "ContactName", "CustomerCity", "CustomerCountry", "EmployeeName", "ShipperName",
]

#: What spreads order lines without a product, category or supplier: columns that most plans move anyway.
_LINE_SALT = ["OrderID", "Quantity"]


def _stream(df: DataFrame) -> bool:
    return "run_date" in df.columns


def _extra(df: DataFrame) -> list[str]:
    """Run columns carried through: the streaming run, or the run of a row being repaired."""
    return [c for c in ("run_date", "repair_run_date", "backfill_date") if c in df.columns]


def clean_orders(order_headers: DataFrame) -> DataFrame:
    """Order headers with OrderDate typed (NULL unless a real yyyy-MM-dd date)."""
    return order_headers.withColumn("OrderDate", parse_iso_date("OrderDate"))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with the raw contact header renamed to ContactName."""
    return customers.withColumnRenamed("ContractName", "ContactName")


def clean_employees(employees: DataFrame) -> DataFrame:
    """Employees without Photo and Notes, BirthDate typed, FullName added."""
    return employees.select(
        "EmployeeID",
        "FirstName",
        "LastName",
        parse_iso_date("BirthDate").alias("BirthDate"),
        full_name("FirstName", "LastName").alias("FullName"),
        *_extra(employees),
    )


def clean_products(products: DataFrame) -> DataFrame:
    return products.withColumnRenamed("SuppliersID", "SupplierID")


def clean_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.withColumnRenamed("SuppliersName", "SupplierName")


def clean_categories(categories: DataFrame) -> DataFrame:
    return categories.withColumnRenamed("DescriptionText", "Description")


def orders_enriched(order_headers: DataFrame, customers: DataFrame, employees: DataFrame, shippers: DataFrame, even: bool = False) -> DataFrame:
    """One row per order row with its customer, employee and shipper looked up by key; see ``dealt_out`` for ``even``."""
    cond = stream_lookup_condition() if _stream(order_headers) else None
    tasks = None if cond is not None else tasks_for(order_headers)
    o = clean_orders(dealt_out(order_headers, tasks) if even else order_headers)
    o = lookup(o, clean_customers(customers), "CustomerID", columns={
        "CustomerName": "CustomerName", "ContactName": "ContactName", "City": "CustomerCity", "Country": "CustomerCountry",
    }, condition=cond, tasks=tasks)
    o = lookup(o, clean_employees(employees), "EmployeeID", columns={"FullName": "EmployeeName"}, fixed_size=True,
               condition=cond, salt=["OrderID"])
    o = lookup(o, shippers, "ShipperID", columns=["ShipperName"], fixed_size=True, condition=cond, salt=["OrderID"])
    return o.select(*ORDERS_ENRICHED_COLUMNS, *_extra(order_headers))


def order_items_enriched(ordersdetails: DataFrame, products: DataFrame, categories: DataFrame, suppliers: DataFrame, even: bool = False) -> DataFrame:
    """One row per order line with product, category and supplier looked up and LineRevenue computed; see ``dealt_out`` for ``even``."""
    tasks = None if _stream(ordersdetails) else tasks_for(ordersdetails)
    return _with_products(dealt_out(ordersdetails, tasks) if even else ordersdetails, products, categories, suppliers, tasks)


def _with_products(lines: DataFrame, products: DataFrame, categories: DataFrame, suppliers: DataFrame, tasks: int | None) -> DataFrame:
    """Lines with their product's facts and LineRevenue; facts of their order are kept if they have them."""
    cond = stream_lookup_condition() if _stream(lines) else None
    i = lookup(lines, clean_products(products), "ProductID", columns={
        "ProductName": "ProductName", "Unit": "Unit", "Price": "Price", "CategoryID": "__CategoryID",
        "SupplierID": "__SupplierID",
    }, condition=cond, tasks=tasks, salt=_LINE_SALT)
    i = lookup(i, clean_categories(categories), "__CategoryID", "CategoryID",
               columns=["CategoryName", "Description"], fixed_size=True, condition=cond, salt=_LINE_SALT)
    i = lookup(i, clean_suppliers(suppliers), "__SupplierID", "SupplierID", columns={
        "SupplierName": "SupplierName", "City": "SupplierCity", "Country": "SupplierCountry",
    }, condition=cond, tasks=tasks, salt=_LINE_SALT)
    i = i.withColumn("LineRevenue", line_revenue("Price", "Quantity"))
    return i.select(*ORDER_ITEMS_COLUMNS, *_extra(lines), *[c for c in ORDER_HEADER_ATTACHED if c in lines.columns])


def sales_master(items: DataFrame, orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each order line with its order header's date, customer, employee and shipper attached.

    A fact-to-fact join on OrderID: shuffled on both sides at scale, NULL or
    unknown OrderIDs keep the line with NULL header columns.  ``tasks`` is the
    number of parts of the join.
    """
    return lookup(items, orders, "OrderID", columns=ORDER_HEADER_ATTACHED, tasks=tasks)


def sales_master_of_lines(ordersdetails: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The ``sales_master`` of raw order lines.

    Lines meet their orders while they are narrow; product, category and supplier are looked up afterwards.  So the shuffle by
    order moves a few numbers per line instead of all the text that describes its product.
    """
    tasks = None if _stream(ordersdetails) else tasks_for(ordersdetails)
    lines = lookup(ordersdetails, orders, "OrderID", columns=ORDER_HEADER_ATTACHED, tasks=tasks)
    return _with_products(lines, products, categories, suppliers, tasks)
