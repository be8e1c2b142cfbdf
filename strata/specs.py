"""Table specifications of the order warehouse.

Each landing table has a business key (its first column), its raw columns
with declared Spark types, and two landing columns that every delivery
carries: the landing file name and the time that file landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SOURCE_FILE = "SourceFile"
LANDED_AT = "LandedAt"
LANDING_COLUMNS = (SOURCE_FILE, LANDED_AT)


@dataclass(frozen=True)
class TableSpec:
    """A landing table: name, key column and raw columns in landing order."""

    name: str
    key: str
    columns: tuple[tuple[str, T.DataType], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        """Raw columns other than the key."""
        return [c for c, _ in self.columns if c != self.key]

    @property
    def all_columns(self) -> list[str]:
        """Raw columns followed by the landing columns."""
        return self.column_names + list(LANDING_COLUMNS)

    def csv_schema(self) -> T.StructType:
        """Schema of a landing CSV file (raw columns only)."""
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def schema(self) -> T.StructType:
        """Schema of the landed table, landing columns included."""
        return T.StructType(
            list(self.csv_schema().fields)
            + [
                T.StructField(SOURCE_FILE, T.StringType(), True),
                T.StructField(LANDED_AT, T.TimestampType(), True),
            ]
        )


_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()
_PRICE = T.DecimalType(12, 2)

CATEGORIES = TableSpec("categories", "CategoryID", (("CategoryID", _L), ("CategoryName", _S), ("DescriptionText", _S)))
SHIPPERS = TableSpec("shippers", "ShipperID", (("ShipperID", _L), ("ShipperName", _S)))
EMPLOYEES = TableSpec(
    "employees",
    "EmployeeID",
    (("EmployeeID", _L), ("FirstName", _S), ("LastName", _S), ("BirthDate", _S), ("Photo", _S), ("Notes", _S)),
)
CUSTOMERS = TableSpec(
    "customers",
    "CustomerID",
    (("CustomerID", _L), ("CustomerName", _S), ("ContractName", _S), ("City", _S), ("Country", _S)),
)
SUPPLIERS = TableSpec("suppliers", "SupplierID", (("SupplierID", _L), ("SuppliersName", _S), ("City", _S), ("Country", _S)))
PRODUCTS = TableSpec(
    "products",
    "ProductID",
    (("ProductID", _L), ("ProductName", _S), ("SuppliersID", _L), ("CategoryID", _L), ("Unit", _S), ("Price", _PRICE)),
)
ORDER_HEADERS = TableSpec(
    "order_headers",
    "OrderID",
    (("OrderID", _L), ("CustomerID", _L), ("EmployeeID", _L), ("OrderDate", _S), ("ShipperID", _L)),
)
ORDERS_DETAILS = TableSpec(
    "ordersdetails",
    "OrderDetailID",
    (("OrderDetailID", _L), ("OrderID", _L), ("ProductID", _L), ("Quantity", _I)),
)

# Dispatch records: stored by order like the order headers, but no part of the eight tables that the marts are built from.
SHIPMENTS = TableSpec("shipments", "OrderID", (("OrderID", _L), ("RequiredDate", _S), ("ShippedDate", _S)))

# Landing order of the eight tables: dimensions first, facts last.
TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (CATEGORIES, CUSTOMERS, EMPLOYEES, ORDER_HEADERS, ORDERS_DETAILS, PRODUCTS, SHIPPERS, SUPPLIERS)
}

# Tables whose size does not grow with the data; a lookup into them may be broadcast.
FIXED_SIZE_TABLES = frozenset({"categories", "shippers", "employees"})

# Names of the silver and gold tables the pipelines publish.
SILVER_TABLES = ("orders_enriched", "order_items_enriched")
GOLD_TABLES = (
    "sales_overview",
    "product_performance",
    "customer_geography",
    "employee_performance",
    "shipper_performance",
)


def spec(name: str) -> TableSpec:
    return TABLES[name]
