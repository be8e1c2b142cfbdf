"""DuckDB SQL stating what queries return, used to test the Spark plans.

Each statement reads the landed tables as views named after them (LandedAt a
UTC timestamp).  The raw states are written with a window over each key,
independently of the Spark plan's aggregations.
"""

from __future__ import annotations

from strata.specs import SHIPMENTS, TABLES

_ISO = r"'^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$'"


def _iso_date(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), {_ISO}) "
            f"THEN CAST(try_strptime(substr(trim({col}), 1, 10), '%Y-%m-%d') AS DATE) END")


def _half_up(total: str, count: str) -> str:
    return (f"CASE WHEN {count} > 0 AND {total} IS NOT NULL THEN CAST(CAST(sign({total}) * "
            f"((2 * abs(CAST({total} * 100 AS HUGEINT)) + {count}) // (2 * {count})) AS DECIMAL(38,0)) / 100 "
            f"AS DECIMAL(38,2)) END")


def _state_cte(table: str) -> str:
    spec = {**TABLES, SHIPMENTS.name: SHIPMENTS}[table]
    k = spec.key
    cols = ", ".join(spec.all_columns)
    return f"""b_{table} AS (
  WITH d AS (SELECT DISTINCT {cols} FROM {table}),
  bad AS (SELECT DISTINCT SourceFile, LandedAt FROM
          (SELECT SourceFile, LandedAt, {k} FROM d WHERE {k} IS NOT NULL GROUP BY ALL HAVING count(*) > 1)),
  ok AS (SELECT d.* FROM d ANTI JOIN bad USING (SourceFile, LandedAt)),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY LandedAt DESC, SourceFile DESC) AS rn
             FROM ok WHERE {k} IS NOT NULL)
  SELECT {cols} FROM ranked WHERE rn = 1
  UNION ALL SELECT {cols} FROM ok WHERE {k} IS NULL)"""


RAW_STATES_CTE = "WITH " + ",\n".join(_state_cte(t) for t in TABLES)

SILVER_CTE = RAW_STATES_CTE + f""",
s_orders AS (
  SELECT o.OrderID, {_iso_date('o.OrderDate')} AS OrderDate, c.CustomerName, c.ContractName AS ContactName,
         c.City AS CustomerCity, c.Country AS CustomerCountry,
         concat_ws(' ', e.FirstName, e.LastName) AS EmployeeName_raw, e.EmployeeID AS matched_employee,
         s.ShipperName, o.SourceFile, o.LandedAt
  FROM b_order_headers o
  LEFT JOIN b_customers c ON o.CustomerID = c.CustomerID
  LEFT JOIN b_employees e ON o.EmployeeID = e.EmployeeID
  LEFT JOIN b_shippers s ON o.ShipperID = s.ShipperID),
s_orders_enriched AS (
  SELECT OrderID, OrderDate, CustomerName, ContactName, CustomerCity, CustomerCountry,
         CASE WHEN matched_employee IS NOT NULL THEN EmployeeName_raw END AS EmployeeName,
         ShipperName, SourceFile, LandedAt FROM s_orders),
s_items AS (
  SELECT d.ProductID, d.OrderDetailID, d.OrderID, d.Quantity, p.ProductName, p.Unit, p.Price, c.CategoryName,
         c.DescriptionText AS Description, su.SuppliersName AS SupplierName, su.City AS SupplierCity,
         su.Country AS SupplierCountry, CAST(p.Price * d.Quantity AS DECIMAL(38,2)) AS LineRevenue,
         d.SourceFile, d.LandedAt
  FROM b_ordersdetails d
  LEFT JOIN b_products p ON d.ProductID = p.ProductID
  LEFT JOIN b_categories c ON p.CategoryID = c.CategoryID
  LEFT JOIN b_suppliers su ON p.SuppliersID = su.SupplierID),
s_master AS (
  SELECT i.*, o.OrderDate, o.CustomerName, o.ContactName, o.CustomerCity, o.CustomerCountry, o.EmployeeName,
         o.ShipperName
  FROM s_items i LEFT JOIN s_orders_enriched o ON i.OrderID = o.OrderID)
"""

_REV = "CAST(sum(LineRevenue) AS DECIMAL(38,2))"
_ORD = "count(DISTINCT OrderID)"
_QTY = "CAST(sum(Quantity) AS BIGINT)"

GOLD_CTE = SILVER_CTE + f""",
g_sales_overview AS (
  SELECT CAST(year(OrderDate) AS INT) AS Year, CAST(month(OrderDate) AS INT) AS Month,
         strftime(OrderDate, '%Y-%m') AS YearMonth, {_REV} AS TotalRevenue, {_ORD} AS TotalOrders,
         {_QTY} AS TotalItemsSold, {_half_up('sum(LineRevenue)', 'count(LineRevenue)')} AS AvgOrderValue
  FROM s_master GROUP BY ALL),
g_product_performance AS (
  SELECT ProductID, ProductName, CategoryName, Unit, Price, {_QTY} AS TotalQuantitySold, {_REV} AS TotalRevenue,
         {_ORD} AS TotalOrders FROM s_items GROUP BY ALL),
g_customer_geography AS (
  SELECT CustomerName, CustomerCity, CustomerCountry, {_REV} AS TotalRevenue, {_ORD} AS TotalOrders,
         {_QTY} AS TotalItemsBought FROM s_master GROUP BY ALL),
g_employee_performance AS (
  SELECT EmployeeName, {_REV} AS TotalRevenue, {_ORD} AS TotalOrders, {_QTY} AS TotalItemsSold,
         {_half_up('sum(LineRevenue)', 'count(LineRevenue)')} AS AvgRevenuePerOrder FROM s_master GROUP BY ALL),
g_shipper_performance AS (
  SELECT ShipperName, {_REV} AS TotalRevenue, {_ORD} AS TotalOrders, {_QTY} AS TotalItemsShipped
  FROM s_master GROUP BY ALL)
"""


def _state_sql(table: str) -> str:
    return RAW_STATES_CTE + f"\nSELECT * FROM b_{table}"


BRONZE_CATEGORIES_SQL = _state_sql("categories")
BRONZE_CUSTOMERS_SQL = _state_sql("customers")
BRONZE_EMPLOYEES_SQL = _state_sql("employees")
BRONZE_ORDER_HEADERS_SQL = _state_sql("order_headers")
BRONZE_ORDERSDETAILS_SQL = _state_sql("ordersdetails")
BRONZE_PRODUCTS_SQL = _state_sql("products")
BRONZE_SHIPPERS_SQL = _state_sql("shippers")
BRONZE_SUPPLIERS_SQL = _state_sql("suppliers")

ORDERS_ENRICHED_SQL = SILVER_CTE + "SELECT * FROM s_orders_enriched"
ORDER_ITEMS_ENRICHED_SQL = SILVER_CTE + "SELECT * FROM s_items"
SALES_MASTER_SQL = SILVER_CTE + "SELECT * FROM s_master"
EMPLOYEES_CLEAN_SQL = RAW_STATES_CTE + f"""
SELECT EmployeeID, FirstName, LastName, {_iso_date('BirthDate')} AS BirthDate,
       concat_ws(' ', FirstName, LastName) AS FullName FROM b_employees"""

SALES_OVERVIEW_SQL = GOLD_CTE + "SELECT * FROM g_sales_overview"
PRODUCT_PERFORMANCE_SQL = GOLD_CTE + "SELECT * FROM g_product_performance"
CUSTOMER_GEOGRAPHY_SQL = GOLD_CTE + "SELECT * FROM g_customer_geography"
EMPLOYEE_PERFORMANCE_SQL = GOLD_CTE + "SELECT * FROM g_employee_performance"
SHIPPER_PERFORMANCE_SQL = GOLD_CTE + "SELECT * FROM g_shipper_performance"

SALES_KPIS_SQL = GOLD_CTE + f"""
SELECT CAST(sum(TotalRevenue) AS DECIMAL(38,2)) AS TotalRevenue, CAST(coalesce(sum(TotalOrders), 0) AS BIGINT) AS TotalOrders,
       CAST(sum(TotalItemsSold) AS BIGINT) AS TotalItemsSold,
       {_half_up('sum(TotalRevenue)', 'sum(TotalOrders)')} AS RevenuePerOrder
FROM g_sales_overview"""

TOP_CUSTOMERS_SQL = GOLD_CTE + """
SELECT CAST(row_number() OVER (ORDER BY TotalRevenue DESC NULLS LAST, CustomerName ASC NULLS FIRST,
       CustomerCity ASC NULLS FIRST, CustomerCountry ASC NULLS FIRST) AS INT) AS rank, *
FROM g_customer_geography ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_QUANTITY_SQL = GOLD_CTE + """
SELECT CAST(row_number() OVER (ORDER BY TotalQuantitySold DESC NULLS LAST, ProductID ASC NULLS LAST) AS INT) AS rank,
       ProductID, ProductName, CategoryName, TotalQuantitySold, TotalRevenue, TotalOrders
FROM g_product_performance ORDER BY rank LIMIT 10"""

COUNTRY_SUMMARY_SQL = GOLD_CTE + """
SELECT CustomerCountry, CAST(sum(TotalRevenue) AS DECIMAL(38,2)) AS TotalRevenue,
       CAST(sum(TotalOrders) AS BIGINT) AS TotalOrders, count(*) AS CustomerGroups
FROM g_customer_geography GROUP BY ALL"""

_RULES_ORDERS = [("valid_order_id", "OrderID IS NOT NULL"), ("valid_order_date", "OrderDate IS NOT NULL"),
                 ("valid_customer", "CustomerName IS NOT NULL")]
_RULES_ITEMS = [("valid_order_id", "OrderID IS NOT NULL"), ("valid_product", "ProductName IS NOT NULL"),
                ("positive_price", "Price > 0"), ("positive_quantity", "Quantity > 0")]


def _rules_sql(table: str, rules) -> str:
    parts = [f"SELECT '{n}' AS rule, count(*) FILTER (WHERE coalesce({p}, false)) AS passed, "
             f"count(*) FILTER (WHERE NOT coalesce({p}, false)) AS failed FROM {table}" for n, p in rules]
    return SILVER_CTE + "\nUNION ALL ".join(parts)


EXPECT_ORDERS_SQL = _rules_sql("s_orders_enriched", _RULES_ORDERS)
EXPECT_ORDER_ITEMS_SQL = _rules_sql("s_items", _RULES_ITEMS)

TABLE_FRESHNESS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(DISTINCT SourceFile) AS files, count(DISTINCT (SourceFile, LandedAt)) AS deliveries, "
    f"count(*) AS rows, min(LandedAt) AS first_landed_at, max(LandedAt) AS last_landed_at, "
    f"count(DISTINCT CAST(timezone('UTC', LandedAt) AS DATE)) AS landing_days FROM {t}"
    for t in TABLES
)

HOT_PRODUCT_SHARE_SQL = RAW_STATES_CTE + """
SELECT ProductID, count(*) AS lines, count(*) / (SELECT count(*) FROM b_ordersdetails) AS share
FROM b_ordersdetails GROUP BY ProductID HAVING count(*) > (SELECT count(*) FROM b_ordersdetails) / 100.0"""

ORDERS_WITHOUT_LINES_SQL = RAW_STATES_CTE + f"""
SELECT OrderID, CustomerID, {_iso_date('OrderDate')} AS OrderDate, LandedAt FROM b_order_headers o
WHERE OrderID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM b_ordersdetails d WHERE d.OrderID = o.OrderID)"""

NAMESAKE_CUSTOMERS_SQL = RAW_STATES_CTE + """
SELECT CustomerName, count(DISTINCT CustomerID) AS customers, list_sort(list(DISTINCT CustomerID)) AS customer_ids
FROM b_customers WHERE CustomerName IS NOT NULL AND CustomerID IS NOT NULL
GROUP BY CustomerName HAVING count(DISTINCT CustomerID) >= 2"""

BRONZE_STREAM_INGEST_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS "table", SourceFile, min(LandedAt) AS first_landed_at,
       arg_min(n, LandedAt) AS rows_appended, count(*) - 1 AS ignored_landings
FROM (SELECT SourceFile, LandedAt, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY SourceFile"""
    for t in TABLES
)

ORACLE_SQL: dict[str, str] = {
    "bronze_categories_upsert": BRONZE_CATEGORIES_SQL,
    "bronze_customers_upsert": BRONZE_CUSTOMERS_SQL,
    "bronze_employees_upsert": BRONZE_EMPLOYEES_SQL,
    "bronze_order_headers_upsert": BRONZE_ORDER_HEADERS_SQL,
    "bronze_ordersdetails_upsert": BRONZE_ORDERSDETAILS_SQL,
    "bronze_products_upsert": BRONZE_PRODUCTS_SQL,
    "bronze_shippers_upsert": BRONZE_SHIPPERS_SQL,
    "bronze_suppliers_upsert": BRONZE_SUPPLIERS_SQL,
    "silver_orders_enriched": ORDERS_ENRICHED_SQL,
    "silver_order_items_enriched": ORDER_ITEMS_ENRICHED_SQL,
    "silver_employees_clean": EMPLOYEES_CLEAN_SQL,
    "sales_master": SALES_MASTER_SQL,
    "gold_sales_overview": SALES_OVERVIEW_SQL,
    "gold_product_performance": PRODUCT_PERFORMANCE_SQL,
    "gold_customer_geography": CUSTOMER_GEOGRAPHY_SQL,
    "gold_employee_performance": EMPLOYEE_PERFORMANCE_SQL,
    "gold_shipper_performance": SHIPPER_PERFORMANCE_SQL,
    "dash_sales_kpis": SALES_KPIS_SQL,
    "dash_top_customers": TOP_CUSTOMERS_SQL,
    "dash_top_products_by_quantity": TOP_PRODUCTS_BY_QUANTITY_SQL,
    "dash_country_summary": COUNTRY_SUMMARY_SQL,
    "expect_orders_rules": EXPECT_ORDERS_SQL,
    "expect_order_items_rules": EXPECT_ORDER_ITEMS_SQL,
    "table_freshness": TABLE_FRESHNESS_SQL,
    "hot_product_share": HOT_PRODUCT_SHARE_SQL,
    "orders_without_lines": ORDERS_WITHOUT_LINES_SQL,
    "namesake_customers": NAMESAKE_CUSTOMERS_SQL,
    "bronze_stream_ingest": BRONZE_STREAM_INGEST_SQL,
}


def _versions_cte(table: str, compare: list[str]) -> str:
    """Applied keyed rows of a table with the row stored just before (window over each key)."""
    spec = TABLES[table]
    k = spec.key
    cols = ", ".join(spec.all_columns)
    prev = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in compare)
    return f"""v_{table} AS (
  WITH d AS (SELECT DISTINCT {cols} FROM {table}),
  bad AS (SELECT DISTINCT SourceFile, LandedAt FROM
          (SELECT SourceFile, LandedAt, {k} FROM d WHERE {k} IS NOT NULL GROUP BY ALL HAVING count(*) > 1)),
  ok AS (SELECT d.* FROM d ANTI JOIN bad USING (SourceFile, LandedAt) WHERE {k} IS NOT NULL)
  SELECT *, {prev}, row_number() OVER w AS seq FROM ok
  WINDOW w AS (PARTITION BY {k} ORDER BY LandedAt, SourceFile))"""


def _differs(compare: list[str]) -> str:
    return " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in compare)


_CUSTOMER_ATTRS = ["CustomerName", "ContractName", "City", "Country"]

PRODUCT_PRICE_HISTORY_SQL = "WITH " + _versions_cte("products", ["Price"]) + f"""
SELECT ProductID, Price, LandedAt AS valid_from,
       lead(LandedAt) OVER (PARTITION BY ProductID ORDER BY LandedAt, SourceFile) AS valid_to
FROM v_products WHERE seq = 1 OR {_differs(['Price'])}"""

CUSTOMER_VERSION_HISTORY_SQL = "WITH " + _versions_cte("customers", _CUSTOMER_ATTRS) + f"""
SELECT CustomerID, CustomerName, ContractName, City, Country, LandedAt AS valid_from,
       lead(LandedAt) OVER (PARTITION BY CustomerID ORDER BY LandedAt, SourceFile) AS valid_to
FROM v_customers WHERE seq = 1 OR {_differs(_CUSTOMER_ATTRS)}"""

CUSTOMER_CHANGE_DETECT_SQL = "WITH " + _versions_cte("customers", _CUSTOMER_ATTRS) + f"""
SELECT SourceFile, LandedAt, CustomerID,
       CASE WHEN seq = 1 THEN 'new' WHEN {_differs(_CUSTOMER_ATTRS)} THEN 'changed' ELSE 'unchanged' END AS change_type
FROM v_customers"""

LATE_ROWS_BY_MONTH_SQL = SILVER_CTE + """
SELECT strftime(OrderDate, '%Y-%m') AS YearMonth, count(*) AS lines,
       count(*) FILTER (WHERE CAST(LandedAt AS DATE) > last_day(OrderDate)) AS late_lines,
       CAST(sum(LineRevenue) FILTER (WHERE CAST(LandedAt AS DATE) > last_day(OrderDate)) AS DECIMAL(38,2)) AS late_revenue,
       count(*) FILTER (WHERE CAST(LandedAt AS DATE) > last_day(OrderDate)) / count(*) AS late_share
FROM s_master WHERE OrderDate IS NOT NULL GROUP BY ALL"""

ORPHAN_LINE_REPORT_SQL = RAW_STATES_CTE + """
SELECT * FROM (
  SELECT d.OrderDetailID, d.OrderID, d.ProductID, d.LandedAt,
         NOT EXISTS (SELECT 1 FROM b_order_headers o WHERE o.OrderID = d.OrderID) AS missing_order,
         NOT EXISTS (SELECT 1 FROM b_products p WHERE p.ProductID = d.ProductID) AS missing_product
  FROM b_ordersdetails d) WHERE missing_order OR missing_product"""

SUPPLIER_COUNTRY_REVENUE_SQL = SILVER_CTE + f"""
SELECT SupplierCountry, {_REV} AS TotalRevenue, {_QTY} AS TotalQuantity, count(DISTINCT ProductID) AS Products,
       {_ORD} AS TotalOrders FROM s_items GROUP BY ALL"""

CATEGORY_MONTHLY_REVENUE_SQL = SILVER_CTE + f"""
SELECT strftime(OrderDate, '%Y-%m') AS YearMonth, CategoryName, {_REV} AS TotalRevenue, {_QTY} AS TotalItemsSold,
       {_ORD} AS TotalOrders FROM s_master GROUP BY ALL"""

COUNTRY_MONTHLY_REVENUE_SQL = SILVER_CTE + f"""
SELECT CustomerCountry, strftime(OrderDate, '%Y-%m') AS YearMonth, {_REV} AS TotalRevenue, {_ORD} AS TotalOrders
FROM s_master GROUP BY ALL"""

KEY_VALIDATION_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS "table", SourceFile, LandedAt, 'null_key' AS issue, CAST(NULL AS BIGINT) AS key_value, count(*) AS rows
FROM {t} WHERE {TABLES[t].key} IS NULL GROUP BY ALL
UNION ALL
SELECT '{t}', SourceFile, LandedAt, 'conflicting_key', {TABLES[t].key}, count(*) FROM {t} x WHERE {TABLES[t].key} IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT ({', '.join(TABLES[t].value_columns)})) > 1
   OR (count(DISTINCT ({', '.join(TABLES[t].value_columns)})) = 1 AND count(*) > count(({', '.join(TABLES[t].value_columns)})))"""
    for t in TABLES
)

RESENT_FILE_REPORT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS "table", SourceFile, count(*) AS landings, min(LandedAt) AS first_landed_at,
       max(LandedAt) AS last_landed_at, arg_min(n, LandedAt) AS rows_first,
       count(DISTINCT fp) = 1 AS same_rows
FROM (SELECT SourceFile, LandedAt, count(*) AS n,
             list_sort(list(CAST(({', '.join(TABLES[t].column_names)}) AS VARCHAR))) AS fp
      FROM {t} GROUP BY SourceFile, LandedAt)
GROUP BY SourceFile HAVING count(*) >= 2"""
    for t in TABLES
)

ORACLE_SQL.update({
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
    "customer_version_history": CUSTOMER_VERSION_HISTORY_SQL,
    "customer_change_detect": CUSTOMER_CHANGE_DETECT_SQL,
    "late_rows_by_month": LATE_ROWS_BY_MONTH_SQL,
    "orphan_line_report": ORPHAN_LINE_REPORT_SQL,
    "supplier_country_revenue": SUPPLIER_COUNTRY_REVENUE_SQL,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE_SQL,
    "country_monthly_revenue": COUNTRY_MONTHLY_REVENUE_SQL,
    "landing_key_validation": KEY_VALIDATION_SQL,
    "resent_file_report": RESENT_FILE_REPORT_SQL,
})


def _appended_cte(table: str, resume: tuple[str, str] | None = None) -> str:
    """Rows of each file's first landing with the run that appended them."""
    day = "CAST(f.first_at AS DATE)"
    run = day if resume is None else (
        f"CASE WHEN {day} > DATE '{resume[0]}' AND {day} < DATE '{resume[1]}' THEN DATE '{resume[1]}' ELSE {day} END")
    return f"""a_{table} AS (
  SELECT x.*, {run} AS run_date FROM {table} x
  JOIN (SELECT SourceFile, min(LandedAt) AS first_at FROM {table} GROUP BY SourceFile) f
    ON x.SourceFile = f.SourceFile AND x.LandedAt = f.first_at)"""


STREAM_CTE = "WITH " + ",\n".join(_appended_cte(t) for t in TABLES) + f""",
st_orders AS (
  SELECT o.OrderID, {_iso_date('o.OrderDate')} AS OrderDate, c.CustomerName, c.ContractName AS ContactName,
         c.City AS CustomerCity, c.Country AS CustomerCountry,
         CASE WHEN e.EmployeeID IS NOT NULL THEN concat_ws(' ', e.FirstName, e.LastName) END AS EmployeeName,
         s.ShipperName, o.SourceFile, o.LandedAt, o.run_date
  FROM a_order_headers o
  LEFT JOIN a_customers c ON o.CustomerID = c.CustomerID AND c.run_date <= o.run_date
  LEFT JOIN a_employees e ON o.EmployeeID = e.EmployeeID AND e.run_date <= o.run_date
  LEFT JOIN a_shippers s ON o.ShipperID = s.ShipperID AND s.run_date <= o.run_date),
st_items AS (
  SELECT d.ProductID, d.OrderDetailID, d.OrderID, d.Quantity, p.ProductName, p.Unit, p.Price, c.CategoryName,
         c.DescriptionText AS Description, su.SuppliersName AS SupplierName, su.City AS SupplierCity,
         su.Country AS SupplierCountry, CAST(p.Price * d.Quantity AS DECIMAL(38,2)) AS LineRevenue,
         d.SourceFile, d.LandedAt, d.run_date
  FROM a_ordersdetails d
  LEFT JOIN a_products p ON d.ProductID = p.ProductID AND p.run_date <= d.run_date
  LEFT JOIN a_categories c ON p.CategoryID = c.CategoryID AND c.run_date <= d.run_date
  LEFT JOIN a_suppliers su ON p.SuppliersID = su.SupplierID AND su.run_date <= d.run_date),
st_master AS (
  SELECT i.*, o.OrderDate FROM st_items i LEFT JOIN st_orders o ON i.OrderID = o.OrderID)
"""

SILVER_ORDERS_STREAM_SQL = STREAM_CTE + "SELECT * FROM st_orders"
SILVER_ORDER_ITEMS_STREAM_SQL = STREAM_CTE + "SELECT * FROM st_items"
STREAM_SALES_OVERVIEW_SQL = STREAM_CTE + f"""
SELECT CAST(year(OrderDate) AS INT) AS Year, CAST(month(OrderDate) AS INT) AS Month,
       strftime(OrderDate, '%Y-%m') AS YearMonth, {_REV} AS TotalRevenue, {_ORD} AS TotalOrders,
       {_QTY} AS TotalItemsSold, {_half_up('sum(LineRevenue)', 'count(LineRevenue)')} AS AvgOrderValue
FROM st_master GROUP BY ALL"""

DEDUP_ORDER_LINES_SQL = "WITH " + _appended_cte("ordersdetails") + """
SELECT OrderDetailID, OrderID, ProductID, Quantity, SourceFile, LandedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderDetailID ORDER BY LandedAt, SourceFile, OrderID NULLS FIRST,
                               ProductID NULLS FIRST, Quantity NULLS FIRST) AS rn
  FROM a_ordersdetails WHERE OrderDetailID IS NOT NULL) WHERE rn = 1"""

LATE_LOOKUP_BACKFILL_SQL = "WITH " + ",\n".join(
    _appended_cte(t) for t in ("order_headers", "customers", "ordersdetails", "products")) + """
SELECT 'customer' AS lookup, o.OrderID AS fact_id, o.CustomerID AS dim_id, o.run_date AS fact_run_date,
       f.first_run AS dim_run_date, o.SourceFile
FROM a_order_headers o JOIN (SELECT CustomerID, min(run_date) AS first_run FROM a_customers GROUP BY 1) f
  ON o.CustomerID = f.CustomerID WHERE f.first_run > o.run_date
UNION ALL
SELECT 'product', d.OrderDetailID, d.ProductID, d.run_date, f.first_run, d.SourceFile
FROM a_ordersdetails d JOIN (SELECT ProductID, min(run_date) AS first_run FROM a_products GROUP BY 1) f
  ON d.ProductID = f.ProductID WHERE f.first_run > d.run_date"""

ORACLE_SQL.update({
    "silver_orders_stream": SILVER_ORDERS_STREAM_SQL,
    "silver_order_items_stream": SILVER_ORDER_ITEMS_STREAM_SQL,
    "stream_gold_sales_overview": STREAM_SALES_OVERVIEW_SQL,
    "dedup_order_lines_stream": DEDUP_ORDER_LINES_SQL,
    "late_lookup_backfill": LATE_LOOKUP_BACKFILL_SQL,
})

SHIPPING_DELAY_BY_SHIPPER_SQL = "WITH " + ",\n".join(_state_cte(t) for t in ("shipments", "order_headers", "shippers")) + f""",
sent AS (
  SELECT h.ShipperName, date_diff('day', {_iso_date('s.RequiredDate')}, {_iso_date('s.ShippedDate')}) AS days
  FROM b_shipments s LEFT JOIN b_order_headers o ON s.OrderID = o.OrderID LEFT JOIN b_shippers h ON o.ShipperID = h.ShipperID)
SELECT ShipperName, count(*) AS Shipments, count(days) AS DatedShipments, count(*) FILTER (days > 0) AS LateShipments,
       avg(days) FILTER (days > 0) AS AvgDelayDays
FROM sent GROUP BY ShipperName"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + _state_cte("ordersdetails") + """,
held AS (SELECT DISTINCT OrderID, ProductID FROM b_ordersdetails WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL),
sold AS (SELECT ProductID, count(*) AS n FROM held GROUP BY ProductID)
SELECT a.ProductID AS ProductA, b.ProductID AS ProductB, count(*) AS orders_together,
       count(*)::DOUBLE * (SELECT count(DISTINCT OrderID) FROM held) / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM held a JOIN held b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID
JOIN sold sa ON sa.ProductID = a.ProductID JOIN sold sb ON sb.ProductID = b.ProductID
GROUP BY a.ProductID, b.ProductID"""

ORACLE_SQL.update({
    "shipping_delay_by_shipper": SHIPPING_DELAY_BY_SHIPPER_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
})

_CUBE = ["YearMonth", "CategoryName", "CustomerCountry", "ShipperName"]
SALES_CUBE_SQL = SILVER_CTE + f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _CUBE)}) AS grouped_by, {", ".join(_CUBE)},
       {_REV} AS TotalRevenue, {_QTY} AS TotalItemsSold, {_ORD} AS TotalOrders
FROM (SELECT *, strftime(OrderDate, '%Y-%m') AS YearMonth FROM s_master) GROUP BY CUBE ({", ".join(_CUBE)}) HAVING count(*) > 0"""

_WITHOUT_MARCH = ",\n".join(
    f"{t} AS (SELECT * FROM main.{t} WHERE NOT (LandedAt >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND LandedAt < TIMESTAMPTZ '2024-04-01 00:00:00+00'))"
    for t in TABLES)
WITHDRAW_FAULTY_DELIVERIES_SQL = f"""
SELECT CASE WHEN b.here THEN b.YearMonth ELSE a.YearMonth END AS YearMonth, b.TotalRevenue AS revenue_before, a.TotalRevenue AS revenue_after,
       b.TotalOrders AS orders_before, a.TotalOrders AS orders_after
FROM ({GOLD_CTE} SELECT *, true AS here FROM g_sales_overview) b
FULL JOIN (WITH {_WITHOUT_MARCH}, {GOLD_CTE.removeprefix("WITH ")} SELECT * FROM g_sales_overview) a ON a.YearMonth IS NOT DISTINCT FROM b.YearMonth"""

ORACLE_SQL.update({
    "sales_cube": SALES_CUBE_SQL,
    "withdraw_faulty_deliveries": WITHDRAW_FAULTY_DELIVERIES_SQL,
})
