"""Change history and restatement: versions of keys and of monthly revenue over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import MONEY, line_revenue, month_label, parse_iso_date, utc_date, utc_midnight
from strata.operators.joins import lookup
from strata.operators.measures import revenue
from strata.operators.replay import DeliveryReplay, in_force_at
from strata.specs import LANDED_AT, SOURCE_FILE

CUSTOMER_ATTRIBUTES = ["CustomerName", "ContractName", "City", "Country"]


def product_price_history(products: DeliveryReplay) -> DataFrame:
    """Each price in force per product with the interval during which it was stored."""
    return products.history(["Price"]).select("ProductID", "Price", "valid_from", "valid_to")


def customer_version_history(customers: DeliveryReplay) -> DataFrame:
    """One row per stored version of a customer's name and location with its validity interval."""
    return customers.history(CUSTOMER_ATTRIBUTES).select("CustomerID", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to")


def customer_change_detect(customers: DeliveryReplay) -> DataFrame:
    """new / changed / unchanged for each customer key of each applied delivery."""
    return customers.change_types(CUSTOMER_ATTRIBUTES)


def delivery_change_counts(customers: DeliveryReplay) -> DataFrame:
    """Numbers of new, changed and unchanged customer keys per applied delivery; zeros for one with NULL keys only."""
    kinds = ["new", "changed", "unchanged"]
    delivery = [SOURCE_FILE, LANDED_AT]
    counts = customer_change_detect(customers).groupBy(*delivery).agg(
        *[F.count_if(F.col("change_type") == k).alias(f"{k}_keys") for k in kinds])
    return customers.applied_deliveries().join(counts, delivery, "left").na.fill(0, [f"{k}_keys" for k in kinds])


def customer_cohort_retention(order_headers: DataFrame) -> DataFrame:
    """Per month of first order and month of ordering: the cohort's customers and how many of them ordered."""
    months = order_headers.where("CustomerID is not null").select(
        "CustomerID", month_label(parse_iso_date("OrderDate")).alias("OrderMonth")).where("OrderMonth is not null").distinct()
    first = months.groupBy("CustomerID").agg(F.min("OrderMonth").alias("CohortMonth"))
    active = months.join(first, "CustomerID").groupBy("CohortMonth", "OrderMonth").agg(F.count("*").alias("active_customers"))
    sizes = first.groupBy("CohortMonth").agg(F.count("*").alias("cohort_customers"))
    return active.join(sizes, "CohortMonth").select("CohortMonth", "OrderMonth", "cohort_customers", "active_customers",
                                                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


def late_rows_by_month(master: DataFrame) -> DataFrame:
    """Per order month: lines, lines landed after the month closed, their revenue and share."""
    late = utc_date(LANDED_AT) > F.last_day("OrderDate")
    return (
        master.where(F.col("OrderDate").isNotNull())
        .withColumn("YearMonth", month_label("OrderDate"))
        .groupBy("YearMonth")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_if(late).cast("bigint").alias("late_lines"),
            F.sum(F.when(late, F.col("LineRevenue"))).cast(MONEY).alias("late_revenue"),
        )
        .withColumn("late_share", F.col("late_lines").cast("double") / F.col("lines").cast("double"))
    )


def repricing_impact_by_month(master: DataFrame, price_history: DataFrame) -> DataFrame:
    """Per order month: revenue at current prices and at the price in force when each line landed."""
    lines = master.where(F.col("OrderDate").isNotNull()).select("OrderDate", "ProductID", "Quantity", "Price", LANDED_AT)
    h = price_history.select(
        F.col("ProductID").alias("__pid"), F.col("Price").alias("__price"), "valid_from", "valid_to"
    ).alias("h")
    l = lines.alias("l")
    cond = (
        (F.col("l.ProductID") == F.col("h.__pid"))
        & (F.col("h.valid_from") <= F.col(f"l.{LANDED_AT}"))
        & (F.col("h.valid_to").isNull() | (F.col("h.valid_to") > F.col(f"l.{LANDED_AT}")))
    )
    priced = l.join(h, cond, "left").select("l.*", F.col("h.__price").alias("PriceAtLanding"))
    # Dates, prices and quantities are moved to the price history; labels and sums of money, which are wider, are formed after it.
    return priced.groupBy(month_label("OrderDate").alias("YearMonth")).agg(
        F.sum(line_revenue("Price", "Quantity")).cast(MONEY).alias("revenue_current"),
        F.sum(line_revenue("PriceAtLanding", "Quantity")).cast(MONEY).alias("revenue_at_landing"),
    )


def keyed_versions(replay: DeliveryReplay, columns: list[str]) -> DataFrame:
    """Versions of a table: its columns, valid_from and valid_to, NULL-key rows included (never superseded)."""
    v = replay.versions().select(
        replay.key, *[F.col(f"_row.{c}").alias(c) for c in columns if c != replay.key],
        F.col(LANDED_AT).alias("valid_from"), F.col("_next_from").alias("valid_to"),
    )
    nulls = replay.null_key_rows_new.select(
        replay.key, *[c for c in columns if c != replay.key],
        F.col(LANDED_AT).alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
    )
    return v.unionByName(nulls)


def month_close(day: Column) -> Column:
    """When the month of a date closes: UTC midnight of the next month's first day, whatever the session time zone."""
    return utc_midnight(F.add_months(F.trunc(day, "month"), 1))


def month_restatement_diff(
    order_headers: DeliveryReplay,
    ordersdetails: DeliveryReplay,
    products: DeliveryReplay,
    final_overview: DataFrame,
    months: DataFrame,
) -> DataFrame:
    """Each month's revenue as first published at month end against its final value.

    The state at a cutoff is the set of versions in force at it, so all 24
    month-end states come from one pass: an order version counts for the month
    of its own date only if it is in force at that month's end, and its lines
    and their product prices are the versions in force at the same cutoff.
    """
    o = keyed_versions(order_headers, ["OrderID", "OrderDate"]).where(F.col("OrderID").isNotNull())
    o = o.withColumn("__date", parse_iso_date("OrderDate")).where(F.col("__date").isNotNull())
    o = o.withColumn("__cutoff", month_close(F.col("__date")))
    o = o.where(in_force_at(F.col("valid_from"), F.col("valid_to"), F.col("__cutoff")))
    o = o.select(F.col("OrderID").alias("__oid"), month_label("__date").alias("YearMonth"), "__cutoff")

    lines = keyed_versions(ordersdetails, ["OrderDetailID", "OrderID", "ProductID", "Quantity"])
    lo = lines.join(o, lines["OrderID"] == o["__oid"]).where(
        in_force_at(F.col("valid_from"), F.col("valid_to"), F.col("__cutoff"))
    ).select("YearMonth", "__cutoff", "ProductID", "Quantity")

    p = keyed_versions(products, ["ProductID", "Price"]).where(F.col("ProductID").isNotNull()).select(
        F.col("ProductID").alias("__pid"), "Price", F.col("valid_from").alias("__pf"), F.col("valid_to").alias("__pt")
    )
    priced = lo.alias("f").join(
        p.alias("d"),
        (F.col("f.ProductID") == F.col("d.__pid")) & in_force_at(F.col("d.__pf"), F.col("d.__pt"), F.col("f.__cutoff")),
        "left",
    )
    first = priced.groupBy("YearMonth").agg(F.sum(line_revenue("Price", "Quantity")).cast(MONEY).alias("first_revenue"))
    final = final_overview.where(F.col("YearMonth").isNotNull()).select("YearMonth",
                                                                          F.col("TotalRevenue").alias("final_revenue"))
    return (
        months.join(first, "YearMonth", "left")
        .join(final, "YearMonth", "left")
        .select("YearMonth", "first_revenue", "final_revenue",
                (~F.col("first_revenue").eqNullSafe(F.col("final_revenue"))).alias("restated"))
    )


def late_lines_by_month(master: DataFrame, ordersdetails: DeliveryReplay) -> DataFrame:
    """Per order month: how many lines were first stored after the month closed, and their revenue.

    A line re-sent or corrected after the close is not late.  A line without a key counts by its own landing.
    Only lines whose stored version landed after the close can be late, and only those stored more than once have an earlier
    landing to look up.  So the lookup moves these few lines and not all.
    """
    after_close = lambda landed: landed >= month_close(F.col("OrderDate"))
    landings = ordersdetails.applied.groupBy(ordersdetails.key).agg(F.min(LANDED_AT).alias("first_stored"), F.max(LANDED_AT).alias("last_stored"))
    lines = lookup(master.where(after_close(F.col(LANDED_AT))), landings.where("first_stored < last_stored"), ordersdetails.key, columns=["first_stored"])
    late = lines.where(after_close(F.coalesce("first_stored", LANDED_AT)))
    return late.groupBy(month_label("OrderDate").alias("YearMonth")).agg(
        F.count("*").alias("late_lines"), revenue("LineRevenue").alias("late_revenue"))


def month_close_report(restatement: DataFrame, late: DataFrame) -> DataFrame:
    """Each month's revenue as published at its close, the lines received since, and the restated total."""
    return restatement.join(late, "YearMonth", "left").select(
        "YearMonth", F.col("first_revenue").alias("published_revenue"), F.coalesce("late_lines", F.lit(0).cast("bigint")).alias("late_lines"),
        "late_revenue", F.col("final_revenue").alias("restated_revenue"))


def landing_months(landed: DataFrame) -> DataFrame:
    """Every calendar month ('yyyy-MM') from the first to the last landing day named by the landing files."""
    day = F.to_date(F.regexp_extract("SourceFile", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    span = landed.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return span.select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("m")
    ).select(month_label("m").alias("YearMonth"))


def orphan_lines(ordersdetails: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Stored lines whose order or product cannot be found."""
    o = order_headers.where(F.col("OrderID").isNotNull()).select(F.col("OrderID").alias("__o"), F.lit(True).alias("__ho"))
    p = products.where(F.col("ProductID").isNotNull()).select(F.col("ProductID").alias("__p"), F.lit(True).alias("__hp"))
    flagged = (
        ordersdetails.join(o, ordersdetails["OrderID"] == o["__o"], "left")
        .join(p, F.col("ProductID") == p["__p"], "left")
        .select(
            "OrderDetailID", "OrderID", "ProductID", LANDED_AT,
            F.col("__ho").isNull().alias("missing_order"), F.col("__hp").isNull().alias("missing_product"),
        )
    )
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


def orders_without_lines(order_headers: DataFrame, ordersdetails: DataFrame) -> DataFrame:
    """Stored orders (non-NULL OrderID) that no stored line refers to."""
    lines = ordersdetails.where(F.col("OrderID").isNotNull()).select("OrderID")
    return (
        order_headers.where(F.col("OrderID").isNotNull())
        .join(lines, "OrderID", "left_anti")
        .select("OrderID", "CustomerID", parse_iso_date("OrderDate").alias("OrderDate"), LANDED_AT)
    )


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Customer names held by two or more distinct customer IDs, with those IDs."""
    pairs = customers.where(F.col("CustomerName").isNotNull() & F.col("CustomerID").isNotNull()).select(
        "CustomerName", "CustomerID"
    ).distinct()
    return (
        pairs.groupBy("CustomerName")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"), F.sort_array(F.collect_list("CustomerID")).alias("customer_ids"))
        .where(F.col("customers") >= 2)
    )


def hot_products(ordersdetails: DataFrame, share: float = 0.01) -> DataFrame:
    """Products (NULL one group) carrying more than ``share`` of all stored lines."""
    n = ordersdetails.select(F.count(F.lit(1))).scalar()
    return (
        ordersdetails.groupBy("ProductID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .where(F.col("lines") > n * F.lit(share))
        .select("ProductID", "lines", (F.col("lines") / n).cast("double").alias("share"))
    )


def customer_countries_of_orders(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Each stored order with a non-NULL CustomerID and the Country of that stored customer."""
    o = order_headers.where(F.col("CustomerID").isNotNull()).select("OrderID", "CustomerID")
    return lookup(o, customers, "CustomerID", columns=["Country"])


def products_bought_together(ordersdetails: DataFrame) -> DataFrame:
    """Every pair of products that share an order: in how many orders, and how that compares with chance (lift).

    Pairs are formed by a join on the order, so they grow with the square of an order's products, not of a product's orders.
    """
    baskets = ordersdetails.where("OrderID is not null and ProductID is not null").select("OrderID", "ProductID").distinct()
    orders = baskets.select(F.count_distinct("OrderID")).scalar()
    a, b = (baskets.select("OrderID", F.col("ProductID").alias(name)) for name in ("ProductA", "ProductB"))
    pairs = a.join(b, "OrderID").where("ProductA < ProductB").groupBy("ProductA", "ProductB").agg(F.count("*").alias("orders_together"))
    held = baskets.groupBy("ProductID").agg(F.count("*").cast("double").alias("n"))
    for side in ("A", "B"):
        pairs = pairs.join(held.select(F.col("ProductID").alias(f"Product{side}"), F.col("n").alias(f"n{side}")), f"Product{side}")
    lift = F.col("orders_together") * orders.cast("double") / (F.col("nA") * F.col("nB"))
    return pairs.select("ProductA", "ProductB", "orders_together", lift.alias("lift"))
