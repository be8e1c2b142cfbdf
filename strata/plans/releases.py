"""When order lines were held back by a rule, and when a later delivery let them go.

Rules are checked at the end of every UTC day against the rows stored by then.  A
line's verdict can change only when a new version of it or of its product is
stored, so it is judged once for each stretch of days between such changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.scalar import utc_date
from strata.operators.quality import failed_rules, order_item_rules
from strata.operators.replay import DeliveryReplay
from strata.plans.history import keyed_versions

_EVER, _NEVER = dt.date(1000, 1, 1), dt.date(9999, 12, 31)


def _by_day(replay: DeliveryReplay, columns: list[str]) -> DataFrame:
    """Versions that were in force at the end of a day: from that day on, and the day on which another one was."""
    versions = keyed_versions(replay, columns).where(F.col(replay.key).isNotNull())
    days = versions.withColumns({"since": utc_date("valid_from"), "until": F.coalesce(utc_date("valid_to"), F.lit(_NEVER))})
    return days.where("since < until").drop("valid_from", "valid_to")


def quarantine_stays(lines: DeliveryReplay, products: DeliveryReplay) -> DataFrame:
    """One row for each stay of an order line in quarantine: its first day, the rules failed then, and the day of its release.

    ``released_on`` is NULL while the line is held.  Lines without an OrderDetailID are left out.
    """
    sold = _by_day(products, ["ProductID", "ProductName", "Price"])
    # Until its first version is stored, a product has neither name nor price.
    unknown = sold.groupBy("ProductID").agg(F.min("since").alias("until")).withColumn("since", F.lit(_EVER))
    p = sold.unionByName(unknown, allowMissingColumns=True).withColumnsRenamed({"ProductID": "id", "since": "p_since", "until": "p_until"})
    l = _by_day(lines, ["OrderDetailID", "OrderID", "ProductID", "Quantity"])
    together = l.join(p, (F.col("ProductID") == F.col("id")) & (F.col("p_since") < F.col("until")) & (F.col("since") < F.col("p_until")), "left")
    line = Window.partitionBy("OrderDetailID").orderBy("day")
    judged = together.select("OrderDetailID", F.greatest("since", "p_since").alias("day"), failed_rules(order_item_rules()).alias("failed_rules"))
    held = F.size("failed_rules") > 0
    # Only the days on which a line enters or leaves matter; then every entry is followed by its release.
    turns = judged.withColumn("before", F.lag(held, 1, False).over(line)).where(held != F.col("before"))
    return turns.withColumn("released_on", F.lead("day").over(line)).where(held).select(
        "OrderDetailID", F.col("day").alias("quarantined_on"), "released_on", "failed_rules")
