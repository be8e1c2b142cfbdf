"""Stays in quarantine against a check of every single day."""

import datetime as dt
import random
from decimal import Decimal
from strata.plans.releases import quarantine_stays
from strata.published import quarantine_order_items, quarantine_release_log
from strata.specs import TABLES

LINES, PRODUCTS = TABLES["ordersdetails"], TABLES["products"]


def test_lines_still_held_are_those_in_quarantine(spark, sf0001):
    held = quarantine_release_log(spark, sf0001).where("released_on is null").select("OrderDetailID")
    bad = quarantine_order_items(spark, sf0001).where("OrderDetailID is not null").select("OrderDetailID")
    assert sorted(r[0] for r in held.collect()) == sorted(r[0] for r in bad.collect())
