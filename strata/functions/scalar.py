"""Scalar functions, all built from Spark's own expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)

# A date written yyyy-MM-dd, alone or followed by a space and a clock time.
_ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """Date of a text that, once trimmed, is a real yyyy-MM-dd date (optionally with a time).

    Other spellings, impossible dates and NULL give NULL; nothing raises under ANSI mode.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(_ISO_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; a NULL part is skipped, both NULL give ''."""
    return F.concat_ws(" ", _col(first), _col(last))


def line_revenue(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity, exact to the cent; NULL when either is NULL."""
    return (_col(price) * _col(quantity).cast(T.DecimalType(10, 0))).cast(MONEY)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """The timestamp at which a date begins in UTC, independent of the session time zone."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * F.lit(_MICROS_PER_DAY))


def month_label(d: str | Column) -> Column:
    """'yyyy-MM' label of a date; NULL for NULL."""
    d = _col(d)
    return F.when(
        d.isNotNull(),
        F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0")),
    )


def half_up_ratio(total: str | Column, count: str | Column) -> Column:
    """total / count rounded to cents with halves away from zero, computed exactly.

    ``total`` is a money (scale 2) value; NULL when it is NULL or count is 0.
    Works on whole cents so no intermediate rounding happens.
    """
    total, count = _col(total), _col(count)
    cents = (total * F.lit(100)).cast(T.DecimalType(38, 0))
    n = count.cast(T.DecimalType(20, 0))
    mag = (F.abs(cents) * F.lit(2) + n).cast(T.DecimalType(38, 0))
    q = F.floor(mag / (n * F.lit(2)))
    # floor of a decimal quotient rounded to 6 places can be one too high; correct exactly.
    q = F.when(q * n * F.lit(2) > mag, q - F.lit(1)).otherwise(q)
    signed = F.when(cents < 0, -q).otherwise(q)
    return F.when((count > 0) & total.isNotNull(), (signed.cast(T.DecimalType(38, 0)) / F.lit(100)).cast(MONEY))
