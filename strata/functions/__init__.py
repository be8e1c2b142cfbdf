"""Scalar column functions shared by every layer."""

from strata.functions.scalar import (
    full_name,
    half_up_ratio,
    line_revenue,
    month_label,
    parse_iso_date,
    utc_date,
)

__all__ = ["full_name", "half_up_ratio", "line_revenue", "month_label", "parse_iso_date", "utc_date"]
