"""Scalar column expressions shared by every job (all built-in, JVM-side)."""

from churnlake.functions.expressions import (
    AMOUNT_TEXT,
    ISO_DATE_TEXT,
    amount_is_bad,
    cycle_end,
    cycle_months,
    days_since,
    format_money,
    format_percent,
    in_trailing,
    month_of,
    parse_iso_date,
    ratio9,
    route_entity,
    to_money,
)

__all__ = [
    "AMOUNT_TEXT",
    "ISO_DATE_TEXT",
    "amount_is_bad",
    "cycle_end",
    "cycle_months",
    "days_since",
    "format_money",
    "format_percent",
    "in_trailing",
    "month_of",
    "parse_iso_date",
    "ratio9",
    "route_entity",
    "to_money",
]
