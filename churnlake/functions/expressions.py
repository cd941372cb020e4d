"""Column expressions: routing, parsing, money, ratios, dates and display text.

Each function returns a ``Column`` built only from Spark built-ins, so the
expressions stay inside whole-stage codegen and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted by validation.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"  # exactly yyyy-MM-dd
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"  # optional minus, digits, optional point and digits

SHORT_AMOUNT = 20  # shorter text is cast as it is


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d) -> Column:
    """A DATE literal from a ``date``, ``datetime`` or ISO string."""
    if isinstance(d, Column):
        return d
    if isinstance(d, dt.datetime):
        d = d.date()
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def route_entity(name) -> Column:
    """Feed an object routes to: 'payments' if its lower-cased name contains
    'payments', else 'orders' if it contains 'orders', else NULL (also for an empty
    or NULL name). The whole path counts and the extension is ignored."""
    lower = F.lower(_col(name))
    return (F.when(lower.contains("payments"), F.lit("payments"))
            .when(lower.contains("orders"), F.lit("orders")))


def parse_iso_date(text) -> Column:
    """DATE of a text written exactly ``yyyy-MM-dd`` that names a real day, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_TEXT), t.try_cast("date"))


def to_money(text, checked: bool = False) -> Column:
    """Exact decimal value of amount text, rounded to cents, halves away from zero.

    Short text is rounded as it is. Rounding to two places depends only on the first three
    fractional digits, so longer text is cut there before the cast; that keeps the result
    exact for any number of digits. NULL, text that is not a plain decimal and amounts from
    10^16 on give NULL. ``checked`` text is known to be a plain decimal and not tested again.
    """
    t = _col(text)
    fraction = F.substring(F.substring_index(t, ".", -1), 1, 3)
    cut = F.when(F.instr(t, ".") > 0, F.concat(F.substring_index(t, ".", 1), F.lit("."), fraction)).otherwise(t)
    money = F.when(F.length(t) < SHORT_AMOUNT, t).otherwise(cut).try_cast("decimal(18,2)")
    return money if checked else F.when(t.rlike(AMOUNT_TEXT), money)


def amount_is_bad(text) -> Column:
    """True for a non-NULL amount that `to_money` finds no value for; False otherwise."""
    return _col(text).isNotNull() & to_money(text).isNull()


def cycle_months(order_type) -> Column:
    """Subscription cycle from free-text order type: the first case-sensitive
    substring match of '3m', '6m', '9m' gives 3, 6, 9; anything else, NULL
    included, gives 0 ('x_13m' -> 3, 'cycle_12m' -> 0, 'CYCLE_6M' -> 0)."""
    t = _col(order_type)
    return (F.when(t.contains("3m"), F.lit(3))
            .when(t.contains("6m"), F.lit(6))
            .when(t.contains("9m"), F.lit(9))
            .otherwise(F.lit(0))).cast("bigint")


def ratio9(numerator, denominator) -> Column:
    """numerator / denominator rounded half away from zero to 9 places as
    ``decimal(38,9)``; NULL when the divisor is 0 or NULL.

    Spark sizes a decimal quotient as decimal(38,9) for a decimal(29,2) dividend and
    a decimal(28,2) divisor and rounds the exact quotient half-up once to that
    scale, so no double rounding happens.
    """
    n = _col(numerator).cast("decimal(29,2)")
    d = _col(denominator).cast("decimal(28,2)")
    return F.try_divide(n, F.nullif(d, F.lit(0).cast("decimal(28,2)"))).cast("decimal(38,9)")


def month_of(d) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(d), "month")


def days_since(d, as_of) -> Column:
    """Signed whole days from ``d`` to ``as_of`` (negative when d is later)."""
    return F.datediff(lit_date(as_of), _col(d)).cast("bigint")


def cycle_end(d, months) -> Column:
    """Date plus a per-row number of calendar months, clamped to month end."""
    return F.add_months(_col(d), _col(months).cast("int"))


def in_trailing(d, as_of, days: int) -> Column:
    """True when ``d`` lies in the ``days``-long window ending at ``as_of``, both ends included."""
    s = lit_date(as_of)
    return _col(d).between(F.date_sub(s, days - 1), s)


def format_money(x) -> Column:
    """Whole-dollar text: '$1,235', '-$1,235'; rounds half away from zero first."""
    whole = F.round(_col(x), 0)
    digits = F.format_number(F.abs(whole), 0)
    return F.when(whole.isNull(), F.lit(None).cast("string")).when(
        whole < 0, F.concat(F.lit("-$"), digits)).otherwise(F.concat(F.lit("$"), digits))


def format_percent(ratio) -> Column:
    """One-decimal percentage text of a ratio: 0.380920822 -> '38.1%'."""
    pct = (F.round(_col(ratio), 3) * F.lit(100)).cast("decimal(38,1)")
    return F.when(pct.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(pct.cast("string"), F.lit("%")))
