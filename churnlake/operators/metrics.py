"""Metric rollups of the two reports, as a BI layer would ask for them.

Dimensions and measures are named Column expressions; a rollup groups a report by
any subset of its dimensions (none gives the grand total) and sums the measures.
Margins are always recomputed at the query's grain as summed profit over summed
revenue, never averaged from stored margins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.expressions import format_money, format_percent, ratio9

SEGMENT_DIMENSIONS = ["provider_id", "current_cycle_months", "days_since_last_order",
                      "days_since_last_payment"]
SEGMENT_MEASURES = ["revenue_total", "total_cost_to_serve", "profit_total", "payments_count",
                    "orders_count"]
CYCLE_MEASURES = ["providers_in_cycle_month", "cycle_revenue_total", "cycle_cost_total",
                  "cycle_profit_total", "payments_count"]

MONEY_TOTAL = "decimal(38,2)"


def _sum_measure(name: str) -> F.Column:
    s = F.sum(name)
    if name.endswith("_count") or name.startswith("providers"):
        return s.cast("bigint").alias(name)
    return s.cast(MONEY_TOTAL).alias(name)


def segment_metrics(segmentation: DataFrame, by=(), where=None, count_providers: bool = True) -> DataFrame:
    """Group the provider report by ``by`` (NULL forms its own group) and sum the five
    measures; ``profit_margin`` is summed profit over summed revenue."""
    df = segmentation if where is None else segmentation.where(where)
    aggs = ([F.count(F.lit(1)).alias("providers")] if count_providers else []) + \
        [_sum_measure(m) for m in SEGMENT_MEASURES]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.select(
        *by, *(["providers"] if count_providers else []), *SEGMENT_MEASURES,
        ratio9("profit_total", "revenue_total").alias("profit_margin"))


def cycle_metrics(cycle_analysis: DataFrame, by=(), where=None) -> DataFrame:
    """Group the cycle report by ``by`` and sum its five measures, with the margin
    recomputed. Summing ``providers_in_cycle_month`` over months gives provider-months."""
    df = cycle_analysis if where is None else cycle_analysis.where(where)
    aggs = [_sum_measure(m) for m in CYCLE_MEASURES]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.select(
        *[F.col(c) if isinstance(c, str) else c for c in by], *CYCLE_MEASURES,
        ratio9("cycle_profit_total", "cycle_revenue_total").alias("cycle_profit_margin"))


def timeframe(col: str, grain: str) -> F.Column:
    """A report month at 'raw', 'month' (yyyy-MM text) or 'year' grain."""
    if grain == "raw":
        return F.col(col)
    if grain == "month":
        return F.date_format(col, "yyyy-MM")
    if grain == "year":
        return F.year(col)
    raise ValueError(f"unknown timeframe grain {grain!r}")


def cycle_metrics_by_month(cycle_analysis: DataFrame) -> DataFrame:
    """Cycle KPIs per calendar month (label yyyy-MM) over all cycle lengths."""
    labelled = cycle_analysis.withColumn("month_label", timeframe("month", "month"))
    out = cycle_metrics(labelled, by=["month_label"])
    return out.select("month_label", *CYCLE_MEASURES, "cycle_profit_margin")


def cycle_metrics_by_year(cycle_analysis: DataFrame) -> DataFrame:
    """Cycle KPIs per cycle length and calendar year."""
    labelled = cycle_analysis.withColumn("year", timeframe("month", "year").cast("int"))
    return cycle_metrics(labelled, by=["cycle_months", "year"])


def drill(segmentation: DataFrame, cycle) -> DataFrame:
    """Provider rows behind one segment cell: providers whose current cycle equals
    ``cycle`` (NULL matches providers without orders)."""
    cond = F.col("current_cycle_months").eqNullSafe(F.lit(cycle).cast("bigint"))
    return segmentation.where(cond).select(*SEGMENT_DIMENSIONS, *SEGMENT_MEASURES)


def formatted_segment_kpis(by_cycle: DataFrame) -> DataFrame:
    """Dashboard text of the per-cycle segment KPIs: whole dollars and one-decimal percentages."""
    return by_cycle.select(
        "current_cycle_months",
        format_money("revenue_total").alias("revenue_display"),
        format_money("total_cost_to_serve").alias("cost_display"),
        format_money("profit_total").alias("profit_display"),
        format_percent("profit_margin").alias("margin_display"))
