"""Approximate aggregates for interactive dashboards at scale.

Greenwald-Khanna quantiles merge as partial aggregates, so they cost one pass and a tiny
shuffle however large the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators.reports import monthly_provider_cycle, monthly_provider_payments

SKETCH_BITS = 14  # a standard error below 1%, in at most 16 KB

DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_cycle_month_providers(fact_payments: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Paying providers per cycle length and month (groups of the cycle report), with
    payment counts. The inputs have one row per provider and month, so a plain count is
    exact and costs less than a sketch."""
    pm = monthly_provider_payments(fact_payments)
    om = (monthly_provider_cycle(fact_orders).where(F.col("cycle_months") > 0)
          .select("provider_id", "month", "cycle_months"))
    return (om.join(pm, ["provider_id", "month"], "inner")
            .groupBy("cycle_months", "month")
            .agg(F.count("provider_id").cast("double").alias("providers_estimate"),
                 F.sum("payments_count").cast("bigint").alias("payments_count")))


def cycle_month_sketches(fact_payments: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per cycle length and month of the cycle report: its providers, and a mergeable sketch of them."""
    paid = monthly_provider_payments(fact_payments).select("provider_id", "month")
    active = monthly_provider_cycle(fact_orders).where("cycle_months > 0").join(paid, ["provider_id", "month"])
    return active.groupBy("cycle_months", "month").agg(
        F.count("provider_id").alias("providers"), F.hll_sketch_agg("provider_id", SKETCH_BITS).alias("sketch"))


def trailing_providers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Distinct providers over the ``months`` that end with each row's month, from the sketches alone.

    A provider counts once however many months it was active. ``provider_months`` adds up the
    monthly counts.
    """
    ends = F.explode(F.sequence(F.col("month"), F.add_months("month", months - 1), F.expr("interval 1 month")))
    spans = sketches.select("cycle_months", ends.alias("end"), "providers", "sketch").withColumnRenamed("end", "month")
    return (spans.join(sketches.select("cycle_months", "month"), ["cycle_months", "month"], "left_semi")
            .groupBy("cycle_months", "month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("providers_12m"),
                 F.sum("providers").alias("provider_months")))


def revenue_quantiles(segmentation: DataFrame, quantiles=DEFAULT_QUANTILES,
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of lifetime provider revenue (rank error about 1/accuracy)."""
    valued = segmentation.where(F.col("revenue_total").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = valued.agg(
        F.percentile_approx(F.col("revenue_total").cast("double"), qs, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("providers"))
    return (summary.select(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("revenue")).alias("_z"),
                           "providers")
            .select(F.explode("_z").alias("_q"), "providers")
            .select(F.col("_q.quantile").alias("quantile"), F.col("_q.revenue").alias("revenue"),
                    "providers"))
