"""Subscription lifecycle views: spells, plan transitions, cohorts and renewals.

Order sequences are evaluated at two levels so no provider is ever sorted in a
single task however many orders it has: orders are first reduced to one row per
provider-day (first and last order of the day), whose count per provider is
bounded by the calendar; sequence windows (``lag``, running sums) run over those
rows. Where single orders have to be ranked, this happens within one provider, day and
load time, which one landed file bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.expressions import cycle_end, lit_date, month_of, ratio9
from churnlake.operators.reports import monthly_provider_payments


def _order_day_ends(fact_orders: DataFrame) -> DataFrame:
    """Per provider-day: number of orders and the first and last order of the day
    (by load time, then id)."""
    key = F.struct("dw_load_timestamp", "order_id", "subscription_cycle_months")
    return (fact_orders.groupBy("provider_id", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min(key).alias("_first"), F.max(key).alias("_last"))
            .select("provider_id", "order_date", "orders",
                    F.col("_first.subscription_cycle_months").alias("first_cycle"),
                    F.col("_last.subscription_cycle_months").alias("last_cycle")))


def plan_transitions(fact_orders: DataFrame) -> DataFrame:
    """How often a provider's next order keeps or changes the previous order's cycle.

    Every order after a provider's first is one transition (from_cycle -> to_cycle);
    order is date, load time, id ascending.
    """
    load = ["provider_id", "order_date", "dw_load_timestamp"]
    key = F.struct("order_id", "subscription_cycle_months")
    loads = fact_orders.groupBy(load).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    by_load = Window.partitionBy("provider_id").orderBy("order_date", "dw_load_timestamp")
    across = (loads.select("provider_id",
                           F.lag("_last.subscription_cycle_months").over(by_load).alias("from_cycle"),
                           F.col("_first.subscription_cycle_months").alias("to_cycle"),
                           F.row_number().over(by_load).alias("_n")))
    in_load = Window.partitionBy(load).orderBy("order_id")
    within = fact_orders.select("provider_id",
                                F.lag("subscription_cycle_months").over(in_load).alias("from_cycle"),
                                F.col("subscription_cycle_months").alias("to_cycle"),
                                F.row_number().over(in_load).alias("_n"))
    pairs = across.unionByName(within).where("_n > 1")
    return (pairs.groupBy("from_cycle", "to_cycle")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("provider_id").alias("providers")))


def subscription_spells(fact_orders: DataFrame, grace_days: int = 90, as_of="2026-06-30") -> DataFrame:
    """Continuous subscription spells per provider.

    An order opens a new spell when it is the provider's first or its date is after
    the previous order's expected end plus ``grace_days``. Orders on one day can
    never open a spell (their predecessor ends on or after that day), so spells are
    decided over provider-days: the previous order of a day's first order is the
    last order of the previous order day.
    """
    days = _order_day_ends(fact_orders).withColumn(
        "_end", cycle_end("order_date", "last_cycle"))
    by_day = Window.partitionBy("provider_id").orderBy("order_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.lag("_end").over(by_day)
    opens = prev_end.isNull() | (F.col("order_date") > F.date_add(prev_end, grace_days))
    flagged = days.withColumn("_opens", opens.cast("int"))
    numbered = flagged.withColumn("spell_no", F.sum("_opens").over(running).cast("int"))
    last = F.max(F.struct("order_date", "last_cycle", "_end"))
    spells = (numbered.groupBy("provider_id", "spell_no")
              .agg(F.min("order_date").alias("start_date"),
                   last.alias("_l"),
                   F.sum("orders").cast("bigint").alias("orders")))
    expected_end = F.col("_l._end")
    return spells.select(
        "provider_id", "spell_no", "start_date",
        F.col("_l.order_date").alias("last_order_date"), "orders",
        F.col("_l.last_cycle").alias("last_cycle_months"),
        expected_end.alias("expected_end"),
        (F.date_add(expected_end, grace_days) < lit_date(as_of)).alias("lapsed"))


def cohort_retention(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Share of each first-order cohort active (any order or payment) k months later."""
    cohorts = (fact_orders.groupBy("provider_id")
               .agg(month_of(F.min("order_date")).alias("cohort_month")))
    activity = (fact_orders.select("provider_id", month_of("order_date").alias("month"))
                .unionByName(fact_payments.select("provider_id", month_of("payment_date").alias("month")))
                .distinct())
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    active = (activity.join(cohorts, "provider_id", "inner")
              .where(F.col("month") >= F.col("cohort_month"))
              .groupBy("cohort_month", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_providers")))
    return (active.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since", "cohort_size", "active_providers",
                    ratio9("active_providers", "cohort_size").alias("retention")))


def cohort_revenue_retention(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Revenue of each first-order cohort k months later, against that of its first month."""
    cohorts = (fact_orders.groupBy("provider_id")
               .agg(month_of(F.min("order_date")).alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    paid = (monthly_provider_payments(fact_payments).join(cohorts, "provider_id", "inner")
            .where(F.col("month") >= F.col("cohort_month"))
            .groupBy("cohort_month", months_since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("paying_providers"),
                 F.sum("revenue_total").cast("decimal(28,2)").alias("revenue_total")))
    first_month = F.max(F.when(F.col("months_since") == 0, F.col("revenue_total")))
    return (paid.withColumn("base_revenue", first_month.over(Window.partitionBy("cohort_month")))
            .join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since", "cohort_size", "paying_providers", "revenue_total",
                    "base_revenue", ratio9("revenue_total", "base_revenue").alias("revenue_retention")))


def monthly_revenue_bridge(fact_payments: DataFrame) -> DataFrame:
    """From last month's revenue to this month's, by what each provider did.

    Providers are new, returning after a gap, paying more or less than last month, or
    lost. The month after a provider's last payment before a gap counts it as lost.
    """
    by_month = Window.partitionBy("provider_id").orderBy("month")
    now = F.coalesce("revenue_total", F.lit(0))
    paid = monthly_provider_payments(fact_payments).select(
        "month", now.alias("now"),
        F.lag("month").over(by_month).alias("_before"), F.lag(now).over(by_month).alias("_old"),
        F.lead("month").over(by_month).alias("_after"))
    stays = F.col("_before") == F.add_months("month", -1)
    paying = paid.select("month", "now", F.when(stays, F.col("_old")).alias("old"),
                         F.col("_before").isNull().alias("is_new"))
    next_month = F.add_months("month", 1)
    lost = (paid.where(F.col("_after").isNull() | (F.col("_after") != next_month))
            .select(next_month.alias("month"), F.lit(None).cast("decimal(28,2)").alias("now"),
                    F.col("now").alias("old"), F.lit(False).alias("is_new")))
    first = F.col("is_new")
    back = F.col("old").isNull() & ~first
    gone = F.col("now").isNull()
    change = F.col("now") - F.col("old")

    def money(amount, when):
        return F.coalesce(F.sum(F.when(when, amount)), F.lit(0)).cast("decimal(28,2)")

    return paying.unionByName(lost).groupBy("month").agg(
        money(F.col("old"), F.col("old").isNotNull()).alias("opening_revenue"),
        money(F.col("now"), first).alias("new_revenue"),
        money(F.col("now"), back).alias("returning_revenue"),
        money(change, change > 0).alias("expansion_revenue"),
        money(change, change < 0).alias("contraction_revenue"),
        money(-F.col("old"), gone).alias("lost_revenue"),
        money(F.col("now"), ~gone).alias("closing_revenue"),
        F.count_if(first).alias("new_providers"),
        F.count_if(back).alias("returning_providers"),
        F.count_if(gone).alias("lost_providers"))


def provider_history(dim: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Versions of each provider's subscription cycle, with the dates between which each held.

    A day's last order decides its cycle, and a version lasts until the cycle changes.
    Providers without orders have one version without cycle and dates.
    """
    by_day = Window.partitionBy("provider_id").orderBy("order_date")
    changes = (_order_day_ends(fact_orders)
               .withColumn("_same", F.lag("last_cycle").over(by_day).eqNullSafe(F.col("last_cycle")))
               .where(~F.col("_same")))
    following = F.lead("order_date").over(by_day)
    versions = changes.select(
        "provider_id", F.row_number().over(by_day).alias("version"), F.col("last_cycle").alias("cycle_months"),
        F.col("order_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"))
    return dim.select("provider_id").join(versions, "provider_id", "left").select(
        "provider_id", F.coalesce("version", F.lit(1)).alias("version"), "cycle_months", "valid_from", "valid_to",
        F.coalesce("is_current", F.lit(True)).alias("is_current"))


def churn_risk_bands(scoring_rows: DataFrame) -> DataFrame:
    """Providers of a scoring snapshot in bands by days past their expected cycle end."""
    late = F.datediff("snapshot_date", "expected_last_cycle_end_date").cast("bigint")
    band = (F.when(late.isNull(), "no_order").when(late <= 0, "not_due").when(late <= 30, "1-30")
            .when(late <= 60, "31-60").when(late < 90, "61-89").otherwise("churned"))
    return scoring_rows.select(
        "provider_id", "snapshot_date", "last_cycle_months", "expected_last_cycle_end_date",
        late.alias("days_past_end"), band.alias("risk_band"), "total_revenue_last_90d")


def renewal_calendar(last_orders: DataFrame, snapshot_date) -> DataFrame:
    """Providers whose current cycle ends in each month, by cycle length, and how many
    of them are already overdue at the snapshot."""
    e = F.col("expected_last_cycle_end_date")
    return (last_orders.groupBy(month_of(e).alias("due_month"), "last_cycle_months")
            .agg(F.count(F.lit(1)).alias("providers"),
                 F.count_if(e < lit_date(snapshot_date)).alias("overdue")))
