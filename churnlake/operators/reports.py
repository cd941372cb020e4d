"""Account profitability, monthly cycle and revenue reports over the facts.

Facts are reduced to one row per provider (or provider-month) *before* any join,
so joins never fan out and the hot provider is combined map-side. Payment ids
and order ids are the facts' keys, so plain counts equal distinct counts; pass
``distinct_keys=True`` for inputs that may repeat a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.expressions import days_since, month_of, ratio9

# Order in which a provider's orders are ranked "latest": date, load time, id.
LATEST_ORDER_KEYS = ["order_date", "dw_load_timestamp", "order_id"]


def _count_key(col: str, distinct_keys: bool):
    return F.count_distinct(col) if distinct_keys else F.count(col)


def payment_totals(fact_payments: DataFrame, distinct_keys: bool = False) -> DataFrame:
    """Lifetime payments per provider: count, revenue, cost, profit, first and last date."""
    return (fact_payments.groupBy("provider_id")
            .agg(_count_key("payment_id", distinct_keys).alias("payments_count"),
                 F.sum("total_amount").alias("revenue_total"),
                 F.sum("cost_amount").alias("cost_total"),
                 F.sum("profit_amount").alias("profit_total"),
                 F.min("payment_date").alias("first_payment_date"),
                 F.max("payment_date").alias("last_payment_date")))


def order_totals(fact_orders: DataFrame, distinct_keys: bool = False) -> DataFrame:
    """Lifetime orders per provider: count, first and last date, ascending set of cycles."""
    return (fact_orders.groupBy("provider_id")
            .agg(_count_key("order_id", distinct_keys).alias("orders_count"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.array_sort(F.collect_set("subscription_cycle_months")).alias("distinct_cycle_types")))


def latest_order(fact_orders: DataFrame, group_cols=("provider_id",)) -> DataFrame:
    """The latest order per group by date, load time, then id (all descending).

    A ``max`` over a struct led by the ranking keys: an aggregate with a map-side
    partial step, so a provider with a third of all orders is still reduced in
    parallel before the shuffle.
    """
    latest = F.max(F.struct(*LATEST_ORDER_KEYS, "subscription_cycle_months", "order_type"))
    return (fact_orders.groupBy(*group_cols)
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("orders"))
            .select(*group_cols,
                    F.col("_l.order_id").alias("order_id"),
                    F.col("_l.order_date").alias("order_date"),
                    F.col("_l.order_type").alias("order_type"),
                    F.col("_l.subscription_cycle_months").alias("subscription_cycle_months"),
                    "orders"))


def current_cycle(fact_orders: DataFrame) -> DataFrame:
    """Each provider's latest order over all history and the cycle it is on now."""
    return latest_order(fact_orders).select(
        "provider_id", "order_id", F.col("order_date").alias("last_order_date"), "order_type",
        F.col("subscription_cycle_months").alias("current_cycle_months"))


def provider_segmentation(dim: DataFrame, fact_payments: DataFrame, fact_orders: DataFrame,
                          as_of: dt.date | str, distinct_keys: bool = False) -> DataFrame:
    """One row per dimension provider: lifetime money, margins, counts, cycle set,
    dates, recencies relative to ``as_of`` and current cycle.

    ``as_of`` only replaces the clock in the two recencies; it filters nothing.
    Without payments or orders the sums, counts and array stay NULL.
    """
    pay = payment_totals(fact_payments, distinct_keys)
    # Order totals and the current cycle come from one pass over the orders.
    latest = F.max(F.struct(*LATEST_ORDER_KEYS, "subscription_cycle_months"))
    orders = (fact_orders.groupBy("provider_id")
              .agg(_count_key("order_id", distinct_keys).alias("orders_count"),
                   F.min("order_date").alias("first_order_date"),
                   F.max("order_date").alias("last_order_date"),
                   F.array_sort(F.collect_set("subscription_cycle_months")).alias("distinct_cycle_types"),
                   latest.alias("_latest"))
              .withColumn("current_cycle_months", F.col("_latest.subscription_cycle_months"))
              .drop("_latest"))
    joined = (dim.select("provider_id")
              .join(pay, "provider_id", "left")
              .join(orders, "provider_id", "left"))
    return joined.select(
        "provider_id",
        "revenue_total",
        F.col("cost_total").alias("total_cost_to_serve"),
        "profit_total",
        ratio9("profit_total", "revenue_total").alias("profit_margin"),
        "payments_count",
        ratio9("cost_total", "revenue_total").alias("cost_ratio"),
        "orders_count",
        "distinct_cycle_types",
        "first_order_date",
        "last_order_date",
        days_since("last_order_date", as_of).alias("days_since_last_order"),
        "first_payment_date",
        "last_payment_date",
        days_since("last_payment_date", as_of).alias("days_since_last_payment"),
        "current_cycle_months",
    )


def monthly_provider_payments(fact_payments: DataFrame, distinct_keys: bool = False) -> DataFrame:
    """Per provider and calendar month: revenue, cost, profit and payments."""
    return (fact_payments.groupBy("provider_id", month_of("payment_date").alias("month"))
            .agg(F.sum("total_amount").alias("revenue_total"),
                 F.sum("cost_amount").alias("cost_total"),
                 F.sum("profit_amount").alias("profit_total"),
                 _count_key("payment_id", distinct_keys).alias("payments_count")))


def monthly_provider_cycle(fact_orders: DataFrame) -> DataFrame:
    """Per provider and order month: the cycle of that month's latest order, and the order count."""
    with_month = fact_orders.withColumn("month", month_of("order_date"))
    return latest_order(with_month, ("provider_id", "month")).select(
        "provider_id", "month", "order_id",
        F.col("subscription_cycle_months").alias("cycle_months"), "orders")


def provider_cycle_analysis(fact_payments: DataFrame, fact_orders: DataFrame,
                            distinct_keys: bool = False) -> DataFrame:
    """Per cycle length and month: providers, money, margin and payments of the
    providers who both paid and ordered in that month (cycle above 0).

    Payments in months without an order do not count, so this need not reconcile
    with the provider report.
    """
    pm = monthly_provider_payments(fact_payments, distinct_keys)
    om = monthly_provider_cycle(fact_orders).where(F.col("cycle_months") > 0) \
        .select("provider_id", "month", "cycle_months")
    # Both sides hold one row per provider-month, so each joined row is a distinct provider.
    joined = om.join(pm, ["provider_id", "month"], "inner")
    return (joined.groupBy("cycle_months", "month")
            .agg(F.count(F.lit(1)).alias("providers_in_cycle_month"),
                 F.sum("revenue_total").cast("decimal(28,2)").alias("cycle_revenue_total"),
                 F.sum("cost_total").cast("decimal(28,2)").alias("cycle_cost_total"),
                 F.sum("profit_total").cast("decimal(28,2)").alias("cycle_profit_total"),
                 F.sum("payments_count").alias("payments_count"))
            .select("cycle_months", "month", "providers_in_cycle_month", "cycle_revenue_total",
                    "cycle_cost_total", "cycle_profit_total",
                    ratio9("cycle_profit_total", "cycle_revenue_total").alias("cycle_profit_margin"),
                    "payments_count"))


def monthly_revenue(fact_payments: DataFrame, distinct_keys: bool = False) -> DataFrame:
    """Company-wide revenue, cost, profit, margin, payments and paying providers per month."""
    per_provider = monthly_provider_payments(fact_payments, distinct_keys)
    return (per_provider.groupBy("month")
            .agg(F.sum("revenue_total").cast("decimal(28,2)").alias("revenue_total"),
                 F.sum("cost_total").cast("decimal(28,2)").alias("cost_total"),
                 F.sum("profit_total").cast("decimal(28,2)").alias("profit_total"),
                 F.sum("payments_count").alias("payments_count"),
                 F.count(F.lit(1)).alias("providers"))
            .select("month", "revenue_total", "cost_total", "profit_total",
                    ratio9("profit_total", "revenue_total").alias("profit_margin"),
                    "payments_count", "providers"))


def provider_monthly_activity(fact_payments: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per provider and month with any payment or order: payments, revenue, orders and cycle."""
    pm = (fact_payments.groupBy("provider_id", month_of("payment_date").alias("month"))
          .agg(F.count("payment_id").alias("payments_count"),
               F.sum("total_amount").alias("revenue_total")))
    om = monthly_provider_cycle(fact_orders).select(
        "provider_id", "month", F.col("orders").alias("orders_count"), "cycle_months")
    return (pm.join(om, ["provider_id", "month"], "full")
            .select("provider_id", "month",
                    F.coalesce("payments_count", F.lit(0)).cast("bigint").alias("payments_count"),
                    "revenue_total",
                    F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
                    "cycle_months"))


def new_providers_by_month(fact_payments: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Providers whose first activity (payment or order) falls in each month, and how."""
    first_pay = fact_payments.groupBy("provider_id").agg(F.min("payment_date").alias("fp"))
    first_ord = fact_orders.groupBy("provider_id").agg(F.min("order_date").alias("fo"))
    both = first_pay.join(first_ord, "provider_id", "full")
    first = F.least("fp", "fo")
    return (both.select(month_of(first).alias("month"),
                        (F.col("fo") == first).alias("_via_order"),
                        F.col("fo").isNull().alias("_payments_only"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("new_providers"),
                 F.count_if(F.coalesce("_via_order", F.lit(False))).alias("via_order"),
                 F.count_if("_payments_only").alias("payments_only")))


def revenue_reconciliation(fact_payments: DataFrame, segmentation: DataFrame,
                           cycle_analysis: DataFrame) -> DataFrame:
    """One row comparing revenue in the payment fact, the provider report and the cycle report.

    The three sources are tagged and stacked, then reduced by one global aggregate.
    """
    money = "decimal(38,2)"
    none_money = F.lit(None).cast(money)
    none_long = F.lit(None).cast("bigint")
    stacked = (
        fact_payments.select(F.col("total_amount").cast(money).alias("fact"), none_money.alias("seg"),
                             none_money.alias("cyc"), F.lit(1).cast("bigint").alias("fact_n"),
                             none_long.alias("cyc_n"))
        .unionByName(segmentation.select(none_money.alias("fact"), F.col("revenue_total").cast(money).alias("seg"),
                                         none_money.alias("cyc"), none_long.alias("fact_n"),
                                         none_long.alias("cyc_n")))
        .unionByName(cycle_analysis.select(none_money.alias("fact"), none_money.alias("seg"),
                                           F.col("cycle_revenue_total").cast(money).alias("cyc"),
                                           none_long.alias("fact_n"),
                                           F.col("payments_count").cast("bigint").alias("cyc_n"))))
    zero = F.lit(0).cast(money)
    totals = stacked.agg(F.sum("fact").alias("f"), F.sum("seg").alias("s"), F.sum("cyc").alias("c"),
                         F.sum("fact_n").alias("fn"), F.sum("cyc_n").alias("cn"))
    return totals.select(
        F.coalesce(F.col("f").cast(money), zero).alias("fact_revenue"),
        F.coalesce(F.col("s").cast(money), zero).alias("segmentation_revenue"),
        F.coalesce(F.col("c").cast(money), zero).alias("cycle_revenue"),
        ratio9(F.coalesce(F.col("c"), zero), F.col("f")).alias("cycle_coverage"),
        F.coalesce(F.col("fn"), F.lit(0)).cast("bigint").alias("fact_payments"),
        F.coalesce(F.col("cn"), F.lit(0)).cast("bigint").alias("cycle_payments"))


def top_providers_by_profit(segmentation: DataFrame, k: int = 100) -> DataFrame:
    """The k most profitable providers by lifetime profit (ties: provider id ascending)."""
    ranked = (segmentation.where(F.col("profit_total").isNotNull())
              .orderBy(F.col("profit_total").desc(), F.col("provider_id").asc())
              .limit(k))
    w = Window.orderBy(F.col("profit_total").desc(), F.col("provider_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "provider_id",
                         "profit_total", "revenue_total", "profit_margin")
