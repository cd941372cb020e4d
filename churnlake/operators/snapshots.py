"""Point-in-time churn features and labels, for one snapshot date or many at once.

Vocabulary: ``S`` is a snapshot date, ``E`` the expected end of the provider's last
cycle (last order date on or before S plus its cycle in calendar months, clamped
to month end) and ``W`` the label window in days.

Scale design. No step brings all facts of a provider together, however hot it is: they are
summed up by provider and day or snapshot where they are read, before any shuffle.

* Anchor (last order on or before S): each provider-day with orders becomes an
  interval ``[order day, next order day)`` via ``lead`` over those bounded rows;
  every snapshot falls into exactly one interval per provider, so the join with
  the snapshot list emits exactly providers x snapshots rows and never multiplies
  the facts by the number of snapshots.
* Window features: payments and provider-day sums of orders are joined to the snapshots whose
  window covers the day, a factor of window length / snapshot spacing, then summed.
* Label: an existence test of an event day in ``(E, E+W]``. Each provider's event days, at most
  one for each calendar day, meet its anchors in one join on the provider key.

Facts may carry a second time axis, ``known_from``: the first snapshot date whose run had
loaded them (see `as_loaded`). Each snapshot then uses only what its own run could see.

Both joins with the snapshot list are equi-joins on a calendar month, followed by the
exact date test. The list may have any length; Spark chooses the join from its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.functions.expressions import cycle_end, lit_date, month_of, ratio9

PAYMENT_WINDOW_DAYS = 90
ORDER_WINDOW_DAYS = 180

TRAINING_COLUMNS = [
    "provider_id", "snapshot_date", "churn_label", "last_order_date", "days_since_last_order",
    "last_cycle_months", "expected_last_cycle_end_date", "total_revenue_last_90d",
    "avg_profit_last_90d", "num_payments_last_90d", "total_orders_last_180d",
    "distinct_order_types_last_180d", "feature_generation_timestamp",
]
FEATURE_COLUMNS = [c for c in TRAINING_COLUMNS if c != "churn_label"]

WINDOW_COLUMNS = ("churn_window_days", "observation_end")

LABEL_MODES = ("original", "forward", "activity")


def snapshot_list(spark: SparkSession, snapshot_date, churn_window_days: int = 90,
                  observation_end=None) -> DataFrame:
    """A one-row snapshot parameter table."""
    s = _as_date(snapshot_date)
    o = _as_date(observation_end) if observation_end is not None else None
    return spark.sql(
        "SELECT CAST(s AS DATE) AS snapshot_date, CAST(w AS INT) AS churn_window_days, "
        "CAST(o AS DATE) AS observation_end FROM VALUES (:s, :w, :o) AS t(s, w, o)",
        args={"s": s, "w": int(churn_window_days), "o": o})


def planned_snapshots(snapshot_plan: DataFrame, purpose: str = "train",
                      default_observation_end=None) -> DataFrame:
    """Distinct (snapshot_date, churn_window_days, observation_end) rows of one purpose.

    A NULL observation end takes ``default_observation_end`` when given.
    """
    o = F.col("observation_end")
    if default_observation_end is not None:
        o = F.coalesce(o, lit_date(default_observation_end))
    return (snapshot_plan.where(F.col("purpose") == purpose)
            .select("snapshot_date", F.col("churn_window_days").cast("int").alias("churn_window_days"),
                    o.alias("observation_end"))
            .distinct())


def _as_date(d):
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, str):
        return dt.date.fromisoformat(d)
    return d


# ---------------------------------------------------------------- provider-day facts

def as_loaded(facts: DataFrame, date_col: str, days_after: int = 2) -> DataFrame:
    """Add ``known_from``: the first snapshot date S on which a fact is both dated and loaded.

    A snapshot's run sees what was loaded before S + ``days_after``, at midnight.
    """
    loaded = F.date_sub(F.to_date("dw_load_timestamp"), days_after - 1)
    return facts.withColumn("known_from", F.greatest(date_col, loaded))


def _axes(facts: DataFrame, date_col: str) -> list[str]:
    return ["provider_id", date_col, *(["known_from"] if "known_from" in facts.columns else [])]


def order_days(fact_orders: DataFrame) -> DataFrame:
    """One row per provider and day on which its latest order may change, with that order.

    That is each day with orders, or with ``known_from`` each day on which some became known.
    """
    latest = F.max(F.struct("order_date", "dw_load_timestamp", "order_id", "subscription_cycle_months"))
    known = "known_from" if "known_from" in fact_orders.columns else "order_date"
    days = fact_orders.groupBy("provider_id", F.col(known).alias("since")).agg(latest.alias("_l"))
    if known != "order_date":
        # An order that became known late may be older than the latest one.
        so_far = Window.partitionBy("provider_id").orderBy("since")
        days = days.withColumn("_l", F.max("_l").over(so_far))
    return days.select("provider_id", "since", "_l.order_date", "_l.order_id",
                       F.col("_l.subscription_cycle_months").alias("cycle_months"))


def payment_days(fact_payments: DataFrame) -> DataFrame:
    """One row per provider and payment day: sums and counts the window features need."""
    return (fact_payments.groupBy(*_axes(fact_payments, "payment_date"))
            .agg(F.sum("total_amount").alias("revenue"),
                 F.sum("profit_amount").alias("profit"),
                 F.count("profit_amount").alias("profit_n"),
                 F.count(F.lit(1)).alias("payments")))


def order_type_days(fact_orders: DataFrame) -> DataFrame:
    """One row per provider, order day and order type text (NULL kept): its orders and the latest of them."""
    latest = F.max(F.struct("dw_load_timestamp", "order_id", "subscription_cycle_months"))
    return (fact_orders.groupBy(*_axes(fact_orders, "order_date"), "order_type")
            .agg(F.count(F.lit(1)).alias("orders"), latest.alias("_l")).select("*", "_l.*").drop("_l"))


# ---------------------------------------------------------------- anchors

def anchors(fact_orders: DataFrame, snapshot_dates: DataFrame) -> DataFrame:
    """Last order on or before each snapshot date, per provider that has one.

    Columns: provider_id, snapshot_date, last_order_id, last_order_date,
    last_cycle_months, expected_last_cycle_end_date.
    """
    days = order_days(fact_orders)
    w = Window.partitionBy("provider_id").orderBy("since")
    low, high = snapshot_dates.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    low, high = F.lit(low).cast("date"), F.lit(high).cast("date")
    spans = days.withColumn("_next", F.lead("since").over(w))
    first = month_of(F.greatest(F.col("since"), low))
    last = month_of(F.least(F.coalesce("_next", high), high))
    # greatest and least skip a NULL, so a span outside all snapshots needs its own test.
    touched = (F.col("since") <= high) & (F.col("_next").isNull() | (F.col("_next") > low))
    spans = spans.withColumn("_month", F.explode(
        F.when(touched, F.sequence(first, last, F.expr("interval 1 month")))))
    dated = snapshot_dates.select("snapshot_date", month_of("snapshot_date").alias("_month"))
    s = F.col("snapshot_date")
    inside = (s >= F.col("since")) & (F.col("_next").isNull() | (s < F.col("_next")))
    return (spans.join(dated, "_month").where(inside)
            .select("provider_id", "snapshot_date",
                    F.col("order_id").alias("last_order_id"),
                    F.col("order_date").alias("last_order_date"),
                    F.col("cycle_months").alias("last_cycle_months"),
                    cycle_end("order_date", "cycle_months").alias("expected_last_cycle_end_date")))


def last_order_as_of(fact_orders: DataFrame, snapshot_date) -> DataFrame:
    """Each provider's latest order dated on or before ``snapshot_date``, with E and recency."""
    s = lit_date(snapshot_date)
    spark = fact_orders.sparkSession
    snaps = snapshot_list(spark, snapshot_date).select("snapshot_date")
    fenced = fact_orders.where(F.col("order_date") <= s)
    return anchors(fenced, snaps).select(
        "provider_id", "last_order_id", "last_order_date", "last_cycle_months",
        "expected_last_cycle_end_date",
        F.datediff(s, F.col("last_order_date")).cast("bigint").alias("days_since_last_order"))


# ---------------------------------------------------------------- features

def _window_join(day_rows: DataFrame, date_col: str, snapshot_dates: DataFrame, days: int) -> DataFrame:
    s = F.col("snapshot_date")
    d = F.col(date_col)
    months = F.sequence(month_of(F.date_sub(s, days - 1)), month_of(s), F.expr("interval 1 month"))
    covered = snapshot_dates.select("snapshot_date", F.explode(months).alias("_month"))
    inside = (d <= s) & (d >= F.date_sub(s, days - 1))
    if "known_from" in day_rows.columns:
        inside &= F.col("known_from") <= s
    return day_rows.withColumn("_month", month_of(d)).join(covered, "_month").where(inside).drop("_month")


def payment_window_sums(fact_payments: DataFrame, snapshot_dates: DataFrame,
                        days: int = PAYMENT_WINDOW_DAYS) -> DataFrame:
    """Per provider and snapshot with a payment in ``[S-(days-1), S]``: revenue,
    average profit (9 places) and payment count. Stored `payment_days` do in place of facts."""
    rows = fact_payments
    if "profit_n" not in rows.columns:
        rows = rows.select(*_axes(rows, "payment_date"), F.col("total_amount").alias("revenue"),
                           F.col("profit_amount").alias("profit"), F.lit(1).alias("payments"),
                           F.col("profit_amount").isNotNull().cast("int").alias("profit_n"))
    joined = _window_join(rows, "payment_date", snapshot_dates, days)
    return (joined.groupBy("provider_id", "snapshot_date")
            .agg(F.sum("revenue").alias("_rev"), F.sum("profit").alias("_prof"),
                 F.sum("profit_n").alias("_pn"), F.sum("payments").alias("_n"))
            .select("provider_id", "snapshot_date",
                    F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
                    ratio9("_prof", "_pn").alias("avg_profit"),
                    F.col("_n").cast("bigint").alias("num_payments")))


def order_window_sums(fact_orders: DataFrame, snapshot_dates: DataFrame,
                      days: int = ORDER_WINDOW_DAYS) -> DataFrame:
    """Per provider and snapshot with an order in ``[S-(days-1), S]``: order count and
    distinct non-NULL order type texts. Stored `order_type_days` do in place of facts."""
    days_of = fact_orders if "orders" in fact_orders.columns else order_type_days(fact_orders)
    joined = _window_join(days_of, "order_date", snapshot_dates, days)
    return (joined.groupBy("provider_id", "snapshot_date")
            .agg(F.sum("orders").cast("bigint").alias("total_orders"),
                 F.count_distinct("order_type").alias("distinct_order_types")))


def payment_window_features(fact_payments: DataFrame, snapshot_date,
                            days: int = PAYMENT_WINDOW_DAYS) -> DataFrame:
    """Trailing-window payment features of every provider with a payment on or before S.

    One conditional aggregate over the facts fenced at S; rows after S are never read.
    """
    s = lit_date(snapshot_date)
    d = F.col("payment_date")
    inside = d >= F.date_sub(s, days - 1)
    fenced = fact_payments.where(d <= s)
    agg = fenced.groupBy("provider_id").agg(
        F.sum(F.when(inside, F.col("total_amount"))).alias("_rev"),
        F.sum(F.when(inside, F.col("profit_amount"))).alias("_prof"),
        F.count(F.when(inside, F.col("profit_amount"))).alias("_pn"),
        F.count_if(inside).alias("_n"))
    return agg.select(
        "provider_id",
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        ratio9("_prof", "_pn").alias("avg_profit"),
        F.col("_n").cast("bigint").alias("num_payments"))


def order_window_features(fact_orders: DataFrame, snapshot_date,
                          days: int = ORDER_WINDOW_DAYS) -> DataFrame:
    """Trailing-window order count and distinct order types of every provider with an
    order on or before S."""
    s = lit_date(snapshot_date)
    d = F.col("order_date")
    inside = d >= F.date_sub(s, days - 1)
    fenced = fact_orders.where(d <= s)
    return fenced.groupBy("provider_id").agg(
        F.count_if(inside).cast("bigint").alias("total_orders"),
        F.count_distinct(F.when(inside, F.col("order_type"))).alias("distinct_order_types"))


def extra_window_features(fact_payments: DataFrame, snapshot_date,
                          windows=(30, 60, 180)) -> DataFrame:
    """Revenue, profit, count and margin over several trailing windows, one row per
    provider (with a payment on or before S) and window, from a single aggregate."""
    s = lit_date(snapshot_date)
    d = F.col("payment_date")
    fenced = fact_payments.where(d <= s)
    aggs = []
    for n in windows:
        inside = d >= F.date_sub(s, n - 1)
        aggs += [F.sum(F.when(inside, F.col("total_amount"))).alias(f"rev_{n}"),
                 F.sum(F.when(inside, F.col("profit_amount"))).alias(f"prof_{n}"),
                 F.count_if(inside).alias(f"n_{n}")]
    wide = fenced.groupBy("provider_id").agg(*aggs)
    per_window = F.explode(F.array(*[
        F.struct(F.lit(n).cast("int").alias("window_days"),
                 F.coalesce(F.col(f"rev_{n}"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                 F.coalesce(F.col(f"prof_{n}"), F.lit(0)).cast("decimal(28,2)").alias("profit"),
                 F.col(f"n_{n}").cast("bigint").alias("payments"))
        for n in windows]))
    return (wide.select("provider_id", per_window.alias("w"))
            .select("provider_id", "w.window_days", "w.revenue", "w.profit", "w.payments",
                    ratio9("w.profit", "w.revenue").alias("margin")))


# ---------------------------------------------------------------- labels

def _event_days(fact_orders: DataFrame, fact_payments: DataFrame | None) -> DataFrame:
    """One row per provider: the distinct days of its events, each with ``known_from`` if there is one."""
    def days_of(facts: DataFrame, date_col: str) -> DataFrame:
        known = [F.col("known_from").alias("known")] if "known_from" in facts.columns else []
        return facts.select("provider_id", F.struct(F.col(date_col).alias("day"), *known).alias("_event"))

    days = days_of(fact_orders, "order_date")
    if fact_payments is not None:
        days = days.unionByName(days_of(fact_payments, "payment_date"))
    return days.groupBy("provider_id").agg(F.collect_set("_event").alias("_events"))


def label_anchors(anchored: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``status`` and ``churn_label`` to anchor rows carrying ``churn_window_days``
    and ``censor_date``.

    'censored' when E+W > censor date or there is no censor date; else 'churned' when no event day lies in
    (E, E+W], else 'renewed'. Labels: NULL, 1, 0.
    """
    e = F.col("expected_last_cycle_end_date")
    end = F.date_add(e, F.col("churn_window_days"))
    has_known = "known" in events.schema["_events"].dataType.elementType.names

    def hit(event):
        inside = (event["day"] > e) & (event["day"] <= end)
        return inside & (event["known"] <= F.col("snapshot_date")) if has_known else inside

    status = (F.when(F.coalesce(end > F.col("censor_date"), F.lit(True)), F.lit("censored"))
              .when(F.exists("_events", hit), F.lit("renewed"))
              .otherwise(F.lit("churned")))
    label = (F.when(F.col("status") == "churned", F.lit(1))
             .when(F.col("status") == "renewed", F.lit(0))).cast("bigint")
    return (anchored.join(events, "provider_id", "left").withColumn("status", status)
            .withColumn("churn_label", label).drop("_events"))


def labelled_anchors(fact_orders: DataFrame, fact_payments: DataFrame, snapshots: DataFrame,
                     mode: str = "original", default_observation_end=None) -> DataFrame:
    """Anchor rows of every (snapshot, window, observation end) with status and label.

    ``mode`` 'original' censors at the snapshot date itself and counts orders only
    (the label can then never be 0: a renewal in the window would be a later order
    on or before S); 'forward' censors at the observation end; 'activity' censors
    at S and counts orders and payments.
    """
    if mode not in LABEL_MODES:
        raise ValueError(f"unknown label mode {mode!r}")
    snaps = snapshots
    if default_observation_end is not None:
        snaps = snaps.withColumn("observation_end",
                                 F.coalesce("observation_end", lit_date(default_observation_end)))
    censor = F.col("observation_end") if mode == "forward" else F.col("snapshot_date")
    dates = snaps.select("snapshot_date").distinct()
    anchored = anchors(fact_orders, dates).join(snaps, "snapshot_date", "inner") \
        .withColumn("censor_date", censor)
    events = _event_days(fact_orders, fact_payments if mode == "activity" else None)
    return label_anchors(anchored, events)


# ---------------------------------------------------------------- assembled rows

def _features(fact_payments: DataFrame, fact_orders: DataFrame, dates: DataFrame) -> DataFrame:
    pay = payment_window_sums(fact_payments, dates)
    ords = order_window_sums(fact_orders, dates)
    return pay.join(ords, ["provider_id", "snapshot_date"], "full")


def _feature_select(run_time, extra=()):
    return [
        "provider_id", "snapshot_date", *(["churn_label"] if "churn_label" in extra else []),
        "last_order_date",
        F.datediff("snapshot_date", "last_order_date").cast("bigint").alias("days_since_last_order"),
        "last_cycle_months", "expected_last_cycle_end_date",
        F.coalesce("total_revenue", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
        .alias("total_revenue_last_90d"),
        F.coalesce("avg_profit", F.lit(0).cast("decimal(38,9)")).cast("decimal(38,9)")
        .alias("avg_profit_last_90d"),
        F.coalesce("num_payments", F.lit(0)).cast("bigint").alias("num_payments_last_90d"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders_last_180d"),
        F.coalesce("distinct_order_types", F.lit(0)).cast("bigint").alias("distinct_order_types_last_180d"),
        F.lit(run_time).cast("timestamp").alias("feature_generation_timestamp"),
        *[c for c in extra if c != "churn_label"],
    ]


def training_rows(dim: DataFrame, fact_payments: DataFrame, fact_orders: DataFrame,
                  snapshots: DataFrame, run_time, mode: str = "original",
                  at_risk_only: bool = False, default_observation_end=None,
                  extra_columns=()) -> DataFrame:
    """Labelled training rows for every snapshot of ``snapshots`` in one job.

    One row per dimension provider and snapshot whose label is known: last-order
    fields, the 90-day payment and 180-day order features (0 when empty) and the
    label of ``mode``. ``at_risk_only`` keeps rows whose window was still open at S.
    ``extra_columns`` carries snapshot columns (e.g. churn_window_days) to the output.
    """
    labelled = labelled_anchors(fact_orders, fact_payments, snapshots, mode, default_observation_end)
    rows = labelled.where(F.col("churn_label").isNotNull())
    if at_risk_only:
        end = F.date_add("expected_last_cycle_end_date", F.col("churn_window_days"))
        rows = rows.where(end > F.col("snapshot_date"))
    rows = rows.join(dim.select("provider_id"), "provider_id", "inner")
    dates = snapshots.select("snapshot_date").distinct()
    feats = _features(fact_payments, fact_orders, dates)
    joined = rows.join(feats, ["provider_id", "snapshot_date"], "left")
    return joined.select(*_feature_select(run_time, ("churn_label", *extra_columns)))


def churn_labels(dim: DataFrame, fact_orders: DataFrame, snapshot_date, churn_window_days: int = 90) -> DataFrame:
    """Original label and its status for every dimension provider at one snapshot."""
    spark = dim.sparkSession
    snaps = snapshot_list(spark, snapshot_date, churn_window_days)
    fenced = fact_orders
    labelled = labelled_anchors(fenced, None, snaps, "original")
    out = dim.select("provider_id").join(labelled, "provider_id", "left")
    return out.select(
        "provider_id", "last_order_date", "last_cycle_months", "expected_last_cycle_end_date",
        F.coalesce("status", F.lit("no_order")).alias("status"), "churn_label")


def scoring_rows(dim: DataFrame, fact_payments: DataFrame, fact_orders: DataFrame,
                 snapshot_date, run_time) -> DataFrame:
    """Feature rows for every dimension provider at one snapshot, without a label."""
    spark = dim.sparkSession
    s = lit_date(snapshot_date)
    dates = snapshot_list(spark, snapshot_date).select("snapshot_date")
    anc = anchors(fact_orders.where(F.col("order_date") <= s), dates).drop("snapshot_date")
    pay = payment_window_features(fact_payments, snapshot_date)
    ords = order_window_features(fact_orders, snapshot_date)
    rows = (dim.select("provider_id").withColumn("snapshot_date", s)
            .join(anc, "provider_id", "left")
            .join(pay, "provider_id", "left")
            .join(ords, "provider_id", "left"))
    return rows.select(*_feature_select(run_time))


def served_rows(dim: DataFrame, payment_day_rows: DataFrame, order_day_rows: DataFrame,
                snapshot_dates: list[dt.date], days_after: int = 2) -> DataFrame:
    """Scoring features of many days from daily sums, each day as its own run saw it.

    One row per date and provider that was in the dimension by then. A provider's daily sums come
    together in one row first, and every date is worked out from that, so only the result has a row
    for each date.
    """
    def per_provider(day_rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return day_rows.groupBy("provider_id").agg(F.collect_list(F.struct(*columns)).alias(name))

    def inside(row, date_col: str, s, days: int):
        return (row["known_from"] <= s) & (row[date_col] <= s) & (row[date_col] >= F.date_sub(s, days - 1))

    def on_date(s):
        return F.struct(
            s.alias("snapshot_date"), F.array_max(F.filter("_orders", lambda r: r["known_from"] <= s)).alias("_latest"),
            F.filter("_payments", lambda r: inside(r, "payment_date", s, PAYMENT_WINDOW_DAYS)).alias("_paid"),
            F.filter("_orders", lambda r: inside(r, "order_date", s, ORDER_WINDOW_DAYS)).alias("_ordered"))

    def total(column: str, kind: str):
        return F.aggregate(column, F.lit(0).cast(kind), lambda so_far, x: (so_far + F.coalesce(x, F.lit(0))).cast(kind))

    d, first, last = F.col("payment_date"), lit_date(min(snapshot_dates)), lit_date(max(snapshot_dates))
    payments = payment_day_rows.where((d >= F.date_sub(first, PAYMENT_WINDOW_DAYS - 1)) & (d <= last))
    seen = F.filter(F.array(*map(F.lit, snapshot_dates)),
                    lambda s: F.col("dw_load_timestamp") < F.date_add(s, days_after).cast("timestamp"))
    # Orders start with the columns that rank them, so the greatest is the latest.
    rows = (dim.join(per_provider(payments, "_payments", "payment_date", "known_from", "revenue", "profit", "profit_n",
                                  "payments"), "provider_id", "left")
            .join(per_provider(order_day_rows, "_orders", "order_date", "dw_load_timestamp", "order_id",
                               "subscription_cycle_months", "known_from", "order_type", "orders"), "provider_id", "left")
            .select("provider_id", F.inline(F.transform(seen, on_date)))
            .select("provider_id", "snapshot_date", F.col("_latest.order_date").alias("last_order_date"),
                    F.col("_latest.subscription_cycle_months").alias("last_cycle_months"),
                    cycle_end("_latest.order_date", "_latest.subscription_cycle_months").alias("expected_last_cycle_end_date"),
                    total("_paid.revenue", "decimal(38,2)").alias("total_revenue"),
                    ratio9(total("_paid.profit", "decimal(38,2)"), total("_paid.profit_n", "bigint")).alias("avg_profit"),
                    total("_paid.payments", "bigint").alias("num_payments"),
                    total("_ordered.orders", "bigint").alias("total_orders"),
                    F.array_size(F.array_compact(F.array_distinct("_ordered.order_type"))).alias("distinct_order_types")))
    return rows.select(*_feature_select(None)).drop("feature_generation_timestamp")


def version_changes(first: DataFrame, rebuilt: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot and window, how the ``rebuilt`` training rows differ from the ``first`` ones."""
    pair, money = ["snapshot_date", "churn_window_days"], "total_revenue_last_90d"
    values = F.struct(*[c for c in TRAINING_COLUMNS if c not in ("feature_generation_timestamp", "provider_id", "snapshot_date")])
    a, b = (rows.select(*pair, "provider_id", values.alias(side)) for rows, side in ((first, "a"), (rebuilt, "b")))
    old, new = F.col("a").isNotNull(), F.col("b").isNotNull()
    revenue = lambda side: F.coalesce(F.sum(f"{side}.{money}"), F.lit(0)).cast("decimal(38,2)").alias(
        "first_revenue" if side == "a" else "rebuilt_revenue")
    counts = (a.join(b, [*pair, "provider_id"], "full").groupBy(*pair).agg(
        F.count_if(old).alias("first_rows"), F.count_if(new).alias("rebuilt_rows"), F.count_if(~old).alias("added_rows"),
        F.count_if(~new).alias("removed_rows"), F.count_if(old & new & ~F.col("a").eqNullSafe(F.col("b"))).alias("changed_rows"),
        revenue("a"), revenue("b")))
    return snapshots.select(*pair).distinct().join(counts, pair, "left").na.fill(0)


def label_status_counts(dim: DataFrame, fact_orders: DataFrame, snapshots: DataFrame,
                        default_observation_end) -> DataFrame:
    """Per snapshot parameters, label kind and status: how many dimension providers.

    Statuses: 'no_order', 'censored', 'churned', 'renewed'; kinds: 'original'
    (censored at S) and 'forward' (censored at the observation end). Providers
    without a last order are the dimension size minus the anchored ones.
    """
    keys = ["snapshot_date", "churn_window_days", "observation_end"]
    snaps = snapshots.withColumn(
        "observation_end", F.coalesce("observation_end", lit_date(default_observation_end))).distinct()
    providers = dim.select("provider_id")
    dim_size = providers.count()
    parts = []
    for kind in ("original", "forward"):
        lab = labelled_anchors(fact_orders, None, snaps, kind).join(providers, "provider_id", "inner")
        parts.append(lab.groupBy(*keys, "status").agg(F.count(F.lit(1)).alias("providers"))
                     .withColumn("label_kind", F.lit(kind)))
    anchored = parts[0].unionByName(parts[1])
    per_kind = anchored.groupBy(*keys, "label_kind").agg(F.sum("providers").alias("_anchored"))
    kinds = snaps.select(*keys, F.explode(F.array(F.lit("original"), F.lit("forward"))).alias("label_kind"))
    no_order = (kinds.join(per_kind, keys + ["label_kind"], "left")
                .select(*keys, "label_kind", F.lit("no_order").alias("status"),
                        (F.lit(dim_size) - F.coalesce("_anchored", F.lit(0))).cast("bigint").alias("providers"))
                .where(F.col("providers") > 0))
    return (anchored.select(*keys, "label_kind", "status", "providers")
            .unionByName(no_order))


def churn_rates(labelled: DataFrame) -> DataFrame:
    """Share of churned rows by snapshot, its parameters and last cycle length."""
    return (labelled.groupBy("snapshot_date", "churn_window_days", "observation_end", "last_cycle_months")
            .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("churn_label") == 1).alias("churned"))
            .withColumn("churn_rate", ratio9("churned", "labelled")))
