"""Runnable jobs: each takes a session and the folder holding the landed tables
(``feed_objects``, ``payment_feed``, ``order_feed``, ``snapshot_plan`` as Parquet)
and returns the job's result as a DataFrame.

Parameters default to the values the scheduled run uses; every clock value is an
explicit parameter so results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import approx, audits, churn_model, ingest, lifecycle, metrics, reports, snapshots, warehouse
from churnlake.plans import refresh, tables
from churnlake.plans.pipeline import Warehouse, build
from churnlake.plans.tables import Commit, Layout
from churnlake.session import new_work_dir, stored
from churnlake.sources.feeds import load_landing

AS_OF = dt.date(2026, 6, 30)
SNAPSHOT = dt.date(2025, 9, 30)
CHURN_WINDOW_DAYS = 90
OBSERVATION_END = dt.date(2026, 6, 30)
SCORING_SNAPSHOT = dt.date(2026, 6, 29)
RUN_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)


def warehouse_of(spark: SparkSession, root: str) -> Warehouse:
    """The in-memory warehouse built from the landed tables under ``root``."""
    return build(load_landing(spark, root))


# ------------------------------------------------------------------ ingestion

def route_objects(spark: SparkSession, root: str) -> DataFrame:
    """Each landed object once, with its feed and first arrival."""
    return ingest.route_objects(load_landing(spark, root).feed_objects)


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    """Rows the payment staging log gains from the landed files."""
    return warehouse_of(spark, root).stg_payments


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Rows the order staging log gains from the landed files."""
    return warehouse_of(spark, root).stg_orders


def feed_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects rejected whole, with the reason; their raw rows go to quarantine."""
    return ingest.feed_rejections(warehouse_of(spark, root).verdicts)


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed object: routing, size, outcome and rows staged."""
    return ingest.file_load_audit(warehouse_of(spark, root).verdicts)


def handle_notifications(spark: SparkSession, root: str) -> DataFrame:
    """What the file-arrival handler does for each notification."""
    w = warehouse_of(spark, root)
    return ingest.handle_notifications(w.landing.feed_objects, w.verdicts)


# ------------------------------------------------------------------ warehouse

def load_dim_providers(spark: SparkSession, root: str) -> DataFrame:
    """The provider dimension after merging all staged rows."""
    return warehouse_of(spark, root).dim_providers


def load_fact_payments(spark: SparkSession, root: str) -> DataFrame:
    """The payment fact after merging all staged rows, first version per id."""
    return warehouse_of(spark, root).fact_payments


def load_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact after merging all staged rows, first version per id."""
    return warehouse_of(spark, root).fact_orders


def fact_payments_keep_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The payment merge without source de-duplication (object at a time)."""
    return warehouse.fact_payments_keep_duplicates(warehouse_of(spark, root).stg_payments)


def fact_orders_keep_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The order merge without source de-duplication (object at a time)."""
    return warehouse.fact_orders_keep_duplicates(warehouse_of(spark, root).stg_orders)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three warehouse tables after a full refresh."""
    w = warehouse_of(spark, root)
    return table_counts(spark, list(zip(("dim_providers", "fact_payments", "fact_orders"), w.tables)))


def table_counts(spark: SparkSession, tables) -> DataFrame:
    """One (table_name, row_count) row per named DataFrame, counted in one job."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ reports

def provider_segmentation(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Account profitability and recency report."""
    w = warehouse_of(spark, root)
    return w.keep(reports.provider_segmentation(*w.tables, as_of), "provider_segmentation")


def provider_cycle_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly subscription-cycle metrics."""
    w = warehouse_of(spark, root)
    return w.keep(reports.provider_cycle_analysis(*w.facts), "provider_cycle_analysis")


def current_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's latest order and current cycle."""
    return reports.current_cycle(warehouse_of(spark, root).fact_orders)


def payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime payment totals per provider."""
    return reports.payment_totals(warehouse_of(spark, root).fact_payments)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime order totals per provider."""
    return reports.order_totals(warehouse_of(spark, root).fact_orders)


def monthly_provider_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per provider and month: money and payments."""
    return reports.monthly_provider_payments(warehouse_of(spark, root).fact_payments)


def monthly_provider_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Per provider and order month: the attributed cycle."""
    return reports.monthly_provider_cycle(warehouse_of(spark, root).fact_orders)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Company-wide monthly revenue."""
    return reports.monthly_revenue(warehouse_of(spark, root).fact_payments)


def revenue_reconciliation(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Revenue in the fact against both reports."""
    w = warehouse_of(spark, root)
    dim, payments, orders = w.tables
    return reports.revenue_reconciliation(payments, reports.provider_segmentation(dim, payments, orders, as_of),
                                          reports.provider_cycle_analysis(payments, orders))


def top_providers_by_profit(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most profitable providers."""
    return reports.top_providers_by_profit(provider_segmentation(spark, root), k)


def provider_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per provider and active month: payments, revenue, orders and cycle."""
    w = warehouse_of(spark, root)
    return reports.provider_monthly_activity(*w.facts)


def new_providers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Providers first active in each month."""
    w = warehouse_of(spark, root)
    return reports.new_providers_by_month(*w.facts)


# ------------------------------------------------------------------ metrics

def segment_metrics_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Segment KPIs by current cycle length."""
    return metrics.segment_metrics(provider_segmentation(spark, root), by=["current_cycle_months"])


def segment_metrics_by_recency(spark: SparkSession, root: str) -> DataFrame:
    """Segment KPIs by days since the last order."""
    return metrics.segment_metrics(provider_segmentation(spark, root), by=["days_since_last_order"])


def segment_metrics_by_payment_recency(spark: SparkSession, root: str) -> DataFrame:
    """Segment KPIs by days since the last payment."""
    return metrics.segment_metrics(provider_segmentation(spark, root), by=["days_since_last_payment"])


def segment_kpis_total(spark: SparkSession, root: str) -> DataFrame:
    """Segment KPIs as one grand total."""
    return metrics.segment_metrics(provider_segmentation(spark, root))


def cycle_metrics_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Cycle KPIs per calendar month."""
    return metrics.cycle_metrics_by_month(provider_cycle_analysis(spark, root))


def cycle_metrics_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Cycle KPIs per cycle length and year."""
    return metrics.cycle_metrics_by_year(provider_cycle_analysis(spark, root))


def cycle_kpis_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Cycle KPIs per cycle length."""
    return metrics.cycle_metrics(provider_cycle_analysis(spark, root), by=["cycle_months"])


def provider_drill(spark: SparkSession, root: str, cycle=3) -> DataFrame:
    """Providers behind one current-cycle segment cell."""
    return metrics.drill(provider_segmentation(spark, root), cycle)


def formatted_segment_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard text of the per-cycle segment KPIs."""
    return metrics.formatted_segment_kpis(segment_metrics_by_cycle(spark, root))


def approx_cycle_month_providers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct paying providers per cycle and month."""
    w = warehouse_of(spark, root)
    return approx.approx_cycle_month_providers(*w.facts)


def trailing_year_providers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct providers per cycle length over twelve months, from one stored sketch a month."""
    w = warehouse_of(spark, root)
    return approx.trailing_providers(w.keep(approx.cycle_month_sketches(*w.facts), "cycle_month_providers"))


def provider_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of lifetime provider revenue."""
    return approx.revenue_quantiles(provider_segmentation(spark, root))


# ------------------------------------------------------------------ features and labels

def last_order_as_of(spark: SparkSession, root: str, snapshot_date=SNAPSHOT) -> DataFrame:
    """Each provider's latest order on or before the snapshot."""
    return snapshots.last_order_as_of(warehouse_of(spark, root).fact_orders, snapshot_date)


def payment_window_features(spark: SparkSession, root: str, snapshot_date=SNAPSHOT, days: int = 90) -> DataFrame:
    """Trailing payment features per provider at the snapshot."""
    return snapshots.payment_window_features(warehouse_of(spark, root).fact_payments, snapshot_date, days)


def order_window_features(spark: SparkSession, root: str, snapshot_date=SNAPSHOT, days: int = 180) -> DataFrame:
    """Trailing order features per provider at the snapshot."""
    return snapshots.order_window_features(warehouse_of(spark, root).fact_orders, snapshot_date, days)


def extra_window_features(spark: SparkSession, root: str, snapshot_date=SNAPSHOT) -> DataFrame:
    """30, 60 and 180-day payment features per provider at the snapshot."""
    return snapshots.extra_window_features(warehouse_of(spark, root).fact_payments, snapshot_date)


def churn_label(spark: SparkSession, root: str, snapshot_date=SNAPSHOT,
                churn_window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """The original label and its status for every provider."""
    w = warehouse_of(spark, root)
    return snapshots.churn_labels(*w.load("dim_providers", "fact_orders"), snapshot_date, churn_window_days)


def _training(spark, root, mode, snapshot_date, churn_window_days, observation_end, run_time,
              at_risk_only=False):
    snaps = snapshots.snapshot_list(spark, snapshot_date, churn_window_days, observation_end)
    return _written_snapshots(warehouse_of(spark, root), snaps, run_time, mode, at_risk_only)


def _written_snapshots(w: Warehouse, snaps: DataFrame, run_time, mode: str, at_risk_only: bool = False,
                       *extra_columns: str) -> DataFrame:
    """Training rows of all ``snaps``, after they have replaced those snapshots in the training table."""
    rows = snapshots.training_rows(*w.tables, snaps, run_time, mode=mode, at_risk_only=at_risk_only,
                                   extra_columns=snapshots.WINDOW_COLUMNS)
    days = [r[0] for r in snaps.select("snapshot_date").distinct().collect()]
    return refresh.write_snapshots(w.spark, w.layout, rows, days).select(*snapshots.TRAINING_COLUMNS, *extra_columns)


def churn_training_snapshot(spark: SparkSession, root: str, snapshot_date=SNAPSHOT,
                            churn_window_days: int = CHURN_WINDOW_DAYS, run_time=RUN_TIME) -> DataFrame:
    """Training rows of one snapshot with the original (always 1) label."""
    return _training(spark, root, "original", snapshot_date, churn_window_days, None, run_time)


def forward_label_training_set(spark: SparkSession, root: str, snapshot_date=SNAPSHOT,
                               churn_window_days: int = CHURN_WINDOW_DAYS,
                               observation_end=OBSERVATION_END, run_time=RUN_TIME) -> DataFrame:
    """Training rows whose label is observed after the snapshot (both classes)."""
    return _training(spark, root, "forward", snapshot_date, churn_window_days, observation_end, run_time)


def forward_label_at_risk(spark: SparkSession, root: str, snapshot_date=SNAPSHOT,
                          churn_window_days: int = CHURN_WINDOW_DAYS,
                          observation_end=OBSERVATION_END, run_time=RUN_TIME) -> DataFrame:
    """Forward-labelled rows whose outcome was still open at the snapshot."""
    return _training(spark, root, "forward", snapshot_date, churn_window_days, observation_end, run_time,
                     at_risk_only=True)


def activity_label_training_set(spark: SparkSession, root: str, snapshot_date=SNAPSHOT,
                                churn_window_days: int = CHURN_WINDOW_DAYS, run_time=RUN_TIME) -> DataFrame:
    """Training rows labelled by any order or payment after the expected cycle end."""
    return _training(spark, root, "activity", snapshot_date, churn_window_days, None, run_time)


def backfill_training_snapshots(spark: SparkSession, root: str, run_time=RUN_TIME) -> DataFrame:
    """Original-label training rows of every planned training snapshot, in one job."""
    w = warehouse_of(spark, root)
    snaps = (snapshots.planned_snapshots(w.landing.snapshot_plan, "train")
             .select("snapshot_date", "churn_window_days").distinct()
             .withColumn("observation_end", F.lit(None).cast("date")))
    return _written_snapshots(w, snaps, run_time, "original", False, "churn_window_days")


def backfill_forward_labels(spark: SparkSession, root: str, run_time=RUN_TIME,
                            default_observation_end=OBSERVATION_END) -> DataFrame:
    """Forward-labelled training rows of every planned training snapshot, in one job."""
    return _forward_labels(warehouse_of(spark, root), run_time, default_observation_end)


def _forward_labels(w: Warehouse, run_time=RUN_TIME, default_observation_end=OBSERVATION_END) -> DataFrame:
    snaps = snapshots.planned_snapshots(w.landing.snapshot_plan, "train", default_observation_end)
    return _written_snapshots(w, snaps, run_time, "forward", False, *snapshots.WINDOW_COLUMNS)


def scoring_snapshot(spark: SparkSession, root: str, snapshot_date=SCORING_SNAPSHOT,
                     run_time=RUN_TIME) -> DataFrame:
    """Write the scoring table's partition of one snapshot: every provider's features, unlabelled."""
    return _scoring_snapshot(warehouse_of(spark, root), snapshot_date, run_time)


def _scoring_snapshot(w: Warehouse, snapshot_date, run_time=RUN_TIME) -> DataFrame:
    rows = snapshots.scoring_rows(*w.tables, snapshot_date, run_time)
    return refresh.write_snapshots(w.spark, w.layout, rows, [snapshot_date], "ai_churn_scoring_data")


def served_features(spark: SparkSession, root: str, first=dt.date(2026, 6, 1), last=SCORING_SNAPSHOT) -> DataFrame:
    """Scoring features day by day, each as the run of the following day saw them."""
    w = warehouse_of(spark, root)
    w.load("dim_providers", "fact_payments", "fact_orders")
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    return refresh.serve_features(spark, w.layout, days)


def late_arrival_impact(spark: SparkSession, root: str) -> DataFrame:
    """How each training snapshot changed because of rows that arrived after it was first written."""
    w = warehouse_of(spark, root)
    dim, payments, orders = w.tables
    snaps = (snapshots.planned_snapshots(w.landing.snapshot_plan, "train").select("snapshot_date", "churn_window_days")
             .distinct().withColumn("observation_end", F.lit(None).cast("date")))
    rows = lambda p, o: snapshots.training_rows(dim, p, o, snaps, RUN_TIME, extra_columns=("churn_window_days",))
    first = rows(snapshots.as_loaded(payments, "payment_date"), snapshots.as_loaded(orders, "order_date"))
    return snapshots.version_changes(first, rows(payments, orders), snaps)


def label_status_counts(spark: SparkSession, root: str,
                        default_observation_end=OBSERVATION_END) -> DataFrame:
    """Label statuses per planned snapshot under the original and forward label."""
    landing = load_landing(spark, root)
    w = build(landing)
    snaps = snapshots.planned_snapshots(landing.snapshot_plan, "train")
    return snapshots.label_status_counts(*w.load("dim_providers", "fact_orders"), snaps, default_observation_end)


def churn_rate_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Forward-label churn rate by snapshot and last cycle length."""
    return snapshots.churn_rates(backfill_forward_labels(spark, root))


# ------------------------------------------------------------------ churn model

def _open_outcomes(w: Warehouse) -> DataFrame:
    rows = churn_model.open_outcomes(_forward_labels(w), CHURN_WINDOW_DAYS)
    return stored(rows, "labelled-snapshots")


def churn_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the churn model on all planned snapshots and save it: its folder and feature weights."""
    return _trained_model(warehouse_of(spark, root))


def _trained_model(w: Warehouse) -> DataFrame:
    model, path = churn_model.train(_open_outcomes(w)), new_work_dir(w.spark, "churn-model")
    if model is not None:
        model.save(path)
    rows = [(path, name, weight) for name, weight in churn_model.feature_weights(model)]
    return w.spark.createDataFrame(rows, "model_path string, feature string, weight double")


def churn_scores(spark: SparkSession, root: str, snapshot_date=SCORING_SNAPSHOT, model_path: str | None = None) -> DataFrame:
    """The churn probability of every provider at the scoring snapshot, by a saved model or a new one.

    Training and scoring read the same warehouse, which is loaded once.
    """
    w = warehouse_of(spark, root)
    if model_path is None:
        trained = _trained_model(w).first()
        model_path = trained and trained.model_path
    return churn_model.score(_scoring_snapshot(w, snapshot_date), churn_model.load(model_path))


def churn_model_backtest(spark: SparkSession, root: str, train_until=dt.date(2024, 6, 30),
                         test_from=dt.date(2025, 6, 30), layout: Layout | None = None) -> DataFrame:
    """Predictions for late snapshots by a model of early ones, next to what happened.

    All training labels were known before the first test snapshot. The quality of each test
    snapshot goes to the table ``churn_model_quality`` of ``layout``, by default a new one.
    """
    rows = _open_outcomes(warehouse_of(spark, root))
    model = churn_model.train(rows.where(F.col("snapshot_date") <= F.lit(train_until)))
    scored = stored(churn_model.score(rows.where(F.col("snapshot_date") >= F.lit(test_from)), model, "churn_label"),
                    "backtest")
    with Commit(spark, layout or _scratch_layout(spark, "backtest-quality")) as commit:
        commit.replace(churn_model.quality_by_snapshot(scored), "churn_model_quality")
    return scored


# ------------------------------------------------------------------ lifecycle

def subscription_spells(spark: SparkSession, root: str, grace_days: int = CHURN_WINDOW_DAYS,
                        as_of=AS_OF) -> DataFrame:
    """Continuous subscription spells per provider."""
    return lifecycle.subscription_spells(warehouse_of(spark, root).fact_orders, grace_days, as_of)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of first-order cohorts."""
    w = warehouse_of(spark, root)
    return lifecycle.cohort_retention(*reversed(w.facts))


def cohort_revenue_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue retention of first-order cohorts."""
    w = warehouse_of(spark, root)
    return lifecycle.cohort_revenue_retention(*reversed(w.facts))


def monthly_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue change by new, returning, growing, shrinking and lost providers."""
    return lifecycle.monthly_revenue_bridge(warehouse_of(spark, root).fact_payments)


def dim_providers_history(spark: SparkSession, root: str) -> DataFrame:
    """The subscription cycle that each provider was on, and from when to when."""
    w = warehouse_of(spark, root)
    return lifecycle.provider_history(*w.load("dim_providers", "fact_orders"))


def provider_churn_risk_bands(spark: SparkSession, root: str, snapshot_date=SCORING_SNAPSHOT) -> DataFrame:
    """Providers by how long their subscription has been overdue, for renewal outreach."""
    return lifecycle.churn_risk_bands(scoring_snapshot(spark, root, snapshot_date))


def renewal_calendar(spark: SparkSession, root: str, snapshot_date=SNAPSHOT) -> DataFrame:
    """Current cycles ending per month and cycle length at the snapshot."""
    return lifecycle.renewal_calendar(last_order_as_of(spark, root, snapshot_date), snapshot_date)


def plan_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Cycle-to-cycle transitions between consecutive orders."""
    return lifecycle.plan_transitions(warehouse_of(spark, root).fact_orders)


# ------------------------------------------------------------------ audits

def key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate and orphan keys across staging and warehouse."""
    w = warehouse_of(spark, root)
    return audits.key_audit(*w.load("stg_payments", "stg_orders", "dim_providers", "fact_payments", "fact_orders"))


def amount_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fact payments breaking the accounting identities."""
    return audits.amount_audit(warehouse_of(spark, root).fact_payments)


def resent_payment_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids resent with different values."""
    w = warehouse_of(spark, root)
    return audits.resent_payment_conflicts(*w.load("stg_payments", "fact_payments"))


def resent_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Order ids resent with a different provider, date or type."""
    w = warehouse_of(spark, root)
    return audits.resent_order_conflicts(*w.load("stg_orders", "fact_orders"))


def provider_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Provider ids that differ only by case or surrounding white space."""
    return audits.provider_id_variants(warehouse_of(spark, root).dim_providers)


def order_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order type texts with their cycle mapping and use."""
    return audits.order_type_profile(warehouse_of(spark, root).fact_orders)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of warehouse rows per feed and business month."""
    w = warehouse_of(spark, root)
    return audits.late_arrivals(*w.facts)


# ------------------------------------------------------------------ stored tables

def _scratch_layout(spark: SparkSession, purpose: str) -> Layout:
    return Layout(new_work_dir(spark, purpose))


def table_layout(spark: SparkSession, root: str) -> DataFrame:
    """Create the staging, warehouse, report and training tables in a fresh location
    and describe them; the landed tables are then staged into it."""
    layout = _scratch_layout(spark, "layout")
    created = tables.ensure_tables(spark, layout)
    rows = created.collect()
    refresh.stage_landing(spark, load_landing(spark, root), layout)
    return spark.createDataFrame(rows, created.schema)


def daily_refresh(spark: SparkSession, root: str, as_of=AS_OF, snapshot_date=SNAPSHOT,
                  churn_window_days: int = CHURN_WINDOW_DAYS, run_time=RUN_TIME) -> DataFrame:
    """The scheduled run into a fresh stored layout; row counts of every written table."""
    layout = _scratch_layout(spark, "daily")
    counts = refresh.daily_refresh(spark, load_landing(spark, root), layout, as_of, snapshot_date,
                                   churn_window_days, run_time)
    return spark.createDataFrame(counts.collect(), counts.schema)


def incremental_refresh(spark: SparkSession, root: str, since=dt.date(2026, 7, 1)) -> DataFrame:
    """The scheduled load of what landed from ``since`` on, after one of all that landed before."""
    layout, landing = _scratch_layout(spark, "incremental"), load_landing(spark, root)
    tables.ensure_tables(spark, layout)
    earlier = landing.feed_objects.where(F.col("arrived_at") < F.lit(since))
    refresh.stage_landing(spark, replace(landing, feed_objects=earlier), layout)
    refresh.refresh_warehouse(spark, layout)
    return refresh.incremental_refresh(spark, landing, layout)
