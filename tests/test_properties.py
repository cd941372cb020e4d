"""Laws the jobs must obey on the landed test tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from churnlake import jobs
from churnlake.operators import reports, snapshots
from churnlake.plans import refresh
from churnlake.plans.tables import Layout, read_stored
from churnlake.sources.feeds import load_landing
from tests.compare import diff, spark_rows


def test_backfill_equals_single_runs(spark, tiny):
    back = jobs.backfill_training_snapshots(spark, tiny)
    for s in (dt.date(2023, 6, 30), dt.date(2024, 12, 31), dt.date(2025, 9, 30)):
        single = jobs.churn_training_snapshot(spark, tiny, snapshot_date=s)
        part = back.where((F.col("snapshot_date") == F.lit(s)) & (F.col("churn_window_days") == 90)) \
            .drop("churn_window_days")
        assert diff(spark_rows(part), spark_rows(single)) == "", s


def test_forward_backfill_equals_single_runs(spark, tiny):
    back = jobs.backfill_forward_labels(spark, tiny)
    s = dt.date(2024, 6, 30)
    single = jobs.forward_label_training_set(spark, tiny, snapshot_date=s, observation_end=dt.date(2026, 6, 30))
    part = back.where(F.col("snapshot_date") == F.lit(s)).drop("churn_window_days", "observation_end")
    assert diff(spark_rows(part), spark_rows(single)) == ""


def test_original_label_is_never_zero_and_forward_has_both(spark, tiny):
    labels = {r[0] for r in jobs.churn_training_snapshot(spark, tiny).select("churn_label").distinct().collect()}
    assert labels <= {1}
    forward = {r[0] for r in jobs.backfill_forward_labels(spark, tiny).select("churn_label").distinct().collect()}
    assert forward == {0, 1}


def test_rows_after_snapshot_change_no_features(spark, tiny):
    w = jobs.warehouse_of(spark, tiny)
    s = dt.date(2024, 3, 31)
    fenced = w.fact_payments.where(F.col("payment_date") <= F.lit(s))
    a = snapshots.payment_window_features(w.fact_payments, s)
    b = snapshots.payment_window_features(fenced, s)
    assert diff(spark_rows(a), spark_rows(b)) == ""


def test_segmentation_revenue_reconciles_with_fact(spark, tiny):
    row = jobs.revenue_reconciliation(spark, tiny).first()
    assert row["fact_revenue"] == row["segmentation_revenue"]


def test_daily_refresh_is_idempotent_and_matches_in_memory(spark, tiny, tmp_path):
    layout = Layout(str(tmp_path / "warehouse"))
    landing = load_landing(spark, tiny)
    args = (jobs.AS_OF, jobs.SNAPSHOT, 90, jobs.RUN_TIME)
    first = {r[0]: r[1] for r in refresh.daily_refresh(spark, landing, layout, *args).collect()}
    second = {r[0]: r[1] for r in refresh.daily_refresh(spark, landing, layout, *args).collect()}
    assert first == second
    assert first["fact_payments"] == jobs.load_fact_payments(spark, tiny).count()
    assert first["stg_payments"] == jobs.stage_payments(spark, tiny).count()
    stored = read_stored(spark, layout, "fact_orders")
    assert diff(spark_rows(stored), spark_rows(jobs.load_fact_orders(spark, tiny))) == ""


def _seen(facts, snapshot):
    return facts.where(F.col("dw_load_timestamp") < F.date_add(F.lit(snapshot), 2).cast("timestamp"))


def test_late_arrival_impact_equals_two_single_runs(spark, tiny):
    dim, payments, orders = jobs.warehouse_of(spark, tiny).tables
    found = {(r.snapshot_date, r.churn_window_days): r for r in jobs.late_arrival_impact(spark, tiny).collect()}
    assert any(r.changed_rows for r in found.values())
    for day in (dt.date(2023, 6, 30), dt.date(2024, 3, 31), dt.date(2025, 9, 30)):
        snaps = snapshots.snapshot_list(spark, day, 90)
        first, rebuilt = ({r.provider_id: r for r in snapshots.training_rows(dim, p, o, snaps, jobs.RUN_TIME).collect()}
                          for p, o in ((_seen(payments, day), _seen(orders, day)), (payments, orders)))
        both = first.keys() & rebuilt.keys()
        revenue = lambda rows: sum(r.total_revenue_last_90d for r in rows.values())
        assert tuple(found[day, 90])[2:] == (
            len(first), len(rebuilt), len(rebuilt.keys() - both), len(first.keys() - both),
            sum(first[k] != rebuilt[k] for k in both), revenue(first), revenue(rebuilt)), day


def test_served_features_equal_full_runs_of_each_day(spark, tiny, tmp_path):
    dim, payments, orders = jobs.warehouse_of(spark, tiny).tables
    first, last = dt.date(2025, 3, 30), dt.date(2025, 4, 2)
    served = jobs.served_features(spark, tiny, first, last)
    for day in (first, last):
        full = snapshots.scoring_rows(_seen(dim, day), _seen(payments, day), _seen(orders, day), day, jobs.RUN_TIME)
        part = served.where(F.col("snapshot_date") == F.lit(day))
        assert diff(spark_rows(part), spark_rows(full.drop("feature_generation_timestamp"))) == "", day


def test_served_features_stay_when_facts_are_added_later(spark, tiny, tmp_path):
    landing, layout = load_landing(spark, tiny), Layout(str(tmp_path))
    days = [dt.date(2026, 1, 10), dt.date(2026, 6, 29)]
    found = []
    for objects in (landing.feed_objects.where("arrived_at < '2026-01-12'"), landing.feed_objects):
        refresh.stage_landing(spark, replace(landing, feed_objects=objects), layout)
        refresh.refresh_warehouse(spark, layout)
        found.append(spark_rows(refresh.serve_features(spark, layout, days).where(F.col("snapshot_date") == F.lit(days[0]))))
    assert diff(*found) == ""


def test_trailing_year_counts_each_provider_once(spark, tiny):
    payments, orders = jobs.warehouse_of(spark, tiny).facts
    months = {(r.provider_id, r.month) for r in reports.monthly_provider_payments(payments).collect()}
    active = [(r.cycle_months, r.month, r.provider_id) for r in reports.monthly_provider_cycle(orders).collect()
              if r.cycle_months > 0 and (r.provider_id, r.month) in months]
    index = lambda d: d.year * 12 + d.month
    found = jobs.trailing_year_providers(spark, tiny).collect()
    assert {(r.cycle_months, r.month) for r in found} == {a[:2] for a in active}
    for r in found:
        span = [p for c, m, p in active if c == r.cycle_months and 0 <= index(r.month) - index(m) < 12]
        assert r.provider_months == len(span) and abs(r.providers_12m - len(set(span))) <= 0.05 * len(set(span))


def test_plans_have_no_python_udf_or_cartesian_product(spark, tiny):
    for name in ("provider_segmentation", "backfill_forward_labels", "subscription_spells", "stage_payments"):
        plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name


def test_scan_prunes_columns(spark, tiny):
    plan = jobs.route_objects(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<arrival_id:bigint,object_name:string,generation:bigint,arrived_at:timestamp>" in plan
