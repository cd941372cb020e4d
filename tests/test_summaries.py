"""Dashboard texts, revenue quantiles, label counts and the table layout, over small rows made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnlake.operators import approx, metrics, snapshots
from churnlake.plans.tables import TABLES, Layout, ensure_tables, read_stored

DAY = dt.date(2025, 1, 31)
END = dt.date(2025, 6, 30)


def test_dashboard_text(spark):
    rows = spark.sql("""SELECT CAST(c AS BIGINT) AS current_cycle_months, CAST(r AS DECIMAL(38,2)) AS revenue_total,
        CAST(k AS DECIMAL(38,2)) AS total_cost_to_serve, CAST(p AS DECIMAL(38,2)) AS profit_total,
        CAST(m AS DECIMAL(38,9)) AS profit_margin
        FROM VALUES (3, '769.53', '1234567.5', '-1234.5', '0.380920822'), (NULL, '0', '-0.4', NULL, NULL) AS t(c, r, k, p, m)""")
    assert [tuple(r) for r in metrics.formatted_segment_kpis(rows).collect()] == [
        (3, "$770", "$1,234,568", "-$1,235", "38.1%"), (None, "$0", "$0", None, None)]


def test_revenue_quantiles_lie_near_their_rank(spark):
    rows = spark.range(2000).selectExpr("IF(id < 1000, CAST(id AS DECIMAL(38,2)), NULL) AS revenue_total")
    found = approx.revenue_quantiles(rows).collect()
    assert [r["quantile"] for r in found] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    assert all(r.providers == 1000 and abs(r.revenue - 1000 * r["quantile"]) <= 10 for r in found)


def test_label_counts_add_up_to_all_providers(spark):
    load = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([
        ("renewed", "a", dt.date(2024, 10, 1), "cycle_3m", 3, load), ("renewed", "b", dt.date(2025, 2, 10), "cycle_3m", 3, load),
        ("lapsed", "c", dt.date(2024, 10, 1), "cycle_3m", 3, load), ("open", "d", dt.date(2025, 1, 20), "cycle_9m", 9, load)],
        "provider_id string, order_id string, order_date date, order_type string, "
        "subscription_cycle_months long, dw_load_timestamp timestamp")
    dim = spark.createDataFrame([(p,) for p in ("renewed", "lapsed", "open", "silent")], "provider_id string")
    found = snapshots.label_status_counts(dim, orders, snapshots.snapshot_list(spark, DAY, 90, None), END).collect()
    assert {r.observation_end for r in found} == {END}
    counts = {(r.label_kind, r.status): r.providers for r in found}
    assert counts == {("original", "censored"): 3, ("original", "no_order"): 1, ("forward", "renewed"): 1,
                      ("forward", "churned"): 1, ("forward", "censored"): 1, ("forward", "no_order"): 1}


def test_churn_rates(spark):
    rows = spark.createDataFrame([(DAY, 90, END, months, label) for months, label in
                                  ((3, 1), (3, 0), (3, 0), (6, 1), (None, 0))],
                                 "snapshot_date date, churn_window_days int, observation_end date, "
                                 "last_cycle_months long, churn_label long")
    found = {r.last_cycle_months: (r.labelled, r.churned, r.churn_rate) for r in snapshots.churn_rates(rows).collect()}
    assert found == {3: (3, 1, Decimal("0.333333333")), 6: (1, 1, Decimal(1)), None: (1, 0, Decimal(0))}


def test_missing_tables_are_created_once(spark, tmp_path):
    layout = Layout(str(tmp_path))
    first, second = ensure_tables(spark, layout).collect(), ensure_tables(spark, layout).collect()
    assert len(first) == len(TABLES) and all(r.created for r in first) and not any(r.created for r in second)
    facts = next(r for r in first if r.table_name == "fact_payments")
    assert (facts.layer, facts.partition_column) == ("dwh", "payment_month")
    assert read_stored(spark, layout, "fact_payments").collect() == []
