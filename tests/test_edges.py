"""Hand-built edge cases: parsing, rounding, routing, whole-file rejection, merges,
ties, windows, labels and snapshot partitions. Every input row here is made up for
the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from churnlake.functions import expressions as X
from churnlake.operators import ingest, metrics, reports, snapshots, warehouse
from churnlake.plans import refresh, tables
from churnlake.schemas import FEED_OBJECTS, ORDER_FEED, PAYMENT_FEED

D = dt.date
TS = dt.datetime(2025, 1, 1)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_money_rounds_half_away_from_zero(spark):
    cases = {"12.46999999999997": Decimal("12.47"), "1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"),
             "312.0": Decimal("312.00"), "0.0049999999999999999999": Decimal("0.00")}
    for text, want in cases.items():
        assert _one(spark, X.to_money, text) == want, text
    assert _one(spark, X.to_money, None) is None


def test_amount_checks(spark):
    bad = ["1,250.00", "N/A", "", ".5", "5.", "+5", "1e5", "10000000000000000", "-10000000000000000.00"]
    good = ["1", "-0.5", "272.46999999999997", "9999999999999999.99"]
    for text in bad:
        assert _one(spark, X.amount_is_bad, text) is True, text
    for text in good:
        assert _one(spark, X.amount_is_bad, text) is False, text
    assert _one(spark, X.amount_is_bad, None) is False


def test_dates_must_be_exact_and_real(spark):
    assert _one(spark, X.parse_iso_date, "2024-02-29") == D(2024, 2, 29)
    for text in ["2024-01", "20240105", "2024-02-30", "2024-1-05", " 2024-01-05", None]:
        assert _one(spark, X.parse_iso_date, text) is None, text


def test_cycle_text(spark):
    cases = {"cycle_6m": 6, "x_13m": 3, "x_12m": 0, "X_3M": 0, "9m_3m": 3, None: 0, "CYCLE_6M": 0}
    for text, want in cases.items():
        assert _one(spark, X.cycle_months, text) == want, text


def test_month_end_clamp(spark):
    df = spark.createDataFrame([(D(2024, 5, 31), 6), (D(2024, 11, 30), 3), (D(2025, 2, 28), 3)], "d date, m long")
    got = [r[0] for r in df.select(X.cycle_end("d", "m")).collect()]
    assert got == [D(2024, 11, 30), D(2025, 2, 28), D(2025, 5, 28)]


def test_routing(spark):
    names = ["a/ORDERS_1.csv", "payments/orders.csv", "notes.csv", "x/payments-fix/orders_1.csv", "", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(X.route_entity("n")).collect()]
    assert got == ["orders", "payments", None, "payments", None, None]


def test_ratio_of_sums_and_display(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("2.00")), (Decimal("1.00"), Decimal("8.00"))],
                               "p decimal(28,2), r decimal(28,2)")
    row = df.agg(F.sum("p").alias("p"), F.sum("r").alias("r")).select(X.ratio9("p", "r")).first()[0]
    assert row == Decimal("0.200000000")
    assert _one(spark, X.format_money, Decimal("769.53"), "decimal(28,2)") == "$770"
    assert _one(spark, X.format_money, Decimal("-1234.50"), "decimal(28,2)") == "-$1,235"
    assert _one(spark, X.format_percent, Decimal("0.380920822"), "decimal(38,9)") == "38.1%"
    assert _one(spark, X.format_percent, Decimal("0.05"), "decimal(38,9)") == "5.0%"
    zero = spark.createDataFrame([(Decimal("10.00"), Decimal("0.00"))], "p decimal(28,2), r decimal(28,2)")
    assert zero.select(X.ratio9("p", "r")).first()[0] is None


def _landing(spark, notes, pays, ords):
    objects = spark.createDataFrame(notes, FEED_OBJECTS)
    payment_feed = spark.createDataFrame(pays, PAYMENT_FEED)
    order_feed = spark.createDataFrame(ords, ORDER_FEED)
    return objects, payment_feed, order_feed


def _note(i, name, when):
    return (i, "landing", name, i, 10, "text/csv", "OBJECT_FINALIZE", when)


def test_bad_file_is_rejected_whole_and_good_file_loads(spark):
    t1, t2 = dt.datetime(2025, 1, 2, 1), dt.datetime(2025, 1, 3, 1)
    notes = [_note(1, "in/payments_good.csv", t1), _note(2, "in/payments_bad.csv", t1),
             _note(3, "in/payments_good.csv", t2), _note(4, "in/notes.csv", t1),
             _note(5, "in/orders_empty.csv", t1)]
    row = ("PM_1", "P_1", "2025-01-01", "1.005", "2", "3.005", "1", "2.005")
    pays = [row + ("in/payments_good.csv", None), row + ("in/payments_good.csv", None),
            ("PM_2", "P_1", "2024-01", "1", "1", "2", "1", "1", "in/payments_bad.csv", None),
            ("PM_3", "P_1", "2024-01-05", "1", "1", "2", "1", "1", "in/payments_bad.csv", None)]
    objects, pf, of = _landing(spark, notes, pays, [])
    verdicts = ingest.object_verdicts(objects, pf, of)
    by_name = {r["object_name"]: r for r in verdicts.collect()}
    assert by_name["in/payments_good.csv"]["status"] == "loaded"
    assert by_name["in/payments_good.csv"]["notifications"] == 2
    assert by_name["in/payments_bad.csv"]["status"] == "rejected"
    assert by_name["in/payments_bad.csv"]["reason"] == "bad_date"
    assert by_name["in/payments_bad.csv"]["bad_rows"] == 1
    assert by_name["in/notes.csv"]["status"] == "skipped"
    assert by_name["in/orders_empty.csv"]["status"] == "empty"
    staged = ingest.stage_payments(pf, verdicts).collect()
    assert len(staged) == 2  # repeats inside one file are kept in staging
    assert staged[0]["copay_amount"] == Decimal("1.01") and staged[0]["load_timestamp"] == t1
    actions = {r["arrival_id"]: r["action"] for r in ingest.handle_notifications(objects, verdicts).collect()}
    assert actions == {1: "loaded", 2: "rejected", 3: "repeat", 4: "skipped", 5: "empty"}


def test_other_feed_rows_fail_field_count(spark):
    t1 = dt.datetime(2025, 1, 2, 1)
    notes = [_note(1, "in/payments_1.csv", t1)]
    ords = [("P_1", "O_1", "2025-01-01", "cycle_3m", "in/payments_1.csv", None)]
    objects, pf, of = _landing(spark, notes, [], ords)
    v = ingest.object_verdicts(objects, pf, of).first()
    assert (v["status"], v["reason"], v["rows"], v["bad_rows"]) == ("rejected", "field_count", 1, 1)


def _staged_orders(spark, rows):
    return spark.createDataFrame(
        rows, "provider_id string, order_id string, order_date date, order_type string, "
              "subscription_cycle_months long, load_timestamp timestamp, object_name string")


def test_merge_keeps_first_version_and_parity_mode_keeps_repeats(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    stg = _staged_orders(spark, [
        ("P_1", "O_1", D(2024, 1, 1), "cycle_3m", 3, t1, "a.csv"),
        ("P_1", "O_1", D(2024, 1, 1), "cycle_3m", 3, t1, "a.csv"),
        ("P_1", "O_1", D(2024, 6, 1), "cycle_6m", 6, t2, "b.csv"),
    ])
    facts = warehouse.fact_orders(stg).collect()
    assert len(facts) == 1 and facts[0]["order_date"] == D(2024, 1, 1)
    assert warehouse.fact_orders_keep_duplicates(stg).count() == 2


def _fact_orders(spark, rows):
    return spark.createDataFrame(
        rows, "order_id string, provider_id string, order_date date, order_type string, "
              "subscription_cycle_months long, dw_load_timestamp timestamp")


def test_tie_goes_to_greater_order_id(spark):
    fo = _fact_orders(spark, [("O_1", "P_1", D(2025, 1, 1), "cycle_3m", 3, TS),
                              ("O_2", "P_1", D(2025, 1, 1), "cycle_6m", 6, TS)])
    assert reports.current_cycle(fo).first()["current_cycle_months"] == 6
    monthly = reports.monthly_provider_cycle(fo).first()
    assert (monthly["order_id"], monthly["cycle_months"], monthly["orders"]) == ("O_2", 6, 2)


def _fact_payments(spark, rows):
    return spark.createDataFrame(
        [(f"PM_{i}", p, d, None, None, Decimal(t), None, Decimal(pr) if pr is not None else None, TS)
         for i, (p, d, t, pr) in enumerate(rows)],
        "payment_id string, provider_id string, payment_date date, copay_amount decimal(18,2), "
        "insurance_amount decimal(18,2), total_amount decimal(18,2), cost_amount decimal(18,2), "
        "profit_amount decimal(18,2), dw_load_timestamp timestamp")


def test_ninety_day_window_edges(spark):
    fp = _fact_payments(spark, [("P_1", D(2025, 7, 2), "10", "1"), ("P_1", D(2025, 7, 3), "20", "2"),
                                ("P_1", D(2025, 9, 30), "30", "3"), ("P_1", D(2025, 10, 1), "40", "4")])
    row = snapshots.payment_window_features(fp, D(2025, 9, 30)).first()
    assert row["total_revenue"] == Decimal("50.00") and row["num_payments"] == 2
    assert row["avg_profit"] == Decimal("2.500000000")
    snaps = spark.createDataFrame([(D(2025, 9, 30),)], "snapshot_date date")
    multi = snapshots.payment_window_sums(fp, snaps).first()
    assert multi["total_revenue"] == Decimal("50.00") and multi["num_payments"] == 2


def test_original_label_censoring_edge_and_forward_label(spark):
    dim = spark.createDataFrame([("P_1", TS), ("P_2", TS), ("P_3", TS), ("P_4", TS)],
                                "provider_id string, dw_load_timestamp timestamp")
    fo = _fact_orders(spark, [
        ("O_1", "P_1", D(2025, 4, 2), "cycle_3m", 3, TS),   # E = 07-02, E+90 = 09-30: labelled
        ("O_2", "P_2", D(2025, 4, 3), "cycle_3m", 3, TS),   # E+90 = 10-01 > S: censored
        ("O_3", "P_3", D(2025, 6, 1), "cycle_3m", 3, TS),   # forward: renews on 11-30
        ("O_4", "P_3", D(2025, 11, 30), "cycle_3m", 3, TS),
        ("O_5", "P_4", D(2025, 6, 1), "cycle_3m", 3, TS),   # forward: renews on 12-01, too late
        ("O_6", "P_4", D(2025, 12, 1), "cycle_3m", 3, TS),
    ])
    labels = {r["provider_id"]: (r["status"], r["churn_label"])
              for r in snapshots.churn_labels(dim, fo, D(2025, 9, 30)).collect()}
    assert labels["P_1"] == ("churned", 1)
    assert labels["P_2"] == ("censored", None)
    fp = _fact_payments(spark, [])
    snaps = snapshots.snapshot_list(spark, D(2025, 9, 30), 90, D(2025, 12, 31))
    rows = {r["provider_id"]: r["churn_label"] for r in
            snapshots.training_rows(dim, fp, fo, snaps, TS, mode="forward").collect()}
    assert rows["P_3"] == 0 and rows["P_4"] == 1


def test_segment_margin_is_ratio_of_sums(spark):
    seg = spark.createDataFrame(
        [("P_1", 3, Decimal("2.00"), Decimal("1.00"), Decimal("1.00"), 1, 1),
         ("P_2", 3, Decimal("8.00"), Decimal("7.00"), Decimal("1.00"), 1, 1)],
        "provider_id string, current_cycle_months long, revenue_total decimal(28,2), "
        "total_cost_to_serve decimal(28,2), profit_total decimal(28,2), payments_count long, orders_count long")
    row = metrics.segment_metrics(seg, by=["current_cycle_months"]).first()
    assert row["profit_margin"] == Decimal("0.200000000") and row["providers"] == 2


def test_empty_snapshot_replaces_old_rows(spark, tmp_path):
    layout = tables.Layout(str(tmp_path / "wh"))
    schema = tables.TABLES["ai_churn_training_data"].schema
    row = ("P_1", D(2025, 9, 30), 1, None, None, None, None, Decimal("0"), Decimal("0"), 0, 0, 0, TS, 90, None)
    other = ("P_1", D(2025, 8, 31), *row[2:])
    refresh.write_snapshots(spark, layout, spark.createDataFrame([row], schema), [D(2025, 9, 30)])
    refresh.write_snapshots(spark, layout, spark.createDataFrame([other], schema), [D(2025, 8, 31)])
    refresh.write_snapshots(spark, layout, spark.createDataFrame([], schema), [D(2025, 9, 30)])
    left = tables.read_stored(spark, layout, "ai_churn_training_data").collect()
    assert [r["snapshot_date"] for r in left] == [D(2025, 8, 31)]
