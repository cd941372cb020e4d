"""Parsing, display and training-writer cases over small rows made up here."""

from __future__ import annotations

import datetime as dt


from churnlake.functions import expressions as ex
from churnlake.operators import audits, ingest, snapshots
from churnlake.sources.feeds import read_csv_landing, read_feed_csv

DAY = dt.date(2025, 1, 31)
ORDERS = ("provider_id string, order_id string, order_date date, order_type string, "
          "subscription_cycle_months long, dw_load_timestamp timestamp")


def test_amounts_and_dates_that_end_in_a_line_break_are_bad(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",), ("12.5\r",), ("-3",)], "t string")
    assert [r[0] for r in rows.select(ex.amount_is_bad("t")).collect()] == [False, True, True, False]
    dates = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",)], "t string")
    assert [r[0] for r in dates.select(ex.parse_iso_date("t")).collect()] == [dt.date(2024, 1, 2), None]


def test_percentages_round_once(spark):
    ratios = spark.sql("SELECT CAST(r AS DECIMAL(38,9)) AS r FROM VALUES ('0.380499999'), ('0.3805'), ('-0.0005') AS t(r)")
    assert [r[0] for r in ratios.select(ex.format_percent("r")).collect()] == ["38.0%", "38.1%", "-0.1%"]


def test_unicode_white_space_around_ids(spark):
    dim = spark.createDataFrame([("P_1",), ("p_1\u0085",), (" P_1",), ("P_2",), ("\ufeffP_2",)], "provider_id string")
    found = audits.provider_id_variants(dim).collect()
    assert [(r.normalized_id, r.variant_count) for r in found] == [("P_1", 3)]


def test_forward_labels_need_a_closed_window(spark):
    load = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([
        ("renewed", "a", dt.date(2024, 10, 1), "cycle_3m", 3, load), ("renewed", "b", dt.date(2025, 2, 10), "cycle_3m", 3, load),
        ("lapsed", "c", dt.date(2024, 10, 1), "cycle_3m", 3, load), ("open", "d", dt.date(2025, 1, 20), "cycle_9m", 9, load)], ORDERS)
    label = lambda end: {r.provider_id: r.status for r in snapshots.labelled_anchors(
        orders, None, snapshots.snapshot_list(spark, DAY, 90, end), "forward").collect()}
    assert label(dt.date(2025, 6, 30)) == {"renewed": "renewed", "lapsed": "churned", "open": "censored"}
    assert set(label(None).values()) == {"censored"}


def test_csv_object_names_are_decoded(spark, tmp_path):
    folder = tmp_path / "a b"
    folder.mkdir()
    (folder / "orders+1 x.csv").write_text("provider_id,order_id,order_date,order_type\nP,O,2024-01-01,cycle_3m\n")
    rows = read_feed_csv(spark, str(tmp_path), "orders", str(tmp_path)).collect()
    assert [(r.order_id, r.object_name) for r in rows] == [("O", "a b/orders+1 x.csv")]


def test_files_of_the_other_feed_are_never_opened(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("provider_id,order_id,order_date,order_type\nP,O,2024-01-01,\"a\nb\"\n")
    (tmp_path / "notes.csv.gz").write_bytes(b"made up for the test: not a gzip file")
    names = spark.createDataFrame([("orders.csv",), ("notes.csv.gz",), ("gone_orders.csv",)], "object_name string")
    landing = read_csv_landing(spark, str(tmp_path), names)
    assert [(r.order_id, r.order_type) for r in landing.order_feed.collect()] == [("O", "a\nb")]
    assert landing.payment_feed.collect() == []


def test_resent_payments_are_compared_in_one_pass(spark):
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    staged = [("once", day, 1, "a"), ("same", day, 2, "a"), ("same", day, 2, "b"),
              ("moved", day, 3, "a"), ("moved", other, 3, "b"), ("moved", other, 3, "b"), ("blank", day, None, "a"),
              ("blank", day, 4, "a")]
    rows = [(i, "p", d, None, None, t, None, None, dt.datetime(2025, 2, 1), o) for i, d, t, o in staged]
    staging = spark.createDataFrame(rows, "payment_id string, provider_id string, payment_date date, copay_amount int, "
                                          "insurance_amount int, total_amount int, cost_amount int, profit_amount int, "
                                          "load_timestamp timestamp, object_name string")
    facts = spark.createDataFrame([("moved", 3)], "payment_id string, total_amount int")
    found = audits.resent_payment_conflicts(staging, facts)
    assert {(r.payment_id, r.copies, r.versions, r.objects, r.date_changed, r.total_changed, r.kept_total_amount)
            for r in found.collect()} == {("moved", 3, 2, 2, True, False, 3), ("blank", 2, 2, 1, False, True, None)}
    # The staging log is read to find ids staged again, and once more for their rows.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 3
