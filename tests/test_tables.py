"""Stored tables: commits that break off, repeated runs, merges, files by name and compaction.

All rows and files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlake import schemas
from churnlake.operators import snapshots
from churnlake.plans import refresh, tables
from churnlake.plans.tables import Commit, Layout, read_stored
from churnlake.session import stored
from churnlake.sources.feeds import CsvLanding, load_landing
from churnlake.streaming import ingest as stream

NOON = dt.datetime(2025, 1, 1, 12)


def payments(spark, ids, day=dt.date(2025, 1, 5), load=NOON):
    rows = [(i, "P_1", day, *[Decimal("1.00")] * 5, load) for i in ids]
    return spark.createDataFrame(rows, schemas.FACT_PAYMENTS)


def ids(spark, layout, table="fact_payments"):
    return sorted(r[0] for r in read_stored(spark, layout, table).select("payment_id").collect())


def test_a_commit_that_breaks_off_changes_nothing(spark, tmp_path):
    layout, days = Layout(str(tmp_path)), [dt.date(2025, 1, 5), dt.date(2025, 2, 5)]
    with Commit(spark, layout) as commit:
        for day in days:
            commit.append(payments(spark, [str(day)], day), "fact_payments")
    with pytest.raises(ZeroDivisionError), Commit(spark, layout) as commit:
        commit.replace_partitions(payments(spark, ["new"]), "fact_payments", ["2025-01-01"])
        commit.append(payments(spark, ["more"]), "fact_payments")
        1 / 0
    assert ids(spark, layout) == [str(d) for d in days]
    with Commit(spark, layout) as commit:
        pass
    late = Commit(spark, layout)
    with Commit(spark, layout) as commit:
        commit.append(payments(spark, ["x"]), "fact_payments")
    with pytest.raises(RuntimeError), late:
        late.append(payments(spark, ["y"]), "fact_payments")
    assert ids(spark, layout) == [*[str(d) for d in days], "x"]


def test_many_snapshots_change_at_once_and_others_stay(spark, tmp_path):
    layout, days = Layout(str(tmp_path)), [dt.date(2025, m, 1) for m in (1, 2, 3)]
    schema = schemas.AI_CHURN_TRAINING
    row = lambda d, who: (who, d, 1, *[None] * 9, NOON, 90, None)
    read = lambda: {(r.provider_id, r.snapshot_date) for r in read_stored(spark, layout, "ai_churn_training_data").collect()}
    refresh.write_snapshots(spark, layout, spark.createDataFrame([row(d, "old") for d in days], schema), days)
    new = refresh.write_snapshots(spark, layout, spark.createDataFrame([row(d, "new") for d in days], schema), days[:1])
    assert {(r.provider_id, r.snapshot_date) for r in new.collect()} == {("new", days[0])}
    refresh.write_snapshots(spark, layout, spark.createDataFrame([row(days[2], "new")], schema), days[1:])
    assert read() == {("new", days[0]), ("new", days[2])}


def test_a_small_merge_reads_few_stored_keys(spark, tmp_path):
    layout = Layout(str(tmp_path))
    for batch in ([f"p{i}" for i in range(500)], ["p7", "p8", "q"]):
        with Commit(spark, layout) as commit:
            added = tables.insert_new(commit, payments(spark, batch), "fact_payments", "payment_id", "payment_keys")
    assert [r.payment_id for r in added.collect()] == ["q"]
    assert len(ids(spark, layout)) == 501 == read_stored(spark, layout, "payment_keys").count()
    keys = read_stored(spark, layout, "payment_keys")
    touched = [r[0] for r in payments(spark, ["p7", "p8", "q"]).select(tables._bucket("payment_id")).collect()]
    files = lambda rows: rows.select("_metadata.file_path").distinct().count()
    assert files(keys.where(F.col("bucket").isin(touched))) <= 4 < 60 < files(keys)


def test_keys_are_stored_from_the_second_load_on(spark, tmp_path):
    layout, stored_keys = Layout(str(tmp_path)), []
    for batch in (["a", "b"], ["b", "c"], ["a", "c", "d"]):
        with Commit(spark, layout) as commit:
            tables.insert_new(commit, payments(spark, batch), "fact_payments", "payment_id", "payment_keys")
        stored_keys.append(sorted(r.payment_id for r in read_stored(spark, layout, "payment_keys").collect()))
    assert stored_keys == [[], ["a", "b", "c"], ["a", "b", "c", "d"]]
    assert sorted(r.payment_id for r in read_stored(spark, layout, "fact_payments").collect()) == ["a", "b", "c", "d"]


def test_compaction_keeps_rows_and_leaves_few_files(spark, tmp_path):
    layout, months = Layout(str(tmp_path)), [dt.date(2025, m, 5) for m in (1, 2)]
    for k in range(12):
        with Commit(spark, layout) as commit:
            commit.append(payments(spark, [f"p{k}", "same", "same"], months[k % 2]), "fact_payments")
    before = Counter(map(tuple, read_stored(spark, layout, "fact_payments").collect()))
    count = lambda: {r.partition.month: r.files for r in tables.partition_files(spark, layout, "fact_payments").collect()}
    assert count() == {1: 6, 2: 6}
    tables.compact(spark, layout, ["fact_payments"])
    assert count() == {1: 1, 2: 1}
    assert Counter(map(tuple, read_stored(spark, layout, "fact_payments").collect())) == before
    files = sorted(read_stored(spark, layout, "fact_payments").inputFiles())
    tables.compact(spark, layout, ["fact_payments"])
    assert sorted(read_stored(spark, layout, "fact_payments").inputFiles()) == files


def test_compaction_waits_for_readers(spark, tmp_path):
    layout = Layout(str(tmp_path))
    def add(*names):
        for name in names:
            with Commit(spark, layout) as commit:
                commit.append(payments(spark, [name]), "fact_payments")
    add("a", "b")
    stream.add_provider_totals(spark, layout)
    add("c")
    tables.compact(spark, layout, ["fact_payments"])
    stream.add_provider_totals(spark, layout)
    tables.compact(spark, layout, ["fact_payments"])
    stream.add_provider_totals(spark, layout)
    assert len(read_stored(spark, layout, "fact_payments").inputFiles()) == 1
    assert stream.current_provider_totals(spark, layout).first().payments_count == 3


def notice(spark, *names, hour=0):
    rows = [(k, "b", n, 1, 1, None, "OBJECT_FINALIZE", NOON + dt.timedelta(hours=hour)) for k, n in enumerate(names)]
    return spark.createDataFrame(rows, schemas.FEED_OBJECTS)


def test_only_named_files_are_opened_whatever_their_names(spark, tmp_path):
    folder, layout = tmp_path / "landing", Layout(str(tmp_path / "tables"))
    (folder / "a [1]").mkdir(parents=True)
    for k, name in enumerate(("_orders.csv", ".orders 2.csv", "a [1]/orders{x}*.csv")):
        (folder / name).write_text(f"provider_id,order_id,order_date,order_type\nP,O{k},2024-01-0{k + 1},cycle_3m\n")
    refresh.stage_landing(spark, CsvLanding(notice(spark, "_orders.csv", ".orders 2.csv"), str(folder)), layout)
    staged = lambda: {r.order_id: r.object_name for r in read_stored(spark, layout, "stg_orders").collect()}
    assert staged() == {"O0": "_orders.csv", "O1": ".orders 2.csv"}
    # Files of earlier runs are not opened again, so this one may have become unreadable.
    (folder / "_orders.csv").write_bytes(b"\x00 made up for the test")
    again = notice(spark, "_orders.csv", "a [1]/orders{x}*.csv", "gone_orders.csv", hour=1)
    landing = CsvLanding(again, str(folder))
    one = landing.of_objects(again.where("object_name LIKE 'a%'"))
    assert len(one.order_feed.inputFiles()) == 1
    refresh.stage_landing(spark, landing, layout)
    assert staged() == {"O0": "_orders.csv", "O1": ".orders 2.csv", "O2": "a [1]/orders{x}*.csv"}


def test_a_replayed_batch_adds_nothing(spark, tiny, tmp_path):
    landing, layout = load_landing(spark, tiny), Layout(str(tmp_path))
    handler = stream.NotificationBatch((landing.payment_feed, landing.order_feed), layout, "s", merge_warehouse=True,
                                       provider_totals=True)
    counts = []
    for batch_id in (0, 0, 1):
        handler(landing.feed_objects, batch_id)
        counts.append([read_stored(spark, layout, t).count() for t in ("stg_payments", "fact_orders", "quarantine_rows")]
                      + [stream.current_provider_totals(spark, layout).agg(F.sum("payments_count")).first()[0]])
    assert counts[0] == counts[1] == counts[2] and min(counts[0]) > 0
    rejected = read_stored(spark, layout, "feed_rejections").agg(F.sum("rows")).first()[0]
    assert counts[0][2] == rejected


def test_rows_stored_by_a_column_are_read_one_value_at_a_time(spark):
    rows = stored(spark.range(12).selectExpr("id", "id % 3 AS part"), "parts", "part")
    one = rows.where("part = 1")
    assert "PartitionFilters: [isnotnull(part" in one._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in one.collect()) == [1, 4, 7, 10]


def test_payment_windows_shuffle_payments_once(spark):
    payments = spark.createDataFrame(
        [("P", dt.date(2025, 9, 1), 2, 1), ("P", dt.date(2025, 9, 1), 3, None), ("P", dt.date(2025, 1, 1), 9, 9)],
        "provider_id string, payment_date date, total_amount int, profit_amount int").selectExpr(
        "provider_id", "payment_date", "CAST(total_amount AS DECIMAL(18,2)) total_amount",
        "CAST(profit_amount AS DECIMAL(18,2)) profit_amount")
    dates = snapshots.snapshot_list(spark, dt.date(2025, 9, 30)).select("snapshot_date")
    sums = snapshots.payment_window_sums(payments, dates)
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(provider_id") == 1
    row = sums.first()
    assert (row.total_revenue, row.avg_profit, row.num_payments) == (5, 1, 2)


def test_served_features_have_a_row_for_each_date_only_after_all_shuffles(spark):
    day = dt.date
    dim = spark.createDataFrame([("P", NOON), ("Q", dt.datetime(2025, 1, 9))], schemas.DIM_PROVIDERS)
    paid = [("P", day(2025, 1, 3), day(2025, 1, 3), Decimal(5), Decimal(1), 1, 1),
            ("P", day(2025, 1, 2), day(2025, 1, 5), Decimal(7), None, 0, 2)]
    ordered = [("P", day(2024, 1, 1), day(2024, 1, 1), "a", 1, NOON, "O1", 3),
               ("P", day(2025, 1, 1), day(2025, 1, 5), None, 2, NOON, "O2", 6)]
    rows = snapshots.served_rows(dim, spark.createDataFrame(paid, schemas.PAYMENT_DAYS),
                                 spark.createDataFrame(ordered, schemas.ORDER_DAYS), [day(2025, 1, 4), day(2025, 1, 5)])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "snapshot_date" in line]
    found = {(r.provider_id, r.snapshot_date.day): (
        r.last_order_date, r.total_revenue_last_90d, r.avg_profit_last_90d, r.num_payments_last_90d,
        r.total_orders_last_180d, r.distinct_order_types_last_180d) for r in rows.collect()}
    assert found == {("P", 4): (day(2024, 1, 1), 5, 1, 1, 0, 0), ("P", 5): (day(2025, 1, 1), 12, 1, 3, 2, 0)}
