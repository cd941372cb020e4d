"""Reading landed CSV files by position into the feed shape. The file content is made
up for the test."""

from __future__ import annotations

from churnlake.sources.feeds import csv_records, read_csv_landing, read_feed_csv

ORDERS_CSV = (
    "provider_id,order_id,order_date,order_type\n"
    "P_1,O_1,2024-01-01,cycle_3m\n"
    "P_2,O_2,2024-01-02\n"
    "P_3,O_3,2024-01-03,cycle_6m,extra\n"
    "P_4,O_4,2024-01-04,\n"
    '"P_5","O_5","2024-01-05","a ""q"" b"\n'
)


def test_csv_reader_binds_by_position_and_flags_field_count(spark, tmp_path):
    landing = tmp_path / "landing"
    folder = landing / "hub" / "2024" / "01"
    folder.mkdir(parents=True)
    (folder / "orders_1.csv").write_text(ORDERS_CSV)
    df = read_feed_csv(spark, str(landing), "orders", landing_root=str(landing))
    assert df.columns == ["provider_id", "order_id", "order_date", "order_type", "object_name",
                          "corrupt_record"]
    rows = {r["provider_id"]: r for r in df.collect()}
    assert len(rows) == 5
    assert rows["P_1"]["object_name"] == "hub/2024/01/orders_1.csv"
    assert rows["P_1"]["corrupt_record"] is None
    assert rows["P_2"]["corrupt_record"] is not None and rows["P_2"]["order_type"] is None
    assert rows["P_3"]["corrupt_record"] is not None
    assert rows["P_4"]["corrupt_record"] is None and rows["P_4"]["order_type"] is None
    assert rows["P_5"]["order_type"] == 'a "q" b'


def test_records_end_outside_of_quotes_only():
    lines = ['a,b\n', '\n', '1,"x\n', '\n', '""y"" z",2\r\n', 'un"quoted,3\n', '"",""\n', '"never closed\n', "end"]
    assert list(csv_records(lines)) == ["a,b", '1,"x\n\n""y"" z",2', 'un"quoted,3', '"",""', '"never closed\nend']


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    names = [f"orders_{k}.csv" for k in range(40)]
    for name in names:
        (tmp_path / name).write_text(ORDERS_CSV)
    feed = read_csv_landing(spark, str(tmp_path), spark.createDataFrame([(n,) for n in names], "object_name string")).order_feed
    assert len(feed.inputFiles()) <= spark.sparkContext.defaultParallelism
    columns = ["provider_id", "order_id", "order_date", "order_type", "object_name", "corrupt_record"]
    expected = read_feed_csv(spark, str(tmp_path), "orders", str(tmp_path))
    assert sorted(feed.select(columns).collect(), key=str) == sorted(expected.select(columns).collect(), key=str)
