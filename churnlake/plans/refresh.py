"""The scheduled run against stored tables: ingest, merge, rebuild, snapshot.

Each step is one commit, so a run that breaks off leaves every table as the last finished step
left it, and is simply run again:

* staging takes only objects that no earlier run has handled, whatever became of them;
* warehouse merges read only what was staged since the last merge, and are insert-only;
* reports are rebuilt in full;
* training snapshots replace exactly their own partitions, however many at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.expressions import route_entity
from churnlake.operators import ingest, reports, snapshots, warehouse
from churnlake.plans import tables
from churnlake.plans.tables import Commit, Layout, insert_new, read_stored
from churnlake.session import concurrently, stored
from churnlake.sources.feeds import CsvLanding, Landing

# Of each warehouse table: what it merges, the merge, its key and the table of stored keys.
MERGES = {
    "fact_payments": (("stg_payments",), warehouse.fact_payments, "payment_id", "payment_keys"),
    "fact_orders": (("stg_orders",), warehouse.fact_orders, "order_id", "order_keys"),
    "dim_providers": (("stg_payments", "stg_orders"), warehouse.dim_providers, "provider_id", None),
}


def stage_objects(commit: Commit, landing: Landing | CsvLanding, only: str | None = None) -> DataFrame:
    """Validate and stage every landed object that was not handled before; returns their verdicts.

    Rejected objects are recorded with their reason, and their raw rows are kept in quarantine.
    Only the rows of new objects are read. ``only`` limits the run to one feed.
    """
    objects = landing.feed_objects.where("object_name <> ''")
    if only:
        objects = objects.where(route_entity("object_name") == only)
    if commit.content["tables"].get("handled_objects"):
        handled = read_stored(commit.spark, commit.layout, "handled_objects").select("object_name")
        objects = stored(objects.join(handled, "object_name", "left_anti"), "new-objects")
        landing = landing.of_objects(objects)
    elif isinstance(landing, CsvLanding):
        landing = landing.of_objects(objects)
    payments, orders = landing.payment_feed, landing.order_feed
    # One row per object, reused by all writes.
    verdicts = stored(ingest.object_verdicts(objects, payments, orders, only), "verdicts")
    writes = {"feed_rejections": ingest.feed_rejections(verdicts),
              "handled_objects": verdicts,
              "quarantine_rows": ingest.quarantine_rows(payments, orders, verdicts)}
    if only != "orders":
        writes["stg_payments"] = ingest.stage_payments(payments, verdicts)
    if only != "payments":
        writes["stg_orders"] = ingest.stage_orders(orders, verdicts)
    if verdicts.where("status = 'rejected'").isEmpty():
        del writes["feed_rejections"], writes["quarantine_rows"]
    concurrently(*[lambda t=t, df=df: commit.append(df, t) for t, df in writes.items()])
    return verdicts


def stage_landing(spark: SparkSession, landing: Landing | CsvLanding, layout: Layout,
                  only: str | None = None) -> DataFrame:
    """`stage_objects` as a commit of its own."""
    with Commit(spark, layout) as commit:
        return stage_objects(commit, landing, only)


def load_csv_landing(spark: SparkSession, folder: str, feed_objects: DataFrame, layout: Layout) -> DataFrame:
    """Stage a landing folder of payment and order CSV files; returns all staged rows of both feeds."""
    stage_landing(spark, CsvLanding(feed_objects, folder), layout)
    payments = read_stored(spark, layout, "stg_payments").select(
        F.lit("payments").alias("entity"), "object_name", F.col("payment_id").alias("record_id"), "provider_id",
        F.col("payment_date").alias("business_date"), "total_amount",
        F.lit(None).cast("bigint").alias("subscription_cycle_months"), "load_timestamp")
    orders = read_stored(spark, layout, "stg_orders").select(
        F.lit("orders").alias("entity"), "object_name", F.col("order_id").alias("record_id"), "provider_id",
        F.col("order_date").alias("business_date"), F.lit(None).cast("decimal(18,2)").alias("total_amount"),
        "subscription_cycle_months", "load_timestamp")
    return payments.unionByName(orders)


def refresh_warehouse(spark: SparkSession, layout: Layout, names=tuple(MERGES)) -> None:
    """Insert-only merges of all rows staged since each warehouse table was last merged."""
    def merge(name: str) -> None:
        sources, rows, key, keys_table = MERGES[name]
        staged = [read_stored(spark, layout, t, after=commit.seen(name)) for t in sources]
        insert_new(commit, rows(*staged), name, key, keys_table)
        commit.mark_seen(name)

    with Commit(spark, layout) as commit:
        concurrently(*[lambda n=n: merge(n) for n in names])


def rebuild_reports(spark: SparkSession, layout: Layout, as_of) -> None:
    """Replace both report tables in full from the stored warehouse."""
    dim, fp, fo = (read_stored(spark, layout, t) for t in ("dim_providers", "fact_payments", "fact_orders"))
    with Commit(spark, layout) as commit:
        concurrently(
            lambda: commit.replace(reports.provider_segmentation(dim, fp, fo, as_of), "provider_segmentation"),
            lambda: commit.replace(reports.provider_cycle_analysis(fp, fo), "provider_cycle_analysis"))


def write_snapshots(spark: SparkSession, layout: Layout, rows: DataFrame, snapshot_dates,
                    table: str = "ai_churn_training_data") -> DataFrame:
    """Replace the partitions of all ``snapshot_dates`` at once; returns the new rows.

    A snapshot without any new row loses its old ones. Other snapshots stay as they are.
    """
    with Commit(spark, layout) as commit:
        commit.replace_partitions(rows, table, snapshot_dates)
    return read_stored(spark, layout, table).where(F.col("snapshot_date").isin(list(snapshot_dates)))


def write_training_snapshot(spark: SparkSession, layout: Layout, snapshot_date, churn_window_days: int,
                            run_time, mode: str = "original", observation_end=None) -> None:
    """Compute one snapshot's training rows and replace that snapshot's partition.

    Forward labels need ``observation_end``; without it every window counts as open.
    """
    dim, fp, fo = (read_stored(spark, layout, t) for t in ("dim_providers", "fact_payments", "fact_orders"))
    snaps = snapshots.snapshot_list(spark, snapshot_date, churn_window_days, observation_end)
    rows = snapshots.training_rows(dim, fp, fo, snaps, run_time, mode=mode, extra_columns=snapshots.WINDOW_COLUMNS)
    write_snapshots(spark, layout, rows, [snapshot_date])


def add_fact_days(spark: SparkSession, layout: Layout) -> None:
    """Sum up by provider and day the facts added since the last time; earlier ones are not read again."""
    def add(table: str, fact: str, date_col: str, summed) -> None:
        new = read_stored(spark, layout, fact, after=commit.seen(table))
        commit.append(summed(snapshots.as_loaded(new, date_col)), table)
        commit.mark_seen(table)

    with Commit(spark, layout) as commit:
        concurrently(lambda: add("payment_days", "fact_payments", "payment_date", snapshots.payment_days),
                     lambda: add("order_days", "fact_orders", "order_date", snapshots.order_type_days))


def serve_features(spark: SparkSession, layout: Layout, days: list[dt.date]) -> DataFrame:
    """Write the scoring features of each of ``days`` as its run saw them; returns these rows.

    Reads the daily sums and no facts, of payments only the months that the windows touch.
    """
    add_fact_days(spark, layout)
    start = min(days) - dt.timedelta(days=snapshots.PAYMENT_WINDOW_DAYS + 31)
    payments = tables.read_with_partition(spark, layout, "payment_days").where(F.col("payment_month") >= F.lit(start))
    rows = snapshots.served_rows(read_stored(spark, layout, "dim_providers"), payments,
                                 read_stored(spark, layout, "order_days"), days)
    return write_snapshots(spark, layout, rows, days, "served_features")


def daily_refresh(spark: SparkSession, landing: Landing | CsvLanding, layout: Layout, as_of, snapshot_date,
                  churn_window_days: int, run_time) -> DataFrame:
    """The whole scheduled run; returns the row count of every written table."""
    tables.ensure_tables(spark, layout)
    stage_landing(spark, landing, layout)
    refresh_warehouse(spark, layout)
    rebuild_reports(spark, layout, as_of)
    write_training_snapshot(spark, layout, snapshot_date, churn_window_days, run_time)
    return stored_counts(spark, layout, snapshot_date)


def incremental_refresh(spark: SparkSession, landing: Landing | CsvLanding, layout: Layout) -> DataFrame:
    """Load what has landed since the last run into a warehouse in use.

    One row per staging and warehouse table: its rows before the run, those added and those
    it holds at the end.
    """
    names = ["stg_payments", "stg_orders", "dim_providers", "fact_payments", "fact_orders"]
    tables.ensure_tables(spark, layout)
    before = stored(stored_counts(spark, layout).withColumnRenamed("row_count", "rows_before"), "row-counts")
    stage_landing(spark, landing, layout)
    refresh_warehouse(spark, layout)
    after = stored_counts(spark, layout).withColumnRenamed("row_count", "rows_after")
    return (before.join(after, "table_name").where(F.col("table_name").isin(names))
            .select("table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"),
                    "rows_after"))


def stored_counts(spark: SparkSession, layout: Layout, snapshot_date=None) -> DataFrame:
    """Row counts of the stored staging, warehouse, report and training tables."""
    names = ["stg_payments", "stg_orders", "dim_providers", "fact_payments", "fact_orders",
             "provider_segmentation", "provider_cycle_analysis", "ai_churn_training_data"]
    parts = []
    for name in names:
        df = read_stored(spark, layout, name)
        if name == "ai_churn_training_data" and snapshot_date is not None:
            df = df.where(F.col("snapshot_date") == F.lit(_as_date(snapshot_date)))
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_date(d):
    if isinstance(d, str):
        return dt.date.fromisoformat(d)
    return d
