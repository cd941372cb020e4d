"""Structured Streaming over file-arrival notifications.

Notifications land as files in a folder (one row per notification, the ``feed_objects``
shape) and are read with the file stream source, in arrival order. Each micro-batch

1. stages the objects that it is the first to name. Of a folder of CSV files it opens these
   and no others. The batch's number is part of the commit, so a replayed batch adds nothing;
2. optionally merges what was staged into the warehouse, insert-only, however old its dates;
3. optionally brings monthly revenue and provider totals up to date from the new payments.

Every step is a commit that knows up to where it has read. A stream that stops between two
steps therefore catches up with its next batch. Progress in the notifications lives in the
stream's checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import schemas
from churnlake.operators import reports
from churnlake.plans import refresh
from churnlake.plans.tables import Commit, Layout, read_stored, read_with_partition
from churnlake.session import shared_dir
from churnlake.sources.feeds import CsvLanding, Landing


def notification_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of notification rows from Parquet files landing in ``folder``."""
    return (spark.readStream.schema(schemas.FEED_OBJECTS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


@dataclass
class NotificationBatch:
    """The ``foreachBatch`` handler of the ingestion stream, whose checkpoint gives it its name."""

    files: str | tuple[DataFrame, DataFrame]
    layout: Layout
    stream: str
    merge_warehouse: bool = False
    monthly_revenue: bool = False
    provider_totals: bool = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        landing = CsvLanding(batch, self.files) if isinstance(self.files, str) else Landing(batch, *self.files)
        with Commit(spark, self.layout, (self.stream, batch_id)) as commit:
            if not commit.done:
                refresh.stage_objects(commit, landing)
        if self.merge_warehouse:
            refresh.refresh_warehouse(spark, self.layout)
        if self.monthly_revenue:
            refresh_monthly_revenue(spark, self.layout)
        if self.provider_totals:
            add_provider_totals(spark, self.layout)


def refresh_monthly_revenue(spark: SparkSession, layout: Layout) -> None:
    """Compute anew the revenue of all months with payments added since the last time; others stay."""
    with Commit(spark, layout) as commit:
        new = read_with_partition(spark, layout, "fact_payments", after=commit.seen("monthly_revenue"))
        months = [r[0] for r in new.select("payment_month").distinct().collect()]
        commit.mark_seen("monthly_revenue")
        if months:
            facts = read_with_partition(spark, layout, "fact_payments").where(F.col("payment_month").isin(months))
            commit.replace_partitions(reports.monthly_revenue(facts), "monthly_revenue", months)


def add_provider_totals(spark: SparkSession, layout: Layout) -> None:
    """Append the totals of the payments added since the last time, one row per provider among them."""
    with Commit(spark, layout) as commit:
        new = read_stored(spark, layout, "fact_payments", after=commit.seen("provider_total_changes"))
        commit.append(reports.payment_totals(new), "provider_total_changes")
        commit.mark_seen("provider_total_changes")


def current_provider_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """Lifetime payment totals per provider, added up from all changes."""
    money = lambda c: F.sum(c).cast("decimal(28,2)").alias(c)
    return read_stored(spark, layout, "provider_total_changes").groupBy("provider_id").agg(
        F.sum("payments_count").alias("payments_count"), money("revenue_total"), money("cost_total"),
        money("profit_total"), F.min("first_payment_date").alias("first_payment_date"),
        F.max("last_payment_date").alias("last_payment_date"))


def run_ingest(spark: SparkSession, notifications_folder: str, files: str | tuple[DataFrame, DataFrame],
               layout: Layout, checkpoint: str, max_files_per_trigger: int = 1, **steps: bool) -> None:
    """Run the ingestion stream as a scheduled catch-up: handle every notification landed so
    far, then stop. Run it again later with the same checkpoint to resume.

    ``files`` is the landing folder of CSV files, or a table of payment rows and one of order
    rows. ``steps`` are the optional steps of `NotificationBatch`.
    """
    handler = NotificationBatch(files, layout, f"stream {checkpoint}", **steps)
    stream = notification_stream(spark, notifications_folder, max_files_per_trigger)
    (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def loaded_objects(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row per object the stream loaded: entity, rows appended and load time."""
    return (read_stored(spark, layout, "handled_objects").where("status = 'loaded'")
            .select("object_name", "entity", "staged_rows", "load_timestamp"))
