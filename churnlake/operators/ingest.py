"""File routing, whole-file validation and staging of the landed feeds.

An object (a landed file) is handled once, at its earliest notification. Its
name decides the feed it belongs to; every one of its rows is checked and one bad
row rejects the whole object. Accepted rows are staged as they are, with amounts
rounded to cents and the object's load time.

Everything is decided per object by aggregation (partial aggregation first, so a
single huge object never lands in one task), and rows meet their object's verdict
through one join whose small side Spark may broadcast at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake import schemas
from churnlake.functions.expressions import (
    amount_is_bad,
    cycle_months,
    parse_iso_date,
    route_entity,
    to_money,
)

REASONS = ["field_count", "missing_key", "bad_date", "bad_amount"]


def _present(c) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def route_objects(feed_objects: DataFrame) -> DataFrame:
    """One row per named object: its feed, first notification and notification counts.

    ``load_timestamp`` is the earliest ``arrived_at`` (ties: smallest arrival id).
    """
    named = feed_objects.where(_present("object_name"))
    first = F.min(F.struct("arrived_at", "arrival_id"))
    return (named.groupBy("object_name")
            .agg(first.alias("_first"),
                 F.count(F.lit(1)).alias("notifications"),
                 F.count_distinct("generation").alias("generations"))
            .select("object_name",
                    route_entity("object_name").alias("entity"),
                    F.col("_first.arrival_id").alias("first_arrival_id"),
                    F.col("_first.arrived_at").alias("load_timestamp"),
                    "notifications", "generations"))


def payment_row_checks(payment_feed: DataFrame) -> DataFrame:
    """Per-row check flags of payment feed rows, as if their object routed to payments."""
    bad_amount = F.lit(False)
    for c in schemas.AMOUNTS:
        bad_amount = bad_amount | amount_is_bad(c)
    return payment_feed.select(
        "*",
        F.col("corrupt_record").isNotNull().alias("_field_count"),
        (~(_present("payment_id") & _present("provider_id"))).alias("_missing_key"),
        parse_iso_date("payment_date").isNull().alias("_bad_date"),
        bad_amount.alias("_bad_amount"),
    )


def order_row_checks(order_feed: DataFrame) -> DataFrame:
    """Per-row check flags of order feed rows, as if their object routed to orders."""
    return order_feed.select(
        "*",
        F.col("corrupt_record").isNotNull().alias("_field_count"),
        (~(_present("provider_id") & _present("order_id"))).alias("_missing_key"),
        parse_iso_date("order_date").isNull().alias("_bad_date"),
        F.lit(False).alias("_bad_amount"),
    )


def _feed_stats(checked: DataFrame, prefix: str) -> DataFrame:
    any_bad = F.col("_field_count") | F.col("_missing_key") | F.col("_bad_date") | F.col("_bad_amount")
    return (checked.groupBy("object_name")
            .agg(F.count(F.lit(1)).alias(f"{prefix}_rows"),
                 F.count_if(any_bad).alias(f"{prefix}_bad"),
                 *[F.max(F.col(f"_{r}")).alias(f"{prefix}_{r}") for r in REASONS]))


def _row_counts(feed: DataFrame, prefix: str) -> DataFrame:
    """The columns of `_feed_stats` for rows that need no check, as they are all in the wrong feed."""
    return (feed.groupBy("object_name").agg(F.count(F.lit(1)).alias(f"{prefix}_rows"))
            .withColumns({f"{prefix}_bad": F.lit(0), **{f"{prefix}_{r}": F.lit(False) for r in REASONS}}))


def object_verdicts(feed_objects: DataFrame, payment_feed: DataFrame, order_feed: DataFrame,
                    only: str | None = None) -> DataFrame:
    """Outcome of every named object: routing, row counts, validation and staging.

    Columns: object_name, entity, first_arrival_id, load_timestamp, notifications,
    generations, payment_rows, order_rows, rows, bad_rows, reason, status, staged_rows.
    ``status`` is 'skipped' (routes nowhere), 'rejected', 'empty' or 'loaded'.
    A row of the other feed inside an object always fails 'field_count'. ``only`` limits the
    result to objects of one feed ('payments' or 'orders'); rows of the other are then counted
    but not checked.
    """
    objects = route_objects(feed_objects)
    if only:
        objects = objects.where(F.col("entity") == only)
    pay = _row_counts(payment_feed, "p") if only == "orders" else _feed_stats(payment_row_checks(payment_feed), "p")
    ords = _row_counts(order_feed, "o") if only == "payments" else _feed_stats(order_row_checks(order_feed), "o")
    joined = (objects.join(pay, "object_name", "left")
              .join(ords, "object_name", "left")
              .na.fill(0, ["p_rows", "p_bad", "o_rows", "o_bad"]))

    is_pay = F.col("entity") == "payments"
    is_ord = F.col("entity") == "orders"

    def flag(name):
        own = F.when(is_pay, F.col(f"p_{name}")).when(is_ord, F.col(f"o_{name}"))
        return F.coalesce(own, F.lit(False))

    other_rows = F.when(is_pay, F.col("o_rows")).when(is_ord, F.col("p_rows")).otherwise(0)
    own_rows = F.when(is_pay, F.col("p_rows")).when(is_ord, F.col("o_rows")).otherwise(0)
    own_bad = F.when(is_pay, F.col("p_bad")).when(is_ord, F.col("o_bad")).otherwise(0)
    field_count = flag("field_count") | (other_rows > 0)
    reason = (F.when(F.col("entity").isNull(), F.lit(None).cast("string"))
              .when(field_count, F.lit("field_count"))
              .when(flag("missing_key"), F.lit("missing_key"))
              .when(flag("bad_date"), F.lit("bad_date"))
              .when(is_pay & flag("bad_amount"), F.lit("bad_amount")))
    rows = F.col("p_rows") + F.col("o_rows")
    status = (F.when(F.col("entity").isNull(), F.lit("skipped"))
              .when(F.col("reason").isNotNull(), F.lit("rejected"))
              .when(F.col("rows") == 0, F.lit("empty"))
              .otherwise(F.lit("loaded")))
    return (joined
            .select("object_name", "entity", "first_arrival_id", "load_timestamp",
                    "notifications", "generations",
                    F.col("p_rows").cast("bigint").alias("payment_rows"),
                    F.col("o_rows").cast("bigint").alias("order_rows"),
                    rows.cast("bigint").alias("rows"),
                    F.when(F.col("entity").isNull(), F.lit(0))
                    .otherwise(own_bad + other_rows).cast("bigint").alias("bad_rows"),
                    reason.alias("reason"),
                    own_rows.cast("bigint").alias("_own_rows"))
            .withColumn("status", status)
            .withColumn("staged_rows",
                        F.when(F.col("status") == "loaded", F.col("_own_rows"))
                        .otherwise(F.lit(0)).cast("bigint"))
            .drop("_own_rows"))


def stage_payments(payment_feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of loaded payment objects, amounts rounded to cents, stamped with the load time.

    Keys stay as given and repeated lines are kept: staging is an append-only log. Validation
    has checked every date and amount of these objects.
    """
    loaded = verdicts.where((F.col("entity") == "payments") & (F.col("status") == "loaded")) \
        .select("object_name", "load_timestamp")
    rows = payment_feed.join(loaded, "object_name", "inner")
    return rows.select(
        "payment_id", "provider_id",
        F.col("payment_date").try_cast("date").alias("payment_date"),
        *[to_money(c, checked=True).alias(c) for c in schemas.AMOUNTS],
        "load_timestamp", "object_name")


def stage_orders(order_feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of loaded order objects with the cycle length derived from the order type."""
    loaded = verdicts.where((F.col("entity") == "orders") & (F.col("status") == "loaded")) \
        .select("object_name", "load_timestamp")
    rows = order_feed.join(loaded, "object_name", "inner")
    return rows.select(
        "provider_id", "order_id",
        F.col("order_date").try_cast("date").alias("order_date"),
        "order_type",
        cycle_months("order_type").alias("subscription_cycle_months"),
        "load_timestamp", "object_name")


def feed_rejections(verdicts: DataFrame) -> DataFrame:
    """Objects rejected whole, with their row counts and the first failing check."""
    return (verdicts.where(F.col("status") == "rejected")
            .select("object_name", "entity", "rows", "bad_rows", "reason", "load_timestamp"))


def quarantine_rows(payment_feed: DataFrame, order_feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Raw rows of rejected objects from both feeds, kept so senders can fix and resend."""
    rejected = verdicts.where(F.col("status") == "rejected").select("object_name", "entity", "reason")

    def raw(feed: DataFrame, name: str) -> DataFrame:
        row = F.to_json(F.struct(*[c for c in feed.columns if c != "object_name"]))
        return feed.join(rejected, "object_name").select(
            "object_name", F.lit(name).alias("feed"), row.alias("raw_row"), "entity", "reason")

    return raw(payment_feed, "payment_feed").unionByName(raw(order_feed, "order_feed"))


def file_load_audit(verdicts: DataFrame) -> DataFrame:
    """Per named object: routing, notifications, rows held, outcome and rows staged."""
    return verdicts.select("object_name", "entity", "notifications", "rows", "status",
                           "staged_rows", "load_timestamp")


def handle_notifications(feed_objects: DataFrame, verdicts: DataFrame) -> DataFrame:
    """What the file-arrival handler does for every notification.

    'skipped' (no name or routes nowhere), 'repeat' (not the object's earliest
    notification), then the object's outcome: 'rejected', 'empty' or 'loaded'.
    Only the loading notification appends rows.
    """
    v = verdicts.select("object_name", "first_arrival_id", "status", "staged_rows",
                        F.col("entity").alias("_entity"))
    n = feed_objects.select("arrival_id", "object_name")
    joined = n.join(v, "object_name", "left")
    action = (F.when(F.col("_entity").isNull(), F.lit("skipped"))
              .when(F.col("arrival_id") != F.col("first_arrival_id"), F.lit("repeat"))
              .otherwise(F.col("status")))
    return joined.select(
        "arrival_id", "object_name", F.col("_entity").alias("entity"), action.alias("action"),
        F.when(action == "loaded", F.col("staged_rows")).otherwise(F.lit(0)).cast("bigint")
        .alias("staged_rows"))
