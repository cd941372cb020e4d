"""Fixed, declared schemas of every layer.

Feeds are read as text by position; staging, warehouse, report and training
tables use exact Spark types. Money is ``decimal(18,2)``, money sums
``decimal(28,2)`` and ratios ``decimal(38,9)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
RATIO = DecimalType(38, 9)


def _fields(spec, nullable_default=True, comments=None):
    comments = comments or {}
    out = []
    for name, dtype, *rest in spec:
        nullable = rest[0] if rest else nullable_default
        meta = {"comment": comments[name]} if name in comments else {}
        out.append(StructField(name, dtype, nullable, meta))
    return StructType(out)


# Column order of a landed payments CSV: columns bind by position, the header is skipped.
PAYMENT_CSV = _fields([
    ("payment_id", StringType()),
    ("provider_id", StringType()),
    ("payment_date", StringType()),
    ("copay_amount", StringType()),
    ("insurance_amount", StringType()),
    ("total_amount", StringType()),
    ("cost_amount", StringType()),
    ("profit_amount", StringType()),
])

# Column order of a landed orders CSV: orders start with the provider, not their own id.
ORDER_CSV = _fields([
    ("provider_id", StringType()),
    ("order_id", StringType()),
    ("order_date", StringType()),
    ("order_type", StringType()),
])

PAYMENT_FEED = StructType(PAYMENT_CSV.fields + [
    StructField("object_name", StringType()),
    StructField("corrupt_record", StringType()),
])
ORDER_FEED = StructType(ORDER_CSV.fields + [
    StructField("object_name", StringType()),
    StructField("corrupt_record", StringType()),
])

FEED_OBJECTS = _fields([
    ("arrival_id", LongType()),
    ("bucket", StringType()),
    ("object_name", StringType()),
    ("generation", LongType()),
    ("size_bytes", LongType()),
    ("content_type", StringType()),
    ("event_type", StringType()),
    ("arrived_at", TimestampType()),
])

SNAPSHOT_PLAN = _fields([
    ("snapshot_date", DateType()),
    ("purpose", StringType()),
    ("churn_window_days", IntegerType()),
    ("observation_end", DateType()),
])

AMOUNTS = ["copay_amount", "insurance_amount", "total_amount", "cost_amount", "profit_amount"]

STG_PAYMENTS = _fields([
    ("payment_id", StringType(), False),
    ("provider_id", StringType(), False),
    ("payment_date", DateType(), False),
    ("copay_amount", MONEY),
    ("insurance_amount", MONEY),
    ("total_amount", MONEY),
    ("cost_amount", MONEY),
    ("profit_amount", MONEY),
    ("load_timestamp", TimestampType(), False),
    ("object_name", StringType(), False),
])

STG_ORDERS = _fields([
    ("provider_id", StringType(), False),
    ("order_id", StringType(), False),
    ("order_date", DateType(), False),
    ("order_type", StringType()),
    ("subscription_cycle_months", LongType()),
    ("load_timestamp", TimestampType(), False),
    ("object_name", StringType(), False),
])

DIM_PROVIDERS = _fields([
    ("provider_id", StringType(), False),
    ("dw_load_timestamp", TimestampType(), False),
])

FACT_PAYMENTS = _fields([
    ("payment_id", StringType(), False),
    ("provider_id", StringType(), False),
    ("payment_date", DateType(), False),
    ("copay_amount", MONEY),
    ("insurance_amount", MONEY),
    ("total_amount", MONEY),
    ("cost_amount", MONEY),
    ("profit_amount", MONEY),
    ("dw_load_timestamp", TimestampType(), False),
])

FACT_ORDERS = _fields([
    ("order_id", StringType(), False),
    ("provider_id", StringType(), False),
    ("order_date", DateType(), False),
    ("order_type", StringType()),
    ("subscription_cycle_months", LongType(), False),
    ("dw_load_timestamp", TimestampType(), False),
])

PROVIDER_SEGMENTATION = _fields([
    ("provider_id", StringType()),
    ("revenue_total", MONEY_SUM),
    ("total_cost_to_serve", MONEY_SUM),
    ("profit_total", MONEY_SUM),
    ("profit_margin", RATIO),
    ("payments_count", LongType()),
    ("cost_ratio", RATIO),
    ("orders_count", LongType()),
    ("distinct_cycle_types", ArrayType(LongType())),
    ("first_order_date", DateType()),
    ("last_order_date", DateType()),
    ("days_since_last_order", LongType()),
    ("first_payment_date", DateType()),
    ("last_payment_date", DateType()),
    ("days_since_last_payment", LongType()),
    ("current_cycle_months", LongType()),
])

PROVIDER_CYCLE_ANALYSIS = _fields([
    ("cycle_months", LongType()),
    ("month", DateType()),
    ("providers_in_cycle_month", LongType()),
    ("cycle_revenue_total", MONEY_SUM),
    ("cycle_cost_total", MONEY_SUM),
    ("cycle_profit_total", MONEY_SUM),
    ("cycle_profit_margin", RATIO),
    ("payments_count", LongType()),
])

TRAINING_COMMENTS = {
    "provider_id": "Provider identifier",
    "snapshot_date": "As-of date; every feature uses only data dated on or before it",
    "churn_label": "1 = no order in the window after the expected end of the last cycle, 0 otherwise",
    "last_order_date": "Date of the latest order on or before the snapshot",
    "days_since_last_order": "Snapshot date minus last_order_date, in days",
    "last_cycle_months": "Cycle length in months of the latest order",
    "expected_last_cycle_end_date": "Last order date plus its cycle in calendar months, clamped to month end",
    "total_revenue_last_90d": "Sum of payment totals dated in the 90 days ending at the snapshot",
    "avg_profit_last_90d": "Average non-NULL payment profit in the 90 days ending at the snapshot",
    "num_payments_last_90d": "Payments dated in the 90 days ending at the snapshot",
    "total_orders_last_180d": "Orders dated in the 180 days ending at the snapshot",
    "distinct_order_types_last_180d": "Distinct order type texts in the 180 days ending at the snapshot",
    "feature_generation_timestamp": "When the row was generated",
    "churn_window_days": "Days after the expected cycle end that the label looks at",
    "observation_end": "Last date whose orders the label may see; NULL for the snapshot date itself",
}

AI_CHURN_TRAINING = _fields([
    ("provider_id", StringType(), False),
    ("snapshot_date", DateType(), False),
    ("churn_label", LongType(), False),
    ("last_order_date", DateType()),
    ("days_since_last_order", LongType()),
    ("last_cycle_months", LongType()),
    ("expected_last_cycle_end_date", DateType()),
    ("total_revenue_last_90d", MONEY_SUM),
    ("avg_profit_last_90d", RATIO),
    ("num_payments_last_90d", LongType()),
    ("total_orders_last_180d", LongType()),
    ("distinct_order_types_last_180d", LongType()),
    ("feature_generation_timestamp", TimestampType(), False),
    ("churn_window_days", IntegerType()),
    ("observation_end", DateType()),
], comments=TRAINING_COMMENTS)

LABEL_COLUMNS = ("churn_label", "churn_window_days", "observation_end")
AI_CHURN_SCORING = StructType([f for f in AI_CHURN_TRAINING.fields if f.name not in LABEL_COLUMNS])

FEED_REJECTIONS = _fields([
    ("object_name", StringType()),
    ("entity", StringType()),
    ("rows", LongType()),
    ("bad_rows", LongType()),
    ("reason", StringType()),
    ("load_timestamp", TimestampType()),
])

QUARANTINE_ROWS = _fields([
    ("object_name", StringType()),
    ("feed", StringType()),
    ("raw_row", StringType()),
    ("entity", StringType()),
    ("reason", StringType()),
])

# Every named object a run has looked at, whatever became of it.
HANDLED_OBJECTS = _fields([
    ("object_name", StringType()),
    ("entity", StringType()),
    ("status", StringType()),
    ("staged_rows", LongType()),
    ("load_timestamp", TimestampType()),
])

PROVIDER_TOTALS = _fields([
    ("provider_id", StringType()),
    ("payments_count", LongType()),
    ("revenue_total", MONEY_SUM),
    ("cost_total", MONEY_SUM),
    ("profit_total", MONEY_SUM),
    ("first_payment_date", DateType()),
    ("last_payment_date", DateType()),
])

MONTHLY_REVENUE = _fields([
    ("month", DateType()),
    ("revenue_total", MONEY_SUM),
    ("cost_total", MONEY_SUM),
    ("profit_total", MONEY_SUM),
    ("profit_margin", RATIO),
    ("payments_count", LongType()),
    ("providers", LongType()),
])

# Providers active in a cycle length and month, and a mergeable sketch of who they were.
CYCLE_MONTH_PROVIDERS = _fields([
    ("cycle_months", LongType()),
    ("month", DateType()),
    ("providers", LongType()),
    ("sketch", BinaryType()),
])

# Facts summed by provider, day and the first snapshot date that may use them.
PAYMENT_DAYS = _fields([
    ("provider_id", StringType()),
    ("payment_date", DateType()),
    ("known_from", DateType()),
    ("revenue", MONEY_SUM),
    ("profit", MONEY_SUM),
    ("profit_n", LongType()),
    ("payments", LongType()),
])

# Of each day and order type the number of orders, and the day's latest of that type.
ORDER_DAYS = _fields([
    ("provider_id", StringType()),
    ("order_date", DateType()),
    ("known_from", DateType()),
    ("order_type", StringType()),
    ("orders", LongType()),
    ("dw_load_timestamp", TimestampType()),
    ("order_id", StringType()),
    ("subscription_cycle_months", LongType()),
])

SERVED_FEATURES = StructType([f for f in AI_CHURN_SCORING.fields if f.name != "feature_generation_timestamp"])

# How well a churn model ranked and predicted the outcomes of snapshots it had not seen.
MODEL_QUALITY = _fields([
    ("snapshot_date", DateType()),
    ("rows", LongType()),
    ("area_under_roc", DoubleType()),
    ("log_loss", DoubleType()),
])
