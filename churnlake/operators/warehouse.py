"""Insert-only merges from staging into the provider dimension and the two facts.

A stored key is never updated: a resent id keeps its first version and an unseen
id is added however old its date. The pure functions here build the merge result
from all staged rows; :mod:`churnlake.plans.tables` persists it incrementally by
anti-joining new keys against the stored table.

De-duplication uses ``min`` over a struct, an aggregate that combines map-side,
so even an id delivered millions of times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake import schemas

# Tie-break order among equal load times (NULL sorts first in struct comparison).
PAYMENT_VERSION_ORDER = ["provider_id", "payment_date", "total_amount", "cost_amount",
                         "profit_amount", "copay_amount", "insurance_amount"]
ORDER_VERSION_ORDER = ["provider_id", "order_date", "order_type"]

FACT_PAYMENT_COLUMNS = [f.name for f in schemas.FACT_PAYMENTS.fields]
FACT_ORDER_COLUMNS = [f.name for f in schemas.FACT_ORDERS.fields]


def provider_keys(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Distinct provider ids of both feeds with their earliest load time."""
    both = (stg_payments.select("provider_id", "load_timestamp")
            .unionByName(stg_orders.select("provider_id", "load_timestamp")))
    return both.groupBy("provider_id").agg(F.min("load_timestamp").alias("dw_load_timestamp"))


def dim_providers(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per staged provider id (compared exactly), first load time kept."""
    return provider_keys(stg_payments, stg_orders).select("provider_id", "dw_load_timestamp")


def fact_payments(stg_payments: DataFrame) -> DataFrame:
    """One row per payment id: the earliest-loaded staged version.

    Rows without a payment date are dropped. Among equal load times the smallest
    version by provider, date and amounts wins, NULL first.
    """
    order = ["load_timestamp"] + PAYMENT_VERSION_ORDER
    rest = [c for c in schemas.AMOUNTS if c not in order]
    first = F.min(F.struct(*order, *rest)).alias("v")
    return (stg_payments.where(F.col("payment_date").isNotNull())
            .groupBy("payment_id").agg(first)
            .select("payment_id", "v.provider_id", "v.payment_date",
                    *[F.col(f"v.{c}").alias(c) for c in schemas.AMOUNTS],
                    F.col("v.load_timestamp").alias("dw_load_timestamp")))


def fact_orders(stg_orders: DataFrame) -> DataFrame:
    """One row per order id: the earliest-loaded staged version (ties: provider, date, type)."""
    order = ["load_timestamp"] + ORDER_VERSION_ORDER + ["subscription_cycle_months"]
    return (stg_orders.where(F.col("order_date").isNotNull())
            .groupBy("order_id").agg(F.min(F.struct(*order)).alias("v"))
            .select("order_id", "v.provider_id", "v.order_date", "v.order_type",
                    F.col("v.subscription_cycle_months").alias("subscription_cycle_months"),
                    F.col("v.load_timestamp").alias("dw_load_timestamp")))


def _first_object_rows(staged: DataFrame, key: str, date_col: str) -> DataFrame:
    """Staged rows that came from the first object (by load time, then name) holding their key."""
    dated = staged.where(F.col(date_col).isNotNull())
    first = (dated.groupBy(key)
             .agg(F.min(F.struct("load_timestamp", "object_name")).alias("_first"))
             .select(key, F.col("_first.object_name").alias("_first_object")))
    return (dated.join(first, key, "inner")
            .where(F.col("object_name") == F.col("_first_object")))


def fact_payments_keep_duplicates(stg_payments: DataFrame) -> DataFrame:
    """Object-at-a-time merge that does not de-duplicate its source.

    Objects merge in load-time order (ties: name); a row inserts when no earlier
    object inserted its payment id, so repeated lines of a new id inside one
    object all insert.
    """
    rows = _first_object_rows(stg_payments, "payment_id", "payment_date")
    return rows.select("payment_id", "provider_id", "payment_date", *schemas.AMOUNTS,
                       F.col("load_timestamp").alias("dw_load_timestamp"))


def fact_orders_keep_duplicates(stg_orders: DataFrame) -> DataFrame:
    """Object-at-a-time order merge that does not de-duplicate its source."""
    rows = _first_object_rows(stg_orders, "order_id", "order_date")
    return rows.select("order_id", "provider_id", "order_date", "order_type",
                       "subscription_cycle_months",
                       F.col("load_timestamp").alias("dw_load_timestamp"))


def unseen(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose key is not stored in ``target`` (the not-matched arm of a merge)."""
    return source.join(target.select(key), key, "left_anti")
