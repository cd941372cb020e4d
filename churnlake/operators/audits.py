"""Data-quality audits: declared keys, accounting identities, resends, key variants,
order types and lateness. Each is a grouped aggregate or an anti join, so it
scales with the tables it checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake import schemas
from churnlake.functions.expressions import cycle_months, month_of


def _duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Number of key values held by more than one row."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).alias("violations")))


def _check(table: str, check: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                          F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def key_audit(stg_payments: DataFrame, stg_orders: DataFrame, dim: DataFrame,
              fact_payments: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Violations of the declared but unenforced primary and foreign keys."""
    dim_keys = dim.select("provider_id")
    pay_providers = fact_payments.select("provider_id").distinct()
    ord_providers = fact_orders.select("provider_id").distinct()
    checks = [
        _check("stg_payments", "duplicate_key", _duplicate_keys(stg_payments, "payment_id")),
        _check("stg_orders", "duplicate_key", _duplicate_keys(stg_orders, "order_id")),
        _check("dim_providers", "duplicate_key", _duplicate_keys(dim, "provider_id")),
        _check("fact_payments", "duplicate_key", _duplicate_keys(fact_payments, "payment_id")),
        _check("fact_orders", "duplicate_key", _duplicate_keys(fact_orders, "order_id")),
        _check("fact_payments", "orphan_provider",
               fact_payments.join(dim_keys, "provider_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("violations"))),
        _check("fact_orders", "orphan_provider",
               fact_orders.join(dim_keys, "provider_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("violations"))),
        _check("dim_providers", "no_orders",
               dim_keys.join(ord_providers, "provider_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("violations"))),
        _check("dim_providers", "no_payments",
               dim_keys.join(pay_providers, "provider_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("violations"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def amount_audit(fact_payments: DataFrame) -> DataFrame:
    """Payments breaking total = copay + insurance or profit = total - cost (exact on cents)."""
    money = "decimal(28,2)"
    total_rule = F.struct(
        F.lit("total").alias("rule"),
        (F.col("copay_amount") + F.col("insurance_amount")).cast(money).alias("expected"),
        F.col("total_amount").cast(money).alias("actual"))
    profit_rule = F.struct(
        F.lit("profit").alias("rule"),
        (F.col("total_amount") - F.col("cost_amount")).cast(money).alias("expected"),
        F.col("profit_amount").cast(money).alias("actual"))
    rules = F.explode(F.array(total_rule, profit_rule))
    return (fact_payments.select("payment_id", "provider_id", "payment_date", rules.alias("r"))
            .select("payment_id", "provider_id", "payment_date", "r.rule", "r.expected", "r.actual")
            .where(F.col("expected").isNotNull() & F.col("actual").isNotNull()
                   & (F.col("expected") != F.col("actual")))
            .withColumn("difference", (F.col("actual") - F.col("expected")).cast(money)))


def _n_distinct_with_null(col: str) -> F.Column:
    """Distinct values of a column, counting NULL as one more value when present."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def resent_payment_conflicts(stg_payments: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Payment ids staged in two or more distinct versions, with what the fact kept.

    A version is (provider, date, five amounts) with NULL equal to NULL. Most ids are staged
    once, so versions are compared only for ids that were staged again.
    """
    version = F.struct("provider_id", "payment_date", *schemas.AMOUNTS)
    again = stg_payments.groupBy(F.col("payment_id").alias("_id")).agg(F.count("*").alias("_n")).where("_n > 1")
    per_id = (stg_payments.join(again, F.col("payment_id").eqNullSafe(F.col("_id")), "left_semi").groupBy("payment_id")
              .agg(F.count("*").alias("copies"),
                   F.count_distinct(version).alias("versions"),
                   F.count_distinct("object_name").alias("objects"),
                   F.min("load_timestamp").alias("first_load_timestamp"),
                   F.max("load_timestamp").alias("last_load_timestamp"),
                   (F.count_distinct("payment_date") > 1).alias("date_changed"),
                   (_n_distinct_with_null("total_amount") > 1).alias("total_changed"))
              .where(F.col("versions") >= 2))
    kept = fact_payments.select("payment_id", F.col("total_amount").alias("kept_total_amount"))
    return (per_id.join(kept, "payment_id", "left")
            .select("payment_id", "copies", "versions", "objects", "first_load_timestamp",
                    "last_load_timestamp", "date_changed", "total_changed", "kept_total_amount"))


def resent_order_conflicts(stg_orders: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Order ids staged in two or more distinct (provider, date, type) versions."""
    version_cols = ["provider_id", "order_date", "order_type"]
    per_version = (stg_orders.groupBy("order_id", *version_cols)
                   .agg(F.count(F.lit(1)).alias("_copies"),
                        F.min("load_timestamp").alias("_first"),
                        F.max("load_timestamp").alias("_last")))
    per_id = (per_version.groupBy("order_id")
              .agg(F.sum("_copies").cast("bigint").alias("copies"),
                   F.count(F.lit(1)).alias("versions"),
                   F.min("_first").alias("first_load_timestamp"),
                   F.max("_last").alias("last_load_timestamp"),
                   (_n_distinct_with_null("order_date") > 1).alias("date_changed"),
                   (_n_distinct_with_null("order_type") > 1).alias("type_changed"),
                   (_n_distinct_with_null("provider_id") > 1).alias("provider_changed"))
              .where(F.col("versions") >= 2))
    objects = (stg_orders.join(per_id.select("order_id"), "order_id", "left_semi")
               .groupBy("order_id").agg(F.count_distinct("object_name").alias("objects")))
    kept = fact_orders.select("order_id", F.col("order_date").alias("kept_order_date"))
    return (per_id.join(objects, "order_id", "left").join(kept, "order_id", "left")
            .select("order_id", "copies", "versions", "objects", "first_load_timestamp",
                    "last_load_timestamp", "date_changed", "type_changed", "provider_changed",
                    "kept_order_date"))


# White space a sender may leave around an id, Unicode spaces included.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def provider_id_variants(dim: DataFrame) -> DataFrame:
    """Provider ids that differ only by case or surrounding white space."""
    normal = F.upper(F.regexp_replace("provider_id", _EDGE_SPACE, ""))
    return (dim.select(normal.alias("normalized_id"), "provider_id").distinct()
            .groupBy("normalized_id")
            .agg(F.array_sort(F.collect_list("provider_id")).alias("variants"),
                 F.count(F.lit(1)).alias("variant_count"))
            .where(F.col("variant_count") >= 2))


def order_type_profile(fact_orders: DataFrame) -> DataFrame:
    """Every distinct order type text (NULL as one row) with its cycle mapping and use."""
    return (fact_orders.groupBy("order_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("provider_id").alias("providers"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"))
            .select("order_type", cycle_months("order_type").alias("subscription_cycle_months"),
                    "orders", "providers", "first_order_date", "last_order_date"))


def late_arrivals(fact_payments: DataFrame, fact_orders: DataFrame, late_days: int = 30) -> DataFrame:
    """Per feed and business month: rows, rows loaded more than ``late_days`` after
    their date, and the extreme lags (load date minus business date, UTC)."""
    pay = fact_payments.select(F.lit("payments").alias("entity"), F.col("payment_date").alias("d"),
                               "dw_load_timestamp")
    ords = fact_orders.select(F.lit("orders").alias("entity"), F.col("order_date").alias("d"),
                              "dw_load_timestamp")
    lag = F.datediff(F.to_date("dw_load_timestamp"), F.col("d"))
    return (pay.unionByName(ords)
            .select("entity", month_of("d").alias("month"), lag.alias("lag"))
            .groupBy("entity", "month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > late_days).alias("late_rows"),
                 F.max("lag").cast("bigint").alias("max_lag_days"),
                 F.min("lag").cast("bigint").alias("min_lag_days")))
