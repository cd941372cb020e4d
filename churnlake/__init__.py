"""churnlake: a Spark-native subscription-retention warehouse.

Landed payment and order feeds are routed, validated whole-file and appended to
staging; insert-only merges build a provider dimension and two fact tables; from
those come profitability and cycle reports, BI-style metric rollups, audits and
point-in-time churn feature and label tables for training and scoring.

Every transformation is a pure ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so Catalyst and whole-stage codegen plan all of
it; I/O lives in :mod:`churnlake.sources` and :mod:`churnlake.plans.tables`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
