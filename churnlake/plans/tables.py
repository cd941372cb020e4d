"""Stored layers: where each table lives, how it is laid out and how it changes.

Tables are Parquet folders under one root, one folder per layer: ``staging``, ``dwh``,
``reporting`` and ``ai_churn``. Staging and facts are partitioned by business month and
sorted by provider, so month filters prune folders and provider filters skip row groups. The
training and scoring tables are partitioned by snapshot date.

Every write goes to a new folder, a version of its table. What is valid stands in a small
manifest, a JSON file with the versions and partitions of all tables. A `Commit` writes any
number of changes to any number of tables and then the next manifest, whose appearance makes
them all valid at once. A run that breaks off at any point leaves the tables as they were, and
readers never see half a change. One writer at a time is assumed.

Folders that no manifest names any more are left to the storage's expiry rule.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from churnlake import schemas
from churnlake.functions.expressions import month_of
from churnlake.session import stored

KEY_BUCKETS = 64
FILE_BYTES = 128 << 20
KNOWN_SCANS = 16  # file lists the driver remembers
# Tables that take over the new rows of others, and know from which commit on rows are new.
READERS = {
    "stg_payments": ("fact_payments", "dim_providers"),
    "stg_orders": ("fact_orders", "dim_providers"),
    "fact_payments": ("provider_total_changes", "monthly_revenue", "payment_days"),
    "fact_orders": ("order_days",),
}


@dataclass(frozen=True)
class TableSpec:
    """One stored table: its layer, schema, partition column and the date it derives from."""

    layer: str
    name: str
    schema: StructType
    partition_col: str | None = None
    partition_source: str | None = None
    cluster_col: str | None = "provider_id"


def _keys(name: str, key: str) -> TableSpec:
    return TableSpec("dwh", name, StructType([StructField(key, StringType()), StructField("bucket", IntegerType())]),
                     "bucket", None, key)


TABLES = {
    "stg_payments": TableSpec("staging", "stg_payments", schemas.STG_PAYMENTS, "payment_month", "payment_date"),
    "stg_orders": TableSpec("staging", "stg_orders", schemas.STG_ORDERS, "order_month", "order_date"),
    "feed_rejections": TableSpec("staging", "feed_rejections", schemas.FEED_REJECTIONS, cluster_col=None),
    "quarantine_rows": TableSpec("staging", "quarantine_rows", schemas.QUARANTINE_ROWS, cluster_col=None),
    "handled_objects": TableSpec("staging", "handled_objects", schemas.HANDLED_OBJECTS, cluster_col=None),
    "dim_providers": TableSpec("dwh", "dim_providers", schemas.DIM_PROVIDERS),
    "fact_payments": TableSpec("dwh", "fact_payments", schemas.FACT_PAYMENTS, "payment_month", "payment_date"),
    "fact_orders": TableSpec("dwh", "fact_orders", schemas.FACT_ORDERS, "order_month", "order_date"),
    "payment_keys": _keys("payment_keys", "payment_id"),
    "order_keys": _keys("order_keys", "order_id"),
    "provider_segmentation": TableSpec("reporting", "provider_segmentation", schemas.PROVIDER_SEGMENTATION),
    "provider_cycle_analysis": TableSpec("reporting", "provider_cycle_analysis",
                                         schemas.PROVIDER_CYCLE_ANALYSIS, cluster_col=None),
    "provider_total_changes": TableSpec("reporting", "provider_total_changes", schemas.PROVIDER_TOTALS),
    "monthly_revenue": TableSpec("reporting", "monthly_revenue", schemas.MONTHLY_REVENUE, "month", None, None),
    "cycle_month_providers": TableSpec("reporting", "cycle_month_providers", schemas.CYCLE_MONTH_PROVIDERS,
                                       "month", None, None),
    "payment_days": TableSpec("ai_churn", "payment_days", schemas.PAYMENT_DAYS, "payment_month", "payment_date"),
    "order_days": TableSpec("ai_churn", "order_days", schemas.ORDER_DAYS, "order_month", "order_date"),
    "served_features": TableSpec("ai_churn", "served_features", schemas.SERVED_FEATURES, "snapshot_date", None),
    "ai_churn_training_data": TableSpec("ai_churn", "ai_churn_training_data", schemas.AI_CHURN_TRAINING,
                                        "snapshot_date", None),
    "ai_churn_scoring_data": TableSpec("ai_churn", "ai_churn_scoring_data", schemas.AI_CHURN_SCORING,
                                       "snapshot_date", None),
    "churn_model_quality": TableSpec("ai_churn", "churn_model_quality", schemas.MODEL_QUALITY, cluster_col=None),
}


@dataclass(frozen=True)
class Layout:
    """Locations of every stored table under one root folder."""

    root: str

    def path(self, table: str) -> str:
        spec = TABLES[table]
        return f"{self.root.rstrip('/')}/{spec.layer}/{spec.name}"


def _file_system(spark: SparkSession, path: str):
    """The cluster's file system for ``path``, and ``path`` as its own kind of path."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through the cluster's file system."""
    fs, at = _file_system(spark, path)
    return bool(fs.exists(at))


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, at = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else []


# ------------------------------------------------------------------ manifests

def _manifest(spark: SparkSession, layout: Layout) -> tuple[int, dict]:
    """The number and content of the newest manifest: valid versions by table, last batch by stream."""
    folder = f"{layout.root.rstrip('/')}/_manifests"
    found = [name for name in _names(spark, folder) if name.endswith(".json") and name[0] != "."]
    if not found:
        return 0, {"tables": {}, "batches": {}}
    fs, at = _file_system(spark, f"{folder}/{found[-1]}")
    stream = fs.open(at)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(found[-1].removesuffix(".json")), json.loads(text)


def _write_manifest(spark: SparkSession, layout: Layout, number: int, content: dict) -> None:
    folder = f"{layout.root.rstrip('/')}/_manifests"
    fs, unfinished = _file_system(spark, f"{folder}/.{uuid.uuid4().hex}")
    _, final = _file_system(spark, f"{folder}/{number:012d}.json")
    out = fs.create(unfinished)
    out.write(json.dumps(content).encode())
    out.close()
    if fs.exists(final) or not fs.rename(unfinished, final):
        raise RuntimeError(f"another run has changed the tables under {layout.root}")


class Commit:
    """Changes to stored tables that become valid together, when the ``with`` block ends well.

    A stream names its ``batch`` as (stream, number). If the tables already hold that batch,
    ``done`` is true and nothing is to be written.
    """

    def __init__(self, spark: SparkSession, layout: Layout, batch: tuple[str, int] | None = None):
        self.spark, self.layout, self.batch = spark, layout, batch
        self.number, self.content = _manifest(spark, layout)
        self.done = batch is not None and self.content["batches"].get(batch[0], -1) >= batch[1]

    def __enter__(self) -> Commit:
        return self

    def __exit__(self, failure, *_) -> None:
        if failure is None and not self.done:
            if self.batch:
                self.content["batches"][self.batch[0]] = self.batch[1]
            _write_manifest(self.spark, self.layout, self.number + 1, self.content)

    def seen(self, reader: str) -> int:
        """The commit up to which ``reader`` has taken over the rows of other tables."""
        return self.content["batches"].get(reader, -1)

    def mark_seen(self, reader: str) -> None:
        """Record that ``reader`` has taken over everything there was when this commit began."""
        self.content["batches"][reader] = self.number

    def written(self, table: str) -> DataFrame:
        """The rows that this commit has added to a table so far, as stored."""
        entries = self.content["tables"].get(table, [])
        return _scan(self.spark, self.layout, table, [e for e in entries if e["number"] > self.number])

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to a table in its layout."""
        self._write(_laid_out(df.select(*TABLES[table].schema.fieldNames()), TABLES[table]), table)

    def _write(self, out: DataFrame, table: str, number: int | None = None) -> None:
        spec, path = TABLES[table], self.layout.path(table)
        version = f"v{self.number + 1}-{uuid.uuid4().hex[:8]}"
        writer = out.write.partitionBy(spec.partition_col) if spec.partition_col else out.write
        writer.parquet(f"{path}/version={version}")
        partitions = None
        if spec.partition_col:
            partitions = [n.split("=", 1)[1] for n in _names(self.spark, f"{path}/version={version}") if "=" in n]
        entries = self.content["tables"].setdefault(table, [])
        entry = {"version": version, "partitions": partitions, "whole": True,
                 "number": self.number + 1 if number is None else number}
        if partitions != []:
            entries.append(entry)

    def replace(self, df: DataFrame, table: str) -> None:
        """Rebuild a table in full."""
        self.content["tables"][table] = []
        self.append(df, table)

    def replace_partitions(self, df: DataFrame, table: str, values) -> None:
        """Replace exactly the partitions ``values``, also those for which ``df`` has no row."""
        spec, gone = TABLES[table], {str(v) for v in values}
        value = month_of(spec.partition_source) if spec.partition_source else F.col(spec.partition_col)
        self._drop(table, gone)
        self.append(df.where(value.cast("string").isin(sorted(gone))), table)

    def _drop(self, table: str, gone: set[str]) -> None:
        entries = self.content["tables"].get(table, [])
        for entry in entries:
            left = [p for p in entry["partitions"] if p not in gone]
            entry["whole"], entry["partitions"] = entry["whole"] and left == entry["partitions"], left
        self.content["tables"][table] = [e for e in entries if e["partitions"]]

    def rewrite(self, table: str, files: dict) -> None:
        """Write the rows of some partitions again, each into at most so many ``files``."""
        spec = TABLES[table]
        rows = read_with_partition(self.spark, self.layout, table).where(F.col(spec.partition_col).isin(list(files)))
        most = F.create_map(*[F.lit(x) for item in files.items() for x in item])[F.col(spec.partition_col)]
        file = F.pmod(F.xxhash64(*spec.schema.fieldNames()), most)
        self._drop(table, {str(p) for p in files})
        self._write(rows.repartition(sum(files.values()), spec.partition_col, file)
                    .sortWithinPartitions(spec.partition_col, spec.cluster_col), table, number=0)


def _laid_out(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the partition column, and bring the rows of a partition together in sorted files.

    Spark splits heavy partitions and joins light ones by their measured sizes.
    """
    if not spec.partition_col:
        return df
    if spec.partition_source:
        df = df.withColumn(spec.partition_col, month_of(spec.partition_source))
    order = [spec.partition_col, *([spec.cluster_col] if spec.cluster_col else [])]
    return df.hint("rebalance", spec.partition_col).sortWithinPartitions(*order)


# ------------------------------------------------------------------ reading

def _stored_schema(spec: TableSpec) -> StructType:
    fields = list(spec.schema.fields)
    if spec.partition_col and spec.partition_col not in spec.schema.fieldNames():
        fields.append(StructField(spec.partition_col, DateType(), True))
    return StructType(fields)


def _scan(spark: SparkSession, layout: Layout, table: str, entries: list[dict]) -> DataFrame:
    spec, path = TABLES[table], layout.path(table)
    schema, paths = _stored_schema(spec), []
    for entry in entries:
        folder = f"{path}/version={entry['version']}"
        paths += [folder] if entry["whole"] else [f"{folder}/{spec.partition_col}={p}" for p in entry["partitions"]]
    if not paths:
        return spark.createDataFrame([], schema)
    return _files(spark, table, path, tuple(paths)).select(*schema.fieldNames())


@lru_cache(maxsize=KNOWN_SCANS)
def _files(spark: SparkSession, table: str, path: str, folders: tuple[str, ...]) -> DataFrame:
    """Scan folders of a table. Versions never change, so their files are listed once and remembered."""
    schema = StructType([*_stored_schema(TABLES[table]).fields, StructField("version", StringType())])
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def read_with_partition(spark: SparkSession, layout: Layout, table: str, after: int = -1) -> DataFrame:
    """Scan a table's valid versions, partition column included; only those of commits ``after`` a number."""
    entries = _manifest(spark, layout)[1]["tables"].get(table, [])
    return _scan(spark, layout, table, [e for e in entries if e["number"] > after])


def read_stored(spark: SparkSession, layout: Layout, table: str, after: int = -1) -> DataFrame:
    """Scan a stored table with its declared columns."""
    return read_with_partition(spark, layout, table, after).select(*TABLES[table].schema.fieldNames())


def ensure_tables(spark: SparkSession, layout: Layout, tables=None) -> DataFrame:
    """Create every missing table, empty.

    Returns one row per table: layer, table name, location, partition column, number of
    columns and of column comments, and whether it was created now.
    """
    rows = []
    with Commit(spark, layout) as commit:
        for name in tables or TABLES:
            spec, created = TABLES[name], name not in commit.content["tables"]
            commit.content["tables"].setdefault(name, [])
            comments = sum(1 for f in spec.schema.fields if f.metadata.get("comment"))
            rows.append((spec.layer, spec.name, layout.path(name), spec.partition_col, len(spec.schema.fields),
                         comments, created))
        commit.done = not any(r[-1] for r in rows)
    return spark.createDataFrame(rows, "layer string, table_name string, location string, "
                                       "partition_column string, columns int, commented_columns int, "
                                       "created boolean")


# ------------------------------------------------------------------ merging

def _bucket(key: str):
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def _add_keys(commit: Commit, rows: DataFrame, key: str, keys_table: str) -> None:
    commit.append(rows.select(key, _bucket(key).alias("bucket")), keys_table)


def insert_new(commit: Commit, source: DataFrame, table: str, key: str, keys_table: str | None = None) -> DataFrame:
    """Insert-only merge: append the rows of ``source`` whose key is not stored yet, and return them.

    ``source`` must hold one row per key. Stored keys are kept apart from the facts, dealt into
    buckets by hash. Only buckets that a new key falls into are read. The new keys, of which
    there are few, go to the stored ones and not the other way round. The first load of a table
    has nothing to compare with, so its keys are dealt out only when a second one comes.
    """
    spark, layout = commit.spark, commit.layout
    merging = bool(commit.content["tables"].get(table))
    if merging:
        source = stored(source, "merge-source")
        known = read_stored(spark, layout, keys_table or table)
        if keys_table and not commit.content["tables"].get(keys_table):
            _add_keys(commit, read_stored(spark, layout, table), key, keys_table)
            known = commit.written(keys_table)
        if keys_table:
            touched = [r[0] for r in source.select(_bucket(key)).distinct().collect()]
            known = known.where(F.col("bucket").isin(touched))
        source = source.join(known.select(key).join(source.select(key), key, "left_semi"), key, "left_anti")
    commit.append(source, table)
    added = commit.written(table)
    if keys_table and merging:
        _add_keys(commit, added, key, keys_table)
    return added


# ------------------------------------------------------------------ compaction

def partition_files(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    """``(partition, files, bytes)`` of a partitioned table; no column of its rows is read."""
    rows = read_with_partition(spark, layout, table)
    return (rows.select(F.col(TABLES[table].partition_col).alias("partition"), F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_size").alias("size")).distinct()
            .groupBy("partition").agg(F.count("*").alias("files"), F.sum("size").alias("bytes")))


def compact(spark: SparkSession, layout: Layout, names, file_bytes: int = FILE_BYTES) -> None:
    """Merge the small files of each partition into one for every started ``file_bytes``.

    Partitions that have no more files than that are left alone. All others are replaced in
    one commit, row for row. A table with rows that one of its readers has yet to take over
    waits for the next time, since merged files no longer tell new rows from old.
    """
    with Commit(spark, layout) as commit:
        commit.done = True
        for table in names:
            newest = max((e["number"] for e in commit.content["tables"].get(table, [])), default=0)
            if any(0 <= commit.seen(reader) < newest for reader in READERS.get(table, ())):
                continue
            files = {r.partition: math.ceil(r.bytes / file_bytes) for r in partition_files(spark, layout, table)
                     .where(F.col("files") > F.ceil(F.col("bytes") / file_bytes)).collect()}
            if files:
                commit.rewrite(table, files)
                commit.done = False
