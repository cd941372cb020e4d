"""Landed feeds: the notification log, the payment and order feed rows, the snapshot plan.

A landed feed row is a CSV line as a positional, all-text reader returns it,
with the object it came from and, when the line had the wrong number of fields,
the raw line. :func:`read_feed_csv` produces exactly that shape from CSV files on
storage; :func:`load_landing` reads the same shape from Parquet copies.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import schemas
from churnlake.functions.expressions import route_entity
from churnlake.session import concurrently, stored

TASK_FILES = 500  # files that one task opens, where there are many
BATCH_RECORDS = 10_000
CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt_record", "escape": '"'}
_FIELD = r'(?:"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+)'
CLOSED_FIELDS = re.compile(rf"{_FIELD}(?:,{_FIELD})*+\Z")  # no quoted field is still open at the end


@dataclass(frozen=True)
class Landing:
    """The four landed inputs of one run."""

    feed_objects: DataFrame
    payment_feed: DataFrame
    order_feed: DataFrame
    snapshot_plan: DataFrame | None = None

    def of_objects(self, feed_objects: DataFrame) -> Landing:
        """Only these objects and their rows."""
        names = feed_objects.select("object_name").distinct()
        return Landing(feed_objects, self.payment_feed.join(names, "object_name", "left_semi"),
                       self.order_feed.join(names, "object_name", "left_semi"), self.snapshot_plan)


@dataclass(frozen=True)
class CsvLanding:
    """A landing folder of CSV files, payments and orders mixed, and the notifications about them."""

    feed_objects: DataFrame
    folder: str

    def of_objects(self, feed_objects: DataFrame) -> Landing:
        """These objects and their rows; no other file of the folder is opened or listed."""
        return read_csv_landing(feed_objects.sparkSession, self.folder, feed_objects)


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Scan one Parquet table ``root/name.parquet`` (or a directory of that name)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_landing(spark: SparkSession, root: str) -> Landing:
    """Read the notification log, both feeds and the snapshot plan under ``root``."""
    return Landing(
        feed_objects=read_table(spark, root, "feed_objects", schemas.FEED_OBJECTS),
        payment_feed=read_table(spark, root, "payment_feed", schemas.PAYMENT_FEED),
        order_feed=read_table(spark, root, "order_feed", schemas.ORDER_FEED),
        snapshot_plan=read_table(spark, root, "snapshot_plan", schemas.SNAPSHOT_PLAN),
    )


def read_feed_csv(spark: SparkSession, paths, entity: str, landing_root: str | None = None) -> DataFrame:
    """Read landed CSV files of one entity by position with the fixed all-text schema.

    The header line is skipped and columns bind by position. Lines with too few or
    too many fields keep the raw text in ``corrupt_record`` (a short line leaves its
    trailing fields NULL). ``object_name`` is the file path with ``landing_root``
    removed, as the object path under the bucket. Quoted fields may hold line breaks.
    """
    if entity == "payments":
        csv_schema = schemas.PAYMENT_CSV
    elif entity == "orders":
        csv_schema = schemas.ORDER_CSV
    else:
        raise ValueError(f"unknown feed entity: {entity!r}")
    read_schema = schemas.StructType(csv_schema.fields + [
        schemas.StructField("corrupt_record", schemas.StringType())])
    df = (spark.read.schema(read_schema)
          .options(**CSV_OPTIONS)
          .option("header", "true")
          .option("multiLine", "true")
          .option("enforceSchema", "true")
          .option("recursiveFileLookup", "true")
          .csv(paths))
    return _positional(df, csv_schema, landing_root)


def _positional(df: DataFrame, csv_schema: schemas.StructType, landing_root: str | None) -> DataFrame:
    # The path comes percent-encoded; a plus sign in it is a plus sign.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if landing_root:
        prefix = landing_root.rstrip("/") + "/"
        path = F.regexp_replace(path, r"^(file:)?/*" + _regex_escape(prefix.lstrip("/")), "")
    cols = [F.col(f.name) for f in csv_schema.fields]
    return df.select(*cols, path.alias("object_name"), F.col("corrupt_record"))


def read_csv_landing(spark: SparkSession, folder: str, feed_objects: DataFrame) -> Landing:
    """The files that ``feed_objects`` names, each read only under the layout of the feed it routes to.

    The tasks open the files by name, so any name will do, and no file list is gathered on the
    driver. Each file is opened once: its rows are stored and then read from there. Named objects
    without a file have no rows.
    """
    named = feed_objects.select("object_name", route_entity("object_name").alias("entity")).where("entity is not null")
    named = stored(named.distinct(), "named-files")
    counts = {r.entity: r["count"] for r in named.groupBy("entity").count().collect()}

    def feed(entity: str, csv_schema: schemas.StructType) -> DataFrame:
        tasks = min(counts.get(entity, 1), max(spark.sparkContext.defaultParallelism,
                                               math.ceil(counts.get(entity, 1) / TASK_FILES)))
        files = named.where(F.col("entity") == entity).select("object_name").repartition(tasks)
        columns = [*csv_schema.fieldNames(), "corrupt_record"]
        row = F.from_csv("record", ", ".join(f"{c} string" for c in columns), CSV_OPTIONS).alias("row")
        rows = files.mapInArrow(_file_records(folder), "object_name string, record string").select("object_name", row)
        return stored(rows.select(*[f"row.{c}" for c in columns[:-1]], "object_name", "row.corrupt_record"), "csv-rows")

    return Landing(feed_objects, *concurrently(lambda: feed("payments", schemas.PAYMENT_CSV),
                                               lambda: feed("orders", schemas.ORDER_CSV)))


def _file_records(folder: str) -> Callable:
    """A task's step from file names to the text of their records, header lines left out."""
    def read(names: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))  # Hadoop's names for S3
        for name in (n for batch in names for n in batch.column(0).to_pylist()):
            if store.get_file_info(f"{root}/{name}").type != FileType.File:
                continue
            with store.open_input_stream(f"{root}/{name}") as file:
                records = csv_records(io.TextIOWrapper(file, "utf-8", "replace", newline="\n"))
                next(records, None)
                while some := list(islice(records, BATCH_RECORDS)):
                    yield pa.RecordBatch.from_pydict({"object_name": [name] * len(some), "record": some})

    return read


def csv_records(lines: Iterable[str]) -> Iterator[str]:
    """Put lines together where a quoted field holds line breaks; empty lines are passed over."""
    begun = ""
    for line in lines:
        # Inside a quoted field, a line goes on as if the quote stood before it.
        is_open = ('"' in line or begun) and not CLOSED_FIELDS.match(f'" {line}' if begun else line)
        begun += line
        if not is_open:
            if record := begun.removesuffix("\n").removesuffix("\r"):
                yield record
            begun = ""
    if begun:
        yield begun


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
