"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.storage import map_texts
from churnlake.llm.tokens import word_tokenizer
from churnlake.plans.tables import path_exists

KEYS = ["source", "lang", "tokenizer_version"]


def document_tokens(docs: DataFrame, tokenizer_path: str, tokenizer_version: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer_version, tokens)``; null texts have no tokens."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_tokenizer(tokenizer_path)
        for rows in batches:
            yield rows.drop(columns="text").assign(tokens=[len(encoder.ids(t)) // 4 for t in rows["text"]])

    counted = map_texts(docs.select("doc_id", "source", "lang", "text"),
                        run, "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer_version", F.lit(tokenizer_version))


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the counts ``before`` into ``after``, as rows with ``sign`` -1 or 1.

    An insert is one row, a delete is one row, and a revised count, source or language is
    one of each. Both inputs are like `document_tokens`; rows in both cancel out.
    """
    columns = ["doc_id", *KEYS, "tokens"]
    both = (before.select(*columns, F.lit(-1).alias("sign"))
            .unionByName(after.select(*columns, F.lit(1).alias("sign"))))
    net = both.groupBy(columns).agg(F.sum("sign").alias("sign"))
    return net.where("sign <> 0")


def commit_changes(changes: DataFrame, table: str, batch: int) -> None:
    """Add a batch of signed changes to the totals in ``table``, once however often it is committed.

    A batch owns one folder of net sums, whose single file appears only when complete. A
    batch that is there stays as it is; one that broke off is written anew.
    """
    if path_exists(changes.sparkSession, f"{table}/batch={batch:012d}/_SUCCESS"):
        return
    net = changes.groupBy(KEYS).agg(F.sum("sign").cast("long").alias("documents"),
                                    F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"))
    net.coalesce(1).write.mode("overwrite").parquet(f"{table}/batch={batch:012d}")


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """``(source, lang, tokenizer_version, documents, tokens)`` over all committed batches.

    Keys without any document left are not listed. Null sources and languages are keys too.
    Without any batch there are no totals.
    """
    schema = "source string, lang string, tokenizer_version string, documents long, tokens long"
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(schema).option("basePath", table).parquet(f"{table}/batch=*")
    return (batches.groupBy(KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
