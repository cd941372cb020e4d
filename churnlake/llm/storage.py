"""Intermediate tables kept in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from churnlake.session import new_work_dir

TEXT_BATCH_ROWS = 1000


def map_texts(df: DataFrame, run: Callable, schema) -> DataFrame:
    """``df.mapInPandas`` with few rows in a batch.

    Whole texts are long, and workers hold several copies of a batch. The session keeps the
    smaller batch size.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_BATCH_ROWS)
    return df.mapInPandas(run, schema)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The given column names, each lengthened until ``df`` has no column of that name."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that outlive every executor instead of
    recomputing, and possibly re-dealing, what came before.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
