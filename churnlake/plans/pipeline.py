"""The warehouse of one run over a landing: each table is written on first use, then read back.

A report or feature job names the tables it needs. Only those, and what they derive from, are
loaded, independent ones at the same time. :mod:`churnlake.plans.refresh` does the loading, so a job
given the layout of a warehouse in use adds to that one what has landed since.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnlake.plans import refresh
from churnlake.plans.tables import Commit, Layout, read_stored
from churnlake.session import new_work_dir
from churnlake.sources.feeds import Landing


FEEDS = {"stg_payments": {"payments"}, "stg_orders": {"orders"}, "fact_payments": {"payments"},
         "fact_orders": {"orders"}, "dim_providers": {"payments", "orders"}}


@dataclass
class Warehouse:
    """Every layer derived from one landing, in the tables of ``layout``."""

    landing: Landing
    layout: Layout
    loaded: set[str] = field(default_factory=set)

    @property
    def spark(self) -> SparkSession:
        return self.landing.feed_objects.sparkSession

    def load(self, *names: str) -> list[DataFrame]:
        """The named staging and warehouse tables; what is missing is staged and merged first."""
        feeds = set().union(*(FEEDS[n] for n in names)) - self.loaded
        if feeds:
            refresh.stage_landing(self.spark, self.landing, self.layout, only=feeds.pop() if len(feeds) == 1 else None)
        merges = [n for n in names if n in refresh.MERGES and n not in self.loaded]
        if merges:
            refresh.refresh_warehouse(self.spark, self.layout, merges)
        self.loaded |= set(names).union(*(FEEDS[n] for n in names))
        return [read_stored(self.spark, self.layout, n) for n in names]

    def keep(self, report: DataFrame, table: str) -> DataFrame:
        """Replace a report table in full and read it back."""
        with Commit(self.spark, self.layout) as commit:
            commit.replace(report, table)
            return commit.written(table).select(report.columns)

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per landed object: where it goes and whether it is sound. Sound ones are staged."""
        self.loaded |= {"payments", "orders"}
        return refresh.stage_landing(self.spark, self.landing, self.layout)

    @property
    def stg_payments(self) -> DataFrame:
        """The payment staging log."""
        return self.load("stg_payments")[0]

    @property
    def stg_orders(self) -> DataFrame:
        """The order staging log."""
        return self.load("stg_orders")[0]

    @property
    def dim_providers(self) -> DataFrame:
        """The provider dimension."""
        return self.load("dim_providers")[0]

    @property
    def fact_payments(self) -> DataFrame:
        """The payment fact, one row per payment id."""
        return self.load("fact_payments")[0]

    @property
    def fact_orders(self) -> DataFrame:
        """The order fact, one row per order id."""
        return self.load("fact_orders")[0]

    @property
    def facts(self) -> list[DataFrame]:
        """The payment and the order fact."""
        return self.load("fact_payments", "fact_orders")

    @property
    def tables(self) -> list[DataFrame]:
        """The provider dimension, the payment fact and the order fact."""
        return self.load("dim_providers", "fact_payments", "fact_orders")


def build(landing: Landing, layout: Layout | None = None) -> Warehouse:
    """The warehouse that this landing gives, in its own tables or added to those of ``layout``."""
    return Warehouse(landing, layout or Layout(new_work_dir(landing.feed_objects.sparkSession, "warehouse")))
