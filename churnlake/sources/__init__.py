"""Readers of the landed feeds and the stored layers."""

from churnlake.sources.feeds import Landing, load_landing, read_feed_csv, read_table

__all__ = ["Landing", "load_landing", "read_feed_csv", "read_table"]
