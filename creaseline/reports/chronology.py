"""Chronological ordering of matches per team or player."""

from __future__ import annotations

from pyspark.sql.functions import trunc

from creaseline.operators.blocked_window import BlockedWindow


def match_order_window(partition_column: str) -> BlockedWindow:
    """Return a window ordered by `date` and `match_id`, in monthly blocks to mitigate skew."""
    return BlockedWindow(
        [partition_column], ["date", "match_id"], trunc("date", "month")
    )
