"""Version history (SCD Type 2) of match records, for auditing past reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from creaseline.feeds.messages import MESSAGE_ORDER, is_delete
from creaseline.operators.blocked_window import BlockedWindow
from creaseline.silver.records import MATCH_DETAIL_COLUMNS
from creaseline.sources.scratch import checkpoint

_REPORT_COLUMNS = ("is_deleted", "venue", "winner", "result", "result_margin")


def match_versions(messages: DataFrame) -> DataFrame:
    """Return a numbered version and validity interval for each message that changed its match.

    Messages are sorted in hourly blocks to limit skew from matches with very many messages.
    """
    window = BlockedWindow(
        ["id"], MESSAGE_ORDER, expr("unix_seconds(event_time) DIV 3600")
    )
    state = struct("is_deleted", *MATCH_DETAIL_COLUMNS).alias("state")
    states = (
        messages.withColumn("is_deleted", is_delete())
        .select("id", *MESSAGE_ORDER, state)
        .distinct()
    )
    with_previous = window.apply(states, before=window.previous("state"))
    changes = checkpoint(with_previous.filter(~col("state").eqNullSafe(col("before"))))
    versions = window.apply(
        changes, version=window.row_number(), valid_to=window.following("event_time")
    )
    return versions.select(
        "id",
        col("version").cast("int"),
        "event_id",
        col("event_time").alias("valid_from"),
        "valid_to",
        *[f"state.{name}" for name in _REPORT_COLUMNS],
    )
