"""Persistent journal of every message ingested by a feed stream.

Messages and their duplicates can arrive arbitrarily late, and results must not depend on that. A
watermark would drop late messages, and a state store without one would grow unbounded on the
executors. Feed streams therefore store their state in a table, partitioned so that a micro-batch
reads only the partitions that contain its matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creaseline.operators.lookup import KeySet
from creaseline.operators.relational import empty_like
from creaseline.streaming.sinks import StreamTarget

# Event IDs are only unique within a feed, so `op` disambiguates them when feeds share a journal.
_DEDUP_KEY = ["event_id", "op"]


def append_deduplicated(messages: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append deduplicated messages to the target table. Messages must have a `match_id`."""
    table = target.by_match()
    table.create_if_missing(empty_like(messages))
    return target.each_batch(
        messages, lambda batch_df, _: table.append_unseen(batch_df, _DEDUP_KEY)
    )


def stream_match_updates(
    messages: DataFrame,
    update: Callable[[KeySet, DataFrame], None],
    target: StreamTarget,
) -> StreamingQuery:
    """Append each batch to `<table>_journal`; pass its match keys and their history to `update`."""
    journal = target.by_match("_journal")
    journal.create_if_missing(empty_like(messages))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        journal.append_unseen(batch_df, _DEDUP_KEY)
        match_keys = KeySet(batch_df, journal.key)
        update(match_keys, journal.rows_with(match_keys))

    return target.each_batch(messages, process_batch)


def maintain_per_match_table(
    messages: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: StreamTarget,
) -> StreamingQuery:
    """Maintain the target table as the result of `transform` over all deduplicated messages.

    `transform` must process each match independently. Only the matches in a batch are recomputed
    and overwritten, so late, duplicate and replayed messages all produce the same table.
    """
    table = target.by_match()
    table.create_if_missing(transform(empty_like(messages)))

    def recompute_matches(match_keys: KeySet, history_df: DataFrame) -> None:
        table.replace_keys(match_keys, transform(history_df))

    return stream_match_updates(messages, recompute_matches, target)
