"""Streaming jobs that process bronze delivery files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from creaseline.feeds.season_totals import TOTALS_PARTITION_FACTOR
from creaseline.functions.laws import striker_out
from creaseline.functions.measures import total
from creaseline.functions.ratios import percent
from creaseline.operators.lookup import KeySet
from creaseline.operators.relational import (
    aggregate,
    join_null_safe,
    empty_like,
    sum_columns,
    union_all,
)
from creaseline.operators.tally import MatchAggregate, tally
from creaseline.silver.cleaning import clean_deliveries
from creaseline.sources.ranged import RangeTable
from creaseline.sources.scratch import checkpoint
from creaseline.streaming.sinks import StreamTarget

_LEADERBOARD_KEY = ("season", "batter")
_LEADERBOARD_MEASURES = ("runs_scored", "balls_faced", "fours", "sixes", "dismissals")


def append_silver_deliveries(balls: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Clean incoming deliveries and append them to a silver table."""
    return target.append(clean_deliveries(balls))


def _leaderboard_table(target: StreamTarget) -> RangeTable:
    partition_rows = 1 + target.partition_rows // TOTALS_PARTITION_FACTOR
    return RangeTable(
        target.namespace, target.table, xxhash64(*_LEADERBOARD_KEY), partition_rows
    )


def read_leaderboard(target: StreamTarget) -> DataFrame:
    """Read the table maintained by `keep_batter_leaderboard`."""
    return _leaderboard_table(target).read().drop("last_batch")


def _aggregate_per_match(balls: DataFrame) -> MatchAggregate:
    batter_runs = col("batsman_runs")
    measures = {
        "runs_scored": total(batter_runs),
        "balls_faced": count("ball"),
        "fours": count_if(batter_runs == 4),
        "sixes": count_if(batter_runs == 6),
        "dismissals": count_if(striker_out()),
    }
    return tally(balls, ["batter"], measures)


def _build_leaderboard_rows(partial_totals_df: DataFrame) -> DataFrame:
    totals_df = aggregate(
        partial_totals_df,
        _LEADERBOARD_KEY,
        **sum_columns(*_LEADERBOARD_MEASURES),
        last_batch=F.max("last_batch"),
    )
    return totals_df.withColumn("strike_rate", percent("runs_scored", "balls_faced"))


def keep_batter_leaderboard(
    balls: DataFrame, matches: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Incrementally update batting totals per season and batter.

    Each micro-batch is aggregated by match and batter, joined to only the matches it references,
    and merged into the stored totals. Each row records its `last_batch`, so replays are idempotent.
    """

    def build_increments(
        match_totals: MatchAggregate, batch_matches_df: DataFrame, batch_id: int
    ) -> DataFrame:
        season_totals_df = match_totals.by(batch_matches_df, "season")
        return _build_leaderboard_rows(
            season_totals_df.withColumn("last_batch", lit(batch_id).cast("long"))
        )

    leaderboard = _leaderboard_table(target)
    leaderboard.create_if_missing(
        build_increments(_aggregate_per_match(empty_like(balls)), matches, 0)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        match_totals = MatchAggregate(
            checkpoint(_aggregate_per_match(batch_df).rows), _LEADERBOARD_MEASURES
        )
        batch_matches_df = KeySet(match_totals.rows, col("match_id")).scan(
            matches, "id"
        )
        increments_df = checkpoint(
            build_increments(match_totals, batch_matches_df, batch_id)
        )

        def merge_increments(existing_df: DataFrame) -> DataFrame:
            already_applied_df = existing_df.filter(col("last_batch") >= batch_id)
            return _build_leaderboard_rows(
                union_all(
                    [
                        existing_df,
                        join_null_safe(
                            increments_df,
                            already_applied_df,
                            _LEADERBOARD_KEY,
                            "left_anti",
                        ),
                    ]
                )
            )

        leaderboard.rewrite(leaderboard.partitions_of(increments_df), merge_increments)

    return target.each_batch(balls, upsert_batch)
