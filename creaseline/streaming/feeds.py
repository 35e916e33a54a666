"""Streaming jobs for scorer feeds. Results do not depend on arrival order, batching or restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from creaseline.feeds.messages import MATCHES
from creaseline.feeds.season_totals import SeasonTotals
from creaseline.functions.laws import league_points
from creaseline.gold.results import RECORD_COLUMNS, team_results
from creaseline.operators.lookup import KeySet
from creaseline.operators.relational import empty_like, union_all
from creaseline.schemas import BALL_KEY
from creaseline.silver.cleaning import clean_matches
from creaseline.streaming import live
from creaseline.streaming.journal import (
    append_deduplicated,
    stream_match_updates,
    maintain_per_match_table,
)
from creaseline.streaming.sinks import StreamTarget

LATE_AFTER_MICROS = 60 * 1_000_000
_HEADER_COLUMNS = ("event_id", "event_time", "op")


def _select_new_balls(ball_feed: DataFrame, *columns: str) -> DataFrame:
    return ball_feed.filter(col("op") == "new").select(*_HEADER_COLUMNS, *columns)


def append_distinct_messages(
    ball_feed: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append ball messages, deduplicated with no time limit; flag those sent over a minute late."""
    delay_micros = unix_micros("sent_at") - unix_micros("event_time")
    is_late = (delay_micros > LATE_AFTER_MICROS).alias("is_late")
    messages = ball_feed.select(*_HEADER_COLUMNS, *BALL_KEY, "total_runs", is_late)
    return append_deduplicated(messages, target)


def keep_scoreboard(ball_feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain the score of each innings, applying ball corrections and deletions."""
    return maintain_per_match_table(
        ball_feed.drop("sent_at", "note"), live.scoreboard, target
    )


def keep_scoring_windows(ball_feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain per-match scoring totals over ten-minute sliding windows."""
    balls = _select_new_balls(
        ball_feed, "match_id", "batsman_runs", "total_runs", "is_wicket"
    )
    return maintain_per_match_table(balls, live.scoring_windows, target)


def keep_play_sessions(ball_feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain each match's play sessions; a late-arriving ball can merge two sessions."""
    balls = _select_new_balls(ball_feed, "match_id", "total_runs", "is_wicket")
    return maintain_per_match_table(balls, live.play_sessions, target)


def keep_balls_with_toss(
    ball_feed: DataFrame, match_feed: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Write live balls immediately and backfill their toss columns when the toss arrives."""
    tosses = match_feed.filter(col("op") == "toss").select(
        *_HEADER_COLUMNS, col("id").alias("match_id"), *live.TOSS_COLUMNS
    )
    messages = union_all(
        [_select_new_balls(ball_feed, *BALL_KEY, "total_runs"), tosses]
    )
    return maintain_per_match_table(messages, live.balls_with_toss, target)


def _get_standings_contributions(messages: DataFrame) -> DataFrame:
    """Return each match's contribution to the standings, based on its latest message."""
    completed_df = MATCHES.standing(messages).dropna(subset=["result"])
    return team_results(clean_matches(completed_df)).withColumn(
        "points", league_points()
    )


def standings_table(target: StreamTarget) -> SeasonTotals:
    """Return the table maintained by `keep_standings`."""
    measures = [*RECORD_COLUMNS, "points"]
    return SeasonTotals(
        target.namespace, target.table, ["team"], measures, target.partition_rows
    )


def keep_standings(match_feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain the standings, retracting results that are overturned or withdrawn."""
    messages = match_feed.drop("sent_at").withColumn("match_id", col("id"))
    standings = standings_table(target)
    standings.start_from(_get_standings_contributions(empty_like(messages)))

    def update_standings(match_keys: KeySet, history_df: DataFrame) -> None:
        standings.restate(match_keys, _get_standings_contributions(history_df))

    return stream_match_updates(messages, update_standings, target)
