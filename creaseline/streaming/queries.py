"""Queries that run each streaming job over all available raw data and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables
from creaseline.streaming import bronze, feeds
from creaseline.streaming.sinks import StreamTarget


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery], table: str, *inputs: DataFrame
) -> StreamTarget:
    target = StreamTarget(Namespace.scratch(inputs[0].sparkSession), table)
    job(*inputs, target).awaitTermination()
    return target


def stream_silver_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deliveries as their files arrive and append them to the silver table."""
    balls = RawTables(spark, data_dir).stream("bronze_deliveries")
    target = _run_stream_to_completion(
        bronze.append_silver_deliveries, "deliveries", balls
    )
    return target.namespace.read(target.table)


def stream_batter_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the season batting leaderboard as deliveries arrive."""
    raw = RawTables(spark, data_dir)
    balls = raw.stream("bronze_deliveries")
    target = _run_stream_to_completion(
        bronze.keep_batter_leaderboard, "leaderboard", balls, raw.matches
    )
    return bronze.read_leaderboard(target)


def stream_dedupe_ball_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ball messages and flag those sent late."""
    feed = RawTables(spark, data_dir).stream("ball_feed")
    return (
        _run_stream_to_completion(feeds.append_distinct_messages, "ball_messages", feed)
        .by_match()
        .read()
    )


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the score of each innings, applying the scorers' corrections and deletions."""
    feed = RawTables(spark, data_dir).stream("ball_feed")
    return (
        _run_stream_to_completion(feeds.keep_scoreboard, "scoreboard", feed)
        .by_match()
        .read()
    )


def stream_scoring_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live match scoring over ten-minute sliding windows."""
    feed = RawTables(spark, data_dir).stream("ball_feed")
    return (
        _run_stream_to_completion(feeds.keep_scoring_windows, "scoring_windows", feed)
        .by_match()
        .read()
    )


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split live matches into play sessions to identify innings breaks and rain delays."""
    feed = RawTables(spark, data_dir).stream("ball_feed")
    return (
        _run_stream_to_completion(feeds.keep_play_sessions, "play_sessions", feed)
        .by_match()
        .read()
    )


def stream_balls_with_toss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live balls with season, venue and toss, regardless of which feed arrives first."""
    raw = RawTables(spark, data_dir)
    input_streams = raw.stream("ball_feed"), raw.stream("match_feed")
    return (
        _run_stream_to_completion(
            feeds.keep_balls_with_toss, "balls_with_toss", *input_streams
        )
        .by_match()
        .read()
    )


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the standings, retracting results that are overturned or withdrawn."""
    feed = RawTables(spark, data_dir).stream("match_feed")
    return feeds.standings_table(
        _run_stream_to_completion(feeds.keep_standings, "standings", feed)
    ).read()
