"""Transformations that derive scores, scoring windows, sessions and toss details from messages.

These are batch functions over deduplicated messages. `creaseline.streaming.feeds` applies them
incrementally.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    struct,
    unix_micros,
)

from creaseline.feeds.messages import BALLS
from creaseline.functions.labels import flag
from creaseline.functions.laws import is_boundary, is_legal
from creaseline.functions.measures import total
from creaseline.functions.ratios import exact_per_over
from creaseline.operators.relational import aggregate, alias_columns, sum_columns
from creaseline.schemas import INNINGS_KEY

WINDOW_LENGTH = "10 minutes"
WINDOW_STEP = "5 minutes"
SESSION_GAP = timedelta(minutes=10)
TOSS_JOIN_WINDOW = timedelta(hours=8)
TOSS_COLUMNS = ("season", "venue", "toss_winner")


def _scoring_measures() -> dict[str, Column]:
    return {
        "balls": count("*"),
        "runs": total("total_runs"),
        "wickets": total("is_wicket"),
    }


def _time_bucket(duration: timedelta) -> Column:
    """Return the index of the time bucket of width `duration` that contains `event_time`."""
    event_micros = "unix_micros(event_time)"
    bucket_micros = duration // timedelta(microseconds=1)
    return expr(
        f"({event_micros} - pmod({event_micros}, {bucket_micros})) DIV {bucket_micros}"
    )


def scoreboard(messages: DataFrame) -> DataFrame:
    """Return the score and latest ball of each innings, after all corrections and deletions."""
    position_columns = alias_columns({"last_over": "over", "last_ball": "ball"})
    innings = aggregate(
        BALLS.standing(messages),
        INNINGS_KEY,
        runs=total("total_runs"),
        wickets=total("is_wicket"),
        legal_balls=count_if(is_legal()),
        latest=F.max(struct(*position_columns, "batting_team", "batter", "bowler")),
    )
    run_rate = exact_per_over("runs", "legal_balls").alias("run_rate")
    return innings.select(
        *INNINGS_KEY, "runs", "wickets", "legal_balls", "latest.*", run_rate
    )


def scoring_windows(balls: DataFrame) -> DataFrame:
    """Aggregate scoring per match over ten-minute windows that slide every five minutes."""
    measures = {**_scoring_measures(), "boundaries": count_if(is_boundary())}
    window = F.window("event_time", WINDOW_LENGTH, WINDOW_STEP)
    bounds = alias_columns({"window_start": "window.start", "window_end": "window.end"})
    return aggregate(balls, ["match_id", window], **measures).select(
        "match_id", *bounds, *measures
    )


def play_sessions(balls: DataFrame) -> DataFrame:
    """Sessionize each match's balls, splitting on gaps of more than ten minutes.

    Such a gap cannot occur within a ten-minute bucket, so balls are pre-aggregated per bucket and
    only the buckets of each match need sorting.
    """
    bounds = {"session_start": F.min("event_time"), "session_end": F.max("event_time")}
    buckets = aggregate(
        balls,
        ["match_id", _time_bucket(SESSION_GAP).alias("slot")],
        **bounds,
        **_scoring_measures(),
    )
    match_window = Window.partitionBy("match_id").orderBy("slot")
    gap_micros = unix_micros("session_start") - unix_micros(
        lag("session_end").over(match_window)
    )
    is_new_session = flag(gap_micros > SESSION_GAP // timedelta(microseconds=1))
    return aggregate(
        buckets.withColumn("resumed", is_new_session).withColumn(
            "session", F.sum("resumed").over(match_window)
        ),
        ["match_id", "session"],
        session_start=F.min("session_start"),
        session_end=F.max("session_end"),
        **sum_columns(*_scoring_measures()),
    ).drop("session")


def balls_with_toss(messages: DataFrame) -> DataFrame:
    """Left join each new ball to every toss of its match in the preceding eight hours.

    The join key includes an eight-hour bucket to avoid comparing tosses far outside that range.
    """
    bucket = _time_bucket(TOSS_JOIN_WINDOW)
    event_micros = unix_micros("event_time")
    tosses = messages.filter(col("op") == "toss").select(
        *alias_columns(
            {
                "toss_event_id": "event_id",
                "toss_match": "match_id",
                "tossed": event_micros,
            }
        ),
        *TOSS_COLUMNS,
        explode(array(bucket, bucket + 1)).alias("reached_slot"),
    )
    ball_columns = ["event_time", "match_id", "inning", "over", "ball", "total_runs"]
    balls = messages.filter(col("op") == "new").select("event_id", *ball_columns)
    join_condition = (
        (col("match_id") == col("toss_match"))
        & (bucket == col("reached_slot"))
        & (event_micros - col("tossed")).between(
            0, TOSS_JOIN_WINDOW // timedelta(microseconds=1)
        )
    )
    joined_df = balls.join(tosses, join_condition, "left")
    return joined_df.select("event_id", "toss_event_id", *ball_columns, *TOSS_COLUMNS)
