"""Standings history and point-in-time lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
)

from creaseline.feeds.messages import MATCHES, is_delete
from creaseline.functions.labels import is_true
from creaseline.functions.laws import league_points
from creaseline.gold.results import RECORD_COLUMNS, team_results
from creaseline.operators.blocked_window import BlockedWindow
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, explode_roles, union_all
from creaseline.silver.cleaning import MATCH_FILL_VALUES
from creaseline.sources.scratch import checkpoint

_STANDINGS_INPUT_COLUMNS = ("season", "team1", "team2", "winner", "result")
# Timestamps are in epoch microseconds; this sentinel sorts before every message.
_MIN_TIMESTAMP_MICROS = -(2**63)
_MICROS_PER_HOUR = 3600 * 10**6


def _event_time_window(key: str) -> BlockedWindow:
    return BlockedWindow([key], ["moment"], expr(f"moment DIV {_MICROS_PER_HOUR}"))


def _build_validity_intervals(matches: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each match version, valid from `moment` to `until` (the match's next message)."""
    event_micros = unix_micros("event_time").alias("moment")
    latest = F.max(struct("event_id", "op", *_STANDINGS_INPUT_COLUMNS))
    versions = checkpoint(aggregate(messages, ["id", event_micros], state=latest))
    match_window = _event_time_window("id")
    feed_versions = match_window.apply(versions, until=match_window.following("moment"))

    first_event_times = Lookup(
        aggregate(versions, ["id"], until=F.min("moment")), MATCHES.key
    )
    base_versions = first_event_times.join(
        matches.select("id", *_STANDINGS_INPUT_COLUMNS), "left"
    )
    return union_all(
        [
            base_versions.withColumn("moment", lit(_MIN_TIMESTAMP_MICROS)),
            feed_versions.select("id", "moment", "until", "state.*").filter(
                ~is_delete()
            ),
        ]
    )


def _to_timestamp(micros_column: str) -> Column:
    return timestamp_micros(nullif(col(micros_column), lit(_MIN_TIMESTAMP_MICROS)))


def standings_history(matches: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one standings row per team, season and interval `valid_from` <= t < `valid_to`.

    Each match version emits a positive delta when it takes effect and a negative one when it is
    superseded. The history is the running sum of these deltas. A null bound is open-ended.
    """
    versions = _build_validity_intervals(matches, messages).fillna(
        {"winner": MATCH_FILL_VALUES["winner"]}
    )
    bounds = {"at": "moment", "sign": lit(1)}, {"at": "until", "sign": lit(-1)}
    signed_results = team_results(versions, "moment", "until").select(
        "*", explode_roles(*bounds)
    )
    deltas = aggregate(
        signed_results.dropna(subset=["at"]),
        [struct("season", "team").alias("side"), col("at").alias("moment")],
        **{f"{name}_step": F.sum(col("sign") * col(name)) for name in RECORD_COLUMNS},
    )
    deltas = checkpoint(
        deltas.filter(" OR ".join(f"{name}_step <> 0" for name in RECORD_COLUMNS))
    )

    team_window = _event_time_window("side")
    running_totals = {
        name: team_window.running_sum(f"{name}_step") for name in RECORD_COLUMNS
    }
    intervals = team_window.apply(
        deltas, **running_totals, until=team_window.following("moment")
    )
    return intervals.filter("matches_played > 0").select(
        "side.*",
        _to_timestamp("moment").alias("valid_from"),
        _to_timestamp("until").alias("valid_to"),
        *RECORD_COLUMNS,
        league_points().alias("points"),
    )


def standings_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the standings at `as_of`, including messages with exactly that timestamp."""
    out_of_range = is_true(col("valid_from") > as_of) | is_true(
        col("valid_to") <= as_of
    )
    return history.filter(~out_of_range).drop("valid_from", "valid_to")
