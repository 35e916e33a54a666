"""Team reports: points tables, head-to-head records, win streaks and phase profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    rint,
    struct,
    try_divide,
    when,
)

from creaseline.functions.labels import flag, is_true
from creaseline.functions.laws import (
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    FINISHED_RESULTS,
    NO_RESULT,
    PHASES,
    WICKETS_PER_INNINGS,
    league_points,
    phase,
)
from creaseline.functions.measures import total, sum_if
from creaseline.functions.parsing import iso_date
from creaseline.operators.blocked_window import BlockedWindow
from creaseline.operators.relational import aggregate, explode_roles, alias_columns
from creaseline.operators.tally import tally
from creaseline.reports.chronology import match_order_window
from creaseline.schemas import INNINGS_KEY
from creaseline.silver.records import (
    get_dated_matches,
    aggregate_scoring,
    get_unique_matches,
)
from creaseline.sources.scratch import checkpoint

_TEAM_SEASON_KEY = ["season", "team"]


def _get_team_appearances(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per distinct non-null `team`, with a `won` flag."""
    teams = array_distinct(array("team1", "team2"))
    appearances = matches.withColumn("team", explode(teams)).dropna(subset=["team"])
    return appearances.withColumn("won", is_true(col("winner") == col("team")))


def _explode_team_roles(totals: DataFrame) -> DataFrame:
    """Explode scoring totals into batting and bowling `team` rows, with a `batted` flag."""
    batting = {"team": "batting_team", "batted": lit(True)}
    bowling = {"team": "bowling_team", "batted": lit(False)}
    return totals.select("*", explode_roles(batting, bowling)).dropna(subset=["team"])


def _run_rate_if(condition: Column) -> Column:
    return try_divide(
        BALLS_PER_OVER * sum_if(condition, "runs"), sum_if(condition, "balls")
    )


def _net_run_rates(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute net run rate per team and season. An all-out innings counts as twenty overs."""
    main_innings = deliveries.filter(col("inning").isin(1, 2))
    innings = aggregate_scoring(
        main_innings, [*INNINGS_KEY, "batting_team", "bowling_team"]
    )
    is_all_out = col("wickets") >= WICKETS_PER_INNINGS
    balls = when(is_all_out, BALLS_PER_INNINGS).otherwise(col("legal_balls"))
    finished = matches.filter(col("result").isin(*FINISHED_RESULTS)).select(
        "match_id", "season"
    )
    team_totals = _explode_team_roles(
        innings.withColumn("balls", balls).join(finished, "match_id")
    )
    net_run_rate = _run_rate_if(col("batted")) - _run_rate_if(~col("batted"))
    return aggregate(team_totals, _TEAM_SEASON_KEY, net_run_rate=net_run_rate)


def points_table(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Rank each season's teams by points, then by net run rate with nulls last."""
    unique_matches = get_unique_matches(matches).dropna(subset=["season"])
    points = aggregate(
        _get_team_appearances(unique_matches),
        _TEAM_SEASON_KEY,
        played=count("*"),
        wins=count_if("won"),
        no_results=count_if(col("result") == NO_RESULT),
    ).select(*_TEAM_SEASON_KEY, "played", league_points().alias("points"))
    table = checkpoint(
        points.join(
            _net_run_rates(deliveries, unique_matches), _TEAM_SEASON_KEY, "left"
        )
    )

    # A season partition holds every league's teams, so rank it in blocks of points and run rate.
    by_points = -col("points")
    by_rate = coalesce(-col("net_run_rate"), lit(math.inf))
    block_key = struct(by_points, rint(by_rate * 10))
    window = BlockedWindow(["season"], [by_points, by_rate], block_key)
    ranked = window.apply(table, position=window.rank())
    return ranked.withColumn("position", col("position").cast("int"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of opponents, regardless of home or away."""
    team_a = least("team1", "team2")
    team_b = greatest("team1", "team2")
    winner = col("winner")
    match_date = iso_date("date")
    return aggregate(
        get_unique_matches(matches).filter(col("team1") != col("team2")),
        alias_columns({"team_a": team_a, "team_b": team_b}),
        played=count("*"),
        wins_a=count_if(winner == team_a),
        wins_b=count_if(winner == team_b),
        undecided=count_if(~is_true(winner.isin(team_a, team_b))),
        first_date=F.min(match_date),
        last_date=F.max(match_date),
    )


def win_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest and current win streaks, ignoring abandoned matches."""
    played = get_dated_matches(matches).filter(~is_true(col("result") == NO_RESULT))
    appearances = checkpoint(
        _get_team_appearances(played).select("team", "date", "match_id", "won")
    )
    window = match_order_window("team")
    # Gaps and islands: all wins in a streak share the same running count of non-wins.
    with_streak_ids = window.apply(
        appearances, setbacks=window.running_sum(flag(~col("won")))
    )
    win_date = when(col("won"), col("date"))
    streaks = aggregate(
        with_streak_ids,
        ["team", "setbacks"],
        matches=count("*"),
        length=count_if("won"),
        start=F.min(win_date),
        end=F.max(win_date),
    )
    longest_then_earliest = struct("length", -col("setbacks"))
    return aggregate(
        streaks,
        ["team"],
        matches=F.sum("matches"),
        wins=F.sum("length"),
        longest_streak=F.max("length"),
        streak_start=max_by("start", longest_then_earliest),
        streak_end=max_by("end", longest_then_earliest),
        current_streak=max_by("length", "setbacks"),
    )


def phase_profiles(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return runs per over scored and conceded in each phase, one row per team and season."""
    totals = {"runs": total("total_runs"), "balls": count("ball")}
    phases = tally(deliveries, ["batting_team", "bowling_team", phase()], totals)
    rates = {
        f"{phase_name.lower()}_{suffix}": _run_rate_if(
            role_filter & (col("phase") == phase_name)
        )
        for suffix, role_filter in [
            ("scored", col("batted")),
            ("conceded", ~col("batted")),
        ]
        for phase_name in PHASES
    }
    return aggregate(
        _explode_team_roles(phases.by(matches, "season")), _TEAM_SEASON_KEY, **rates
    )
