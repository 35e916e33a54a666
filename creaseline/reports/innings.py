"""Innings progression reports: scores by over, chase progress, wickets and bowling spells.

Deliveries are aggregated to one row per over or ball before any window function runs, so a match
loaded thousands of times does not produce a skewed window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from creaseline.functions.labels import flag
from creaseline.functions.laws import is_bowler_wicket
from creaseline.functions.parsing import overs_as_balls, plain_count
from creaseline.functions.ratios import exact_per_over
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, alias_columns, sum_columns
from creaseline.schemas import BALL_KEY, INNINGS_KEY, OVER_KEY
from creaseline.silver.records import (
    aggregate_scoring_by_ball,
    drop_null_ball_keys,
    aggregate_scoring,
    get_unique_matches,
    with_running_score,
)

HAT_TRICK = 3
# Bowlers take alternate overs, so within a spell their over numbers increase by two.
SPELL_STEP = 2
_BOWLER_INNINGS_KEY = [*INNINGS_KEY, "bowler"]


def over_progression(deliveries: DataFrame) -> DataFrame:
    """Return the score after each over, with the chasing team's lead at the same stage."""
    match_window = Window.partitionBy("match_id").orderBy("over")
    first_innings_runs = when(col("inning") == 1, col("runs")).otherwise(0)
    overs = aggregate_scoring(deliveries, OVER_KEY)
    overs = overs.withColumn("to_match", F.sum(first_innings_runs).over(match_window))
    derived_cols = {
        "legal_balls": "balls_gone",
        "run_rate": exact_per_over("score", "balls_gone"),
        "runs_ahead": when(col("inning") == 2, col("score") - col("to_match")),
    }
    return with_running_score(overs, "over").select(
        *OVER_KEY,
        "runs",
        "wickets",
        "score",
        "wickets_down",
        *alias_columns(derived_cols),
    )


def chase_states(
    deliveries: DataFrame, unique_matches: DataFrame, *grain: str
) -> DataFrame:
    """Return the running score, `runs_needed` and `balls_left` through the second innings.

    `grain` is 'over' or 'over', 'ball'. `unique_matches` must have one row per match, and its
    columns are passed through. Matches without a parseable target and over limit are excluded.
    """
    target_cols = {
        "target": plain_count("target_runs"),
        "allowance": overs_as_balls("target_overs"),
    }
    targets = unique_matches.withColumns(target_cols).dropna(subset=list(target_cols))
    chase = deliveries.filter(col("inning") == 2)
    totals = (
        aggregate_scoring_by_ball(chase)
        if "ball" in grain
        else aggregate_scoring(chase, OVER_KEY)
    )
    remaining_cols = {
        "runs_needed": greatest(col("target") - col("score"), lit(0)),
        "balls_left": greatest(col("allowance") - col("balls_gone"), lit(0)),
    }
    # A sort-merge join would buffer a sorted copy of the balls on top of the running score's sort.
    with_targets = totals.join(targets.hint("shuffle_hash"), "match_id")
    return with_running_score(with_targets, *grain).withColumns(remaining_cols)


def chase_progress(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the score, runs needed, balls left and required rate after each ball of a chase."""
    return chase_states(deliveries, get_unique_matches(matches), "over", "ball").select(
        *[
            "match_id",
            "over",
            "ball",
            "score",
            "wickets_down",
            "runs_needed",
            "balls_left",
        ],
        exact_per_over("runs_needed", "balls_left").alias("required_rate"),
    )


def fall_of_wickets(deliveries: DataFrame) -> DataFrame:
    """Return the score at each wicket and the runs and legal balls of the partnership it ended."""
    is_wicket = col("is_wicket") == 1
    dismissed = F.min(when(is_wicket, col("player_dismissed")))
    balls = aggregate_scoring(
        deliveries,
        BALL_KEY,
        "player_dismissed",
        fell=bool_or(is_wicket),
        player_dismissed=dismissed,
    )
    window = Window.partitionBy(*INNINGS_KEY).orderBy("over", "ball")
    stand_cols = {
        "wicket_number": row_number().over(window),
        "stand_runs": col("score") - lag("score", default=0).over(window),
        "stand_balls": col("balls_gone") - lag("balls_gone", default=0).over(window),
    }
    wickets = (
        with_running_score(balls, "over", "ball").filter("fell").withColumns(stand_cols)
    )
    return wickets.select(
        *[*INNINGS_KEY, "wicket_number", "over", "ball", "player_dismissed"],
        *["score", "stand_runs", "stand_balls"],
    )


def hat_tricks(deliveries: DataFrame) -> DataFrame:
    """Find streaks of three or more wickets on a bowler's consecutive deliveries in an innings."""
    keys = [*BALL_KEY, "bowler"]
    flagged = drop_null_ball_keys(deliveries).select(
        *keys, is_bowler_wicket().alias("struck")
    )
    # Only bowlers with at least three wickets in the innings need the ball-level window.
    wicket_counts = aggregate(
        flagged.filter("struck"), _BOWLER_INNINGS_KEY, haul=count("*")
    )
    candidates = Lookup(
        wicket_counts.filter(col("haul") >= HAT_TRICK), _BOWLER_INNINGS_KEY
    )
    balls = aggregate(
        candidates.join(flagged, "left_semi"), keys, struck=bool_or("struck")
    )

    window = Window.partitionBy(*_BOWLER_INNINGS_KEY).orderBy("over", "ball")
    with_streak_ids = balls.withColumn("misses", count_if(~col("struck")).over(window))
    ball_order = struct("over", "ball")
    streaks = aggregate(
        with_streak_ids.filter("struck"),
        [*_BOWLER_INNINGS_KEY, "misses"],
        start_over=F.min("over"),
        start_ball=min_by("ball", ball_order),
        end_over=F.max("over"),
        end_ball=max_by("ball", ball_order),
        wickets=count("*"),
    )
    return streaks.filter(col("wickets") >= HAT_TRICK).drop("misses")


def bowling_spells(deliveries: DataFrame) -> DataFrame:
    """Split each bowler's overs in an innings into unbroken spells and return their figures."""
    overs = aggregate_scoring(
        deliveries.dropna(subset=["bowler"]), [*OVER_KEY, "bowler"]
    )
    window = Window.partitionBy(*_BOWLER_INNINGS_KEY).orderBy("over")
    is_new_spell = col("over").cast("long") - lag("over").over(window) > SPELL_STEP
    spell_number = (F.sum("rested").over(window) + 1).cast("int")
    return aggregate(
        overs.withColumn("rested", flag(is_new_spell)).withColumn(
            "spell", spell_number
        ),
        [*_BOWLER_INNINGS_KEY, "spell"],
        first_over=F.min("over"),
        last_over=F.max("over"),
        overs=count("*"),
        **sum_columns("legal_balls"),
        runs_conceded=F.sum("runs"),
        **sum_columns("wickets"),
    )
