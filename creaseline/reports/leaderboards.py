"""Leaderboards for run scorers, wicket takers, partnerships and fastest milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
)

from creaseline.functions.laws import FIFTY, HUNDRED, is_faced
from creaseline.functions.measures import first_row_by, total
from creaseline.functions.ratios import per_over, percent
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import (
    aggregate,
    top_n_per_group,
    alias_columns,
    rank_from_counts,
    sum_columns,
)
from creaseline.operators.tally import tally
from creaseline.schemas import BALL_KEY, INNINGS_KEY
from creaseline.silver.records import distinct_balls
from creaseline.sources.scratch import checkpoint


def top_batters(
    deliveries: DataFrame, matches: DataFrame, places: int = 10
) -> DataFrame:
    """Return each season's top run scorers across teams; ties share a position."""
    totals = {"runs_scored": total("batsman_runs"), "balls_faced": count("ball")}
    keys = ["season", "batter"]
    per_match = (
        tally(deliveries, ["batter"], totals).by(matches, "season").dropna(subset=keys)
    )
    per_season = aggregate(per_match, keys, **sum_columns(*totals), matches=count("*"))
    strike_rate = percent("runs_scored", "balls_faced").alias("strike_rate")
    ranked = top_n_per_group(per_season, "season", [desc("runs_scored")], places)
    return ranked.select(*keys, "position", *totals, "matches", strike_rate)


def top_bowlers(
    deliveries: DataFrame, matches: DataFrame, places: int = 10
) -> DataFrame:
    """Return each season's top wicket takers across teams; fewer runs conceded break ties."""
    totals = {
        "wickets": total("is_wicket"),
        "runs_conceded": total("total_runs"),
        "balls_bowled": count("ball"),
    }
    keys = ["season", "bowler"]
    per_match = (
        tally(deliveries, ["bowler"], totals).by(matches, "season").dropna(subset=keys)
    )
    per_season = aggregate(per_match, keys, **sum_columns(*totals))
    economy = per_over("runs_conceded", "balls_bowled").alias("economy_rate")
    ranked = top_n_per_group(
        per_season, "season", [desc("wickets"), asc("runs_conceded")], places
    )
    return ranked.select(*keys, "position", *totals, economy)


def best_partnerships(deliveries: DataFrame, places: int = 5) -> DataFrame:
    """Return each team's top batting pairs by runs off the bat across all their partnerships."""
    batter_cols = ("batter", "non_striker")
    balls = deliveries.dropna(subset=["batting_team"]).filter("batter <> non_striker")
    pair_key = {"player_a": least(*batter_cols), "player_b": greatest(*batter_cols)}
    partnerships = aggregate(
        balls,
        [*INNINGS_KEY, "batting_team", *alias_columns(pair_key)],
        stand=total("batsman_runs"),
    )
    measures = {
        "stands": count("*"),
        "runs": F.sum("stand"),
        "best_stand": F.max("stand"),
        "fifty_stands": count_if(col("stand") >= FIFTY),
    }
    pair_totals = aggregate(partnerships, ["batting_team", *pair_key], **measures)
    ranked = top_n_per_group(pair_totals, "batting_team", [desc("runs")], places)
    return ranked.select("batting_team", *pair_key, "position", *measures)


def _find_milestones(deliveries: DataFrame) -> DataFrame:
    """Find the ball on which each fifty and hundred was reached, and the balls faced by then."""
    batter_key = [*INNINGS_KEY, "batter"]
    # Few batters reach fifty in an innings, so filter to those before the ball-level window.
    scoring_shots = deliveries.filter(col("batsman_runs") > 0)
    upper_bounds = aggregate(scoring_shots, batter_key, ceiling=F.sum("batsman_runs"))
    candidates = Lookup(upper_bounds.filter(col("ceiling") >= FIFTY), batter_key)
    deduplicated = distinct_balls(
        deliveries, "batter", "batsman_runs", faced=is_faced()
    )
    balls = aggregate(
        candidates.join(deduplicated, "left_semi"),
        [*BALL_KEY, "batter"],
        runs=total("batsman_runs"),
        faced=count_if("faced"),
    )
    window = Window.partitionBy(*batter_key).orderBy("over", "ball")
    running_sums = {
        "score": F.sum("runs").over(window),
        "balls_taken": F.sum("faced").over(window),
    }
    reached = (
        balls.withColumns(running_sums)
        .withColumn("milestone", explode(lit([FIFTY, HUNDRED])))
        .filter(col("score") >= col("milestone"))
    )
    first = first_row_by(["over", "ball"], ["balls_taken"])
    return aggregate(reached, [*batter_key, "milestone"], at=first).select(
        *batter_key, "milestone", "at.*"
    )


def fastest_milestones(deliveries: DataFrame) -> DataFrame:
    """Rank fifties and hundreds separately by the number of balls taken.

    Ranks are computed from a histogram of balls taken, which avoids sorting all milestone rows.
    """
    milestones = checkpoint(_find_milestones(deliveries))
    rank_keys = ["milestone", "balls_taken"]
    positions = aggregate(milestones, rank_keys, times=count("*")).withColumn(
        "position", rank_from_counts("times", "milestone", asc("balls_taken"))
    )
    return milestones.join(positions, rank_keys).select(*milestones.columns, "position")
