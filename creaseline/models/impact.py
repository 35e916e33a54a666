"""Win impact: the change in a team's win probability on each ball, attributed to the players.

A chase model predicts the win probability of the chasing team. The team batting first is scored
with the same model, using the total projected by a second model, so the probability is continuous
across innings. A super over is treated as the last over of an innings with two wickets remaining.
Each ball's probability change is credited to the batter and debited from the bowler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from creaseline.functions.labels import flag
from creaseline.functions.laws import (
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    WICKETS_PER_INNINGS,
    WON_RESULTS,
    is_legal,
)
from creaseline.functions.measures import sum_if
from creaseline.functions.parsing import overs_as_balls, plain_count
from creaseline.models.forecasts import (
    LARGE_ERROR_THRESHOLD,
    chase_is_open,
    chase_model,
)
from creaseline.models.linear import LinearModel, sigmoid
from creaseline.operators.relational import aggregate, explode_roles, alias_columns
from creaseline.quality.duplicates import deduplicate_balls, deduplicate_by_frequency
from creaseline.schemas import BALL_KEY, INNINGS_KEY
from creaseline.silver.records import with_running_score
from creaseline.sources.catalog import Namespace
from creaseline.sources.scratch import materialize

SUPER_OVER_WICKETS = 2

# The state of an innings: (score, balls remaining, wickets down).
Position = tuple[Column, Column, Column]


def _position_after_ball() -> Position:
    wickets_down = col("wickets_down") + col("wickets_withheld")
    return col("score"), col("allowance") - col("balls_gone"), wickets_down


def _position_before_ball() -> Position:
    score, balls_left, wickets_down = _position_after_ball()
    return (
        score - col("runs"),
        balls_left + col("legal_balls"),
        wickets_down - col("wickets"),
    )


def _build_ball_positions(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return deduplicated, fully keyed balls with their innings' target, limits and running state.

    A missing or unparseable target defaults to the previous innings' total plus one. Missing or
    unparseable target overs default to a full innings.
    """
    target_cols = {
        "target": plain_count("target_runs"),
        "allowance": overs_as_balls("target_overs"),
    }
    parsed_matches = matches.dropna(subset=["id"]).select(
        "id", "season", "result", *alias_columns(target_cols)
    )
    unique_matches = deduplicate_by_frequency(
        parsed_matches.withColumnRenamed("id", "match_id"), ["match_id"]
    )
    outcome_cols = {
        "runs": zeroifnull("total_runs"),
        "wickets": flag(col("is_wicket") == 1),
        "legal_balls": flag(is_legal()),
    }
    balls = deduplicate_balls(deliveries).select(
        *BALL_KEY, "batter", "bowler", *alias_columns(outcome_cols)
    )

    inning = col("inning").cast("long")
    totals = materialize(aggregate(balls, INNINGS_KEY, final=F.sum("runs")))
    previous_totals = totals.select(
        "match_id", *alias_columns({"inning": inning + 1, "to_beat": "final"})
    )
    is_chase = inning % 2 == 0
    is_super_over = inning > 2
    default_ball_limit = when(is_super_over, BALLS_PER_OVER).otherwise(
        BALLS_PER_INNINGS
    )
    target = coalesce(when(inning == 2, col("target")), col("to_beat") + 1)
    innings_cols = {
        "target": when(is_chase, target),
        "allowance": coalesce(when(inning == 2, col("allowance")), default_ball_limit),
        "wickets_withheld": flag(is_super_over)
        * (WICKETS_PER_INNINGS - SUPER_OVER_WICKETS),
    }
    joined = totals.join(previous_totals, list(INNINGS_KEY), "left").join(
        unique_matches, "match_id", "left"
    )
    innings = joined.select(
        *INNINGS_KEY, "final", "season", "result", *alias_columns(innings_cols)
    )
    # The window already partitions and sorts the balls by innings, so the join won't reshuffle them.
    return with_running_score(balls, "over", "ball").join(
        innings.hint("merge"), list(INNINGS_KEY)
    )


def _remaining_innings_fraction(position: Position) -> Column:
    """Return the fraction of a full innings left to bowl, or 0 if the team is all out."""
    _, balls_left, wickets_down = position
    return (
        flag(wickets_down < WICKETS_PER_INNINGS)
        * greatest(balls_left, lit(0))
        / BALLS_PER_INNINGS
    )


def _runs_model(position: Position) -> LinearModel:
    """Build the model that predicts the remaining runs for the team batting first."""
    remaining = _remaining_innings_fraction(position)
    wicket_factor = sqrt(greatest(WICKETS_PER_INNINGS - position[2], lit(0)))
    features = {
        "to_come": remaining,
        "to_come_with_wickets": remaining * wicket_factor,
        "early": remaining * remaining,
        "early_with_wickets": remaining * remaining * wicket_factor,
    }
    return LinearModel(
        "runs_to_come_model",
        "runs_to_come",
        features,
        False,
        huber=LARGE_ERROR_THRESHOLD,
    )


def _chase_position(position: Position) -> Position:
    score, balls_left, wickets_down = position
    return col("target") - score, balls_left, wickets_down


def _batting_win_probability(position: Position, store: Namespace) -> Column:
    """Return the batting team's win probability: 1, 0.5 or 0 once a chase is won, tied or lost."""
    chase = _chase_position(position)
    remaining = _remaining_innings_fraction(position)
    projected_total = position[0] + flag(remaining > 0) * _runs_model(position).score(
        store
    )
    opponent_model = chase_model(
        projected_total + 1, col("allowance"), col("wickets_withheld")
    )
    # The remaining balls add variance on top of the chase's, so shrink the log-odds towards zero.
    uncertainty = sqrt(1 + remaining * BALLS_PER_INNINGS / col("allowance"))
    return (
        when(isnull("target"), sigmoid(-opponent_model.score(store) / uncertainty))
        .when(chase_is_open(*chase), chase_model(*chase).prediction(store))
        .when(chase[0] <= 0, 1.0)
        .when(chase[0] == 1, 0.5)
        .otherwise(0.0)
    )


def _train_models(ball_positions: DataFrame, store: Namespace) -> None:
    """Train both models on the state after each ball, using only matches won outright."""
    labels = {
        "runs_to_come": col("final") - col("score"),
        "chase_won": flag(col("result") == "wickets"),
    }
    training_data = ball_positions.filter(col("result").isin(*WON_RESULTS)).withColumns(
        labels
    )
    _runs_model(_position_after_ball()).train(
        training_data.filter(col("inning") == 1), store
    )
    chase = _chase_position(_position_after_ball())
    open_chases = training_data.filter((col("inning") == 2) & chase_is_open(*chase))
    chase_model(*chase).train(open_chases, store)


def compute_win_probabilities(
    deliveries: DataFrame, matches: DataFrame, store: Namespace
) -> DataFrame:
    """Return the batting team's win probability `before` and `after` each fully keyed ball."""
    ball_positions = materialize(_build_ball_positions(deliveries, matches))
    _train_models(ball_positions, store)
    positions = {"before": _position_before_ball(), "after": _position_after_ball()}
    probabilities = {
        name: _batting_win_probability(position, store)
        for name, position in positions.items()
    }
    return ball_positions.select(
        "season", *BALL_KEY, "batter", "bowler", *alias_columns(probabilities)
    )


def win_impact(
    deliveries: DataFrame, matches: DataFrame, store: Namespace
) -> DataFrame:
    """Aggregate matches, balls, and batting, bowling and total win impact by season and player.

    Balls without a match record have a null season. Missing player names are grouped under null.
    """
    matchups = aggregate(
        compute_win_probabilities(deliveries, matches, store),
        ["season", "match_id", "batter", "bowler"],
        balls=count("*"),
        swing=F.sum(col("after") - col("before")),
    )
    player_impacts = explode_roles(
        {"player": "batter", "batting": lit(True), "impact": "swing"},
        {"player": "bowler", "batting": lit(False), "impact": -col("swing")},
    )
    is_batting = col("batting")
    season_totals = aggregate(
        matchups.select("season", "match_id", "balls", player_impacts),
        ["season", "player"],
        matches=count_distinct("match_id"),
        balls_batted=sum_if(is_batting, "balls"),
        batting_impact=sum_if(is_batting, "impact"),
        balls_bowled=sum_if(~is_batting, "balls"),
        bowling_impact=sum_if(~is_batting, "impact"),
    )
    return season_totals.withColumn(
        "total_impact", col("batting_impact") + col("bowling_impact")
    )
