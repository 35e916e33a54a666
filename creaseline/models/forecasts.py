"""Forecasts trained on earlier seasons and scored on all matches, labelled 'train' or 'test'."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    lower,
    sqrt,
    trim,
    when,
    zeroifnull,
)

from creaseline.functions.labels import flag
from creaseline.functions.laws import (
    BALLS_PER_INNINGS,
    FINISHED_RESULTS,
    WICKETS_PER_INNINGS,
    WON_RESULTS,
)
from creaseline.functions.measures import total, sum_if
from creaseline.models.linear import LinearModel
from creaseline.operators.relational import aggregate, explode_roles
from creaseline.reports.innings import chase_states
from creaseline.silver.records import (
    get_dated_matches,
    get_decided_matches,
    distinct_balls,
)
from creaseline.sources.catalog import Namespace
from creaseline.sources.scratch import checkpoint

TEST_FROM = datetime.date(2023, 1, 1)
HALFWAY_OVER = 10
MAX_RUNS_PER_BALL = 6
# Huber loss threshold in runs: about twice the typical error of a predicted total.
LARGE_ERROR_THRESHOLD = 40.0
# Additive smoothing: each team starts with this many wins and the same number of losses.
PRIOR_WINS = 10


def _split_label(test_from: datetime.date) -> Column:
    return when(col("date") < test_from, "train").otherwise("test").alias("split")


def _train_and_predict(
    model: LinearModel, examples: DataFrame, store: Namespace, output_col: str
) -> DataFrame:
    """Train on all 'train' examples, then score every example with the stored model."""
    examples = checkpoint(examples)
    model.train(examples.filter(col("split") == "train"), store)
    return examples.withColumn(output_col, model.prediction(store))


def chase_model(
    runs_needed: Column, balls_left: Column, wickets_down: Column
) -> LinearModel:
    """Build the model of `chase_won` for chases with runs needed and balls and wickets remaining.

    The standard deviation of the remaining runs scales with the square root of the balls left, so
    the gap between required and expected runs is normalized by it. Inputs are clipped to the
    game's limits so that a single mistyped target cannot distort the fit.
    """
    scale = sqrt(least(balls_left, lit(BALLS_PER_INNINGS)))
    sqrt_wickets_left = sqrt(WICKETS_PER_INNINGS - greatest(wickets_down, lit(0)))
    features = {
        "demand": least(runs_needed / scale, MAX_RUNS_PER_BALL * scale),
        "supply": scale,
        "wickets_in_hand": sqrt_wickets_left,
        "supply_with_wickets": scale * sqrt_wickets_left,
    }
    return LinearModel("chase_model", "chase_won", features, binary=True)


def chase_is_open(
    runs_needed: Column, balls_left: Column, wickets_down: Column
) -> Column:
    """Return whether a chase is still undecided."""
    return (runs_needed > 0) & (balls_left > 0) & (wickets_down < WICKETS_PER_INNINGS)


def chase_win_probability(
    deliveries: DataFrame,
    matches: DataFrame,
    store: Namespace,
    test_from: datetime.date = TEST_FROM,
) -> DataFrame:
    """Predict the chasing team's win probability after each over while the match is undecided."""
    state_cols = ["runs_needed", "balls_left", "wickets_down"]
    won_matches = get_dated_matches(matches).filter(col("result").isin(*WON_RESULTS))
    states = chase_states(deliveries, won_matches, "over").filter(
        chase_is_open(*map(col, state_cols))
    )
    chase_won = flag(col("result") == "wickets").alias("chase_won")
    examples = states.select(
        "match_id", "over", *state_cols, chase_won, _split_label(test_from)
    )
    return _train_and_predict(
        chase_model(*map(col, state_cols)), examples, store, "win_probability"
    )


def first_innings_forecast(
    deliveries: DataFrame,
    matches: DataFrame,
    store: Namespace,
    test_from: datetime.date = TEST_FROM,
) -> DataFrame:
    """Predict the first-innings total from the runs and wickets after ten overs."""
    is_first_half = col("over") <= HALFWAY_OVER
    agg_exprs = {
        "runs_at_ten": sum_if(is_first_half, "total_runs"),
        "wickets_at_ten": sum_if(is_first_half, "is_wicket"),
        "final_runs": total("total_runs"),
    }
    balls = distinct_balls(
        deliveries.filter(col("inning") == 1), "total_runs", "is_wicket"
    )
    innings = aggregate(
        balls, ["match_id"], **agg_exprs, went_on=bool_or(~is_first_half)
    )
    finished_matches = get_dated_matches(matches).filter(
        col("result").isin(*FINISHED_RESULTS)
    )
    examples = innings.filter("went_on").join(finished_matches, "match_id")

    runs = col("runs_at_ten")
    wickets = col("wickets_at_ten").cast("double")
    features = {"runs": runs, "wickets": wickets, "collapse": wickets * wickets}
    model = LinearModel(
        "first_innings_model",
        "final_runs",
        features,
        False,
        huber=LARGE_ERROR_THRESHOLD,
    )
    examples = examples.select("match_id", *agg_exprs, _split_label(test_from))
    return _train_and_predict(model, examples, store, "predicted_runs")


def _strength_by_day(matches: DataFrame) -> DataFrame:
    """Compute the smoothed win log-odds per `team` and match `date`, using only earlier dates.

    Results are aggregated by day first, so each window partition has at most one row per date.
    """
    team_matches = matches.select(
        "date", "winner", explode_roles({"team": "team1"}, {"team": "team2"})
    )
    is_win = col("team") == col("winner")
    daily_results = aggregate(
        team_matches, ["team", "date"], wins=count_if(is_win), defeats=count_if(~is_win)
    )
    history_window = (
        Window.partitionBy("team")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wins, defeats = (
        zeroifnull(F.sum(c).over(history_window)) + PRIOR_WINS
        for c in ("wins", "defeats")
    )
    return daily_results.select("team", "date", log(wins / defeats).alias("strength"))


def match_winner_forecast(
    matches: DataFrame, store: Namespace, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Predict the home team's pre-match win probability from earlier results and the toss.

    The model's intercept captures home advantage.
    """
    input_cols = [
        "match_id",
        "date",
        "team1",
        "team2",
        "toss_winner",
        "toss_decision",
        "winner",
    ]
    games = checkpoint(get_decided_matches(matches).select(input_cols))
    strengths = checkpoint(_strength_by_day(games))
    for team_col in ("team1", "team2"):
        games = games.join(
            strengths.toDF(team_col, "date", f"{team_col}_strength"), [team_col, "date"]
        )

    toss_winner = col("toss_winner")
    won_toss = flag(toss_winner == col("team1")) - flag(toss_winner == col("team2"))
    toss_decision = lower(trim("toss_decision"))
    features = {
        "strength_gap": col("team1_strength") - col("team2_strength"),
        "won_toss": won_toss,
        "chasing": won_toss
        * (flag(toss_decision == "field") - flag(toss_decision == "bat")),
    }
    model = LinearModel("match_winner_model", "team1_won", features, binary=True)
    team1_won = flag(col("winner") == col("team1")).alias("team1_won")
    examples = games.select("*", team1_won, _split_label(test_from))
    return _train_and_predict(model, examples, store, "team1_probability").select(
        "match_id", "team1", "team2", "team1_won", "split", "team1_probability"
    )
