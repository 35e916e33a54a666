"""Team and player ratings adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    zeroifnull,
)

from creaseline.functions.laws import is_boundary, striker_out
from creaseline.operators.lookup import Lookup
from creaseline.operators.page_rank import page_rank
from creaseline.operators.relational import (
    aggregate,
    explode_roles,
    alias_columns,
    sum_columns,
    union_all,
)
from creaseline.operators.ridge import fit_crossed_effects
from creaseline.silver.records import get_decided_matches
from creaseline.sources.scratch import checkpoint_with_metrics, materialize

# Elo parameters: a new team's rating, the rating gap for 10:1 odds, and the maximum yearly change.
INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
YEARLY_K_FACTOR = 200.0


def _update_ratings_for_year(matchups: DataFrame, ratings: DataFrame) -> DataFrame:
    """Apply one year's results to the ratings. Inactive teams keep their rating, with no matches."""
    team_rating, opponent_rating = (
        coalesce(name, lit(INITIAL_RATING)) for name in ("own", "opposing")
    )
    expected_win_rate = 1 / (
        1 + F.pow(lit(10.0), (opponent_rating - team_rating) / RATING_SCALE)
    )
    rating_lookup = Lookup(ratings.toDF("side", "rating"), ["side"])
    rated_matchups = matchups
    for team_col, name in [("opponent", "opposing"), ("team", "own")]:
        joined = rating_lookup.join(
            rated_matchups.withColumn("side", col(team_col)), "left"
        )
        rated_matchups = joined.withColumnRenamed("rating", name)
    excess_win_rate = F.sum(col("wins") - col("matches") * expected_win_rate) / F.sum(
        "matches"
    )
    return aggregate(
        union_all([rated_matchups, ratings.toDF("team", "own")]),
        ["team"],
        match_year=F.max("match_year"),
        **sum_columns("matches", "wins"),
        rating_before=F.max(team_rating),
        rating_after=F.max(team_rating) + YEARLY_K_FACTOR * zeroifnull(excess_win_rate),
    )


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's Elo rating before and after every calendar year in which it played.

    All matches in a year use the start-of-year ratings, so only the years need to be processed
    sequentially.
    """
    team_matches = get_decided_matches(matches).select(
        F.year("date").alias("match_year"),
        "winner",
        explode_roles(
            {"team": "team1", "opponent": "team2"},
            {"team": "team2", "opponent": "team1"},
        ),
    )
    aggregations = {
        "matches": count("*"),
        "wins": count_if(col("winner") == col("team")),
    }
    matchups, metrics = checkpoint_with_metrics(
        aggregate(team_matches, ["match_year", "team", "opponent"], **aggregations),
        years=collect_set("match_year"),
    )
    empty_matchups = matchups.limit(0)
    history = [
        _update_ratings_for_year(
            empty_matchups, empty_matchups.select("team", lit(INITIAL_RATING))
        )
    ]
    for year in sorted(metrics["years"] or []):
        ratings = history[-1].select("team", "rating_after")
        year_matchups = matchups.filter(col("match_year") == year)
        history.append(materialize(_update_ratings_for_year(year_matchups, ratings)))
    return union_all(history).dropna(subset=["match_year"])


def compute_duel_ranks(deliveries: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute player PageRank, treating each boundary and dismissal as a loser-to-winner edge."""
    matchups = aggregate(
        deliveries.filter(col("batter") != col("bowler")),
        ["batter", "bowler"],
        boundaries=count_if(is_boundary()),
        dismissals=count_if(striker_out()),
    )
    edges = explode_roles(
        {"source": "bowler", "target": "batter", "weight": "boundaries"},
        {"source": "batter", "target": "bowler", "weight": "dismissals"},
    )
    ranks = page_rank(matchups.select(edges), iterations)
    return ranks.select(
        *alias_columns({"player": "node", "won": "incoming", "lost": "outgoing"}),
        "score",
    )


def compute_adjusted_ratings(
    deliveries: DataFrame, prior_balls: float = 120.0
) -> DataFrame:
    """Compute raw and opponent-adjusted runs per 100 balls for each batter and bowler.

    Adjusted rates shrink towards the mean as if each player had `prior_balls` extra average balls.
    """
    roles = ["batter", "bowler"]
    matchups, metrics = checkpoint_with_metrics(
        aggregate(
            deliveries.dropna(subset=[*roles, "batsman_runs"]),
            roles,
            observations=count("*"),
            runs=F.sum("batsman_runs"),
        ),
        mean=F.sum("runs") / F.sum("observations"),
    )
    mean = metrics["mean"] or 0.0
    residuals = matchups.withColumn("excess", col("runs") - mean * col("observations"))
    effects = fit_crossed_effects(residuals, *roles, penalty=prior_balls).toDF(
        "role", "player", "effect"
    )
    raw_rates = aggregate(
        matchups.select(
            "*", explode_roles(*[{"role": lit(role), "player": role} for role in roles])
        ),
        ["role", "player"],
        balls=F.sum("observations"),
        raw_rate=100 * (F.sum("runs") / F.sum("observations")),
    )
    adjusted_rate = (100 * (mean + col("effect"))).alias("adjusted_rate")
    return raw_rates.join(effects, ["role", "player"]).select(
        *raw_rates.columns, adjusted_rate
    )
