"""The rules and conventions of Twenty20 cricket, as constants and row predicates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

from creaseline.functions.labels import bucket_label, is_true

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
BALLS_PER_INNINGS = BALLS_PER_OVER * OVERS_PER_INNINGS
WICKETS_PER_INNINGS = 10
FIFTY, HUNDRED = 50, 100
POINTS_PER_WIN = 2

# Values of the result column for outright wins, completed matches and matches with no result.
WON_RESULTS = ("runs", "wickets")
FINISHED_RESULTS = (*WON_RESULTS, "tie")
NO_RESULT = "no result"

# Dismissal kinds credited to the bowler.
BOWLER_DISMISSALS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)

# Innings phases mapped to their last over (1-based).
PHASE_LAST_OVERS = {"Powerplay": 6, "Middle": 15}
FINAL_PHASE = "Death"
PHASES = (*PHASE_LAST_OVERS, FINAL_PHASE)


def phase(last_overs: Mapping[str, int] = PHASE_LAST_OVERS) -> Column:
    """Return a ball's innings phase; a null over defaults to the final phase."""
    return bucket_label("over", last_overs, FINAL_PHASE).alias("phase")


def is_legal() -> Column:
    """Return whether a ball counts towards its over."""
    return ~is_true(col("extras_type").isin("wides", "noballs"))


def is_faced() -> Column:
    """Return whether a ball counts as faced by the batter: a no-ball does, a wide does not."""
    return ~is_true(col("extras_type") == "wides")


def is_boundary() -> Column:
    """Return whether four or more runs were scored off the bat."""
    return col("batsman_runs") >= 4


def striker_out() -> Column:
    """Return whether the batter on strike was dismissed."""
    return col("player_dismissed") == col("batter")


def credited_to_bowler(kind_column: str = "dismissal_kind") -> Column:
    """Return whether the dismissal kind is credited to the bowler."""
    return col(kind_column).isin(*BOWLER_DISMISSALS)


def is_bowler_wicket() -> Column:
    """Return whether a wicket fell on this ball and is credited to the bowler."""
    return is_true((col("is_wicket") == 1) & credited_to_bowler())


def toss_winner_won() -> Column:
    """Return whether the toss winner also won the match."""
    return col("toss_winner") == col("winner")


def league_points() -> Column:
    """Compute league points from the `wins` and `no_results` counts."""
    return POINTS_PER_WIN * col("wins") + col("no_results")
