"""Rates and averages of two columns. Division by zero returns null, even in ANSI mode.

The order of operations is part of each definition: 9 / (80 / 6) rounds to 0.67 in floating
point and 6 * 9 / 80 to 0.68, so rearranging a formula would change published figures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, floor, try_divide, when

from creaseline.functions.laws import BALLS_PER_OVER

DECIMAL_PLACES = 2


def mean_per(total_col: str, count_col: str) -> Column:
    """Return `total / count`, rounded half up."""
    return F.round(try_divide(total_col, count_col), DECIMAL_PLACES)


def percent(numerator_col: str, denominator_col: str) -> Column:
    """Return `numerator / denominator * 100`, rounded half up."""
    return F.round(try_divide(numerator_col, denominator_col) * 100, DECIMAL_PLACES)


def per_over(runs_col: str, balls_col: str) -> Column:
    """Return `runs / (balls / 6)`, rounded half up."""
    return F.round(
        try_divide(runs_col, col(balls_col) / BALLS_PER_OVER), DECIMAL_PLACES
    )


def per_wicket(total_col: str, wickets_col: str) -> Column:
    """Return `total / wickets` rounded half up, or null if the wicket count is not positive."""
    return when(col(wickets_col) > 0, mean_per(total_col, wickets_col))


def batting_average(runs_col: str, dismissals_col: str) -> Column:
    """Return runs per dismissal, falling back to total runs if the batter was never out."""
    return coalesce(per_wicket(runs_col, dismissals_col), col(runs_col).cast("double"))


def decimal_overs(balls_col: str) -> Column:
    """Convert a ball count to overs rounded to one decimal place, e.g. 23 balls to 3.8."""
    return F.round(col(balls_col) / BALLS_PER_OVER, 1)


def overs_notation(balls_col: str) -> Column:
    """Format a ball count in `overs.balls` notation, e.g. 23 balls as '3.5'."""
    ball_count = col(balls_col)
    return concat_ws(
        ".", floor(ball_count / BALLS_PER_OVER), ball_count % BALLS_PER_OVER
    )


def exact_per_over(runs_col: str, balls_col: str) -> Column:
    """Return `6 * runs / balls` without rounding."""
    return try_divide(BALLS_PER_OVER * col(runs_col), balls_col)


def exact_percent(numerator_col: str, denominator_col: str) -> Column:
    """Return `100 * numerator / denominator` without rounding."""
    return try_divide(100 * col(numerator_col), denominator_col)
