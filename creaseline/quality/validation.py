"""Row-level validation rules for the raw tables, and quarantining of invalid rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, when, zeroifnull

from creaseline.functions.labels import flag, is_true
from creaseline.functions.laws import WICKETS_PER_INNINGS, WON_RESULTS
from creaseline.functions.parsing import is_present, iso_date, number
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, all_of
from creaseline.schemas import BALL_KEY
from creaseline.sources.catalog import Namespace

EXTRAS_TYPES = ("wides", "noballs", "legbyes", "byes", "penalty")
TOSS_DECISIONS = ("bat", "field")
MAX_BATTER_RUNS = 7
_NAME_COLUMNS = ("batting_team", "bowling_team", "batter", "bowler", "non_striker")


def _all_not_null(columns: Iterable[str]) -> Column:
    return all_of(col(name).isNotNull() for name in columns)


def _failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules that evaluate to false or null."""
    failures = [when(~is_true(condition), name) for name, condition in rules.items()]
    return concat_ws(",", *failures).alias("failed_rules")


def _with_match_row_count(
    df: DataFrame, join_key: str, matches: DataFrame
) -> DataFrame:
    """Add the number of match rows whose id equals `join_key`, or null if there are none."""
    counts = aggregate(matches, [col("id").alias(join_key)], _match_rows=count("*"))
    return Lookup(counts, [join_key]).join(df, "left")


def check_matches(matches: DataFrame) -> DataFrame:
    """Validate raw matches and add `failed_rules`, which is empty for valid rows."""
    teams = col("team1"), col("team2")
    not_won = ~is_true(col("result").isin(*WON_RESULTS))
    margin = number("result_margin")
    within_wicket_limit = (col("result") != "wickets") | (margin <= WICKETS_PER_INNINGS)
    rules = {
        "missing_id": _all_not_null(["id"]),
        "repeated_id": zeroifnull("_match_rows") <= 1,
        "bad_date": iso_date("date").isNotNull(),
        "bad_teams": teams[0] != teams[1],
        "bad_toss": col("toss_winner").isin(*teams)
        & col("toss_decision").isin(*TOSS_DECISIONS),
        "bad_winner": not_won | col("winner").isin(*teams),
        "bad_margin": not_won | ((margin >= 1) & within_wicket_limit),
    }
    with_counts = _with_match_row_count(matches, "id", matches)
    return with_counts.select(*matches.columns, _failed_rules(rules))


def check_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Validate raw deliveries and add `failed_rules`, which is empty for valid rows."""
    batter_runs = col("batsman_runs").cast("long")
    extras = col("extra_runs")
    rules = {
        "missing_key": _all_not_null(BALL_KEY),
        "missing_name": _all_not_null(_NAME_COLUMNS),
        "same_batters": ~is_true(col("batter") == col("non_striker")),
        "bad_runs": batter_runs.between(0, MAX_BATTER_RUNS)
        & (extras >= 0)
        & (col("total_runs") == batter_runs + extras),
        "bad_extras": col("extras_type").isNull()
        | col("extras_type").isin(*EXTRAS_TYPES),
        "bad_wicket": col("is_wicket") == flag(is_present("player_dismissed")),
        "no_match": _all_not_null(["_match_rows"]),
    }
    with_counts = _with_match_row_count(deliveries, "match_id", matches)
    return with_counts.select(*deliveries.columns, _failed_rules(rules))


def quarantine(validated: DataFrame, target: Namespace, table: str) -> DataFrame:
    """Split validated rows into `<table>_accepted` and `<table>_quarantine`; return the latter."""
    is_valid = col("failed_rules") == ""
    target.replace_all(
        {
            f"{table}_accepted": validated.filter(is_valid).drop("failed_rules"),
            f"{table}_quarantine": validated.filter(~is_valid),
        }
    )
    return target.read(f"{table}_quarantine")
