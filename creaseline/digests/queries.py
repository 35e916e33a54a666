"""Digest queries over a directory of raw tables. Like gold tables, they count duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from creaseline.functions import labels, laws, ratios
from creaseline.functions.measures import first_row_by, sum_if
from creaseline.functions.parsing import is_present, overs_as_balls, plain_count
from creaseline.gold import batting, results
from creaseline.operators.lookup import KeySet, Lookup
from creaseline.operators.relational import (
    aggregate,
    conform_to_schema,
    alias_columns,
    sum_columns,
)
from creaseline.schemas import BALL_KEY, INNINGS_KEY
from creaseline.silver import cleaning
from creaseline.sources.raw import RawTables


def _load_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_matches(RawTables(spark, data_dir).matches)


def _load_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_deliveries(RawTables(spark, data_dir).deliveries)


# Match-level queries


def fixture_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams, date and venue of each match."""
    aliases = {
        "match_id": "id",
        "home_team": "team1",
        "away_team": "team2",
        "ground": "venue",
    }
    return _load_clean_matches(spark, data_dir).select("date", *alias_columns(aliases))


def fixture_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a `season_home_away` label for each match, skipping null parts."""
    label = concat_ws("_", "season", "team1", "team2").alias("label")
    return _load_clean_matches(spark, data_dir).select("id", label)


def match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each match had a super over, a win for the toss winner, and a home win."""
    flags = {
        "toss_winner_won": labels.flag(laws.toss_winner_won()),
        "home_win": labels.flag(col("winner") == col("team1")),
    }
    return _load_clean_matches(spark, data_dir).select(
        "id", "is_super_over", *alias_columns(flags)
    )


def wasted_tosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the toss winner lost each match; null if unknown."""
    columns = ["winner", "toss_winner", "result"]
    cleaned = {name: when(is_present(name), col(name)) for name in columns}
    toss_winner_lost = (cleaned["winner"] != cleaned["toss_winner"]) & (
        cleaned["result"] != laws.NO_RESULT
    )
    matches = RawTables(spark, data_dir).matches
    return matches.select("id", "toss_winner", toss_winner_lost.alias("toss_wasted"))


def winning_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's winner and winning margin in runs or wickets."""
    return _load_clean_matches(spark, data_dir).select(
        "id", "winner", *alias_columns(results.winning_margins())
    )


def target_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each target was competitive (160 to 199) or steep (200 or more)."""
    bands = {
        "is_competitive": labels.band_flag("target_runs", 160, below=200),
        "is_steep": labels.band_flag("target_runs", 200),
    }
    return _load_clean_matches(spark, data_dir).select(
        "id", "target_runs", *alias_columns(bands)
    )


def required_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the required run rate at the start of each chase."""
    parsed = {
        "target_runs": plain_count("target_runs"),
        "balls": overs_as_balls("target_overs"),
    }
    chases = (
        RawTables(spark, data_dir).matches.withColumns(parsed).select("id", *parsed)
    )
    return chases.withColumn("asking_rate", ratios.per_over("target_runs", "balls"))


def results_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results for spreadsheets, casting 64-bit ids to strings to prevent rounding."""
    schema = StructType.fromDDL(
        "id string, date string, winner string, result_margin int"
    )
    return conform_to_schema(_load_clean_matches(spark, data_dir), schema)


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and team, marked as a win, a loss or no result."""
    return results.team_results(_load_clean_matches(spark, data_dir)).drop(
        "matches_played"
    )


# Match aggregates


def matches_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by season and match type, such as league, semi-final or final."""
    return aggregate(
        _load_clean_matches(spark, data_dir),
        ["season", "match_type"],
        matches=count("*"),
    )


def matches_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by year and month."""
    return aggregate(
        _load_clean_matches(spark, data_dir),
        ["match_year", "match_month"],
        matches=count("*"),
    )


def rivalry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for each pair of teams, regardless of which was at home."""
    rivalry = labels.pair_key("team1", "team2").alias("rivalry")
    return aggregate(
        _load_clean_matches(spark, data_dir), [rivalry], matches=count("*")
    )


def record_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest margin and highest target by season and result type."""
    aggs = {
        "widest_margin": F.max("result_margin"),
        "highest_target": F.max("target_runs"),
    }
    return aggregate(_load_clean_matches(spark, data_dir), ["season", "result"], **aggs)


def mean_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean target by city, rounded to one decimal place."""
    mean_target = F.round(avg("target_runs"), 1)
    return aggregate(
        _load_clean_matches(spark, data_dir), ["city"], mean_target=mean_target
    )


def all_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's league points across all seasons."""
    outcomes = results.team_results(_load_clean_matches(spark, data_dir))
    team_totals = aggregate(outcomes, ["team"], **sum_columns("wins", "no_results"))
    return team_totals.withColumn("points", laws.league_points())


# Ball-level and innings-level queries


def ball_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extras and dismissal for each ball, filling nulls with 'none' and 'not_out'."""
    balls = RawTables(spark, data_dir).deliveries.select(
        *BALL_KEY, *cleaning.DELIVERY_FILL_VALUES
    )
    return balls.fillna(cleaning.DELIVERY_FILL_VALUES)


def ball_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ball with its innings phase."""
    return _load_clean_deliveries(spark, data_dir).select(*BALL_KEY, laws.phase())


def ball_messages_with_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ball messages to stored matches to show which seasons a merge would restate."""
    messages = (
        RawTables(spark, data_dir)
        .read("ball_feed")
        .select("event_id", "op", "match_id")
    )
    return cleaning.enrich_deliveries(messages, _load_clean_matches(spark, data_dir))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, wickets and balls for each innings."""
    aggs = {
        "runs": F.sum("total_runs"),
        "wickets": F.sum("is_wicket"),
        "balls": count("ball"),
    }
    return aggregate(
        _load_clean_deliveries(spark, data_dir), [*INNINGS_KEY, "batting_team"], **aggs
    )


def opening_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening batters and bowler for each innings."""
    # Sort balls with a null over or ball number last, so they are only used as a fallback.
    missing_position = isnull("over") | isnull("ball")
    sort_keys = [missing_position, isnull("over"), "over", isnull("ball"), "ball"]
    first_ball = first_row_by(sort_keys, ["batter", "non_striker", "bowler"])
    # Finding the first ball requires a sort, so only include later overs if the first is missing.
    balls = _load_clean_deliveries(spark, data_dir).withColumn(
        "early", ~missing_position & (col("over") <= 1)
    )
    first_over_flags = aggregate(balls, INNINGS_KEY, seen=F.max("early"))
    innings_hash = xxhash64(*INNINGS_KEY)
    fallback = KeySet(first_over_flags.filter("NOT seen"), innings_hash).only(
        balls.filter("NOT early"), innings_hash
    )
    openers = aggregate(
        balls.filter("early").unionByName(fallback), INNINGS_KEY, first=first_ball
    )
    return openers.select(
        *INNINGS_KEY, "first.batter", "first.non_striker", "first.bowler"
    )


def scores_against_season_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each batter's innings to their highest score of that season."""
    tally = batting.batting_tally(_load_clean_deliveries(spark, data_dir))
    innings = tally.by(_load_clean_matches(spark, data_dir), "season")
    join_keys = ["season", "batter"]
    joined = Lookup(batting.batter_milestones(innings), join_keys).join(innings, "left")
    return joined.select(*join_keys, *INNINGS_KEY, "runs_scored", "highest_score")


# Ball aggregates


def ball_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all recorded balls."""
    return aggregate(_load_clean_deliveries(spark, data_dir), [], balls=count("*"))


def team_innings_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's innings count, runs and highest total, without deduplicating balls."""
    aggs = {
        "innings": count("*"),
        **sum_columns("runs"),
        "highest_total": F.max("runs"),
    }
    return aggregate(innings_totals(spark, data_dir), ["batting_team"], **aggs)


def team_runs_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's runs per match and total overs batted."""
    teams = aggregate(
        _load_clean_deliveries(spark, data_dir),
        ["batting_team"],
        matches=count_distinct("match_id"),
        runs=F.sum("total_runs"),
        balls=count("ball"),
    )
    per_match = ratios.mean_per("runs", "matches")
    overs = ratios.decimal_overs("balls")
    return teams.withColumns({"runs_per_match": per_match, "overs": overs})


def extras_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum extras conceded by bowling team and extras type."""
    group_keys = ["bowling_team", "extras_type"]
    return aggregate(
        _load_clean_deliveries(spark, data_dir), group_keys, **sum_columns("extra_runs")
    )


def bowlers_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct bowlers and total balls bowled for each team."""
    aggs = {"bowlers": count_distinct("bowler"), "balls": count("ball")}
    return aggregate(_load_clean_deliveries(spark, data_dir), ["bowling_team"], **aggs)


def bowler_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wides and no-balls for each bowler."""
    aggs = {kind: count_if(col("extras_type") == kind) for kind in ("wides", "noballs")}
    return aggregate(_load_clean_deliveries(spark, data_dir), ["bowler"], **aggs)


def dot_ball_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bowler's dot balls as a percentage of all their delivery rows."""
    dots = count_if(col("total_runs") == 0)
    bowlers = aggregate(
        _load_clean_deliveries(spark, data_dir), ["bowler"], balls=count("*"), dots=dots
    )
    return bowlers.withColumn("dot_pct", ratios.percent("dots", "balls"))


def runs_in_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each batter's runs from boundaries."""
    boundary_runs = sum_if(laws.is_boundary(), "batsman_runs")
    return aggregate(
        _load_clean_deliveries(spark, data_dir), ["batter"], boundary_runs=boundary_runs
    )


def averages_by_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two averages per batter and opponent; if never out, they are null and total runs."""
    aggs = {"runs": F.sum("batsman_runs"), "outs": count_if(laws.striker_out())}
    totals = aggregate(
        _load_clean_deliveries(spark, data_dir), ["batter", "bowling_team"], **aggs
    )
    runs_per_out = ratios.per_wicket(*aggs)
    batting_avg = ratios.batting_average(*aggs)
    return totals.withColumns(
        {"runs_per_out": runs_per_out, "batting_avg": batting_avg}
    )


def fielders_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a ball number and rows with a fielder, by dismissal kind."""
    fielder = when(is_present("fielder"), col("fielder"))
    aggs = {"balls": count("ball"), "with_fielder": count(fielder)}
    return aggregate(RawTables(spark, data_dir).deliveries, ["dismissal_kind"], **aggs)


def run_rate_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run rate by innings number and over."""
    aggs = {"runs": F.sum("total_runs"), "balls": count("ball")}
    overs = aggregate(
        _load_clean_deliveries(spark, data_dir), ["inning", "over"], **aggs
    )
    return overs.withColumn("run_rate", ratios.per_over(*aggs))
