"""Season batting totals, updated incrementally from the match and ball feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from creaseline.feeds.messages import BALLS, MATCHES
from creaseline.feeds.season_totals import SeasonTotals
from creaseline.functions.labels import flag
from creaseline.functions.measures import total
from creaseline.operators.lookup import KeySet
from creaseline.operators.tally import tally
from creaseline.sources.catalog import Namespace
from creaseline.sources.ranged import PARTITION_ROWS


def batter_season_totals(
    target: Namespace, partition_rows: int = PARTITION_ROWS
) -> SeasonTotals:
    """Return the aggregate table of runs, balls and matches per season, batter and team."""
    keys = ["batter", "batting_team"]
    measures = ["runs", "balls", "matches"]
    return SeasonTotals(target, "batter_seasons", keys, measures, partition_rows)


def batting_contributions(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each match's contribution to the totals. A null match id is not counted as a match."""
    aggs = {"runs": total("batsman_runs"), "balls": count("ball")}
    contributions = tally(deliveries, ["batter", "batting_team"], aggs).by(
        matches, "season"
    )
    return contributions.withColumn("matches", flag(col("match_id").isNotNull()))


def update_batter_seasons(
    target: Namespace,
    matches: DataFrame,
    deliveries: DataFrame,
    match_feed: DataFrame,
    ball_feed: DataFrame,
    partition_rows: int = PARTITION_ROWS,
) -> DataFrame:
    """Update the stored totals from the bronze tables and both feeds, and return the changes.

    The first run initializes the totals from the bronze tables. After that, only matches referenced
    by a message are reaggregated. Messages from earlier runs must either be passed again or have
    been merged into the bronze tables.
    """
    totals = batter_season_totals(target, partition_rows)
    totals.start_from(batting_contributions(deliveries, matches))

    affected_ids = KeySet(
        ball_feed.select("match_id").union(match_feed.select("id")), col("match_id")
    )
    current_balls = BALLS.apply(affected_ids.scan(deliveries, "match_id"), ball_feed)
    current_matches = MATCHES.apply(affected_ids.scan(matches, "id"), match_feed)
    return totals.restate(
        affected_ids, batting_contributions(current_balls, current_matches)
    )
