"""Silver tables: cast types and fill nulls without dropping, merging, trimming or changing case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, month, xxhash64, year

from creaseline.functions.labels import flag
from creaseline.functions.laws import is_boundary
from creaseline.functions.parsing import iso_date, number, whole_number
from creaseline.operators.relational import conform_to_schema
from creaseline.schemas import BRONZE_DELIVERIES, SILVER_MATCHES
from creaseline.sources.raw import RawTables

# Default values for nulls in silver. Placeholders such as '' and 'NA' are left unchanged.
MATCH_FILL_VALUES = {
    "city": "Unknown",
    "player_of_match": "No Award",
    "winner": "No Result",
    "method": "Normal",
}
DELIVERY_FILL_VALUES = {
    "extras_type": "none",
    "player_dismissed": "not_out",
    "dismissal_kind": "not_out",
    "fielder": "none",
}

# Match columns added to each delivery during enrichment.
MATCH_CONTEXT_COLUMNS = ("id", "season", "match_year", "match_month", "venue", "city")


def clean_matches(raw: DataFrame) -> DataFrame:
    """Build silver matches from raw matches with either string or already typed columns."""
    match_date = iso_date("date")
    parsed = {
        "date": match_date,
        "result_margin": number("result_margin"),
        "target_runs": whole_number("target_runs"),
        "target_overs": number("target_overs"),
        "is_super_over": flag(col("super_over").cast("string") == "Y"),
        "match_year": year(match_date),
        "match_month": month(match_date),
    }
    return conform_to_schema(raw.withColumns(parsed), SILVER_MATCHES).fillna(
        MATCH_FILL_VALUES
    )


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Clean a raw deliveries table or stream. A five is a boundary, but not a four or a six."""
    batsman_runs = col("batsman_runs")
    flags = {
        "is_boundary": flag(is_boundary()),
        "is_six": flag(batsman_runs == 6),
        "is_four": flag(batsman_runs == 4),
    }
    return (
        conform_to_schema(raw, BRONZE_DELIVERIES)
        .fillna(DELIVERY_FILL_VALUES)
        .withColumns(flags)
    )


SILVER_TABLES = {"matches": clean_matches, "deliveries": clean_deliveries}


def build_silver_frames(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned deliveries and matches without writing them to storage."""
    return clean_deliveries(raw.deliveries), clean_matches(raw.matches)


def enrich_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Left join deliveries to the season, date parts and venue of every match row with their id.

    Unmatched deliveries are kept with nulls. There is no join hint: Spark broadcasts the matches
    while they are small, and otherwise splits partitions skewed by a hot match id.
    """
    context = matches.select(*MATCH_CONTEXT_COLUMNS)
    # Null match ids never join, so salt them to avoid sending them all to one task.
    salted_key = coalesce(
        "match_id", xxhash64(*[deliveries[c] for c in deliveries.columns])
    )
    return deliveries.join(
        context, (salted_key == col("id")) & isnotnull("match_id"), "left"
    )
