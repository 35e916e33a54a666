"""Cleaned copies of the bronze tables that keep dirty records from distorting a refresh.

They retain the bronze schemas, so they can replace the raw tables as inputs to silver and gold.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    trim,
    upper,
    when,
    zeroifnull,
)

from creaseline.functions.labels import flag
from creaseline.functions.laws import OVERS_PER_INNINGS
from creaseline.functions.parsing import PLACEHOLDERS, day_first_date, iso_date
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, union_all
from creaseline.quality.duplicates import (
    split_and_deduplicate_balls,
    deduplicate_balls,
    get_rejected_rows,
    deduplicate_by_frequency,
)
from creaseline.quality.players import ROLE_TEAMS, resolve_players
from creaseline.quality.venues import resolve_venue_variants
from creaseline.schemas import BALL_KEY, BRONZE_DELIVERIES, BRONZE_MATCHES
from creaseline.sources.catalog import Namespace
from creaseline.sources.scratch import materialize


def _normalise_values(rows: DataFrame, category_columns: Iterable[str]) -> DataFrame:
    """Replace placeholders with null, and trim and lowercase categories as the reports expect."""
    cleaned = rows.replace(list(PLACEHOLDERS), None)
    return cleaned.withColumns({name: lower(trim(name)) for name in category_columns})


def _replace_spellings(
    rows: DataFrame, columns: Iterable[str], spellings: DataFrame
) -> DataFrame:
    """Replace values in `columns` using `spellings`, a two-column (variant, canonical) mapping."""
    corrections = Lookup(
        spellings.toDF("_wrong", "_right").filter("_wrong <> _right"), ["_wrong"]
    )
    for name in columns:
        joined = corrections.join(rows.withColumn("_wrong", col(name)), "left")
        rows = joined.withColumn(name, coalesce("_right", name)).drop(
            "_wrong", "_right"
        )
    return rows


def _renumber_zero_based_overs(balls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Convert overs to one-based numbering in matches whose overs start at 0 and stay below 20."""
    is_zero_based = (F.min("over") == 0) & (F.max("over") < OVERS_PER_INNINGS)
    offsets = aggregate(deliveries, ["match_id"], _shift=flag(is_zero_based))
    with_offsets = Lookup(offsets.filter("_shift = 1"), ["match_id"]).join(
        balls, "left"
    )
    return with_offsets.withColumn("over", col("over") + zeroifnull("_shift")).drop(
        "_shift"
    )


def _canonical_team_name(name: str) -> Column:
    """Use the `team1` or `team2` spelling when only case or surrounding spaces differ."""
    teams = col("team1"), col("team2")
    candidates = [when(upper(trim(name)) == upper(trim(team)), team) for team in teams]
    return coalesce(when(col(name).isin(*teams), col(name)), *candidates, name)


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    return deduplicate_by_frequency(
        matches.select(BRONZE_MATCHES.names).dropna(subset=["id"]), ["id"]
    )


def curate_matches(matches: DataFrame) -> DataFrame:
    """Return the most frequent version of each match, with normalised values and venue names.

    Winner names follow the `team1` or `team2` spelling, and parseable dates use ISO format.
    """
    venue_mapping = resolve_venue_variants(matches).select("venue", "canonical_venue")
    with_canonical_venues = _replace_spellings(
        _deduplicate_matches(matches), ["venue"], venue_mapping
    )
    match_date = coalesce(iso_date("date"), day_first_date("date"))
    corrections = {
        "super_over": upper(trim("super_over")),
        "winner": _canonical_team_name("winner"),
        "toss_winner": _canonical_team_name("toss_winner"),
        "date": coalesce(match_date.cast("string"), "date"),
    }
    normalised = _normalise_values(with_canonical_venues, ["toss_decision", "result"])
    return normalised.withColumns(corrections).select(BRONZE_MATCHES.names)


def curate_deliveries(deliveries: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one cleaned row per ball, with one-based overs and names from `resolve_players`."""
    return _repair_deliveries(deduplicate_balls(deliveries), deliveries, identities)


def _repair_deliveries(
    kept: DataFrame, deliveries: DataFrame, identities: DataFrame
) -> DataFrame:
    balls = _normalise_values(kept, ["extras_type", "dismissal_kind"])
    balls = _replace_spellings(
        balls, ROLE_TEAMS, identities.select("name", "canonical_name")
    )
    return _renumber_zero_based_overs(balls, deliveries).select(BRONZE_DELIVERIES.names)


def _get_discarded_rows(
    raw: DataFrame, kept: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the raw rows dropped by deduplication, each with a `reason` and a `rows` count."""
    rejected = get_rejected_rows(raw, kept, key)
    conflict_counts = aggregate(
        rejected.filter("reason = 'losing_version'"), key, lost=count("*")
    )
    duplicate_count = col("copies") - zeroifnull("lost") - 1
    duplicates = (
        kept.filter("copies > 1")
        .join(conflict_counts, list(key), "left")
        .filter(duplicate_count > 0)
    )
    duplicates = duplicates.select(
        *raw.columns, lit("repeat").alias("reason"), duplicate_count.alias("rows")
    )
    return union_all([duplicates, rejected.withColumn("rows", lit(1))])


def publish_matches(matches: DataFrame, target: Namespace) -> DataFrame:
    """Publish and return the curated `bronze_matches`; also write `bronze_matches_discarded`."""
    raw = matches.select(BRONZE_MATCHES.names)
    curated = curate_matches(raw)
    discarded = _get_discarded_rows(raw, _deduplicate_matches(raw), ["id"])
    target.replace_all(
        {"bronze_matches": curated, "bronze_matches_discarded": discarded}
    )
    return target.read("bronze_matches")


def publish_deliveries(
    deliveries: DataFrame, matches: DataFrame, target: Namespace
) -> DataFrame:
    """Publish and return the curated `bronze_deliveries`; also write `bronze_deliveries_discarded`."""
    raw = deliveries.select(BRONZE_DELIVERIES.names)
    unique_balls, deduplicated = split_and_deduplicate_balls(raw)
    deduplicated = materialize(deduplicated)
    balls = union_all([unique_balls, deduplicated])
    target.replace_all(
        {
            "bronze_deliveries": _repair_deliveries(
                balls, raw, resolve_players(raw, matches)
            ),
            "bronze_deliveries_discarded": _get_discarded_rows(
                raw, deduplicated, BALL_KEY
            ),
        }
    )
    return target.read("bronze_deliveries")
