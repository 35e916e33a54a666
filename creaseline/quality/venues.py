"""Resolution of venue spelling variants to canonical names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lower,
    min_by,
    regexp_replace,
    struct,
    substring_index,
    translate,
    trim,
)

from creaseline.operators.relational import aggregate


def venue_key() -> Column:
    """Lowercase the venue and strip its city suffix, full stops and extra spaces."""
    venue_name = lower(substring_index("venue", ",", 1))
    return trim(regexp_replace(translate(venue_name, ".", ""), " +", " "))


def resolve_venue_variants(matches: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent one for its key, breaking ties lexicographically."""
    spellings = aggregate(
        matches.dropna(subset=["venue"]), ["venue"], match_rows=count("*")
    )
    spellings = spellings.withColumn("venue_key", venue_key())
    canonical_venues = aggregate(
        spellings,
        ["venue_key"],
        canonical_venue=min_by("venue", struct(-col("match_rows"), "venue")),
        spellings=count("*"),
    )
    return spellings.join(canonical_venues, "venue_key").select(
        "venue", "venue_key", "canonical_venue", "match_rows", "spellings"
    )
