"""Build each match's full scorecard as a nested JSON document for websites and apps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from creaseline.gold.results import match_summary
from creaseline.operators.relational import aggregate, alias_columns, union_all
from creaseline.reports.cards import batting_cards, bowling_figures, fielding_cards
from creaseline.schemas import INNINGS_KEY
from creaseline.silver.cleaning import clean_matches
from creaseline.silver.records import get_unique_matches

# Innings section -> (builder function, sort column, player column, primary metric column).
SCORECARD_SECTIONS = {
    "batting": (batting_cards, "position", "player", "runs"),
    "bowling": (bowling_figures, "bowler", "bowler", "wickets"),
    "fielding": (fielding_cards, "player", "player", "dismissals"),
}


def match_documents(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each `match_id` with its `summary` (null without a unique record) and `innings`."""
    row_struct = struct("*").alias("row")
    entries = union_all(
        build_section(deliveries).select(
            *INNINGS_KEY, struct(sort_col, row_struct).alias(section)
        )
        for section, (build_section, sort_col, _, _) in SCORECARD_SECTIONS.items()
    )
    sorted_sections = {
        section: sort_array(collect_list(section))["row"]
        for section in SCORECARD_SECTIONS
    }
    innings = aggregate(entries, INNINGS_KEY, **sorted_sections)
    sorted_innings = sort_array(collect_list(struct("inning", *SCORECARD_SECTIONS)))
    unique_matches = clean_matches(
        get_unique_matches(matches).withColumnRenamed("match_id", "id")
    )
    summaries = match_summary(unique_matches).select(
        "match_id", struct("*").alias("summary")
    )
    innings_by_match = aggregate(innings, ["match_id"], innings=sorted_innings)
    return innings_by_match.join(summaries, "match_id", "left").select(
        "match_id", "summary", "innings"
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents to one row per scorecard entry, with its 1-based `place` in its section."""

    def project_section(section: str) -> Column:
        _, _, player_col, metric_col = SCORECARD_SECTIONS[section]

        def build_entry(row: Column, index: Column) -> Column:
            fields = {
                "place": index + 1,
                "player": row[player_col],
                "figure": row[metric_col],
            }
            return struct(*alias_columns({"card": lit(section), **fields}))

        return transform(section, build_entry)

    innings = documents.select(
        "match_id", "summary.season", "summary.winner", inline("innings")
    )
    entries = inline(concat(*map(project_section, SCORECARD_SECTIONS)))
    return innings.select("match_id", "season", "winner", "inning", entries)
