"""Backfill stored standings after late-arriving and corrected results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from creaseline.feeds.messages import MATCHES
from creaseline.gold.results import standings, team_results
from creaseline.operators.relational import union_all
from creaseline.silver.cleaning import clean_matches
from creaseline.sources.catalog import Namespace
from creaseline.sources.partitioned import season_table


def _compute_standings(raw_matches: DataFrame, rewritten: Column) -> DataFrame:
    return standings(team_results(clean_matches(raw_matches))).withColumn(
        "rewritten", rewritten
    )


def backfill_standings(
    target: Namespace, matches: DataFrame, messages: DataFrame
) -> DataFrame:
    """Overwrite the season partitions affected by `messages` and return the full table.

    The first run initializes the table from the raw matches, and `messages` must be the full feed
    since that snapshot. Other partitions are untouched, and a season with no matches is removed.
    """
    table = season_table(target, "standings")
    table.create_if_missing(_compute_standings(matches, rewritten=lit(False)))

    superseded = matches.join(messages.select("id").distinct(), "id", "left_semi")
    affected = table.partitions_of(union_all([superseded, MATCHES.standing(messages)]))
    # Include previously rewritten seasons: a later message may remove a match an earlier run added.
    seasons = sorted(
        {*affected, *table.partitions_of(table.read().filter("rewritten"))}
    )
    corrected = MATCHES.apply(matches, messages).filter(table.key.isin(seasons))
    table.rewrite(
        seasons,
        lambda _: _compute_standings(corrected, rewritten=table.key.isin(affected)),
    )
    return table.read()
