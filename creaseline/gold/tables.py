"""Gold table registry and functions for building tables individually or together."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from creaseline.gold import batting, bowling, results, scoring
from creaseline.operators.tally import (
    Materializer,
    MatchAggregate,
    join_breakdowns_to_matches,
)

MATCH_KEY = ("match_id",)


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table and its input.

    If `tally` is set, `derive` receives the aggregated deliveries joined to the match columns in
    `by`. Otherwise it receives `entries(matches)`. Each output row depends only on the input rows
    with the same values in the `scope` columns.
    """

    derive: Callable[[DataFrame], DataFrame]
    tally: Callable[[DataFrame], MatchAggregate] | None = None
    by: tuple[str, ...] = ("season",)
    entries: Callable[[DataFrame], DataFrame] = lambda matches: matches
    scope: tuple[str, ...] = MATCH_KEY

    def build(self, deliveries: DataFrame, matches: DataFrame) -> DataFrame:
        """Build this table on its own from the silver DataFrames."""
        if self.tally:
            return self.derive(self.tally(deliveries).by(matches, *self.by))
        return self.derive(self.entries(matches))


GOLD_TABLES = {
    "match_summary": GoldTable(results.match_summary),
    "batting_scorecard": GoldTable(batting.batting_scorecard, batting.batting_tally),
    "bowling_scorecard": GoldTable(bowling.bowling_scorecard, bowling.bowling_tally),
    "team_season_stats": GoldTable(
        results.team_season_stats,
        entries=results.team_results,
        scope=("season", "team"),
    ),
    "batter_season_stats": GoldTable(
        batting.batter_season_stats, batting.batting_tally, scope=("season", "batter")
    ),
    "bowler_season_stats": GoldTable(
        bowling.bowler_season_stats, bowling.bowling_tally, scope=("season", "bowler")
    ),
    "partnership_stats": GoldTable(
        batting.partnership_stats, batting.partnership_tally
    ),
    "venue_stats": GoldTable(
        scoring.venue_stats,
        scoring.phase_tally,
        by=("venue", "city"),
        scope=("venue", "city", "inning"),
    ),
    "toss_analysis": GoldTable(
        results.toss_analysis, entries=results.tosses, scope=("season", "toss_decision")
    ),
    "toss_venue_analysis": GoldTable(
        results.toss_venue_analysis,
        entries=results.tosses,
        scope=("venue", "toss_decision"),
    ),
    "phase_stats": GoldTable(scoring.phase_stats, scoring.phase_tally),
}


def build_gold_inputs(
    deliveries: DataFrame,
    matches: DataFrame,
    table_names: Iterable[str],
    materializer: Materializer,
) -> dict[str, DataFrame]:
    """Build the input DataFrame for each requested table, joining the match columns only once.

    `materializer` writes or caches the shared aggregates, which have about a fifth as many rows as
    the deliveries. They are the same whichever tables are requested, so they can be reused.
    """
    tables = {name: GOLD_TABLES[name] for name in table_names}
    inputs = {name: table.entries(matches) for name, table in tables.items()}
    if any(table.tally for table in tables.values()):
        get_aggregate = cache(lambda agg_func: agg_func(deliveries))
        breakdowns = {
            name: (get_aggregate(t.tally), t.by)
            for name, t in GOLD_TABLES.items()
            if t.tally
        }
        joined_dfs = join_breakdowns_to_matches(
            breakdowns.values(), matches, materializer
        )
        inputs |= {
            name: joined_dfs[breakdown]
            for name, breakdown in breakdowns.items()
            if name in tables
        }
    return inputs


def build_gold_tables(
    deliveries: DataFrame,
    matches: DataFrame,
    table_names: Iterable[str],
    materializer: Materializer,
) -> dict[str, DataFrame]:
    """Build the requested gold tables from the output of `build_gold_inputs`."""
    inputs = build_gold_inputs(deliveries, matches, table_names, materializer)
    return {name: GOLD_TABLES[name].derive(df) for name, df in inputs.items()}
