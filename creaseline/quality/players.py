"""Entity resolution for player names across spelling variants.

Names that differ only in case, spacing or punctuation share a key and resolve to the same player.
A key is also treated as a typo and merged into a more frequent target key when all of these hold:

* ignoring accents, the surname has at most one insertion, deletion, substitution or transposition;
* both played for the same team, and the typo appears only within the target's season range;
* the target appears in at least `MIN_FREQUENCY_RATIO` times as many matches;
* the two never batted together or took a wicket together, which would indicate two players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    md5,
    min_by,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    upper,
    when,
    zip_with,
)

from creaseline.functions.labels import is_true
from creaseline.functions.parsing import is_present
from creaseline.functions.text import strip_accents
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, explode_roles, sum_columns
from creaseline.sources.scratch import materialize

# Maps each player column to the column holding that player's team.
ROLE_TEAMS = {
    "batter": "batting_team",
    "non_striker": "batting_team",
    "player_dismissed": "batting_team",
    "bowler": "bowling_team",
    "fielder": "bowling_team",
}
MIN_FREQUENCY_RATIO = 3


def normalise_name(column: str) -> Column:
    """Normalise to lowercase '<initials> <surname>', keeping accents: 'M.N. Neth' -> 'mn neth'."""
    spaced = regexp_replace(lower(upper(column)), r"[\s\p{Z}.,_]+", " ")
    cleaned = trim(regexp_replace(spaced, r"[^\p{L}\p{M}\p{N} ]", ""))
    # Keep only the last space so that 'm n neth' and 'mn neth' produce the same key.
    key = regexp_replace(cleaned, " (?=.* )", "")
    return coalesce(nullif(key, lit("")), col(column))


def _summarise_careers(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the key, mention count, match count and season range per spelling and team."""
    roles = [{"name": role, "team": team} for role, team in ROLE_TEAMS.items()]
    mentions = deliveries.select("match_id", explode_roles(*roles)).filter(
        is_present("name")
    )
    per_match = aggregate(mentions, ["match_id", "name", "team"], mentions=count("*"))
    seasons = aggregate(matches, [col("id").alias("match_id")], season=F.min("season"))
    # A string min requires a sort-based aggregate, so reduce from matches to seasons first.
    per_season = aggregate(
        Lookup(seasons, ["match_id"]).join(per_match, "left"),
        ["name", "team", "season"],
        mentions=F.sum("mentions"),
        matches=count("*"),
    )
    careers = aggregate(
        per_season,
        ["name", "team"],
        **sum_columns("mentions", "matches"),
        first_season=F.min("season"),
        last_season=F.max("season"),
    )
    return careers.withColumn("key", normalise_name("name"))


def _within_one_edit(left: str, right: str) -> Column:
    """Check whether two keys sharing a deletion variant are within one edit or transposition."""
    chars = [split(key, "") for key in (left, right)]
    mismatch_count = size(F.filter(zip_with(*chars, lambda a, b: a != b), lambda d: d))
    is_transposition = (array_sort(chars[0]) == array_sort(chars[1])) & (
        mismatch_count == 2
    )
    # levenshtein returns -1 when the distance exceeds the threshold.
    return (levenshtein(left, right, 1) >= 0) | is_transposition


def _find_typo_candidates(careers: DataFrame) -> DataFrame:
    """Return pairs of a possibly misspelt `key` and its more frequent `target`.

    Uses symmetric-delete blocking: keys one edit apart become equal after deleting at most one
    letter from each. Within each team and deletion variant, keys are compared only with the most
    frequent key, so the cost is linear rather than quadratic in the number of names.
    """
    key_stats = aggregate(
        careers.dropna(subset=["team"]),
        ["key", "team"],
        matches=F.sum("matches"),
        first_season=F.min("first_season"),
        last_season=F.max("last_season"),
    ).withColumn("bare", strip_accents(col("key")))
    key_len = length("bare")
    surname_len = length(substring_index("bare", " ", -1))
    deletion_variants = transform(
        sequence(key_len - surname_len + 1, key_len + 1),
        lambda pos: overlay("bare", lit(""), pos, 1),
    )
    exploded = key_stats.withColumn("form", explode(array_distinct(deletion_variants)))
    candidate = struct("matches", "key", "bare", "first_season", "last_season")
    # Variants far outnumber keys, so use a window to distribute them across tasks before sorting.
    most_frequent = F.max(candidate).over(Window.partitionBy("team", "form"))
    outside_season_range = (col("first_season") < col("best.first_season")) | (
        col("last_season") > col("best.last_season")
    )
    return (
        exploded.withColumn("best", most_frequent)
        .filter("key <> best.key")
        .filter(_within_one_edit("bare", "best.bare") & ~is_true(outside_season_range))
        .select("key", col("best.key").alias("target"))
    )


def _find_cooccurrences(deliveries: DataFrame, spellings: DataFrame) -> DataFrame:
    """Pair each `key` in `spellings` with every `target` it batted or took a wicket with."""
    roles = {"one": "batter", "other": "non_striker"}, {
        "one": "bowler",
        "other": "fielder",
    }
    pairs = deliveries.select(explode_roles(*roles)).dropna()
    symmetric_roles = {"name": "one", "partner": "other"}, {
        "name": "other",
        "partner": "one",
    }
    key_lookup = Lookup(spellings.select("name", "key").distinct(), ["name"])
    if not key_lookup.is_small:
        pairs = pairs.distinct()
    cooccurrences = key_lookup.join(
        pairs.select(explode_roles(*symmetric_roles)), "inner"
    )
    # Materialize, or a join on `target` would push down a null filter and run the regexes per ball.
    return materialize(cooccurrences.distinct()).select(
        "key", normalise_name("partner").alias("target")
    )


def _resolve_typos(careers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Map each misspelt key to a single `target`, excluding targets that are themselves typos."""
    match_counts = aggregate(careers, ["key"], matches=F.sum("matches"))
    candidates = materialize(_find_typo_candidates(careers))
    cooccurrences = _find_cooccurrences(
        deliveries, careers.join(candidates, "key", "left_semi")
    )
    valid_candidates = (
        candidates.join(cooccurrences, ["key", "target"], "left_anti")
        .join(match_counts, "key")
        .join(match_counts.toDF("target", "target_matches"), "target")
        .filter(col("target_matches") >= MIN_FREQUENCY_RATIO * col("matches"))
    )
    best_target = max_by("target", struct("target_matches", "target"))
    typos = materialize(aggregate(valid_candidates, ["key"], target=best_target))
    return typos.join(typos.select(col("key").alias("target")), "target", "left_anti")


def resolve_players(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Map every spelling to a `player_id` and `canonical_name`, with the `reason` for the mapping.

    The canonical name is the player's spelling with the most matches. The id is a hash of the
    resolved key, so it is stable across runs. `reason` is 'canonical', 'formatting' or
    'misspelling'.
    """
    careers = materialize(_summarise_careers(deliveries, matches))
    spellings = aggregate(
        careers, ["name", "key"], matches=F.sum("matches"), mentions=F.sum("mentions")
    )
    resolved = spellings.join(_resolve_typos(careers, deliveries), "key", "left")
    resolved = resolved.withColumn("player_id", md5(coalesce("target", "key")))
    is_typo = col("target").isNotNull()
    sort_key = struct(is_typo, -col("matches"), -col("mentions"), "name")
    players = aggregate(
        resolved, ["player_id"], canonical_name=min_by("name", sort_key)
    )
    reason = (
        when(col("name") == col("canonical_name"), "canonical")
        .when(is_typo, "misspelling")
        .otherwise("formatting")
    )
    return resolved.join(players, "player_id").select(
        "name",
        "player_id",
        "canonical_name",
        reason.alias("reason"),
        "matches",
        "mentions",
    )
