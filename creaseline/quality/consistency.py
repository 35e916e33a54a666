"""Consistency checks for raw matches and deliveries, across tables and against cricket rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    rank,
    struct,
    when,
)

from creaseline.functions.labels import is_true
from creaseline.functions.laws import BALLS_PER_OVER, WICKETS_PER_INNINGS, is_legal
from creaseline.functions.measures import total, sum_if
from creaseline.functions.parsing import number
from creaseline.operators.relational import (
    aggregate,
    aggregate_with_distinct_values,
    alias_columns,
    union_all,
)
from creaseline.schemas import INNINGS_KEY, OVER_KEY
from creaseline.silver.records import (
    MATCH_DETAIL_COLUMNS,
    distinct_balls,
    drop_null_ball_keys,
    get_unique_matches,
)


def match_coverage(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count match rows, distinct versions and balls per match id, and add a coverage `status`."""
    match_counts = aggregate(
        matches,
        [col("id").alias("match_id")],
        match_rows=count("*"),
        match_versions=count_distinct(struct(*MATCH_DETAIL_COLUMNS)),
    )
    ball_counts = aggregate(deliveries, ["match_id"], ball_rows=count("*"))
    totals = {
        name: total(name) for name in ("match_rows", "match_versions", "ball_rows")
    }
    coverage = aggregate(
        union_all([match_counts, ball_counts]).dropna(subset=["match_id"]),
        ["match_id"],
        **totals,
    )
    status = (
        when(col("match_rows") == 0, "no_match")
        .when(col("match_versions") > 1, "conflicting")
        .when(col("match_rows") > 1, "repeated")
        .when(col("ball_rows") == 0, "no_balls")
        .otherwise("ok")
    )
    return coverage.withColumn("status", status)


def find_suspect_overs(deliveries: DataFrame) -> DataFrame:
    """Return overs with missing balls, multiple bowlers or a legal ball count other than six.

    The last over of an innings may be short. Ball numbers are tracked in 64-bit bitmap words, so
    an over shuffles as one row instead of one row per ball and distinct count. Complete
    single-bowler overs, the vast majority, are filtered out before bowlers are counted.
    """
    balls = drop_null_ball_keys(deliveries).filter(col("ball") >= 1)
    ball_mask = expr("shiftleft(1L, ball % 64)")
    bowler_bitmaps = aggregate(
        balls.withColumn("word", expr("ball DIV 64")),
        [*OVER_KEY, "word", "bowler"],
        last_ball=F.max("ball"),
        seen=bit_or(ball_mask),
        legal=bit_or(when(is_legal(), ball_mask)),
    )
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy(desc("over"))
    over_flags = {
        "is_last": rank().over(innings_window) == 1,
        "is_alone": count("*").over(innings_window.rangeBetween(0, 0)) == 1,
    }
    is_complete = (bit_count("seen") == col("last_ball")) & (
        bit_count("legal") == BALLS_PER_OVER
    )
    candidates = bowler_bitmaps.withColumns(over_flags).filter(
        ~is_true(col("is_alone") & is_complete)
    )
    bitmap_counts = aggregate_with_distinct_values(
        candidates,
        [*OVER_KEY, "is_last"],
        ["word"],
        "bowler",
        last_ball=F.max("last_ball"),
        seen=bit_count(bit_or("seen")),
        legal=bit_count(bit_or("legal")),
    )
    overs = aggregate(
        bitmap_counts,
        [*OVER_KEY, "is_last"],
        last_ball=F.max("last_ball"),
        missing_balls=F.max("last_ball") - F.sum("seen"),
        legal_balls=total("legal"),
        bowlers=count("bowler"),
    )
    return overs.filter(
        (col("missing_balls") > 0)
        | (col("bowlers") > 1)
        | (col("legal_balls") > BALLS_PER_OVER)
        | ((col("legal_balls") < BALLS_PER_OVER) & ~col("is_last"))
    ).drop("is_last")


def reconcile_results(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Derive each match's result and margin from its balls and compare with the recorded values.

    Matches decided by a revised target are excluded because their totals are not comparable.
    """
    is_first = col("inning") == 1
    is_second = col("inning") == 2
    totals = aggregate(
        distinct_balls(
            deliveries.filter(is_first | is_second), "total_runs", "is_wicket"
        ),
        ["match_id"],
        both_batted=bool_or(is_first) & bool_or(is_second),
        first_runs=sum_if(is_first, "total_runs"),
        second_runs=sum_if(is_second, "total_runs"),
        second_wickets=sum_if(is_second, "is_wicket"),
    ).filter("both_batted")
    unrevised_matches = get_unique_matches(matches).filter(
        col("method").isNull() | (col("method") == "NA")
    )

    run_diff = col("first_runs") - col("second_runs")
    result = when(run_diff > 0, "runs").when(run_diff < 0, "wickets").otherwise("tie")
    margin = when(run_diff > 0, run_diff).when(
        run_diff < 0, WICKETS_PER_INNINGS - col("second_wickets")
    )
    recorded_margin = number("result_margin")
    comparison_columns = {
        "derived_result": result,
        "derived_margin": margin,
        "recorded_result": "result",
        "recorded_margin": recorded_margin,
        "agrees": result.eqNullSafe(col("result")) & margin.eqNullSafe(recorded_margin),
    }
    return totals.join(unrevised_matches, "match_id").select(
        "match_id",
        "first_runs",
        "second_runs",
        "second_wickets",
        *alias_columns(comparison_columns),
    )
