from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit

from creaseline.functions import parsing
from creaseline.schemas import SILVER_DELIVERIES, SILVER_MATCHES
from creaseline.silver.cleaning import (
    clean_deliveries,
    clean_matches,
    enrich_deliveries,
)
from creaseline.silver.records import distinct_balls, get_unique_matches
from tests.support.compare import assert_rows
from tests.support.rows import ball, balls, match, matches

PARSER_CASES = {
    parsing.number: {" 163 ": 163.0, "9.2": 9.2, "-.5": -0.5, "1e2": 100.0}
    | dict.fromkeys(
        ["NA", "", "12 runs", "12d", "NaN", "Infinity", "1e999", "0x10", None]
    ),
    parsing.whole_number: {"163.0": 163, "-1.9": -1, "3000000000": None},
    parsing.iso_date: dict.fromkeys(
        [" 2019-05-31 ", "2019-05-31 19:30:00"], date(2019, 5, 31)
    )
    | dict.fromkeys(
        ["31/05/2019", "2019-02-30", "2019", "2019-5-3", "2019-05-311", None]
    ),
    parsing.plain_count: {" 163.9 ": 163, "-3": None, "1e2": None, "1234567890": None},
    parsing.overs_as_balls: {
        "20": 120,
        "9.2": 56,
        "9.25": 56,
        "999999999": 5999999994,
        "NA": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_are_consistent_with_and_without_ansi_mode(spark, read, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.range(1).select(explode(lit(list(PARSER_CASES[read]))).alias("text"))
    assert dict(df.select("text", read("text")).collect()) == PARSER_CASES[read]


def test_silver_matches_declared_schema_and_drops_extra_columns(spark):
    extra_columns = {"loaded_by": lit("nightly")}
    cleaned_matches = clean_matches(matches(spark, match()).withColumns(extra_columns))
    cleaned_deliveries = clean_deliveries(
        balls(spark, ball()).withColumns(extra_columns)
    )
    assert cleaned_matches.schema.simpleString() == SILVER_MATCHES.simpleString()
    assert cleaned_deliveries.schema.simpleString() == SILVER_DELIVERIES.simpleString()


def test_only_nulls_are_filled(spark):
    raw = matches(
        spark, match(1, city=None, winner=None), match(2, city="", winner="NA")
    )
    assert_rows(
        clean_matches(raw),
        "city winner player_of_match method",
        [
            ("Unknown", "No Result", "No Award", "Normal"),
            ("", "NA", "No Award", "Normal"),
        ],
    )


def test_cleaning_accepts_typed_or_string_columns(spark):
    typed = {
        "date": lit(date(2021, 3, 4)),
        "target_runs": lit(163.0),
        "season": lit(2021),
    }
    assert_rows(
        clean_matches(matches(spark, match()).withColumns(typed)),
        "season match_year match_month target_runs",
        [("2021", 2021, 3, 163)],
    )
    raw = balls(spark, ball(runs=6))
    as_strings = raw.select([col(name).cast("string") for name in raw.columns])
    assert_rows(
        clean_deliveries(as_strings), "match_id batsman_runs is_six", [(1, 6, 1)]
    )


def test_enrichment_keeps_unmatched_deliveries_and_fans_out_on_duplicate_ids(spark):
    deliveries_df = clean_deliveries(
        balls(spark, ball(), ball(match_id=2), ball(match_id=None))
    )
    matches_df = clean_matches(
        matches(spark, match(1), match(1, season="2021"), match(None))
    )
    assert_rows(
        enrich_deliveries(deliveries_df, matches_df),
        "match_id season",
        [(1, "2020"), (1, "2021"), (2, None), (None, None)],
    )


def test_match_conflicts_are_detected_on_raw_values(spark):
    rows = [match(1), match(1), match(2), match(2, target_runs="150.0"), match(None)]
    assert_rows(get_unique_matches(matches(spark, *rows)), "match_id", [(1,)])


def test_same_value_in_different_column_is_not_a_duplicate(spark):
    rows = [
        ball(fielder="x"),
        ball(fielder="x"),
        ball(dismissal_kind="x"),
        ball(over=None),
    ]
    assert distinct_balls(balls(spark, *rows)).count() == 2
