"""Schema definitions for the raw and silver tables. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_INSTANT = TimestampType()


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


INNINGS_KEY = ("match_id", "inning")
OVER_KEY = (*INNINGS_KEY, "over")
BALL_KEY = (*OVER_KEY, "ball")

BRONZE_MATCHES = _build_schema(
    id=_LONG,
    season=_TEXT,
    city=_TEXT,
    date=_TEXT,
    match_type=_TEXT,
    player_of_match=_TEXT,
    venue=_TEXT,
    team1=_TEXT,
    team2=_TEXT,
    toss_winner=_TEXT,
    toss_decision=_TEXT,
    winner=_TEXT,
    result=_TEXT,
    result_margin=_TEXT,
    target_runs=_TEXT,
    target_overs=_TEXT,
    super_over=_TEXT,
    method=_TEXT,
    umpire1=_TEXT,
    umpire2=_TEXT,
)

BRONZE_DELIVERIES = _build_schema(
    match_id=_LONG,
    inning=_INT,
    batting_team=_TEXT,
    bowling_team=_TEXT,
    over=_INT,
    ball=_INT,
    batter=_TEXT,
    bowler=_TEXT,
    non_striker=_TEXT,
    batsman_runs=_INT,
    extra_runs=_INT,
    total_runs=_INT,
    extras_type=_TEXT,
    is_wicket=_INT,
    player_dismissed=_TEXT,
    dismissal_kind=_TEXT,
    fielder=_TEXT,
)

SILVER_MATCHES = _build_schema(
    id=_LONG,
    season=_TEXT,
    city=_TEXT,
    date=_DATE,
    match_type=_TEXT,
    player_of_match=_TEXT,
    venue=_TEXT,
    team1=_TEXT,
    team2=_TEXT,
    toss_winner=_TEXT,
    toss_decision=_TEXT,
    winner=_TEXT,
    result=_TEXT,
    result_margin=_DOUBLE,
    target_runs=_INT,
    target_overs=_DOUBLE,
    is_super_over=_INT,
    method=_TEXT,
    umpire1=_TEXT,
    umpire2=_TEXT,
    match_year=_INT,
    match_month=_INT,
)

SILVER_DELIVERIES = _build_schema(
    BRONZE_DELIVERIES, is_boundary=_INT, is_six=_INT, is_four=_INT
)

_MESSAGE_HEADER = _build_schema(
    event_id=_LONG, event_time=_INSTANT, sent_at=_INSTANT, op=_TEXT
)
MATCH_FEED = _build_schema(_MESSAGE_HEADER, BRONZE_MATCHES)
BALL_FEED = _build_schema(_MESSAGE_HEADER, BRONZE_DELIVERIES, note=_TEXT)

FILE_LINES = _build_schema(line_id=_LONG, file_name=_TEXT, line_no=_INT, line=_TEXT)

RAW_TABLES = {
    "bronze_matches": BRONZE_MATCHES,
    "bronze_deliveries": BRONZE_DELIVERIES,
    "match_feed": MATCH_FEED,
    "ball_feed": BALL_FEED,
    "match_file_lines": FILE_LINES,
    "delivery_file_lines": FILE_LINES,
}
