"""Raw row builders with sensible defaults, so tests specify only the relevant fields."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from creaseline.schemas import RAW_TABLES

START_OF_PLAY = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)


def match(id=1, **columns):
    return {
        "id": id,
        "season": "2020",
        "city": "Town",
        "date": "2020-05-01",
        "match_type": "League",
        "venue": "Ground",
        "team1": "A",
        "team2": "B",
        "toss_winner": "A",
        "toss_decision": "bat",
        "winner": "A",
        "result": "runs",
        "result_margin": "10",
        "target_runs": "150",
        "target_overs": "20",
        "super_over": "N",
    } | columns


def ball(over=1, ball=1, runs=0, extras=0, **columns):
    return {
        "match_id": 1,
        "inning": 1,
        "batting_team": "A",
        "bowling_team": "B",
        "over": over,
        "ball": ball,
        "batter": "a1",
        "bowler": "b1",
        "non_striker": "a2",
        "batsman_runs": runs,
        "extra_runs": extras,
        "total_runs": runs + extras,
        "is_wicket": 0,
    } | columns


def out(player="a1", kind="bowled", fielder=None):
    """Return the dismissal columns for a ball."""
    return {
        "is_wicket": 1,
        "player_dismissed": player,
        "dismissal_kind": kind,
        "fielder": fielder,
    }


def make_message(event_id, op, record, minute=0, delay_seconds=0):
    """Build a feed message with an event time `minute` minutes after the start of play."""
    event_time = START_OF_PLAY + timedelta(minutes=minute)
    sent_at = event_time + timedelta(seconds=delay_seconds)
    return {
        "event_id": event_id,
        "event_time": event_time,
        "sent_at": sent_at,
        "op": op,
    } | record


def make_file_lines(lines, file_name="landed.csv", first_id=1):
    return [
        {
            "line_id": first_id + index,
            "file_name": file_name,
            "line_no": index + 1,
            "line": line,
        }
        for index, line in enumerate(lines)
    ]


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_TABLES[table]))


def make_raw_df(spark, table, rows):
    """Create a DataFrame from the rows using the given raw table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), RAW_TABLES[table])


def matches(spark, *rows):
    return make_raw_df(spark, "bronze_matches", rows)


def balls(spark, *rows):
    return make_raw_df(spark, "bronze_deliveries", rows)


def write_tables(folder, **tables):
    """Write each raw table as a single Parquet file and return the folder."""
    for table, rows in tables.items():
        pq.write_table(_to_arrow_table(table, rows), folder / f"{table}.parquet")
    return str(folder)


def append_raw_file(folder, table, rows):
    """Append a Parquet file to a raw table stored as a directory."""
    directory = folder / f"{table}.parquet"
    directory.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )
