import random

import pytest
from pyspark.sql.types import StructType

from creaseline.ingest.csv_lines import load_lines, parse_lines
from creaseline.ingest.landed_files import read_lines
from creaseline.schemas import BRONZE_DELIVERIES, FILE_LINES
from creaseline.sources.catalog import Namespace
from tests.support.compare import assert_rows, collect_rows
from tests.support.faults import stopped_at
from tests.support.rows import make_file_lines, make_raw_df

VALID_LINES = {
    "1,plain": (1, "plain"),
    '"+2","a, ""b"""': (2, 'a, "b"'),
    "-3, NA ": (-3, " NA "),
    ',""': (None, None),
    '007,""""': (7, '"'),
}
# Intentionally malformed CSV lines.
INVALID_LINES = [
    "1",
    "1,a,b",
    '1,"open',
    '1,mid"dle',
    '1,"a"b',
    " 1,a",
    "1.0,a",
    "x,a",
    "2147483648,a",
]


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("number int, name string")


def make_lines_df(spark, lines, **kwargs):
    return make_raw_df(spark, "match_file_lines", make_file_lines(lines, **kwargs))


def test_lines_are_parsed_strictly_and_independently(spark, schema):
    parsed = parse_lines(
        make_lines_df(
            spark, ["number,name", *INVALID_LINES, "", *VALID_LINES, "number,name"]
        ),
        schema,
    )
    assert_rows(
        parsed.filter("NOT is_valid"), "line", [(line,) for line in INVALID_LINES]
    )
    assert_rows(parsed.filter("is_valid"), "number name", list(VALID_LINES.values()))


def test_arbitrary_text_round_trips_as_csv_field(spark):
    rng = random.Random(3)
    alphabet = '"",,a \t\r\n\0\\#\'\ufeff\uffff😀'
    records = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(3))
        for _ in range(3000)
    ]

    def to_csv_field(text):
        needs_quotes = '"' in text or "," in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines_df = make_lines_df(
        spark, [",".join(map(to_csv_field, record)) for record in records]
    )
    parsed = parse_lines(lines_df, StructType.fromDDL("a string, b string, c string"))
    assert_rows(parsed.filter("is_valid"), "a b c", records)


def test_reload_after_failure_appends_only_missing_rows(spark, namespace, schema):
    first_batch = make_lines_df(spark, ["1,a", "1,a", "oops"], file_name="monday.csv")
    with stopped_at(
        Namespace, "append", lambda _, table, df: table == "players_rejected"
    ):
        load_lines(first_batch, schema, namespace, "players")
    load_lines(first_batch, schema, namespace, "players")

    both_batches = first_batch.union(
        make_lines_df(spark, ["2,b"], file_name="tuesday.csv", first_id=4)
    )
    assert_rows(
        load_lines(both_batches, schema, namespace, "players"),
        "line_id status number",
        [(1, "loaded", 1), (2, "loaded", 1), (3, "rejected", None), (4, "loaded", 2)],
    )
    quarantined = namespace.read("players_rejected")
    assert_rows(quarantined, "file_name line_no line", [("monday.csv", 3, "oops")])


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    for name in ("one", "two"):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name} {n}\n" for n in range(1, 501))
        )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")

    split_df = read_lines(small_split_session, str(tmp_path))
    unsplit_df = read_lines(spark, str(tmp_path))
    assert split_df.schema.simpleString() == FILE_LINES.simpleString()
    assert collect_rows(split_df) == collect_rows(unsplit_df)
    rows = split_df.collect()
    assert len({row.line_id for row in rows}) == 1000
    assert all(row.line == f"{row.file_name[-7:-4]} {row.line_no}" for row in rows)


def test_deliveries_round_trip_through_csv_files(spark, namespace, small, tmp_path):
    original = small.deliveries.replace("", None)
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    original.repartition(3).write.csv(
        str(tmp_path / "in"), header=True, escape='"', **no_trim_options
    )
    loaded = load_lines(
        read_lines(spark, str(tmp_path / "in")), BRONZE_DELIVERIES, namespace, "t"
    )
    assert collect_rows(loaded, *original.columns) == collect_rows(original)
