"""Test ingestion, layer audits, star schema loads and match document exports."""

import json
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import length, lit

from creaseline.definitions import get_sql_definition
from creaseline.gold.results import toss_analysis
from creaseline.ingest.queries import load_delivery_files, load_match_files
from creaseline.plans import queries, star
from creaseline.plans.audit import audit_layers
from creaseline.plans.documents import match_documents
from creaseline.plans.export import export_json
from creaseline.plans.layers import Layers
from creaseline.reports import queries as reports
from creaseline.sources.catalog import Namespace
from tests.support.compare import assert_rows, collect_rows, run_sql
from tests.support.faults import stopped_at
from tests.support.rows import ball, balls, match, matches, out, write_tables


def get_expected_rows(folder, query):
    return run_sql(folder, get_sql_definition(query)).to_pylist()


def test_retried_ingestion_matches_full_refresh_of_combined_data(
    namespace, awkward, tmp_path
):
    expected = []
    for kind, load in {
        "matches": load_match_files,
        "deliveries": load_delivery_files,
    }.items():
        lines = get_expected_rows(awkward.folder, load)
        loaded = [line for line in lines if line["status"] == "loaded"]
        rows = awkward.read(f"bronze_{kind}").toArrow().to_pylist() + loaded
        write_tables(tmp_path, **{f"bronze_{kind}": rows})
        expected.append(("bronze", kind, len(rows), None))
        expected.append(("quarantine", kind, len(lines) - len(loaded), None))
    control_rows = get_expected_rows(tmp_path, queries.gold_control_totals)
    totals = {row["table_name"]: row["gold_total"] for row in control_rows}
    for row in get_expected_rows(tmp_path, queries.refresh_layers):
        expected.append((*row.values(), totals.get(row["table_name"])))

    def ingest():
        layers = Layers.within(namespace)
        lines = awkward.read("match_file_lines"), awkward.read("delivery_file_lines")
        layers.start_bronze("matches", awkward.matches, lines[0])
        layers.start_bronze("deliveries", awkward.deliveries, lines[1])
        return layers.ingest(*lines)

    with stopped_at(
        Namespace, "append", lambda _, table, __: table == "bronze_deliveries"
    ):
        ingest()
    assert collect_rows(ingest()) == Counter(expected)


def test_audit_distinguishes_empty_missing_and_schema_mismatched_tables(
    spark, namespace
):
    layers = Layers.within(namespace)
    namespace.replace("bronze_matches", matches(spark, match(), match()))
    namespace.replace("bronze_deliveries", balls(spark))
    layers.rebuild("silver")
    stored = spark.createDataFrame(layers.silver.read("matches").toArrow())
    layers.silver.replace("matches", stored.select(stored.columns[::-1]))
    wrong_type_df = toss_analysis(stored.limit(0)).withColumn("toss_count", lit(1))
    layers.gold.replace("toss_analysis", wrong_type_df)
    layers.gold.replace("unexpected", spark.range(1))

    audit = audit_layers(layers.silver, layers.gold)
    existing = [("ok", 2, 22), ("empty", 0, 20), ("wrong_columns", 0, 5)]
    assert_rows(
        audit,
        "status row_count column_count",
        existing + [("missing", None, None)] * 10,
    )


def test_surrogate_keys_stay_unique_and_stable_on_hash_collision(
    spark, namespace, monkeypatch
):
    def colliding_hash(name, attempt=0):
        return length(name).cast("long") + attempt

    monkeypatch.setattr(star, "proposed_key", colliding_hash)
    schema = star.StarSchema(namespace)
    schema.load(1, matches(spark, match()), balls(spark, ball()))
    before = collect_rows(schema.members())
    for _ in range(2):
        schema.load(2, matches(spark), balls(spark, ball(batter="a0", fielder="NA")))
        assert collect_rows(schema.members()) == before + Counter(
            [("a0", 2, 5, "player")]
        )
    keys = "batter_key non_striker_key bowler_key fielder_key batting_team_key bowling_team_key"
    assert_rows(namespace.read("fact_deliveries"), keys, [(5, 3, 4, None, 1, 2)])


def test_documents_list_all_three_official_scorecards_in_order(spark, awkward):
    version_counts = Counter(row.id for row in set(awkward.matches.collect()))
    summaries = {
        row.id: (row.season, "No Result" if row.winner is None else row.winner)
        for row in awkward.matches.collect()
        if version_counts[row.id] == 1
    }
    cards = {
        "batting": (reports.official_batting_card, "position", "player", "runs"),
        "bowling": (reports.official_bowling_figures, "bowler", "bowler", "wickets"),
        "fielding": (reports.official_fielding_card, "player", "player", "dismissals"),
    }
    expected = []
    for card, (query, sort_col, player_col, metric_col) in cards.items():
        positions = Counter()
        for row in sorted(
            get_expected_rows(awkward.folder, query), key=lambda row: row[sort_col]
        ):
            match_id, inning = innings_key = row["match_id"], row["inning"]
            positions[innings_key] += 1
            entry = (
                inning,
                card,
                positions[innings_key],
                row[player_col],
                row[metric_col],
            )
            expected.append((match_id, *summaries.get(match_id, (None, None)), *entry))
    assert collect_rows(
        queries.export_match_documents(spark, awkward.folder)
    ) == Counter(expected)


def test_json_export_overwrites_previous_output_with_one_line_per_match(
    spark, namespace
):
    def export(match_id):
        wicket = ball(match_id=match_id, **out("a1", "caught", ' "é'))
        deliveries = balls(spark, ball(match_id=match_id, inning=2), wicket)
        documents = match_documents(
            matches(spark, match(match_id, season="")), deliveries
        )
        export_json(documents, namespace, "cards")

    export(1)
    export(2**63 - 1)
    files = Path(namespace.folder("cards").removeprefix("file:")).glob("*.json")
    (document,) = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    summary, (first, second) = document["summary"], document["innings"]
    assert (summary["match_id"], summary["season"], summary["umpire1"]) == (
        2**63 - 1,
        "",
        None,
    )
    assert (first["fielding"][0]["player"], second["fielding"]) == (' "é', [])
    assert [
        len(summary),
        *(len(first[card][0]) for card in ("batting", "bowling")),
    ] == [24, 8, 10]
