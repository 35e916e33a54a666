import pytest
from pyspark.sql.functions import col

from creaseline.gold import queries as gold_queries
from creaseline.plans.export import export_by_season
from creaseline.plans.refresh import LAYER_TABLES, run_refresh
from creaseline.silver.cleaning import (
    clean_deliveries,
    clean_matches,
    enrich_deliveries,
)
from creaseline.sources.catalog import Namespace
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_rows,
    collect_rows,
    get_file_mtimes,
)
from tests.support.faults import unregister_tables, stopped_at
from tests.support.rows import ball, balls, match, matches


def refresh(raw, namespace, **options):
    raw.matches.createOrReplaceTempView("landed_matches")
    raw.deliveries.createOrReplaceTempView("landed_balls")
    try:
        return run_refresh(
            raw.spark, "landed_matches", "landed_balls", namespace.name, **options
        )
    finally:
        raw.spark.catalog.dropTempView("landed_matches")
        raw.spark.catalog.dropTempView("landed_balls")


def assert_gold_matches_sql(namespace, raw):
    for table in LAYER_TABLES["gold"]:
        stored = namespace.layer("gold").read(table)
        assert_matches_sql_definition(stored, getattr(gold_queries, table), raw.folder)


def test_refresh_fully_overwrites_previous_output(spark, namespace, small, awkward):
    namespace.layer("gold").replace("venue_stats", spark.range(3))
    refresh(small, namespace, table_format="orc")
    assert all(
        name.endswith(".orc") for name in get_file_mtimes(namespace.folder("gold"))
    )

    report = refresh(awkward, namespace)
    assert collect_rows(report, "attempt") == {(1,): 13}
    assert_gold_matches_sql(namespace, awkward)


def test_interrupted_refresh_resumes_without_rewriting_completed_tables(
    spark, namespace, awkward
):
    def write_partial(target, table, df):
        df.limit(1).write.parquet(target.folder(table))

    with stopped_at(
        Namespace,
        "replace",
        lambda _, table, *__: table == "venue_stats",
        write_partial,
    ):
        refresh(awkward, namespace)
    unregister_tables(*map(namespace.layer, LAYER_TABLES))
    before = get_file_mtimes(namespace.location)

    report = refresh(awkward, namespace, resume=True)
    assert_rows(
        report.filter("attempt <> 1"), "table_name attempt", [("venue_stats", 2)]
    )
    assert_gold_matches_sql(namespace, awkward)
    after = get_file_mtimes(namespace.location)
    changed = {
        name for name, _ in before.items() ^ after.items() if name.endswith(".parquet")
    }
    assert all(name.startswith("gold/venue_stats/") for name in changed)

    assert collect_rows(refresh(awkward, namespace, resume=True)) == collect_rows(
        report
    )
    assert get_file_mtimes(namespace.location) == after


def test_gold_does_not_start_until_silver_is_written(namespace, small):
    with stopped_at(Namespace, "replace", lambda _, table, *__: table == "deliveries"):
        refresh(small, namespace)
    assert not get_file_mtimes(namespace.folder("gold"))


@pytest.mark.parametrize(
    ("season", "mode"), [("2016", "static"), ("2020/21", "dynamic")]
)
def test_export_overwrites_all_partitions_and_keeps_season_labels(
    spark, namespace, season, mode
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", mode)

    def export(*seasons):
        matches_df = clean_matches(
            matches(session, *[match(season=label) for label in seasons])
        )
        deliveries_df = clean_deliveries(balls(session, ball(runs=4)))
        return export_by_season(enrich_deliveries(deliveries_df, matches_df), namespace)

    assert_rows(export("1999", "", None), "season row_count", [("1999", 1), (None, 2)])
    assert_rows(
        export(season), "season row_count matches total_runs", [(season, 1, 1, 4)]
    )
    assert len(get_file_mtimes(namespace.folder("season_export"))) == 1
    assert namespace.read("season_export").filter(col("season") == season).count() == 1
