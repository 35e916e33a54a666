from creaseline.cli import main
from creaseline.registry import discover_queries
from creaseline.reports.queries import head_to_head
from tests.support.compare import assert_matches_sql_definition, get_file_mtimes


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_full_query_result(spark, small, tmp_path):
    output = str(tmp_path / "rivalries")
    main(["run", "head_to_head", small.folder, "--output", output])
    assert_matches_sql_definition(
        spark.read.parquet(output), head_to_head, small.folder
    )


def test_load_and_refresh_build_gold_from_csv_files(spark, small, tmp_path, capsys):
    target_args = ["--namespace", "from_files", "--location", str(tmp_path / "lake")]
    for dataset in ("matches", "deliveries"):
        small.read(f"bronze_{dataset}").write.csv(
            str(tmp_path / dataset), header=True, escape='"'
        )
        main(["load", dataset, str(tmp_path / dataset), *target_args])
    main(["refresh", *target_args])
    assert "toss_venue_analysis" in capsys.readouterr().out
    assert spark.table("from_files_gold.match_summary").count() == small.matches.count()
    assert (
        spark.table("from_files_silver.deliveries").count() == small.deliveries.count()
    )


def test_rebuild_writes_only_target_layer_and_audit_is_read_only(
    spark, small, tmp_path, capsys
):
    locations = {layer: str(tmp_path / layer) for layer in ("bronze", "silver", "gold")}
    target_args = ["--namespace", "landing", "--location", locations["bronze"]]
    target_args += ["--silver", "typed", "--silver-location", locations["silver"]]
    target_args += ["--gold", "reporting", "--gold-location", locations["gold"]]
    for table in ("bronze_matches", "bronze_deliveries"):
        small.read(table).write.parquet(f"{locations['bronze']}/{table}")

    def layers_changed_by(*command):
        before = {layer: get_file_mtimes(path) for layer, path in locations.items()}
        main([*command, *target_args])
        return [
            layer
            for layer, path in locations.items()
            if get_file_mtimes(path) != before[layer]
        ]

    assert layers_changed_by("rebuild", "silver") == ["silver"]
    assert capsys.readouterr().out.count("|missing") == 11
    assert layers_changed_by("rebuild", "gold") == ["gold"]
    assert layers_changed_by("audit") == []
    assert capsys.readouterr().out.count("|ok") == 2 * 13
    assert (
        spark.table("reporting.match_summary").count()
        == spark.table("typed.matches").count()
    )
