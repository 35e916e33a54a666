from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    overlay,
    upper,
    when,
)

from creaseline.gold.results import standings, team_results
from creaseline.plans.queries import publish_curated_layers
from creaseline.quality.curation import (
    curate_deliveries,
    curate_matches,
    publish_matches,
)
from creaseline.quality.duplicates import deduplicate
from creaseline.quality.players import resolve_players
from creaseline.quality.validation import check_deliveries, check_matches, quarantine
from creaseline.silver.cleaning import clean_matches
from creaseline.sources.scratch import materialize
from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import ball, balls, match, matches


def test_accepted_and_quarantined_rows_reconcile_with_input(namespace, awkward):
    checks = {
        "matches": (awkward.matches, check_matches(awkward.matches)),
        "balls": (
            awkward.deliveries,
            check_deliveries(awkward.deliveries, awkward.matches),
        ),
    }
    for table, (raw, checked) in checks.items():
        quarantined = collect_rows(quarantine(checked, namespace, table), *raw.columns)
        accepted = collect_rows(namespace.read(f"{table}_accepted"))
        assert quarantined and accepted
        assert quarantined + accepted == collect_rows(raw)


def test_all_failed_rules_are_listed_in_order(spark):
    rows = [
        match(1),
        match(None, date="31/05/2019", result="wickets", result_margin="11"),
    ]
    assert_rows(
        check_matches(matches(spark, *rows)),
        "failed_rules",
        [("",), ("missing_id,bad_date,bad_margin",)],
    )


def test_deduplicate_keeps_most_frequent_version_and_quarantines_the_rest(
    spark, namespace
):
    with_majority = [ball(1, 1, runs=4), ball(1, 1, runs=4), ball(1, 1, runs=1)]
    tied = [ball(1, 2, fielder=None), ball(1, 2, fielder="z")]
    deduped = deduplicate(balls(spark, *with_majority, *tied, ball(1, None)), namespace)
    assert_rows(
        deduped,
        "ball batsman_runs fielder copies versions",
        [(1, 4, None, 3, 2), (2, 0, "z", 2, 2)],
    )
    assert_rows(
        namespace.read("deliveries_set_aside"),
        "ball batsman_runs reason",
        [(1, 1, "losing_version"), (2, 0, "losing_version"), (None, 0, "missing_key")],
    )


def test_name_variants_are_merged_only_with_supporting_evidence(spark):
    # All names and misspellings are synthetic.
    canonical = "MN O'Neskéth"
    format_variants = ["M.N. O'Neskéth", " MN  ONESKÉTH", "M N O’Neskéth"]
    typos = [
        "MN O'Neskétth",
        "MN O'Nekéth",
        "MN O'Nsekéth",
        "MN O'Neskath",
        "MN O'Nesketh",
    ]
    distinct_players = {
        "MK O'Neskéth": {},
        "MN O'Neskith": {"batting_team": "C"},
        "MN O'Néskéth": {"batting_team": "D"},
        "MN O'Neskoth": {"match_id": 99},
        "MN O'Neskuth": {"non_striker": canonical},
        "MN O'Nskéthe": {},
    }
    ball_rows = [ball(batter=canonical, match_id=match_id) for match_id in range(1, 9)]
    ball_rows += [ball(batter=name) for name in format_variants + typos]
    ball_rows += [
        ball(batter=name, **overrides) for name, overrides in distinct_players.items()
    ]
    match_rows = [match(match_id) for match_id in range(1, 9)] + [
        match(99, season="2005")
    ]

    resolved = resolve_players(balls(spark, *ball_rows), matches(spark, *match_rows))
    assert_rows(
        resolved.filter(col("canonical_name") == canonical),
        "name reason",
        [(canonical, "canonical")]
        + [(name, "formatting") for name in format_variants]
        + [(name, "misspelling") for name in typos],
    )
    assert len(collect_rows(resolved, "player_id")) == len(
        [canonical, *distinct_players, "a2", "b1"]
    )


def test_short_surnames_are_resolved_by_the_same_rules(spark):
    # All names and misspellings are synthetic.
    ball_rows = [
        ball(batter="MN Néth", bowler="K Li", match_id=match_id)
        for match_id in range(8)
    ]
    ball_rows += [
        ball(batter="MN Neth", bowler="K Lii"),
        ball(batter="MN Néh", non_striker="MN Néth"),
    ]
    resolved = resolve_players(
        balls(spark, *ball_rows), matches(spark, *map(match, range(8)))
    )
    typos = resolved.filter("reason <> 'canonical'")
    assert_rows(
        typos, "name canonical_name", [("MN Neth", "MN Néth"), ("K Lii", "K Li")]
    )


def test_injected_typos_resolve_to_original_player_ids(medium):
    # Inject typos by dropping a letter from every batter's surname in one match.
    is_target = col("match_id") == medium.matches.filter("season = '2019'").first().id
    misspelt = overlay("batter", lit(""), length("batter") - 2, 1)
    typos = dict(
        medium.deliveries.filter(is_target)
        .select(misspelt, "batter")
        .dropna()
        .collect()
    )
    corrupted = medium.deliveries.withColumn(
        "batter", when(is_target, misspelt).otherwise(col("batter"))
    )

    def resolve_player_ids(deliveries):
        resolved = resolve_players(deliveries, medium.matches)
        return dict(resolved.select("name", "player_id").collect())

    before = resolve_player_ids(medium.deliveries)
    after = resolve_player_ids(corrupted)
    recovered = [after[typo] == before[original] for typo, original in typos.items()]
    assert len(recovered) >= 8 and sum(recovered) >= 0.9 * len(recovered)
    assert all(after[name] == before[name] for name in before.keys() - typos.values())


def test_curated_matches_are_deduplicated_and_normalized(spark):
    dirty_row = match(
        2, venue="ground, Town", toss_decision=" Bat", super_over="n", method="NA"
    )
    rows = [match(1), match(1), match(1, season="1999"), dirty_row, match(None)]
    expected = matches(spark, match(1), match(2))
    assert collect_rows(curate_matches(matches(spark, *rows))) == collect_rows(expected)


def test_curation_normalizes_winner_case_and_parses_day_first_dates(spark):
    rows = [
        match(
            1, team1="Anvils", winner="ANVILS", toss_winner=" anvils", date="3/05/2020"
        ),
        match(
            2, team1="b", team2="B", winner="B", toss_winner="Nobody", date="31/02/2020"
        ),
    ]
    curated = curate_matches(matches(spark, *rows))
    expected = [("Anvils", "Anvils", "2020-05-03"), ("B", "Nobody", "31/02/2020")]
    assert_rows(curated, "winner toss_winner date", expected)
    table = standings(team_results(clean_matches(curated)))
    assert_rows(table, "team wins losses", [("Anvils", 1, 0), ("B", 1, 1), ("b", 0, 1)])


def test_discarded_match_rows_are_recorded_with_reason_and_count(spark, namespace):
    rows = [match(1)] * 3 + [match(1, season="1999"), match(None), match(2)]
    assert publish_matches(matches(spark, *rows), namespace).count() == 2
    assert_rows(
        namespace.read("bronze_matches_discarded"),
        "id season reason rows",
        [
            (1, "2020", "repeat", 2),
            (1, "1999", "losing_version", 1),
            (None, "2020", "missing_key", 1),
        ],
    )


def test_gold_built_on_curated_tables_reconciles_with_control_totals(spark, awkward):
    report = publish_curated_layers(spark, awkward.folder)
    expected = {
        ("gold", 0): 11,
        ("silver", None): 2,
        ("curated", None): 2,
        ("discarded", None): 2,
    }
    assert (
        collect_rows(report.filter("row_count > 0"), "layer", "difference") == expected
    )


def test_curation_restores_corrupted_deliveries(small):
    def curate(deliveries):
        return curate_deliveries(deliveries, resolve_players(deliveries, small.matches))

    baseline = materialize(curate(small.deliveries))
    # Corrupt one match with zero-based overs, changed casing, null placeholders and duplicate rows.
    is_target = col("match_id") == baseline.agg(F.min("match_id")).first()[0]
    corruptions = {
        "over": col("over") - 1,
        "non_striker": when(col("ball") == 1, lower("non_striker")).otherwise(
            col("non_striker")
        ),
        "extras_type": upper("extras_type"),
        "fielder": coalesce("fielder", lit("NA")),
    }
    corrupted = baseline.filter(is_target).withColumns(corruptions)
    assert collect_rows(
        curate(baseline.filter(~is_target).union(corrupted).union(corrupted))
    ) == collect_rows(baseline)
