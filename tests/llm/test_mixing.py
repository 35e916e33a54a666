import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, desc, lit, xxhash64

from creaseline.llm.mixing import cycling_weights, build_mixed_documents, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows

# Sorted by code point; the last two non-null keys would sort in the opposite order in UTF-16.
SOURCES = {
    "": 5,
    "B": 40,
    "a": 900,
    "a10": 150,
    "a2": 300,
    "ｚ": 200,
    "😀": 1,
    None: 120,
}


def make_corpus():
    generator = TextGenerator()
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (n, generator.text(generator.random.randint(1, 30)), None, s)
        for n, s in enumerate(sources)
    ]
    edge_case_rows = [
        (None, text, None, "a") for text in [*EDGE_CASE_TEXTS, generator.text(20_000)]
    ]
    return rows + rows[100:120] + edge_case_rows


def allocate_budget(sizes, weights, budget, epochs):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: epochs * sizes[s]
            for s, target in targets.items()
            if target > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize(("share", "epochs"), [(1.5, 2), (0.2, 1), (9.0, 3)])
def test_samples_each_source_in_key_order_up_to_exact_target(spark, share, epochs):
    rows, sizes = make_corpus(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = allocate_budget(
        sizes, dict(zip(SOURCES, cycle([5, 2, 1]))), share * sizes.total(), epochs
    )

    docs = documents(spark, rows)
    plan = plan_mix(docs, cycling_weights(docs, [5, 2, 1]), share, epochs)
    plan_rows = plan.orderBy(
        xxhash64(lit(0), "doc_id", "text"), desc("taken")
    ).collect()
    assert len(plan_rows) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        expected_taken = [0] * len(source_rows)
        remaining = int(target + 0.5)
        for index, row in [*enumerate(source_rows)] * epochs:
            n_words = min(remaining, len(split_words(row.text)))
            expected_taken[index], remaining = (
                expected_taken[index] + n_words,
                remaining - n_words,
            )
        assert [row.taken for row in source_rows] == expected_taken
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(documents(spark, make_corpus()), "size", "taken")
    weights = cycling_weights(docs, [5, 2, 1])
    plan = plan_mix(docs, weights, 1.5, 2)
    assert preserves_conflicting_columns(plan)
    assert collect_rows(plan) == collect_rows(
        plan_mix(docs.repartition(5), weights, 1.5, 2)
    )

    mixed_counts = Counter()
    planned_counts = Counter()
    for row in build_mixed_documents(plan.withColumn("whole", col("text"))).collect():
        assert row.whole.startswith(row.text) and row.epoch in (0, 1)
        mixed_counts[row.doc_id] += len(split_words(row.text))
    for row in plan.collect():
        planned_counts[row.doc_id] += row.taken
    assert mixed_counts == planned_counts


def test_truncates_last_copy_and_excludes_unweighted_sources(spark, capsys):
    rows = [
        (1, " one\ttwo \n three ", None, "a"),
        (2, "x y", None, "b"),
        (3, None, None, "c"),
    ]
    weights = spark.createDataFrame(
        [("a", 1), ("c", 1), ("d", 1)], "source string, weight int"
    )
    mixed_df = build_mixed_documents(plan_mix(documents(spark, rows), weights))
    assert_rows(mixed_df, "epoch text", [(0, " one\ttwo \n three "), (1, " one\ttwo")])
    mixed_df.explain()
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition", capsys.readouterr().out
    )


def test_heavily_duplicated_rows_meet_exact_targets_regardless_of_partitioning(spark):
    rows = [
        (7, "a b c", None, "x"),
        (7, "a b c", None, "y"),
        (None, "d e", None, "x"),
    ] * 500
    docs = with_conflicting_columns(documents(spark, rows))
    weights = spark.createDataFrame([("x", 3), ("y", 1)], "source string, weight int")
    plan = plan_mix(docs, weights, share=0.5)
    assert dict(plan.groupBy("source").sum("taken").collect()) == {"x": 1500, "y": 500}
    assert collect_rows(plan) == collect_rows(
        plan_mix(docs.repartition(3), weights, share=0.5)
    )
