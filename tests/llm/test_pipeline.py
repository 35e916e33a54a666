from collections import Counter

import pytest

import corpus_pipeline
from creaseline.llm.batches import BATCH_BYTES_CONFIG_KEY, configure_arrow_batch_size
from creaseline.llm.pieces import decode_documents
from creaseline.llm.queries import load_piece_model
from creaseline.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)
RESULT_COLUMN_NAMES = (
    "size",
    "taken",
    "target",
    "n_words",
    "n_removed",
    "repeats",
    "keep",
    "kept",
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write 300 clean texts, a corrupted text, an exact and a near duplicate, and a text quoting 60 words."""
    generator = TextGenerator(size=300)
    input_dir = tmp_path_factory.mktemp("planted")
    texts = [generator.text(300) for _ in range(300)]
    words_with_quote = [
        *generator.words(150),
        "opens",
        *texts[2].split()[7:67],
        "closes",
        *generator.words(600),
    ]
    # The first appended text is synthetic and deliberately corrupted for the tests.
    texts += [
        "%%% ".join(generator.words(200)),
        texts[0],
        texts[1] + " ka to",
        " ".join(words_with_quote),
    ]
    docs = documents(
        spark, [(n, text, "ka", f"s{n % 3}") for n, text in enumerate(texts)]
    )
    docs.write.parquet(str(input_dir / "documents.parquet"))
    labels = docs.filter("doc_id < 300").selectExpr(
        "doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(str(input_dir / "labels.parquet"))
    return docs, str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, planted):
    docs, input_dir = planted
    stage_dfs = [docs]
    for stage in STAGES.values():
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])

    raw, filtered, deduplicated, trimmed = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs[:4]
    )
    assert (
        300 not in filtered and len(filtered) >= 298 and filtered.items() <= raw.items()
    )
    assert set(filtered.items()) - set(deduplicated.items()) == {
        (301, raw[301]),
        (302, raw[302]),
    }
    assert {
        doc_id for doc_id in deduplicated if trimmed[doc_id] != deduplicated[doc_id]
    } == {303}
    assert " opens closes " in trimmed[303] and len(split_words(trimmed[303])) == 752

    mixed = stage_dfs[4].collect()
    budget = 1.5 * sum(len(split_words(text)) for text in trimmed.values())
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        budget, abs=2
    )
    assert all(row.text == trimmed[row.doc_id][: row.n_chars] for row in mixed)
    assert all(row.n_chars == len(row.text) for row in mixed)

    decoded = decode_documents(
        corpus_pipeline.run(spark, input_dir), load_piece_model()
    ).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, planted, name):
    long_text = TextGenerator().text(40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, None),
        (None, "no id", "x", "y"),
        (99, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), *RESULT_COLUMN_NAMES)
    result_df = materialize(STAGES[name](spark, docs, planted[1]))
    assert not result_df.filter("doc_id = 99").isEmpty()
    assert not result_df.filter("doc_id IS NULL").isEmpty()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes and preserves_conflicting_columns(
            result_df
        )
        assert set(result_df.select(*RESULT_COLUMN_NAMES).first()) == {"extra"}


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, planted, name):
    assert STAGES[name](spark, documents(spark, []), planted[1]).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_filter_stage(name, condition):
        return name, lambda _spark, docs, _input_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    failing_stage = make_filter_stage(
        "low", "isnull(assert_true(doc_id < 100, 'stopped by the test'))"
    )
    stages = [make_filter_stage("even", "doc_id % 2 = 0"), failing_stage]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="by the test"):
        corpus_pipeline.publish(spark, planted[1], str(tmp_path))

    stages[1] = make_filter_stage("low", "doc_id < 100")
    corpus_pipeline.main([planted[1], str(tmp_path)])
    assert started_stages == ["even", "low", "low"]
    report = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert report == [["even", "152"], ["low", "50"]]

    stages.insert(1, make_filter_stage("round", "doc_id % 5 = 0"))
    output_dirs = corpus_pipeline.publish(spark, planted[1], str(tmp_path))
    assert started_stages[3:] == ["round", "low"]
    assert spark.read.parquet(output_dirs["low"]).count() == 10


@pytest.mark.parametrize(
    ("chosen", "used"), [(None, str(8 * 2**20)), ("12345", "12345")]
)
def test_default_batch_size_does_not_override_session_config(spark, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, chosen)
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == used
