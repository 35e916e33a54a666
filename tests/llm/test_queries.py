"""Tests for the named corpus queries against sample and empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

from creaseline.llm import queries
from creaseline.llm.queries import read_table
from tests.support.compare import assert_matches_sql_definition

QUERIES = [
    queries.url_verdicts,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.document_languages,
    queries.piece_encodings,
    queries.source_mix,
    queries.document_quality,
    queries.nearest_embeddings,
    queries.near_duplicate_documents,
]


def mean(df, expression):
    return df.agg(avg(expr(expression).cast("double"))).first()[0]


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicate_documents]
)
def test_exact_queries_match_sql_definitions(spark, medium, query):
    assert_matches_sql_definition(query(spark, medium.folder), query, medium.folder)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, samples, tmp_path, query):
    for table in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(samples / "sf0.001" / f"{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_identifies_language_of_held_out_documents(spark, medium):
    predictions_df = queries.document_languages(spark, medium.folder).filter("held_out")
    docs = read_table(spark, medium.folder, "documents")
    assert mean(predictions_df.join(docs, "doc_id"), "lang = lang_pred") > 0.98


def test_context_improves_scores_on_held_out_documents(spark, medium):
    held_out_df = queries.language_model_scores(spark, medium.folder).filter("held_out")
    assert mean(held_out_df, "score > base_score") > 0.95


def test_quality_predictions_agree_with_labels(spark, medium):
    labels = read_table(spark, medium.folder, "labels")
    quality_df = queries.document_quality(spark, medium.folder).join(labels, "doc_id")
    assert mean(quality_df.filter("quality = 1"), "keep") > 0.97
    assert mean(quality_df.filter("quality = 0"), "keep") < 0.15
