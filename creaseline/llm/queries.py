"""Queries that apply each corpus operator to a full `<name>.parquet` table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    ifnull,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from creaseline.llm.batches import select_id_and_text
from creaseline.llm.language import train_language_model
from creaseline.llm.maxent import train_maxent
from creaseline.llm.mixing import cycling_weights, plan_mix
from creaseline.llm.near_duplicates import near_duplicate_groups
from creaseline.llm.neighbours import nearest_neighbours
from creaseline.llm.pieces import PieceModel, encode_documents, read_pieces
from creaseline.llm.quality import evaluate_quality, trusted_ids
from creaseline.llm.substrings import remove_duplicate_substrings
from creaseline.llm.url_filter import (
    Rule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from creaseline.llm.words import WHITESPACE_PATTERN

URL_RULES = (
    Rule("net", "/", blocks=True),
    Rule("example.net", "/en/", blocks=False),
    Rule("example.com", "/de/", blocks=True),
    Rule("org", "/fr/", blocks=False),
)
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from `model_dir`, defaulting to `$TOKENIZER_DIR`."""
    path = os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return PieceModel(*read_pieces(path))


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, with at most two epochs per source."""
    return plan_mix(
        docs, cycling_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2
    )


def _is_held_out(num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def _with_held_out_flag(results: DataFrame, num_folds: int) -> DataFrame:
    return results.select(
        "doc_id", _is_held_out(num_folds).alias("held_out"), *results.columns[1:]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(label_by_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document; return counts and a hash of the rest."""
    deduplicated = remove_duplicate_substrings(
        select_id_and_text(read_table(spark, data_dir, "documents")), min_words=13
    )
    text_hash = sha2(
        trim(regexp_replace(ifnull("text", lit("")), WHITESPACE_PATTERN, " ")), 256
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return _with_held_out_flag(
        train_maxent(docs.filter(~_is_held_out(7))).score(docs), 7
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on 3/4 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_model(docs.filter(~_is_held_out(4))).identify(docs)
    return _with_held_out_flag(
        predictions.withColumn("n_spans", size("spans")).drop("spans"), 4
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to its text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_piece_model(), verify=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 5, 2, 1."""
    plan = plan_weighted_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag under a model trained on trusted text."""
    trusted = trusted_ids(read_table(spark, data_dir, "labels"))
    return evaluate_quality(read_table(spark, data_dir, "documents"), trusted)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
