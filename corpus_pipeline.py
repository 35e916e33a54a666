"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables. Every
stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from creaseline.llm.batches import SLICE_BYTES, configure_arrow_batch_size
from creaseline.llm.mixing import build_mixed_documents
from creaseline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from creaseline.llm.pieces import encode_documents
from creaseline.llm.quality import drop_rejected, evaluate_quality, trusted_ids
from creaseline.llm.queries import load_piece_model, read_table, plan_weighted_mix
from creaseline.llm.substrings import remove_duplicate_substrings
from creaseline.session import build_session
from creaseline.sources.files import JsonStateFile, qualify_path
from creaseline.sources.scratch import generate_unique_name, materialize


def _set_aside(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the text and required columns, preserving all non-text columns in a struct."""
    return docs.select(
        "text", *required_columns, struct("*").dropFields("text").alias("others")
    )


def _restore_document_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the schema of `docs`, recomputing `n_chars` from the updated text."""
    restored = rows.select("others.*", "text").withColumn("n_chars", length("text"))
    return restored.select(
        [restored[f"`{f.name}`"].cast(f.dataType) for f in docs.schema]
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, blank, or score worse than 99% of trusted texts in their language.

    The `labels` table identifies the trusted texts. Each text is scored independently, even if its
    id is null or not unique, and duplicate rows are either all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    trusted = trusted_ids(read_table(spark, sf_dir, "labels"))
    return drop_rejected(docs, evaluate_quality(docs, trusted))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Keeps one row per group, the one with the smallest id. Rows with a null id or no words are never
    grouped with other rows.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, near_duplicate_groups(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word spans that also occur under a smaller id, and drop documents left empty.

    Rows with a null id or no words are kept, as are spans shared only by rows with the same id.
    """
    deduped = remove_duplicate_substrings(
        _set_aside(docs, "doc_id"), min_words=50, chunk_bytes=SLICE_BYTES
    )
    return _restore_document_columns(
        deduped.filter("n_removed = 0 OR n_removed < n_words"), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its word budget exactly.

    A null source is a separate source. Rows with no words are dropped; duplicate rows each count.
    """
    return _restore_document_columns(
        build_mixed_documents(plan_weighted_mix(_set_aside(docs, "doc_id", "source"))),
        docs,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into `doc_id`, `token_ids` (null for null text), `n_tokens`, `round_trip`."""
    configure_arrow_batch_size(spark)
    return encode_documents(docs, load_piece_model(), verify=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run all stages, persist each under `output`, and return their directories by stage name.

    A `<stage>.json` marker records the input and output paths of each completed stage. A rerun
    resumes after the last completed stage, so the input tables must not change between runs. Each
    attempt writes to a new directory; output from abandoned attempts is never read or deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_path = qualify_path(spark, sf_dir)
    stage_dirs = {}
    for name, stage in STAGES:
        stage_root = qualify_path(spark, f"{output}/{name}")
        state_file = JsonStateFile(spark, f"{stage_root}.json")
        state = state_file.read()
        if not state or state["input"] != input_path:
            state = {
                "input": input_path,
                "folder": f"{stage_root}/{generate_unique_name()}",
            }
            stage(spark, docs, sf_dir).write.parquet(state["folder"])
            state_file.write(state)
        input_path = stage_dirs[name] = state["folder"]
        docs = spark.read.parquet(input_path)
    return stage_dirs


def main(argv: list[str] | None = None) -> None:
    """Publish a corpus from the command line and print each stage's row count and directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where to keep the stages; give it again to resume a run"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, stage_dir in publish(spark, args.tables, args.output).items():
        print(f"{name}\t{spark.read.parquet(stage_dir).count()}\t{stage_dir}")


if __name__ == "__main__":
    main()
