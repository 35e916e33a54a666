"""Helpers for persisting intermediate results so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from creaseline.sources.files import remove_at_exit

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="creaseline-")
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_unique_name() -> str:
    """Return a directory or namespace name that is unique across runs."""
    return f"creaseline_{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect metrics in the same pass (None for empty input)."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    checkpointed_df = checkpoint(observed_df)
    return checkpointed_df, {name: observation.get.get(name) for name in metrics}


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the checkpoint directory and read it back.

    A checkpoint retains the planner's size estimate, which an iterative self-join squares on every
    iteration. Written files give the planner an accurate size. They are deleted when the
    application exits.
    """
    spark = rows.sparkSession
    path = f"{get_checkpoint_dir(spark)}/{generate_unique_name()}"
    rows.write.parquet(path, partitionBy=partition_by)
    remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block and always unpersist it on exit."""
    # By default, AQE neither coalesces small partitions nor splits skewed ones in a cached plan.
    conf = rows.sparkSession.conf
    previous_value = conf.get(_ADAPT_CACHED_PLANS)
    conf.set(_ADAPT_CACHED_PLANS, "true")
    try:
        rows.persist()
    finally:
        conf.set(_ADAPT_CACHED_PLANS, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def without_kept_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action completes."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)
