"""Corpus-wide frequency counts of hashed words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import SLICE_BYTES, Columns, map_slices, numbers


def count_hashes(
    docs: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return each `word` hash that `hash_fn` extracts from the texts, with its `count`.

    Counts are pre-aggregated per batch and per task, so frequent words do not skew the shuffle.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        hashes, counts = np.unique(
            hash_fn(batch["text"]).view(np.int64), return_counts=True
        )
        return {"word": hashes, "count": counts}

    partial_counts = map_slices(
        docs.select("text"), count_batch, "word long, count long", 2 * SLICE_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def sort_by_frequency(counts: DataFrame) -> pd.Index:
    """Return all word hashes in descending order of frequency."""
    sorted_counts = counts.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return pd.Index(numbers(sorted_counts, "word"))
