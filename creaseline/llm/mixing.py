"""Mix sources according to target weights, using only DataFrame functions.

Each document gets a pseudorandom hash key. A source is read in key order, epoch after epoch, and
truncated at exactly its word budget. The keys are uniform, so their leading bits partition a source
into even ranges without sampling. A document's word offset in its source is then the total size of
the preceding ranges plus a running sum within its own range, so no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from creaseline.llm.row_keys import salt_hot_keys
from creaseline.llm.words import WORD_PATTERN
from creaseline.operators.blocked_window import BlockedWindow
from creaseline.sources.scratch import materialize

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def _source_key() -> Column:
    """Return a non-null string key for `source` that sorts by code point, nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def cycling_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` over the sorted sources, nulls last."""
    sources_df = docs.select("source").distinct().withColumn("name", _source_key())
    partitioned_df = sources_df.repartitionByRange("name").withColumn(
        "range", spark_partition_id()
    )
    window = BlockedWindow([], ["name"], col("range"))
    weights = array(*[lit(float(weight)) for weight in pattern])
    weight = get(weights, ((col("place") - 1) % len(pattern)).cast("int"))
    ranked_df = window.apply(materialize(partitioned_df), place=window.row_number())
    return ranked_df.select("source", weight.alias("weight"))


def _allocate_budget(
    ranges_df: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    source_weights_df = weights.groupBy(_source_key().alias("name")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes_df = ranges_df.groupBy("name").agg(
        F.sum("range_size").alias("source_size")
    )
    sources_df = materialize(source_sizes_df.join(source_weights_df, "name", "left"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_words = col("source_size") * float(max_epochs)

    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_words < weight * words_per_weight
        total_size, num_capped, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (
            share * total_size - max_epochs * capped_size
        ) / uncapped_weight
        prev_num_capped = num_capped
    target = least(max_words, weight * words_per_weight)
    return sources_df.select("name", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a mix of `share` times the total words.

    `weights` has a `weight` per `source`; sources missing from it get no budget. No source is read
    more than `max_epochs` times. Every row is returned with `size` (its word count), `source_size`,
    `target` (its source's word budget) and `taken` (its words in the mix, including repeats); input
    columns with these names are replaced. Per source, `taken` sums to `target`, rounded to whole
    words.

    A null source is treated as a separate source, and null text has no words. Rows with duplicate
    or null ids are separate documents. The result is deterministic for the same rows and seed.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    # Use about sqrt(row count) ranges to keep both their size and their number small.
    range_bits = max(8, docs.count().bit_length() // 2)
    doc_sizes_df = docs.select(
        struct("*").alias("row"),
        "doc_id",
        _source_key().alias("name"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size"),
    )
    keyed_df = salt_hot_keys(doc_sizes_df, "name").withColumn(
        "range", shiftright("key", 64 - range_bits)
    )
    ranges_df = materialize(
        keyed_df.groupBy("name", "range").agg(F.sum("size").alias("range_size"))
    )

    def sum_preceding(size_col: str, order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_col)

    range_offsets_df = ranges_df.withColumn(
        "range_start", sum_preceding("range_size", "range", "name")
    )
    range_offsets_df = range_offsets_df.join(
        _allocate_budget(ranges_df, weights, share, max_epochs), "name"
    )
    doc_offset = col("range_start") + sum_preceding("size", "key", "name", "range")
    doc_offsets_df = keyed_df.join(range_offsets_df, ["name", "range"]).withColumns(
        {"start": doc_offset, "budget": F.round("target").cast("long")}
    )
    full_epochs = expr("budget DIV greatest(source_size, 1)")
    last_epoch_budget = col("budget") - full_epochs * col("source_size")
    last_epoch_words = greatest(lit(0), least("size", last_epoch_budget - col("start")))
    sampled_words = full_epochs * col("size") + last_epoch_words
    return doc_offsets_df.select(
        "row.*", "size", "source_size", "target", sampled_words.alias("taken")
    )


def build_mixed_documents(plan: DataFrame) -> DataFrame:
    """Expand a `plan_mix` result into one row per document and zero-based `epoch` that reads it.

    The copy that exhausts a source's budget is truncated after the last word that fits. Documents
    without words are excluded.
    """
    epochs = sequence(lit(0).cast("long"), expr("(taken - 1) DIV size"))
    exploded_df = plan.filter("taken > 0").withColumn("epoch", explode(epochs))
    word_limit = least("size", col("taken") - col("epoch") * col("size")).cast("int")
    truncated_text = array_join(
        F.slice(split("text", _WORD_END_PATTERN), 1, word_limit), ""
    )
    return exploded_df.withColumn(
        "text", when(word_limit < col("size"), truncated_text).otherwise(col("text"))
    )
