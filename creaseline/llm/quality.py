"""Document quality filtering by perplexity under an n-gram model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log10,
    struct,
    to_json,
    when,
    xxhash64,
)

from creaseline.llm.kneser_ney import train_kneser_ney
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import union_all
from creaseline.sources.scratch import materialize, without_kept_shuffles

# Bins per unit of log10 perplexity, so exact quantiles can be computed from a small histogram.
_STEPS_PER_DECADE = 1000


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id` of documents labelled as good (`quality` 1) and not as `toxic`."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def _language_key() -> Column:
    """Encode `lang` as a non-null string key."""
    return to_json(struct("lang"))


def _row_key() -> Column:
    """Hash every column the result depends on, since ids may be null or duplicated."""
    return xxhash64("doc_id", _language_key(), "text")


def _assign_fold() -> Column:
    """Assign each text to one of two folds by hash, so duplicates share a fold."""
    return xxhash64("text") < 0


def evaluate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    max_training_docs: int | None = None,
    min_calibration_docs: int = 10,
    order: int = 3,
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `max_perplexity` and `keep` per document.

    The corpus is split into two folds by text hash. For each fold, a Kneser-Ney model is trained on
    all documents whose id is in `trusted` (capped at `max_training_docs` per model, if set) and
    then scores the other fold, so no text is scored by a model that was trained on it.

    Every trusted document is thus used for both training and calibration: `max_perplexity` is the
    `quantile` of trusted perplexities in the same language, so that fraction of good text is kept
    however noisy the corpus is. A language with fewer than `min_calibration_docs` trusted documents
    uses the quantile pooled over all languages, or its own if that is higher. Only if the pooled
    set is also too small does it use the quantile of all its documents, which keeps nearly all
    low-quality text. `calibration` reports these cases as `language`, `pooled` and `none`. A
    language with no trusted text scores poorly under the model, so a pooled threshold may reject
    all of it. The threshold is inclusive.

    A text that is null or has no words is rejected. A null language is treated as a separate
    language. Each text is scored independently, even if its id is null or duplicated. Rows with the
    same `doc_id`, `lang` and `text` count as one document, including in training and calibration:
    `n_rows` counts them, and `row_key` is their join key for `drop_rejected`. Other columns are
    ignored.
    """
    trusted_flags = trusted.select("doc_id").distinct().withColumn("trusted", lit(True))
    unique_docs = docs.groupBy(
        "doc_id", "lang", _row_key().alias("row_key"), _assign_fold().alias("fold")
    )
    unique_docs = materialize(
        Lookup(trusted_flags, ["doc_id"]).join(unique_docs.count(), "left")
    )

    texts = docs.select(_row_key().alias("row_key"), "text")

    def score_out_of_fold(fold: bool) -> DataFrame:
        training_keys = unique_docs.filter(
            col("trusted") & (col("fold") == fold)
        ).select("row_key")
        if max_training_docs is not None:
            training_keys = training_keys.orderBy("row_key").limit(max_training_docs)
        training_texts = Lookup(training_keys, ["row_key"]).join(
            texts.filter(_assign_fold() == fold), "left_semi"
        )
        model = train_kneser_ney(training_texts.distinct(), order)
        return materialize(
            model.perplexities(
                texts.filter(_assign_fold() != fold).toDF("doc_id", "text")
            )
        )

    with without_kept_shuffles(docs.sparkSession):
        perplexities = union_all([score_out_of_fold(True), score_out_of_fold(False)])

    scored = unique_docs.join(
        perplexities.withColumnRenamed("doc_id", "row_key"), "row_key"
    )
    scored = scored.withColumn("n_tokens", expr("n_tokens DIV count"))
    perplexity_bin = when(
        col("n_tokens") > 1, ceil(log10("perplexity") * _STEPS_PER_DECADE)
    )
    scored = materialize(
        scored.withColumns({"language": _language_key(), "step": perplexity_bin})
    )

    trusted_bin_sql = "CASE WHEN trusted THEN step END"
    format_quantile_sql = (
        f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY {{}})".format
    )
    is_calibrated = count(expr(trusted_bin_sql)) >= min_calibration_docs
    trusted_threshold = expr(format_quantile_sql(trusted_bin_sql))
    pooled_threshold = scored.agg(when(is_calibrated, trusted_threshold)).first()[0]
    if pooled_threshold is None:
        fallback_mode = "none"
        fallback_threshold = expr(format_quantile_sql("step"))
    else:
        fallback_mode = "pooled"
        fallback_threshold = greatest(trusted_threshold, lit(pooled_threshold))
    thresholds = scored.groupBy("language").agg(
        when(is_calibrated, trusted_threshold)
        .otherwise(fallback_threshold)
        .alias("last_step"),
        when(is_calibrated, "language").otherwise(fallback_mode).alias("calibration"),
    )
    return (
        Lookup(thresholds, ["language"])
        .join(scored, "inner")
        .select(
            "doc_id",
            "lang",
            "n_tokens",
            "perplexity",
            F.pow(10.0, col("last_step") / _STEPS_PER_DECADE).alias("max_perplexity"),
            coalesce(col("step") <= col("last_step"), lit(False)).alias("keep"),
            col("count").alias("n_rows"),
            "row_key",
            "calibration",
        )
    )


def drop_rejected(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Drop the rows rejected by `evaluate_quality`, leaving the rest unchanged."""
    rejected_keys = Lookup(
        quality_results.filter("NOT keep").select("row_key"), ["row_key"]
    )
    rows = docs.select(_row_key().alias("row_key"), struct("*").alias("row"))
    return rejected_keys.join(rows, "left_anti").select("row.*")
