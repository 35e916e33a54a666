"""A sharded, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

An n-gram is a row of token IDs in reverse order, starting at the predicted word, and is looked up by
a 64-bit hash. The shard key is the word preceding the predicted one. Every order above unigrams
shares that word, so a single join with one shard gives a token its full interpolated probability.
Only the vocabulary and the unigram probabilities are sent to all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, sequence, spark_partition_id

from creaseline.llm.arrays import (
    Groups,
    odd_constants,
    lengths_to_offsets,
    lag_within_rows,
    row_sums,
    run_offsets,
)
from creaseline.llm.batches import (
    Columns,
    select_id_and_text,
    map_cogroups,
    map_groups,
    map_slices,
    numbers,
    total_text_bytes,
)
from creaseline.llm.parcels import PARCEL_SCHEMA, pack, unpack, unpack_all
from creaseline.llm.word_counts import sort_by_frequency, count_hashes
from creaseline.llm.words import Words
from creaseline.sources.scratch import materialize

BEGIN, END, UNKNOWN, FIRST_WORD = range(4)
# The UNKNOWN token's probability is divided evenly among this many out-of-vocabulary words.
UNKNOWN_VOCAB_SIZE = 10**7
# Fallback discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Each task joins a shard with the n-grams from roughly this many bytes of text.
LANE_BYTES = 32 * 2**20
SHARD_WORDS = 2**20

_MIN_SHARDS = 16
# Log probabilities are summed in fixed point with this unit, so summation order does not matter.
_LOG_UNIT = 2.0**-24


def _ngram_dtype(order: int, field: str) -> np.dtype:
    """Return the structured dtype for an n-gram with its `count` or `doc_id`."""
    return np.dtype([("gram", "<u4", (order,)), (field, "<i8")])


def _build_ngram_records(
    ngrams: np.ndarray, field: str, values: np.ndarray
) -> np.ndarray:
    records = np.empty(len(ngrams), _ngram_dtype(ngrams.shape[1], field))
    records["gram"], records[field] = ngrams, values
    return records


def _keys(ngrams: np.ndarray) -> np.ndarray:
    return sum(map(np.multiply, ngrams.T, odd_constants(ngrams.shape[1], 0)))


def _grams(
    texts: pa.Array, vocabulary: pd.Index, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each word and END token, and the n-gram count per text."""
    words = Words(texts, lower=True)
    tokens = vocabulary.get_indexer(words.hashes.view(np.int64)) + FIRST_WORD
    # Mask runs of a repeated word, or repeating one common word would give the lowest perplexity.
    is_repeat = words.hashes == lag_within_rows(words.hashes, words.offsets, 0)
    tokens[is_repeat & lag_within_rows(is_repeat, words.offsets, False)] = UNKNOWN
    history = [np.insert(tokens, words.offsets[1:], END).astype(np.uint32)]
    offsets = lengths_to_offsets(words.counts + 1)
    for _ in range(1, order):
        history.append(lag_within_rows(history[-1], offsets, BEGIN))
    return np.column_stack(history), words.counts + 1


def _assign_shards(ngrams: np.ndarray, shards: int) -> np.ndarray:
    return ngrams[:, 1] % shards


def _count_ngrams_by_order(
    shard: pa.Table, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a shard's distinct n-grams and Kneser-Ney counts for each order, unigrams first.

    Lower orders use continuation counts (the number of distinct preceding words), except for
    n-grams at the start of a text. The unigram counts are partial and cover only this shard.
    """
    records = unpack_all(shard, _ngram_dtype(order, "count"))
    levels = [(records["gram"].copy(), records["count"].copy())]
    for length in range(order - 1, 0, -1):
        ngrams, counts = levels[0]
        suffixes = Groups(_keys(ngrams[:, :length]))
        distinct = ngrams[suffixes.examples, :length]
        adjusted_counts = np.where(
            distinct[:, -1] == BEGIN, suffixes.reduce(np.add, counts), suffixes.sizes
        )
        levels.insert(0, (distinct, adjusted_counts))
    return levels


def modified_discounts(seen: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+; `seen[c]` is the number of n-grams with count c."""
    if seen[1:5].min() > 0:
        count = np.arange(1, 4)
        estimates = (
            count
            - (count + 1) * seen[1] / (seen[1] + 2 * seen[2]) * seen[2:5] / seen[1:4]
        )
        if estimates.min() > 0:
            return np.array([0.0, *estimates])
    return np.array(DEFAULT_DISCOUNTS)


class _NgramLevel:
    """Discounted n-gram probabilities and context backoff weights for one order of one shard."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray, length: int
    ):
        contexts = Groups(_keys(ngrams[:, 1:]))
        ngram_discounts = discounts[np.minimum(counts, 3)]
        context_totals = contexts.reduce(np.add, counts)
        self._length = length
        self._grams = pd.Index(_keys(ngrams))
        self._contexts = pd.Index(contexts.keys)
        # The trailing entries are defaults for unseen keys, for which get_indexer returns -1.
        self._own = np.append(
            (counts - ngram_discounts) / contexts.spread(context_totals), 0.0
        )
        self._left_over = np.append(
            contexts.reduce(np.add, ngram_discounts) / context_totals, 1.0
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        ngrams = ngrams[:, : self._length]
        backoff_weights = self._left_over[
            self._contexts.get_indexer(_keys(ngrams[:, 1:]))
        ]
        return (
            self._own[self._grams.get_indexer(_keys(ngrams))]
            + backoff_weights * lower_order_probs
        )


def _score_shard(
    unigrams: np.ndarray, discounts: list[np.ndarray], tokens: pa.Table, shard: pa.Table
) -> Columns:
    """Sum the negative log probabilities of the tokens routed to this shard, per document."""
    levels = [
        _NgramLevel(ngrams, counts, discounts[length - 1], length)
        for length, (ngrams, counts) in enumerate(
            _count_ngrams_by_order(shard, len(discounts))[1:], 2
        )
    ]
    partial_sums = [np.empty((3, 0), np.int64)]
    for payload in tokens["parcel"]:
        records = unpack(payload, _ngram_dtype(len(discounts), "doc_id"))
        probability = unigrams[records["gram"][:, 0]]
        for level in levels:
            probability = level.interpolate(records["gram"], probability)
        doc_offsets = run_offsets(records["doc_id"])
        units = np.rint(-np.log10(probability) / _LOG_UNIT).astype(np.int64)
        is_unknown = records["gram"][:, 0] == UNKNOWN
        units[is_unknown] += round(np.log10(UNKNOWN_VOCAB_SIZE) / _LOG_UNIT)
        partial_sums.append(
            [
                records["doc_id"][doc_offsets[:-1]],
                np.diff(doc_offsets),
                row_sums(units, doc_offsets),
            ]
        )
    return dict(
        zip(("doc_id", "n_tokens", "units"), np.hstack(partial_sums), strict=True)
    )


@dataclass(frozen=True, eq=False)
class KneserNeyModel:
    """A trained, sharded Kneser-Ney model.

    `counts` has one packed row per shard, and `loads` is each shard's fraction of the training tokens.
    """

    vocabulary: pd.Index
    unigrams: np.ndarray
    discounts: list[np.ndarray]
    counts: DataFrame
    loads: np.ndarray

    def perplexities(self, docs: DataFrame, lane_bytes: int = LANE_BYTES) -> DataFrame:
        """Return `n_tokens` (words plus one END token) and `perplexity` for each `doc_id`.

        Null text is treated as empty. Rows with the same ID are scored together, and rows with a
        null ID are dropped. To mitigate skew, each shard is replicated across salted join keys in
        proportion to its load, which spreads the shard of a very common word over many tasks.
        """
        docs = select_id_and_text(docs).where("doc_id IS NOT NULL")
        vocabulary = self.vocabulary
        order = len(self.discounts)
        shards = len(self.loads)
        loads = np.maximum(self.loads, 0.5 / shards)
        num_replicas = 1 + (loads * total_text_bytes(docs) / lane_bytes).astype(
            np.int64
        )
        replica_offsets = lengths_to_offsets(num_replicas)

        def route_ngrams(batch: pa.RecordBatch) -> Columns:
            ngrams, lengths = _grams(batch["text"], vocabulary, order)
            salted_keys = replica_offsets[:-1] + batch["salt"][0].as_py() % num_replicas
            records = _build_ngram_records(
                ngrams, "doc_id", np.repeat(numbers(batch, "doc_id"), lengths)
            )
            return pack(salted_keys[_assign_shards(ngrams, shards)], records)

        tokens = map_slices(
            docs.withColumn("salt", spark_partition_id()), route_ngrams, PARCEL_SCHEMA
        )
        offsets_col = lit(replica_offsets)
        shard_id = col("route").cast("int")
        replica_keys = sequence(
            get(offsets_col, shard_id), get(offsets_col, shard_id + 1) - 1
        )
        replicated_shards = self.counts.select(
            explode(replica_keys).alias("route"), "parcel"
        )
        partial_scores = map_cogroups(
            tokens.groupBy("route"),
            replicated_shards.groupBy("route"),
            partial(_score_shard, self.unigrams, self.discounts),
            "doc_id long, n_tokens long, units long",
        )
        perplexity = F.pow(10.0, F.sum("units") * _LOG_UNIT / F.sum("n_tokens"))
        return partial_scores.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"), perplexity.alias("perplexity")
        )


def _aggregate_shard_statistics(
    counts: DataFrame, order: int, width: int
) -> np.ndarray:
    """Sum statistics across all shards into a matrix with `width` columns.

    Row 0 holds the token count of each shard and row 1 the continuation count of each unigram. For
    n >= 2, row n holds the number of n-grams with each count up to 4.
    """

    def summarise_shard(shard: pa.Table) -> Columns:
        (words, continuation_counts), *higher_orders = _count_ngrams_by_order(
            shard, order
        )
        rows = [
            ([shard["route"][0].as_py()], [higher_orders[-1][1].sum()]),
            (words[:, 0], continuation_counts),
        ]
        rows += [
            np.unique(freqs[freqs <= 4], return_counts=True)
            for _, freqs in higher_orders
        ]
        col_ids, values = np.hstack([np.array(entries, np.int64) for entries in rows])
        row_ids = np.repeat(np.arange(len(rows)), [len(indices) for indices, _ in rows])
        return {"row": row_ids, "place": col_ids, "amount": values}

    shard_stats = map_groups(
        counts.groupBy("route"), summarise_shard, "row long, place long, amount long"
    )
    totals = (
        shard_stats.groupBy("row", "place")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    stats = np.zeros((order + 1, width), np.int64)
    stats[numbers(totals, "row"), numbers(totals, "place")] = numbers(totals, "amount")
    return stats


def train_kneser_ney(
    docs: DataFrame, order: int = 3, shards: int | None = None
) -> KneserNeyModel:
    """Train a Kneser-Ney model on the ASCII-lowercased `text` column.

    The vocabulary contains every word seen at least twice. Singletons map to UNKNOWN, which teaches
    the model where new words occur; so does any word identical to the two preceding words. Each
    task holds one shard in memory, so the default is one shard per million training words.
    """
    if not 2 <= order <= 4:
        raise ValueError("The order must be 2 to 4")
    texts = docs.select("text")
    word_counts = materialize(
        count_hashes(texts, lambda batch: Words(batch, lower=True).hashes)
    )
    shards = shards or max(
        _MIN_SHARDS, (word_counts.agg(F.sum("count")).first()[0] or 0) // SHARD_WORDS
    )
    vocabulary = sort_by_frequency(word_counts.where("count > 1"))

    def aggregate_counts(ngrams: np.ndarray, freqs: np.ndarray) -> Columns:
        groups = Groups(_keys(ngrams))
        ngrams = ngrams[groups.examples]
        return pack(
            _assign_shards(ngrams, shards),
            _build_ngram_records(ngrams, "count", groups.reduce(np.add, freqs)),
        )

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        ngrams = _grams(batch["text"], vocabulary, order)[0]
        return aggregate_counts(ngrams, np.ones(len(ngrams), np.int64))

    def merge_counts(shard: pa.Table) -> Columns:
        records = unpack_all(shard, _ngram_dtype(order, "count"))
        return aggregate_counts(records["gram"], records["count"])

    partial_counts = map_slices(texts, count_ngrams, PARCEL_SCHEMA)
    counts = materialize(
        map_groups(partial_counts.groupBy("route"), merge_counts, PARCEL_SCHEMA)
    )
    vocab_size = len(vocabulary) + FIRST_WORD
    token_counts, unigram_counts, *higher_orders = _aggregate_shard_statistics(
        counts, order, max(vocab_size, shards, 5)
    )
    counts_of_counts = np.bincount(np.minimum(unigram_counts, 5), minlength=5)
    discounts = [modified_discounts(row) for row in (counts_of_counts, *higher_orders)]

    # Interpolate unigrams with a uniform distribution over all tokens that can be predicted.
    discounted_probs = (
        unigram_counts - discounts[0][np.minimum(unigram_counts, 3)]
    ) / max(unigram_counts.sum(), 1)
    unigrams = discounted_probs + (1 - discounted_probs.sum()) / (vocab_size - 1)
    loads = token_counts[:shards] / max(token_counts.sum(), 1)
    return KneserNeyModel(vocabulary, unigrams, discounts, counts, loads)
