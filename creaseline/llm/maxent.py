"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

Every training word is a leaf of a class tree, and P(word | context) is the product of the softmaxes
over summed feature weights along its path. The most frequent words fill 31 classes of 32 by rank,
directly under the root. The rest are grouped by their two-letter suffix, which captures language,
inflection and punctuation, and then by as many levels of frequency classes as needed.

A token's features are the preceding n-grams, words at a fixed distance (skip features) and the
suffix of the previous word, which is informative even if that word is unseen. Each is hashed to a
row of 32 weights in a table, so scoring a batch is a sparse sum of rows. With all weights at zero
the model is exactly the add-one unigram baseline reported alongside it, so the difference between
the two scores measures the gain from context.

Only the top of the tree is broadcast to all tasks. When the vocabulary is too large for it, each
class of rare words is represented there by a single class token, and the subtrees below the class
tokens are stored in a DataFrame of shards, each with its own weight table. Rare-word tokens are
shuffled to their shards for counting, training and scoring with the same features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from creaseline.llm.arrays import (
    Groups,
    mix64,
    odd_constants,
    lengths_to_offsets,
    lag_within_rows,
    row_sums,
    run_offsets,
    stable_argsort,
)
from creaseline.llm.batches import (
    Columns,
    select_id_and_text,
    map_cogroups,
    map_groups,
    map_partitions,
    map_slices,
    numbers,
)
from creaseline.llm.parcels import PARCEL_SCHEMA, pack, to_records, unpack, unpack_all
from creaseline.llm.word_counts import count_hashes
from creaseline.llm.words import Words
from creaseline.sources.scratch import materialize, without_kept_shuffles

# Context lags used by each feature: a bigram, a trigram and a skip feature.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,))
BRANCHING_FACTOR = 32
# Maximum words and weight rows in the shared top of the tree; the remaining words are sharded.
SHARED_WORDS = 2**19
SHARED_ROWS = 2**17
# Approximate training tokens per shard and request bytes per scoring task.
SHARD_TOKENS = 2**19
LANE_BYTES = 16 * 2**20

_END_TOKEN = 0
_CONTEXT_LENGTH = max(map(max, FEATURE_TEMPLATES))
# The root's last outcome is reserved for all words outside the most frequent ones.
_NUM_FREQUENT_WORDS = (BRANCHING_FACTOR - 1) * BRANCHING_FACTOR
_NUM_SUFFIXES = BRANCHING_FACTOR * BRANCHING_FACTOR
_MASKED_LOGIT = -1e4
_MIN_TABLE_BITS = 15
_BLOCK_CELLS = 1024 * BRANCHING_FACTOR
_TOKEN_BATCH_SIZE = 2**13
_DECISION_BATCH_SIZE = 2048
_PAIR_INDICES = np.tile(np.arange(BRANCHING_FACTOR // 2), _DECISION_BATCH_SIZE)
_ROW_DTYPE = np.dtype((np.void, BRANCHING_FACTOR * np.float32().itemsize))
_GRADIENT_DTYPE = np.dtype([("cell", "<u2"), ("observed", "<f4"), ("expected", "<f4")])
_TOKEN_FIELDS = [("word", "<i8"), ("before", "<u4", (_CONTEXT_LENGTH,))]
_EXAMPLE_DTYPE = np.dtype([*_TOKEN_FIELDS, ("part", "<u4")])
_REQUEST_DTYPE = np.dtype([*_TOKEN_FIELDS, ("row", "<i8"), ("gain_if_known", "<f4")])
_RESPONSE_DTYPE = np.dtype(
    [("row", "<i8"), ("n_known", "<i8"), ("log_counts", "<f8"), ("gain", "<f8")]
)
_SHARD_SCHEMA = "route long, vocabulary binary, counts binary, weights binary"
_SUMS_SCHEMA = "row long, n_known long, log_counts double, gain double"
_SCORES_SCHEMA = f"doc_id long, n_tokens long, {_SUMS_SCHEMA}"


def _build_byte_classes() -> np.ndarray:
    """Map each byte to one of 31 classes: a-z, sentence end, other ASCII and three non-ASCII."""
    byte_classes = np.where(np.arange(256) < 128, 27, 28 + np.arange(256) % 3)
    byte_classes[ord("a") : ord("z") + 1] = range(26)
    byte_classes[list(b".!?")] = 26
    return byte_classes


def _encode_tokens(words: Words) -> np.ndarray:
    """Return word hashes with the suffix in the low ten bits, plus an end token after each text."""
    byte_classes = _build_byte_classes()
    suffixes = (
        byte_classes[words.data[words.ends - 1]] * BRANCHING_FACTOR
        + byte_classes[words.data[words.ends - 2]]
    )
    return np.insert(
        words.hashes.view(np.int64) & -_NUM_SUFFIXES | suffixes,
        words.offsets[1:],
        _END_TOKEN,
    )


def _build_history(words: Words) -> np.ndarray:
    """Return a matrix with the tokens in row 0 and the tokens lagged by n positions in row n."""
    history = [_encode_tokens(words)]
    offsets = lengths_to_offsets(words.counts + 1)
    for _ in range(_CONTEXT_LENGTH):
        history.append(lag_within_rows(history[-1], offsets, _END_TOKEN))
    return np.array(history)


def _history_to_records(
    kind: np.dtype, history: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    """Build token records for a shard. 32 bits of a context hash suffice to index its table."""
    records = np.empty(history.shape[1], kind)
    for name, values in {"word": history[0], "before": history[1:].T, **fields}.items():
        records[name] = values
    return records


def _records_to_history(records: np.ndarray) -> np.ndarray:
    return np.vstack([records["word"], records["before"].T])


def _rare_class_tokens(tokens: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Map rare words to their class tokens; `splits` holds the number of classes per suffix."""
    suffixes = tokens % _NUM_SUFFIXES
    return (1 + tokens // _NUM_SUFFIXES % splits[suffixes]) * _NUM_SUFFIXES + suffixes


def _hash_table_size(counts: np.ndarray, table_bits: int | None, penalty: float) -> int:
    return 2 ** (
        table_bits or max(_MIN_TABLE_BITS, int((counts > penalty).sum()).bit_length())
    )


@dataclass(frozen=True, eq=False)
class _SoftmaxDecisions:
    """A batch of softmax decisions: token indices, feature rows, bias rows and outcomes."""

    tokens: np.ndarray
    rows: list[np.ndarray]
    biases: np.ndarray
    outcomes: np.ndarray


class _RowAccumulator:
    """Per-row sums for a table, using whole-row updates where possible.

    Only rows duplicated within one call are added element-wise. These are the frequent rows,
    whose many small terms need double precision.
    """

    def __init__(self, rows: int):
        self._once = np.zeros((rows, BRANCHING_FACTOR), np.float32)
        self._again = np.zeros((rows, BRANCHING_FACTOR))
        self._last = np.zeros(rows, np.uint16)

    def add(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Scatter-add into `rows`, which may repeat. Complex views add two values at a time."""
        run_starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        if 2 * len(run_starts) < len(rows):
            rows = rows[run_starts]
            values = np.add.reduceat(values.view(np.complex64), run_starts).view(
                np.float32
            )
        sums = self._once.take(rows, axis=0)
        positions = np.arange(len(rows), dtype=np.uint16)
        sums += values
        # For duplicate indices, `put` keeps only the last value.
        self._once.view(_ROW_DTYPE).put(rows, sums.view(_ROW_DTYPE))
        self._last.put(rows, positions)
        overwritten = np.flatnonzero(self._last.take(rows) != positions)
        pair_indices = np.repeat(
            rows[overwritten] * (BRANCHING_FACTOR // 2), BRANCHING_FACTOR // 2
        )
        pair_indices += _PAIR_INDICES[: len(pair_indices)]
        values = values.take(overwritten, axis=0).astype(np.float64).view(np.complex128)
        np.add.at(self._again.view(np.complex128).ravel(), pair_indices, values.ravel())

    def totals(self) -> np.ndarray:
        """Return the accumulated sums, flattened in row-major order."""
        return (self._again + self._once).ravel()


class _ClassTree:
    """A class tree built bottom-up. Node ids are assigned to words first, then to classes."""

    def __init__(self, masses: np.ndarray):
        self._words = self._size = len(masses)
        # Every class is full, except at most two per suffix and those above the suffix level.
        self._masses = np.append(
            masses, np.zeros(len(masses) // (BRANCHING_FACTOR - 1) + 3 * _NUM_SUFFIXES)
        )
        self._cells = np.full(len(self._masses), -1)

    def join(self, nodes: np.ndarray) -> np.ndarray:
        """Create a parent class per chunk of `BRANCHING_FACTOR` nodes and return the class ids."""
        masses = np.add.reduceat(
            self._masses[nodes], np.arange(0, len(nodes), BRANCHING_FACTOR)
        )
        class_ids = self._size + np.arange(len(masses))
        self._cells[nodes] = (self._size - self._words) * BRANCHING_FACTOR + np.arange(
            len(nodes)
        )
        self._masses[class_ids] = masses
        self._size += len(class_ids)
        return class_ids

    def nest(self, nodes: np.ndarray) -> np.ndarray:
        """Build one subtree over any number of nodes, placing the rarer ones deeper."""
        while len(nodes) > BRANCHING_FACTOR:
            nodes = nodes[np.argsort(self._masses[nodes], kind="stable")]
            num_to_merge = min(
                max(len(nodes) // (2 * BRANCHING_FACTOR), 1) * BRANCHING_FACTOR,
                len(nodes) - BRANCHING_FACTOR + 1,
            )
            nodes = np.append(self.join(nodes[:num_to_merge]), nodes[num_to_merge:])
        return self.join(nodes)

    def finish(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word cells, the class cells and each cell's log prior within its class."""
        cells = self._cells[: self._size]
        masses = np.zeros((self._size - self._words, BRANCHING_FACTOR))
        masses.flat[cells[cells >= 0]] = self._masses[: self._size][cells >= 0]
        priors = masses / masses.sum(axis=1, keepdims=True)
        biases = np.log(
            priors, out=np.full_like(priors, _MASKED_LOGIT), where=priors > 0
        )
        return cells[: self._words], cells[self._words :], biases.astype(np.float32)


@dataclass(frozen=True, eq=False)
class _HierarchicalSoftmax:
    """One or more class trees and their weights.

    `counts` and `leaves` are aligned with the sorted `vocabulary`. `leaves` and `parents` map each
    word and class to a cell, class * BRANCHING_FACTOR + outcome, or -1 for a root. Exponentiated
    weights are cached, so create a new instance after changing the weights.
    """

    vocabulary: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray
    parents: np.ndarray
    biases: np.ndarray
    weights: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.vocabulary)

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Exponentiated biases and weights, cached to avoid calling `exp` for every decision."""
        return np.exp(self.biases), np.exp(self.weights)

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's vocabulary index, or `len(vocabulary)` if it is unknown."""
        vocab_indices = self._index.get_indexer(tokens)
        vocab_indices[vocab_indices < 0] = len(self.vocabulary)
        return vocab_indices

    def paths(
        self, history: np.ndarray, places: np.ndarray
    ) -> Iterator[_SoftmaxDecisions]:
        """Yield the decisions on the path from each vocabulary index in `places` to its root.

        Decisions are sorted by class and context, so those sharing weight rows are adjacent.
        """
        history = history.view(np.uint64)
        contexts = [
            [history[lag] for lag in template] for template in FEATURE_TEMPLATES
        ]
        contexts.append([(1 + history[1] % _NUM_SUFFIXES) * (history[1] != _END_TOKEN)])
        features = []
        for seed, context in enumerate(contexts):
            salt, *multipliers = odd_constants(len(context) + 1, seed)
            features.append(sum(map(np.multiply, context, multipliers), salt))

        sort_keys = history[2], history[1] // _NUM_SUFFIXES, history[1] % _NUM_SUFFIXES
        token_indices = np.lexsort([key.astype(np.uint16) for key in sort_keys])
        features, cells = np.column_stack(features), self.leaves[places[token_indices]]
        while len(token_indices):
            order = stable_argsort(cells // BRANCHING_FACTOR)
            for start in range(0, len(order), _TOKEN_BATCH_SIZE):
                batch = order[start : start + _TOKEN_BATCH_SIZE]
                batch_indices, batch_cells = token_indices.take(batch), cells.take(
                    batch
                )
                class_ids = batch_cells // BRANCHING_FACTOR
                keys = [
                    mix64(f + class_ids.view(np.uint64))
                    for f in features.take(batch_indices, axis=0).T
                ]
                rows = [key.view(np.int64) & (len(self.weights) - 1) for key in keys]
                yield _SoftmaxDecisions(
                    batch_indices,
                    rows,
                    class_ids,
                    batch_cells - class_ids * BRANCHING_FACTOR,
                )
            cells = self.parents[cells // BRANCHING_FACTOR]
            below_root = np.flatnonzero(cells >= 0)
            token_indices = token_indices[below_root]
            cells = cells[below_root]

    def softmaxes(
        self, choices: _SoftmaxDecisions
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, unnormalized probabilities and normalizers for each decision batch."""
        priors, exp_weights = self._factors
        for start in range(0, len(choices.tokens), _DECISION_BATCH_SIZE):
            batch = slice(start, start + _DECISION_BATCH_SIZE)
            exp_logits = priors.take(choices.biases[batch], axis=0)
            for rows in choices.rows:
                exp_logits *= exp_weights.take(rows[batch], axis=0)
            yield batch, exp_logits, np.einsum("ij->i", exp_logits)

    def gains(self, history: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return each token's log10 likelihood ratio of the full model to the bias-only model."""
        gain = np.zeros(len(places))
        for decisions in self.paths(history, places):
            for batch, exp_logits, normalizers in self.softmaxes(decisions):
                outcomes = decisions.outcomes[batch]
                log_probs = np.log(
                    exp_logits.take(
                        np.arange(0, exp_logits.size, BRANCHING_FACTOR) + outcomes
                    )
                    / normalizers
                )
                log_priors = self.biases.take(
                    decisions.biases[batch] * BRANCHING_FACTOR + outcomes
                )
                gain[decisions.tokens[batch]] += log_probs - log_priors
        return gain / np.log(10)

    def outcomes(
        self, levels: Iterable[_SoftmaxDecisions]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed and expected outcome counts per weight for the given decisions."""
        observed = np.zeros(self.weights.size, np.uint32)
        expected = _RowAccumulator(len(self.weights))
        for decisions in levels:
            for batch, exp_logits, normalizers in self.softmaxes(decisions):
                probs = np.einsum("ij,i->ij", exp_logits, 1 / normalizers)
                for rows in decisions.rows:
                    expected.add(rows[batch], probs)
            for rows in decisions.rows:
                np.add.at(
                    observed, rows * BRANCHING_FACTOR + decisions.outcomes, np.uint32(1)
                )
        return observed, expected.totals()


@dataclass(frozen=True, eq=False)
class _SharedModel(_HierarchicalSoftmax):
    """The part of the model that is broadcast to every task.

    The last entry of `counts`, `leaves` and `routes` is the unknown word. `routes` holds the shard
    id of each class token, and -1 for a regular word.
    """

    routes: np.ndarray
    splits: np.ndarray

    @classmethod
    def untrained(
        cls, vocab_table: pa.Table, splits: np.ndarray, table_rows: int
    ) -> _SharedModel:
        """Build a zero-weight model giving each `word` a prior proportional to `count` + 1."""
        vocab_table = vocab_table.sort_by("word")
        vocabulary = numbers(vocab_table, "word")
        counts = np.append(numbers(vocab_table, "count"), 0)
        tree = _ClassTree(counts + 1)
        frequent, infrequent = np.split(
            np.argsort(-counts[:-1], kind="stable"), [_NUM_FREQUENT_WORDS]
        )
        infrequent = infrequent[stable_argsort(vocabulary[infrequent] % _NUM_SUFFIXES)]
        suffixes = vocabulary[infrequent] % _NUM_SUFFIXES
        suffix_offsets = run_offsets(suffixes)
        suffix_classes = [
            tree.nest(infrequent[start:end]) for start, end in pairwise(suffix_offsets)
        ]
        letter_ranges = pairwise(
            run_offsets(suffixes[suffix_offsets[:-1]] // BRANCHING_FACTOR)
        )
        letter_classes = [
            tree.join(np.concatenate(suffix_classes[start:end]))
            for start, end in letter_ranges
        ]
        tail_class = tree.join(np.concatenate([*letter_classes, [len(vocabulary)]]))
        tree.join(np.append(tree.join(frequent), tail_class))
        weights = np.zeros((table_rows, BRANCHING_FACTOR), np.float32)
        routes = np.append(numbers(vocab_table, "route"), -1)
        return cls(vocabulary, counts, *tree.finish(), weights, routes, splits)

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index, falling back to its class token, then to the unknown word."""
        vocab_indices = super().places(tokens)
        missing = np.flatnonzero(vocab_indices == len(self.vocabulary))
        vocab_indices[missing] = super().places(
            _rare_class_tokens(tokens[missing], self.splits)
        )
        return vocab_indices

    def choices(self, words: Words) -> tuple[np.ndarray, Iterator[_SoftmaxDecisions]]:
        """Return each token's vocabulary index and the decisions on its path to the root."""
        history = _build_history(words)
        vocab_indices = self.places(history[0])
        return vocab_indices, self.paths(history, vocab_indices)

    def gradient(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield a partition's observed and expected counts, packed by weight block."""
        tokenized = (Words(batch["text"], lower=True) for batch in batches)
        decision_batches = (
            decisions for words in tokenized for decisions in self.choices(words)[1]
        )
        blocks = zip(
            *(
                counts.reshape(-1, _BLOCK_CELLS)
                for counts in self.outcomes(decision_batches)
            )
        )
        for block_id, (observed, expected) in enumerate(blocks):
            cells = np.flatnonzero(np.logical_or(observed, expected))
            records = to_records(
                _GRADIENT_DTYPE,
                cell=cells,
                observed=observed[cells],
                expected=expected[cells],
            )
            yield pack(np.full(len(cells), block_id), records)

    def examples(self, batch: pa.RecordBatch) -> Columns:
        """Return the rare-word training examples, packed by shard."""
        words = Words(batch["text"], lower=True)
        history = _build_history(words)
        minibatch_ids = np.repeat(numbers(batch, "part"), words.counts + 1)
        routes = self.routes[self.places(history[0])]
        rare = np.flatnonzero(routes >= 0)
        return pack(
            routes[rare],
            _history_to_records(
                _EXAMPLE_DTYPE, history[:, rare], part=minibatch_ids[rare]
            ),
        )

    def score(self, batch: pa.RecordBatch) -> tuple[Columns, np.ndarray, np.ndarray]:
        """Return per-text sums with sharded words as unknown, plus their routes and requests."""
        words = Words(batch["text"], lower=True)
        history = _build_history(words)
        offsets = lengths_to_offsets(words.counts + 1)
        vocab_indices = self.places(history[0])
        routes = self.routes[vocab_indices]
        rare = np.flatnonzero(routes >= 0)
        rare_history = history.take(rare, axis=1)
        gains_if_known = self.gains(rare_history, vocab_indices[rare])
        vocab_indices[rare] = len(self.vocabulary)
        counts = self.counts[vocab_indices]
        gains = self.gains(history, vocab_indices)
        row_ids = np.repeat(numbers(batch, "row"), words.counts + 1)[rare]
        requests = _history_to_records(
            _REQUEST_DTYPE,
            rare_history,
            row=row_ids,
            gain_if_known=gains_if_known - gains[rare],
        )
        scores = {
            "doc_id": batch["doc_id"],
            "n_tokens": words.counts + 1,
            **_sum_row_scores(batch["row"], counts, gains, offsets),
        }
        return scores, routes[rare], requests

    def scores_and_parcels(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Yield per-text score rows and packed request rows, each null in the other's columns."""
        for batch in batches:
            scores, routes, requests = self.score(batch)
            packed_requests = pack(routes, requests)
            for columns in (scores, packed_requests):
                nulls = [None] * len(next(iter(columns.values())))
                yield {**dict.fromkeys([*scores, *packed_requests], nulls), **columns}


def _sum_row_scores(
    rows: np.ndarray, counts: np.ndarray, gains: np.ndarray, offsets: np.ndarray
) -> Columns:
    """Return each row's known-token count, sum of log add-one counts and total context gain."""
    return {
        "row": rows,
        "n_known": row_sums(np.sign(counts), offsets),
        "log_counts": row_sums(np.log10(counts + 1), offsets),
        "gain": row_sums(gains, offsets),
    }


def _apply_gradient_step(
    weights: np.ndarray,
    observed: np.ndarray,
    expected: np.ndarray,
    learning_rate: float,
    penalty: float,
) -> None:
    """Apply an in-place gradient step to the weights involved in at least one decision."""
    is_active = observed + expected > 0
    gradient = observed - expected - penalty * weights
    # Dividing by the counts gives a diagonal Newton step, which limits overshoot for every weight.
    curvature = (observed + expected) / 2 + penalty
    weights[is_active] += learning_rate * gradient[is_active] / curvature[is_active]


def _update_weight_block(
    weights: np.ndarray, parts: pa.Table, learning_rate: float, penalty: float
) -> Columns:
    """Sum the partial gradients of one weight block and return the updated block."""
    block_id = parts["route"][0].as_py()
    observed, expected = np.zeros((2, _BLOCK_CELLS))
    for payload in parts["parcel"]:
        records = unpack(payload, _GRADIENT_DTYPE)
        observed += np.bincount(records["cell"], records["observed"], _BLOCK_CELLS)
        expected += np.bincount(records["cell"], records["expected"], _BLOCK_CELLS)
    weights = weights.reshape(-1, _BLOCK_CELLS)[block_id].copy()
    _apply_gradient_step(weights, observed, expected, learning_rate, penalty)
    return {"block": [block_id], "weights": [weights.tobytes()]}


def _step(
    network: _SharedModel, texts: DataFrame, learning_rate: float, penalty: float
) -> _SharedModel:
    """Run one training step: compute gradients per partition, then sum and apply them per block."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(network)
    gradients_df = map_partitions(
        texts, lambda rows: broadcast_model.value.gradient(rows), PARCEL_SCHEMA
    )
    blocks_rdd = map_groups(
        gradients_df.groupBy("route"),
        lambda gradients: _update_weight_block(
            broadcast_model.value.weights, gradients, learning_rate, penalty
        ),
        "block long, weights binary",
    ).rdd
    weights = network.weights.copy()
    for block_id, weight_bytes in blocks_rdd.collect():
        weights.reshape(-1, _BLOCK_CELLS)[block_id] = np.frombuffer(
            weight_bytes, np.float32
        )
    # Otherwise every step's gradient shuffle files stay on disk until the next garbage collection.
    blocks_rdd.cleanShuffleDependencies(blocking=True)
    broadcast_model.destroy()
    return replace(network, weights=weights)


def _build_shard_network(
    vocabulary: np.ndarray, counts: np.ndarray, weights: np.ndarray, splits: np.ndarray
) -> _HierarchicalSoftmax:
    """Build a shard's model, with one tree per class token over the words in that class."""
    tree = _ClassTree(counts + 1)
    class_tokens = _rare_class_tokens(vocabulary, splits)
    order = stable_argsort(class_tokens)
    for start, end in pairwise(run_offsets(class_tokens[order])):
        tree.nest(order[start:end])
    return _HierarchicalSoftmax(
        vocabulary, counts, *tree.finish(), weights.reshape(-1, BRANCHING_FACTOR)
    )


def _score_shard_requests(
    splits: np.ndarray, questions: pa.Table, shard: pa.Table
) -> Columns:
    """Return the per-row score contributions of the words in this shard's vocabulary."""
    dtypes = {"vocabulary": np.int64, "counts": np.int64, "weights": np.float32}
    arrays = [
        np.frombuffer(shard[name][0].as_py(), dtype) for name, dtype in dtypes.items()
    ]
    network = _build_shard_network(*arrays, splits)
    requests = unpack_all(questions, _REQUEST_DTYPE)
    vocab_indices = network.places(requests["word"])
    known = np.flatnonzero(vocab_indices < len(network.vocabulary))
    requests = requests[known]
    vocab_indices = vocab_indices[known]
    gains = requests["gain_if_known"] + network.gains(
        _records_to_history(requests), vocab_indices
    )
    offsets = run_offsets(requests["row"])
    return _sum_row_scores(
        requests["row"][offsets[:-1]], network.counts[vocab_indices], gains, offsets
    )


def _pack_shard_responses(
    splits: np.ndarray, collectors: int, questions: pa.Table, shard: pa.Table
) -> Columns:
    """Pack a shard's responses, hash-partitioned by row id so each row goes to a single reducer."""
    responses = to_records(
        _RESPONSE_DTYPE, **_score_shard_requests(splits, questions, shard)
    )
    return pack(
        (mix64(responses["row"].astype(np.uint64)) % collectors).astype(np.int64),
        responses,
    )


def _sum_responses(replies: pa.Table) -> Columns:
    """Unpack shard responses and sum them by row id."""
    responses = unpack_all(replies, _RESPONSE_DTYPE)
    by_row = Groups(responses["row"])
    return {
        "row": by_row.keys,
        **{
            name: by_row.reduce(np.add, responses[name])
            for name in _RESPONSE_DTYPE.names[1:]
        },
    }


def _add_shard_scores(
    partial_df: DataFrame, shards: DataFrame, splits: np.ndarray
) -> DataFrame:
    """Add shard scores to each text's sums. Hot shards are salted by `lane` to reduce skew."""
    requests_df = partial_df.where("route IS NOT NULL").select("route", "parcel")
    num_salts = expr(f"1 + sum(octet_length(parcel)) DIV {LANE_BYTES}").alias("lanes")
    salt_counts_df = broadcast(requests_df.groupBy("route").agg(num_salts))
    salted_requests_df = requests_df.join(salt_counts_df, "route").withColumn(
        "lane", pmod(xxhash64("parcel"), "lanes")
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    replicas_df = shards.join(salt_counts_df, "route").withColumn("lane", all_salts)
    grouped_inputs = [
        df.drop("lanes").groupBy("route", "lane")
        for df in (salted_requests_df, replicas_df)
    ]
    # Pack the responses: each text queries many shards, so plain rows would number texts * shards.
    num_reducers = (
        1
        + (requests_df.agg(F.sum(octet_length("parcel"))).first()[0] or 0) // LANE_BYTES
    )
    responses_df = map_cogroups(
        *grouped_inputs,
        partial(_pack_shard_responses, splits, num_reducers),
        PARCEL_SCHEMA,
    )
    shard_scores_df = map_groups(
        responses_df.groupBy("route"), _sum_responses, _SUMS_SCHEMA
    )
    combined_df = partial_df.where("route IS NULL").unionByName(
        shard_scores_df, allowMissingColumns=True
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "log_counts", "gain")
    ]
    return combined_df.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *totals)


@dataclass(frozen=True, eq=False)
class MaxEntModel:
    """Trained weights and word counts for a corpus of `tokens` tokens and `distinct` unique words.

    `shards` is None if the shared `network` holds the entire vocabulary.
    """

    network: _SharedModel
    shards: DataFrame | None
    tokens: int
    distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per row.

        The scores are the log10 probabilities of the words and the end token under the add-one
        unigram model and this model, respectively. Out-of-vocabulary words map to a single unknown
        word. Null text is treated as empty, so it has only the end token. Rows with null or
        duplicate ids are scored independently, and other columns are ignored.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.network)
        input_df = select_id_and_text(docs)
        input_df = input_df.withColumn("row", monotonically_increasing_id())
        if self.shards is None:
            scored_df = map_slices(
                input_df,
                lambda batch: broadcast_model.value.score(batch)[0],
                _SCORES_SCHEMA,
            )
        else:
            schema = f"{_SCORES_SCHEMA}, {PARCEL_SCHEMA}"
            partial_df = map_partitions(
                input_df,
                lambda batches: broadcast_model.value.scores_and_parcels(batches),
                schema,
            )
            # One task writes a text's scores and requests, so `row` matches even after a retry.
            scored_df = _add_shard_scores(
                materialize(partial_df), self.shards, self.network.splits
            )
        smoothed_total = lit(float(self.tokens + self.distinct + 1))
        base_score = col("log_counts") - col("n_tokens") * log10(smoothed_total)
        return scored_df.select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(self.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            least(base_score + col("gain"), lit(0.0)).alias("score"),
        )


def _compute_vocabulary_split(
    word_counts_df: DataFrame, penalty: float
) -> tuple[int, int, int]:
    """Return the token count, the vocabulary size and the highest count of any sharded word.

    N tokens have fewer than sqrt(2 * N) distinct word counts, so the histogram is safe to collect.
    """
    histogram = word_counts_df.groupBy("count").agg(count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    counts = numbers(histogram, "count")
    num_words = numbers(histogram, "words")
    cumulative_words = num_words.cumsum()
    exceeds_limit = (cumulative_words > SHARED_WORDS) | (
        (counts > penalty) & (cumulative_words >= SHARED_ROWS)
    )
    return (
        int(counts @ num_words),
        int(num_words.sum()),
        int(counts[exceeds_limit].max(initial=0)),
    )


def _build_rare_word_classes(rare_words_df: DataFrame) -> tuple[pa.Table, np.ndarray]:
    """Return the class tokens (`word`, `count`, `route`) and the number of classes per suffix."""
    suffix = pmod("word", lit(_NUM_SUFFIXES)).cast("int")
    splits = np.ones(_NUM_SUFFIXES, np.int64)
    for suffix_id, num_tokens in (
        rare_words_df.groupBy(suffix).agg(F.sum("count")).collect()
    ):
        splits[suffix_id] += num_tokens // SHARD_TOKENS
    bucket = pmod(
        shiftright("word", _NUM_SUFFIXES.bit_length() - 1), get(lit(splits), suffix)
    )
    classes = rare_words_df.groupBy(
        ((1 + bucket) * _NUM_SUFFIXES + suffix).alias("word")
    )
    # A class token's smoothed count (count + 1) is the sum of its words' smoothed counts.
    classes = (
        classes.agg((F.sum(col("count") + 1) - 1).alias("count"))
        .toArrow()
        .sort_by("word")
    )
    routes = lengths_to_offsets(numbers(classes, "count"))[:-1] // SHARD_TOKENS
    return classes.append_column("route", pa.array(routes)), splits


def train_maxent(
    docs: DataFrame,
    epochs: int = 1,
    steps_per_epoch: int = 4,
    table_bits: int | None = None,
    learning_rate: float = 0.5,
    penalty: float = 8.0,
) -> MaxEntModel:
    """Train a model on the `text` column, lowercasing A to Z. Null text is treated as empty.

    Each gradient step uses one mini-batch of documents, assigned by a hash of the text, so an
    epoch sees every document once. `penalty` is the strength of a Gaussian (L2) prior on the weights.

    The shared model and every shard have a hash table of 2 ** `table_bits` rows. By default each
    has at least one row per word frequent enough to outweigh the prior; more rows mean fewer
    collisions. A larger corpus produces more shards, not larger ones.
    """
    if table_bits is not None and 2**table_bits * BRANCHING_FACTOR < _BLOCK_CELLS:
        raise ValueError(
            f"The table must have at least {_BLOCK_CELLS // BRANCHING_FACTOR} rows"
        )
    texts_df = docs.select("text")
    sc = docs.sparkSession.sparkContext
    with without_kept_shuffles(docs.sparkSession):
        word_counts_df = materialize(
            count_hashes(
                texts_df, lambda batch: _encode_tokens(Words(batch, lower=True))
            )
        )
    num_tokens, vocab_size, max_rare_count = _compute_vocabulary_split(
        word_counts_df, penalty
    )
    is_rare = col("count") <= max_rare_count
    common_words = (
        word_counts_df.where(~is_rare)
        .withColumn("route", lit(-1).cast("long"))
        .toArrow()
    )
    rare_classes, splits = _build_rare_word_classes(word_counts_df.where(is_rare))
    vocab_table = pa.concat_tables(
        [common_words, rare_classes], promote_options="default"
    )
    table_rows = _hash_table_size(numbers(common_words, "count"), table_bits, penalty)
    network = _SharedModel.untrained(vocab_table, splits, table_rows)

    minibatch_id = pmod(xxhash64("text"), lit(steps_per_epoch))
    steps = [*range(steps_per_epoch)] * epochs
    # Each task emits a full table of sums, so give it about one token per cell to amortize that.
    max_useful_tasks = 1 + num_tokens // steps_per_epoch // network.weights.size
    num_tasks = max(
        min(sc.defaultParallelism, max_useful_tasks),
        num_tokens // steps_per_epoch >> 24,
    )
    for step in steps:
        network = _step(
            network,
            texts_df.where(minibatch_id == step).coalesce(num_tasks),
            learning_rate,
            penalty,
        )
    if not max_rare_count:
        return MaxEntModel(network, None, num_tokens, vocab_size)

    def train_shard(packed_examples: pa.Table) -> Columns:
        examples = unpack_all(packed_examples, _EXAMPLE_DTYPE)
        by_word = Groups(examples["word"])
        weights = np.zeros(
            _hash_table_size(by_word.sizes, table_bits, penalty) * BRANCHING_FACTOR,
            np.float32,
        )
        shard = _build_shard_network(by_word.keys, by_word.sizes, weights, splits)
        vocab_indices = by_word.spread(np.arange(len(by_word.keys)))
        for step in steps:
            batch_indices = np.flatnonzero(examples["part"] == step)
            decision_batches = shard.paths(
                _records_to_history(examples[batch_indices]),
                vocab_indices[batch_indices],
            )
            _apply_gradient_step(
                weights, *shard.outcomes(decision_batches), learning_rate, penalty
            )
            shard = replace(shard, weights=weights.reshape(-1, BRANCHING_FACTOR))
        arrays = {
            "vocabulary": by_word.keys,
            "counts": by_word.sizes,
            "weights": weights,
        }
        return {
            "route": packed_examples["route"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }

    broadcast_model = sc.broadcast(network)
    batched_df = texts_df.withColumn("part", minibatch_id)
    examples_df = map_slices(
        batched_df, lambda batch: broadcast_model.value.examples(batch), PARCEL_SCHEMA
    )
    with without_kept_shuffles(docs.sparkSession):
        shards_df = materialize(
            map_groups(examples_df.groupBy("route"), train_shard, _SHARD_SCHEMA)
        )
    broadcast_model.destroy()
    return MaxEntModel(network, shards_df, num_tokens, vocab_size)
