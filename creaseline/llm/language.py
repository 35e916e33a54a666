"""Language identification for whole texts and for spans within mixed-language texts.

A word's script restricts its candidates to the languages known to use that script, which are then
scored using hashed character n-grams. Viterbi decoding with a language-switch penalty labels all
words, so a loanword takes the language of its sentence while a quoted paragraph gets its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from creaseline.llm.arrays import (
    GOLDEN_GAMMA,
    kept,
    lengths_to_offsets,
    positions_in_row,
    row_indices,
    row_sums,
    run_offsets,
)
from creaseline.llm.batches import (
    Columns,
    select_id_and_text,
    lists,
    map_partitions,
    map_slices,
    numbers,
)
from creaseline.llm.words import SPACE, Words

UNDETERMINED = "und"
MAX_LANGUAGES = 250
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 16
# A language uses a script if at least this fraction of its words are written in it.
MIN_SCRIPT_SHARE = 0.01

# Maps the first code point of each Unicode range to the script of its letters.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Other",
    0xFB50: "Arabic",
    0xFF00: "Other",
    0x20000: "Han",
}
SCRIPTS = list(dict.fromkeys(SCRIPT_RANGES.values()))

_NUM_NGRAM_BUCKETS = 2**NGRAM_HASH_BITS
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + len(SCRIPTS)
# In nats: the floor on a word's relative n-gram score, and its score for a script mismatch.
_WORST_SPELLING, _WRONG_SCRIPT = -6.0, -1000.0
_SMOOTHING = 0.01
_SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"
_RESULT_SCHEMA = f"doc_id long, lang_pred string, score double, spans {_SPANS_TYPE}"


class _WordFeatures:
    """Script (-1 if no letters) and character n-grams of one representative word per distinct key."""

    def __init__(self, words: Words, keys: np.ndarray):
        self.of_word, unique_keys = pd.factorize(keys)
        self.examples = np.zeros(len(unique_keys), np.int64)
        self.examples[self.of_word] = np.arange(len(words))

        starts = words.starts[self.examples] - 1
        offsets = lengths_to_offsets(words.ends[self.examples] - starts)
        word_bytes = words.data[
            np.repeat(starts, np.diff(offsets)) + positions_in_row(offsets)
        ]
        word_bytes[offsets[:-1]] = SPACE
        text = (
            word_bytes.tobytes().decode(errors="replace").lower()
            + " " * MAX_NGRAM_LENGTH
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.offsets = np.flatnonzero(code_points == SPACE)[: len(unique_keys) + 1]

        is_letter = np.char.isalpha(code_points.view("<U1"))
        letter_indices, letter_offsets = kept(is_letter, self.offsets)
        has_letter = np.diff(letter_offsets) > 0
        first_letters = code_points[letter_indices[letter_offsets[:-1][has_letter]]]
        range_indices = np.searchsorted(list(SCRIPT_RANGES), first_letters, "right") - 1
        self.scripts = np.full(len(unique_keys), -1)
        self.scripts[has_letter] = np.take(
            [*map(SCRIPTS.index, SCRIPT_RANGES.values())], range_indices
        )
        self._codes = (code_points * is_letter).astype(np.uint64)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hash buckets and offsets for each n-gram length, over letters and word boundaries."""
        size = self.offsets[-1]
        hashes = np.zeros(size, np.uint64)
        is_valid = self._codes[:size] > 0
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = (hashes + self._codes[length - 1 :][:size] + 1) * GOLDEN_GAMMA
            if length == 2:
                is_valid |= self._codes[1:][:size] > 0
            elif length > 2:
                is_valid &= self._codes[length - 2 :][:size] > 0
            indices, offsets = kept(is_valid, self.offsets)
            yield (hashes[indices] >> (64 - NGRAM_HASH_BITS)).view(np.int64), offsets


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label for each column of `scores` (labels x words), vectorised across texts."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    # Time-major layout: step t is a contiguous slice with the t-th word of every text that has one.
    steps = lengths_to_offsets(np.cumsum(np.bincount(lengths)[:0:-1])[::-1])
    packed_indices = steps[positions_in_row(offsets)] + np.repeat(
        np.argsort(longest_first), lengths
    )
    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores

    # Forward pass: score the best path ending in each label, relative to the best path overall.
    previous = None
    for start, end in pairwise(steps.tolist()):
        current = path_scores[:, start:end]
        if previous is not None:
            current += np.maximum(previous[:, : end - start], -penalty)
        current -= current.max(axis=0)
        previous = current

    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= -penalty
    columns = np.arange(len(packed_indices))
    for prev_start, start, end in reversed(
        [*zip(steps, steps[1:], steps[2:], strict=False)]
    ):
        step_labels = labels[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        np.copyto(
            labels[prev_slice],
            step_labels,
            where=keep_label[step_labels, columns[prev_slice]],
        )
    return labels[packed_indices]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language identifier with n-gram log probabilities and allowed scripts for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    allowed: np.ndarray

    def identify(self, docs: DataFrame, switch_penalty: float = 15.0) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `spans` for every row, without a shuffle.

        `spans` are runs of words in one language, from `start` to `end` in code points. The
        prediction is the language with the most words, with ties broken alphabetically. `score` is
        its fraction of the words times its probability given those words. Texts that are null or
        have no letters get `und` with score 0, as do all texts if the model has no languages. Rows
        with null or duplicate IDs are classified independently, and other columns are ignored.
        """
        texts = select_id_and_text(docs)
        if not self.languages:
            defaults = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            return texts.select("doc_id").withColumns(
                {**defaults, "spans": array().cast(_SPANS_TYPE)}
            )
        # A batch holds one score per word and language, so more languages require smaller batches.
        slice_bytes = 2**25 // max(len(self.languages), 8)
        return map_slices(
            texts, partial(self._label, switch_penalty), _RESULT_SCHEMA, slice_bytes
        )

    def _word_scores(self, spellings: _WordFeatures) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(spellings.examples)), np.float32)
        for buckets, offsets in spellings.grams():
            for score, log_probs in zip(scores, self.log_probabilities, strict=True):
                score += row_sums(log_probs.take(buckets), offsets) / MAX_NGRAM_LENGTH
        allowed = self.allowed[:, spellings.scripts]
        max_scores = scores.max(axis=0, where=allowed, initial=-np.inf)
        return np.where(
            allowed, np.maximum(scores - max_scores, _WORST_SPELLING), _WRONG_SCRIPT
        )

    def _label(self, penalty: float, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        features = _WordFeatures(words, words.hashes)
        word_indices, offsets = kept(
            features.scripts[features.of_word] >= 0, words.offsets
        )
        scores = self._word_scores(features).take(
            features.of_word[word_indices], axis=1
        )
        labels = viterbi(scores, offsets, penalty)
        row_ids = row_indices(offsets)

        num_langs = len(self.languages)
        votes = np.bincount(
            row_ids * num_langs + labels, minlength=len(batch) * num_langs
        ).reshape(-1, num_langs)
        predictions = votes.argmax(axis=1)
        word_counts = np.diff(offsets)
        matches_prediction = labels == predictions[row_ids]
        totals = np.array(
            [row_sums(score * matches_prediction, offsets) for score in scores],
            np.float64,
        )
        likelihoods = np.exp(totals - totals.max(axis=0))
        confidence = likelihoods[predictions, np.arange(len(batch))] / likelihoods.sum(
            axis=0
        )

        span_offsets = run_offsets(labels, row_ids)
        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                words.bounds[row_ids[span_offsets[:-1]]] + 1,
                words.starts[word_indices[span_offsets[:-1]]],
                words.ends[word_indices[span_offsets[1:] - 1]],
            )
        )
        names = pa.array([*self.languages, UNDETERMINED])
        spans = pa.StructArray.from_arrays(
            [
                start - text_start,
                end - text_start,
                names.take(labels[span_offsets[:-1]]),
            ],
            ["start", "end", "lang"],
        )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": names.take(np.where(word_counts > 0, predictions, num_langs)),
            "score": votes.max(axis=1) / np.maximum(word_counts, 1) * confidence,
            "spans": lists(np.searchsorted(span_offsets[:-1], offsets), spans),
        }


def _count_features(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Count n-gram and script occurrences per language within a partition."""
    counts = np.zeros(len(languages) * _NUM_FEATURES, np.int64)
    for batch in batches:
        words = Words(batch["text"])
        lang_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        lang_ids = np.repeat(lang_ids, words.counts)
        features = _WordFeatures(words, words.hashes + lang_ids.view(np.uint64))
        freqs = np.bincount(features.of_word)
        lang_offsets = lang_ids[features.examples] * _NUM_FEATURES
        for buckets, offsets in features.grams():
            sizes = np.diff(offsets)
            np.add.at(
                counts,
                np.repeat(lang_offsets, sizes) + buckets,
                np.repeat(freqs, sizes),
            )
        np.add.at(
            counts,
            lang_offsets + _NUM_NGRAM_BUCKETS + features.scripts,
            freqs * (features.scripts >= 0),
        )
    nonzero_indices = np.flatnonzero(counts)
    yield {"cell": nonzero_indices, "count": counts[nonzero_indices]}


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the `text` of rows with a non-null `lang`. Supports up to `MAX_LANGUAGES` languages."""
    labelled_df = docs.select("text", col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    distinct_langs = labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(distinct_langs) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages")
    languages = sorted(row[0] for row in distinct_langs)

    partial_counts = map_partitions(
        labelled_df, partial(_count_features, languages), "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _NUM_FEATURES))
    counts.flat[numbers(totals, "cell")] = numbers(totals, "count")
    blocks = np.hsplit(counts, [_NUM_NGRAM_BUCKETS])
    ngram_probs, script_probs = (
        block / np.maximum(block.sum(axis=1, keepdims=True), 1) for block in blocks
    )
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_probs + _SMOOTHING / _NUM_NGRAM_BUCKETS
    ).astype(np.float32)
    uses_script = script_probs >= MIN_SCRIPT_SHARE
    # If no language uses a script, allow it for all languages.
    return LanguageModel(
        languages, log_probabilities, uses_script | ~uses_script.any(axis=0)
    )
