"""SentencePiece encoding (unigram Viterbi search) and decoding.

Each text is prefixed with a space, and a piece's whitespace marker represents a space. A
double-array trie finds all piece matches, and the path with the highest total log score is chosen.
Out-of-vocabulary characters use byte fallback. Texts are not normalised, and a literal marker
character also uses byte fallback, so decoding always recovers the original text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from creaseline.llm.arrays import (
    kept,
    lengths_to_offsets,
    positions_in_row,
    run_offsets,
    stable_argsort,
)
from creaseline.llm.batches import Columns, select_id_and_text, lists, map_slices
from creaseline.llm.trie import DoubleArrayTrie
from creaseline.llm.words import SPACE, flat_bytes, space_prefixed_bytes

SPACE_MARKER = "▁"
# A byte-fallback character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

_BYTE_FALLBACK = -1
# The lattice of a slice is about fifty times as large as its text.
_SLICE_BYTES = 2**20


class PieceModel:
    """A tokenizer built from each piece's text and log score by id, and the 256 byte piece ids.

    All other ids, such as those of control symbols, decode to an empty string.
    """

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        if len(set(byte_ids)) != 256:
            raise ValueError("The vocabulary needs a piece for each of the 256 bytes")
        # A trailing sentinel entry holds the byte fallback score and the text for unknown ids.
        size = max([*pieces, *byte_ids]) + 2
        self._spellings = [b""] * size
        min_score = min((score for _, score in pieces.values()), default=0.0)
        self._scores = np.full(size, min_score - FALLBACK_PENALTY)
        for piece_id, (text, score) in pieces.items():
            self._spellings[piece_id], self._scores[piece_id] = (
                text.replace(SPACE_MARKER, " ").encode(),
                score,
            )
        vocab = {self._spellings[piece_id]: piece_id for piece_id in pieces}
        for value, piece_id in enumerate(byte_ids):
            self._spellings[piece_id] = bytes([value])
        self._byte_ids = np.array(byte_ids, np.int32)
        self._trie = DoubleArrayTrie.of(vocab)
        self._joins_words = any(
            re.search(rb"[^ ] ", piece_bytes) for piece_bytes in vocab
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Empty text gives an empty list; null text gives null."""
        data, offsets = space_prefixed_bytes(texts)
        is_nonempty = np.diff(offsets) > 1
        data = np.delete(data, offsets[:-1][~is_nonempty])
        offsets = lengths_to_offsets(np.diff(offsets) * is_nonempty)

        # If no piece crosses a word boundary, each distinct word is encoded only once.
        is_split = np.zeros(len(data) + 1, bool)
        if not self._joins_words:
            is_split[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_split[offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words = _to_binary_array(word_offsets, data).dictionary_encode()
        tokens = self._best_paths(*flat_bytes(words.dictionary)).take(words.indices)
        encoded = lists(
            tokens.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
            tokens.values,
        )
        return (
            pc.if_else(texts.is_valid(), encoded, None) if texts.null_count else encoded
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids = np.minimum(
            encoded.flatten().fill_null(-1).to_numpy(), len(self._spellings) - 1
        )
        ids[ids < 0] = len(self._spellings) - 1
        data, token_offsets = flat_bytes(
            pa.array(self._spellings, pa.large_binary()).take(ids)
        )
        text_offsets = token_offsets[
            lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].tobytes().removeprefix(b" ").decode(errors="replace")
            for start, end in pairwise(text_offsets)
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(encoded.is_null()))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of all piece matches and byte fallbacks in the data."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        char_offsets = np.flatnonzero(
            is_boundary | np.append(data >> 6 != 0b10, True)
        ).astype(np.int32)
        edges = self._trie.matches(data, char_offsets[:-1], is_boundary)
        fallback_ends = np.zeros(len(data), np.int32)
        fallback_ends[char_offsets[:-1]] = char_offsets[1:]
        fallback_ends[edges[0][edges[1] == fallback_ends.take(edges[0])]] = 0
        starts = np.flatnonzero(fallback_ends).astype(np.int32)
        return np.hstack(
            [
                edges,
                [starts, fallback_ends[starts], np.full_like(starts, _BYTE_FALLBACK)],
            ]
        )

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Run vectorized Viterbi over many words. Ties go to the longer last piece."""
        starts, ends, piece_ids = self._lattice(data, offsets)
        # Every path visits the positions no piece spans, so the segments between are independent.
        size = len(data) + 1
        span_deltas = np.bincount(starts + 1, minlength=size) - np.bincount(
            ends, minlength=size
        )
        is_boundary = span_deltas.cumsum() == 0
        segment_offsets = np.flatnonzero(is_boundary)
        depths = positions_in_row(segment_offsets).astype(np.int32).take(starts)
        order = stable_argsort(depths)

        best_scores = np.full(size, -np.inf)
        backpointers = np.zeros(size, np.int64)
        for step, edges in enumerate(np.split(order, run_offsets(depths[order])[1:-1])):
            scores = self._scores.take(piece_ids[edges]) + (
                best_scores.take(starts[edges]) if step else 0.0
            )
            improved = np.flatnonzero(scores > best_scores.take(ends[edges]))
            edges = edges[improved]
            edge_ends = ends[edges].astype(np.int64)
            best_scores[edge_ends], backpointers[edge_ends] = scores[improved], edges

        is_on_path = np.zeros(size, bool)
        positions = segment_offsets[1:]
        while len(positions):
            is_on_path[positions] = True
            positions = starts[backpointers[positions]]
            positions = positions[~is_boundary[positions]]
        path = backpointers[is_on_path]
        ids = np.repeat(piece_ids[path], ends[path] - starts[path])
        is_fallback = ids == _BYTE_FALLBACK
        ids[is_fallback] = self._byte_ids[data[is_fallback]]
        emitted, output_offsets = kept(is_fallback | is_on_path[1:], offsets)
        return lists(output_offsets, ids[emitted])


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def read_pieces(model_file: str) -> tuple[dict[int, tuple[str, float]], list[int]]:
    """Read the `PieceModel` arguments from a SentencePiece model file with byte fallback.

    A unigram model stores log probabilities, which are used as is. A BPE model stores integer
    merge ranks instead, which are converted to log probabilities using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(processor.get_score(ids))
    if np.array_equal(scores, np.round(scores)):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum()).astype(np.float32)
    entries = zip(processor.id_to_piece(ids), scores.tolist(), strict=True)
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    return dict(zip(ids, entries, strict=True)), byte_ids


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for each row, in one pass without a shuffle.

    With `verify`, `round_trip` indicates whether the token ids decode to the original text. Empty
    text gives an empty list and null text gives null; both have 0 tokens. Null and duplicate
    document ids pass through, and other columns are ignored.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = model.encode(batch["text"])
        counts = ids.value_lengths().fill_null(0)
        columns = {"doc_id": batch["doc_id"], "token_ids": ids, "n_tokens": counts}
        if verify:
            columns["round_trip"] = pc.equal(
                model.decode(ids), batch["text"]
            ).fill_null(True)
        return columns

    schema = (
        "doc_id long, token_ids array<int>, n_tokens long"
        + ", round_trip boolean" * verify
    )
    return map_slices(select_id_and_text(docs), encode_batch, schema, _SLICE_BYTES)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id` and the decoded `text` for each row. Null `token_ids` give null text."""

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "text": model.decode(batch["token_ids"])}

    return map_slices(
        encoded.select("doc_id", "token_ids"), decode_batch, "doc_id long, text string"
    )
