"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half the minimum match length, rounded up, so
every duplicate span contains at least one full block of its source document.

1. Probe. Build a hash-sharded index of the blocks and probe it with every block-length rolling
   window. A hit is a block that matches a window in another document.
2. Extend. In both documents, extend each hit left and right to every window of the minimum match
   length. Identical extensions go to the same shard, which finds the earliest document.
3. Merge. Merge overlapping confirmed extensions into maximal duplicate spans and remove them.

Documents are shuffled once, into chunks of bounded size. A chunk sends one request per distinct
hash and receives the indices of the requests that matched. Document pairs are never materialized,
and a passage that occurs in millions of documents costs one record per chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from creaseline.llm.arrays import (
    Groups,
    lengths_to_offsets,
    positions_in_row,
    row_indices,
    row_sums,
    run_offsets,
    stable_argsort,
)
from creaseline.llm.batches import (
    Columns,
    lists,
    map_cogroups,
    map_groups,
    total_text_bytes,
)
from creaseline.llm.parcels import PARCEL_SCHEMA, pack, to_records, unpack_all
from creaseline.llm.row_keys import salt_hot_keys
from creaseline.llm.words import Words

CHUNK_BYTES = 4 * 2**20

_ADDED_COLUMNS_SCHEMA = "n_words long, n_removed long, repeats array<struct<first_word: long, n_words: long>>"
_ORIGIN_FIELDS = [("chunk", "<u4"), ("number", "<u4")]
_PROBE_DTYPE = np.dtype(
    [*_ORIGIN_FIELDS, ("key", "<u4"), ("is_block", "?"), ("is_shared", "?")]
)
_EXTENSION_DTYPE = np.dtype([*_ORIGIN_FIELDS, ("key", "<u8"), ("doc_id", "<i8")])
_HIT_DTYPE = np.dtype([("number", "<u4")])


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove from `text` every span of `min_words` words that also occurs under a lower `doc_id`.

    Returns every row with its other columns, the deduplicated text, `n_words` (before removal),
    `n_removed` and `repeats` (the maximal removed spans, as zero-based word positions). Input
    columns with these names are replaced. Each span is removed with its trailing whitespace; all
    other bytes are preserved.

    Spans are matched against the original input, using a 64-bit hash in addition to the bits that
    select the shard. Duplicates within one document, or between rows with the same id, are kept.
    Null text stays null and has zero words. Rows with a null id are excluded from matching. Each
    task needs about 40 times `chunk_bytes` of memory and shuffles a chunk's hashes as one row per
    destination shard. The number of shards equals the number of chunks.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names)
    num_chunks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_text_bytes(docs) // chunk_bytes,
    )
    search = _SubstringSearch(min_words, num_chunks)

    # Alias passthrough columns by position to avoid name collisions with internal columns.
    aliases = [
        c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)
    ]
    aliased = docs.toDF(*aliases)
    salted = salt_hot_keys(aliased.withColumn("key", xxhash64("doc_id", "text")))
    chunks = (
        salted.withColumn("chunk", pmod("key", lit(num_chunks)))
        .drop("key")
        .groupBy("chunk")
    )

    hits = search.answers(
        map_groups(chunks, search.probe, PARCEL_SCHEMA), _PROBE_DTYPE, _is_hit
    )
    extensions = map_cogroups(
        chunks, hits.groupBy("route"), search.extend, PARCEL_SCHEMA
    )
    confirmed = search.answers(extensions, _EXTENSION_DTYPE, _occurs_in_earlier_doc)
    responses = hits.withColumn("final", lit(False)).union(
        confirmed.withColumn("final", lit(True))
    )
    schema = StructType([*aliased.schema, *added_schema])
    result = map_cogroups(chunks, responses.groupBy("route"), search.cut, schema)
    return result.toDF(*docs.columns, *added_schema.names)


def _is_hit(probes: np.ndarray) -> np.ndarray:
    groups = Groups(probes["key"].astype(np.int64))
    is_shared = (groups.sizes > 1) | groups.reduce(np.logical_or, probes["is_shared"])
    return groups.spread(is_shared & groups.reduce(np.logical_or, probes["is_block"]))


def _occurs_in_earlier_doc(extensions: np.ndarray) -> np.ndarray:
    groups = Groups(extensions["key"].copy())
    return (
        groups.spread(groups.reduce(np.minimum, extensions["doc_id"]))
        < extensions["doc_id"]
    )


def _responses_to_mask(responses: pa.Table, shards: np.ndarray) -> np.ndarray:
    """Return a mask of the requests to `shards` that matched. Requests are numbered in shard order."""
    mask = np.zeros(len(shards), bool)
    mask[stable_argsort(shards)[unpack_all(responses, _HIT_DTYPE)["number"]]] = True
    return mask


class _Chunk:
    """A tokenized chunk with its block-length rolling windows grouped by hash."""

    def __init__(self, rows: pa.Table, search: _SubstringSearch):
        self.search = search
        self.words = words = Words(rows["text"])
        self.owners = np.repeat(rows["doc_id"].fill_null(0).to_numpy(), words.counts)
        self.room = words.remaining() * np.repeat(
            rows["doc_id"].is_valid(), words.counts
        )
        self.firsts = np.flatnonzero(self.room >= search.block)
        # Only the low 32 bits of a key are sent. A collision just costs one failed extension.
        hashes = words.window_hashes(self.firsts, search.block)
        self.windows = Groups(hashes % np.uint64(search.shard_count << 32))
        self.shards = self.windows.keys >> 32

    def extensions(self, hits: pa.Table) -> tuple[np.ndarray, Groups, np.ndarray]:
        """Extend the hits and return the start indices, hash groups and each group's shard."""
        length = self.search.min_words
        max_shift = self.search.min_words - self.search.block
        anchors = self.firsts[
            self.windows.spread(_responses_to_mask(hits, self.shards))
        ]
        near_anchor = _ranges_to_mask(
            np.maximum(anchors - max_shift, 0), anchors + 1, len(self.words)
        )
        starts = np.flatnonzero(near_anchor & (self.room >= length))
        groups = Groups(self.words.window_hashes(starts, length))
        shard_hashes = self.words.window_hashes(starts[groups.examples], length, seed=1)
        return starts, groups, shard_hashes % np.uint64(self.search.shard_count)


@dataclass(frozen=True)
class _SubstringSearch:
    """The three passes over a chunk. Each depends only on the chunk's rows, not on their order."""

    min_words: int
    shard_count: int

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def probe(self, rows: pa.Table) -> Columns:
        chunk = _Chunk(rows, self)
        windows = chunk.windows
        doc_ids = chunk.owners[chunk.firsts]
        is_aligned = (
            positions_in_row(chunk.words.offsets)[chunk.firsts] % self.block == 0
        )
        is_other_doc = doc_ids != windows.spread(doc_ids[windows.examples])
        return self._ask(
            rows,
            chunk.shards,
            _PROBE_DTYPE,
            key=windows.keys,
            is_block=windows.reduce(np.logical_or, is_aligned),
            is_shared=windows.reduce(np.logical_or, is_other_doc),
        )

    def extend(self, rows: pa.Table, hits: pa.Table) -> Columns:
        chunk = _Chunk(rows, self)
        starts, groups, shards = chunk.extensions(hits)
        min_doc_ids = groups.reduce(np.minimum, chunk.owners[starts])
        return self._ask(
            rows, shards, _EXTENSION_DTYPE, key=groups.keys, doc_id=min_doc_ids
        )

    def cut(self, rows: pa.Table, responses: pa.Table) -> Columns:
        chunk = _Chunk(rows, self)
        starts, groups, shards = chunk.extensions(
            responses.filter(pc.invert(responses["final"]))
        )
        doc_ids = chunk.owners[starts]
        is_local_duplicate = groups.spread(groups.reduce(np.minimum, doc_ids)) < doc_ids
        is_remote_duplicate = groups.spread(
            _responses_to_mask(responses.filter(responses["final"]), shards)
        )
        duplicate_starts = starts[is_local_duplicate | is_remote_duplicate]
        remove_mask = _ranges_to_mask(
            duplicate_starts, duplicate_starts + self.min_words, len(chunk.words)
        )
        passthrough = {name: rows[name] for name in rows.column_names}
        return {
            **passthrough,
            **_remove_words(chunk.words, remove_mask, rows["text"].is_valid()),
        }

    def answers(
        self,
        requests: DataFrame,
        kind: np.dtype,
        predicate: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Apply `predicate` to each shard's requests in one batch and route matches back to their chunks."""

        def process_shard(shard: pa.Table) -> Columns:
            records = unpack_all(shard, kind)
            matched = records[predicate(records)]
            return pack(
                matched["chunk"], to_records(_HIT_DTYPE, number=matched["number"])
            )

        return map_groups(requests.groupBy("route"), process_shard, PARCEL_SCHEMA)

    def _ask(
        self, rows: pa.Table, shards: np.ndarray, kind: np.dtype, **fields
    ) -> Columns:
        order = stable_argsort(shards)
        fields = {name: values[order] for name, values in fields.items()}
        origin = {"chunk": rows["chunk"][0].as_py(), "number": np.arange(len(order))}
        return pack(shards[order], to_records(kind, **origin, **fields))


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum() > 0


def _remove_words(
    words: Words, remove_mask: np.ndarray, has_text: pa.ChunkedArray
) -> Columns:
    """Remove the masked words and return the texts, word counts and maximal removed spans."""
    row_idx = row_indices(words.offsets)
    runs = run_offsets(remove_mask, row_idx)
    is_removed = remove_mask[runs[:-1]]
    starts = runs[:-1][is_removed]
    ends = runs[1:][is_removed]
    row_idx = row_idx[starts]
    span_offsets = np.searchsorted(starts, words.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[row_idx], ends - starts], ["first_word", "n_words"]
    )

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.bounds[row_idx + 1]
    )
    segment_lengths = np.diff(
        [0, *np.column_stack([byte_starts, byte_ends]).ravel(), words.bounds[-1]]
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[words.bounds[:-1]] = False
    offsets = lengths_to_offsets(
        np.diff(words.bounds) - 1 - row_sums(byte_ends - byte_starts, span_offsets)
    )
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        words.data[: len(keep_mask)][keep_mask]
    )
    texts = pa.LargeStringArray.from_buffers(len(words.counts), *buffers)
    return {
        "text": pc.if_else(has_text, texts, None),
        "n_words": words.counts,
        "n_removed": row_sums(ends - starts, span_offsets),
        "repeats": lists(span_offsets, spans),
    }
