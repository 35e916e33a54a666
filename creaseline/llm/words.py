"""Vectorized word tokenization and hashing. A word is a run of non-whitespace bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creaseline.llm.arrays import GOLDEN_GAMMA, mix64, odd_constants, positions_in_row

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = ord(" ")
_LONG_WORD_BYTES = 64
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a large binary array that has no nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def space_prefixed_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each text with a space and return the UTF-8 bytes and offsets. Nulls count as empty."""
    binary_type = pa.large_binary()
    texts = texts.cast(binary_type).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty = pa.scalar(b"", binary_type)
    space = pa.scalar(b" ", binary_type)
    return flat_bytes(pc.binary_join_element_wise(empty, texts, space))


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute 64-bit word hashes eight bytes at a time, vectorized across all words."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefixes = uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes ^ (lengths.view(np.uint64) * GOLDEN_GAMMA))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        if not len(pending):
            break
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] :][: lengths[word_idx]]
        )
    return hashes


class Words:
    """A batch of texts tokenized into words, in order. `lower` lowercases ASCII letters only.

    Word i is `data[starts[i]:ends[i]]` and has the 64-bit hash `hashes[i]`, which operators use to
    compare words. Text t spans words `offsets[t]` to `offsets[t + 1]` and bytes `bounds[t] + 1` to
    `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        data, self.bounds = space_prefixed_bytes(texts)
        data = np.concatenate([data, np.full(8, SPACE, np.uint8)])
        if lower:
            data += (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
        is_whitespace = (data == SPACE) | (data - ord("\t") < 5)
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.data = data
        self.starts = word_boundaries[0::2] + 1
        self.ends = word_boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self.hashes = _hash_words(data, self.starts, self.ends - self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.counts, self.counts) - positions_in_row(self.offsets)

    def window_hashes(
        self, window_starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the `length` consecutive words beginning at each index in `window_starts`."""
        weighted_sum = np.zeros(len(window_starts), np.uint64)
        for offset, multiplier in enumerate(odd_constants(length, seed)):
            weighted_sum += self.hashes[offset:].take(window_starts) * multiplier
        return mix64(weighted_sum)
