"""Shingle sets, their MinHash signatures, and the sequential test that compares two signatures."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from creaseline.llm.arrays import kept, odd_constants, positions_in_row, unique_per_row
from creaseline.llm.words import Words

NUM_HASHES = 256
HASH_BATCH_SIZE = 32
# Signatures keep one byte per minimum, so values from unrelated sets collide at this rate.
_COLLISION_PROBABILITY = 1 / 256


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, with offsets.

    A text shorter than `shingle_size` words becomes a single shingle.
    """
    words = Words(texts, lower=True)
    remaining_words = words.remaining()
    starts, offsets = kept(
        (remaining_words >= shingle_size) | (positions_in_row(words.offsets) == 0),
        words.offsets,
    )
    lengths = np.minimum(remaining_words[starts], shingle_size)
    hashes = np.empty(len(starts), np.uint64)
    for size in np.flatnonzero(np.bincount(lengths)):
        hashes[lengths == size] = words.window_hashes(starts[lengths == size], size)
    return unique_per_row(hashes, offsets)


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a MinHash signature of `NUM_HASHES` bytes for each set, one byte per permutation."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    values = shingles.astype(np.uint32) | 1
    permuted = np.empty_like(values)
    mix_constant, *multipliers = odd_constants(NUM_HASHES + 1, seed=2).astype(np.uint32)
    minima = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    signatures = np.zeros((len(is_nonempty), NUM_HASHES), np.uint8)
    signatures[is_nonempty] = (np.array(minima).T * mix_constant) >> 24
    return signatures


def _min_required_matches(
    num_compared: int, threshold: float, miss_probability: float
) -> int:
    """Return the fewest matches at which P(similarity >= threshold) exceeds `miss_probability`.

    Assumes a uniform prior on similarity.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    matches = np.arange(num_compared + 1)[:, None]
    log_likelihood = matches * np.log(match_prob) + (num_compared - matches) * np.log1p(
        -match_prob
    )
    posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    tail_prob = posterior[:, similarity >= threshold].sum(axis=1) / posterior.sum(
        axis=1
    )
    return min(int((tail_prob <= miss_probability).sum()), num_compared)


@dataclass(frozen=True)
class SimilarityTest:
    """LSH banding, Bayesian pruning (Satuluri and Parthasarathy, 2012) and exact Jaccard checks."""

    threshold: Fraction
    band_width: int
    needed: tuple[int, ...]

    @classmethod
    def tuned(cls, threshold: float, miss_probability: float) -> SimilarityTest:
        """Choose the widest bands and strictest pruning that each stay within `miss_probability`."""
        if not (0 < threshold <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )
        valid_widths = [
            width
            for width in range(1, 9)
            if (1 - threshold**width) ** (NUM_HASHES // width) <= miss_probability
        ]
        hash_counts = range(HASH_BATCH_SIZE, NUM_HASHES + 1, HASH_BATCH_SIZE)
        min_matches = [
            _min_required_matches(count, threshold, miss_probability / len(hash_counts))
            for count in hash_counts
        ]
        return cls(
            Fraction(str(threshold)), max(valid_widths, default=1), tuple(min_matches)
        )

    @property
    def bands(self) -> int:
        return NUM_HASHES // self.band_width

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band of each signature into a uint64 key."""
        keys = np.zeros((len(signatures), self.bands, 8), np.uint8)
        band_bytes = signatures[:, : self.bands * self.band_width]
        keys[:, :, : self.band_width] = band_bytes.reshape(
            len(signatures), self.bands, self.band_width
        )
        return keys.view(np.uint64)[:, :, 0]

    def survivors(
        self, signatures: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` that may be similar to the query signature, best match first.

        Signatures are compared one batch of hashes at a time, and a candidate is pruned as soon as
        its posterior probability of reaching the threshold is negligible.
        """
        matches = np.zeros(len(candidates), np.int64)
        for start, min_matches in zip(
            range(0, NUM_HASHES, HASH_BATCH_SIZE), self.needed, strict=True
        ):
            if not len(candidates):
                break
            batch = signatures[:, start : start + HASH_BATCH_SIZE]
            matches += (batch[candidates] == batch[query_index]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check if two sorted, non-empty sets meet the Jaccard threshold, using integer math."""
        intersection_size = int(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
