"""NumPy helpers for hashing and for ragged arrays stored as flat values with row offsets."""

from __future__ import annotations

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate `count` deterministic pseudo-random odd multipliers from `seed`."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
            * GOLDEN_GAMMA
        )
        | 1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def lag_within_rows(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return each value's predecessor in its row, or `fill_value` at the start of a row."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = fill_value
    return shifted


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs in which all of the equal-length columns are constant."""
    is_run_boundary = np.ones(len(columns[0]) + 1, bool)
    is_run_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_boundary)


def kept(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices selected by `mask` and the row offsets after filtering."""
    indices = np.flatnonzero(mask)
    return indices, np.searchsorted(indices, offsets)


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each row and the new row offsets."""
    values = values.copy()
    for row in np.split(values, offsets[1:-1]):
        row.sort()
    run_starts = run_offsets(values, row_indices(offsets))[:-1]
    return values[run_starts], np.searchsorted(run_starts, offsets)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, using radix sort for small values."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


class Groups:
    """Sort-based group-by over an array of keys, with groups in ascending key order."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._offsets = run_offsets(keys[self._order])
        self.sizes = np.diff(self._offsets)
        self.examples = self._order[self._offsets[:-1]]
        self.keys = keys[self.examples]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-element `values` to one result per group with `ufunc`."""
        return ufunc.reduceat(values[self._order], self._offsets[:-1])

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value back to its elements, in their original order."""
        values = np.empty(len(self._order), group_values.dtype)
        values[self._order] = np.repeat(group_values, self.sizes)
        return values
