"""A double-array trie (Aoe, 1989) with vectorized matching from many text positions at once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True, eq=False)
class DoubleArrayTrie:
    """A trie where node s transitions on byte b to t = `base[s] + b` if `check[t] == s`.

    The root is node 0. `value[t]` is the value of the key ending at node t, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys with non-negative values."""
        children = defaultdict(set)
        for key in entries:
            for length in range(len(key)):
                children[key[:length]].add(key[length])

        nodes, bases = {b"": 0}, {}
        occupied = bytearray(b"\1" * _ALPHABET_SIZE + b"\0" * 2 * _ALPHABET_SIZE)
        first_free = end = _ALPHABET_SIZE
        for prefix in sorted(children):
            labels = sorted(children[prefix])
            first_free = occupied.find(0, first_free)
            # A single child takes the first free slot. For several, search near the end, where they fit.
            slot = (
                first_free
                if len(labels) == 1
                else occupied.find(0, end - _ALPHABET_SIZE)
            )
            while any(occupied[slot - labels[0] + label] for label in labels):
                slot = occupied.find(0, slot + 1)
            base = bases[nodes[prefix]] = slot - labels[0]
            for label in labels:
                nodes[prefix + bytes([label])] = base + label
                occupied[base + label] = 1
            end = max(end, base + labels[-1] + 1)
            occupied.extend(bytes(end + 2 * _ALPHABET_SIZE - len(occupied)))

        trie = cls(*(np.full(len(occupied), fill, np.int32) for fill in (0, -1, -1)))
        trie.base[list(bases)] = list(bases.values())
        trie.check[list(nodes.values())[1:]] = [
            nodes[prefix[:-1]] for prefix in nodes if prefix
        ]
        trie.value[[nodes[key] for key in entries]] = list(entries.values())
        return trie

    def matches(
        self, data: np.ndarray, starts: np.ndarray, is_end: np.ndarray
    ) -> np.ndarray:
        """Find all keys beginning at any of `starts`. Returns three rows: starts, ends and values.

        Matches never cross a boundary marked in `is_end`, which must also mark the end of the data.
        """
        results = [np.empty((3, 0), np.int32)]
        positions = starts.astype(np.int32)
        nodes = np.zeros(len(starts), np.int32)
        length = 0
        while len(positions):
            next_nodes = self.base.take(nodes) + data.take(positions)
            valid_idx = np.flatnonzero(self.check.take(next_nodes) == nodes)
            positions = positions[valid_idx] + 1
            nodes = next_nodes[valid_idx]
            length = length + 1
            values = self.value.take(nodes)
            match_idx = np.flatnonzero(values >= 0)
            results.append(
                np.stack(
                    [
                        positions[match_idx] - length,
                        positions[match_idx],
                        values[match_idx],
                    ]
                )
            )
            active_idx = np.flatnonzero(~is_end.take(positions))
            positions = positions[active_idx]
            nodes = nodes[active_idx]
        return np.hstack(results)
