"""Top-k vector search within one task, using adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance in the first m of D dimensions follows
Beta(m/2, (D-m)/2). A hypothesis test prunes any candidate whose partial distance is too large for
the query's top k, so its remaining dimensions are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from creaseline.llm.arrays import positions_in_row, run_offsets

SEGMENT_SIZE = 256
_NO_ID = np.iinfo(np.int64).max


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms of non-zero vectors, rescaling to avoid overflow and underflow."""
    scale = np.abs(vectors).max(axis=1, initial=0)
    scaled = vectors / scale[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    return scaled / norms[:, None], norms * scale


def _beta_quantile(a: float, b: float, probability: float) -> float:
    grid = (np.arange(20_000) + 0.5) / 20_000
    log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
    cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
    return float(
        grid[np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])]
    )


@dataclass(frozen=True, eq=False)
class Vectors:
    """Ids, original vectors, their norms, and the rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]

    def __getitem__(self, rows: np.ndarray) -> Vectors:
        blocks = [block[rows] for block in self.blocks]
        return Vectors(self.ids[rows], self.originals[rows], self.lengths[rows], blocks)


@dataclass(frozen=True, eq=False)
class Scan:
    """A rotation matrix, column block boundaries, and the maximum distance fraction at each one."""

    rotation: np.ndarray
    ends: list[int]
    limits: list[float]

    @classmethod
    def random(cls, dimensions: int, significance: float, seed: int) -> Scan:
        """Build a scan where each test prunes a borderline neighbour with probability `significance`."""
        gaussian = np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        ends = [*range(32, dimensions, max(16, dimensions // 16))] or [
            max(dimensions // 2, 1)
        ]
        beta_params = [(end / 2, max(dimensions - end, 1e-9) / 2) for end in ends]
        limits = [
            _beta_quantile(a, b, 1 - significance) if b >= 1 else 1.0
            for a, b in beta_params
        ]
        return cls(np.linalg.qr(gaussian)[0], ends, [*limits, 1.0])

    def prepare(self, ids: np.ndarray, vectors: np.ndarray) -> Vectors:
        unit_vectors, norms = normalize_vectors(vectors)
        rotated = (unit_vectors @ self.rotation).astype(np.float32)
        blocks = [block.copy() for block in np.hsplit(rotated, self.ends)]
        return Vectors(ids, vectors, norms, blocks)

    def survivors(
        self, queries: Vectors, candidates: Vectors, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, candidate) indices whose inner product may reach the query's minimum score."""
        # The squared distance between unit vectors at which the inner product equals the minimum score.
        with np.errstate(over="ignore"):
            cosine = np.outer(min_scores / queries.lengths, 1 / candidates.lengths)
        radius = (2.0001 - 2 * np.clip(cosine, -1e9, 2)).astype(np.float32)

        q_block = queries.blocks[0]
        c_block = candidates.blocks[0]
        partial_dist = (
            _squared_norms(q_block)[:, None]
            + _squared_norms(c_block)
            - 2 * q_block @ c_block.T
        )
        pairs = np.flatnonzero(partial_dist <= self.limits[0] * radius)
        rows, columns = np.divmod(pairs, len(c_block))
        partial_dist = partial_dist.take(pairs)
        radius = radius.take(pairs)
        remaining_blocks = zip(
            queries.blocks[1:], candidates.blocks[1:], self.limits[1:], strict=True
        )
        for q_block, c_block, limit in remaining_blocks:
            partial_dist += _squared_norms(
                q_block.take(rows, axis=0) - c_block.take(columns, axis=0)
            )
            active_idx = np.flatnonzero(partial_dist <= limit * radius)
            rows = rows[active_idx]
            columns = columns[active_idx]
            partial_dist = partial_dist[active_idx]
            radius = radius[active_idx]
        return rows, columns


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


class TopKAccumulator:
    """Tracks each query's top k distinct ids by their highest score. Ties go to the smaller id."""

    def __init__(self, queries: Vectors, k: int, scan: Scan):
        self._queries, self._scan = queries, scan
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full(self.scores.shape, _NO_ID)

    def offer(self, query_idx: np.ndarray, candidates: Vectors) -> None:
        """Scan `candidates` for the given queries, tightening the pruning thresholds after each segment."""
        for batch_start in range(0, len(query_idx), SEGMENT_SIZE):
            batch_idx = query_idx[batch_start : batch_start + SEGMENT_SIZE]
            queries = self._queries[batch_idx]
            for segment_start in range(0, len(candidates.ids), SEGMENT_SIZE):
                segment = candidates[segment_start : segment_start + SEGMENT_SIZE]
                rows, columns = self._scan.survivors(
                    queries, segment, self.scores[batch_idx, -1]
                )
                not_self_match = queries.ids[rows] != segment.ids[columns]
                rows = rows[not_self_match]
                columns = columns[not_self_match]
                # Sum in a fixed order so identical vectors get identical scores wherever they are scanned.
                scores = np.zeros(len(rows))
                for q_values, c_values in zip(
                    queries.originals.T, segment.originals.T, strict=True
                ):
                    scores += q_values[rows] * c_values[columns]
                self._admit(batch_idx[rows], segment.ids[columns], scores)

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_rows = np.unique(rows)
        k = self.scores.shape[1]
        rows = np.concatenate([np.repeat(affected_rows, k), rows])
        ids = np.concatenate([self.ids[affected_rows].ravel(), ids])
        scores = np.concatenate([self.scores[affected_rows].ravel(), scores])
        by_id = np.lexsort((-scores, ids, rows))
        best_per_id = by_id[run_offsets(rows[by_id], ids[by_id])[:-1]]
        order = best_per_id[np.lexsort((-scores[best_per_id], rows[best_per_id]))]
        ranks = positions_in_row(run_offsets(rows[order]))
        order, ranks = order[ranks < k], ranks[ranks < k]
        self.ids[rows[order], ranks], self.scores[rows[order], ranks] = (
            ids[order],
            scores[order],
        )
