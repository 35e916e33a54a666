"""Approximate nearest neighbour search by inner product, using an adaptively scanned IVF index.

Each vector is assigned to the inverted list of its nearest centroid, and each query probes its
nearest lists. Lists are partitioned into cells. A cell is split into parts if it has too many
vectors and into lanes if it has too many queries, so each task processes a bounded block of both
regardless of data skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from creaseline.llm.arrays import (
    lengths_to_offsets,
    positions_in_row,
    row_indices,
    run_offsets,
)
from creaseline.llm.batches import (
    Columns,
    ArrowData,
    lists,
    map_cogroups,
    map_slices,
    numbers,
)
from creaseline.llm.row_keys import salt_hot_keys
from creaseline.llm.vector_scan import TopKAccumulator, Scan, normalize_vectors
from creaseline.operators.relational import aggregate
from creaseline.sources.scratch import materialize

# Vector components per task, for each of the query side and the indexed side.
BLOCK_VALUES = 2**21

_CALIBRATION_QUERIES = 400
_K_MEANS_STEPS = 8
_PROBES_PER_SLICE = 2**19
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to valid rows and add a `key` that balances blocks even when ids are duplicated."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        is_finite & exists(vector, lambda value: value != 0) & isnotnull("vec_id")
    )
    valid_vectors = vectors.filter(is_valid).select(
        col("vec_id").cast("long"), "embedding"
    )
    keyed = valid_vectors.withColumn("key", xxhash64("vec_id", "embedding"))
    return salt_hot_keys(keyed, id_column="vec_id")


def _flatten_list_column(rows: ArrowData, name: str) -> tuple[np.ndarray, np.ndarray]:
    column = pa.chunked_array(rows[name]).combine_chunks()
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def _to_padded_matrix(rows: ArrowData, dimensions: int) -> np.ndarray:
    """Return the embeddings as a double-precision matrix, zero-padding shorter ones."""
    values, offsets = _flatten_list_column(rows, "embedding")
    matrix = np.zeros((len(rows), dimensions))
    matrix[row_indices(offsets), positions_in_row(offsets)] = values
    return matrix


def _spherical_k_means(points: np.ndarray, count: int) -> np.ndarray:
    points = points.astype(np.float32)
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:count]]
    for _ in range(_K_MEANS_STEPS):
        sums = np.zeros_like(centroids)
        for block in np.array_split(
            points, 1 + len(points) * count // _PROBES_PER_SLICE
        ):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])[0]
    return centroids.astype(np.float64)


@dataclass(frozen=True, eq=False)
class _IvfIndex:
    """An IVF index: `centroids`, the `probes` needed for `k` neighbours, and number of `cells`."""

    centroids: np.ndarray
    probes: int
    k: int
    cells: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, rows: int, num_cells: int, k: int, recall: float
    ) -> _IvfIndex:
        """Fit centroids on half the sample and tune the probe count for `recall` on the rest."""
        num_lists = max(1, min(math.isqrt(rows), len(sample) // 32))
        centroids = _spherical_k_means(normalize_vectors(sample[0::2])[0], num_lists)
        held_out = sample[1::2] / np.abs(sample).max()
        num_probes = len(centroids)
        if len(held_out) > 2 * k:
            centroid_scores = held_out @ centroids.T
            products = held_out[:_CALIBRATION_QUERIES] @ held_out.T
            np.fill_diagonal(products, -np.inf)
            neighbour_lists = centroid_scores.argmax(axis=1)[
                np.argpartition(-products, k, axis=1)[:, :k]
            ]
            probe_ranks = np.argsort(
                np.argsort(-centroid_scores[:_CALIBRATION_QUERIES], axis=1), axis=1
            )
            num_probes = 1 + math.ceil(
                np.quantile(
                    np.take_along_axis(probe_ranks, neighbour_lists, axis=1), recall
                )
            )
        return cls(centroids, num_probes, k, min(num_cells, len(centroids)))

    def _visits(self, sizes: np.ndarray | None, batch: pa.RecordBatch) -> Columns:
        unit_vectors, _ = normalize_vectors(
            _to_padded_matrix(batch, self.centroids.shape[1])
        )
        nearest = np.argsort(-unit_vectors @ self.centroids.T, axis=1)
        probe_mask = np.zeros(nearest.shape, bool)
        probe_mask[:, : 1 if sizes is None else self.probes] = True
        if sizes is not None:
            probe_mask[:, 1:] |= sizes[nearest[:, :-1]].cumsum(axis=1) <= self.k
        rows = np.nonzero(probe_mask)[0]
        list_ids = nearest[probe_mask]
        list_ids = list_ids[np.lexsort((list_ids % self.cells, rows))]
        offsets = run_offsets(rows, list_ids % self.cells)
        routed = batch.take(rows[offsets[:-1]])
        return {
            "cell": list_ids[offsets[:-1]] % self.cells,
            "lists": lists(offsets, list_ids),
            "key": routed["key"],
            "vec_id": routed["vec_id"],
            "embedding": routed["embedding"],
        }

    def route(self, vectors: DataFrame, sizes: np.ndarray | None = None) -> DataFrame:
        """Return one row per vector and destination `cell`, with its `lists` in that cell.

        By default, a vector is routed to its nearest list. If list `sizes` are given, it is routed
        as a query to the lists it probes, plus more until they hold enough vectors to answer it.
        """
        embedding_type = vectors.schema["embedding"].dataType.simpleString()
        schema = f"cell long, lists array<int>, key long, vec_id long, embedding {embedding_type}"
        rows_per_slice = _PROBES_PER_SLICE // len(self.centroids)
        return map_slices(vectors, partial(self._visits, sizes), schema, rows_per_slice)


def _search_block(scan: Scan, k: int, asking: pa.Table, filed: pa.Table) -> Columns:
    """Return the top k in a vector block (`filed`) for each query in a query block (`asking`)."""
    asking, filed = asking.sort_by("vec_id"), filed.sort_by("vec_id")
    queries, candidates = (
        scan.prepare(
            numbers(table, "vec_id"), _to_padded_matrix(table, len(scan.rotation))
        )
        for table in (asking, filed)
    )
    (probed_lists, offsets), (assigned_lists, _) = _flatten_list_column(
        asking, "lists"
    ), _flatten_list_column(filed, "lists")
    query_indices = row_indices(offsets)
    top_k = TopKAccumulator(queries, k, scan)
    for list_id in np.unique(assigned_lists):
        top_k.offer(
            query_indices[probed_lists == list_id],
            candidates[assigned_lists == list_id],
        )
    rows, cols = np.nonzero(top_k.scores > -np.inf)
    return {
        "query_id": queries.ids[rows],
        "vec_id": top_k.ids[rows, cols],
        "score": top_k.scores[rows, cols],
    }


def _replicate_to_blocks(
    rows: DataFrame, grid_shape: DataFrame, split_axis: str, replica_axis: str
) -> DataFrame:
    """Partition a cell's rows along one axis of its block grid and replicate along the other."""
    split_index = pmod("key", col(f"{split_axis}s"))
    replica_index = explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
    return rows.join(grid_shape, "cell").select(
        *rows.columns, split_index.alias(split_axis), replica_index.alias(replica_axis)
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    significance: float = 0.005,
    max_sample: int = 20_000,
    block_values: int = BLOCK_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Return up to `k` rows of `query_id`, `rank` (1-based), `vec_id` and `score` per query.

    Both DataFrames need `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product of the original vectors in double precision. Ties go to the smaller id, and a query
    never matches its own id. The centroids and the probe count needed for `recall` are fitted on a
    hash-based sample of at most `max_sample` vectors. Every vector is indexed.

    Rows are skipped if the id is null, or the vector is null, empty or zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows that share an id are deduplicated
    by their best score. If either side has no valid rows, the result is empty.
    """
    spark = vectors.sparkSession
    vectors, queries = _prepare_vectors(vectors), _prepare_vectors(queries)
    (num_vectors, vector_dim), (num_queries, query_dim) = (
        df.agg(F.count("*"), F.max(size("embedding"))).first()
        for df in (vectors, queries)
    )
    matches = spark.createDataFrame([], _RESULT_SCHEMA)
    if num_vectors and num_queries:
        dimensions = max(vector_dim, query_dim)
        block_rows = max(1, block_values // dimensions)
        sample = vectors.orderBy(xxhash64(lit(seed), "vec_id", "embedding")).limit(
            max_sample
        )
        num_cells = max(
            spark.sparkContext.defaultParallelism, math.ceil(num_vectors / block_rows)
        )
        index = _IvfIndex.fit(
            _to_padded_matrix(sample.toArrow(), dimensions),
            num_vectors,
            num_cells,
            k,
            recall,
        )
        routed_vectors = materialize(index.route(vectors))
        list_counts = (
            routed_vectors.groupBy(col("lists")[0])
            .agg(count_distinct("vec_id"))
            .toArrow()
        )
        sizes = np.bincount(
            list_counts[0].to_numpy(), list_counts[1].to_numpy(), len(index.centroids)
        )
        routed_queries = materialize(index.route(queries, sizes))

        num_blocks = ceil(F.count("*") / block_rows)
        # Safe to broadcast: one row per cell, and the sample size bounds the number of cells.
        grid_shape = broadcast(
            aggregate(routed_vectors, ["cell"], parts=num_blocks).join(
                aggregate(routed_queries, ["cell"], lanes=num_blocks), "cell"
            )
        )
        matches = map_cogroups(
            _replicate_to_blocks(routed_queries, grid_shape, "lane", "part").groupBy(
                "cell", "part", "lane"
            ),
            _replicate_to_blocks(routed_vectors, grid_shape, "part", "lane").groupBy(
                "cell", "part", "lane"
            ),
            partial(_search_block, Scan.random(dimensions, significance, seed), k),
            _RESULT_SCHEMA,
        )
    best_scores = aggregate(matches, ["query_id", "vec_id"], score=F.max("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
