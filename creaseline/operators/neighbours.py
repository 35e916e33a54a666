"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs.

Nearby points on a Z-order curve give each point a search radius guaranteed to contain its
nearest neighbours. Each point is then compared only with points in the grid cells that this radius
overlaps, on a grid whose cells are about as wide as the radius: fine where points are dense and
coarse where they are sparse. A coarse cell can still cover a dense region, so oversized cells are
split into partitions, and their few query points are replicated to each partition.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, alias_columns
from creaseline.sources.scratch import checkpoint_with_metrics

GRID_AXES = ("x", "y", "z")
PARTITION_KEY = ["level", *GRID_AXES, "part"]
# Grid cells are 2^-level wide. At the finest level, three axes use nearly all the bits of a long.
MAX_GRID_LEVEL = 20
# Upper bound on the average number of points per partition of a grid cell.
POINTS_PER_PARTITION = 500
# Added to every radius so that floating-point error cannot exclude a neighbour.
_EPSILON = 1e-12


def _euclidean_distance(one: Column, other: Column, features: Sequence[str]) -> Column:
    diffs = [one[name] - other[name] for name in features]
    return sqrt(reduce(operator.add, [diff * diff for diff in diffs]))


def _z_order() -> Column:
    """Compute the Z-order value by interleaving the bits of the three grid coordinates."""
    bits = [
        f"shiftleft(floor({axis} * {2**MAX_GRID_LEVEL - 1}) & {1 << bit}, {2 * bit + offset})"
        for offset, axis in enumerate(GRID_AXES)
        for bit in range(MAX_GRID_LEVEL)
    ]
    return expr(" | ".join(bits))


def _with_radius(points: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add a search `radius` covering at least k other points, and the corresponding grid `level`."""
    partitioned = (
        points.withColumn("curve", _z_order())
        .repartitionByRange("curve")
        .withColumn("stretch", spark_partition_id())
    )
    window = Window.partitionBy("stretch").orderBy("curve").rowsBetween(-2 * k, 2 * k)
    distances = transform(
        "beside", lambda other: _euclidean_distance(col("point"), other, features)
    )
    # Index 0 is the point itself. The radius is infinite if the partition has fewer than k others.
    radius = coalesce(get(sort_array(distances), k), lit(float("inf"))) + _EPSILON
    level = ceil(-log2(least("radius", lit(1.0))))
    return (
        partitioned.withColumn("beside", collect_list("point").over(window))
        .select(*points.columns, radius.alias("radius"))
        .withColumn("level", least(level, lit(MAX_GRID_LEVEL)).cast("int"))
    )


def _cell_index(coordinate: Column) -> Column:
    clamped = greatest(least(coordinate, lit(1.0)), lit(0.0))
    return floor(clamped * F.pow(lit(2.0), "level"))


def _cell_visits(points: DataFrame, levels: list[int]) -> tuple[DataFrame, DataFrame]:
    """Map distinct query points to each `PARTITION_KEY` in range, and candidates to their own."""
    queries = points.filter(col("copy") == 1)
    for axis in GRID_AXES:
        low = _cell_index(col(axis) - col("radius"))
        high = _cell_index(col(axis) + col("radius"))
        queries = queries.withColumn(axis, explode(sequence(low, high)))
    candidates = points.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).select(
        "level",
        *alias_columns({axis: _cell_index(col(axis)) for axis in GRID_AXES}),
        *alias_columns({"neighbour": "name", "other": "point"}),
    )
    cell_key = ["level", *GRID_AXES]
    partition_counts = aggregate(
        candidates, cell_key, parts=ceil(F.count("*") / POINTS_PER_PARTITION)
    )
    skewed_cells = Lookup(partition_counts.filter("parts > 1"), cell_key)
    num_partitions = coalesce("parts", lit(1))
    partition_ids = explode(sequence(lit(0), num_partitions - 1))
    return (
        skewed_cells.join(queries, "left")
        .withColumn("part", partition_ids)
        .drop("parts"),
        skewed_cells.join(candidates, "left").withColumn(
            "part", pmod(xxhash64("neighbour"), num_partitions)
        ),
    )


def _find_neighbours_in_radius(
    points: DataFrame, levels: list[int], features: Sequence[str]
) -> DataFrame:
    """Return every `neighbour` within the radius of each distinct `point`, with its `distance`."""
    queries, candidates = _cell_visits(points, levels)
    distance = _euclidean_distance(col("point"), col("other"), features)
    return (
        queries.join(candidates, PARTITION_KEY)
        .filter(distance <= col("radius"))
        .select("point", "neighbour", distance.alias("distance"))
    )


def _top_k_per_point(
    rows: DataFrame, order_by: Sequence[str], count: int, number: str
) -> DataFrame:
    """Keep and number the top `count` rows per point. Tasks drop excess rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("point").orderBy(*order_by))
    return rows.withColumn(number, row_number).filter(col(number) <= count)


def nearest_neighbours(
    rows: DataFrame, key: str, features: Sequence[str], axes: Sequence[Column], k: int
) -> DataFrame:
    """Find the k nearest neighbours per `key`: `position`, `neighbour` and Euclidean `distance`.

    `axes` are three grid coordinates in [0, 1]. The difference between two rows on any axis must
    not exceed their distance. `rows` is read twice, so materialize it if it is expensive.
    """
    grid_cols = dict(zip(GRID_AXES, axes, strict=True))
    all_points = rows.select(
        alias_columns({"name": key, "point": struct(*features), **grid_cols})
    )
    # Rows at the same point are interchangeable as neighbours, so only k + 1 of them are needed.
    points, metrics = checkpoint_with_metrics(
        _with_radius(
            _top_k_per_point(all_points, ["name"], k + 1, "copy"), features, k
        ),
        levels=collect_set("level"),
    )
    candidates = _find_neighbours_in_radius(
        points, sorted(metrics["levels"] or []), features
    )
    nearest_by_point = aggregate(
        _top_k_per_point(candidates, ["distance", "neighbour"], k + 1, "nearness"),
        ["point"],
        nearest=sort_array(collect_list(struct("distance", "neighbour"))),
    )
    neighbours = F.slice(
        F.filter("nearest", lambda entry: entry["neighbour"] != col("name")), 1, k
    )
    return (
        Lookup(nearest_by_point, ["point"])
        .join(all_points, "inner")
        .select("name", posexplode(neighbours))
        .select("name", col("pos") + 1, "col.neighbour", "col.distance")
        .toDF(key, "position", "neighbour", "distance")
    )
