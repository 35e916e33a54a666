"""Ridge regression on two crossed factors, each with too many levels for one machine.

The model is `value = a[row] + b[column]`. Given the row effects, the column effects have a closed
form, so they are eliminated from the normal equations. The reduced system is solved with the
preconditioned conjugate gradient variant of Chronopoulos and Gear (1989), which needs one pass
per iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from creaseline.operators.links import partition_edges, index_nodes, propagate
from creaseline.operators.relational import aggregate, alias_columns, union_all
from creaseline.sources.scratch import cached, checkpoint, checkpoint_with_metrics

MAX_ITERATIONS = 1000


def _solve_conjugate_gradient(
    initial_df: DataFrame,
    apply_coupling: Callable[[DataFrame, Column], DataFrame],
    residual_tolerance: float,
) -> DataFrame:
    """Solve (diagonal - coupling) * effect = residual and return `initial_df` with `effect` added.

    `apply_coupling(state_df, vector)` adds the coupling matrix-vector product as `received`.
    """
    residual = col("residual")
    preconditioned = residual / col("diagonal")
    product = residual - col("received")
    metric_exprs = {
        "energy": F.sum(residual * preconditioned),
        "curvature": F.sum(product * preconditioned),
        "largest": F.max(F.abs(residual)),
    }
    state_df = initial_df.withColumns(
        dict.fromkeys(["effect", "direction", "image"], lit(0.0))
    )
    prev_gamma, step_size = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        state_df, metrics = checkpoint_with_metrics(
            apply_coupling(state_df, preconditioned), **metric_exprs
        )
        if (metrics["largest"] or 0) <= residual_tolerance:
            return state_df.select(*initial_df.columns, "effect")
        gamma = metrics["energy"]
        beta, prev_gamma = gamma / prev_gamma, gamma
        step_size = gamma / (metrics["curvature"] - beta * gamma / step_size)
        direction = preconditioned + beta * col("direction")
        direction_product = product + beta * col("image")
        updates = {
            "direction": direction,
            "image": direction_product,
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * direction_product,
        }
        state_df = state_df.withColumns(updates).drop("received")
    raise ArithmeticError(f"The effects did not settle in {MAX_ITERATIONS} steps")


def _build_factor_levels(cells: DataFrame, factor: str, penalty: float) -> DataFrame:
    """Return a factor's levels with their diagonal and right-hand side in the normal equations."""
    levels = aggregate(
        cells,
        [col(factor).alias("node")],
        diagonal=F.sum("observations") + penalty,
        excess=F.sum("excess"),
        links=count("*"),
    )
    return checkpoint(index_nodes(levels))


def fit_crossed_effects(
    cells: DataFrame,
    row_factor: str,
    column_factor: str,
    penalty: float,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Fit an `effect` per `factor` and `level`, minimising squared error plus an L2 penalty.

    `cells` has one row per observed pair of levels, with its number of `observations` and the sum
    of their values as `excess`; it is read several times. Every effect is within `tolerance` of
    the exact solution, because the error is bounded by the largest residual divided by `penalty`.
    """
    levels = {
        factor: _build_factor_levels(cells, factor, penalty)
        for factor in (row_factor, column_factor)
    }
    row_levels = levels[row_factor].drop("node")
    column_levels = levels[column_factor].drop("node")

    def build_edges(source: str, target: str) -> DataFrame:
        edges = cells.select(
            alias_columns(
                {"source": source, "target": target, "weight": "observations"}
            )
        )
        return partition_edges(edges, levels[source], levels[target])

    excess = col("excess")
    received = col("received")
    diagonal = col("diagonal")
    with cached(build_edges(row_factor, column_factor)) as forward_edges, cached(
        build_edges(column_factor, row_factor)
    ) as reverse_edges:

        def apply_coupling(state_df: DataFrame, vector: Column) -> DataFrame:
            column_sums = propagate(forward_edges, state_df, vector, column_levels)
            return propagate(reverse_edges, column_sums, received / diagonal, state_df)

        initial_df = propagate(
            reverse_edges, column_levels, excess / diagonal, row_levels
        ).select("id", "shards", "diagonal", (excess - received).alias("residual"))
        row_effects = _solve_conjugate_gradient(
            initial_df, apply_coupling, tolerance * penalty
        )
        row_contributions = checkpoint(
            propagate(forward_edges, row_effects, col("effect"), column_levels)
        )
        column_effects = row_contributions.withColumn(
            "effect", (excess - received) / diagonal
        )

    return union_all(
        effects_df.join(levels[factor].select("id", "node"), "id").select(
            alias_columns({"factor": lit(factor), "level": "node", "effect": "effect"})
        )
        for factor, effects_df in [
            (row_factor, row_effects),
            (column_factor, column_effects),
        ]
    )
