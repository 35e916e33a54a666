"""Run expectancy: expected remaining first-innings runs by over and wickets down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from creaseline.functions.laws import OVERS_PER_INNINGS
from creaseline.operators.relational import aggregate, explode_roles, alias_columns
from creaseline.schemas import OVER_KEY
from creaseline.silver.records import aggregate_scoring, with_running_score
from creaseline.sources.scratch import checkpoint


def _state(over: Column, wickets_down: Column) -> Column:
    return struct(over.alias("over"), wickets_down.alias("wickets_down"))


def _count_transitions(deliveries: DataFrame) -> DataFrame:
    """Count the one-over transitions from each `state` to each `next` state and sum their runs."""
    is_eligible = (col("inning") == 1) & col("over").between(0, OVERS_PER_INNINGS)
    overs = with_running_score(
        aggregate_scoring(deliveries.filter(is_eligible), OVER_KEY), "over"
    )
    over = col("over")
    wickets_after = col("wickets_down")
    wickets_before = wickets_after - col("wickets")
    transition = {
        "state": _state(over, wickets_before),
        "next": _state(over + 1, wickets_after),
    }
    return aggregate(
        overs, alias_columns(transition), times=count("*"), runs=F.sum("runs")
    )


def _double_horizon(matrix: DataFrame) -> DataFrame:
    """Compose an n-over transition matrix with itself to get the 2n-over matrix.

    Each `weight` is the probability of moving from `state` to `next` in n overs or, where `next`
    is null, the expected runs scored in those overs.
    """
    next_step = matrix.toDF("next", "beyond", "further")
    composed = matrix.join(next_step, "next").select(
        "state", "beyond", col("weight") * col("further")
    )
    accumulated_runs = matrix.filter(isnull("next"))
    return aggregate(
        accumulated_runs.union(composed), ["state", "next"], weight=F.sum("weight")
    )


def run_expectancy(deliveries: DataFrame) -> DataFrame:
    """Compute the mean next-over runs and expected remaining runs for each observed state.

    A state's value is its mean over runs plus the expected value of the next state; unobserved
    states have value zero. Doubling the horizon covers the whole innings in five small joins.
    """
    transitions = checkpoint(_count_transitions(deliveries))
    states = aggregate(
        transitions,
        ["state"],
        observations=F.sum("times"),
        mean_over_runs=F.sum("runs") / F.sum("times"),
    )
    one_over_weights = explode_roles(
        {"next": "next", "weight": col("times") / col("observations")},
        {"next": lit(None), "weight": col("runs") / col("observations")},
    )
    matrix = checkpoint(
        transitions.join(states, "state").select("state", one_over_weights)
    )
    horizon = 1
    while horizon <= OVERS_PER_INNINGS:
        matrix = checkpoint(_double_horizon(matrix))
        horizon = 2 * horizon
    expected_runs = matrix.filter(isnull("next")).withColumnRenamed(
        "weight", "expected_runs"
    )
    return states.join(expected_runs, "state").select(
        "state.*", "observations", "mean_over_runs", "expected_runs"
    )
