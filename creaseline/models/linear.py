"""Small linear and logistic models: fitted by MLlib, stored as tables, scored as expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    get,
    greatest,
    lit,
    percentile_approx,
)

from creaseline.operators.relational import aggregate, alias_columns
from creaseline.sources.catalog import Namespace
from creaseline.sources.scratch import checkpoint_with_metrics

# Minimal L2 regularisation to keep coefficients finite when training on very few matches.
_SHRINKAGE = 1e-4
_MAX_LOG_ODDS = 10.0
_IRLS_ITERATIONS = 3


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Predicts `label` from named `features`, as a probability if the label is `binary`.

    Setting `huber` enables Huber loss: residuals above that threshold are penalised linearly
    rather than quadratically, so outliers are included without dominating the fit.
    """

    name: str
    label: str
    features: Mapping[str, Column]
    binary: bool
    huber: float | None = None

    def train(self, rows: DataFrame, store: Namespace) -> None:
        """Fit on all rows and save the coefficients to the single-row table `name`."""
        coefficients = dict(
            zip(["intercept", *self.features], self._fit(rows), strict=True)
        )
        literals = alias_columns(
            {name: lit(float(coef)) for name, coef in coefficients.items()}
        )
        store.replace(self.name, store.spark.range(1, numPartitions=1).select(literals))

    def score(self, store: Namespace) -> Column:
        """Return the stored model's linear predictor (log-odds if binary) as a column expression."""
        coefficients = store.read(self.name).first()
        terms = [
            coefficients[name] * feature for name, feature in self.features.items()
        ]
        return sum(terms, lit(coefficients["intercept"]))

    def prediction(self, store: Namespace) -> Column:
        """Return the stored model's prediction as a column expression."""
        return sigmoid(self.score(store)) if self.binary else self.score(store)

    def _fit(self, rows: DataFrame) -> list[float]:
        # Innings states repeat across matches, so collapse duplicates into count-weighted examples.
        feature_array = array(
            *[feature.cast("double") for feature in self.features.values()]
        )
        examples, label_range = checkpoint_with_metrics(
            aggregate(
                rows, [self.label, feature_array.alias("inputs")], times=count("*")
            ),
            lowest=F.min(self.label),
            highest=F.max(self.label),
        )
        if label_range["lowest"] == label_range["highest"]:
            return [self._constant(label_range["lowest"])] + [0.0] * len(self.features)
        if self.huber is None:
            return self._solve(examples, col("times"))
        median = examples.agg(percentile_approx(self.label, 0.5)).first()[0]
        coefficients = [median] + [0.0] * len(self.features)
        for _ in range(_IRLS_ITERATIONS):
            terms = [
                float(coef) * get("inputs", i)
                for i, coef in enumerate(coefficients[1:])
            ]
            abs_residual = F.abs(
                col(self.label) - sum(terms, lit(float(coefficients[0])))
            )
            huber_weight = self.huber / greatest(abs_residual, lit(self.huber))
            coefficients = self._solve(examples, col("times") * huber_weight)
        return coefficients

    def _solve(self, examples: DataFrame, sample_weight: Column) -> list[float]:
        model = GeneralizedLinearRegression(
            family="binomial" if self.binary else "gaussian",
            labelCol=self.label,
            weightCol="weight",
            regParam=_SHRINKAGE,
        ).fit(
            examples.withColumns(
                {"features": array_to_vector("inputs"), "weight": sample_weight}
            )
        )
        return [model.intercept, *model.coefficients]

    def _constant(self, constant_label: float | None) -> float:
        """Return the fallback intercept for training data that is empty or has a constant label."""
        if constant_label is None:
            return 0.0
        return (
            (2 * constant_label - 1) * _MAX_LOG_ODDS if self.binary else constant_label
        )
