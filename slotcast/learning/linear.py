"""Linear models that train in one pass and predict with a native column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from slotcast.session import create_small_dataframe
from slotcast.sources.tables import Table

INTERCEPT = "intercept"

# A small ridge penalty keeps the normal equations solvable with constant or collinear features.
_RIDGE_PENALTY = 1e-4

# Partial sums are merged in nondeterministic order. Round the weights to remove the resulting floating-point noise.
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """Linear model with weights keyed by feature name. Without weights, it predicts 0."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, Column], label: Column
    ) -> "LinearModel":
        """Fit by least squares, skipping rows with a missing label or feature. Only aggregates leave the executors."""
        train_df = df.select(
            *(value.cast("double").alias(name) for name, value in features.items()),
            label.cast("double").alias("label")
        ).dropna()
        if train_df.isEmpty():
            return cls({})
        vectors_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            vectors_df
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients, strict=True)),
        }
        return cls(
            {
                name: round(float(weight), _DECIMAL_PLACES)
                for name, weight in weights.items()
            }
        )

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        return cls(dict(table.read().collect()))

    def save(self, table: Table) -> None:
        table.replace(
            create_small_dataframe(
                table.spark, self.weights.items(), "term string, weight double"
            )
        )

    def predict(self, features: Mapping[str, Column]) -> Column:
        terms = (
            value.cast("double") * self.weights.get(name, 0.0)
            for name, value in features.items()
        )
        return sum(terms, lit(self.weights.get(INTERCEPT, 0.0)))
