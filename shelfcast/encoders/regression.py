"""Ridge regression as a final pipeline stage, saved and loaded together with its preprocessing stages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.encoders.base import Encoder, FittedEncoder, Setting
from shelfcast.forecasting.autoregression import (
    compute_gram_matrices,
    solve_least_squares,
)
from shelfcast.functions.numeric import nan_to_null
from shelfcast.operators.columns import quoted, require_columns

PREDICTION_COLUMN = "prediction"


@dataclass(eq=False)
class RidgeModel(FittedEncoder):
    """Adds `prediction`, which is null if any feature is null or NaN, or if there were no usable training rows."""

    intercept: float | None
    weights: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, list(self.weights))
        terms = (
            weight * _to_nullable_double(name) for name, weight in self.weights.items()
        )
        return dataset.withColumn(
            PREDICTION_COLUMN, sum(terms, lit(self.intercept).cast("double"))
        )


class RidgeRegressor(Encoder):
    """Fits a `RidgeModel` in closed form with one aggregation, skipping rows with a missing target or feature."""

    columns = Setting("The numbers and flags to predict from")
    penalty = Setting(
        "What the squared weights count beside the mean squared error", 0.0
    )
    target = Setting("The column to predict", "y")

    def _fit(self, dataset: DataFrame) -> RidgeModel:
        settings = self.settings
        if settings.penalty < 0:
            raise ValueError("The penalty cannot be negative")
        if settings.target in settings.columns:
            raise ValueError(
                f"The target {settings.target!r} cannot be one of its own inputs"
            )
        required_cols = [*settings.columns, settings.target]
        require_columns(dataset, required_cols)
        train_df = dataset.select(
            [
                _to_nullable_double(name).alias(f"term{i}")
                for i, name in enumerate(required_cols)
            ]
        ).dropna()
        gram_matrices = compute_gram_matrices(train_df, train_df.columns, lit("all"))
        if not gram_matrices:
            return RidgeModel(None, dict.fromkeys(settings.columns, 0.0))
        intercept, weights = solve_least_squares(gram_matrices["all"], settings.penalty)
        return RidgeModel(intercept, dict(zip(settings.columns, weights)))


def _to_nullable_double(name: str) -> Column:
    return nan_to_null(col(quoted(name)).cast("double"))
