"""Global linear autoregressive models of `y`, shared by all series. Lags are row offsets within a series.

Least squares needs only the Gram matrix of its columns, and Gram matrices are additive across periods.
A single aggregation over the panel therefore covers every backtest cutoff, every penalty in a search and every
month of retraining, leaving only a small linear system to solve per model.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    lead,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfcast.functions.metrics import rmse
from shelfcast.functions.numeric import argmin_name
from shelfcast.operators.columns import (
    SERIES_KEY,
    drop_null_rows,
    collection_literal,
    alias_columns,
    stack_rows,
)
from shelfcast.operators.horizon import explode_horizon_steps
from shelfcast.operators.lags import DEFAULT_LAGS, series_window, lag_by_rows
from shelfcast.sources.artifacts import Artifact

# A linear combination of lags is treated as constant if its variance is below this fraction of their mean square.
RANK_TOLERANCE = 1e-13


@dataclass
class Autoregression(Artifact):
    """A fitted autoregressive model: an intercept, one weight per lag and the training row count."""

    lags: list[int]
    intercept: float
    weights: list[float]
    train_rows: int = 0

    def prediction(self) -> Column:
        """Return the prediction expression for a row of `build_lag_examples`."""
        terms = [
            f"double('{weight}') * y_lag{lag}"
            for lag, weight in zip(self.lags, self.weights)
        ]
        return expr(" + ".join(terms)) + self.intercept

    def continuation(self, recent_values: Column, horizon: int) -> Column:
        """Return an array of forecasts from a series' recent values (newest first). Missing values count as 0."""
        values = [
            lit(1.0),
            *(
                zeroifnull(get(recent_values, offset))
                for offset in range(max(self.lags))
            ),
        ]
        step_weights = collection_literal(
            self.unrolled(horizon), "array<array<double>>"
        )
        return transform(
            step_weights,
            lambda weights: sum(
                weights[index] * value for index, value in enumerate(values)
            ),
        )

    def unrolled(self, horizon: int) -> list[list[float]]:
        """Return each forecast step's weights on the constant 1 and the series' recent values (newest first).

        Feeding predictions back into a linear model keeps it linear, so the recursion is unrolled once here
        instead of once per series.
        """
        constant, *coefficients = np.eye(max(self.lags) + 1)
        for _ in range(horizon):
            lagged = np.array([coefficients[lag - 1] for lag in self.lags])
            coefficients.insert(
                0, self.intercept * constant + np.array(self.weights) @ lagged
            )
        return [step.tolist() for step in reversed(coefficients[:horizon])]


@dataclass(frozen=True)
class Moments:
    """The Gram matrix (sums of pairwise products) of the constant 1, the lags and `y` over a set of examples."""

    lags: Sequence[int]
    products: np.ndarray

    @classmethod
    def pooled(
        cls, lags: Sequence[int], partial_moments: Iterable["Moments"]
    ) -> "Moments":
        """Combine the moments of several sets of examples."""
        return cls(
            lags,
            sum(
                (moments.products for moments in partial_moments),
                np.zeros((len(lags) + 2, len(lags) + 2)),
            ),
        )

    @property
    def rows(self) -> int:
        """The number of examples."""
        return int(self.products[0, 0])

    def fit(self, penalty: float = 0.0) -> Autoregression:
        """Fit by ordinary least squares, or by ridge regression if `penalty` is nonzero."""
        return Autoregression(
            list(self.lags), *solve_least_squares(self.products, penalty), self.rows
        )


def solve_least_squares(
    gram_matrix: np.ndarray, penalty: float = 0.0
) -> tuple[float, list[float]]:
    """Return the intercept and weights that minimise the mean squared error plus `penalty` times the squared weights.

    `gram_matrix` covers the features and the target; see `compute_gram_matrices`. If features are collinear, the
    minimum-norm solution is returned.
    """
    mean_products = gram_matrix / max(gram_matrix[0, 0], 1)
    means = mean_products[0, 1:]
    covariances = mean_products[1:, 1:] - np.outer(means, means)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariances[:-1, :-1] + penalty * np.eye(len(means) - 1)
    )
    is_nonzero = eigenvalues > RANK_TOLERANCE * mean_products[1:, 1:].max()
    weights = eigenvectors[:, is_nonzero] @ (
        covariances[-1, :-1] @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    return float(means[-1] - weights @ means[:-1]), weights.tolist()


def build_lag_examples(
    history: DataFrame, lags: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Add `y_lag<n>` columns and keep the rows that have every lag. Null `y` counts as 0."""
    lag_columns = {f"y_lag{lag}": lag_by_rows("y", lag) for lag in lags}
    sales = history.select(*SERIES_KEY, zeroifnull("y").cast("double").alias("y"))
    return drop_null_rows(sales.withColumns(lag_columns), f"y_lag{max(lags)}")


def compute_gram_matrices(
    examples: DataFrame, columns: Sequence[str], period: Column
) -> dict[Hashable, np.ndarray]:
    """Compute the Gram matrix of the constant 1 and `columns` for each period, in a single pass."""
    terms = ["double(1)", *columns]
    upper_indices = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"sum({terms[left]} * {terms[right]})" for left, right in zip(*upper_indices)
    )
    matrices = {}
    for key, upper_triangle in (
        examples.groupBy(period).agg(expr(f"array({sums_sql})")).collect()
    ):
        gram_matrix = matrices[key] = np.empty((len(terms), len(terms)))
        gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = upper_triangle
    return matrices


def compute_moments_by_period(
    examples: DataFrame, lags: Sequence[int], period: Column
) -> dict[Hashable, Moments]:
    """Compute the moments for each period. Only a few dozen numbers per period are collected to the driver."""
    gram_matrices = compute_gram_matrices(
        examples, [*[f"y_lag{lag}" for lag in lags], "y"], period
    )
    return {
        key: Moments(lags, gram_matrix) for key, gram_matrix in gram_matrices.items()
    }


def compute_moments(examples: DataFrame, lags: Sequence[int]) -> Moments:
    """Compute the moments over all examples."""
    return Moments.pooled(
        lags, compute_moments_by_period(examples, lags, lit("all")).values()
    )


def forecast_recursively(
    history: DataFrame, horizon: int, lags: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Fit one global model on the history and forecast every series, feeding each prediction into the next step."""
    model = compute_moments(build_lag_examples(history, lags), lags).fit()
    origins = _get_forecast_origins(
        history, max(lags), lead("ds").over(series_window()).isNull()
    )
    weights = collection_literal(model.unrolled(horizon), "array<array<double>>")
    return explode_horizon_steps(origins, horizon).select(
        *SERIES_KEY, "step", _build_forecast_expr(weights, max(lags)).alias("yhat")
    )


def backtest(
    panel: DataFrame,
    cutoffs: Sequence[date],
    horizon: int,
    lags: Sequence[int] = DEFAULT_LAGS,
) -> DataFrame:
    """Refit on the rows up to each `cutoff`, and forecast (`linear`, `naive`) the series with a row on that date."""
    history = panel.filter(col("ds") <= max(cutoffs)).fillna(0.0, ["y"])
    first_cutoff = coalesce(
        *[when(col("ds") <= cutoff, cutoff) for cutoff in sorted(cutoffs)]
    )
    period_moments = compute_moments_by_period(
        build_lag_examples(history, lags), lags, first_cutoff
    )
    models = [
        Moments.pooled(
            lags, [moments for end, moments in period_moments.items() if end <= cutoff]
        ).fit()
        for cutoff in cutoffs
    ]
    weights_by_cutoff = {
        str(cutoff): model.unrolled(horizon) for cutoff, model in zip(cutoffs, models)
    }
    weights = collection_literal(
        weights_by_cutoff, "map<string, array<array<double>>>"
    )[col("last_ds").cast("string")]
    origins = _get_forecast_origins(
        history, max(lags), col("ds").isin(*cutoffs)
    ).withColumn("weights", weights)
    return explode_horizon_steps(origins, horizon).select(
        "unique_id",
        col("last_ds").alias("cutoff"),
        "ds",
        col("y_back0").alias("naive"),
        _build_forecast_expr(col("weights"), max(lags)).alias("linear"),
    )


def search_penalties(
    history: DataFrame,
    penalties: Sequence[float],
    validation_start: date,
    lags: Sequence[int],
) -> DataFrame:
    """Fit a ridge model per penalty on the examples before `validation_start`, and compare them on the rest."""
    examples = build_lag_examples(history, lags)
    is_train = col("ds") < validation_start
    train_moments = compute_moments(
        build_lag_examples(history.filter(is_train), lags), lags
    )
    candidates: Mapping[str, float] = {
        f"model_{index}": value for index, value in enumerate(sorted(penalties))
    }
    splits = {"train": is_train, "validation": ~is_train}

    def build_rmse_struct(model: Autoregression) -> Column:
        prediction = model.prediction() if train_moments.rows else lit(None)
        metrics = {
            f"{name}_rmse": rmse(when(in_split, col("y")), prediction)
            for name, in_split in splits.items()
        }
        return struct(alias_columns(metrics))

    scores = examples.agg(
        *[
            count_if(in_split).alias(f"{name}_rows")
            for name, in_split in splits.items()
        ],
        *[
            build_rmse_struct(train_moments.fit(penalty)).alias(name)
            for name, penalty in candidates.items()
        ],
    )
    best_model = argmin_name(
        {name: col(name)["validation_rmse"] for name in candidates}
    )
    rows = stack_rows(
        {"name": name, "penalty": penalty, "errors": col(name)}
        for name, penalty in candidates.items()
    )
    return scores.select(
        rows, "train_rows", "validation_rows", best_model.alias("best")
    ).select(
        "penalty",
        "train_rows",
        "validation_rows",
        "errors.*",
        col("name").eqNullSafe(col("best")).alias("is_best"),
    )


def _get_forecast_origins(
    history: DataFrame, max_lag: int, is_origin: Column
) -> DataFrame:
    """Return the forecast origin rows, with the series' most recent values as of each origin in `y_back<n>`."""
    lag_columns = {
        f"y_back{offset}": zeroifnull(lag_by_rows("y", offset))
        for offset in range(max_lag)
    }
    flagged = history.select(
        "unique_id",
        col("ds").alias("last_ds"),
        *alias_columns(lag_columns),
        is_origin.alias("is_origin"),
    )
    return flagged.filter("is_origin")


def _build_forecast_expr(step_weights: Column, max_lag: int) -> Column:
    weights = step_weights[col("step") - 1]
    return sum(
        (weights[offset + 1] * col(f"y_back{offset}") for offset in range(max_lag)),
        weights[0],
    )
