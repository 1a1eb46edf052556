"""Vector autoregression: forecast several targets of a series jointly, each from the lags of all of them.

Sales and stock drive each other. With a model for each, every step's predictions are the next step's inputs, so
future stock need not be planned or imputed. The models are shared by all series, and lags are row offsets within a
series.
"""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    first,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    posexplode,
    reverse,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfcast.errors import SchemaError
from shelfcast.forecasting.autoregression import (
    compute_gram_matrices,
    solve_least_squares,
)
from shelfcast.functions.numeric import look_up, nan_to_null
from shelfcast.operators.columns import (
    SERIES_KEY,
    drop_null_rows,
    alias_columns,
    quoted,
    require_columns,
    stack_rows,
)
from shelfcast.operators.horizon import (
    filter_date_range,
    join_plan,
    explode_horizon_steps,
)
from shelfcast.operators.lags import DEFAULT_LAGS, series_window, lag_by_rows
from shelfcast.sources.artifacts import Artifact

BACKTEST_MODELS = ("joint", "alone", "naive")


@dataclass
class VectorAutoregression(Artifact):
    """An intercept and a weight vector per target, flows first. Weights are ordered by lag, then by target.

    Nulls in a flow, such as sales, are filled with 0. A level, such as stock, is forward-filled and starts from 0.
    """

    flows: list[str]
    levels: list[str]
    lags: list[int]
    intercepts: list[float]
    weights: list[list[float]]

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        flows: Sequence[str] = ("y",),
        levels: Sequence[str] = ("stock_quantity",),
        lags: Sequence[int] = DEFAULT_LAGS,
    ) -> Self:
        """Fit all models by least squares on the rows that have every lag, using a single aggregation.

        If there are no such rows, all coefficients are 0.
        """
        gram_matrices = _compute_lag_gram_matrices(
            _fill_missing_values(history, flows, levels), lags, lit("all")
        )
        return cls.solved(list(gram_matrices.values()), flows, levels, lags)

    @classmethod
    def solved(
        cls,
        gram_matrices: Sequence[np.ndarray],
        flows: Sequence[str],
        levels: Sequence[str],
        lags: Sequence[int],
        coupled: bool = True,
    ) -> Self:
        """Fit the models from per-period Gram matrices. Unless `coupled`, each target uses only its own lags."""
        lags = list(dict.fromkeys(lags))
        n_targets = len(flows) + len(levels)
        intercepts, weights = np.zeros(n_targets), np.zeros(
            (n_targets, n_inputs := n_targets * len(lags))
        )
        pooled_matrix = sum(gram_matrices, np.zeros((1 + n_inputs + n_targets,) * 2))
        for target in range(n_targets):
            input_indices = (
                np.arange(n_inputs)
                if coupled
                else np.arange(target, n_inputs, n_targets)
            )
            term_indices = [0, *(1 + input_indices), 1 + n_inputs + target]
            intercepts[target], weights[target, input_indices] = solve_least_squares(
                pooled_matrix[np.ix_(term_indices, term_indices)]
            )
        return cls(
            list(flows), list(levels), lags, intercepts.tolist(), weights.tolist()
        )

    def predict(
        self, history: DataFrame, horizon: int, plan: DataFrame | None = None
    ) -> DataFrame:
        """Forecast every target for each `step` and `ds` after a series' last row. Values before its first row are 0.

        `plan` can override any target on any of those dates, as flagged by `<target>_is_planned`. Planned values
        replace the predictions and feed into later steps; missing rows, nulls and NaNs are predicted. Identical plan
        rows are deduplicated, and conflicting rows raise an error.
        """
        targets, flags = [*self.flows, *self.levels], {}
        is_last = lead("ds").over(series_window()).isNull()
        origins = _get_forecast_origins(
            _fill_missing_values(history, self.flows, self.levels),
            max(self.lags),
            is_last,
            horizon,
        )
        if plan is not None:
            origins = _join_planned_values(origins, plan, targets, horizon)
            planned_values = {
                name: col("planned")[col("step") - 1][index]
                for index, name in enumerate(targets)
            }
            flags = {
                f"{name}_is_planned": isnotnull(value)
                for name, value in planned_values.items()
                if name in plan.columns
            }
        steps = _explode_forecast_steps(origins, self.path(horizon))
        values = {name: col("values")[index] for index, name in enumerate(targets)}
        return steps.select(*SERIES_KEY, "step", *alias_columns(values | flags))

    def path(self, horizon: int) -> Column:
        """Return an array of each step's values, computed from a row's `recent` and `planned` columns.

        Negative predictions are clipped to 0 before being fed back. This makes the recursion nonlinear, so it is
        evaluated step by step for each series.
        """
        return reverse(
            F.slice(aggregate("planned", "recent", self._one_step_on), 1, horizon)
        )

    def _one_step_on(self, recent_values: Column, planned_values: Column) -> Column:
        """Prepend the next step's values to an array of daily values ordered newest first."""
        inputs = [
            recent_values[lag - 1][index]
            for lag in self.lags
            for index in range(len(self.weights))
        ]
        predictions = [
            greatest(
                sum(
                    (value * weight for value, weight in zip(inputs, weights)),
                    lit(intercept),
                ),
                lit(0.0),
            )
            for intercept, weights in zip(self.intercepts, self.weights)
        ]
        next_values = [
            coalesce(planned_values[index], prediction)
            for index, prediction in enumerate(predictions)
        ]
        return concat(array(array(next_values)), recent_values)


def backtest_vector_autoregression(
    panel: DataFrame,
    cutoffs: Sequence[date],
    horizon: int,
    flows: Sequence[str] = ("y",),
    levels: Sequence[str] = ("stock_quantity",),
    lags: Sequence[int] = DEFAULT_LAGS,
) -> DataFrame:
    """Refit on the rows up to each `cutoff`, and forecast every `quantity` of the series with a row on that date.

    Each row has the `joint` forecast, a univariate forecast (`alone`), the last value (`naive`) and the actual `y`,
    which is null if missing. A single aggregation covers all cutoffs and both model types.
    """
    if not (cutoffs := sorted(set(cutoffs))):
        raise ValueError("A backtest needs at least one cutoff")
    targets = [*flows, *levels]
    filled_history = _fill_missing_values(
        panel.filter(col("ds") <= cutoffs[-1]), flows, levels
    )
    period_matrices = _compute_lag_gram_matrices(
        filled_history,
        lags,
        coalesce(*[when(col("ds") <= cutoff, cutoff) for cutoff in cutoffs]),
    )
    matrices_by_cutoff = {
        cutoff: [matrix for end, matrix in period_matrices.items() if end <= cutoff]
        for cutoff in cutoffs
    }

    def build_forecast_path(coupled: bool) -> Column:
        models = {
            cutoff: VectorAutoregression.solved(matrices, flows, levels, lags, coupled)
            for cutoff, matrices in matrices_by_cutoff.items()
        }
        return look_up(
            col("last_ds"),
            {cutoff: model.path(horizon) for cutoff, model in models.items()},
        )

    origins = _get_forecast_origins(
        filled_history, max(lags), col("ds").isin(*cutoffs), horizon
    )
    steps = _explode_forecast_steps(
        origins.withColumns(
            {"joint": build_forecast_path(True), "alone": build_forecast_path(False)}
        ),
        arrays_zip("joint", "alone"),
    )
    keys = [*SERIES_KEY, "last_ds", "step"]
    last_values = col("recent")[0].alias("naive")
    evaluation_panel = filter_date_range(
        panel, cutoffs[0], (cutoffs[-1] - cutoffs[0]).days + horizon + 1
    )
    actuals = evaluation_panel.select(
        *SERIES_KEY, array([col(name).cast("double") for name in targets]).alias("y")
    )
    joined = steps.select(*keys, "values.*", last_values).join(
        actuals.hint("merge"), SERIES_KEY, "left"
    )
    target_rows = stack_rows(
        {
            "quantity": name,
            **{column: col(column)[index] for column in ("y", *BACKTEST_MODELS)},
        }
        for index, name in enumerate(targets)
    )
    return joined.select(*keys, target_rows).withColumnRenamed("last_ds", "cutoff")


def _compute_lag_gram_matrices(
    filled_history: DataFrame, lags: Sequence[int], period: Column
) -> dict[Hashable, np.ndarray]:
    """Compute each period's Gram matrix of the lagged targets (ordered by lag), followed by the targets themselves."""
    if not lags or min(lags) < 1:
        raise ValueError("A joint forecast needs lags of at least 1")
    targets = filled_history.drop(*SERIES_KEY).columns
    lag_columns = {
        f"{name}_lag{lag}": lag_by_rows(name, lag) for lag in lags for name in targets
    }
    return compute_gram_matrices(
        drop_null_rows(filled_history.withColumns(lag_columns), *lag_columns),
        [*map(quoted, [*lag_columns, *targets])],
        period,
    )


def _get_forecast_origins(
    filled_history: DataFrame, max_lag: int, is_origin: Column, horizon: int
) -> DataFrame:
    """Return the forecast origin rows, with their `recent` values (newest first) and an all-null `planned` array."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one day")
    targets = filled_history.drop(*SERIES_KEY).columns
    recent_values = array(
        [
            array([zeroifnull(lag_by_rows(name, offset)) for name in targets])
            for offset in range(max_lag)
        ]
    )
    origins = filled_history.withColumns(
        {"recent": recent_values, "is_origin": is_origin}
    ).filter("is_origin")
    planned_values = array_repeat(lit(None).cast("array<double>"), horizon).alias(
        "planned"
    )
    return origins.select(
        "unique_id", col("ds").alias("last_ds"), "recent", planned_values
    )


def _join_planned_values(
    origins: DataFrame, plan: DataFrame, targets: Sequence[str], horizon: int
) -> DataFrame:
    """Populate `planned` from the plan. Only the first step's row carries `recent`, so it is joined once per series."""
    planned_targets = [name for name in targets if name in plan.columns]
    if not planned_targets:
        raise SchemaError(
            f"The plan must hold at least one of {list(targets)}; it has {plan.columns}"
        )
    steps = explode_horizon_steps(origins, horizon).withColumn(
        "recent", when(col("step") == 1, col("recent"))
    )
    values = array(
        [
            nan_to_null(
                (col(name) if name in planned_targets else lit(None)).cast("double")
            )
            for name in targets
        ]
    )
    planned_values = sort_array(collect_list(struct("step", values.alias("values"))))[
        "values"
    ]
    grouped = join_plan(steps, plan, planned_targets).groupBy("unique_id", "last_ds")
    return grouped.agg(
        first("recent", ignorenulls=True).alias("recent"),
        planned_values.alias("planned"),
    )


def _explode_forecast_steps(origins: DataFrame, forecast_path: Column) -> DataFrame:
    steps = origins.select(
        "*", posexplode(forecast_path).alias("place", "values")
    ).withColumn("step", col("place") + 1)
    return steps.withColumn("ds", date_add("last_ds", "step"))


def _fill_missing_values(
    history: DataFrame, flows: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    require_columns(history, [*SERIES_KEY, *flows, *levels])
    expanding_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    values = {name: col(name) for name in flows} | {
        name: last(name, True).over(expanding_window) for name in levels
    }
    return history.select(
        *SERIES_KEY,
        *[
            zeroifnull(value).cast("double").alias(name)
            for name, value in values.items()
        ],
    )
