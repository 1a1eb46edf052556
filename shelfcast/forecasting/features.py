"""Feature engineering for the panel forecaster, per series and day.

Series differ a thousandfold in scale, so a global model needs normalised values. A day's `level` is the series' mean
over the previous four weeks, and both the label and the lagged values are scaled deviations from that level.
Lags are measured in calendar days, so a missing date does not shift the weekdays.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    last,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.forecasting.weekday_effects import WeekdayEffects
from shelfcast.operators.columns import SERIES_KEY, quoted, require_columns
from shelfcast.operators.lags import (
    DEFAULT_LAGS,
    DEFAULT_WINDOW_SIZE,
    series_window,
    build_lag_columns,
    lag_by_rows,
)
from shelfcast.operators.panel import fill_missing_periods
from shelfcast.sources.artifacts import Artifact

Number = TypeVar("Number", Column, np.ndarray, float)

LEVEL_WINDOW_DAYS = 28

# Target features in addition to the single lags: each averages the non-null values at these lags, in days.
TARGET_MEAN_LAGS = {"week_mean": (1, 2, 3, 4, 5, 6, 7), "weekday_mean": (7, 14, 21, 28)}


@dataclass
class Inputs(Artifact):
    """A forecaster's input columns and lookback settings. Any of the lists may be empty.

    Covariates, like the target, are only known for past dates. `categories` and `numbers` are static features.
    """

    target: str = "y"
    covariates: Sequence[str] = ("stock_quantity",)
    categories: Sequence[str] = ("category", "sub_category")
    numbers: Sequence[str] = ("shelf_life_days",)
    flags: Sequence[str] = ("in_season", "is_holiday")
    target_lags: Sequence[int] = DEFAULT_LAGS
    covariate_lags: Sequence[int] = DEFAULT_LAGS
    covariate_window: int = DEFAULT_WINDOW_SIZE

    def __post_init__(self) -> None:
        if min([*self.target_lags, *self.covariate_lags, self.covariate_window]) < 1:
            raise ValueError("Lags and the window must be at least one day")

    @property
    def columns(self) -> list[str]:
        """All input columns, including the panel's key columns."""
        return [
            *SERIES_KEY,
            self.target,
            *self.covariates,
            *self.categories,
            *self.numbers,
            *self.flags,
        ]

    @property
    def memory_days(self) -> int:
        """The maximum lookback of the features, in days."""
        return max(
            LEVEL_WINDOW_DAYS,
            *self.target_lags,
            *self.covariate_lags,
            2 * self.covariate_window - 1,
        )

    @property
    def target_features(self) -> dict[str, Sequence[int]]:
        """The lags of each target feature, by name. A feature is the mean of the non-null values at its lags."""
        return {f"lag{lag}": (lag,) for lag in self.target_lags} | TARGET_MEAN_LAGS


def compute_level_scale(level: Number) -> Number:
    """Return the scale factor used to normalise deviations from a level."""
    return (F.abs(level) if isinstance(level, Column) else abs(level)) + 1


def truncate_history(history: DataFrame, inputs: Inputs) -> DataFrame:
    """Truncate each series to its lookback window, keeping covariate sums and counts for the dropped rows.

    A null target on the last day is forward-filled, so that every series has a level to start from.
    """
    require_columns(history, inputs.columns)
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    age, target = col("age"), col(inputs.target)
    derived_columns = {
        inputs.target: when(
            age == 0, last(target, ignorenulls=True).over(full_window)
        ).otherwise(target)
    }
    for name in inputs.covariates:
        older_value = when(age >= inputs.memory_days, col(name))
        derived_columns |= dict(
            zip(
                _get_truncated_total_names(name),
                (
                    F.sum(older_value).over(full_window),
                    count(older_value).over(full_window),
                ),
            )
        )
    with_age = history.select(
        *inputs.columns, datediff(F.max("ds").over(full_window), "ds").alias("age")
    )
    return (
        with_age.withColumns(derived_columns)
        .filter(age < inputs.memory_days)
        .drop("age")
    )


def build_daily_features(
    panel: DataFrame, inputs: Inputs, effects: WeekdayEffects
) -> DataFrame:
    """Fill in each series' missing dates, then add `level` and two feature structs to every row.

    `past` holds the features derived from earlier target values, and `given` the exogenous features. Neither uses
    the same day's target or covariates. Missing features are filled with 0, which represents the typical value.
    """
    total_columns = [
        total
        for name in inputs.covariates
        for total in _get_truncated_total_names(name)
    ]
    missing_totals = {
        name: lit(0) for name in total_columns if name not in panel.columns
    }
    static_columns = [*inputs.categories, *inputs.numbers, *total_columns]
    dense = fill_missing_periods(
        panel.withColumns(missing_totals), *SERIES_KEY, carry=static_columns
    )
    for name in inputs.categories:
        dense = effects.attach(dense, name)

    level_window = series_window().rowsBetween(-LEVEL_WINDOW_DAYS, -1)
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    level = coalesce(
        avg(inputs.target).over(level_window),
        last(inputs.target, True).over(preceding_window),
        lit(0.0),
    )
    lag_columns = {
        f"_lag{lag}": lag_by_rows(inputs.target, lag)
        for lags in inputs.target_features.values()
        for lag in lags
    }
    for name in inputs.covariates:
        lag_columns |= _build_covariate_lags(name, inputs)
    return dense.withColumns({"level": level, **lag_columns}).select(
        *panel.columns,
        "level",
        _build_zero_filled_struct(_build_past_feature_exprs(inputs)).alias("past"),
        _build_zero_filled_struct(_build_exogenous_feature_exprs(inputs)).alias(
            "given"
        ),
    )


def compute_past_features(
    recent_values: np.ndarray, lag_sets: Sequence[Sequence[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the next day's `level` and `past` as in `build_daily_features`, from recent values (NaN if missing)."""

    def nanmean_or_default(
        values: np.ndarray, default: np.ndarray | float
    ) -> np.ndarray:
        valid_count = (~np.isnan(values)).sum(axis=1)
        return np.where(
            valid_count > 0,
            np.nansum(values, axis=1) / np.maximum(valid_count, 1),
            default,
        )

    level = nanmean_or_default(recent_values[:, -LEVEL_WINDOW_DAYS:], 0.0)
    means = [
        nanmean_or_default(recent_values[:, [-lag for lag in lags]], level)
        for lags in lag_sets
    ]
    return level, np.column_stack(
        [(mean - level) / compute_level_scale(level) for mean in means]
    )


def _get_truncated_total_names(covariate: str) -> tuple[str, str]:
    """Return the column names for a covariate's sum and count over the rows that `truncate_history` drops."""
    return f"{covariate}_older_sum", f"{covariate}_older_count"


def _build_zero_filled_struct(features: dict[str, str]) -> Column:
    fields = [
        f"coalesce(double({expr}), 0) AS {quoted(name)}"
        for name, expr in features.items()
    ]
    return F.expr(f"struct({', '.join(fields)})")


def _build_covariate_lags(covariate: str, inputs: Inputs) -> dict[str, Column]:
    """Build the standard lag features, with an expanding mean that includes the rows truncated from a saved history."""
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    older_sum, older_count = map(zeroifnull, _get_truncated_total_names(covariate))
    running_sum = zeroifnull(F.sum(covariate).over(preceding_window)) + older_sum
    expanding_mean = try_divide(
        running_sum, count(covariate).over(preceding_window) + older_count
    )
    lag_columns = build_lag_columns(
        covariate, inputs.covariate_lags, inputs.covariate_window
    )
    return lag_columns | {f"{covariate}_expanding_mean_lag1": expanding_mean}


def _build_past_feature_exprs(inputs: Inputs) -> dict[str, str]:
    def build_deviation_expr(lags: Sequence[int]) -> str:
        sum_sql = " + ".join(f"coalesce(_lag{lag}, 0)" for lag in lags)
        count_sql = " + ".join(f"int(_lag{lag} IS NOT NULL)" for lag in lags)
        return f"(try_divide({sum_sql}, {count_sql}) - level) / (abs(level) + 1)"

    return {
        f"{inputs.target}_{name}": build_deviation_expr(lags)
        for name, lags in inputs.target_features.items()
    }


def _build_exogenous_feature_exprs(inputs: Inputs) -> dict[str, str]:
    def signed_log(name: str) -> str:
        return f"sign({quoted(name)}) * log1p(abs(double({quoted(name)})))"

    features = {}
    for covariate in inputs.covariates:
        mean_column = f"{covariate}_expanding_mean_lag1"
        features |= {
            name: f"{signed_log(name)} - {signed_log(mean_column)}"
            for name in _build_covariate_lags(covariate, inputs)
        }
        features[mean_column] = signed_log(mean_column)
    effect_columns = [f"{name}_weekday_effect" for name in inputs.categories]
    return {
        **features,
        **{name: signed_log(name) for name in inputs.numbers},
        **{name: quoted(name) for name in (*effect_columns, *inputs.flags)},
        "dayofweek": "weekday(ds)",
        "is_weekend": "weekday(ds) >= 5",
    }
