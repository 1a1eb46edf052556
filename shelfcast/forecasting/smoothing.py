"""Per-series exponential smoothing with a level and additive weekly seasonality."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
)

from shelfcast.operators.columns import SERIES_KEY
from shelfcast.operators.horizon import explode_horizon_steps

# Grid search candidates. Each series uses the pair of rates with the lowest in-sample one-step-ahead error.
LEVEL_SMOOTHING_RATES = (0.03, 0.1, 0.25, 0.5, 0.9)
SEASONAL_SMOOTHING_RATES = (0.03, 0.1, 0.3)


def forecast_exponential_smoothing(history_df: DataFrame, horizon: int) -> DataFrame:
    """Forecast each series independently from its own history. `y` must not be null.

    Each series is collected into a single row, whose size is bounded by its number of days, and a pandas UDF fits
    whole batches of series at once. A series that cannot be fitted falls back to its last value.
    """

    @pandas_udf("array<double>")
    def forecast_weekdays(values: pd.Series, weekdays: pd.Series) -> pd.Series:
        return pd.Series(
            list(_fit_weekday_forecasts(values.tolist(), weekdays.tolist()))
        )

    sorted_rows = sort_array(
        collect_list(struct("ds", "y", F.weekday("ds").alias("weekday")))
    )
    series_df = history_df.groupBy("unique_id").agg(
        F.max("ds").alias("last_ds"),
        count("*").alias("history_rows"),
        sorted_rows.alias("rows"),
    )
    fitted_df = series_df.withColumn(
        "by_weekday", forecast_weekdays("rows.y", "rows.weekday")
    )
    yhat = col("by_weekday")[F.weekday("ds")]
    return explode_horizon_steps(fitted_df, horizon).select(
        *SERIES_KEY, "step", "history_rows", yhat.alias("yhat")
    )


def _fit_weekday_forecasts(
    series: list[np.ndarray], weekdays: list[np.ndarray]
) -> np.ndarray:
    """Return each series' forecasts for Monday to Sunday.

    State arrays are indexed by series on the first axis and by smoothing rate pair on the last.
    """
    lengths = np.array([len(values) for values in series])
    offsets = np.cumsum(lengths) - lengths
    values = np.concatenate(series)
    flat_weekdays = np.concatenate(weekdays)
    level_rate, seasonal_rate = np.array(
        list(product(LEVEL_SMOOTHING_RATES, SEASONAL_SMOOTHING_RATES))
    ).T

    level = np.repeat(values[offsets, None], len(level_rate), axis=1)
    loss = np.zeros_like(level)
    seasonal = np.zeros((len(series), 7, len(level_rate)))
    with np.errstate(over="ignore", invalid="ignore"):
        for step in range(1, lengths.max()):
            active_idx = np.flatnonzero(lengths > step)
            weekday = flat_weekdays[offsets[active_idx] + step]
            error = (
                values[offsets[active_idx] + step, None]
                - level[active_idx]
                - seasonal[active_idx, weekday]
            )
            loss[active_idx] += np.abs(error)
            # Use running-average rates during warm-up so that the effect of the initial state decays quickly.
            level_gain = np.maximum(level_rate, 1 / (step + 1))
            seasonal_gain = np.maximum(seasonal_rate, 1 / (step // 7 + 1.5)) * (
                1 - level_gain
            )
            level[active_idx] += level_gain * error
            seasonal[active_idx, weekday] += seasonal_gain * error
        series_idx = np.arange(len(series))
        best_idx = loss.argmin(axis=1)
        forecast = level[series_idx, best_idx, None] + seasonal[series_idx, :, best_idx]
    lower_bound = np.minimum(np.minimum.reduceat(values, offsets), 0.0)[:, None]
    return np.where(
        np.isfinite(forecast),
        np.maximum(forecast, lower_bound),
        values[offsets + lengths - 1, None],
    )
