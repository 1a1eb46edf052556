"""Time series diagnostics: weekly decomposition, autocorrelation and stationarity tests.

Diagnostics take a panel with one row per `unique_id` and `ds`, so the number of dates bounds every window and group.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    least,
    lit,
    pandas_udf,
    regr_count,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.numeric import pearson_corr
from shelfcast.operators.columns import (
    PANEL_COLUMNS,
    SERIES_KEY,
    drop_null_rows,
    stack_rows,
)
from shelfcast.operators.lags import lag_by_days, series_window
from shelfcast.operators.panel import fill_missing_periods

DAYS_PER_WEEK = 7

# Shorter series are not tested. The critical values are asymptotic, at the 5% significance level.
MIN_TEST_DAYS = 30
ADF_CRITICAL_VALUE = -2.86
KPSS_CRITICAL_VALUE = 0.463

# A regression column is treated as collinear when its residual norm is at most this fraction of its original norm.
COLLINEARITY_TOLERANCE = 1e-10


def compute_daily_totals(
    df: DataFrame, date_column: str, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure by date and return a panel with one series per measure."""
    grouped = drop_null_rows(df, date_column).groupBy(col(date_column).alias("ds"))
    totals = grouped.agg(*[F.sum(name).alias(name) for name in measures])
    return totals.select(
        stack_rows(
            {"unique_id": name, "ds": col("ds"), "y": col(name)} for name in measures
        )
    )


def zero_fill_daily_series(panel: DataFrame) -> DataFrame:
    """Return a row for every day between each series' first and last date, filling null or missing `y` with 0."""
    return fill_missing_periods(panel.select(PANEL_COLUMNS), *SERIES_KEY, zero=["y"])


def collect_in_date_order(column: str) -> Column:
    """Aggregate a column into an array ordered by `ds`, preserving nulls."""
    return sort_array(collect_list(struct("ds", column)))[column]


def decompose_weekly(panel: DataFrame) -> DataFrame:
    """Decompose each series into a centred weekly `trend`, a zero-sum `seasonal` weekday component and a `residual`.

    The seasonal component requires at least two full weeks of data.
    """
    y, weekday = col("y"), F.weekday("ds")
    centred_window = series_window().rowsBetween(
        -(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2
    )
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekday_effects = [
        avg(when(weekday == day, y - col("trend"))).over(full_window)
        for day in range(DAYS_PER_WEEK)
    ]
    seasonal = array(weekday_effects)[weekday] - sum(weekday_effects) / DAYS_PER_WEEK
    return (
        zero_fill_daily_series(panel)
        .withColumn(
            "trend",
            when(
                count(y).over(centred_window) == DAYS_PER_WEEK,
                avg(y).over(centred_window),
            ),
        )
        .withColumn(
            "seasonal", when(count(y).over(full_window) >= 2 * DAYS_PER_WEEK, seasonal)
        )
        .withColumn("residual", y - col("trend") - col("seasonal"))
    )


def compute_autocorrelations(
    panel: DataFrame, measures: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Compute the autocorrelation `r` and the non-null `pair_count` per series, `measure` and `lag_days`."""
    lag_names = {
        (measure, lag): f"_{measure}_{lag}" for measure in measures for lag in lags
    }
    lagged = panel.withColumns(
        {name: lag_by_days(*measure_lag) for measure_lag, name in lag_names.items()}
    )
    pairs = stack_rows(
        {
            "measure": measure,
            "lag_days": lag,
            "later": col(measure),
            "earlier": col(name),
        }
        for (measure, lag), name in lag_names.items()
    )
    return (
        lagged.select("unique_id", pairs)
        .groupBy("unique_id", "measure", "lag_days")
        .agg(
            regr_count("later", "earlier").alias("pair_count"),
            pearson_corr(col("later"), col("earlier")).alias("r"),
        )
    )


def run_adf_test(panel: DataFrame, lags: int = DAYS_PER_WEEK) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series, with a constant and a fixed number of lagged differences.

    The result is null for short series, collinear regressors and perfect fits.
    """

    @pandas_udf("double")
    def adf_udf(series: pd.Series) -> pd.Series:
        return series.map(lambda values: _adf_statistic(values, lags)).astype(float)

    series_values = (
        zero_fill_daily_series(panel)
        .groupBy("unique_id")
        .agg(collect_in_date_order("y").alias("values"))
    )
    return series_values.select(
        "unique_id",
        size("values").cast("bigint").alias("day_count"),
        adf_udf("values").alias("adf_statistic"),
    ).withColumn("is_stationary", col("adf_statistic") < ADF_CRITICAL_VALUE)


def run_kpss_test(panel: DataFrame) -> DataFrame:
    """Run the KPSS test on each series, using Schwert's lag rule. The result is null for short or constant series."""
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series_stats = (
        zero_fill_daily_series(panel)
        .withColumn("deviation", col("y") - avg("y").over(full_window))
        .withColumn("running", F.sum("deviation").over(series_window()))
        .groupBy("unique_id")
        .agg(
            count("*").alias("day_count"),
            (F.min("y") < F.max("y")).alias("varies"),
            F.sum(col("running") ** 2).alias("running_squares"),
            collect_in_date_order("running").alias("running"),
        )
    )
    day_count = col("day_count").cast("int")
    lag_count = col("lag_count")

    def cumulative_sum_at(day: Column) -> Column:
        return when(day < 1, 0.0).otherwise(
            element_at("running", least(day, day_count))
        )

    # The Bartlett-weighted sum of autocovariances equals the normalized sum of squared moving sums of length
    # `lag_count + 1`, including partial windows at both ends. This needs a single pass instead of one per lag.
    squared_moving_sums = aggregate(
        sequence(lit(1), day_count + lag_count),
        lit(0.0),
        lambda acc, day: acc
        + (cumulative_sum_at(day) - cumulative_sum_at(day - lag_count - 1)) ** 2,
    )
    long_run_variance = squared_moving_sums / (lag_count + 1) / day_count
    statistic = try_divide("running_squares", day_count**2 * long_run_variance)
    return (
        series_stats.withColumn(
            "lag_count",
            least(ceil(12 * (day_count / 100) ** 0.25).cast("int"), day_count - 1),
        )
        .withColumn(
            "kpss_statistic",
            when((day_count >= MIN_TEST_DAYS) & col("varies"), statistic),
        )
        .select("unique_id", "day_count", "lag_count", "kpss_statistic")
        .withColumn("is_stationary", col("kpss_statistic") <= KPSS_CRITICAL_VALUE)
    )


def _adf_statistic(values: np.ndarray, lags: int) -> float | None:
    degrees_of_freedom = len(values) - 2 * lags - 3
    if len(values) < MIN_TEST_DAYS or degrees_of_freedom < 1:
        return None
    diffs = sliding_window_view(np.diff(values), lags + 1)
    # Centring the columns replaces the intercept. With the lagged level and the current difference as the last two
    # columns, the level's t-statistic can be computed from the bottom-right 2x2 block of the QR factor R.
    regression_matrix = np.column_stack(
        [diffs[:, :-1], values[lags:-1] - values[lags], diffs[:, -1]]
    )
    r_factor = np.linalg.qr(
        regression_matrix - regression_matrix.mean(axis=0), mode="r"
    )
    residual_norms = np.abs(np.diag(r_factor))
    if np.any(
        residual_norms
        <= COLLINEARITY_TOLERANCE * np.linalg.norm(regression_matrix, axis=0)
    ):
        return None
    return float(
        r_factor[-2, -1]
        * np.sign(r_factor[-2, -2])
        / residual_norms[-1]
        * np.sqrt(degrees_of_freedom)
    )
