"""Point-in-time feature lookup: a series' features as they were known before a given date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, row_number, when

from shelfcast.operators.as_of import timelines, with_earlier_figures
from shelfcast.operators.lags import (
    DEFAULT_LAGS,
    DEFAULT_WINDOW_SIZE,
    series_window,
    lag_by_rows,
)


def build_next_day_features(
    column: str,
    prefix: str,
    lags: Sequence[int] = DEFAULT_LAGS,
    window_size: int = DEFAULT_WINDOW_SIZE,
) -> dict[str, Column]:
    """Build the `lags.build_lag_columns` features for the days after a panel row, up to the series' next row."""
    lagged_window = series_window().rowsBetween(2 - 2 * window_size, 1 - window_size)
    is_full_window = count(column).over(lagged_window) == window_size
    return {
        **{f"{prefix}_lag{lag}": lag_by_rows(column, lag - 1) for lag in lags},
        f"{prefix}_expanding_mean": avg(column).over(
            series_window().rowsBetween(Window.unboundedPreceding, 0)
        ),
        f"{prefix}_rolling_mean": when(is_full_window, avg(column).over(lagged_window)),
    }


def with_point_in_time_features(
    df: DataFrame,
    history: DataFrame,
    series_column: str,
    date_column: str,
    features: Mapping[str, Column],
) -> DataFrame:
    """As-of join each row to the features of its series' latest history row before its date, avoiding data leakage.

    `known_rows` counts the history rows before that date, and `last_ds` is the date of the latest one. If there are
    none, or the series or date is null, the count is 0 and the other added columns are null. A history read from a
    `SeriesTable` is not shuffled.
    """
    feature_columns = {
        "known_rows": row_number().over(series_window()).cast("bigint"),
        "last_ds": col("ds"),
        **features,
    }
    feature_timelines = timelines(history, col("unique_id"), "ds", feature_columns)
    joined = with_earlier_figures(
        df, feature_timelines, col(series_column), date_column, "_known"
    )
    return joined.select(*df.columns, "_known.*").fillna(0, ["known_rows"])
