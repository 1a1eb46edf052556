"""Time series features: lags, rolling statistics and differences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    stddev_samp,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from shelfcast.functions.dates import month_index, week_start
from shelfcast.functions.numeric import look_up
from shelfcast.operators.columns import (
    get_columns_by_type,
    drop_null_rows,
    quoted,
    require_columns,
)
from shelfcast.operators.ordering import (
    BLOCK_COLUMN,
    with_range_blocks,
    with_row_index,
    with_previous_row,
)

DEFAULT_LAGS = (1, 2, 7)
DEFAULT_WINDOW_SIZE = 7
ROLLING_WINDOWS = (7, 14, 21)
ROLLING_AGGREGATES = {"mean": avg, "std": stddev_samp, "sum": F.sum}


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date. Each partition has at most one row per date."""
    return Window.partitionBy("unique_id").orderBy("ds")


def lag_by_rows(column: str, rows: int) -> Column:
    """Lag a column by a number of rows within its series, returning null if there is no such row."""
    return expr(
        f"lag({quoted(column)}, {rows}) OVER (PARTITION BY unique_id ORDER BY ds)"
    )


def lag_by_days(value: Column | str, days: int) -> Column:
    """Lag a value by an exact number of calendar days within its series, returning null if that date is missing."""
    return F.max(value).over(
        Window.partitionBy("unique_id")
        .orderBy(unix_date("ds"))
        .rangeBetween(-days, -days)
    )


def build_lag_columns(
    column: str, lags: Sequence[int] = DEFAULT_LAGS, window: int = DEFAULT_WINDOW_SIZE
) -> dict[str, Column]:
    """Build a column's lags, its expanding mean over prior rows, and a full-window rolling mean lagged by `window`."""
    base_window = series_window()
    expanding_window = base_window.rowsBetween(Window.unboundedPreceding, -1)
    lagged_window = base_window.rowsBetween(1 - 2 * window, -window)
    is_full = count(column).over(lagged_window) == window
    return {
        **{f"{column}_lag{lag}": lag_by_rows(column, lag) for lag in lags},
        f"{column}_expanding_mean_lag1": avg(column).over(expanding_window),
        f"{column}_rolling_mean_lag{window}_window_size{window}": when(
            is_full, avg(column).over(lagged_window)
        ),
    }


def replace_with_lags(
    panel: DataFrame,
    column: str,
    lags: Sequence[int] = DEFAULT_LAGS,
    window: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Replace a column that is unknown at prediction time with its lag features. Lags count rows, not days."""
    require_columns(panel, ["unique_id", "ds", column])
    return panel.withColumns(build_lag_columns(column, lags, window)).drop(column)


def extend_lags_to_future(
    history: DataFrame,
    future: DataFrame,
    column: str,
    lags: Sequence[int] = DEFAULT_LAGS,
    window: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Apply `replace_with_lags` to future rows, using `history` for lags that fall before the horizon."""
    history_values = history.select("unique_id", "ds", column)
    combined = future.withColumn("_ahead", lit(True)).unionByName(
        history_values, allowMissingColumns=True
    )
    return (
        replace_with_lags(combined, column, lags, window)
        .filter("_ahead")
        .drop("_ahead")
    )


def with_prior_period_features(panel: DataFrame, column: str = "y") -> DataFrame:
    """Add a column's value a day, a week and a month earlier, and its sums over the previous week and month."""
    ds = col("ds")
    base_window = Window.partitionBy("unique_id")
    days_since_last_month = datediff(ds, add_months(ds, -1))
    month_lag = look_up(
        days_since_last_month,
        {days: lag_by_days(column, days) for days in range(28, 32)},
    )
    return panel.withColumns(
        {
            f"{column}_day_before": lag_by_days(column, 1),
            f"{column}_week_before": lag_by_days(column, 7),
            f"{column}_month_before": month_lag,
            "previous_week_sum": F.sum(column).over(
                base_window.orderBy(unix_date(week_start(ds))).rangeBetween(-7, -7)
            ),
            "previous_month_sum": F.sum(column).over(
                base_window.orderBy(month_index(ds)).rangeBetween(-1, -1)
            ),
        }
    )


def series_difference(column: str) -> Column:
    """Return the first difference within each series, or 0 for the first row and wherever either value is null."""
    return coalesce(col(column) - lag_by_rows(column, 1), lit(0))


def replace_with_differences(
    rows: DataFrame, columns: Sequence[str], order: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Replace each column with `<column>_diff`, its first difference over the whole table or within groups of any size.

    The difference is 0 for the first row and wherever either value is null. `order` must be a numeric or date column
    that is unique within a group. With a date column, the number of dates bounds group size, so range blocks are skipped.
    """
    require_columns(rows, [*columns, order, *keys])
    integer_columns = get_columns_by_type(rows, (IntegralType,))
    diff_exprs = {}
    for name in columns:
        value = col(name).cast("bigint") if name in integer_columns else col(name)
        diff_exprs[f"{name}_diff"] = coalesce(value - col("_previous")[name], lit(0))
    if order in get_columns_by_type(rows, (DateType,)):
        lagged = rows.withColumn(
            "_previous",
            F.lag(struct(*columns)).over(Window.partitionBy(*keys).orderBy(order)),
        )
    else:
        lagged = with_previous_row(
            with_range_blocks(rows, order), keys, order, columns, "_previous"
        )
    return lagged.withColumns(diff_exprs).drop(*columns, "_previous", BLOCK_COLUMN)


def with_rolling_daily_stats(
    rows: DataFrame,
    day: str,
    column: str,
    windows: Sequence[int] = ROLLING_WINDOWS,
    min_periods: int | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Add a column's daily mean, and rolling statistics of those means over the dates present in the data.

    A window requires `min_periods` non-null means, by default its full size. Null statistics are replaced with `fill`.
    The windows run over one row per date, so both the single window partition and the broadcast stay small.
    """
    mean_column = f"daily_{column}"
    rolling_exprs = {}
    for size in windows:
        rolling_window = Window.orderBy(day).rowsBetween(1 - size, Window.currentRow)
        has_min_periods = count(mean_column).over(rolling_window) >= (
            size if min_periods is None else min_periods
        )
        for name, agg_fn in ROLLING_AGGREGATES.items():
            rolling_exprs[f"{column}_{name}_{size}d"] = when(
                has_min_periods, agg_fn(mean_column).over(rolling_window)
            )
    daily_stats = (
        drop_null_rows(rows, day)
        .groupBy(day)
        .agg(avg(column).alias(mean_column))
        .withColumns(rolling_exprs)
    )
    joined = rows.join(
        broadcast(daily_stats if fill is None else daily_stats.fillna(fill)),
        day,
        "left",
    )
    return joined.select(*rows.columns, mean_column, *rolling_exprs)


def with_slot_lags(
    rows: DataFrame,
    day: str,
    column: str,
    order: str,
    max_lag: int = 3,
    fill: float | None = None,
) -> DataFrame:
    """Add `slot`, the zero-based row index within each date, and the column's values for that slot on previous dates.

    Rows with a null date are dropped. A slot has at most one row per date, which bounds its window partition.
    """
    indexed = with_row_index(
        with_range_blocks(drop_null_rows(rows, day), order), [day], order, "slot"
    ).drop(BLOCK_COLUMN)
    slot_window = Window.partitionBy("slot").orderBy(day)
    lags = {
        f"{column}_lag_{lag}": F.lag(column, lag).over(slot_window)
        for lag in range(1, max_lag + 1)
    }
    lagged = indexed.withColumns(lags)
    return lagged if fill is None else lagged.fillna(fill, list(lags))
