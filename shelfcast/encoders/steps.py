"""Stateless pipeline transformers that wrap the preprocessing operators. Only their settings are persisted."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.encoders.base import Configurable, Setting
from shelfcast.functions.dates import date_parts, is_national_holiday
from shelfcast.functions.text import tokens
from shelfcast.operators import lags, panel
from shelfcast.operators.aggregation import apply_rules
from shelfcast.operators.columns import drop_null_rows, model_ready
from shelfcast.operators.lags import DEFAULT_LAGS, DEFAULT_WINDOW_SIZE, ROLLING_WINDOWS


class NamedStep(Configurable, Transformer):
    """Base class for steps. Subclasses declare `Setting`s, implement `_transform`, and must be importable."""


class DropIncompleteRows(NamedStep):
    """Drops rows with a null in any of the given columns."""

    columns = Setting("The columns that must not be null")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_null_rows(dataset, *self.settings.columns)


class DropColumns(NamedStep):
    """Drops columns, ignoring any that do not exist."""

    columns = Setting("The columns to drop")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.settings.columns)


class RenameColumns(NamedStep):
    """Renames columns, ignoring any that do not exist."""

    names = Setting("The new name of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumnsRenamed(self.settings.names)


class MergePeriods(NamedStep):
    """Aggregates to one row per series and period; see `panel.aggregate_by_period`."""

    series = Setting("The column that names the series")
    day = Setting("The column of dates")
    sums = Setting("The columns that are added up", ())
    latest = Setting("The columns that take their last known value", ())
    order = Setting("The columns that order the rows of one date", ())
    frequency = Setting("The length of a period", "day")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return panel.aggregate_by_period(dataset, **vars(self.settings))


class Aggregate(NamedStep):
    """Aggregates each group using per-column rules; see `aggregation.apply_rules`."""

    keys = Setting("The columns that form the groups")
    rules = Setting("The rule of each column")
    order = Setting("The columns by which 'first' and 'last' go", ())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_rules(dataset, **vars(self.settings))


class Regularize(NamedStep):
    """Resamples all columns into a gap-free panel; see `panel.regularize`."""

    series = Setting("The column that names the series")
    day = Setting("The column of dates")
    target = Setting("The column that is added up, and is 0 in empty periods")
    order = Setting("The columns that order the rows of one date")
    frequency = Setting("The length of a period", "day")
    fill_numbers = Setting(
        "What numbers are before a series' first value, if not its usual value", None
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return panel.regularize(dataset, **vars(self.settings))


class BuildForecastPanel(NamedStep):
    """Builds the input panel for a forecaster; see `panel.forecast_panel`."""

    series = Setting("The column that becomes `unique_id`")
    day = Setting("The column that becomes `ds`")
    target = Setting("The column that becomes `y`")
    rules = Setting("The rule of each further column", None)
    frequency = Setting("The length of a period", "day")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return panel.forecast_panel(dataset, **vars(self.settings))


class ForwardBackwardFill(NamedStep):
    """Forward- and backward-fills nulls within each series; see `panel.fill_both_ways`."""

    columns = Setting("The columns to fill")
    series = Setting("The column that names the series", "unique_id")
    day = Setting("The column of dates", "ds")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return panel.fill_both_ways(dataset, **vars(self.settings))


class Difference(NamedStep):
    """Replaces columns with their first differences; see `lags.replace_with_differences`."""

    columns = Setting("The columns to swap")
    order = Setting("The number or date that orders a group's rows")
    keys = Setting("The columns that form the groups", ())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return lags.replace_with_differences(dataset, **vars(self.settings))


class Lags(NamedStep):
    """Replaces a panel column with lag and rolling mean features; see `lags.replace_with_lags`."""

    column = Setting("The column to swap")
    lags = Setting("How many rows back the single values lie", DEFAULT_LAGS)
    window = Setting(
        "The rows in the rolling mean, and how far back it ends", DEFAULT_WINDOW_SIZE
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return lags.replace_with_lags(dataset, **vars(self.settings))


class LagFeatures(NamedStep):
    """Adds per-series lags as `<column>_lag<n>`. Keeps the original column, so it can be used on the target."""

    column = Setting("The column to look back in", "y")
    lags = Setting("How many rows back the values lie", DEFAULT_LAGS)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column = self.settings.column
        offsets = self.settings.lags
        if any(offset < 1 for offset in offsets):
            raise ValueError("An earlier value lies at least one row back")
        return dataset.withColumns(
            {
                f"{column}_lag{offset}": lags.lag_by_rows(column, offset)
                for offset in offsets
            }
        )


class RollingStats(NamedStep):
    """Adds rolling statistics of daily means; see `lags.with_rolling_daily_stats`."""

    day = Setting("The column of dates")
    column = Setting("The column of values")
    windows = Setting("The numbers of dates in the windows", ROLLING_WINDOWS)
    min_periods = Setting("The known means that a window needs, if not all", None)
    fill = Setting("What stands in for missing figures", None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return lags.with_rolling_daily_stats(dataset, **vars(self.settings))


class SlotLags(NamedStep):
    """Adds lagged values from the same intraday position on previous dates; see `lags.with_slot_lags`."""

    day = Setting("The column of dates")
    column = Setting("The column of values")
    order = Setting("The number that orders the rows of one date")
    max_lag = Setting("How many dates to look back", 3)
    fill = Setting("What stands in for missing values", None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return lags.with_slot_lags(dataset, **vars(self.settings))


class DateParts(NamedStep):
    """Adds calendar features; see `dates.date_parts`."""

    day = Setting("The column of dates")
    parts = Setting("The parts to add", ("year", "month", "day", "dayofweek"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            date_parts(col(self.settings.day), self.settings.parts)
        )


class HolidayFlag(NamedStep):
    """Sets `is_holiday` from the national holiday calendar."""

    day = Setting("The column of dates", "ds")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "is_holiday", is_national_holiday(col(self.settings.day))
        )


class Tokenize(NamedStep):
    """Tokenizes the given text columns into a `tokens` column."""

    columns = Setting("The columns to split")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("tokens", tokens(self.settings.columns))


class PrepareModelInput(NamedStep):
    """Reduces the input to numeric and date columns; see `columns.model_ready`."""

    drop = Setting("Further columns to drop", ())
    fill = Setting("What stands in for missing numbers", 0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return model_ready(dataset, **vars(self.settings))
