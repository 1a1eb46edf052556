"""Forecast horizon dates for each series, and the covariates known in advance for them."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    explode,
    lit,
    raise_error,
    sequence,
    struct,
    when,
)

from shelfcast.functions.dates import is_national_holiday
from shelfcast.operators.aggregation import get_latest_rows
from shelfcast.operators.columns import SERIES_KEY, require_columns
from shelfcast.operators.panel import fill_both_ways
from shelfcast.operators.seasons import with_season_flag


def filter_date_range(panel: DataFrame, start: date, num_days: int) -> DataFrame:
    """Filter a panel to `num_days` consecutive days beginning on `start`."""
    return panel.filter(col("ds").between(start, start + timedelta(days=num_days - 1)))


def explode_horizon_steps(origins: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into one row per horizon `step`, with `ds` set to `last_ds` plus `step` days."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one day")
    steps = origins.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps.withColumn("ds", date_add("last_ds", "step"))


def build_future_frame(
    history: DataFrame, horizon: int, attributes: Sequence[str] = ()
) -> DataFrame:
    """Build rows for the `horizon` days after each series' last date, carrying forward `attributes` from that date."""
    origins = get_latest_rows(
        history.select(*SERIES_KEY, *attributes),
        ["unique_id"],
        ["ds"],
        last_ds=F.max("ds"),
    )
    return explode_horizon_steps(origins, horizon).select(
        *SERIES_KEY, "step", "last_ds", *attributes
    )


def join_plan(future: DataFrame, plan: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left join planned values to future rows. Identical plan rows are deduplicated; conflicting ones raise an error."""
    require_columns(plan, [*SERIES_KEY, *columns])
    if not columns:
        return future
    values = struct(*columns)
    daily_plan = plan.groupBy(SERIES_KEY).agg(
        F.min(values).alias("_least"), F.max(values).alias("_greatest")
    )
    error_message = concat_ws(
        " ",
        lit("The plan has rows that disagree for"),
        struct(SERIES_KEY).cast("string"),
    )
    validated_values = when(
        col("_least") != col("_greatest"), raise_error(error_message)
    ).otherwise(col("_least"))
    return (
        future.join(daily_plan, SERIES_KEY, "left")
        .withColumn("_plan", validated_values)
        .select(*future.columns, "_plan.*")
    )


def join_plan_and_fill_gaps(
    future: DataFrame, plan: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply `join_plan`, then forward- and backward-fill missing values from each series' other future rows."""
    return fill_both_ways(join_plan(future, plan, columns), *SERIES_KEY, columns)


def with_holiday_and_season_flags(
    future: DataFrame, season_sheet: DataFrame | None
) -> DataFrame:
    """Set `is_holiday` from the national calendar, and `in_season` from `season_sheet` if one is provided."""
    with_holidays = future.withColumn("is_holiday", is_national_holiday(col("ds")))
    return (
        with_holidays
        if season_sheet is None
        else with_season_flag(with_holidays, season_sheet)
    )
