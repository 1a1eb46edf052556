"""Forecasts per planning period, at any frequency, computed directly from irregular transactions.

Periods without transactions are treated as 0 for every series. These zero rows are never materialized: they only
affect the sample count, not the other cross-product sums needed for least squares.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from shelfcast.forecasting.autoregression import Autoregression, compute_moments
from shelfcast.functions.dates import parse_frequency
from shelfcast.functions.numeric import total
from shelfcast.operators.columns import drop_null_rows, alias_columns
from shelfcast.sources.workspace import materialize

PERIOD_LAGS = (1, 2)


def forecast_by_period(
    rows: DataFrame,
    series: str,
    day: str,
    target: str,
    *,
    frequency: str,
    cutoff: date,
    horizon: int,
    lags: Sequence[int] = PERIOD_LAGS,
) -> DataFrame:
    """Return `period_start`, the actual total `y` and the forecast `yhat` per `step` for each series with history.

    Step 1 is the period containing the cutoff. The history covers all earlier periods, starting from the first in
    which any series has a row. A single linear autoregressive model is fitted on all series and applied recursively.
    """
    if not lags or min(horizon, *lags) < 1:
        raise ValueError("The horizon and the lags must be at least one period")
    freq = parse_frequency(frequency)
    cutoff_period = freq.number(lit(cutoff))
    indexed_df = drop_null_rows(rows, series, day).select(
        series, freq.number(col(day)) - cutoff_period + 1, target
    )
    totals_df = materialize(
        indexed_df.toDF("series", "step", "y")
        .groupBy("series", "step")
        .agg(total("y").alias("y"))
    )

    def sum_by_step(steps: range) -> Column:
        return array([total(when(col("step") == step, col("y"))) for step in steps])

    agg_exprs = {
        "start": F.min("step"),
        "latest": sum_by_step(range(0, -max(lags), -1)),
        "y": sum_by_step(range(1, horizon + 1)),
    }
    origins_df = (
        totals_df.groupBy("series").agg(*alias_columns(agg_exprs)).filter("start < 1")
    )
    model = _fit(
        totals_df.filter("step < 1"),
        lags,
        *origins_df.agg(count("*"), zeroifnull(F.min("start"))).first(),
    )
    actual_forecast_pairs = arrays_zip(
        "y", model.continuation(col("latest"), horizon).alias("yhat")
    )
    steps_df = origins_df.select(
        col("series").alias(series),
        posexplode(actual_forecast_pairs).alias("_place", "_pair"),
    )
    period_exprs = {
        "period_start": freq.opening(cutoff_period + col("_place")),
        "step": col("_place") + 1,
    }
    return steps_df.select(series, *alias_columns(period_exprs), "_pair.*")


def _fit(
    history_df: DataFrame, lags: Sequence[int], n_series: int, start_step: int
) -> Autoregression:
    """Fit the model by exploding each observed period into the training examples that use it as the target or a lag."""
    first_target_step = start_step + max(lags)
    col_name_by_lag = {0: "y", **{lag: f"y_lag{lag}" for lag in lags}}
    exploded_df = history_df.withColumn(
        "lag", explode(lit(list(col_name_by_lag)))
    ).withColumn("step", col("step") + col("lag"))
    agg_exprs = {
        name: total(when(col("lag") == lag, col("y"))).cast("double")
        for lag, name in col_name_by_lag.items()
    }
    examples_df = (
        exploded_df.filter(col("step").between(first_target_step, 0))
        .groupBy("series", "step")
        .agg(*alias_columns(agg_exprs))
    )
    moments = compute_moments(examples_df, lags)
    moments.products[0, 0] = n_series * max(1 - first_target_step, 0)
    return moments.fit()
