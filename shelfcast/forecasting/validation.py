"""Time series cross-validation of the panel forecaster on the most recent history."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from shelfcast.forecasting.forecaster import Forecaster
from shelfcast.operators.columns import SERIES_KEY
from shelfcast.operators.panel import MISSING_DATE
from shelfcast.session import run_concurrently
from shelfcast.sources.workspace import materialize


class ValidationResult(NamedTuple):
    """Backtest predictions, each with its `cutoff` and actual `y`, and forecasts for future dates."""

    backtest: DataFrame
    forecasts: DataFrame


def validate_and_forecast(
    history_df: DataFrame, forecaster: Forecaster, horizon: int, windows: int = 1
) -> ValidationResult:
    """Backtest on the last `windows` holdout windows of `horizon` days each, and forecast future dates.

    Each window's cutoff is the day before it starts. Backtest models are trained once, on data up to the first
    cutoff, and predict all windows in a single pass by replicating each series per cutoff. Future dates are forecast
    by models trained on the full history.
    """
    max_date = history_df.agg(F.max("ds")).first()[0] or MISSING_DATE
    cutoffs = [
        max_date - timedelta(days=horizon * offset) for offset in range(windows, 0, -1)
    ]

    def run_backtest() -> DataFrame:
        replicated_df = history_df.withColumn("cutoff", explode(lit(cutoffs))).filter(
            col("ds") <= col("cutoff")
        )
        origins_df = replicated_df.withColumn(
            "unique_id", struct("unique_id", "cutoff")
        )
        predictions_df = forecaster.fit(
            history_df.filter(col("ds") <= cutoffs[0]), continuing=origins_df
        ).predict(horizon)
        actuals_df = history_df.select(
            *SERIES_KEY, col(forecaster.inputs.target).alias("y")
        )
        flattened_df = predictions_df.select(
            "unique_id.*", "ds", "step", *forecaster.models
        )
        return materialize(
            flattened_df.join(actuals_df.filter(col("ds") > cutoffs[0]), SERIES_KEY)
        )

    def run_forecast() -> DataFrame:
        return materialize(forecaster.fit(history_df).predict(horizon))

    return ValidationResult(
        *run_concurrently(history_df.sparkSession, [run_backtest, run_forecast])
    )
