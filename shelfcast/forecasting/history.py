"""Helpers for preparing training history and joining actuals for evaluation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators.columns import SERIES_KEY
from shelfcast.operators.tasks import repartition_by_keys


def get_history_before(panel: DataFrame, cutoff: date) -> DataFrame:
    """Return the panel's rows before the cutoff, treating null sales as zero."""
    return panel.filter(col("ds") < cutoff).fillna(0.0, ["y"])


def repartition_by_series(panel: DataFrame) -> DataFrame:
    """Repartition by series into tasks of bounded size. Features cost far more than the small row size suggests."""
    return repartition_by_keys(panel, ["unique_id"])


def with_actuals(
    forecasts: DataFrame, panel: DataFrame, start_date: date, column: str = "y"
) -> DataFrame:
    """Left join the actual for each forecast date, null if missing. Only panel rows from `start_date` on are read."""
    return forecasts.join(
        panel.filter(col("ds") >= start_date).select(*SERIES_KEY, column),
        SERIES_KEY,
        "left",
    )
