"""Forecast accuracy per day and model, updated incrementally as actual sales arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from shelfcast.functions.metrics import Metric
from shelfcast.operators.columns import PANEL_COLUMNS
from shelfcast.operators.evaluation import (
    scores_by_model,
    join_actuals,
    get_model_columns,
    score,
)
from shelfcast.sources.tables import DEMAND_PANEL
from shelfcast.streaming.job import MergeJob

# Store sums rather than means, since sums can be updated incrementally as more actuals arrive for a day.
ERROR_SUMS: dict[str, Metric] = {
    "error_sum": lambda actual, predicted: F.sum(predicted - actual),
    "absolute_sum": lambda actual, predicted: F.sum(F.abs(predicted - actual)),
    "square_sum": lambda actual, predicted: F.sum(
        (predicted - actual) * (predicted - actual)
    ),
}


class ForecastAccuracyStream(MergeJob):
    """Evaluates stored forecasts against incoming actuals. The table has one row per day and model."""

    source = DEMAND_PANEL.only(*PANEL_COLUMNS)
    arrival_order = "ds"
    schema = "ds date, model string, pair_count bigint, error_sum double, absolute_sum double, square_sum double"

    def __init__(self, spark: SparkSession, folder: str, forecasts_df: DataFrame):
        super().__init__(spark, folder)
        self.forecasts = forecasts_df

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Compute the error sums for a batch, reading only the forecasts within its date range."""
        min_date, max_date = batch_df.agg(F.min("ds"), F.max("ds")).first()
        joined_df = join_actuals(
            self.forecasts.filter(col("ds").between(lit(min_date), lit(max_date))),
            batch_df,
        )
        return scores_by_model(
            score(joined_df, ["ds"], get_model_columns(self.forecasts), ERROR_SUMS)
        )

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("pair_count", *ERROR_SUMS)]
        return existing_df.unionByName(updates_df).groupBy("ds", "model").agg(*sums)

    def result(self) -> DataFrame:
        pair_count = col("pair_count")
        return self.table.read().select(
            "ds",
            "model",
            pair_count,
            sqrt(col("square_sum") / pair_count).alias("rmse"),
            (col("absolute_sum") / pair_count).alias("mae"),
            (col("error_sum") / pair_count).alias("bias"),
        )
