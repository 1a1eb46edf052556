"""Baseline forecasts used to benchmark trained models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    max_by,
    row_number,
    stddev_samp,
    when,
)

from shelfcast.operators.columns import SERIES_KEY
from shelfcast.operators.horizon import explode_horizon_steps

# The z-score for a two-sided 90% interval of a normal distribution.
INTERVAL_90_FACTOR = 1.64


def forecast_baselines(history: DataFrame, horizon: int) -> DataFrame:
    """Return naive, seasonal naive (same weekday) and seven-row mean forecasts, with a 90% interval for the mean."""
    y, ds = col("y"), col("ds")
    recency_rank = row_number().over(Window.partitionBy("unique_id").orderBy(ds.desc()))
    origins = (
        history.withColumn("recent", when(recency_rank <= 7, y))
        .groupBy("unique_id")
        .agg(
            F.max(ds).alias("last_ds"),
            max_by(y, ds).alias("naive"),
            array(
                [max_by(y, when(F.weekday(ds) == weekday, ds)) for weekday in range(7)]
            ).alias("by_weekday"),
            avg("recent").alias("mean7"),
            (INTERVAL_90_FACTOR * stddev_samp("recent")).alias("margin"),
        )
    )
    return explode_horizon_steps(origins, horizon).select(
        *SERIES_KEY,
        "step",
        "naive",
        coalesce(col("by_weekday")[F.weekday(ds)], "naive").alias("seasonal_naive"),
        "mean7",
        (col("mean7") - col("margin")).alias("mean7_lo_90"),
        (col("mean7") + col("margin")).alias("mean7_hi_90"),
    )
