"""Forecast accuracy per series from a stream-stream join of forecasts and actuals, whichever arrives first."""

from collections.abc import Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, sqrt, try_divide, when

from shelfcast.functions.numeric import nan_to_null, total
from shelfcast.operators.columns import (
    PANEL_COLUMNS,
    SERIES_KEY,
    drop_null_rows,
    stack_rows,
)
from shelfcast.sources import files
from shelfcast.sources.tables import (
    DELIVERED_MODELS,
    DEMAND_PANEL,
    MODEL_FORECASTS,
    Table,
)
from shelfcast.streaming.backfill import DEFAULT_BATCHES, deliver_pending_batches
from shelfcast.streaming.job import MergeJob
from shelfcast.streaming.watermarked import WatermarkedJob, day_to_timestamp

GRACE_DAYS = 7

# The watermark starts at the Unix epoch and would drop earlier dates. This offset shifts every date past the epoch.
EPOCH_SHIFT_DAYS = date(1970, 1, 1).toordinal()

SUM_COLUMNS = ("forecast_count", "pair_count", "absolute_sum", "square_sum")


class ForecastMatchingStream(WatermarkedJob, MergeJob):
    """Join two streams that each arrive in `ds` order, within `grace_days`. Either may lead by any amount.

    A row stays in the state store until both streams are `grace_days` past its date. Spark derives the watermark from
    the current run's rows, so no state is evicted in a run where one stream is idle. Rows behind the watermark are
    counted in `progress`. The output table holds running sums per series and model: a forecast is counted when it
    first arrives, and its error is added when it is matched with an actual.
    """

    source = DEMAND_PANEL.only(*PANEL_COLUMNS)
    arrival_order = "ds"
    schema = (
        "unique_id string, model string, forecast_count bigint, pair_count bigint, absolute_sum double, "
        "square_sum double, last_paired_ds date"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: Sequence[str] = DELIVERED_MODELS,
        grace_days: int = GRACE_DAYS,
        state_partitions: int | None = None,
    ):
        if grace_days < 1:
            raise ValueError(
                "A day's rows may span several batches, so the grace must be at least one day"
            )
        super().__init__(spark, folder, state_partitions)
        self.models, self.grace_days = models, grace_days
        columns = {
            **MODEL_FORECASTS.only(*SERIES_KEY).columns,
            **dict.fromkeys(models, "double"),
        }
        self.sources = Table(MODEL_FORECASTS.name, columns), self.source

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the new files in the `model_forecasts` and `demand_panel` subdirectories of `input_dir`."""
        streams = [
            table.stream(self.spark, files.join(input_dir, table.name), files_per_batch)
            for table in self.sources
        ]
        self.follow(self.start(self.events(*streams)))

    def backfill(
        self,
        forecasts_df: DataFrame,
        actuals_df: DataFrame,
        batches: int = DEFAULT_BATCHES,
    ) -> None:
        """Replay two stored tables in lockstep, batching each separately and resuming any earlier backfill."""
        input_dir = files.join(self.folder, "inbox")
        progress_dir = files.join(self.folder, "backfill")
        batch_iterators = [
            deliver_pending_batches(
                df,
                self.arrival_order,
                files.join(input_dir, table.name),
                files.join(progress_dir, table.name),
                batches,
            )
            for df, table in zip((forecasts_df, actuals_df), self.sources)
        ]
        for _ in zip_longest(*batch_iterators):
            self.catch_up(input_dir)

    def events(self, forecasts_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
        """Build the input stream for `start`: each forecast once with a null `y`, and again when its `y` is known."""
        join_keys = ["unique_id", "instant"]
        deduplicated_df = self._watermarked(
            forecasts_df.select(*SERIES_KEY, *self.models)
        ).dropDuplicates(join_keys)
        sales_df = drop_null_rows(
            self._watermarked(actuals_df.select(PANEL_COLUMNS)), "y"
        ).drop("ds")
        return deduplicated_df.drop("instant").unionByName(
            deduplicated_df.join(sales_df, join_keys).drop("instant"),
            allowMissingColumns=True,
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        def build_metric_columns(model: str) -> dict[str, Column | str]:
            predicted = nan_to_null(col(model))
            error = predicted - col("y")
            return {
                "model": model,
                "forecast_count": (predicted.isNotNull() & col("y").isNull()).cast(
                    "bigint"
                ),
                "pair_count": error.isNotNull().cast("bigint"),
                "absolute_sum": F.abs(error),
                "square_sum": error * error,
                "last_paired_ds": when(error.isNotNull(), col("ds")),
            }

        return batch_df.select(
            "unique_id", stack_rows(map(build_metric_columns, self.models))
        ).filter("forecast_count + pair_count > 0")

    def combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        aggregates = [
            *(total(name).alias(name) for name in SUM_COLUMNS),
            F.max("last_paired_ds").alias("last_paired_ds"),
        ]
        return (
            existing_df.unionByName(new_df)
            .groupBy("unique_id", "model")
            .agg(*aggregates)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one batch. An already committed batch must still be fully consumed to advance the join state."""
        if batch_id > self.last_batch():
            super().process(batch_df, batch_id)
        else:
            batch_df.write.format("noop").mode("overwrite").save()

    def result(self) -> DataFrame:
        return self.table.read().select(
            "unique_id",
            "model",
            "pair_count",
            (col("forecast_count") - col("pair_count")).alias("unpaired_count"),
            "last_paired_ds",
            sqrt(try_divide("square_sum", "pair_count")).alias("rmse"),
            try_divide("absolute_sum", "pair_count").alias("mae"),
        )

    def _watermarked(self, df: DataFrame) -> DataFrame:
        event_time = day_to_timestamp(date_add("ds", EPOCH_SHIFT_DAYS))
        return df.withColumn("instant", event_time).withWatermark(
            "instant", f"{self.grace_days} days"
        )
