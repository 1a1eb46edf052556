"""Base class for streaming jobs that evict state by watermark and track dropped late rows."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from shelfcast.operators.columns import create_literal_dataframe
from shelfcast.session import session_setting, get_shuffle_partitions
from shelfcast.sources import files
from shelfcast.streaming.job import StreamJob

SECONDS_PER_DAY = 86_400

# Spark retains progress for the last 100 batches. Those take longer than this interval to run, so none are missed.
POLL_INTERVAL_SECONDS = 5

PROGRESS_SCHEMA = (
    "batch bigint, started_at timestamp, duration_ms bigint, watermark timestamp, late_rows bigint, "
    "state_rows bigint, released_rows bigint"
)


def day_to_timestamp(day: Column) -> Column:
    """Convert a date to a timestamp for watermarking. Using days since the epoch avoids any time zone dependence."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


class WatermarkedJob(StreamJob):
    """A stateful job. `state_partitions` defaults to the session's shuffle partitions and is fixed on the first run."""

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder)
        self.state_partitions = state_partitions or get_shuffle_partitions(spark)
        self._log = files.join(folder, "batches")

    def start(self, rows: DataFrame, **trigger: Any) -> StreamingQuery:
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", self.state_partitions
        ):
            return super().start(rows, **trigger)

    def follow(self, query: StreamingQuery) -> None:
        """Block until the query terminates or fails, recording progress metrics for each completed batch."""
        try:
            while not query.awaitTermination(POLL_INTERVAL_SECONDS):
                self._record(query)
        finally:
            self._record(query)

    def progress(self) -> DataFrame:
        """Return per-batch metrics across all runs: timing, dropped `late_rows`, and state rows held and evicted."""
        if not files.list_file_names(self.spark, self._log):
            return create_literal_dataframe(self.spark, [], PROGRESS_SCHEMA)
        return self.spark.read.json(self._log, PROGRESS_SCHEMA, multiLine=True)

    def late_rows(self, batch_progress: StreamingQueryProgress, watermark: str) -> int:
        """Count the rows that a batch dropped for being behind the previous batch's watermark.

        A stateful operator that feeds two branches of the query is reported twice, so deduplicate by operator name.
        """
        return sum(
            {
                op.operatorName: op.numRowsDroppedByWatermark
                for op in batch_progress.stateOperators
            }.values()
        )

    def _record(self, query: StreamingQuery) -> None:
        for batch_progress in query.recentProgress:
            path, previous_path = (
                files.version_path(self._log, batch_progress.batchId - offset)
                for offset in (0, 1)
            )
            if "addBatch" not in batch_progress.durationMs or files.exists(
                self.spark, path
            ):
                continue
            previous_metrics = (
                files.read_json(self.spark, previous_path)
                if files.exists(self.spark, previous_path)
                else batch_progress.eventTime
            )
            metrics = {
                "batch": batch_progress.batchId,
                "started_at": batch_progress.timestamp,
                "duration_ms": batch_progress.durationMs["triggerExecution"],
                "watermark": batch_progress.eventTime["watermark"],
                "late_rows": self.late_rows(
                    batch_progress, previous_metrics["watermark"]
                ),
                "state_rows": sum(
                    op.numRowsTotal for op in batch_progress.stateOperators
                ),
                "released_rows": sum(
                    op.numRowsRemoved for op in batch_progress.stateOperators
                ),
            }
            files.publish_json(self.spark, path, metrics)
