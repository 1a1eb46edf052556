"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.operators.columns import create_literal_dataframe
from shelfcast.sources import files
from shelfcast.sources.merged_table import DeltaTable
from shelfcast.sources.tables import Table

STREAM_SOURCE = "stream"


class StreamJob(ABC):
    """Write a stream to a table. The table and checkpoint share one folder, from which a restarted job resumes."""

    # The columns that the job reads, and the column that defines arrival order.
    source: ClassVar[Table]
    arrival_order: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, rows: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query. Without a trigger such as `processingTime="1 minute"`, it stops once it has caught up."""
        writer = self.writer(rows).option(
            "checkpointLocation", files.join(self.folder, "progress")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the new files in `input_dir`, either all at once or `files_per_batch` at a time.

        Files are batched by modification time, so files delivered in order are processed in order.
        """
        self.follow(
            self.start(self.source.stream(self.spark, input_dir, files_per_batch))
        )

    def follow(self, query: StreamingQuery) -> None:
        """Block until a query returned by `start` terminates or fails."""
        query.awaitTermination()

    @abstractmethod
    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return the configured stream writer, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""


class MergeJob(StreamJob):
    """A job with mergeable aggregates, whose only state is its output table.

    Each batch writes only its own partial aggregates. Rows are included no matter how late they arrive, and nothing
    accumulates in the streaming state store.
    """

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = DeltaTable(
            spark, files.join(folder, "table"), self.schema, self.combine
        )

    @abstractmethod
    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Transform a batch into rows that match the table's schema."""

    @abstractmethod
    def combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Merge existing and new rows into one row per key."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one batch idempotently. The table skips batches that are already committed."""
        self.table.merge(
            self.contributions(batch_df), self.combine, STREAM_SOURCE, batch_id
        )

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.foreachBatch(self.process)

    def result(self) -> DataFrame:
        return self.table.read()

    def last_batch(self) -> int:
        """Return the ID of the last batch committed to the table, or -1 if there is none."""
        return self.table.applied().get(STREAM_SOURCE, -1)

    def write_batch(self, output_name: str, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows to a side output. Call this before merging the batch; a retry overwrites the rows."""
        rows.write.mode("overwrite").parquet(
            files.join(self.folder, output_name, f"batch={batch_id}")
        )

    def read_batches(self, output_name: str, schema: str) -> DataFrame:
        """Read a side output for all committed batches, including the `batch` partition column."""
        schema = f"{schema}, batch bigint"
        last_batch_id = self.last_batch()
        if last_batch_id < 0:
            return create_literal_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(files.join(self.folder, output_name))
            .filter(f"batch <= {last_batch_id}")
        )
