"""Replay of a stored table through a streaming job, to bootstrap its state before it goes live."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, to_date, unix_date

from shelfcast.operators.columns import NUMERIC_TYPES, get_columns_by_type
from shelfcast.sources import files
from shelfcast.streaming.job import StreamJob

DEFAULT_BATCHES = 3


def backfill(job: StreamJob, df: DataFrame, batches: int = DEFAULT_BATCHES) -> str:
    """Replay rows unchanged, in arrival order and in similarly sized batches, and return the job's input folder.

    The job catches up after each batch is written. An interrupted backfill resumes from the first missing batch.
    """
    input_dir = files.join(job.folder, "inbox")
    for _ in deliver_pending_batches(
        df, job.arrival_order, input_dir, files.join(job.folder, "backfill"), batches
    ):
        job.catch_up(input_dir)
    return input_dir


def deliver_pending_batches(
    df: DataFrame, order_column: str, input_dir: str, progress_dir: str, batches: int
) -> Iterator[None]:
    """Write the batches not yet recorded in `progress_dir`, yielding after each, or once if none are pending."""
    spark = df.sparkSession
    order_key = _numeric_order_key(df, order_column)
    split_points_path = files.join(progress_dir, "cuts.json")
    if not files.exists(spark, split_points_path):
        quantiles = [index / batches for index in range(1, batches)]
        split_points = (
            df.agg(percentile_approx(order_key, quantiles, 10 * batches)).first()[0]
            if quantiles
            else None
        )
        files.publish_json(spark, split_points_path, sorted(set(split_points or [])))
    boundaries = [None, *files.read_json(spark, split_points_path), None]

    pending_batches = range(
        files.get_latest_version(spark, progress_dir) + 1, len(boundaries)
    )
    for batch_number in pending_batches:
        lower_bound = boundaries[batch_number - 1]
        upper_bound = boundaries[batch_number]
        batch_df = df if lower_bound is None else df.filter(order_key > lower_bound)
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(order_key <= upper_bound)
        )
        batch_df.write.mode("overwrite").parquet(
            files.join(input_dir, f"backfill-{batch_number:05d}")
        )
        files.publish_json(
            spark,
            files.version_path(progress_dir, batch_number),
            {"until": upper_bound},
        )
        yield
    if not pending_batches:
        yield


def _numeric_order_key(df: DataFrame, order_column: str) -> Column:
    return (
        col(order_column)
        if order_column in get_columns_by_type(df, NUMERIC_TYPES)
        else unix_date(to_date(order_column))
    )
