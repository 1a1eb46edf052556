"""Repartitioning by row count, so that larger tables get more partitions rather than larger ones.

Spark sizes partitions by compressed bytes, so highly compressible rows can exhaust task memory when sorted or hashed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from shelfcast.session import get_shuffle_partitions

TASK_ROWS = 250_000

# Up to this many shuffle partitions, Spark streams rows directly to the shuffle files. Above it, Spark buffers and
# spills them first, so partitions may grow to `TASK_GROWTH_FACTOR` times `TASK_ROWS` before more are added.
STREAMED_TASKS = 200
TASK_GROWTH_FACTOR = 4

# Rows sampled per `TASK_ROWS` input rows to detect skewed keys that would fill a partition on their own.
SAMPLE_SIZE = 100


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str | Column], n_rows: int | None = None
) -> DataFrame:
    """Hash-partition by `keys` into at least the session's number of shuffle partitions, scaling with row count.

    Assumes groups of bounded size. Pass the row count, or an upper bound on it, as `n_rows` to avoid a count.
    """
    target_partitions = math.ceil(
        (df.count() if n_rows is None else n_rows) / TASK_ROWS
    )
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        min(target_partitions, STREAMED_TASKS),
        math.ceil(target_partitions / TASK_GROWTH_FACTOR),
    )
    return df.repartition(n_partitions, *keys)


def split_for_aggregation(
    df: DataFrame, keys: Sequence[str | Column]
) -> list[DataFrame]:
    """Split wide rows into one or two DataFrames with disjoint keys, each to be aggregated by `keys` or a superset.

    For small groups, map-side aggregation saves nothing but holds each file's rows in memory, so those rows go through
    `repartition_by_keys` first. Skewed keys, with at least `TASK_ROWS` rows, are not repartitioned, so that all tasks
    pre-aggregate them. Skew is estimated from a sample, which affects only the path a key takes, not its result.
    """
    if not keys or df.isStreaming or (n_rows := df.count()) <= TASK_ROWS:
        return [df]
    key_hash = xxhash64(*keys)
    sample_fraction = min(SAMPLE_SIZE / TASK_ROWS, 1.0)
    sample_counts_df = (
        df.sample(sample_fraction, seed=0).groupBy(key_hash.alias("key")).count()
    )
    skewed_hashes = [
        row.key
        for row in sample_counts_df.filter(
            col("count") >= sample_fraction * TASK_ROWS
        ).collect()
    ]
    if not skewed_hashes:
        return [repartition_by_keys(df, keys, n_rows)]
    return [
        repartition_by_keys(df.filter(~key_hash.isin(skewed_hashes)), keys, n_rows),
        df.filter(key_hash.isin(skewed_hashes)),
    ]
