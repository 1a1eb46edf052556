"""Window functions for groups that are too large for one task, such as a whole table or a hot product key.

`with_range_blocks` buckets the order column into ranges (blocks) of similar row count. Each window function then runs
per group and block, and combines its result with the preceding blocks using one aggregate row per group and block.
The order column must be numeric, non-null and unique within a group.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
)

from shelfcast.operators.joins import null_safe_join
from shelfcast.operators.sketches import compute_range_boundaries
from shelfcast.session import get_shuffle_partitions

BLOCK_COLUMN = "_block"

# Use several blocks per task to reduce skew when blocks hash to the same partition.
BLOCKS_PER_TASK = 4


def with_range_blocks(df: DataFrame, order_column: str) -> DataFrame:
    """Add each row's block ID. Boundaries are computed in one scan of the order column and fixed in the query plan."""
    boundaries = compute_range_boundaries(
        df, order_column, BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ) or [0.0]
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_column, outputCol=BLOCK_COLUMN
    ).transform(df)
    return bucketed.withColumn(BLOCK_COLUMN, col(BLOCK_COLUMN).cast("int"))


def with_row_index(
    bucketed: DataFrame, keys: Sequence[str], order_column: str, output_column: str
) -> DataFrame:
    """Add each row's zero-based index within its group."""
    with_offset = _with_preceding_block_aggregate(bucketed, keys, count("*"), F.sum)
    row_index = (
        coalesce("_carried", lit(0))
        + row_number().over(_block_window(keys, order_column))
        - 1
    )
    return with_offset.withColumn(output_column, row_index).drop("_carried")


def with_previous_row(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_column: str,
    columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add a struct of `columns` from the previous row in the group, or null for the first row."""
    last_row = struct(
        [max_by(column, order_column).alias(column) for column in columns]
    )
    with_prior_block_row = _with_preceding_block_aggregate(
        bucketed, keys, last_row, last
    )
    previous_row = coalesce(
        lag(struct(*columns)).over(_block_window(keys, order_column)), "_carried"
    )
    return with_prior_block_row.withColumn(output_column, previous_row).drop("_carried")


def with_preceding_max(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_column: str,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the maximum of `value` over the preceding rows in the group, or null for the first row."""
    with_prior_block_max = _with_preceding_block_aggregate(
        bucketed, keys, F.max(value), F.max
    )
    preceding_window = _block_window(keys, order_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return with_prior_block_max.withColumn(
        output_column, greatest(F.max(value).over(preceding_window), "_carried")
    ).drop("_carried")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, with their one-based rank in `rank_column`.

    Up to `windowGroupLimitThreshold`, Spark applies the limit within each partition before the shuffle. Above it,
    the limit is first applied to salted subgroups. In both cases, no single task sorts a whole group.
    """

    def rank_and_limit(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return input_df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, [*keys, pmod(F.hash(*df.columns), lit(get_shuffle_partitions(spark)))]
        )
    return rank_and_limit(df, keys)


def _block_window(keys: Sequence[str], order_column: str) -> WindowSpec:
    return Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(order_column)


def _with_preceding_block_aggregate(
    bucketed: DataFrame,
    keys: Sequence[str],
    block_agg: Column,
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Add `_carried`, the `block_agg` values of the group's preceding blocks combined with `merge_fn`."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_aggregates = bucketed.groupBy(*keys, BLOCK_COLUMN).agg(
        block_agg.alias("_summary")
    )
    preceding_aggregates = block_aggregates.select(
        *keys,
        BLOCK_COLUMN,
        merge_fn("_summary").over(preceding_window).alias("_carried")
    )
    return null_safe_join(bucketed, preceding_aggregates, [*keys, BLOCK_COLUMN])
