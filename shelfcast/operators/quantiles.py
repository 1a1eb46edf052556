"""Exact quantiles and modes for groups of any size.

Spark's `percentile` and `mode` hold all of a group's distinct values in the memory of one task. This module counts
values with a regular aggregation instead, and sorts a group only once its cardinality is low enough.

Larger groups are compacted first. Pivots from a sketch split their distinct values into buckets of roughly equal size,
whatever the distribution. A bucket that contains no target rank is collapsed into one value with the bucket's total
count, which preserves all other ranks. Each pass shrinks a group on the order of 100x and is repeated as needed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    expr,
    floor,
    isnan,
    isnotnull,
    lit,
    min_by,
    negative,
    rint,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from shelfcast.functions.numeric import bisect_left, nan_to_null
from shelfcast.operators.columns import collection_literal, alias_columns
from shelfcast.sources.workspace import materialize

# Maximum number of distinct values per group that a single task sorts.
TASK_VALUES = 2**20

PARTS_PER_RANK = 256

# Maximum number of pivots broadcast per pass. Smaller groups that do not fit are deferred to the next pass.
PASS_PIVOTS = 2**22

# Weights are rounded to whole thousandths so that their sums do not depend on the order of addition.
WEIGHT_SCALE = 1000


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the `frequency` of each numeric `value` of a column per group, ignoring nulls and NaNs."""
    value = col(column).cast("double")
    valid_df = df.filter(value.isNotNull() & ~isnan(value))
    return valid_df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("frequency")
    )


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities_by_name: Mapping[str, float],
) -> DataFrame:
    """Compute `value_count` and one linearly interpolated quantile per named probability for each group with values.

    The input is read once, eagerly, because the number of passes depends on the data.
    """
    return quantiles_from_counts(
        materialize(value_counts(df, keys, column)), keys, probabilities_by_name
    )


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], probabilities_by_name: Mapping[str, float]
) -> DataFrame:
    """Compute the same result as `compute_quantiles` from materialized `value_counts` output."""
    aggregates = {
        name: _interpolate_quantile(probability)
        for name, probability in probabilities_by_name.items()
    }
    return (
        _with_cumulative_counts(counts, keys, probabilities_by_name)
        .groupBy(*keys)
        .agg(*alias_columns({"value_count": F.max("_total"), **aggregates}))
    )


def to_weight_units(weight: str) -> Column:
    """Scale a weight by `WEIGHT_SCALE` and round it to a whole number. NaN becomes null."""
    return rint(nan_to_null(col(weight).cast("double")) * WEIGHT_SCALE)


def compute_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    weight: str,
    probabilities_by_name: Mapping[str, float],
) -> DataFrame:
    """Compute each group's `total_weight` and one weighted quantile per named probability.

    A quantile is the smallest value whose cumulative share of the weight reaches the probability.
    Rows with a null or NaN value or without a positive weight are dropped, as are groups with only such rows.
    """
    if not probabilities_by_name or not all(
        0 <= probability <= 1 for probability in probabilities_by_name.values()
    ):
        raise ValueError("Name at least one share, each from 0 to 1")
    value = nan_to_null(col(column).cast("double"))
    scaled_weight = to_weight_units(weight)
    valid_df = df.filter(value.isNotNull() & (scaled_weight > 0))
    counts = materialize(
        valid_df.groupBy(*keys, value.alias("value")).agg(
            F.sum(scaled_weight).alias("frequency")
        )
    )
    cumulative_share = col("_reached") / col("_total")
    aggregates = {"total_weight": F.max("_total") / WEIGHT_SCALE}
    aggregates |= {
        name: F.min(when(cumulative_share >= probability, col("value")))
        for name, probability in probabilities_by_name.items()
    }
    return (
        _with_cumulative_counts(counts, keys, probabilities_by_name)
        .groupBy(*keys)
        .agg(*alias_columns(aggregates))
    )


def compact_value_counts(
    counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compact value counts until every group fits in one task, preserving totals and the requested quantiles."""
    n_parts = PARTS_PER_RANK * len(probabilities)
    finished_dfs = []
    is_oversized = col("count") > max(TASK_VALUES, 2 * n_parts)
    groups_per_pass = max(PASS_PIVOTS // n_parts, 1)
    # Identify groups by a hash so that broadcast size does not depend on key length.
    key_json = to_json(struct(*keys, lit(0)))
    group_hash = struct(xxhash64(key_json), xxhash64(lit(1), *keys, key_json)).alias(
        "_group"
    )
    while not (
        oversized_groups := counts.groupBy(*keys).count().filter(is_oversized)
    ).isEmpty():
        selected_groups = materialize(
            oversized_groups.orderBy(desc("count"))
            .limit(groups_per_pass)
            .select(group_hash)
        )
        hashed_counts = counts.select(*keys, "value", "frequency", group_hash)
        other_counts = hashed_counts.join(
            broadcast(selected_groups), "_group", "left_anti"
        ).drop("_group")
        counts = _lumped(
            hashed_counts.join(broadcast(selected_groups), "_group"),
            keys,
            probabilities,
            n_parts,
        )
        if selected_groups.count() < groups_per_pass:
            finished_dfs.append(other_counts)
        else:
            counts = counts.unionByName(other_counts)
        counts = materialize(counts)
    return reduce(DataFrame.unionByName, finished_dfs, counts)


def mode_from_counts(value: Column | str, frequency: Column | str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by the smallest value."""
    return min_by(value, when(isnotnull(value), struct(negative(frequency), value)))


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], probabilities_by_name: Mapping[str, float]
) -> DataFrame:
    """Compact the counts, then add each value's cumulative count (`_reached`) and its group's total (`_total`)."""
    window = Window.partitionBy(*keys).orderBy("value")
    window_sums = {
        name: F.sum("frequency").over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, end in {
            "_reached": Window.currentRow,
            "_total": Window.unboundedFollowing,
        }.items()
    }
    return compact_value_counts(
        counts, keys, list(probabilities_by_name.values())
    ).withColumns(window_sums)


def _lumped(
    counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float], n_parts: int
) -> DataFrame:
    """Run one compaction pass over oversized groups, collapsing each bucket that contains no target rank."""
    percentiles_sql = ", ".join(f"{index / n_parts}D" for index in range(1, n_parts))
    pivots = counts.groupBy("_group").agg(
        expr(
            f"percentile_approx(value, array({percentiles_sql}), {4 * n_parts}) _pivots"
        )
    )
    bucket_id = bisect_left(col("_pivots"), col("value")).alias("_part")
    bucketed = materialize(
        counts.join(broadcast(pivots), "_group").select(*counts.columns, bucket_id)
    )

    buckets = bucketed.groupBy("_group", *keys, "_part").agg(
        F.max("value").alias("value"), F.sum("frequency").alias("_n")
    )
    group_window = Window.partitionBy("_group")
    cumulative_count = F.sum("_n").over(group_window.orderBy("_part"))
    last_rank = F.sum("_n").over(group_window) - 1
    target_ranks = transform(
        collection_literal(list(probabilities), "array<double>"),
        lambda probability: probability * col("_last_rank"),
    )
    contains_rank = exists(
        target_ranks,
        lambda rank: (rank > col("_reached") - col("_n") - 1)
        & (rank < col("_reached")),
    )
    flagged_buckets = buckets.withColumns(
        {"_reached": cumulative_count, "_last_rank": last_rank}
    ).withColumn("_holds_rank", contains_rank)
    candidates = bucketed.join(
        broadcast(flagged_buckets.filter("_holds_rank").select("_group", "_part")),
        ["_group", "_part"],
    )
    return candidates.select(*keys, "value", "frequency").union(
        flagged_buckets.filter("NOT _holds_rank").select(*keys, "value", "_n")
    )


def _interpolate_quantile(probability: float) -> Column:
    rank = (col("_total") - 1) * probability
    lower = F.min(when(col("_reached") > floor(rank), col("value")))
    upper = F.min(when(col("_reached") > ceil(rank), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(rank - floor(rank))
    )
