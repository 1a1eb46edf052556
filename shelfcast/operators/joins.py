"""Null-safe and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, struct, when

# Number of largest groups handled by a broadcast join. Every other group holds less than 1/1000 of the rows.
HOT_GROUPS = 1000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal, as `groupBy` does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def join_group_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    size: str,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Join group aggregates to `rows`. `aggregates` has one row per key, and its `size` column is the group's row count.

    Hot keys are resolved by a broadcast join of bounded size. Their rows then go through the shuffle join with a salt
    that never matches, which spreads them across partitions without replicating any aggregates. The salt is a hash of
    `salt_columns`, which should distinguish rows within a group. The default is all columns, which prevents column pruning.
    """
    agg_columns = [name for name in aggregates.columns if name not in keys]
    hot_groups = (
        aggregates.orderBy(desc(size), *keys)
        .limit(HOT_GROUPS)
        .select(*keys, struct(agg_columns).alias("_hot"))
    )
    all_groups = aggregates.select(
        *keys, lit(0).alias("_salt"), struct(agg_columns).alias("_other")
    )
    with_hot_aggregates = null_safe_join(rows, broadcast(hot_groups), keys, "left")
    salt = when(col("_hot").isNull(), 0).otherwise(
        F.hash(*salt_columns or rows.columns).bitwiseOR(1)
    )
    joined = null_safe_join(
        with_hot_aggregates.withColumn("_salt", salt),
        all_groups,
        [*keys, "_salt"],
        "left",
    )
    return joined.withColumn("_figures", coalesce("_hot", "_other")).select(
        *rows.columns, "_figures.*"
    )
