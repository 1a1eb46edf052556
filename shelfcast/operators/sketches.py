"""Approximate quantiles from KLL sketches, for cases where exact values are not required."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    posexplode,
    spark_partition_id,
)

from shelfcast.operators.columns import collection_literal, quoted

# The range of sketch sizes that Spark accepts. The normalized rank error is about 3 / size.
MIN_SKETCH_SIZE, MAX_SKETCH_SIZE = 8, 65_535

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_BRANCHES = 1000


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    sketch_size: int,
) -> dict[str, list[float]]:
    """Compute approximate quantiles of numeric columns in a single scan, omitting columns without values."""
    sketch_size = min(max(sketch_size, MIN_SKETCH_SIZE), MAX_SKETCH_SIZE)
    sketches = [
        expr(f"kll_sketch_agg_double(double({quoted(name)}), {sketch_size})")
        for name in columns
    ]
    branch_id = (spark_partition_id() % MERGE_BRANCHES).alias("_branch")
    partial_sketches = (
        df.select(*columns, branch_id)
        .groupBy("_branch")
        .agg(array(sketches).alias("sketches"))
    )
    quantiles_df = (
        partial_sketches.select(posexplode("sketches").alias("index", "sketch"))
        .groupBy("index")
        .agg(kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .filter(kll_sketch_get_n_double("sketch") > 0)
        .select(
            "index",
            kll_sketch_get_quantile_double(
                "sketch", collection_literal(list(probabilities), "array<double>")
            ),
        )
    )
    return {columns[index]: quantiles for index, quantiles in quantiles_df.collect()}


def compute_range_boundaries(df: DataFrame, column: str, n_ranges: int) -> list[float]:
    """Return ascending boundaries that split a numeric column into about `n_ranges` ranges with similar row counts."""
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    return (
        sorted(
            set(
                compute_approx_quantiles(
                    df, [column], probabilities, 20 * n_ranges
                ).get(column, [])
            )
        )
        if probabilities
        else []
    )
