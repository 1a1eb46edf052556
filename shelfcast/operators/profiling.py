"""Column profiling and outlier detection."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    lit,
    map_from_arrays,
    spark_partition_id,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.operators.columns import (
    collection_literal,
    create_literal_dataframe,
    unpivot_numeric_columns,
    alias_columns,
    quoted,
)
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.operators.quantiles import (
    compute_quantiles,
    quantiles_from_counts,
    value_counts,
)
from shelfcast.operators.sketches import MERGE_BRANCHES, compute_approx_quantiles
from shelfcast.sources.workspace import materialize

Number = TypeVar("Number", Column, float)

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# This sketch size keeps the rank error below 0.04% with 99% confidence.
QUARTILE_SKETCH_SIZE = 8192

# These sizes keep the standard error of distinct counts below 1%, and frequency error below 0.05% of the row count.
DISTINCT_SKETCH_BITS = 14
MAX_TRACKED_VALUES = 6000


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's completeness, range, mean, sample stddev and exact median from one set of value counts."""
    counts = materialize(
        value_counts(unpivot_numeric_columns(df, columns), ["column_name"], "value")
    )
    medians = quantiles_from_counts(counts, ["column_name"], {"median_value": 0.5})
    # Center on the median for numerical stability: it is always within one standard deviation of the mean.
    offset = col("value") - col("median_value")
    frequency = col("frequency")
    value_count = col("value_count")
    sum_of_squares = (
        F.sum(offset * offset * frequency)
        - F.sum(offset * frequency) ** 2 / value_count
    )
    aggregates = {
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean_value": F.sum(col("value") * frequency) / value_count,
        "std_value": sqrt(try_divide(sum_of_squares, value_count - 1)),
    }
    profiles = (
        counts.join(broadcast(medians), "column_name")
        .groupBy(medians.columns)
        .agg(*alias_columns(aggregates))
    )
    null_count = (df.agg(count("*")).scalar() - value_count).alias("null_count")
    all_profiles = _add_missing_profiles(profiles, columns, ["value_count"])
    return all_profiles.select(
        "column_name", value_count, null_count, *aggregates, "median_value"
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact value, null and blank counts, and its approximate distinct count and mode.

    Each task shuffles two fixed-size sketches per column, regardless of how many values it reads.
    """
    value = col("value")
    count_conditions = {
        "value_count": value.isNotNull(),
        "null_count": value.isNull(),
        "blank_count": trim(value) == "",
    }
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    partial_aggregates = (
        unpivoted.withColumn("branch", spark_partition_id() % MERGE_BRANCHES)
        .groupBy("column_name", "branch")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            hll_sketch_agg(
                when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
            ).alias("distinct"),
            expr(
                f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES}) FILTER (WHERE value IS NOT NULL)"
            ).alias("top"),
            F.min(value).alias("least"),
        )
    )
    # The sketch returns no item if no frequency exceeds its error bound. Any value is valid then, so use the minimum.
    top_value = expr(
        f"get(approx_top_k_estimate(approx_top_k_combine(top, {MAX_TRACKED_VALUES}), 1), 0).item"
    )
    profiles = partial_aggregates.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        hll_sketch_estimate(hll_union_agg("distinct")).alias("distinct_estimate"),
        coalesce(top_value, F.min("least")).alias("top_value"),
    )
    return _add_missing_profiles(
        profiles, columns, [*count_conditions, "distinct_estimate"]
    )


def compute_iqr_fences(q1: Number, q3: Number) -> dict[str, Number]:
    """Return the `lower_limit` and `upper_limit` beyond which a value is an outlier."""
    return {
        "lower_limit": q1 - IQR_MULTIPLIER * (q3 - q1),
        "upper_limit": q3 + IQR_MULTIPLIER * (q3 - q1),
    }


def find_outlier_rows(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return rows strictly outside the exact global or per-group IQR fences, with the limits and `side` added."""
    quartiles = compute_quantiles(df, keys, column, {"q1": 0.25, "q3": 0.75})
    limits = struct(alias_columns(compute_iqr_fences(col("q1"), col("q3")))).alias(
        "_limits"
    )
    if keys:
        with_limits = join_group_aggregates(
            df, quartiles.select(*keys, "value_count", limits), keys, "value_count"
        )
    else:
        with_limits = df.withColumn("_limits", quartiles.select(limits).scalar())
    value = col(column)
    side = when(value < col("lower_limit"), "low").when(
        ~isnan(value) & (value > col("upper_limit")), "high"
    )
    return (
        with_limits.select(*df.columns, "_limits.*")
        .withColumn("side", side)
        .filter(col("side").isNotNull())
    )


def screen_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's approximate quartiles, IQR fences, and the exact count of values outside the fences."""
    quartiles = compute_approx_quantiles(
        df, columns, [0.25, 0.5, 0.75], QUARTILE_SKETCH_SIZE
    )
    limits = {
        name: tuple(compute_iqr_fences(q1, q3).values())
        for name, (q1, _, q3) in quartiles.items()
    }
    outlier_conditions = {
        name: f"{quoted(name)} NOT BETWEEN double('{low}') AND double('{high}')"
        for name, (low, high) in limits.items()
    }
    count_exprs = [
        expr(
            f"struct(count({quoted(name)}) AS value_count, count_if({outlier_conditions.get(name, 'false')}) AS outlier_count)"
        )
        for name in columns
    ]
    counts = df.agg(
        map_from_arrays(lit(list(columns)), array(count_exprs)).alias("counts")
    )
    stat_names = ["q1", "median_value", "q3", "lower_limit", "upper_limit"]
    stats_by_column = collection_literal(
        {name: [*quartiles[name], *limits[name]] for name in quartiles},
        "map<string, array<double>>",
    )
    return counts.select(explode("counts").alias("column_name", "counts")).select(
        "column_name",
        "counts.value_count",
        *[
            get(stats_by_column[col("column_name")], index).alias(name)
            for index, name in enumerate(stat_names)
        ],
        "counts.outlier_count",
    )


def _add_missing_profiles(
    profiles: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row with zero counts for each column that is missing from `profiles` because it had no values."""
    column_names = create_literal_dataframe(
        profiles.sparkSession, [[name] for name in columns], "column_name string"
    )
    return column_names.join(broadcast(profiles), "column_name", "left").fillna(
        0, list(count_columns)
    )
