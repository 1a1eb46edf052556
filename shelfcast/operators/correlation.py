"""Pearson correlation across many columns, using pairwise-complete observations.

Forty columns produce 780 pairs, too many for one aggregate each, and MLlib's correlation matrix cannot skip nulls per
pair. Instead, each task computes partial moments per pair with a few matrix products, and Spark merges them.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from shelfcast.functions.numeric import clamp
from shelfcast.operators.columns import (
    DATETIME_TYPES,
    get_columns_by_type,
    quoted,
    stack_rows,
)

STRONG_CORRELATION_THRESHOLD = 0.7

# Recompute a pair's moments in two passes when catastrophic cancellation leaves less than this fraction of the
# raw sum of squares.
CANCELLATION_LIMIT = 1e-4

PARTIAL_MOMENTS_SCHEMA = "a bigint, b bigint, n double, mean_a double, mean_b double, aa double, bb double, ab double"


class _Moments(NamedTuple):
    """Square matrices where entry [a, b] is a statistic of column a over the rows where both a and b are present."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `pair_count` and `r` for every pair of columns. `column_a` is the one that comes later in `columns`.

    Booleans are cast to 1 and 0, dates are converted to epoch days, and infinite values are treated as missing.
    `r` is null if a pair has fewer than two complete rows, or if either column is constant over those rows.
    """
    date_cols = get_columns_by_type(df, DATETIME_TYPES)
    value_exprs = [
        f"unix_date(date({quoted(name)}))" if name in date_cols else quoted(name)
        for name in columns
    ]
    # A single array column converts to Arrow faster than many separate columns.
    row_array = array(
        [F.expr(f"coalesce(double({expr}), double('NaN'))") for expr in value_exprs]
    )
    numeric_df = df.select(row_array.alias("row"))
    # An all-NaN row contributes to no pair, but ensures that every pair is reported even for empty input.
    nan_row_df = df.sparkSession.sql(
        f"SELECT array_repeat(double('NaN'), {len(columns)})"
    )
    merged_df = _merge_partial_moments(
        numeric_df.union(nan_row_df).mapInArrow(
            _partition_moments, PARTIAL_MOMENTS_SCHEMA
        )
    )
    names = lit(list(columns))
    return merged_df.select(
        names[col("a")].alias("column_a"),
        names[col("b")].alias("column_b"),
        "pair_count",
        "r",
    )


def is_strong_correlation(
    r: Column, threshold: float = STRONG_CORRELATION_THRESHOLD, absolute: bool = False
) -> Column:
    """Return whether the correlation is at least `threshold`, or false if it is null."""
    return coalesce((F.abs(r) if absolute else r) >= threshold, lit(False))


def rank_predictors(correlations: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Rank each target's predictors by absolute correlation, as `place`, given the output of `compute_correlations`."""
    a, b = col("column_a"), col("column_b")
    directed_pairs = correlations.select(
        stack_rows([{"target": a, "predictor": b}, {"target": b, "predictor": a}]),
        "pair_count",
        "r",
    )
    # Round so that equally correlated predictors tie regardless of floating-point summation order.
    rank_window = Window.partitionBy("target").orderBy(
        F.round(F.abs("r"), 13).desc_nulls_last(), "predictor"
    )
    return directed_pairs.filter(col("target").isin(*targets)).withColumn(
        "place", row_number().over(rank_window)
    )


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = batch["row"].flatten().to_numpy().reshape(batch.num_rows, -1).T
    is_valid = np.isfinite(values)
    # Shift each column by one of its own values so that a constant column has exactly zero variance.
    origin = np.where(
        is_valid.any(axis=1),
        values[np.arange(len(values)), is_valid.argmax(axis=1)],
        0.0,
    )[:, None]
    shifted = np.where(is_valid, values - origin, 0.0)
    mask = is_valid.astype(float)
    count = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = shifted**2 @ mask.T
    shifted_mean = sums / np.maximum(count, 1)
    moments = _Moments(
        count,
        origin + shifted_mean,
        raw_squares - sums * shifted_mean,
        shifted @ shifted.T - sums * shifted_mean.T,
    )
    for a, b in np.argwhere(moments.squares < CANCELLATION_LIMIT * raw_squares):
        pair = values[[a, b]][:, is_valid[a] & is_valid[b]]
        pair_origin = pair[:, :1]
        mean_offset = (pair - pair_origin).mean(axis=1, keepdims=True)
        centered_a, centered_b = pair - pair_origin - mean_offset
        moments.mean[a, b], moments.squares[a, b] = (pair_origin + mean_offset)[
            0, 0
        ], centered_a @ centered_a
        moments.products[a, b] = moments.products[b, a] = centered_a @ centered_b
    return moments


def _combine(first: _Moments, second: _Moments) -> _Moments:
    count = first.count + second.count
    weight = second.count / np.maximum(count, 1)
    delta = second.mean - first.mean
    return _Moments(
        count,
        np.where(first.count == 0, second.mean, first.mean + delta * weight),
        first.squares + second.squares + delta**2 * first.count * weight,
        first.products + second.products + delta * delta.T * first.count * weight,
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partials = (_batch_moments(batch) for batch in batches if batch.num_rows)
    first = next(partials, None)
    if first is not None:
        count, mean, squares, products = reduce(_combine, partials, first)
        a, b = np.tril_indices(len(count), -1)
        column_stats = {
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "aa": squares[a, b],
            "bb": squares[b, a],
        }
        yield pa.record_batch(
            {"a": a, "b": b, "n": count[a, b], **column_stats, "ab": products[a, b]}
        )


def _merge_partial_moments(partials: DataFrame) -> DataFrame:
    """Compute `r` for each pair by adding the within-partition and between-partition sums of squares and products."""
    n = col("n")
    pair_window = Window.partitionBy("a", "b")

    def deviation_from_pooled_mean(mean: Column) -> Column:
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def comoment(left: str, right: str) -> Column:
        return F.sum(col(left + right) + n * col(f"gap_{left}") * col(f"gap_{right}"))

    def has_variance(side: str) -> Column:
        mean = when(n > 0, col(f"mean_{side}"))
        return (F.sum(side + side) > 0) | (F.min(mean) < F.max(mean))

    r = clamp(
        try_divide(
            comoment("a", "b"), sqrt(comoment("a", "a")) * sqrt(comoment("b", "b"))
        ),
        -1.0,
        1.0,
    )
    return (
        partials.withColumns(
            {
                f"gap_{side}": deviation_from_pooled_mean(col(f"mean_{side}"))
                for side in "ab"
            }
        )
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("bigint").alias("pair_count"),
            when(has_variance("a") & has_variance("b"), r).alias("r"),
        )
    )
