"""The Yeo-Johnson power transform, which brings skewed features closer to a normal distribution."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from shelfcast.encoders.base import Encoder, FittedEncoder, Setting, present
from shelfcast.operators.columns import (
    collection_literal,
    unpivot_numeric_columns,
    alias_columns,
)
from shelfcast.operators.quantiles import value_counts
from shelfcast.sources.workspace import materialize

# Powers are searched on an integer grid (`tick`), so that the special cases 0 and 2 are represented exactly.
# Each pass evaluates SEARCH_RADIUS steps on either side of the current best power.
MAX_ABS_POWER = 5
GRID_POINTS_PER_UNIT = 1600
SEARCH_STEP_SIZES = (400, 20, 1)
SEARCH_RADIUS = 20


class PowerTransformParams(TypedDict):
    """A column's fitted power, and the mean and population standard deviation of `yeo_johnson(value, power, anchor)`."""

    rows: int
    power: float
    anchor: float
    mean: float
    std: float


def yeo_johnson(
    value: Column, power: Column | float, anchor: Column | float = 0.0
) -> Column:
    """Return the Yeo-Johnson transform of `value` minus that of `anchor`. An anchor of 0 gives the standard transform.

    With a negative power, large values converge to one limit and lose floating-point precision. Computing the
    result relative to an anchor near the values keeps them distinguishable.
    """

    def transform_branch(sign: int, exponent: Column) -> Column:
        log_anchor = log1p(greatest(sign * lit(anchor), lit(0.0)))
        log_diff = log1p(greatest(sign * value, lit(0.0))) - log_anchor
        return when(exponent == 0, log_diff).otherwise(
            try_divide(
                exp(exponent * log_anchor) * expm1(exponent * log_diff), exponent
            )
        )

    return when(
        value.isNotNull(),
        transform_branch(1, lit(power)) - transform_branch(-1, 2 - lit(power)),
    )


@dataclass(eq=False)
class PowerScalerModel(FittedEncoder):
    """Replaces each column with `<column>_z`, power-transformed and standardized using the training statistics."""

    fits: dict[str, PowerTransformParams]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_cols = {
            name: (
                yeo_johnson(col(name).cast("double"), params["power"], params["anchor"])
                - params["mean"]
            )
            / params["std"]
            for name, params in self.fits.items()
            if name in dataset.columns
        }
        return dataset.withColumns(
            {f"{name}_z": value for name, value in scaled_cols.items()}
        ).drop(*scaled_cols)


class PowerScaler(Encoder):
    """Estimates each column's power by maximum likelihood, to within 0.001. Nulls are ignored.

    The input is scanned once to compute value counts. The likelihood is unimodal, so a three-pass coarse-to-fine grid
    search over those counts finds the maximum for all columns at once. Constant columns get power 1 and scale 1.
    """

    columns = Setting("The numeric columns to scale")

    def _fit(self, dataset: DataFrame) -> PowerScalerModel:
        columns = present(dataset, self.settings.columns)
        return PowerScalerModel(
            fit_powers(count_values(dataset, columns), columns) if columns else {}
        )


def count_values(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each `value` per `column_name`, and materialize the result for reuse across search passes."""
    return materialize(
        value_counts(
            unpivot_numeric_columns(train_df, columns), ["column_name"], "value"
        )
    )


def fit_powers(
    counts_df: DataFrame, columns: Sequence[str]
) -> dict[str, PowerTransformParams]:
    """Fit each column's transform parameters from the output of `count_values`."""
    column_params = {
        name: PowerTransformParams(rows=0, power=1.0, anchor=0.0, mean=0.0, std=1.0)
        for name in columns
    }
    search_states = {}
    ranges_df = counts_df.groupBy("column_name").agg(
        F.sum("frequency"), F.min("value"), F.max("value")
    )
    for name, row_count, min_value, max_value in ranges_df.collect():
        column_params[name] |= {
            "rows": row_count,
            "anchor": min(max(0.0, min_value), max_value),
        }
        if min_value < max_value:
            search_states[name] = {"centre": 0, "anchor": column_params[name]["anchor"]}
    agg_exprs = _build_likelihood_aggregates()
    for step_size in SEARCH_STEP_SIZES if search_states else ():
        for name, best in _find_best_powers(
            counts_df, search_states, step_size, agg_exprs
        ).items():
            search_states[name]["centre"] = best.tick
            column_params[name] |= {
                "power": best.tick / GRID_POINTS_PER_UNIT,
                "mean": best.mean,
                "std": math.sqrt(best.variance),
            }
    return column_params


def describe_powers(
    counts_df: DataFrame, column_params: Mapping[str, PowerTransformParams]
) -> DataFrame:
    """Return each column's `row_count`, fitted power, and the mean and standard deviation of its transformed values."""
    params_map = collection_literal(
        column_params,
        "map<string, struct<power double, anchor double, mean double, std double>>",
    )
    params_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        explode(params_map).alias("column_name", "fit")
    )
    row_counts_df = counts_df.groupBy("column_name").agg(
        F.sum("frequency").alias("row_count")
    )
    params = when(col("row_count") > 0, col("fit"))
    return params_df.join(broadcast(row_counts_df), "column_name", "left").select(
        "column_name",
        coalesce("row_count", lit(0)).alias("row_count"),
        params["power"].alias("lambda_value"),
        (yeo_johnson(params["anchor"], params["power"]) + params["mean"]).alias(
            "transformed_mean"
        ),
        params["std"].alias("transformed_std"),
    )


def _build_likelihood_aggregates() -> list[Column]:
    """Build frequency-weighted aggregates for the mean, variance and per-row log-likelihood at one `tick`."""
    value = col("value")
    frequency = col("frequency")
    power = col("tick") / GRID_POINTS_PER_UNIT
    transformed = yeo_johnson(value, power, col("anchor"))
    mean, mean_square, mean_log = (
        F.sum(expr * frequency) / F.sum(frequency)
        for expr in (transformed, transformed * transformed, col("signed_log"))
    )
    variance = mean_square - mean * mean
    return alias_columns(
        {
            "mean": mean,
            "variance": variance,
            "likelihood": (power - 1) * mean_log - log(variance) / 2,
        }
    )


def _find_best_powers(
    counts_df: DataFrame,
    search_states: Mapping[str, dict],
    step_size: int,
    agg_exprs: list[Column],
) -> dict[str, Row]:
    """Run one grid search pass, returning each searched column's maximum-likelihood power around its current centre."""
    search_state = collection_literal(
        search_states, "map<string, struct<centre int, anchor double>>"
    )[col("column_name")]
    grid_sql = f"sequence(search.centre - {SEARCH_RADIUS * step_size}, search.centre + {SEARCH_RADIUS * step_size}, {step_size})"
    candidates = (
        counts_df.withColumns(
            {
                "search": search_state,
                "signed_log": F.expr("sign(value) * log1p(abs(value))"),
            }
        )
        .selectExpr("*", "search.anchor", f"explode({grid_sql}) AS tick")
        .filter(f"abs(tick) <= {MAX_ABS_POWER * GRID_POINTS_PER_UNIT}")
        .groupBy("column_name", "tick")
        .agg(*agg_exprs)
        .filter("abs(likelihood) < double('inf')")
        .collect()
    )
    return {
        row.column_name: row
        for row in sorted(candidates, key=lambda row: (row.likelihood, row.tick))
    }
