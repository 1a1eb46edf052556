"""Imputation of missing numeric values using statistics of the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.encoders.base import Encoder, FittedEncoder, Setting, present
from shelfcast.operators.columns import unpivot_numeric_columns
from shelfcast.operators.quantiles import (
    mode_from_counts,
    quantiles_from_counts,
    value_counts,
)
from shelfcast.sources.workspace import materialize

STRATEGIES = ("constant", "mean", "median", "mode")


def compute_fill_values(
    train_df: DataFrame, columns: Sequence[str], constant: float = 0.0
) -> dict[str, dict[str, float | None]]:
    """Compute each column's fill value for every strategy from one set of value counts.

    Ties for the mode resolve to the smallest value.
    """
    fill_values = {
        name: dict.fromkeys(STRATEGIES) | {"constant": constant} for name in columns
    }
    if columns:
        counts_df = materialize(
            value_counts(
                unpivot_numeric_columns(train_df, columns), ["column_name"], "value"
            )
        )
        stats_df = counts_df.groupBy("column_name").agg(
            (F.sum(col("value") * col("frequency")) / F.sum("frequency")).alias("mean"),
            mode_from_counts("value", "frequency").alias("mode"),
        )
        medians_df = quantiles_from_counts(counts_df, ["column_name"], {"median": 0.5})
        for row in stats_df.join(medians_df, "column_name").collect():
            fill_values[row.column_name] |= {
                "mean": row.mean,
                "median": row.median,
                "mode": row.mode,
            }
    return fill_values


@dataclass(eq=False)
class ImputerModel(FittedEncoder):
    """Replaces nulls with a per-column fill value. Columns become doubles, so fill values are never rounded."""

    fills: dict[str, float | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = present(dataset, list(self.fills))
        return dataset.withColumns(
            {
                name: coalesce(name, lit(self.fills[name]).cast("double"))
                for name in columns
            }
        )


class Imputer(Encoder):
    """Fits a fill value per column: a constant, or the training mean, exact median or mode."""

    columns = Setting("The numeric columns to fill")
    strategy = Setting("How a column's fill is chosen", "constant", STRATEGIES)
    constant = Setting("The fill under the strategy 'constant'", 0.0)

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        columns = present(dataset, self.settings.columns)
        strategy = self.settings.strategy
        if strategy == "constant":
            return ImputerModel(dict.fromkeys(columns, self.settings.constant))
        return ImputerModel(
            {
                name: fills[strategy]
                for name, fills in compute_fill_values(dataset, columns).items()
            }
        )
