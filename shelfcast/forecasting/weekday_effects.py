"""Day-of-week effects relative to each category's mean, used to forecast new series and those with little history."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from shelfcast.encoders.target import daily_totals, days_so_far, value_key
from shelfcast.operators.as_of import timelines, volume_of, with_earlier_figures
from shelfcast.sources.artifacts import Artifact
from shelfcast.sources.workspace import materialize

# Broadcast the effects table only if its measured size is within this limit.
BROADCAST_BYTES = 64 * 2**20

# Round the effects so that floating-point summation order across tasks does not affect the models.
EFFECT_DECIMALS = 9


@dataclass
class WeekdayEffects(Artifact):
    """The seven weekday effects as of the end of each day, per category column and value (including null)."""

    table: DataFrame
    volume: int

    @classmethod
    def learn(cls, history: DataFrame, target: str, categories: Sequence[str]) -> Self:
        """Compute each weekday's expanding target mean relative to the average of the category's weekday means."""
        daily_df = daily_totals(
            history if categories else history.limit(0),
            categories or [None],
            target,
            "ds",
        )
        running_sums, running_counts = (
            [
                F.sum(when(F.weekday("day") == weekday, col(name))).over(days_so_far())
                for weekday in range(7)
            ]
            for name in ("amount", "rows")
        )
        means_df = daily_df.withColumn(
            "means", array([*map(try_divide, running_sums, running_counts)])
        )
        non_null_means = array_compact("means")
        baseline = aggregate(
            non_null_means, lit(0.0), lambda acc, mean: acc + mean
        ) / size(non_null_means)
        effects = transform(
            "means",
            lambda mean: F.round(
                (mean - baseline) / (F.abs(baseline) + 1), EFFECT_DECIMALS
            ),
        )
        effects_df = materialize(
            timelines(means_df, col("key"), "day", {"effects": effects})
        )
        return cls(effects_df, volume_of(effects_df, 7))

    def attach(self, days: DataFrame, category: str) -> DataFrame:
        """Add `<category>_weekday_effect` to panel rows using only prior days, or null if they provide no estimate."""
        effects_df = self.table.filter(col("key.column_name") == category)
        should_broadcast = self.volume <= BROADCAST_BYTES
        joined_df = with_earlier_figures(
            days,
            effects_df,
            value_key(category),
            "ds",
            "_known",
            should_broadcast,
            ["unique_id"],
        )
        effect = col("_known.effects")[F.weekday("ds")]
        return joined_df.select(
            *days.columns, effect.alias(f"{category}_weekday_effect")
        )
