"""Hyperparameter tuning for chains using time series cross-validation.

Random folds, as in MLlib's `CrossValidator`, leak future data into training and remove rows that lag features depend
on. Here every stage is refitted on the rows before each cutoff and evaluated on the days that follow it. Candidates
with a common prefix of stages share those fitted stages and their materialized output.
"""

import itertools
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from shelfcast.encoders.chains import Chain, Recipe
from shelfcast.encoders.regression import PREDICTION_COLUMN
from shelfcast.functions.metrics import Metric, rmse
from shelfcast.operators.model_selection import TIE_TOLERANCE
from shelfcast.session import run_concurrently
from shelfcast.settings import WEEK_HORIZON_DAYS
from shelfcast.sources.workspace import (
    Materializer,
    scratch_tables,
    materialize_as_parquet,
)

# Candidate values keyed by "<step>.<setting>", e.g. {"fill.strategy": ["mean", "median"]}.
ParamGrid = Mapping[str, Sequence[Any]]


@dataclass(frozen=True)
class ChainGridSearch:
    """Evaluates every combination in `grid`. The `recipe` must preserve `target` and `day`, and add `prediction`."""

    recipe: Recipe
    grid: ParamGrid
    cutoffs: Sequence[date]
    validation_days: int = WEEK_HORIZON_DAYS
    metric: Metric = rmse
    target: str = "y"
    day: str = "ds"

    def __post_init__(self) -> None:
        if not (self.cutoffs and all(self.grid.values()) and self.validation_days > 0):
            raise ValueError(
                "A search needs a cutoff, a day to validate on, and a value for each of its settings"
            )

    def candidates(self) -> list[dict[str, Any]]:
        """Return all parameter combinations, with the grid's last setting varying fastest."""
        return [
            dict(zip(self.grid, values))
            for values in itertools.product(*self.grid.values())
        ]

    def chain(self, settings: Mapping[str, Any]) -> Chain:
        """Build an unfitted chain from the recipe with the given settings applied."""
        chain = Chain.of(self.recipe)
        for param_path, value in settings.items():
            step_name, _, param_name = param_path.partition(".")
            chain.step(step_name).setParams(**{param_name: value})
        return chain

    def scores(self, df: DataFrame) -> DataFrame:
        """Return one row per `candidate` and `cutoff`, with `settings` as JSON, `scored_rows` and `error`.

        Only validation rows with both a target and a prediction are scored. Lag stages see all rows preceding each
        validation row, so with lag features this measures the one-day-ahead error.
        """
        candidates = self.candidates()
        recipes = {
            candidate_id: self.chain(settings).recipe()
            for candidate_id, settings in enumerate(candidates)
        }

        def score_candidate(
            cutoff: date, candidate_id: int, predictions_df: DataFrame
        ) -> DataFrame:
            validation_df = predictions_df.filter(col(self.day) >= cutoff).dropna(
                subset=[self.target, PREDICTION_COLUMN]
            )
            return validation_df.agg(
                lit(candidate_id).alias("candidate"),
                lit(json.dumps(candidates[candidate_id])).alias("settings"),
                lit(cutoff).alias("cutoff"),
                count("*").alias("scored_rows"),
                self.metric(col(self.target), col(PREDICTION_COLUMN)).alias("error"),
            )

        def evaluate_fold(cutoff: date) -> DataFrame:
            fold_df = df.filter(
                col(self.day) < cutoff + timedelta(days=self.validation_days)
            )
            with scratch_tables(df.sparkSession) as materialize:
                outputs = _fit_transform_candidates(
                    recipes,
                    fold_df.filter(col(self.day) < cutoff),
                    fold_df,
                    materialize,
                )
                return materialize_as_parquet(
                    reduce(
                        DataFrame.union,
                        [score_candidate(cutoff, *output) for output in outputs],
                    )
                )

        fold_tasks = [
            partial(evaluate_fold, cutoff) for cutoff in sorted(set(self.cutoffs))
        ]
        return reduce(DataFrame.union, run_concurrently(df.sparkSession, fold_tasks))


def rank_candidates(scores_df: DataFrame) -> DataFrame:
    """Summarize `ChainGridSearch.scores` per candidate as `scored_cutoffs`, `scored_rows`, `mean_error` and `is_best`.

    Only candidates with the most scored rows are eligible, so none can win by dropping hard-to-predict rows. Ties go
    to the first candidate. If all errors are null, no candidate is marked best.
    """
    summary_df = scores_df.groupBy("candidate", "settings").agg(
        count("error").alias("scored_cutoffs"),
        F.sum("scored_rows").alias("scored_rows"),
        avg("error").alias("mean_error"),
    )
    eligible_df = summary_df.filter(
        col("scored_rows") == summary_df.agg(F.max("scored_rows")).scalar()
    )
    min_error = eligible_df.agg(F.min("mean_error")).scalar()
    best_df = eligible_df.filter(
        col("mean_error") - TIE_TOLERANCE * F.abs("mean_error") <= min_error
    ).agg(F.min("candidate"))
    return summary_df.withColumn(
        "is_best", col("candidate").eqNullSafe(best_df.scalar())
    )


def _fit_transform_candidates(
    recipes: Mapping[int, Recipe],
    train_df: DataFrame,
    df: DataFrame,
    materialize: Materializer,
) -> Iterator[tuple[int, DataFrame]]:
    """Fit each recipe on `train_df` and yield (candidate id, transformed `df`), fitting shared prefixes only once."""
    branches = defaultdict(dict)
    for candidate_id, recipe in recipes.items():
        if recipe:
            branches[json.dumps(recipe[0])][candidate_id] = recipe[1:]
        else:
            yield candidate_id, df
    if len(branches) > 1:
        train_df = materialize(train_df)
        df = materialize(df)
    for step_json, remaining_recipes in branches.items():
        model = Chain.of([json.loads(step_json)]).fit(train_df)
        yield from _fit_transform_candidates(
            remaining_recipes,
            model.transform(train_df),
            model.transform(df),
            materialize,
        )
