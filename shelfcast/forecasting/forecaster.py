"""The panel forecaster: several global models, each trained on all series and applied recursively."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, NoReturn

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from shelfcast.errors import NotFittedError
from shelfcast.forecasting.features import (
    Inputs,
    build_daily_features,
    compute_past_features,
    truncate_history,
    compute_level_scale,
)
from shelfcast.forecasting.history import repartition_by_series
from shelfcast.forecasting.learners import (
    DEFAULT_MODELS,
    ModelArrays,
    Models,
    checked_models,
    is_late,
    scorer,
    to_arrays,
    train_models,
    with_prediction,
)
from shelfcast.forecasting.weekday_effects import WeekdayEffects
from shelfcast.operators.columns import (
    SERIES_KEY,
    drop_null_rows,
    alias_columns,
    require_columns,
)
from shelfcast.operators.horizon import (
    build_future_frame,
    with_holiday_and_season_flags,
    join_plan_and_fill_gaps,
)
from shelfcast.operators.lags import series_window
from shelfcast.session import run_concurrently
from shelfcast.settings import TRAINING_PARTITIONS
from shelfcast.sources.artifacts import Artifact
from shelfcast.sources.workspace import materialize


@dataclass
class FittedForecaster(Artifact):
    """Trained models, with the fitted category encoding and the recent history that they forecast from."""

    inputs: Inputs
    settings: dict[str, dict[str, Any]]
    training_partitions: int
    feature_names: list[str]
    effects: WeekdayEffects
    models: dict[str, ModelArrays]
    history: DataFrame

    def continuing(self, history: DataFrame) -> "FittedForecaster":
        """Return a copy that uses the same models to forecast from the end of `history`."""
        return replace(
            self, history=materialize(truncate_history(history, self.inputs))
        )

    def future_inputs(
        self,
        horizon: int,
        seasons: DataFrame | None = None,
        plan: DataFrame | None = None,
    ) -> DataFrame:
        """Return each series' future dates with their known inputs.

        Holidays follow the national calendar. `seasons` is the season sheet; without it, each series' last season
        flag is carried forward. `plan` may supply future covariates, which otherwise default to their typical values.
        Its other columns, series and dates are ignored.
        """
        carried_flags = [name for name in self.inputs.flags if name != "is_holiday"]
        future = with_holiday_and_season_flags(
            build_future_frame(self.history, horizon, carried_flags), seasons
        )
        return (
            future
            if plan is None
            else join_plan_and_fill_gaps(future, plan, self.inputs.covariates)
        )

    def predict(
        self,
        horizon: int,
        seasons: DataFrame | None = None,
        plan: DataFrame | None = None,
    ) -> DataFrame:
        """Forecast the dates in `future_inputs`, returning `unique_id`, `ds`, `step` and one column per model.

        Each series is packed into one fixed-size row, and tasks forecast the full horizon for each batch of rows.
        """
        future = self.future_inputs(horizon, seasons, plan)
        lookback_days = self.inputs.memory_days
        daily_features = build_daily_features(
            self.history.unionByName(future, allowMissingColumns=True),
            self.inputs,
            self.effects,
        )

        is_past = col("step").isNull()
        value = coalesce(
            col(self.inputs.target).cast("double"), lit(float("nan"))
        ).alias("value")
        past_values = sort_array(collect_list(when(is_past, struct("ds", value))))[
            "value"
        ]
        exogenous = sort_array(
            collect_list(when(~is_past, struct("ds", array("given.*").alias("row"))))
        )["row"]
        padded_values = concat(
            array_repeat(lit(float("nan")), lookback_days), past_values
        )
        series = daily_features.groupBy("unique_id").agg(
            F.max("last_ds").alias("last_ds"),
            F.slice(padded_values, -lookback_days, lookback_days).alias("memory"),
            flatten(exogenous).alias("given"),
        )
        model_fields = ", ".join(f"`{name}` double" for name in self.models)
        schema = f"unique_id {dict(series.dtypes)['unique_id']}, last_ds date, step int, {model_fields}"
        lag_sets = list(self.inputs.target_features.values())
        forecasts = series.mapInArrow(
            partial(_forecast_batches, self.models, lag_sets, horizon), schema
        )
        return forecasts.select(
            "unique_id", date_add("last_ds", "step").alias("ds"), "step", *self.models
        )


@dataclass
class Forecaster:
    """Configures the models to train and their input columns; see `learners.train_models`.

    `training_partitions` only affects tree models. Like the seeds, it is part of the run's configuration: the same
    value reproduces the same trees on any cluster.
    """

    models: Models = field(default_factory=lambda: dict(DEFAULT_MODELS))
    inputs: Inputs = field(default_factory=Inputs)
    training_partitions: int = TRAINING_PARTITIONS

    def __post_init__(self) -> None:
        self.models = checked_models(self.models)

    @classmethod
    def of(cls, *names: str, **settings: Any) -> "Forecaster":
        """Create a forecaster with the named subset of the default models."""
        return cls(checked_models(names), **settings)

    def predict(self, horizon: int) -> NoReturn:
        """Raise `NotFittedError`, since only a fitted forecaster can predict."""
        raise NotFittedError("Fit the forecaster or load a saved one before predicting")

    def fit(
        self, history: DataFrame, continuing: DataFrame | None = None
    ) -> FittedForecaster:
        """Train every model on a panel. With no usable training examples, the models predict each series' level.

        Forecasts start from the end of `history`, or from the end of `continuing` if it is provided.
        """
        spark = history.sparkSession
        origin_history = history if continuing is None else continuing
        (effects, feature_names, trained_models), recent_history = run_concurrently(
            spark,
            [
                partial(self._train, history),
                lambda: materialize(truncate_history(origin_history, self.inputs)),
            ],
        )
        settings = dict(self.models)
        models = to_arrays(spark, trained_models)
        return FittedForecaster(
            self.inputs,
            settings,
            self.training_partitions,
            feature_names,
            effects,
            models,
            recent_history,
        )

    def score_next_days(self, history: DataFrame, later: DataFrame) -> DataFrame:
        """Train on `history`, then predict each row of `later` one step ahead from the preceding actuals."""
        effects, _, trained_models = self._train(history)
        recent_history = truncate_history(history, self.inputs)
        combined = later.withColumn("_later", lit(True)).unionByName(
            recent_history, allowMissingColumns=True
        )
        daily_features = build_daily_features(combined, self.inputs, effects).filter(
            "_later"
        )
        for name, model in trained_models.items():
            daily_features = with_prediction(
                daily_features, _build_feature_array(), model, name
            )
        level = col("level")
        predictions = [
            (level + compute_level_scale(level) * col(name)).alias(name)
            for name in self.models
        ]
        return daily_features.select(*later.columns, *predictions)

    def _train(
        self, history: DataFrame
    ) -> tuple[WeekdayEffects, list[str], dict[str, Model | ModelArrays]]:
        """Train on `history` and return the category encoding, the feature names and the models."""
        require_columns(history, self.inputs.columns)
        effects = WeekdayEffects.learn(
            history, self.inputs.target, self.inputs.categories
        )
        target = col(self.inputs.target)
        level = col("level")
        helper_columns = {
            "_values_so_far": count(target).over(series_window()),
            "is_late": is_late(),
        }
        daily_features = build_daily_features(
            repartition_by_series(history.select(self.inputs.columns)).withColumns(
                helper_columns
            ),
            self.inputs,
            effects,
        )
        # Weight by scale so that low-volume series, whose relative errors are large, do not dominate the loss.
        training_columns = {
            "features": _build_feature_array(),
            "label": (target - level) / compute_level_scale(level),
            "weight": compute_level_scale(level),
        }
        valid_rows = drop_null_rows(daily_features, self.inputs.target).filter(
            col("_values_so_far") > 1
        )
        examples = valid_rows.select(
            *SERIES_KEY, "is_late", *alias_columns(training_columns)
        )
        trained_models = train_models(
            examples, col("features"), self.models, self.training_partitions
        )
        return (
            effects,
            daily_features.select("past.*", "given.*").columns,
            trained_models,
        )


def _build_feature_array() -> Column:
    return array("past.*", "given.*")


def _forecast_batches(
    models: Mapping[str, ModelArrays],
    lag_sets: Sequence[Sequence[int]],
    horizon: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    scorers = {name: scorer(model) for name, model in models.items()}
    for batch in batches:
        n_series = batch.num_rows
        lookback_days = len(batch["memory"][0])
        recent_values = (
            batch["memory"].flatten().to_numpy().reshape(n_series, lookback_days)
        )
        exogenous = batch["given"].flatten().to_numpy().reshape(n_series, horizon, -1)
        series_indices = np.repeat(np.arange(n_series), horizon)
        columns = {
            "unique_id": batch["unique_id"].take(series_indices),
            "last_ds": batch["last_ds"].take(series_indices),
            "step": np.tile(np.arange(1, horizon + 1, dtype=np.int32), n_series),
        }
        for name, predict in scorers.items():
            values = np.hstack([recent_values, np.empty((n_series, horizon))])
            for step in range(horizon):
                level, past_features = compute_past_features(
                    values[:, step : step + lookback_days], lag_sets
                )
                values[:, lookback_days + step] = level + compute_level_scale(
                    level
                ) * predict(np.hstack([past_features, exogenous[:, step]]))
            columns[name] = values[:, lookback_days:].ravel()
        yield pa.record_batch(columns)
