"""The lifecycle of a forecasting run: train or load, predict, evaluate, save."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.errors import NotFittedError
from shelfcast.forecasting.forecaster import FittedForecaster, Forecaster
from shelfcast.forecasting.run_reports import (
    BEST_MODEL_KEY,
    NO_BEST_MODEL,
    build_metric_rows,
    build_summary_rows,
)
from shelfcast.forecasting.run_store import RunStore, new_run_id
from shelfcast.functions.json_text import MODELS_SECTION
from shelfcast.operators.columns import SERIES_KEY
from shelfcast.operators.evaluation import join_actuals, summarize_model_scores, score
from shelfcast.operators.seasons import resolve_sheet_id_column
from shelfcast.session import run_concurrently
from shelfcast.sources.workspace import materialize


class Experiment:
    """Manages one run at a time and tracks it in a `RunStore` under the experiment's name.

    `seasons` is the planners' season sheet, which provides the season flag for future dates.
    """

    def __init__(self, store: RunStore, name: str, seasons: DataFrame | None = None):
        if seasons is not None:
            resolve_sheet_id_column(seasons)
        self.store = store
        self.name = name
        self.seasons = seasons
        self.run_id: str | None = None
        self._fitted: FittedForecaster | None = None

    @property
    def fitted(self) -> FittedForecaster:
        """The current run's fitted forecaster."""
        if self._fitted is None:
            raise NotFittedError("Train a run or load one first")
        return self._fitted

    def train(self, history: DataFrame, forecaster: Forecaster) -> str:
        """Start a new run by fitting a forecaster, and return the run ID."""
        self._fitted, self.run_id = forecaster.fit(history), new_run_id()
        return self.run_id

    def load(self, run_id: str) -> None:
        """Load a saved run and make it the current run."""
        self._fitted, self.run_id = self.store.load(run_id, FittedForecaster), run_id

    def predict(self, horizon: int, plan: DataFrame | None = None) -> DataFrame:
        """Forecast from the end of the run's history; see `FittedForecaster.predict`."""
        return self.fitted.predict(horizon, self.seasons, plan)

    def evaluate(self, forecasts: DataFrame, actuals: DataFrame) -> str | None:
        """Log the run's metrics, write its CSV summary and return the best model's name (None if none was scored)."""
        scores = materialize(
            score(
                join_actuals(forecasts, actuals),
                ["unique_id"],
                list(self.fitted.models),
            )
        )
        statistics = materialize(summarize_model_scores(scores))
        run_concurrently(
            self.store.spark,
            [
                partial(
                    self.store.log_metrics, build_metric_rows(statistics, self.run_id)
                ),
                partial(
                    self.store.publish_summary,
                    self.name,
                    build_summary_rows(scores, statistics),
                ),
            ],
        )
        best_model = (
            self.store.metrics(self.run_id)
            .filter(col("log_key") == BEST_MODEL_KEY)
            .first()
            .tag_value
        )
        return None if best_model == NO_BEST_MODEL else best_model

    def save(
        self, run_name: str | None = None, parameters: Mapping[str, Any] | None = None
    ) -> None:
        """Log the run's name, settings, features and any caller-supplied `parameters`, and save the run."""
        fitted = self.fitted
        tree_counts = {
            name: {"trees": len(model["roots"])}
            for name, model in fitted.models.items()
            if "roots" in model
        }
        sections = {
            "Run": {
                "run_name": run_name or self.run_id,
                "training_partitions": fitted.training_partitions,
            },
            "Parameters": dict(parameters or {}),
            "Inputs": asdict(fitted.inputs),
            "Features": {"feature_names": fitted.feature_names},
            MODELS_SECTION: {
                name: settings | tree_counts.get(name, {})
                for name, settings in fitted.settings.items()
            },
        }
        log_run = partial(self.store.log_run, self.run_id, self.name, sections)
        run_concurrently(
            self.store.spark, [log_run, partial(self.store.save, self.run_id, fitted)]
        )


def predict_from_run(
    store: RunStore, run_id: str, plan: DataFrame, horizon: int, seasons: DataFrame
) -> DataFrame:
    """Forecast from a saved run without modifying it. Each row also includes its covariates from `plan`."""
    fitted = store.load(run_id, FittedForecaster)
    planned_covariates = fitted.future_inputs(horizon, plan=plan).select(
        *SERIES_KEY, *fitted.inputs.covariates
    )
    return fitted.predict(horizon, seasons, plan).join(planned_covariates, SERIES_KEY)
