"""End-to-end forecasting pipeline for raw inventory logs, fitted, saved and loaded as a single artifact."""

from dataclasses import dataclass, field
from typing import NoReturn

from pyspark.sql import DataFrame

from shelfcast.errors import NotFittedError
from shelfcast.forecasting.forecaster import FittedForecaster, Forecaster
from shelfcast.operators.columns import to_panel, drop_null_rows
from shelfcast.operators.horizon import with_holiday_and_season_flags
from shelfcast.operators.panel import regularize
from shelfcast.sources.artifacts import Artifact
from shelfcast.sources.tables import PRODUCT_DAY_KEY
from shelfcast.sources.workspace import materialize


@dataclass
class FittedLogPipeline(Artifact):
    """Fitted pipeline holding the training products, the season table, and the forecaster with its category encoding."""

    products: DataFrame
    seasons: DataFrame
    forecaster: FittedForecaster

    def predict(self, log_df: DataFrame, horizon: int) -> DataFrame:
        """Forecast the days after the log's last date.

        The output covers exactly the products seen in training, including those with no rows in the log.
        """
        panel_df = _build_daily_panel(
            log_df, self.forecaster, self.products, self.seasons
        )
        return self.forecaster.continuing(panel_df).predict(horizon, self.seasons)


@dataclass
class LogPipeline:
    """Pipeline that fills missing dates, adds holiday and season flags, and trains a forecaster on daily sales."""

    forecaster: Forecaster = field(default_factory=Forecaster)

    def fit(self, log_df: DataFrame, seasons_df: DataFrame) -> FittedLogPipeline:
        """Fit the pipeline on all log entries with a non-null product and date."""
        products_df = materialize(
            drop_null_rows(log_df, *PRODUCT_DAY_KEY).select("product_id").distinct()
        )
        panel_df = materialize(
            _build_daily_panel(log_df, self.forecaster, None, seasons_df)
        )
        return FittedLogPipeline(products_df, seasons_df, self.forecaster.fit(panel_df))

    def predict(self, log_df: DataFrame, horizon: int) -> NoReturn:
        """Raise `NotFittedError`, since only a fitted pipeline can predict."""
        raise NotFittedError("Fit the pipeline or load a saved one before predicting")


def _build_daily_panel(
    log_df: DataFrame,
    forecaster: Forecaster | FittedForecaster,
    products_df: DataFrame | None,
    seasons_df: DataFrame,
) -> DataFrame:
    inputs = forecaster.inputs
    feature_cols = [*inputs.covariates, *inputs.categories, *inputs.numbers]
    entries_df = log_df.select(
        "entry_id", *PRODUCT_DAY_KEY, "sales_volume", *feature_cols
    )
    daily_df = regularize(
        entries_df,
        *PRODUCT_DAY_KEY,
        "sales_volume",
        order=["entry_id"],
        known=products_df,
        fill_numbers=0
    )
    return with_holiday_and_season_flags(
        to_panel(daily_df, *PRODUCT_DAY_KEY, "sales_volume", feature_cols), seasons_df
    )
