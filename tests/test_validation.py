"""Tests for cross-validation of the panel forecaster."""

from shelfcast.forecasting import forecaster
from shelfcast.forecasting.features import Inputs
from shelfcast.forecasting.validation import validate_and_forecast
from tests.helpers import day
from tests.test_plan_shapes import capture_materialized_plans


def test_materializes_only_histories_used_for_forecasting(spark, monkeypatch):
    rows = [("a", day(n), float(n % 7)) for n in range(1, 41)]
    history_df = spark.createDataFrame(rows, "unique_id string, ds date, y double")
    plans = capture_materialized_plans(monkeypatch, forecaster)
    ridge_forecaster = forecaster.Forecaster.of(
        "ridge", inputs=Inputs(covariates=(), categories=(), numbers=(), flags=())
    )
    backtest_df, forecasts_df = validate_and_forecast(
        history_df, ridge_forecaster, horizon=3, windows=2
    )
    assert (backtest_df.count(), forecasts_df.count(), len(plans)) == (6, 3, 2)
