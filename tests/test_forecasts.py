"""Tests for trained forecasters: holdout accuracy, look-ahead leakage and the run lifecycle."""

import json
import shutil
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfcast.errors import SchemaError
from shelfcast.forecasting.experiment import Experiment
from shelfcast.forecasting.forecaster import Forecaster
from shelfcast.forecasting.history import get_history_before
from shelfcast.forecasting.run_store import RunStore
from shelfcast.forecasting.smoothing import forecast_exponential_smoothing
from shelfcast.forecasting.validation import validate_and_forecast
from shelfcast.operators.horizon import with_holiday_and_season_flags
from shelfcast.plans.forecasts import queries
from shelfcast.settings import TRAINING_CUTOFF
from shelfcast.sources.tables import DEMAND_PANEL, PRODUCT_SEASONS
from tests.helpers import assert_same_rows, day, read_pandas, collect_sorted_rows

MODELS = ["linear", "ridge", "rf", "xgb"]


def get_last_training_rows(data_dir):
    panel_pdf = read_pandas(data_dir, "demand_panel").sort_values("ds")
    return (
        panel_pdf[panel_pdf.ds < TRAINING_CUTOFF]
        .fillna({"y": 0})
        .groupby("unique_id")
        .last()
    )


def validate_and_collect_forecasts(forecast_df, data_dir, horizon, columns):
    """Assert that forecasts are finite and cover each series' horizon.

    Return them as a pandas DataFrame with a `naive` last-value baseline column.
    """
    forecast_pdf = forecast_df.toPandas()
    last_rows = get_last_training_rows(data_dir)
    expected_keys = [
        (series_id, last_date + timedelta(days=step + 1))
        for series_id, last_date in last_rows.ds.items()
        for step in range(horizon)
    ]
    assert sorted(zip(forecast_pdf.unique_id, forecast_pdf.ds)) == sorted(expected_keys)
    assert np.isfinite(forecast_pdf[columns]).all(axis=None)
    return forecast_pdf.assign(naive=forecast_pdf.unique_id.map(last_rows.y))


def with_panel_actuals(forecast_pdf, data_dir):
    return forecast_pdf.merge(
        read_pandas(data_dir, "demand_panel")[["unique_id", "ds", "y"]]
    ).dropna(subset="y")


def mean_absolute_error(pdf, column):
    return (pdf[column] - pdf.y).abs().mean()


def test_season_table_with_missing_column_is_rejected_before_training(spark, tmp_path):
    with pytest.raises(SchemaError, match="seasonality"):
        Experiment(
            RunStore(spark, str(tmp_path)),
            "demand",
            spark.createDataFrame([], "product_id string"),
        )


def test_array_based_recursive_forecast_matches_stepwise_mllib_scoring(
    spark, small_dir
):
    history_df = get_history_before(
        DEMAND_PANEL.read(spark, small_dir), TRAINING_CUTOFF
    )
    forecaster = Forecaster()
    seasons_df = PRODUCT_SEASONS.read(spark, small_dir)
    recursive_df = forecaster.fit(history_df).predict(9, seasons_df).cache()
    feedback_df = recursive_df.select("unique_id", "ds", "step", col("xgb").alias("y"))
    stepwise_df = forecaster.score_next_days(
        history_df, with_holiday_and_season_flags(feedback_df, seasons_df)
    )
    assert_same_rows(
        *(
            collect_sorted_rows(df, "unique_id", "ds", "xgb")
            for df in (recursive_df, stepwise_df.cache())
        )
    )
    assert_same_rows(
        *(
            collect_sorted_rows(df.where("step = 1"), "unique_id", *MODELS)
            for df in (recursive_df, stepwise_df)
        ),
        1e-7
    )


def test_forecast_falls_back_to_series_level_without_training_examples(spark):
    history_df = spark.createDataFrame(
        [("a", day(1), 4.0, *[None] * 6)], DEMAND_PANEL.schema
    )
    forecast_df = Forecaster.of("ridge", "xgb").fit(history_df).predict(2)
    assert collect_sorted_rows(forecast_df) == [
        ("a", day(2), 1, 4, 4),
        ("a", day(3), 2, 4, 4),
    ]


def test_extreme_positive_and_negative_values_produce_finite_forecasts(spark):
    rows = [
        (
            "a",
            day(n),
            (-1.0) ** n * 1e9,
            -1e9 * (n % 3),
            "x",
            "y",
            -(2**31),
            True,
            False,
        )
        for n in range(40)
    ]
    forecast_df = (
        Forecaster.of("linear")
        .fit(spark.createDataFrame(rows, DEMAND_PANEL.schema))
        .predict(28)
    )
    assert np.isfinite(forecast_df.toPandas().linear).all()


def test_reloaded_model_reproduces_predictions_and_beats_naive_baseline(
    spark, medium_dir
):
    forecast_pdf = validate_and_collect_forecasts(
        queries.forecast_reload_predict(spark, medium_dir),
        medium_dir,
        7,
        ["yhat_before", "yhat"],
    )
    np.testing.assert_allclose(forecast_pdf.yhat, forecast_pdf.yhat_before, rtol=1e-12)
    eval_pdf = with_panel_actuals(forecast_pdf, medium_dir)
    assert mean_absolute_error(eval_pdf, "yhat") < 0.8 * mean_absolute_error(
        eval_pdf, "naive"
    )


def test_next_day_tree_models_beat_naive_baseline(spark, medium_dir):
    panel_pdf = read_pandas(medium_dir, "demand_panel")
    forecast_pdf = queries.next_day_tree_forecast(spark, medium_dir).toPandas()
    assert len(forecast_pdf) == (panel_pdf.ds >= TRAINING_CUTOFF).sum() and np.isfinite(
        forecast_pdf[["rf", "xgb"]]
    ).all(axis=None)
    naive_pdf = pd.DataFrame(
        {
            "unique_id": panel_pdf.unique_id,
            "ds": panel_pdf.ds + timedelta(days=1),
            "naive": panel_pdf.y,
        }
    )
    eval_pdf = forecast_pdf.merge(naive_pdf).dropna()
    assert max(
        mean_absolute_error(eval_pdf, "rf"), mean_absolute_error(eval_pdf, "xgb")
    ) < 0.8 * mean_absolute_error(eval_pdf, "naive")


def test_stock_forecast_beats_naive_baseline(spark, medium_dir):
    forecast_pdf = queries.stock_level_forecast(spark, medium_dir).toPandas()
    last_stock = get_last_training_rows(medium_dir).stock_quantity.dropna()
    assert (
        len(forecast_pdf) == 7 * len(last_stock)
        and (forecast_pdf.last_stock == forecast_pdf.unique_id.map(last_stock)).all()
    )
    assert (
        np.isfinite(forecast_pdf.stock_forecast).all()
        and (forecast_pdf.stock_forecast >= 0).all()
    )
    mse = (
        forecast_pdf[["stock_forecast", "last_stock"]].sub(
            forecast_pdf.stock_quantity, axis=0
        )
        ** 2
    ).mean()
    assert mse.stock_forecast < 0.8 * mse.last_stock


def test_prediction_intervals_are_calibrated(spark, medium_dir):
    forecast_pdf = validate_and_collect_forecasts(
        queries.forecast_intervals(spark, medium_dir),
        medium_dir,
        28,
        ["yhat", "lo_90", "hi_90"],
    )
    assert forecast_pdf.yhat.between(forecast_pdf.lo_90, forecast_pdf.hi_90).all()
    eval_pdf = forecast_pdf.dropna(subset="y")
    assert 0.85 < eval_pdf.y.between(eval_pdf.lo_90, eval_pdf.hi_90).mean() < 0.95
    assert (eval_pdf.hi_90 - eval_pdf.lo_90).mean() < 6 * mean_absolute_error(
        eval_pdf, "yhat"
    )
    assert mean_absolute_error(eval_pdf, "yhat") < 0.8 * mean_absolute_error(
        eval_pdf, "naive"
    )


def test_backtest_windows_match_forecasts_from_truncated_history(spark, small_dir):
    history_df = get_history_before(
        DEMAND_PANEL.read(spark, small_dir), TRAINING_CUTOFF
    )
    forecaster = Forecaster.of("ridge")
    backtest_df, _ = validate_and_forecast(history_df, forecaster, horizon=5, windows=2)
    first_cutoff, second_cutoff = (
        TRAINING_CUTOFF - timedelta(days=offset) for offset in (11, 6)
    )
    fitted = forecaster.fit(history_df.where(col("ds") <= first_cutoff)).continuing(
        history_df.where(col("ds") <= second_cutoff)
    )
    expected_df = fitted.predict(5).join(history_df, ["unique_id", "ds"])
    window_df = backtest_df.where(col("cutoff") == second_cutoff)
    assert collect_sorted_rows(backtest_df.select("cutoff").distinct()) == [
        (first_cutoff,),
        (second_cutoff,),
    ]
    assert_same_rows(
        *(
            collect_sorted_rows(df, "unique_id", "ds", "y", "ridge")
            for df in (window_df, expected_df)
        )
    )


def test_selected_models_beat_naive_baseline_with_calibrated_intervals(
    spark, medium_dir
):
    forecast_pdf = validate_and_collect_forecasts(
        queries.selected_model_forecast(spark, medium_dir),
        medium_dir,
        14,
        ["yhat", "lo_90", "hi_90"],
    )
    eval_pdf = with_panel_actuals(forecast_pdf, medium_dir)
    assert set(forecast_pdf.best_model) == {"ridge", "rf"}
    assert mean_absolute_error(eval_pdf, "yhat") < 0.8 * mean_absolute_error(
        eval_pdf, "naive"
    )
    assert 0.85 < eval_pdf.y.between(eval_pdf.lo_90, eval_pdf.hi_90).mean() < 0.95


def test_exponential_smoothing_beats_naive_baseline(spark, medium_dir):
    forecast_pdf = validate_and_collect_forecasts(
        queries.per_series_forecast(spark, medium_dir), medium_dir, 28, ["yhat"]
    )
    eval_pdf = with_panel_actuals(forecast_pdf, medium_dir)
    assert mean_absolute_error(eval_pdf, "yhat") < 0.8 * mean_absolute_error(
        eval_pdf, "naive"
    )


def test_exponential_smoothing_fits_each_series_independently(spark):
    patterns = {
        "zero": lambda t: 0.0,
        "weekly": lambda t: 10.0 + 30 * (t % 7 == 0),
        "overflowing": lambda t: (-1) ** t * 1.7e308,
    }
    rows = [
        (series_id, day(t), pattern(t))
        for series_id, pattern in patterns.items()
        for t in range(140)
        if t % 11
    ]
    rows.append(("once", day(3), 5.0))
    history_df = spark.createDataFrame(rows, "unique_id string, ds date, y double")
    forecast_df = forecast_exponential_smoothing(history_df, 7).cache()
    yhat_by_series = (
        forecast_df.toPandas().sort_values("step").groupby("unique_id").yhat.agg(list)
    )
    assert (
        yhat_by_series["zero"] == [0] * 7
        and yhat_by_series["once"] == [5] * 7
        and np.isfinite(yhat_by_series["overflowing"]).all()
    )
    assert yhat_by_series["weekly"] == pytest.approx([40] + [10] * 6, abs=1)
    is_weekly = col("unique_id") == "weekly"
    assert collect_sorted_rows(
        forecast_exponential_smoothing(history_df.where(is_weekly), 7)
    ) == collect_sorted_rows(forecast_df.where(is_weekly))
