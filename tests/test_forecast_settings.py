"""Tests for forecast configuration options and reproducibility across Spark session settings."""

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, dayofmonth, lit

from shelfcast.errors import ArtifactError, NotFittedError
from shelfcast.forecasting import weekday_effects
from shelfcast.forecasting.experiment import Experiment
from shelfcast.forecasting.features import Inputs
from shelfcast.forecasting.forecaster import Forecaster
from shelfcast.forecasting.history import get_history_before
from shelfcast.forecasting.log_pipeline import FittedLogPipeline, LogPipeline
from shelfcast.forecasting.run_store import RunStore
from shelfcast.forecasting.validation import validate_and_forecast
from shelfcast.plans.forecasts import queries
from shelfcast.session import session_setting
from shelfcast.settings import TRAINING_CUTOFF
from shelfcast.sources.tables import DEMAND_PANEL, INVENTORY_LOG
from tests.helpers import assert_same_rows, day, read_pandas, collect_sorted_rows

NO_EXTRA_INPUTS = Inputs(covariates=(), categories=(), numbers=(), flags=())


@pytest.fixture(scope="module")
def history(spark, small_dir):
    return get_history_before(DEMAND_PANEL.read(spark, small_dir), TRAINING_CUTOFF)


def test_weekday_effects_are_per_category_and_use_only_prior_dates(spark):
    rows = [
        (f"cat{n}", day(6 + weekday), 7.0 * (weekday == n % 7))
        for n in range(400)
        for weekday in range(7)
    ]
    daily_df = spark.createDataFrame(rows, "category string, ds date, y double")
    effects = weekday_effects.WeekdayEffects.learn(daily_df, "y", ["category"])
    assert collect_sorted_rows(effects.attach(daily_df, "category")) == sorted(
        (*row, None) for row in rows
    )
    next_week_df = effects.attach(
        daily_df.withColumn("ds", date_add("ds", 7)), "category"
    )
    assert collect_sorted_rows(next_week_df) == sorted(
        (category, ds + timedelta(days=7), y, (y - 1) / 2) for category, ds, y in rows
    )


def test_tree_forecasts_are_independent_of_partitioning_and_session_config(
    spark, history, monkeypatch
):
    forecaster = Forecaster.of("rf", "xgb", training_partitions=3)
    baseline = forecaster.fit(history).predict(3).collect()
    monkeypatch.setattr(weekday_effects, "BROADCAST_BYTES", 0)
    with session_setting(spark, "spark.sql.shuffle.partitions", 5):
        assert_same_rows(
            forecaster.fit(history.repartition(7)).predict(3).collect(), baseline
        )


def test_published_forecast_is_fitted_on_full_history(history):
    forecaster = Forecaster.of("ridge")
    published_df = validate_and_forecast(history, forecaster, horizon=7).forecasts
    full_fit = forecaster.fit(history)
    assert_same_rows(published_df.collect(), full_fit.predict(7).collect())
    assert (
        full_fit.models
        != forecaster.fit(
            history.where(col("ds") < TRAINING_CUTOFF - timedelta(days=7))
        ).models
    )


@pytest.mark.parametrize(
    ("inputs", "feature"),
    [
        (NO_EXTRA_INPUTS, "y_lag7"),
        (
            Inputs(covariates=["stock_quantity", "price"], target_lags=[1, 35]),
            "price_lag2",
        ),
    ],
)
def test_runs_with_zero_or_multiple_covariates_are_saved_and_reloaded(
    spark, history, tmp_path, inputs, feature
):
    panel_df = history.withColumn("price", dayofmonth("ds")).select(inputs.columns)
    trained, loaded = (
        Experiment(RunStore(spark, str(tmp_path)), "demand") for _ in range(2)
    )
    run_id = trained.train(panel_df, Forecaster.of("ridge", inputs=inputs))
    trained.save("my run", {"note": "spring"})
    loaded.load(run_id)
    forecasts = loaded.predict(3).collect()
    assert len(forecasts) == 3 * panel_df.select("unique_id").distinct().count()
    assert_same_rows(forecasts, trained.predict(3).collect())
    logged_params = dict(
        collect_sorted_rows(loaded.store.parameters(run_id), "param_key", "param_value")
    )
    assert (
        logged_params["run_name"],
        logged_params["note"],
        logged_params["training_partitions"],
    ) == ("my run", "spring", "8")
    assert feature in json.loads(logged_params["feature_names"])


def least_squares_forecasts(data_dir, covariates, static_columns):
    panel_pdf = read_pandas(data_dir, "demand_panel").sort_values("ds")
    weather_pdf = read_pandas(data_dir, "weather_days")[
        ["ds", "daily_average_temperature_c"]
    ]
    series = {}
    for series_id, train_pdf in panel_pdf[panel_pdf.ds < TRAINING_CUTOFF].groupby(
        "unique_id"
    ):
        daily_pdf = pd.DataFrame(
            {
                "ds": [
                    *train_pdf.ds,
                    *(train_pdf.ds.iloc[-1] + timedelta(days=n) for n in range(1, 8)),
                ]
            }
        )
        daily_pdf = daily_pdf.merge(
            panel_pdf[panel_pdf.unique_id == series_id], how="left"
        ).merge(weather_pdf, how="left")
        exog = [
            daily_pdf.ds.map(lambda _: 1.0),
            *(
                daily_pdf.ds.map(lambda _: train_pdf[column].ffill().iloc[-1])
                for column in static_columns
            ),
        ]
        for values in (daily_pdf[column].astype(float) for column in covariates):
            exog += [
                values.shift(1),
                values.shift(3),
                values.shift().expanding().mean(),
            ]
            exog.append(values.shift(5).rolling(5).mean())
        series[series_id] = (
            daily_pdf.ds,
            np.nan_to_num(np.column_stack(exog).astype(float)),
            [0.0] * 14 + list(train_pdf.y.fillna(0)),
        )

    def build_features(exog, y, n):
        return [*exog[n], y[n + 13], y[n + 7], y[n]]

    train_rows = np.array(
        [
            [*build_features(exog, y, n), y[n + 14]]
            for _, exog, y in series.values()
            for n in range(14, len(y) - 14)
        ]
    )
    weights = np.linalg.lstsq(train_rows[:, :-1], train_rows[:, -1])[0]
    for series_id, (dates, exog, y) in series.items():
        for n in range(len(dates) - 7, len(dates)):
            y.append(float(weights @ build_features(exog, y, n)))
            yield series_id, dates[n], y[-1]


def test_scenarios_differ_only_through_lagged_stock(spark, medium_dir, tmp_path):
    forecast_pdf = queries.stock_scenario_forecast(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    recorded_pdf, reduced_pdf = (
        group.set_index(["unique_id", "ds"]).sort_index()
        for _, group in forecast_pdf.groupby("scenario")
    )
    np.testing.assert_allclose(
        reduced_pdf.planned_stock, 0.8 * recorded_pdf.planned_stock
    )
    differs = recorded_pdf.yhat != reduced_pdf.yhat
    assert (
        differs.any()
        and not differs[
            (recorded_pdf.step == 1) | recorded_pdf.planned_stock.isna()
        ].any()
    )
    panel_pdf = read_pandas(medium_dir, "demand_panel").sort_values("ds")
    last_values = (
        panel_pdf[panel_pdf.ds < TRAINING_CUTOFF]
        .fillna({"y": 0})
        .groupby("unique_id")
        .y.last()
    )
    eval_pdf = recorded_pdf.reset_index().merge(panel_pdf).dropna(subset="y")
    assert (eval_pdf.yhat - eval_pdf.y).abs().mean() < 0.8 * (
        eval_pdf.unique_id.map(last_values) - eval_pdf.y
    ).abs().mean()
    with pytest.raises(ArtifactError, match="does not exist"):
        queries.stock_scenario_forecast(
            spark, medium_dir, str(tmp_path), run_id="unknown"
        )


def test_reloaded_log_pipeline_forecasts_only_known_products(
    spark, medium_dir, tmp_path
):
    forecast_pdf = queries.raw_log_forecast(spark, medium_dir, str(tmp_path)).toPandas()
    log_pdf = read_pandas(medium_dir, "inventory_log").dropna(
        subset=["product_id", "received_date"]
    )
    train_pdf = log_pdf[log_pdf.received_date < TRAINING_CUTOFF]
    assert len(forecast_pdf) == 28 * train_pdf.product_id.nunique()
    np.testing.assert_allclose(
        forecast_pdf.yhat, forecast_pdf.yhat_before, rtol=1e-9, atol=1e-9
    )
    np.testing.assert_allclose(
        forecast_pdf.history_sales,
        forecast_pdf.unique_id.map(train_pdf.groupby("product_id").sales_volume.sum()),
    )

    first_date = train_pdf.received_date.min()
    last_date = train_pdf.received_date.max()
    forecast_pdf["naive"] = forecast_pdf.unique_id.map(
        train_pdf[train_pdf.received_date == last_date]
        .groupby("product_id")
        .sales_volume.sum()
    )
    forecast_pdf["overall"] = (
        train_pdf.sales_volume.sum()
        / train_pdf.product_id.nunique()
        / ((last_date - first_date).days + 1)
    )
    squared_errors = (
        forecast_pdf[["yhat", "naive", "overall"]].fillna(0).sub(forecast_pdf.y, axis=0)
        ** 2
    )
    mean_rmse = squared_errors.groupby(forecast_pdf.unique_id).mean().pow(0.5).mean()
    assert (
        mean_rmse.yhat < 0.95 * mean_rmse.naive
        and squared_errors.yhat.mean() < 0.9 * squared_errors.overall.mean()
    )

    store = RunStore(spark, str(tmp_path))
    raw_df = INVENTORY_LOG.read(spark, medium_dir)
    unseen_df = raw_df.where(col("received_date") == last_date).withColumn(
        "product_id", lit("unseen")
    )
    predictions_df = store.load(
        store.registered_run("log_pipeline"), FittedLogPipeline
    ).predict(unseen_df, 1)
    assert collect_sorted_rows(predictions_df, "unique_id") == [
        (product_id,) for product_id in sorted(set(train_pdf.product_id))
    ]
    with pytest.raises(NotFittedError):
        LogPipeline().predict(raw_df, 1)
