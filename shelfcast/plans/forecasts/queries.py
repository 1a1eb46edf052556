"""Demand panel forecast jobs. Models train only on data before the cutoff; later data provides the actuals."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from shelfcast.forecasting import autoregression, retraining
from shelfcast.forecasting.baselines import forecast_baselines
from shelfcast.forecasting.experiment import Experiment, predict_from_run
from shelfcast.forecasting.features import Inputs
from shelfcast.forecasting.forecaster import Forecaster
from shelfcast.forecasting.history import get_history_before, with_actuals
from shelfcast.forecasting.intervals import with_intervals
from shelfcast.forecasting.joint import (
    BACKTEST_MODELS,
    VectorAutoregression,
    backtest_vector_autoregression,
)
from shelfcast.forecasting.log_pipeline import LogPipeline
from shelfcast.forecasting.periods import PERIOD_LAGS, forecast_by_period
from shelfcast.forecasting.run_store import RunStore
from shelfcast.forecasting.smoothing import forecast_exponential_smoothing
from shelfcast.forecasting.validation import validate_and_forecast
from shelfcast.functions.dates import parse_frequency
from shelfcast.functions.metrics import mae, rmse
from shelfcast.functions.numeric import total
from shelfcast.operators.aggregation import latest_value
from shelfcast.operators.columns import PANEL_COLUMNS, SERIES_KEY, drop_null_rows
from shelfcast.operators.evaluation import (
    scores_by_model,
    select_best_cv_models,
    score,
    select_best_forecasts,
)
from shelfcast.operators.horizon import filter_date_range
from shelfcast.operators.lags import DEFAULT_LAGS
from shelfcast.operators.panel import split_at_cutoff
from shelfcast.session import run_concurrently
from shelfcast.settings import (
    MONTH_HORIZON_DAYS,
    TRAINING_CUTOFF,
    TRAINING_PARTITIONS,
    WEEK_HORIZON_DAYS,
)
from shelfcast.sources import files
from shelfcast.sources.tables import (
    DEMAND_PANEL,
    INVENTORY_LOG,
    PRODUCT_DAY_KEY,
    PRODUCT_SEASONS,
    WEATHER_DAYS,
    replace_table,
)
from shelfcast.sources.workspace import materialize, make_scratch_folder

logger = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "demand"
BACKTEST_CUTOFFS = (date(2025, 4, 18), date(2025, 4, 25), date(2025, 5, 2))
RIDGE_PENALTIES = (1, 10, 100, 1000, 10000)
STOCK_SCENARIOS = {"recorded": 1.0, "reduced": 0.8}
NAMED_RUNS = {
    "sales_only": {"sales_lags": [1, 7, 14]},
    "stock_weather": {
        "sales_lags": [1, 7, 14],
        "covariates": ["stock_quantity", "daily_average_temperature_c"],
        "covariate_lags": [1, 3],
        "window": 5,
        "static_columns": ["shelf_life_days"],
    },
}
NAMED_MODELS = {
    "ridge_light": {"learner": "ridge", "penalty": 1},
    "ridge_heavy": {"learner": "ridge", "penalty": 10_000},
    "stumps": {"learner": "random_forest", "numTrees": 3, "maxDepth": 1, "seed": 7},
    "boosted": {
        "learner": "boosted_trees",
        "maxIter": 20,
        "maxDepth": 5,
        "stepSize": 0.2,
        "seed": 7,
    },
}


def forecast_reload_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = WEEK_HORIZON_DAYS,
    model: str = "ridge",
    training_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Train and save a model, reload it by run ID, and return both forecasts to verify the round trip.

    The panel's stock values on or after the cutoff are used as the stock plan for the forecast horizon.
    """
    store_root = output_dir or make_scratch_folder(spark, "runs")
    panel = DEMAND_PANEL.read(spark, data_dir)
    seasons = PRODUCT_SEASONS.read(spark, data_dir)
    stock_plan = filter_date_range(panel, cutoff, horizon)

    trained = Experiment(RunStore(spark, store_root), DEFAULT_EXPERIMENT, seasons)
    run_id = trained.train(
        get_history_before(panel, cutoff),
        Forecaster.of(model, training_partitions=training_partitions),
    )
    original_df, _ = run_concurrently(
        spark, [partial(trained.predict, horizon, stock_plan), trained.save]
    )

    reloaded = Experiment(RunStore(spark, store_root), DEFAULT_EXPERIMENT, seasons)
    reloaded.load(run_id)
    reloaded_df = reloaded.predict(horizon, stock_plan).withColumnRenamed(model, "yhat")
    return original_df.withColumnRenamed(model, "yhat_before").join(
        reloaded_df, [*SERIES_KEY, "step"]
    )


def stock_scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = WEEK_HORIZON_DAYS,
    model: str = "ridge",
    run_id: str | None = None,
    future_inputs: str | None = None,
    scenarios: Mapping[str, float] = STOCK_SCENARIOS,
    training_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Forecast from a saved run under several stock scenarios, each scaling the planned stock by a factor.

    If `run_id` is given, that run is loaded from `output_dir`; otherwise a new run is trained and saved first.
    `future_inputs` is a Parquet table of planned stock by series and day. It defaults to the panel rows on or after
    the cutoff.
    """
    store = RunStore(spark, output_dir or make_scratch_folder(spark, "runs"))
    seasons = PRODUCT_SEASONS.read(spark, data_dir)
    if not run_id:
        experiment = Experiment(store, DEFAULT_EXPERIMENT, seasons)
        forecaster = Forecaster.of(model, training_partitions=training_partitions)
        run_id = experiment.train(
            get_history_before(DEMAND_PANEL.read(spark, data_dir), cutoff), forecaster
        )
        experiment.save()
    if future_inputs:
        stock_plan = spark.read.parquet(future_inputs)
    else:
        stock_plan = filter_date_range(
            DEMAND_PANEL.read(spark, data_dir), cutoff, horizon
        )

    def forecast_scenario(name: str, factor: float) -> DataFrame:
        scaled_plan = stock_plan.withColumn(
            "stock_quantity", col("stock_quantity") * factor
        )
        forecasts = predict_from_run(store, run_id, scaled_plan, horizon, seasons)
        renamed_df = forecasts.withColumnsRenamed(
            {"stock_quantity": "planned_stock", model: "yhat"}
        )
        return renamed_df.select(
            lit(name).alias("scenario"), *SERIES_KEY, "step", "planned_stock", "yhat"
        )

    return reduce(
        DataFrame.union,
        (forecast_scenario(name, factor) for name, factor in scenarios.items()),
    )


def raw_log_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = MONTH_HORIZON_DAYS,
    model: str = "ridge",
    training_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Fit an end-to-end pipeline on the raw log, save and reload it, and write the `forecast` table.

    The pipeline is published as the latest version of the 'log_pipeline' model in `output_dir`. `yhat_before` comes
    from the original fitted pipeline, and `yhat` from the reloaded pipeline applied to the raw entries.
    """
    store = RunStore(spark, output_dir or make_scratch_folder(spark, "runs"))
    log = INVENTORY_LOG.read(spark, data_dir)
    history, _ = split_at_cutoff(log, "received_date", cutoff)
    pipeline = LogPipeline(
        Forecaster.of(model, training_partitions=training_partitions)
    )
    fitted = pipeline.fit(history, PRODUCT_SEASONS.read(spark, data_dir))
    original_df = fitted.forecaster.predict(horizon, fitted.seasons).withColumnRenamed(
        model, "yhat_before"
    )
    reloaded_df = (
        store.publish("log_pipeline", fitted)
        .predict(history, horizon)
        .withColumnRenamed(model, "yhat")
    )

    sales = drop_null_rows(log, *PRODUCT_DAY_KEY).withColumnsRenamed(
        dict(zip(PRODUCT_DAY_KEY, SERIES_KEY))
    )
    train_sales, holdout_sales = split_at_cutoff(sales, "ds", cutoff)
    comparison_df = (
        original_df.join(reloaded_df, SERIES_KEY)
        .join(
            holdout_sales.groupBy(SERIES_KEY).agg(total("sales_volume").alias("y")),
            SERIES_KEY,
            "left",
        )
        .join(
            train_sales.groupBy("unique_id").agg(
                total("sales_volume").alias("history_sales")
            ),
            "unique_id",
        )
        .select(
            *SERIES_KEY,
            "history_sales",
            zeroifnull("y").alias("y"),
            "yhat_before",
            "yhat",
        )
    )
    return replace_table(comparison_df, files.join(store.root, "forecast"))


def baseline_forecasts(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = MONTH_HORIZON_DAYS,
) -> DataFrame:
    """Compute the baselines used to benchmark trained models: last value, same weekday and weekly mean."""
    return forecast_baselines(
        get_history_before(DEMAND_PANEL.read(spark, data_dir), cutoff), horizon
    )


def recursive_linear_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = MONTH_HORIZON_DAYS,
) -> DataFrame:
    """Fit a global linear model on the sales lags of all series and forecast recursively."""
    return autoregression.forecast_recursively(
        get_history_before(DEMAND_PANEL.read(spark, data_dir), cutoff), horizon
    )


def joint_sales_stock_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = MONTH_HORIZON_DAYS,
    lags: Sequence[int] = DEFAULT_LAGS,
) -> DataFrame:
    """Forecast sales and stock jointly with a vector autoregression, which needs no stock plan."""
    history = get_history_before(DEMAND_PANEL.read(spark, data_dir), cutoff)
    forecasts = VectorAutoregression.fit(history, lags=lags).predict(history, horizon)
    return forecasts.withColumnsRenamed(
        {"y": "yhat", "stock_quantity": "stock_forecast"}
    )


def partly_planned_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = MONTH_HORIZON_DAYS,
    lags: Sequence[int] = DEFAULT_LAGS,
    future_inputs: str | None = None,
) -> DataFrame:
    """Forecast sales and stock conditional on a partial plan, predicting every value the plan does not specify.

    `future_inputs` is a Parquet table of planned `stock_quantity`, ordered `y` or both, by series and day. It defaults
    to the stock recorded in the week starting at the cutoff.
    """
    panel = DEMAND_PANEL.read(spark, data_dir)
    recorded_stock = filter_date_range(panel, cutoff, WEEK_HORIZON_DAYS).select(
        *SERIES_KEY, "stock_quantity"
    )
    history = get_history_before(panel, cutoff)
    plan = spark.read.parquet(future_inputs) if future_inputs else recorded_stock
    forecasts = VectorAutoregression.fit(history, lags=lags).predict(
        history, horizon, plan
    )
    return forecasts.withColumnsRenamed(
        {"y": "yhat", "stock_quantity": "stock_forecast"}
    )


def joint_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    horizon: int = WEEK_HORIZON_DAYS,
    lags: Sequence[int] = DEFAULT_LAGS,
) -> DataFrame:
    """Backtest joint, univariate and naive forecasts of sales and stock, and score them by horizon step."""
    forecasts = backtest_vector_autoregression(
        DEMAND_PANEL.read(spark, data_dir), cutoffs, horizon, lags=lags
    )
    return scores_by_model(
        score(
            forecasts, ["quantity", "step"], BACKTEST_MODELS, {"rmse": rmse, "mae": mae}
        )
    )


def period_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = 4,
    frequencies: Sequence[str] = ("business_day", "fortnight", "quarter"),
    lags: Sequence[int] = PERIOD_LAGS,
) -> DataFrame:
    """Forecast each product's sales per planning period from the raw log, alongside the actuals.

    A frequency is day, business_day, week, fortnight, month, quarter or year, or a multiple such as '3 weeks'.
    """
    log = INVENTORY_LOG.read(spark, data_dir)
    if "hour" in [parse_frequency(freq).unit for freq in frequencies]:
        raise ValueError("The log is dated by day, so it has no hourly periods")

    def forecast_at(freq: str) -> DataFrame:
        options = {
            "frequency": freq,
            "cutoff": cutoff,
            "horizon": horizon,
            "lags": lags,
        }
        return forecast_by_period(
            log, *PRODUCT_DAY_KEY, "sales_volume", **options
        ).select(lit(freq).alias("freq"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(forecast_at, freq) for freq in frequencies]),
    )


def next_day_tree_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    training_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Train a random forest and boosted trees once, then predict each holdout day from the preceding actuals."""
    panel = DEMAND_PANEL.read(spark, data_dir)
    models = ["rf", "xgb"]
    history, holdout = split_at_cutoff(panel, "ds", cutoff)
    forecaster = Forecaster.of(*models, training_partitions=training_partitions)
    return forecaster.score_next_days(history, holdout).select(*PANEL_COLUMNS, *models)


def per_series_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = MONTH_HORIZON_DAYS,
) -> DataFrame:
    """Forecast each series with its own seasonal exponential smoothing model."""
    return forecast_exponential_smoothing(
        get_history_before(DEMAND_PANEL.read(spark, data_dir), cutoff), horizon
    )


def stock_level_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = WEEK_HORIZON_DAYS,
    model: str = "ridge",
    training_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Forecast stock on hand from past stock and sales, alongside the last known stock and the actuals."""
    panel = DEMAND_PANEL.read(spark, data_dir)
    history, _ = split_at_cutoff(panel, "ds", cutoff)
    inputs = Inputs("stock_quantity", covariates=["y"], flags=())
    fitted = Forecaster.of(
        model, inputs=inputs, training_partitions=training_partitions
    ).fit(history)
    last_stock = fitted.history.groupBy("unique_id").agg(
        latest_value("stock_quantity", ["ds"]).alias("last_stock")
    )
    forecasts = fitted.predict(horizon).join(
        drop_null_rows(last_stock, "last_stock"), "unique_id"
    )
    stock_forecast = greatest(model, lit(0.0)).alias("stock_forecast")
    comparison_df = with_actuals(forecasts, panel, cutoff, "stock_quantity")
    return comparison_df.select(
        *SERIES_KEY, "step", "last_stock", "stock_quantity", stock_forecast
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    horizon: int = WEEK_HORIZON_DAYS,
) -> DataFrame:
    """Run rolling-origin cross-validation: refit at each cutoff, forecast the horizon and join the actuals."""
    panel = DEMAND_PANEL.read(spark, data_dir)
    forecasts = with_actuals(
        autoregression.backtest(panel, cutoffs, horizon), panel, min(cutoffs)
    )
    return forecasts.select("unique_id", "cutoff", "ds", "y", "naive", "linear")


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    validation_days: int = MONTH_HORIZON_DAYS,
    penalties: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Tune the penalty of a ridge model with lags 1 to 7, validating on the last `validation_days` of history."""
    history = get_history_before(DEMAND_PANEL.read(spark, data_dir), cutoff)
    return autoregression.search_penalties(
        history, penalties, cutoff - timedelta(days=validation_days), range(1, 8)
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = MONTH_HORIZON_DAYS,
    model: str = "ridge",
    level: int = 90,
    training_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Forecast every series with prediction intervals calibrated on the most recent history."""
    panel = DEMAND_PANEL.read(spark, data_dir)
    forecaster = Forecaster.of(model, training_partitions=training_partitions)
    validation = validate_and_forecast(
        get_history_before(panel, cutoff), forecaster, horizon
    )
    forecasts = with_intervals(
        validation.forecasts, validation.backtest, [model], level
    )
    bounds = [
        col(f"{model}_{side}_{level}").alias(f"{side}_{level}") for side in ("lo", "hi")
    ]
    return with_actuals(forecasts, panel, cutoff).select(
        *PANEL_COLUMNS, col(model).alias("yhat"), *bounds
    )


def selected_model_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = 2 * WEEK_HORIZON_DAYS,
    windows: int = 2,
    models: Sequence[str] = ("ridge", "rf"),
    training_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Cross-validate the panel models and forecast each series with its best model, with 90% prediction intervals.

    Series not covered by the validation windows fall back to the first model in `models`.
    """
    history = get_history_before(DEMAND_PANEL.read(spark, data_dir), cutoff)
    forecaster = Forecaster.of(*models, training_partitions=training_partitions)
    backtest, forecasts = validate_and_forecast(history, forecaster, horizon, windows)
    best_models = select_best_cv_models(backtest.drop("step"), {"rmse": rmse})
    return select_best_forecasts(
        with_intervals(forecasts, backtest, models).drop("step"),
        best_models,
        default=models[0],
    )


def periodic_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the demand model monthly on an expanding window, and compare each version with the previous one.

    Rerunning with the same `output_dir` skips months that have already been processed.
    """
    store = RunStore(spark, output_dir or make_scratch_folder(spark, "runs"))
    retraining.retrain_monthly(DEMAND_PANEL.read(spark, data_dir), store)
    return retraining.build_version_report(store)
