"""Jobs that evaluate the delivered forecasts, select the best models and log run metrics and parameters."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.run_reports import build_metric_rows, build_summary_rows
from shelfcast.forecasting.run_store import RunStore, new_run_id
from shelfcast.functions import metrics
from shelfcast.operators import evaluation
from shelfcast.sources.tables import (
    BACKTEST_FORECASTS,
    DELIVERED_MODELS,
    DEMAND_PANEL,
    MODEL_FORECASTS,
    RUN_CONFIGS,
)
from shelfcast.sources.workspace import materialize, make_scratch_folder

logger = logging.getLogger(__name__)

SELECTION_METRICS = {
    "rmse": metrics.rmse,
    "mae": metrics.mae,
    "cost": metrics.mean_inventory_cost,
}


def _load_forecast_actual_pairs(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    forecasts_df = MODEL_FORECASTS.read(spark, data_dir)
    panel_df = DEMAND_PANEL.read(spark, data_dir)
    return evaluation.join_actuals(forecasts_df, panel_df, attributes)


def _score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score(
        _load_forecast_actual_pairs(spark, data_dir), ["unique_id"], DELIVERED_MODELS
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and sMAPE per series, with one column per model."""
    return evaluation.scores_by_metric(_score_series(spark, data_dir))


def forecast_evaluation_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = "delivered_forecasts",
) -> DataFrame:
    """Write an experiment's CSV summary: error metrics per series and model, with each model's overall statistics."""
    store = RunStore(spark, output_dir or make_scratch_folder(spark, "runs"))
    scores_df = materialize(_score_series(spark, data_dir))
    return store.publish_summary(
        experiment,
        build_summary_rows(scores_df, evaluation.summarize_model_scores(scores_df)),
    )


def run_metric_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Log the delivered forecasts' aggregate error metrics and best model under a run ID, and read them back."""
    store = RunStore(spark, output_dir or make_scratch_folder(spark, "runs"))
    run_id = run_id or new_run_id()
    model_stats_df = evaluation.summarize_model_scores(
        materialize(_score_series(spark, data_dir))
    )
    store.log_metrics(build_metric_rows(model_stats_df, run_id))
    return store.metrics(run_id).drop("run_id")


def run_param_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each training run's nested config into the key-value parameter log, and read it back."""
    store = RunStore(spark, output_dir or make_scratch_folder(spark, "runs"))
    store.log_settings(RUN_CONFIGS.read(spark, data_dir))
    if unreadable_count := store.unreadable_runs().count():
        logger.warning(
            "%d runs have unreadable settings; RunStore.unreadable_runs lists them",
            unreadable_count,
        )
    return store.parameters()


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by mean RMSE across all series, count the series each wins, and identify the best model."""
    return evaluation.build_leaderboard(
        _load_forecast_actual_pairs(spark, data_dir), DELIVERED_MODELS
    )


def forecast_scorecard(
    spark: SparkSession,
    data_dir: str,
    overstock_cost: float = metrics.OVERSTOCK_UNIT_COST,
    stockout_cost: float = metrics.STOCKOUT_UNIT_COST,
) -> DataFrame:
    """Score each model over all forecast points by RMSE, MAE, sMAPE (in percent) and inventory cost."""
    metric_fns = {
        "rmse": metrics.rmse,
        "mae": metrics.mae,
        "safe_smape": metrics.smape_percent,
        "custom_cost": partial(
            metrics.inventory_cost, overstock=overstock_cost, stockout=stockout_cost
        ),
    }
    return evaluation.scores_by_model(
        evaluation.score(
            _load_forecast_actual_pairs(spark, data_dir),
            [],
            DELIVERED_MODELS,
            metric_fns,
        )
    )


def forecast_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overstock and stock-out cost of forecast errors per category, and find its lowest-cost model."""
    return evaluation.compare_model_costs(
        _load_forecast_actual_pairs(spark, data_dir, "category"),
        ["category"],
        DELIVERED_MODELS,
    )


def cv_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' best model under each cross-validation metric: RMSE, MAE and inventory cost."""
    return evaluation.select_best_cv_models(
        BACKTEST_FORECASTS.read(spark, data_dir), SELECTION_METRICS
    )


def champion_forecast(
    spark: SparkSession, data_dir: str, metric: str = "rmse"
) -> DataFrame:
    """Return each series' forecast and 90% prediction interval from its best model in cross-validation."""
    backtest_df = BACKTEST_FORECASTS.read(spark, data_dir)
    best_models_df = evaluation.select_best_cv_models(
        backtest_df, {metric: SELECTION_METRICS[metric]}
    )
    return evaluation.select_best_forecasts(
        MODEL_FORECASTS.read(spark, data_dir), best_models_df
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often actual demand falls inside each model's 90% prediction interval, by horizon week."""
    return evaluation.compute_weekly_coverage(
        MODEL_FORECASTS.read(spark, data_dir), DEMAND_PANEL.read(spark, data_dir)
    )


def forecast_drift(
    spark: SparkSession, data_dir: str, factor: float = evaluation.DRIFT_FACTOR
) -> DataFrame:
    """Flag the series and weeks in which a model's live error is far above its cross-validation error."""
    backtest_df = BACKTEST_FORECASTS.read(spark, data_dir)
    return evaluation.detect_weekly_drift(
        _load_forecast_actual_pairs(spark, data_dir),
        backtest_df,
        DELIVERED_MODELS,
        factor,
    )
