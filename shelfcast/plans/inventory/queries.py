"""Stock reporting, replenishment and purchasing jobs."""

import logging
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.experiment import Experiment
from shelfcast.forecasting.forecaster import Forecaster
from shelfcast.forecasting.history import get_history_before
from shelfcast.forecasting.run_store import RunStore
from shelfcast.functions.stock import DEFAULT_SERVICE_FACTOR
from shelfcast.operators import (
    policy_backtest,
    purchasing,
    replenishment,
    stock_reports,
)
from shelfcast.operators.assortment import (
    ABC_CLASS_THRESHOLDS,
    TAIL_CLASS,
    classify_products_by_sales,
)
from shelfcast.operators.horizon import filter_date_range
from shelfcast.operators.panel import split_at_cutoff
from shelfcast.settings import MONTH_HORIZON_DAYS, TRAINING_CUTOFF, WEEK_HORIZON_DAYS
from shelfcast.sources import files
from shelfcast.sources.tables import (
    DEMAND_PANEL,
    INVENTORY_LOG,
    MODEL_FORECASTS,
    PRODUCT_OFFERS,
)
from shelfcast.sources.workspace import materialize, make_scratch_folder

logger = logging.getLogger(__name__)


def stock_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overstock, understock and safe entries, turnover and top sub-category, per category and overall."""
    return stock_reports.summarize_stock_health(INVENTORY_LOG.read(spark, data_dir))


def stock_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's current stock as overstocked, understocked or safe, and flag those due for reorder."""
    return stock_reports.classify_current_stock(INVENTORY_LOG.read(spark, data_dir))


def stock_class_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize currently overstocked and understocked products by category, with the excess or shortfall in units."""
    return stock_reports.crosstab_stock_classes(
        stock_classification(spark, data_dir), "category"
    )


def product_sales_classes(
    spark: SparkSession,
    data_dir: str,
    shares: Mapping[str, float] = ABC_CLASS_THRESHOLDS,
    tail: str = TAIL_CLASS,
) -> DataFrame:
    """Assign each product an ABC class by its share of overall sales and of its category's sales."""
    return classify_products_by_sales(INVENTORY_LOG.read(spark, data_dir), shares, tail)


def expired_stock(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count expired stock per category at `as_of`, which defaults to the latest date in the log."""
    return stock_reports.summarize_expired_by_category(
        INVENTORY_LOG.read(spark, data_dir), as_of
    )


def demand_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate demand levels and weather severity."""
    return stock_reports.summarize_demand_by_weather(
        INVENTORY_LOG.read(spark, data_dir)
    )


def inventory_kpis(
    spark: SparkSession, data_dir: str, unit_cost: float = 1.0
) -> DataFrame:
    """Compute stock-out rate and overstock cost per month and category, and their change over six months."""
    return stock_reports.compute_monthly_kpis(
        INVENTORY_LOG.read(spark, data_dir), unit_cost
    )


def safety_stock_levels(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare each product's safety stock and reorder point at six service levels."""
    history, _ = split_at_cutoff(
        INVENTORY_LOG.read(spark, data_dir), "received_date", cutoff
    )
    return replenishment.compare_service_levels(
        replenishment.compute_demand_statistics(history)
    )


def purchase_recommendation(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = WEEK_HORIZON_DAYS,
    model: str = "xgb",
    service_factor: float = DEFAULT_SERVICE_FACTOR,
) -> DataFrame:
    """Recommend purchases for the cutoff date from stock, forecast demand, safety stock and minimum order quantity."""
    log, _ = split_at_cutoff(
        INVENTORY_LOG.read(spark, data_dir), "received_date", cutoff
    )
    sales, _ = split_at_cutoff(DEMAND_PANEL.read(spark, data_dir), "ds", cutoff)
    forecasts = filter_date_range(
        MODEL_FORECASTS.read(spark, data_dir), cutoff, horizon
    )
    return replenishment.recommend_purchases(
        log, sales, forecasts, model, service_factor
    )


def purchase_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = MONTH_HORIZON_DAYS,
    model: str = "ridge",
) -> DataFrame:
    """Forecast demand from sales history, select each product's supplier and schedule replenishment orders.

    Only products with known stock on the day before the cutoff are planned. The model and its forecast are saved
    under a new run ID in the run store at `output_dir`. The store's `orders` table is overwritten; use
    `purchasing.read_orders` to read it by supplier and date.
    """
    store = RunStore(spark, output_dir or make_scratch_folder(spark, "runs"))
    panel = DEMAND_PANEL.read(spark, data_dir)
    supply_terms = purchasing.get_supply_terms(PRODUCT_OFFERS.read(spark, data_dir))
    experiment = Experiment(store, "purchasing")
    run_id = experiment.train(get_history_before(panel, cutoff), Forecaster.of(model))
    experiment.save(parameters={"cutoff": cutoff, "horizon": horizon})
    forecasts = store.keep_forecast(
        run_id, experiment.predict(horizon).withColumnRenamed(model, "yhat")
    )
    opening_stock = filter_date_range(panel, cutoff - timedelta(days=1), 1)
    schedule = materialize(
        purchasing.schedule_orders(forecasts, opening_stock, supply_terms)
    )
    purchasing.write_orders(schedule, files.join(store.root, "orders"))
    logger.info("Planned the orders in %s from run %s", store.root, run_id)
    return schedule


def reorder_policy_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    service_factor: float = DEFAULT_SERVICE_FACTOR,
) -> DataFrame:
    """Backtest the reorder policy fitted before the cutoff on later sales: daily orders, lost sales and stock."""
    panel = DEMAND_PANEL.read(spark, data_dir)
    sales, _ = split_at_cutoff(panel, "ds", cutoff)
    log, _ = split_at_cutoff(
        INVENTORY_LOG.read(spark, data_dir), "received_date", cutoff
    )
    return policy_backtest.simulate_policies(
        policy_backtest.fit_policies(sales, log, service_factor), panel, cutoff
    )
