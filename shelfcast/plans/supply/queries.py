"""Delivery planning and supplier performance jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import deliveries, suppliers
from shelfcast.operators.deliveries import (
    DAILY_PRODUCT_LIMIT,
    OUT_OF_SEASON_SHARE,
    DeliveryPlan,
)
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.tables import (
    DELIVERY_CAPACITY,
    INVENTORY_LOG,
    PRODUCT_OFFERS,
    WEATHER_DAYS,
    replace_table,
)
from shelfcast.sources.workspace import make_scratch_folder


def _build_delivery_plan(
    spark: SparkSession, data_dir: str, daily_limit: int, out_of_season_share: float
) -> DeliveryPlan:
    offers = PRODUCT_OFFERS.read(spark, data_dir)
    weather_days = WEATHER_DAYS.read(spark, data_dir)
    capacity = DELIVERY_CAPACITY.read(spark, data_dir)
    return deliveries.plan_deliveries(
        offers, weather_days, capacity, daily_limit, out_of_season_share
    )


def delivery_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily_limit: int = DAILY_PRODUCT_LIMIT,
    out_of_season_share: float = OUT_OF_SEASON_SHARE,
) -> DataFrame:
    """Plan daily deliveries from each product's best supplier, subject to dock capacity and an out-of-season share.

    Writes the `plan` and `daily_stats` tables to `output_dir`.
    """
    output_dir = output_dir or make_scratch_folder(spark, "deliveries")
    result = _build_delivery_plan(spark, data_dir, daily_limit, out_of_season_share)
    tables = {"plan": result.plan, "daily_stats": result.daily_stats}
    writes = [
        partial(replace_table, df, files.join(output_dir, name))
        for name, df in tables.items()
    ]
    return run_concurrently(spark, writes)[0]


def delivery_daily_stats(
    spark: SparkSession,
    data_dir: str,
    daily_limit: int = DAILY_PRODUCT_LIMIT,
    out_of_season_share: float = OUT_OF_SEASON_SHARE,
) -> DataFrame:
    """Count the products planned, delivered and available on each day of the delivery plan, in and out of season."""
    return _build_delivery_plan(
        spark, data_dir, daily_limit, out_of_season_share
    ).daily_stats


def supply_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per calendar day and offer, with its season flag and weather-adjusted lead time."""
    return deliveries.build_lead_time_grid(
        WEATHER_DAYS.read(spark, data_dir), PRODUCT_OFFERS.read(spark, data_dir)
    )


def demand_factor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on the effect of season, weather and holidays on demand for every day and offer."""
    return deliveries.build_demand_factor_grid(
        WEATHER_DAYS.read(spark, data_dir), PRODUCT_OFFERS.read(spark, data_dir)
    )


def supplier_delivery_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how early or late each supplier delivers relative to the promised lead time."""
    return suppliers.compute_on_time_performance(INVENTORY_LOG.read(spark, data_dir))


def best_supplier_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-rated supplier that delivered for each product and day, breaking ties by shortest distance."""
    return suppliers.select_best_daily_entries(INVENTORY_LOG.read(spark, data_dir))
