"""Planning supply over the weather calendar.

An offer's season changes only with the month. So offers are worked out once per month and meet the calendar in an
equi-join on the month, and a delivery plan needs only a short list per month instead of every day's catalogue.
The calendar has one row per date, which bounds it wherever it is broadcast.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    month,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions import weather
from shelfcast.functions.dates import MONTH_NAMES
from shelfcast.functions.stock import supplier_sort_key
from shelfcast.operators.columns import alias_columns, stack_rows
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.session import get_shuffle_partitions

DAILY_PRODUCT_LIMIT = 50
OUT_OF_SEASON_SHARE = 0.3

RANGE_BOUNDS = {"low": weather.LOW, "high": weather.HIGH}


class DeliveryPlan(NamedTuple):
    """The products to deliver on each date, and one row of statistics per date."""

    plan: DataFrame
    daily_stats: DataFrame


def explode_offers_by_month(offers: DataFrame) -> DataFrame:
    """Each offer once per `month`, with `is_in_season`. An offer that names no season is always in season."""
    all_year = coalesce(array_size("seasonality"), lit(0)) == 0
    listed = array_contains(
        "seasonality", element_at(lit(list(MONTH_NAMES)), col("month"))
    )
    months = offers.withColumn("month", explode(sequence(lit(1), lit(12))))
    return months.withColumn(
        "is_in_season", all_year | coalesce(listed, lit(False))
    ).drop("seasonality")


def build_lead_time_grid(days: DataFrame, offers: DataFrame) -> DataFrame:
    """Every day with every offer: its season flag, the range of lead times to expect, and the day's weather."""
    offered = _deduplicate_offers(offers).withColumn(
        "travel_days", weather.travel_days(col("distance_km"))
    )
    delays = {name: weather.delay_days(end) for name, end in RANGE_BOUNDS.items()}
    calendar = days.withColumns({"month": month("ds"), **delays})
    return (
        explode_offers_by_month(offered)
        .join(broadcast(calendar), "month")
        .select(
            "ds",
            "offer_id",
            "product_id",
            "supplier_id",
            "is_in_season",
            *[
                weather.lead_time(col("travel_days"), col(name)).alias(
                    f"lead_time_{name}"
                )
                for name in RANGE_BOUNDS
            ],
            col("daily_average_temperature_c").alias("temperature"),
            col("daily_total_precipitation_mm").alias("precipitation"),
            col("daily_average_wind_speed_mps").alias("wind_speed"),
            "weather_severity",
            "is_weekend",
            "is_holiday",
        )
    )


def build_demand_factor_grid(days: DataFrame, offers: DataFrame) -> DataFrame:
    """Every day with every offer: the lowest and highest factor by which demand may differ from normal.

    A day has just two outcomes, in season and out of it, so the decimal arithmetic is done on the calendar alone.
    """
    in_season = col("is_in_season")
    factors = {
        f"factor_{name}": weather.demand_factor(
            weather.day_multiplier(end), in_season, end
        )
        for name, end in RANGE_BOUNDS.items()
    }
    outcomes = days.select(
        "*", stack_rows([{"is_in_season": True}, {"is_in_season": False}])
    )
    calendar = outcomes.select(
        "ds", month("ds").alias("month"), in_season, *alias_columns(factors)
    )
    grid = explode_offers_by_month(_deduplicate_offers(offers)).join(
        broadcast(calendar), ["month", "is_in_season"]
    )
    return grid.select("ds", "offer_id", "product_id", *factors)


def select_best_offers(offers: DataFrame) -> DataFrame:
    """Each product's whole offer from the best rated and then nearest supplier."""
    preference = supplier_sort_key(
        col("supplier_rating"), col("distance_km"), col("offer_id")
    )
    return (
        offers.groupBy("product_id")
        .agg(min_by(struct("*"), preference).alias("best"))
        .select("best.*")
    )


def plan_deliveries(
    offers: DataFrame,
    days: DataFrame,
    capacity: DataFrame | None = None,
    daily_limit: int = DAILY_PRODUCT_LIMIT,
    out_of_season_share: float = OUT_OF_SEASON_SHARE,
    priority: Sequence[Column] = (),
) -> DeliveryPlan:
    """Fill each day's dock capacity with products, reserving a share for those out of season.

    Products are taken by `priority`, a sort order over the offers' columns, and then by name. A group that runs short
    is not topped up from the other one. Without a `capacity` table the dock takes nothing on holidays, one product on
    weekends, and half of what is possible on other days.
    """
    if daily_limit < 0 or not 0 <= out_of_season_share <= 1:
        raise ValueError(
            "The daily limit cannot be negative, and the out-of-season share lies between 0 and 1"
        )
    details = [
        "offer_id",
        "product",
        "category",
        "supplier_id",
        "supplier_rating",
        "distance_km",
    ]
    monthly = explode_offers_by_month(
        select_best_offers(
            offers if priority else offers.select("product_id", "seasonality", *details)
        )
    )
    quotas = _compute_daily_quotas(
        monthly, days, capacity, daily_limit, out_of_season_share
    )

    order = [*priority, asc_nulls_last("product"), asc("product_id")]
    shortlist = top_n_per_group(
        monthly, ["month", "is_in_season"], order, daily_limit, "place"
    )
    quota = when(col("is_in_season"), col("in_season_delivered")).otherwise(
        col("out_of_season_delivered")
    )
    plan = shortlist.join(broadcast(quotas), "month").filter(col("place") <= quota)
    daily_stats = quotas.select(
        "ds",
        "products_planned",
        (col("in_season_delivered") + col("out_of_season_delivered")).alias(
            "products_delivered"
        ),
        "in_season_delivered",
        "out_of_season_delivered",
        "is_holiday",
        "is_weekend",
        "total_in_season_available",
        "total_out_of_season_available",
    )
    return DeliveryPlan(
        plan.select("ds", "product_id", "is_in_season", *details, "weather_severity"),
        daily_stats,
    )


def _deduplicate_offers(offers: DataFrame) -> DataFrame:
    """One row per offer, spread over all tasks: adaptive execution cannot see that each will become hundreds."""
    tasks = get_shuffle_partitions(offers.sparkSession)
    # A repartition by the id itself would be dropped as redundant.
    return offers.dropDuplicates(["offer_id"]).repartition(tasks, xxhash64("offer_id"))


def _compute_daily_quotas(
    monthly: DataFrame,
    days: DataFrame,
    capacity: DataFrame | None,
    limit: int,
    share: float,
) -> DataFrame:
    counts = {
        "total_in_season_available": count_if("is_in_season"),
        "total_out_of_season_available": count_if(~col("is_in_season")),
    }
    available = monthly.groupBy("month").agg(*alias_columns(counts))
    in_season, out_of_season = map(col, counts)
    possible = least(lit(limit), in_season + out_of_season)
    planned = col("products_planned")
    if capacity is None:
        room = (
            when(col("is_holiday"), 0)
            .when(col("is_weekend"), 1)
            .otherwise(floor(possible / 2))
        )
    else:
        days = days.join(broadcast(capacity), "ds", "left")
        room = greatest("max_products", lit(0))
    # A day with room for more than one product always reserves at least one place.
    reserved = greatest(
        floor(planned * Decimal(str(share))).cast("bigint"),
        (planned > 1).cast("bigint"),
    )
    return (
        days.withColumn("month", month("ds"))
        .join(broadcast(available), "month", "left")
        .fillna(0, list(counts))
        .withColumn("products_planned", least(room, possible))
        .withColumn("out_of_season_delivered", least(reserved, out_of_season))
        .withColumn(
            "in_season_delivered",
            least(planned - col("out_of_season_delivered"), in_season),
        )
    )
