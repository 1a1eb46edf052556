"""Effects of season, weather, weekends and holidays on demand and delivery lead time, as (low, high) ranges."""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, lit, rint, when

from shelfcast.functions.dates import WEEKEND_DAYS
from shelfcast.functions.numeric import clamp, look_up

LOW, HIGH = 0, 1

# Demand multipliers as (low, high). Unlisted labels default to a multiplier of 1.
IN_SEASON_DEMAND_RANGE = (1.2, 1.6)
OUT_OF_SEASON_DEMAND_RANGE = (0.6, 0.9)
HOLIDAY_DEMAND_RANGE = (1.3, 1.8)
WEEKEND_DEMAND_RANGE = (1.2, 1.5)
WEATHER_DEMAND_RANGES = {
    "precipitation_classification": {
        "Violent Rainfall": (0.5, 0.65),
        "Heavy Rain": (0.7, 0.85),
        "Moderate Rain": (0.85, 0.95),
        "Light Rain": (0.95, 1.05),
    },
    "temperature_classification": {
        "Very Hot": (1.3, 1.6),
        "Hot": (1.1, 1.4),
        "Warm": (1.0, 1.2),
        "Mild to Temperate": (0.9, 1.1),
        "Cool": (0.8, 1.0),
        "Cold": (0.6, 0.9),
        "Very Cold": (0.4, 0.7),
    },
    "wind_classification": {
        "Storm / Hurricane Force": (0.4, 0.6),
        "Very Strong Wind / Gale": (0.6, 0.8),
        "Moderate to Strong Wind": (0.8, 0.95),
        "Gentle to Fresh Breeze": (0.95, 1.05),
    },
    "weather_severity": {
        "Catastrophic": (0.2, 0.4),
        "Extreme": (0.3, 0.6),
        "Severe": (0.5, 0.8),
        "Moderate": (0.8, 1.0),
    },
}
DEMAND_LIMITS = (0.1, 3.0)

# Weather-related delivery delays in days as (low, high), followed by the other lead time parameters.
WEATHER_DELAY_RANGES = {
    "Catastrophic": (5, 6),
    "Extreme": (3, 4),
    "Severe": (2, 2),
    "Moderate": (1, 1),
}
WEEKEND_DELAY_DAYS = 1
KILOMETRES_PER_DAY = 100
LEAD_TIME_LIMITS = (1, 21)


def _decimal_lit(number: float) -> Column:
    return lit(Decimal(str(number)))


def _is_weekend() -> Column:
    return col("day_classification").isin(*WEEKEND_DAYS)


def _look_up_multiplier(
    col_name: str, ranges: Mapping[str, tuple[float, float]], bound: int
) -> Column:
    return coalesce(
        look_up(
            col(col_name),
            {label: _decimal_lit(bounds[bound]) for label, bounds in ranges.items()},
        ),
        _decimal_lit(1),
    )


def day_multiplier(bound: int) -> Column:
    """Return a weather-calendar row's combined demand multiplier at the `LOW` or `HIGH` bound, as an exact decimal."""
    calendar_multiplier = (
        when(col("is_holiday"), _decimal_lit(HOLIDAY_DEMAND_RANGE[bound]))
        .when(_is_weekend(), _decimal_lit(WEEKEND_DEMAND_RANGE[bound]))
        .otherwise(_decimal_lit(1))
    )
    return reduce(
        mul,
        [
            _look_up_multiplier(col_name, ranges, bound)
            for col_name, ranges in WEATHER_DEMAND_RANGES.items()
        ],
        calendar_multiplier,
    )


def demand_factor(multiplier: Column, in_season: Column, bound: int) -> Column:
    """Multiply the daily and seasonal multipliers, clamp to `DEMAND_LIMITS` and round half to even to three decimals."""
    season_multiplier = when(
        in_season, _decimal_lit(IN_SEASON_DEMAND_RANGE[bound])
    ).otherwise(_decimal_lit(OUT_OF_SEASON_DEMAND_RANGE[bound]))
    return bround(
        clamp(multiplier * season_multiplier, *map(_decimal_lit, DEMAND_LIMITS)), 3
    ).cast("double")


def travel_days(distance_km: Column) -> Column:
    """Return the good-weather transit time in whole days, clamped to `LEAD_TIME_LIMITS`; null if the distance is null."""
    return clamp(rint(distance_km / KILOMETRES_PER_DAY).cast("int"), *LEAD_TIME_LIMITS)


def delay_days(bound: int) -> Column:
    """Return a weather-calendar row's delivery delay in days at the `LOW` or `HIGH` bound."""
    weather_delay = look_up(
        col("weather_severity"),
        {label: bounds[bound] for label, bounds in WEATHER_DELAY_RANGES.items()},
    )
    return coalesce(weather_delay, lit(0)) + when(
        _is_weekend(), WEEKEND_DELAY_DAYS
    ).otherwise(0)


def lead_time(transit_time: Column, delay: Column) -> Column:
    """Return the expected days from order to delivery, clamped to `LEAD_TIME_LIMITS`."""
    return clamp(transit_time + delay, *LEAD_TIME_LIMITS)
