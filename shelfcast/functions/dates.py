"""Column expressions for date parts, periods and holidays, all independent of locale and time zone."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    datediff,
    dayofyear,
    expr,
    floor,
    get,
    greatest,
    hour,
    last_day,
    lit,
    make_date,
    make_dt_interval,
    next_day,
    pmod,
    quarter,
    sequence,
    transform,
    trunc,
    weekday,
    weekofyear,
    when,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND_DAYS = DAY_NAMES[5:]

# Brazil's fixed-date national holidays as (month, day). Those introduced later map to their first year.
FIXED_HOLIDAYS = (
    (1, 1),
    (4, 21),
    (5, 1),
    (9, 7),
    (10, 12),
    (11, 2),
    (11, 15),
    (12, 25),
)
HOLIDAY_START_YEARS = {(11, 20): 2024}

# A January 1 that falls on a Monday, so weeks, months and quarters counted from it align with the calendar.
PERIOD_ANCHOR = date(2024, 1, 1)


def month_name(day: Column) -> Column:
    """Return the English name of the month."""
    return get(lit(list(MONTH_NAMES)), F.month(day) - 1)


def day_name(day: Column) -> Column:
    """Return the English name of the weekday."""
    return get(lit(list(DAY_NAMES)), weekday(day))


def week_start(day: Column) -> Column:
    """Return the Monday of the week."""
    return date_sub(day, weekday(day))


def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return trunc(day.cast("date"), "month")


def month_index(day: Column) -> Column:
    """Return a sequential month index in which consecutive months differ by one, even across year boundaries."""
    return F.year(day) * 12 + F.month(day)


@dataclass(frozen=True)
class Frequency:
    """A period length in whole hours, days, business days or months, aligned to `PERIOD_ANCHOR`.

    Weekends roll back to the preceding business day. Hourly periods use timestamps without time zone.
    """

    unit: str
    multiple: int = 1

    def number(self, timestamp: Column) -> Column:
        """Return the index of the period containing `timestamp`, where the anchor's period is 0."""
        anchor = lit(PERIOD_ANCHOR)
        units = datediff(timestamp.cast("date"), anchor)
        if self.unit == "hour":
            units = 24 * units + hour(timestamp)
        elif self.unit == "business_day":
            units = (
                5 * floor(units / 7)
                + weekday(timestamp)
                - greatest(weekday(timestamp) - 4, lit(0))
            )
        elif self.unit == "month":
            units = month_index(timestamp) - month_index(anchor)
        return floor(units / self.multiple).cast("int")

    def opening(self, period_index: Column) -> Column:
        """Return the start of the period with the given index."""
        anchor = lit(PERIOD_ANCHOR)
        units = period_index * self.multiple
        if self.unit == "hour":
            return anchor.cast("timestamp_ntz") + make_dt_interval(lit(0), units)
        if self.unit == "business_day":
            return date_add(anchor, units + 2 * floor(units / 5).cast("int"))
        return (
            add_months(anchor, units)
            if self.unit == "month"
            else date_add(anchor, units)
        )

    def start(self, timestamp: Column) -> Column:
        """Return the start of the period containing `timestamp`."""
        return (
            timestamp.cast("date")
            if self == Frequency("day")
            else self.opening(self.number(timestamp))
        )

    def previous(self, period_start: Column) -> Column:
        """Return the start of the previous period."""
        return self.opening(self.number(period_start) - 1)

    def starts(self, first: Column, last: Column) -> Column:
        """Return an array of period starts from `first` to `last`, inclusive."""
        if self.unit == "business_day":
            return transform(
                sequence(self.number(first), self.number(last)), self.opening
            )
        return sequence(first, last, expr(f"INTERVAL '{self.multiple}' {self.unit}"))


FREQUENCIES = {
    "hour": Frequency("hour"),
    "day": Frequency("day"),
    "business_day": Frequency("business_day"),
    "week": Frequency("day", 7),
    "fortnight": Frequency("day", 14),
    "month": Frequency("month"),
    "quarter": Frequency("month", 3),
    "year": Frequency("month", 12),
}

DATE_PARTS: dict[str, Callable[[Column], Column]] = {
    "year": F.year,
    "month": F.month,
    "day": F.day,
    "dayofyear": dayofyear,
    "dayofweek": weekday,
    "weekofyear": weekofyear,
    "quarter": quarter,
    "month_name": month_name,
    "day_name": day_name,
    "days_in_month": lambda day: F.day(last_day(day)),
    "is_month_start": lambda day: F.day(day) == 1,
    "is_month_end": lambda day: F.day(day) == F.day(last_day(day)),
    "is_weekend": lambda day: weekday(day) >= 5,
}


def parse_frequency(name: str) -> Frequency:
    """Parse a name from `FREQUENCIES`, or an integer multiple of one, such as '3 days' or '2 quarters'."""
    match = re.fullmatch(r"(?:([1-9][0-9]*) )?([a-z_]+?)s?", name)
    if not match or match[2] not in FREQUENCIES:
        raise ValueError(
            f"Unknown frequency {name!r}; choose from {list(FREQUENCIES)} or a multiple like '2 weeks'"
        )
    base_freq = FREQUENCIES[match[2]]
    return Frequency(base_freq.unit, base_freq.multiple * int(match[1] or 1))


def date_parts(day: Column, names: Sequence[str]) -> dict[str, Column]:
    """Return the requested date parts as a mapping for `withColumns`. Monday is weekday 0, and weeks are ISO weeks."""
    unknown_parts = [name for name in names if name not in DATE_PARTS]
    if unknown_parts:
        raise ValueError(
            f"Unknown date parts {unknown_parts}; choose from {list(DATE_PARTS)}"
        )
    return {name: DATE_PARTS[name](day) for name in names}


def easter_sunday(year: Column) -> Column:
    """Return Gregorian Easter, the Sunday after the paschal full moon, using the Gauss-Lichtenberg algorithm."""
    century = floor(year / 100)
    lunar_correction = (
        15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    )
    metonic_year = year % 19
    full_moon_offset = pmod(19 * metonic_year + lunar_correction, lit(30))
    days_after_equinox = full_moon_offset - floor(
        (full_moon_offset + floor(metonic_year / 11)) / 29
    )
    full_moon = date_add(
        make_date(year, lit(3), lit(21)), days_after_equinox.cast("int")
    )
    return next_day(full_moon, "Sunday")


def is_national_holiday(day: Column) -> Column:
    """Return whether a date in any year is a Brazilian national holiday. Carnival and Corpus Christi are excluded."""
    year = F.year(day)
    month_and_day = F.month(day) * 100 + F.day(day)
    is_fixed_holiday = month_and_day.isin(
        [month * 100 + day_of_month for month, day_of_month in FIXED_HOLIDAYS]
    )
    for (month, day_of_month), first_year in HOLIDAY_START_YEARS.items():
        is_fixed_holiday |= (month_and_day == month * 100 + day_of_month) & (
            year >= first_year
        )
    is_friday = weekday(day) == DAY_NAMES.index("Friday")
    return is_fixed_holiday | when(
        is_friday, date_add(day, 2) == easter_sunday(year)
    ).otherwise(False)


def day_classification(day: Column) -> Column:
    """Return 'Holiday' for a national holiday, otherwise 'Saturday', 'Sunday' or 'Weekday'."""
    return (
        when(is_national_holiday(day), "Holiday")
        .when(weekday(day) < 5, "Weekday")
        .otherwise(day_name(day))
    )
