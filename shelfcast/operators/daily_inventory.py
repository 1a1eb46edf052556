"""Convert the inventory log to a daily panel, represented as date intervals (see `panel`) for as long as possible."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, greatest, least, lit, when

from shelfcast.operators.panel import explode_intervals, build_filled_intervals

# Totals that apply only to the first day of an interval.
DAILY_TOTAL_COLUMNS = ("entries", "sales_volume")


def build_inventory_intervals(log_df: DataFrame) -> DataFrame:
    """Build intervals covering the log's full date range for every product. Later entries override earlier ones."""
    return build_filled_intervals(
        log_df.drop("loaded_at"),
        "product_id",
        "received_date",
        "sales_volume",
        order=["entry_id"],
    )


def interval_days() -> Column:
    """Return the number of days in an interval, including both endpoints."""
    return datediff("until", "received_date") + 1


def split_intervals(intervals: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Return the intervals before `cutoff` and those on or after it. An interval spanning the cutoff is split in two."""
    starts_before_cutoff = col("received_date") < cutoff
    before_df = intervals.filter(starts_before_cutoff).withColumn(
        "until", least("until", lit(cutoff - timedelta(days=1)))
    )
    after_overrides = {
        name: when(starts_before_cutoff, 0).otherwise(col(name))
        for name in DAILY_TOTAL_COLUMNS
    }
    after_overrides["received_date"] = greatest("received_date", lit(cutoff))
    return before_df, intervals.filter(col("until") >= cutoff).withColumns(
        after_overrides
    )


def expand_to_daily_inventory(intervals: DataFrame) -> DataFrame:
    """Explode intervals into one row per product and day."""
    return explode_intervals(intervals, "received_date", zero=DAILY_TOTAL_COLUMNS)
