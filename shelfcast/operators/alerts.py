"""Reorder alerts: detect log entries where a product's stock drops to or below its reorder point."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from shelfcast.operators.columns import drop_null_rows
from shelfcast.operators.ordering import with_range_blocks, with_preceding_max

READING_COLUMNS = [
    "entry_id",
    "product_id",
    "received_date",
    "stock_quantity",
    "reorder_point",
]


def get_stock_readings(log_df: DataFrame) -> DataFrame:
    """Select `READING_COLUMNS` from the inventory log, dropping entries where any of them is null."""
    return drop_null_rows(log_df, *READING_COLUMNS).select(READING_COLUMNS)


def detect_reorder_alerts(readings: DataFrame) -> DataFrame:
    """Return the readings where a product transitions to low stock, in `entry_id` order, with the `shortfall`.

    A late reading, dated before one already seen for the product, neither raises nor clears an alert. The preceding
    reading with the greatest date and entry ID thus serves as both the previous state and the cutoff for late data.
    """
    is_low = col("stock_quantity") <= col("reorder_point")
    state = struct("received_date", "entry_id", is_low.alias("is_low"))
    with_previous_df = with_preceding_max(
        with_range_blocks(readings, "entry_id"),
        ["product_id"],
        "entry_id",
        state,
        "previous",
    )
    can_trigger = (col("received_date") >= col("previous.received_date")) & ~col(
        "previous.is_low"
    )
    alerts = with_previous_df.filter(is_low & coalesce(can_trigger, lit(True)))
    return alerts.select(
        *readings.columns,
        (col("reorder_point") - col("stock_quantity")).alias("shortfall")
    )
