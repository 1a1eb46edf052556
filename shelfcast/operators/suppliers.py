"""Supplier performance metrics and supplier selection based on the inventory log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, min_by, stddev_samp, struct

from shelfcast.functions.stock import supplier_sort_key
from shelfcast.functions.text import whole_number
from shelfcast.operators.aggregation import latest_value
from shelfcast.operators.columns import drop_null_rows
from shelfcast.operators.replenishment import delivery_time_variation


def compute_on_time_performance(log_df: DataFrame) -> DataFrame:
    """Summarize each supplier's delivery times against the promised lead time, along with its latest rating."""
    variation = delivery_time_variation()
    return (
        drop_null_rows(log_df, "supplier_id", "lead_time", "delivery_lag")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("deliveries"),
            count_if(variation > 0).alias("early"),
            count_if(variation == 0).alias("on_time"),
            count_if(variation < 0).alias("late"),
            avg(variation).alias("mean_variation"),
            stddev_samp(variation).alias("std_variation"),
            F.min(variation).alias("worst_variation"),
            latest_value("supplier_rating", ["entry_id"]).alias("supplier_rating"),
        )
    )


def select_best_daily_entries(log_df: DataFrame) -> DataFrame:
    """Select the entry of the highest-rated supplier per product and day, breaking ties by shortest distance.

    `candidates` is the number of distinct suppliers. Deduplicating to each supplier's best entry first replaces
    a distinct count with a plain count.
    """
    keys = ["product_id", "received_date"]
    entries_df = drop_null_rows(log_df, *keys, "supplier_id").withColumn(
        "distance_km", whole_number(col("distance_km"))
    )
    sort_key = supplier_sort_key(
        col("supplier_rating"), col("distance_km"), col("entry_id")
    )
    best_entry = min_by(
        struct("entry_id", "supplier_id", "supplier", "supplier_rating", "distance_km"),
        sort_key,
    )
    per_supplier_df = (
        entries_df.groupBy(*keys, "supplier_id")
        .agg(best_entry.alias("best"))
        .select(*keys, "best.*")
    )
    per_day_df = per_supplier_df.groupBy(*keys).agg(
        best_entry.alias("best"), count("*").alias("candidates")
    )
    return per_day_df.select(*keys, "best.*", "candidates")
