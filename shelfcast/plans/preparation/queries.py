"""Jobs that transform the raw inventory log into clean, regularly spaced tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shelfcast.functions.text import whole_number
from shelfcast.operators import panel
from shelfcast.operators.aggregation import apply_rules, deduplicate_rows
from shelfcast.operators.columns import PANEL_COLUMNS, SERIES_KEY, model_ready
from shelfcast.operators.daily_inventory import (
    expand_to_daily_inventory,
    build_inventory_intervals,
    split_intervals,
)
from shelfcast.operators.replenishment import POLICY_DESCRIPTIONS
from shelfcast.session import run_concurrently
from shelfcast.settings import TRAINING_CUTOFF
from shelfcast.sources import column_dictionary, files
from shelfcast.sources.tables import (
    COLUMN_DOCS,
    DEMAND_PANEL,
    INVENTORY_LOG,
    LOAD_METADATA_COLUMNS,
    PRODUCT_DAY_KEY,
    STATIC_COLUMNS,
    replace_monthly_table,
    replace_table,
)
from shelfcast.sources.workspace import materialize, make_scratch_folder

logger = logging.getLogger(__name__)

SUPPLIER_DAY_RULES = {
    "sales_volume": "sum",
    "stock_quantity": "mean",
    "shelf_life_days": "min",
    "lead_time": "max",
    "product_id": "count",
    "delivery_lag": "std",
    "inventory_turnover_rate": "median",
    "category": "first",
    "supplier_rating": "last",
}


def inventory_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and cast the raw log into `processed` and `quarantine` tables, and return each entry's outcome.

    An entry is quarantined with its raw values and a reject reason if its product or date is null, or its distance
    is not an integer. Both tables are overwritten on every run, so an interrupted run can safely be retried.
    """
    output_dir = output_dir or make_scratch_folder(spark, "ingest")
    parsed_distance = whole_number(col("distance_km"))
    reject_reason = (
        when(col("product_id").isNull(), "no_product")
        .when(col("received_date").isNull(), "no_date")
        .when(col("distance_km").isNotNull() & parsed_distance.isNull(), "bad_distance")
    )
    valid_df = INVENTORY_LOG.read(spark, data_dir).filter(reject_reason.isNull())
    rejected_df = INVENTORY_LOG.read(spark, data_dir).filter(reject_reason.isNotNull())
    outputs = {
        "processed": valid_df.withColumn("distance_km", parsed_distance),
        "quarantine": rejected_df.withColumn("reject_reason", reject_reason),
    }
    writes = [
        partial(replace_table, df, files.join(output_dir, name))
        for name, df in outputs.items()
    ]
    processed, quarantine = run_concurrently(spark, writes)
    entries = processed.unionByName(
        quarantine.withColumn("distance_km", parsed_distance), allowMissingColumns=True
    )
    return entries.select(
        "entry_id", *PRODUCT_DAY_KEY, "sales_volume", "distance_km", "reject_reason"
    )


def distinct_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log on all business columns, keeping the first entry of each group and the group's row count."""
    return deduplicate_rows(
        INVENTORY_LOG.read(spark, data_dir), "entry_id", ignore=["loaded_at"]
    )


def resolve_duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per product and day, summing sales and taking the last non-null value of other columns."""
    log = INVENTORY_LOG.read(spark, data_dir)
    other_columns = log.drop(
        *LOAD_METADATA_COLUMNS, *PRODUCT_DAY_KEY, "sales_volume"
    ).columns
    return panel.aggregate_by_period(
        log,
        *PRODUCT_DAY_KEY,
        sums=["sales_volume"],
        latest=other_columns,
        order=["entry_id"],
    )


def panel_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log into a gap-free daily panel of all business columns, preserving total sales."""
    log = INVENTORY_LOG.read(spark, data_dir)
    return expand_to_daily_inventory(build_inventory_intervals(log)).drop("entries")


def train_compare_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Write the daily panel as `train` (before the cutoff) and `compare` tables, and summarize each per product."""
    output_dir = output_dir or make_scratch_folder(spark, "split")
    intervals = build_inventory_intervals(INVENTORY_LOG.read(spark, data_dir))

    def write_split(name: str, split_df: DataFrame) -> DataFrame:
        daily_df = replace_monthly_table(
            expand_to_daily_inventory(split_df),
            files.join(output_dir, name),
            "received_date",
        )
        return daily_df.withColumn("split_name", lit(name))

    train_df, compare_df = split_intervals(intervals, cutoff)
    train_df = write_split("train", train_df)
    compare_df = write_split("compare", compare_df)
    return (
        train_df.unionByName(compare_df)
        .groupBy("split_name", "product_id")
        .agg(
            count("*").alias("day_count"),
            count_if(col("entries") > 0).alias("observed_days"),
            F.min("received_date").alias("first_date"),
            F.max("received_date").alias("last_date"),
            F.sum("sales_volume").alias("sales_volume"),
        )
    )


def resampled_panel(
    spark: SparkSession, data_dir: str, frequencies: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample each product's sales, closing stock and category to coarser frequencies, filling empty periods."""
    log = INVENTORY_LOG.read(spark, data_dir)
    entries = log.select(
        "entry_id", *PRODUCT_DAY_KEY, "sales_volume", "stock_quantity", "category"
    )

    def resample(frequency: str) -> DataFrame:
        periods = panel.regularize(
            entries,
            *PRODUCT_DAY_KEY,
            "sales_volume",
            order=["entry_id"],
            frequency=frequency,
            fill_numbers=0,
        )
        return periods.select(lit(frequency).alias("freq"), "*").withColumnRenamed(
            "received_date", "period_start"
        )

    return reduce(DataFrame.unionByName, map(resample, frequencies))


def panel_for_known_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Regularize data on or after the cutoff for exactly the products seen before it, as a trained model requires."""
    log = INVENTORY_LOG.read(spark, data_dir).select(
        "entry_id", *PRODUCT_DAY_KEY, "sales_volume", "supplier_id"
    )
    history, holdout = panel.split_at_cutoff(log, "received_date", cutoff)
    return panel.regularize(
        holdout, *PRODUCT_DAY_KEY, "sales_volume", order=["entry_id"], known=history
    )


def prepare_forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated forecaster input from the log, with panel column names and one row per product and day."""
    rules = {"stock_quantity": "mean", "shelf_life_days": "min", "category": "max"}
    return panel.forecast_panel(
        INVENTORY_LOG.read(spark, data_dir), *PRODUCT_DAY_KEY, "sales_volume", rules
    )


def aggregate_by_rules(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = SUPPLIER_DAY_RULES
) -> DataFrame:
    """Aggregate the log per supplier and day using a column-to-rule mapping, naming the outputs `<column>_<rule>`."""
    log = INVENTORY_LOG.read(spark, data_dir)
    return apply_rules(
        log,
        ["supplier_id", "received_date"],
        rules,
        order=["entry_id"],
        naming="{column}_{rule}",
    )


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward- and backward-fill stock and attributes per series, then impute still-null attributes from all series."""
    series_df = DEMAND_PANEL.read(spark, data_dir).select(
        *PANEL_COLUMNS, "stock_quantity", *STATIC_COLUMNS
    )
    filled_df = panel.fill_both_ways(
        series_df, *SERIES_KEY, ["stock_quantity", *STATIC_COLUMNS]
    )
    return panel.fill_static_attributes(filled_df, STATIC_COLUMNS)


def numeric_feature_table(
    spark: SparkSession, data_dir: str, drop: Sequence[str] = ("loaded_at", "y")
) -> DataFrame:
    """Reduce the log to numeric and date columns: parse distances, cast flags to 1/0 and fill numeric nulls with 0."""
    log = INVENTORY_LOG.read(spark, data_dir)
    return model_ready(
        log.withColumn("distance_km", whole_number(col("distance_km"))), drop
    )


def column_dictionary_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the column dictionary's revisions, add the engineered columns, and write it as `columns.json`.

    Revisions that are no JSON object of descriptions are skipped, and listed in the table `unreadable_revisions`.
    """
    output_dir = output_dir or make_scratch_folder(spark, "dictionary")
    revisions = materialize(
        column_dictionary.parse_revisions(COLUMN_DOCS.read(spark, data_dir))
    )
    report_path = files.join(output_dir, "unreadable_revisions")
    if skipped_count := replace_table(
        revisions.filter(col("entries").isNull()).select("revision"), report_path
    ).count():
        logger.warning(
            "Skipped %d unreadable revisions of the column dictionary; see %s",
            skipped_count,
            report_path,
        )

    latest_df = column_dictionary.get_latest_descriptions(revisions)
    merged_df = column_dictionary.upsert_descriptions(latest_df, POLICY_DESCRIPTIONS)
    path = files.join(output_dir, "columns.json")
    column_dictionary.write_dictionary(merged_df, path)
    return merged_df.drop("description").join(
        column_dictionary.read_dictionary(spark, path), "column_name"
    )
