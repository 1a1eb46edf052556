"""Exploratory data analysis jobs to run before modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from shelfcast.operators import diagnostics, profiling
from shelfcast.operators.columns import (
    BOOLEAN_TYPES,
    NUMERIC_TYPES,
    STRING_TYPES,
    get_columns_by_type,
    drop_null_rows,
)
from shelfcast.operators.correlation import (
    STRONG_CORRELATION_THRESHOLD,
    compute_correlations,
    is_strong_correlation,
    rank_predictors,
)
from shelfcast.sources.tables import DEMAND_PANEL, INVENTORY_LOG, LOAD_METADATA_COLUMNS

TARGET_COLUMNS = ("sales_volume", "stock_quantity")


def _read_business_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return INVENTORY_LOG.read(spark, data_dir).drop(*LOAD_METADATA_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of the log: completeness, range, central tendency and dispersion."""
    log_df = _read_business_columns(spark, data_dir)
    return profiling.profile_numeric_columns(
        log_df, get_columns_by_type(log_df, NUMERIC_TYPES)
    )


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lightweight profile of every string column of the log: missing values, cardinality and mode."""
    log_df = _read_business_columns(spark, data_dir)
    return profiling.profile_text_columns(
        log_df, get_columns_by_type(log_df, STRING_TYPES)
    )


def iqr_outliers(
    spark: SparkSession, data_dir: str, column: str = "sales_volume"
) -> DataFrame:
    """Return the entries whose value is outside the IQR fences computed over the full log."""
    log_df = INVENTORY_LOG.read(spark, data_dir).select(
        "entry_id", "product_id", "received_date", column
    )
    return profiling.find_outlier_rows(log_df, column).drop("side")


def iqr_outliers_by_product(
    spark: SparkSession, data_dir: str, column: str = "sales_volume"
) -> DataFrame:
    """Return the entries whose value is outside the IQR fences computed per product."""
    log_df = INVENTORY_LOG.read(spark, data_dir).select(
        "entry_id", "product_id", "received_date", column
    )
    return profiling.find_outlier_rows(
        drop_null_rows(log_df, "product_id", column), column, ["product_id"]
    )


def approx_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all numeric columns of the log for outliers, using approximate quartiles."""
    log_df = _read_business_columns(spark, data_dir)
    return profiling.screen_outliers(log_df, get_columns_by_type(log_df, NUMERIC_TYPES))


def correlation_matrix(
    spark: SparkSession, data_dir: str, threshold: float = STRONG_CORRELATION_THRESHOLD
) -> DataFrame:
    """Compute pairwise correlations of the log's numeric and boolean columns, and flag highly correlated pairs."""
    log_df = _read_business_columns(spark, data_dir)
    return compute_correlations(
        log_df, get_columns_by_type(log_df, NUMERIC_TYPES + BOOLEAN_TYPES)
    ).withColumn("is_high", is_strong_correlation(col("r"), threshold))


def target_correlation(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_COLUMNS
) -> DataFrame:
    """Rank predictors by their correlation with each target, by default sales and stock."""
    log_df = _read_business_columns(spark, data_dir)
    return rank_predictors(
        compute_correlations(
            log_df, get_columns_by_type(log_df, NUMERIC_TYPES + BOOLEAN_TYPES)
        ),
        targets,
    )


def daily_series_report(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = TARGET_COLUMNS
) -> DataFrame:
    """Decompose daily sales and stock totals into trend, weekly seasonality and residual, with lag-1 autocorrelation."""
    totals_df = diagnostics.compute_daily_totals(
        INVENTORY_LOG.read(spark, data_dir), "received_date", measures
    )
    autocorr_df = diagnostics.compute_autocorrelations(
        diagnostics.zero_fill_daily_series(totals_df), ["y"], [1]
    )
    per_measure_df = autocorr_df.select(
        "unique_id", col("r").alias("lag1_autocorrelation")
    )
    report_df = diagnostics.decompose_weekly(totals_df).join(
        broadcast(per_measure_df), "unique_id"
    )
    return report_df.withColumnsRenamed({"unique_id": "measure", "y": "total"})


def daily_totals_stationarity(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = TARGET_COLUMNS
) -> DataFrame:
    """Test daily sales and stock totals for stationarity; a series must pass both the ADF and KPSS tests."""
    totals_df = diagnostics.compute_daily_totals(
        INVENTORY_LOG.read(spark, data_dir), "received_date", measures
    )
    adf_df = diagnostics.run_adf_test(totals_df).withColumnRenamed(
        "is_stationary", "passes_adf"
    )
    kpss_df = diagnostics.run_kpss_test(totals_df).withColumnRenamed(
        "is_stationary", "passes_kpss"
    )
    joined_df = adf_df.join(kpss_df.drop("day_count", "lag_count"), "unique_id")
    is_stationary = col("passes_adf") & col("passes_kpss")
    return joined_df.withColumnRenamed("unique_id", "measure").withColumn(
        "is_stationary", is_stationary
    )


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose every demand series into trend, weekly seasonality and residual."""
    return diagnostics.decompose_weekly(DEMAND_PANEL.read(spark, data_dir))


def series_autocorrelation(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = (1, 7)
) -> DataFrame:
    """Compute the autocorrelation of each series' sales and stock at the given lags, by default 1 and 7 days."""
    return diagnostics.compute_autocorrelations(
        DEMAND_PANEL.read(spark, data_dir), ["y", "stock_quantity"], lags
    )


def stationarity_adf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every demand series for a unit root, using the augmented Dickey-Fuller test."""
    return diagnostics.run_adf_test(DEMAND_PANEL.read(spark, data_dir))


def stationarity_kpss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every demand series for level stationarity, using the KPSS test."""
    return diagnostics.run_kpss_test(DEMAND_PANEL.read(spark, data_dir))
