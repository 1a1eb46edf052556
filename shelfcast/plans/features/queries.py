"""Feature engineering jobs: the training table, lag features, calendar and season flags, and future regressors."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, size, to_date

from shelfcast.forecasting.feature_history import (
    build_next_day_features,
    with_point_in_time_features,
)
from shelfcast.forecasting.history import repartition_by_series
from shelfcast.functions.dates import (
    date_parts,
    day_classification,
    is_national_holiday,
    month_name,
)
from shelfcast.functions.numeric import total
from shelfcast.functions.stock import DEFAULT_SERVICE_FACTOR
from shelfcast.functions.text import tokens, whole_number
from shelfcast.operators import lags
from shelfcast.operators.columns import (
    PANEL_COLUMNS,
    SERIES_KEY,
    drop_null_rows,
    alias_columns,
    drop_text_columns,
)
from shelfcast.operators.correlation import (
    STRONG_CORRELATION_THRESHOLD,
    compute_correlations,
    is_strong_correlation,
)
from shelfcast.operators.daily_inventory import (
    expand_to_daily_inventory,
    build_inventory_intervals,
    split_intervals,
    interval_days,
)
from shelfcast.operators.horizon import (
    filter_date_range,
    build_future_frame,
    with_holiday_and_season_flags,
    join_plan_and_fill_gaps,
)
from shelfcast.operators.panel import (
    fill_missing_periods,
    fill_static_attributes,
    aggregate_by_period,
    split_at_cutoff,
)
from shelfcast.operators.replenishment import (
    POLICY_DESCRIPTIONS,
    STATISTIC_DESCRIPTIONS,
    with_reorder_policy,
)
from shelfcast.operators.seasons import explode_season_months, with_season_flag
from shelfcast.operators.tasks import repartition_by_keys
from shelfcast.settings import (
    MONTH_HORIZON_DAYS,
    SERIES_BUCKETS,
    TRAINING_CUTOFF,
    WEEK_HORIZON_DAYS,
)
from shelfcast.sources import files
from shelfcast.sources.column_dictionary import with_column_comments
from shelfcast.sources.series_table import SeriesTable
from shelfcast.sources.tables import (
    DEMAND_PANEL,
    INVENTORY_LOG,
    PRODUCT_DAY_KEY,
    PRODUCT_SEASONS,
    STATIC_COLUMNS,
    replace_monthly_table,
)
from shelfcast.sources.workspace import make_scratch_folder

DATE_PART_DESCRIPTIONS = {
    "year": "Calendar year of the business day.",
    "month": "Month of the business day, 1 to 12.",
    "day": "Day of the month.",
    "dayofyear": "Day of the year, from 1.",
    "dayofweek": "Day of the week: Monday is 0 and Sunday 6.",
    "quarter": "Calendar quarter, 1 to 4.",
    "weekofyear": "ISO 8601 week number.",
}
CALENDAR_PARTS = (
    "year",
    "month",
    "day",
    "dayofyear",
    "dayofweek",
    "weekofyear",
    "quarter",
    "month_name",
    "day_name",
)
NAME_COLUMNS = (
    "product",
    "category",
    "sub_category",
    "supplier",
    "storage_recommendation",
)


def _build_daily_features(
    spark: SparkSession, data_dir: str, cutoff: date, service_factor: float
) -> DataFrame:
    """Build the daily panel before the cutoff, dropping text columns and adding date parts and the reorder policy."""
    log_df = INVENTORY_LOG.read(spark, data_dir)
    train_df, _ = split_intervals(
        build_inventory_intervals(
            drop_text_columns(log_df, keep=["product_id", "distance_km"])
        ),
        cutoff,
    )
    parsed_df = train_df.drop("entries").withColumn(
        "distance_km", whole_number(col("distance_km"))
    )
    partitioned_df = repartition_by_keys(parsed_df, ["product_id"], log_df.count())
    daily_df = expand_to_daily_inventory(
        with_reorder_policy(partitioned_df, service_factor, days=interval_days())
    )
    features_df = daily_df.withColumns(
        date_parts(col("received_date"), list(DATE_PART_DESCRIPTIONS))
    )
    input_cols = parsed_df.drop("until").columns
    return features_df.select(
        *input_cols, *DATE_PART_DESCRIPTIONS, *daily_df.drop(*input_cols).columns
    )


def _build_history_and_stock_plan(
    panel_df: DataFrame, cutoff: date, horizon: int, attributes: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the history and the future dates, with planned stock taken from the panel's rows in the horizon."""
    history_df, _ = split_at_cutoff(panel_df, "ds", cutoff)
    future_df = build_future_frame(history_df, horizon, attributes).drop(
        "step", "last_ds"
    )
    return history_df, join_plan_and_fill_gaps(
        future_df, filter_date_range(panel_df, cutoff, horizon), ["stock_quantity"]
    )


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    service_factor: float = DEFAULT_SERVICE_FACTOR,
) -> DataFrame:
    """Write the daily training table `features`, with date parts, safety stock, reorder point and reorder quantity.

    The table stores every numeric, boolean and date column; only the engineered features and their inputs are returned.
    Feature descriptions are stored as column comments and in `feature_columns.json`.
    """
    output_dir = output_dir or make_scratch_folder(spark, "features")
    descriptions = DATE_PART_DESCRIPTIONS | STATISTIC_DESCRIPTIONS | POLICY_DESCRIPTIONS
    features_df = with_column_comments(
        _build_daily_features(spark, data_dir, cutoff, service_factor), descriptions
    )
    stored_df = replace_monthly_table(
        features_df, files.join(output_dir, "features"), "received_date"
    )
    files.write_json(
        spark, files.join(output_dir, "feature_columns.json"), descriptions
    )
    input_cols = [
        "product_id",
        "received_date",
        "sales_volume",
        "delivery_lag",
        "lead_time",
        "inventory_turnover_rate",
    ]
    return stored_df.select(
        *input_cols, *[name for name in stored_df.columns if name in descriptions]
    )


def engineered_feature_correlations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    threshold: float = STRONG_CORRELATION_THRESHOLD,
    features_dir: str | None = None,
) -> DataFrame:
    """List highly correlated column pairs in the training table, so redundant features can be pruned before training.

    Pass the `output_dir` of `feature_table_build` as `features_dir` to read its table instead of rebuilding it.
    """
    if features_dir:
        features_df = spark.read.parquet(files.join(features_dir, "features")).drop(
            "product_id", "month_start"
        )
    else:
        features_df = _build_daily_features(
            spark, data_dir, cutoff, DEFAULT_SERVICE_FACTOR
        ).drop("product_id")
    return compute_correlations(features_df, features_df.columns).filter(
        is_strong_correlation(col("r"), threshold)
    )


def stock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each series' stock with its lags, its expanding mean and its rolling mean over the week before last."""
    panel_df = DEMAND_PANEL.read(spark, data_dir).select(
        *PANEL_COLUMNS, "stock_quantity"
    )
    return lags.replace_with_lags(panel_df, "stock_quantity")


def sales_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add prior-period sales and the difference from the series' previous row to each series-day."""
    panel_df = repartition_by_series(
        DEMAND_PANEL.read(spark, data_dir).select(PANEL_COLUMNS)
    )
    features_df = lags.with_prior_period_features(
        panel_df.withColumn("y_diff", lags.series_difference("y"))
    )
    return features_df.select(*features_df.drop("y_diff").columns, "y_diff")


def rolling_daily_stats(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = lags.ROLLING_WINDOWS
) -> DataFrame:
    """Add daily mean sales and their rolling mean, standard deviation and sum to each entry."""
    log_df = INVENTORY_LOG.read(spark, data_dir).select(
        "entry_id", "received_date", "sales_volume"
    )
    return lags.with_rolling_daily_stats(
        log_df, "received_date", "sales_volume", windows
    ).drop("sales_volume")


def slot_lags(spark: SparkSession, data_dir: str, max_lag: int = 3) -> DataFrame:
    """Lag sales across duplicate dates, matching the k-th entry of a date to the k-th entries of earlier dates."""
    log_df = INVENTORY_LOG.read(spark, data_dir).select(
        "entry_id", "received_date", "sales_volume"
    )
    lagged_df = lags.with_slot_lags(
        log_df, "received_date", "sales_volume", "entry_id", max_lag
    )
    leading_cols = ["entry_id", "received_date", "slot"]
    return lagged_df.select(*leading_cols, *lagged_df.drop(*leading_cols).columns)


def row_differences(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("delivery_lag", "stock_quantity"),
) -> DataFrame:
    """Replace columns with their first differences over the full log, in load order."""
    log_df = INVENTORY_LOG.read(spark, data_dir).select(
        "entry_id", "product_id", "received_date", *columns
    )
    return lags.replace_with_differences(log_df, columns, "entry_id")


def product_differences(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("delivery_lag", "stock_quantity"),
) -> DataFrame:
    """Replace columns with their first differences within each product, regardless of how many entries it has."""
    log_df = drop_null_rows(INVENTORY_LOG.read(spark, data_dir), "product_id").select(
        "entry_id", *PRODUCT_DAY_KEY, *columns
    )
    return lags.replace_with_differences(
        log_df, columns, "entry_id", keys=["product_id"]
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every date in the log's range with its day type, entry count and sales, to expose days with no activity."""
    dated_df = drop_null_rows(
        INVENTORY_LOG.read(spark, data_dir), "received_date"
    ).withColumn("shop", lit("all"))
    daily_totals_df = aggregate_by_period(
        dated_df, "shop", "received_date", sums=["sales_volume"]
    )
    received_date = col("received_date")
    return fill_missing_periods(
        daily_totals_df, "shop", "received_date", zero=["entries", "sales_volume"]
    ).select(
        received_date.alias("ds"),
        *alias_columns(date_parts(received_date, ["day_name", "is_weekend"])),
        day_classification(received_date).alias("day_classification"),
        "entries",
        "sales_volume",
    )


def date_features(
    spark: SparkSession, data_dir: str, parts: Sequence[str] = CALENDAR_PARTS
) -> DataFrame:
    """Extract the requested date parts from each entry's business date."""
    log_df = INVENTORY_LOG.read(spark, data_dir).select("entry_id", "received_date")
    return log_df.withColumns(date_parts(col("received_date"), parts))


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the entries that fall on a national holiday, and any mismatch with the log's own `is_holiday` flag."""
    log_df = INVENTORY_LOG.read(spark, data_dir)
    flagged_df = log_df.withColumn(
        "is_national_holiday", is_national_holiday(col("received_date"))
    )
    is_mismatch = col("is_national_holiday") != col("is_holiday")
    return flagged_df.select(
        "entry_id",
        "received_date",
        "is_national_holiday",
        is_mismatch.alias("differs_from_log"),
    )


def season_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the inconsistent spellings in the product seasons table into a lookup of product and month name."""
    return explode_season_months(PRODUCT_SEASONS.read(spark, data_dir)).distinct()


def in_season_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each series-day as in or out of season according to the product seasons table."""
    daily_df = DEMAND_PANEL.read(spark, data_dir).select(
        *SERIES_KEY, month_name(col("ds")).alias("month_name")
    )
    return with_season_flag(daily_df, PRODUCT_SEASONS.read(spark, data_dir))


def tokenize_text(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Split each entry's text columns on whitespace into a single array of tokens."""
    log_df = INVENTORY_LOG.read(spark, data_dir)
    tokenized_df = log_df.select("entry_id", tokens(columns).alias("tokens"))
    return tokenized_df.withColumn("token_count", size("tokens"))


def future_frame(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = MONTH_HORIZON_DAYS,
) -> DataFrame:
    """Generate the future dates of each series, carrying forward its last recorded stock and attributes."""
    history_df, _ = split_at_cutoff(DEMAND_PANEL.read(spark, data_dir), "ds", cutoff)
    return build_future_frame(history_df, horizon, ["stock_quantity", *STATIC_COLUMNS])


def future_regressors(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = WEEK_HORIZON_DAYS,
    static: Sequence[str] = (),
) -> DataFrame:
    """Build the regressors for the forecast horizon: gap-filled stock, national holidays and season flags.

    The target is excluded, as are static columns not listed in `static`.
    """
    _, future_df = _build_history_and_stock_plan(
        DEMAND_PANEL.read(spark, data_dir), cutoff, horizon, static
    )
    return with_holiday_and_season_flags(
        fill_static_attributes(future_df, static), PRODUCT_SEASONS.read(spark, data_dir)
    )


def future_stock_lags(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = WEEK_HORIZON_DAYS,
) -> DataFrame:
    """Extend the stock lag features from the history into the forecast horizon."""
    history_df, future_df = _build_history_and_stock_plan(
        DEMAND_PANEL.read(spark, data_dir), cutoff, horizon
    )
    return lags.extend_lags_to_future(history_df, future_df, "stock_quantity")


def feature_history_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    buckets: int = SERIES_BUCKETS,
    load_name: str | None = None,
) -> DataFrame:
    """Store the panel bucketed by series, and join point-in-time sales and stock features to each log entry.

    Features use only data from before the entry's date. The panel is added to the history table in `output_dir` as
    two loads, split at the cutoff, or as one incremental load if `load_name` is set. Existing loads are skipped.
    """
    history_table = SeriesTable(
        spark, output_dir or make_scratch_folder(spark, "history"), buckets
    )
    panel_df = DEMAND_PANEL.read(spark, data_dir)
    default_loads = dict(
        zip(
            (f"before {cutoff}", f"from {cutoff}"),
            split_at_cutoff(panel_df, "ds", cutoff),
        )
    )
    for name, load_df in (
        {load_name: panel_df} if load_name else default_loads
    ).items():
        history_table.add(name, load_df)
    entries_df = INVENTORY_LOG.read(spark, data_dir).select(
        "entry_id", *PRODUCT_DAY_KEY
    )
    feature_exprs = {
        "y_lag1": col("y"),
        **build_next_day_features("stock_quantity", "stock"),
    }
    return with_point_in_time_features(
        entries_df, history_table.read(), *PRODUCT_DAY_KEY, feature_exprs
    )


def restated_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    buckets: int = SERIES_BUCKETS,
) -> DataFrame:
    """List the training days whose sales were restated by late-arriving entries, with original and current values.

    Each cutoff has its own history table in `output_dir`, seeded with the daily totals of the entries loaded before it.
    Whenever the log has grown, the days affected by late-arriving entries are added as corrections.
    """
    history_table = SeriesTable(
        spark,
        files.join(output_dir or make_scratch_folder(spark, "sales"), str(cutoff)),
        buckets,
    )
    log_df = INVENTORY_LOG.read(spark, data_dir)
    loaded_before_cutoff = to_date("loaded_at") < cutoff
    initial_load_name = "at the cutoff"

    def aggregate_daily_sales(entries_df: DataFrame) -> DataFrame:
        totals_df = entries_df.groupBy(*PRODUCT_DAY_KEY).agg(
            count("*"), total("sales_volume"), bool_and(loaded_before_cutoff)
        )
        return totals_df.toDF(*SERIES_KEY, "entries", "y", "in_time")

    history_table.add(
        initial_load_name,
        aggregate_daily_sales(log_df.filter(loaded_before_cutoff)).drop("in_time"),
    )
    history_table.add(
        f"up to entry {log_df.agg(F.max('entry_id')).first()[0]}",
        aggregate_daily_sales(log_df).filter("NOT in_time").drop("in_time"),
    )
    return history_table.changes(since=initial_load_name).filter(col("ds") < cutoff)
