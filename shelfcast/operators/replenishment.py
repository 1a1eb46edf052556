"""Inventory replenishment: safety stock, reorder points and purchase quantities."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    try_subtract,
    var_pop,
    when,
)

from shelfcast.functions.numeric import divide_or_infinity, nan_to_null, total
from shelfcast.functions.stock import (
    DEFAULT_SERVICE_FACTOR,
    SERVICE_FACTORS,
    lead_time_demand_std,
)
from shelfcast.operators.aggregation import latest_value
from shelfcast.operators.columns import (
    SERIES_KEY,
    drop_null_rows,
    alias_columns,
    stack_rows,
)
from shelfcast.operators.panel import global_date_range

# Sentinel reported when a product's days of coverage cannot be computed.
UNKNOWN_COVERAGE = -1.0

DEMAND_STATISTICS = ("avg_daily_sales", "std_daily_sales", "avg_lag", "std_lag")

POLICY_DESCRIPTIONS = {
    "delivery_time_variation": "Promised delivery days minus days taken: above 0 is early, below 0 is late.",
    "safety_stock": "Units held against swings in sales and delivery time: service factor × std_demand_lead_time.",
    "rop": "Reorder point: expected sales until the delivery arrives, plus the safety stock.",
    "reorder_point_coverage": "Days of average sales that the reorder point lasts; -1 if unknown.",
    "reorder_quantity": "Whole units that average sales use up in the promised lead time.",
    "reorder_point_quantity_turnover": "Reorder point minus reorder quantity, over the inventory turnover rate.",
}
STATISTIC_DESCRIPTIONS = {
    "avg_daily_sales": "The product's mean units sold per calendar day.",
    "std_daily_sales": "Sample standard deviation of the product's units sold per calendar day.",
    "avg_daily_lag": "The product's mean delivery days, over its calendar days.",
    "std_daily_lag": "Sample standard deviation of the product's delivery days, over its calendar days.",
    "std_demand_lead_time": "Standard deviation of the units sold while a delivery is under way.",
}


def delivery_time_variation() -> Column:
    """Return the promised lead time minus the actual delivery lag, in days. Negative means late."""
    return try_subtract("lead_time", "delivery_lag")


def with_reorder_policy(
    panel: DataFrame,
    service_factor: float = DEFAULT_SERVICE_FACTOR,
    product_column: str = "product_id",
    days: Column | int = 1,
) -> DataFrame:
    """Add each product's demand statistics and the resulting reorder policy to a daily panel.

    A row may represent an interval of several `days`, of which only the first has sales.
    """
    aggregates = {
        "_days": F.sum(lit(days)),
        **_sales_aggregates(),
        **_delivery_lag_aggregates(days),
    }
    totals = {
        name: aggregate.over(Window.partitionBy(product_column))
        for name, aggregate in aggregates.items()
    }
    statistics = dict(
        zip(
            ["avg_daily_sales", "std_daily_sales", "avg_daily_lag", "std_daily_lag"],
            _statistics_from_totals(),
        )
    )
    avg_sales = col("avg_daily_sales")
    rop = col("rop")
    buffer_turnover = divide_or_infinity(
        rop - col("reorder_quantity"), col("inventory_turnover_rate")
    )
    return (
        panel.withColumns(totals)
        .withColumns(
            {"delivery_time_variation": delivery_time_variation(), **statistics}
        )
        .drop(*totals)
        .withColumn("std_demand_lead_time", lead_time_demand_std(*map(col, statistics)))
        .withColumn("safety_stock", service_factor * col("std_demand_lead_time"))
        .withColumn("rop", avg_sales * col("delivery_lag") + col("safety_stock"))
        .withColumn(
            "reorder_point_coverage",
            coalesce(divide_or_infinity(rop, avg_sales), lit(UNKNOWN_COVERAGE)),
        )
        .withColumn(
            "reorder_quantity", (avg_sales * col("lead_time")).try_cast("bigint")
        )
        .withColumn("reorder_point_quantity_turnover", buffer_turnover)
    )


def compute_demand_statistics(log: DataFrame) -> DataFrame:
    """Compute each product's mean and sample stddev of daily sales and of delivery lags.

    Sales cover the log's full date range. Days without sales are accounted for arithmetically, so no dense calendar
    is built.
    """
    lag_aggregates = _delivery_lag_aggregates()
    by_day = drop_null_rows(log, "product_id", "received_date").groupBy(
        "product_id", "received_date"
    )
    daily_totals = by_day.agg(
        total("sales_volume").alias("sales_volume"), *alias_columns(lag_aggregates)
    )
    product_totals = daily_totals.groupBy("product_id").agg(
        *alias_columns(
            _sales_aggregates() | {name: F.sum(name) for name in lag_aggregates}
        )
    )
    span = global_date_range(log, "product_id", "received_date")
    with_day_count = product_totals.withColumn(
        "_days", datediff(span["last"], span["first"]) + 1
    )
    return with_day_count.select("product_id", *_statistics_from_totals()).toDF(
        "product_id", *DEMAND_STATISTICS
    )


def compare_service_levels(
    statistics: DataFrame, factors: Mapping[int, float] = SERVICE_FACTORS
) -> DataFrame:
    """Compute safety stock and reorder point per product and service level from `compute_demand_statistics` output."""
    levels = stack_rows(
        {"service_level": level, "z": factor} for level, factor in factors.items()
    )
    return (
        statistics.select("product_id", levels, *DEMAND_STATISTICS)
        .withColumn(
            "std_demand_lead_time", lead_time_demand_std(*map(col, DEMAND_STATISTICS))
        )
        .withColumn("safety_stock", col("z") * col("std_demand_lead_time"))
        .withColumn(
            "rop", col("avg_daily_sales") * col("avg_lag") + col("safety_stock")
        )
    )


def recommend_purchases(
    log: DataFrame,
    sales: DataFrame,
    forecasts: DataFrame,
    model: str,
    service_factor: float = DEFAULT_SERVICE_FACTOR,
) -> DataFrame:
    """Recommend order quantities so that stock covers a model's total forecast demand plus the safety stock.

    `log` provides the latest stock, minimum order quantity and delivery lags. The `sales` panel provides demand
    variability. Products without a stock level or a prediction get no recommendation.
    """
    order_columns = ["received_date", "entry_id"]
    supply_stats = log.groupBy("product_id").agg(
        latest_value("stock_quantity", order_columns).alias("stock_quantity"),
        latest_value("moq", order_columns).alias("moq"),
        avg("delivery_lag").alias("avg_lag"),
        stddev_samp("delivery_lag").alias("std_lag"),
    )
    product_id = col("unique_id").alias("product_id")
    demand_stats = sales.groupBy(product_id).agg(
        avg("y").alias("avg_sales"), stddev_samp("y").alias("std_sales")
    )
    predictions = drop_null_rows(
        forecasts.select(*SERIES_KEY, nan_to_null(col(model)).alias("units")), "units"
    )
    forecast_totals = (
        predictions.distinct()
        .groupBy(product_id)
        .agg(F.sum(greatest("units", lit(0))).alias("forecast_demand"))
    )

    demand_std = lead_time_demand_std(
        *map(col, ("avg_sales", "std_sales", "avg_lag", "std_lag"))
    )
    shortfall = col("forecast_demand") + col("safety_stock") - col("stock_quantity")
    return (
        drop_null_rows(supply_stats, "stock_quantity")
        .join(forecast_totals, "product_id")
        .join(demand_stats, "product_id", "left")
        .withColumn("safety_stock", coalesce(service_factor * demand_std, lit(0.0)))
        .withColumn(
            "order_quantity",
            when(shortfall > 0, greatest(ceil(shortfall), "moq")).otherwise(0),
        )
        .select(
            "product_id",
            "stock_quantity",
            "moq",
            "forecast_demand",
            "safety_stock",
            "order_quantity",
        )
    )


def _sales_aggregates() -> dict[str, Column]:
    """Return sales aggregates over the days that have a row."""
    return {
        "_listed_days": count("*"),
        "_sales": F.sum("sales_volume"),
        "_variance": var_pop("sales_volume"),
    }


def _delivery_lag_aggregates(weight: Column | int = 1) -> dict[str, Column]:
    """Return aggregates over non-null delivery lags. Lags are integers, so these sums are exact."""
    lag = col("delivery_lag").cast("double")
    lag_weight = when(lag.isNotNull(), weight)
    return {
        "_lags": F.sum(lag_weight),
        "_lag_sum": F.sum(lag * weight),
        "_lag_squares": F.sum(lag * lag * weight),
    }


def _statistics_from_totals() -> list[Column]:
    """Derive the mean and sample stddev of sales and lags from their totals. Days without a row count as zero sales."""
    days, observed_days, sales, lag_count = map(
        col, ("_days", "_listed_days", "_sales", "_lags")
    )
    sales_sum_of_squares = (
        col("_variance") * observed_days
        + sales * sales * (days - observed_days) / observed_days / days
    )
    lag_sum_of_squares = greatest(
        col("_lag_squares") - try_divide(col("_lag_sum") ** 2, lag_count), lit(0.0)
    )
    return [
        sales / days,
        when(days > 1, sqrt(sales_sum_of_squares / (days - 1))),
        try_divide("_lag_sum", lag_count),
        when(lag_count > 1, sqrt(lag_sum_of_squares / (lag_count - 1))),
    ]
