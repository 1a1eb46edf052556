"""Stock level reports built from the inventory log."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.functions.dates import month_index, month_start
from shelfcast.functions.numeric import look_up, total
from shelfcast.functions.stock import (
    OVERSTOCK,
    SAFE,
    STOCK_CLASSES,
    UNDERSTOCK,
    overstock_cost,
    stock_class,
    stockout_rate,
)
from shelfcast.operators.aggregation import get_latest_rows
from shelfcast.operators.columns import (
    drop_null_rows,
    create_literal_dataframe,
    alias_columns,
    stack_rows,
)
from shelfcast.operators.joins import null_safe_join
from shelfcast.operators.quantiles import mode_from_counts, compute_quantiles

# Each KPI is compared with its value this many months earlier.
KPI_COMPARISON_MONTHS = 6


def _entry_stock_class() -> Column:
    return stock_class(col("stock_quantity"), col("min_stock"), col("max_stock"))


def summarize_stock_health(log_df: DataFrame) -> DataFrame:
    """Summarize stock class counts, turnover and the top sub-category, per category and overall (`scope` 'all')."""
    keys = ["scope", "category"]
    turnover_col = "inventory_turnover_rate"
    scopes = stack_rows(
        [
            {"scope": "category", "category": col("category")},
            {"scope": "all", "category": None},
        ]
    )
    scoped_df = log_df.select(
        scopes, _entry_stock_class().alias("stock_class"), "sub_category", turnover_col
    )

    class_counts = {
        name.lower(): count_if(col("stock_class") == name) for name in STOCK_CLASSES
    }
    partial_aggs = {
        "entries": count("*"),
        **class_counts,
        "turnover_sum": F.sum(turnover_col),
        "turnover_count": count(turnover_col),
    }
    subtotals_df = scoped_df.groupBy(*keys, "sub_category").agg(
        *alias_columns(partial_aggs)
    )
    # Ensure the overall row is present even if the log is empty.
    subtotals_df = subtotals_df.unionByName(
        create_literal_dataframe(log_df.sparkSession, [["all"]], "scope string"),
        allowMissingColumns=True,
    )
    classified_count = sum(map(total, class_counts))
    metrics = {
        **{name: total(name) for name in ("entries", *class_counts)},
        "unclassified": total("entries") - classified_count,
        "overstock_share": try_divide(total("overstock"), classified_count),
        "turnover_mean": try_divide(F.sum("turnover_sum"), F.sum("turnover_count")),
    }
    top_sub_category = mode_from_counts("sub_category", "entries").alias(
        "top_sub_category"
    )
    medians_df = compute_quantiles(
        scoped_df, keys, turnover_col, {"turnover_median": 0.5}
    )
    report_df = null_safe_join(
        subtotals_df.groupBy(*keys).agg(*alias_columns(metrics), top_sub_category),
        medians_df,
        keys,
        "left",
    )
    return report_df.select(*keys, *metrics, "turnover_median", "top_sub_category")


def classify_current_stock(log_df: DataFrame) -> DataFrame:
    """Return each product's latest complete entry with its stock class, units outside the limits and reorder flag."""
    required_cols = [
        "product_id",
        "received_date",
        "stock_quantity",
        "min_stock",
        "max_stock",
    ]
    passthrough_cols = [
        "product_id",
        "entry_id",
        "received_date",
        "category",
        "stock_quantity",
        "min_stock",
        "max_stock",
    ]
    entries_df = drop_null_rows(log_df, *required_cols).select(
        *passthrough_cols, "reorder_point"
    )
    stock = col("stock_quantity")
    deviation_by_class = {
        UNDERSTOCK: col("min_stock") - stock,
        OVERSTOCK: stock - col("max_stock"),
        SAFE: 0.0,
    }
    return get_latest_rows(
        entries_df, ["product_id"], ["received_date", "entry_id"]
    ).select(
        *passthrough_cols,
        _entry_stock_class().alias("stock_class"),
        look_up(_entry_stock_class(), deviation_by_class).alias("units_off"),
        (stock <= col("reorder_point")).alias("reorder_due"),
    )


def crosstab_stock_classes(classified_df: DataFrame, group_col: str) -> DataFrame:
    """Pivot `classify_current_stock` output into product counts by class and surplus and missing units per group."""
    pivoted = classified_df.groupBy(group_col).pivot("stock_class", STOCK_CLASSES)
    crosstab_df = pivoted.agg(
        count("product_id").alias("products"), F.sum("units_off").alias("units")
    )
    output_cols = {
        f"{name.lower()}_products": f"{name}_products" for name in STOCK_CLASSES
    }
    output_cols |= {
        "surplus_units": f"{OVERSTOCK}_units",
        "missing_units": f"{UNDERSTOCK}_units",
    }
    return crosstab_df.select(
        group_col,
        *[zeroifnull(pivot_col).alias(name) for name, pivot_col in output_cols.items()],
    )


def summarize_expired_by_category(
    log_df: DataFrame, as_of_date: date | None = None
) -> DataFrame:
    """Count expired entries, units and products per category as of a date, by default the latest in the log."""
    as_of = (
        log_df.agg(F.max("received_date")).scalar()
        if as_of_date is None
        else lit(as_of_date)
    )
    is_expired = datediff(as_of, "received_date") > col("shelf_life_days")
    stock = col("stock_quantity")
    per_product_df = (
        drop_null_rows(log_df, "received_date", "shelf_life_days")
        .withColumn("expired", is_expired)
        .groupBy("category", "product_id")
        .agg(
            count("*").alias("entries"),
            count_if("expired").alias("expired_entries"),
            total(when(col("expired") & (stock > 0), stock)).alias("expired_units"),
            F.sum("shelf_life_days").alias("shelf_life_days"),
        )
    )
    metrics = {
        **{
            name: F.sum(name)
            for name in ("entries", "expired_entries", "expired_units")
        },
        "expired_products": count(when(col("expired_entries") > 0, col("product_id"))),
        "mean_shelf_life_days": F.sum("shelf_life_days") / F.sum("entries"),
    }
    return (
        per_product_df.groupBy("category")
        .agg(*alias_columns(metrics))
        .select("category", as_of.alias("as_of"), *metrics)
    )


def summarize_demand_by_weather(log_df: DataFrame) -> DataFrame:
    """Aggregate entries and sales by weather severity and demand level, with shares and a top-severity flag."""
    entry_count = col("entries")
    grouped = log_df.groupBy("weather_severity", "sales_demand")
    return grouped.agg(
        count("*").alias("entries"), total("sales_volume").alias("sales_volume")
    ).withColumns(
        {
            "share_of_severity": entry_count
            / F.sum(entry_count).over(Window.partitionBy("weather_severity")),
            "is_top_severity": entry_count
            == F.max(entry_count).over(Window.partitionBy("sales_demand")),
        }
    )


def stock_kpi_aggregates(unit_cost: float = 1.0) -> list[Column]:
    """Return the `stockout_rate` and `overstock_cost` aggregate expressions for inventory log rows."""
    stock = col("stock_quantity")
    return alias_columns(
        {
            "stockout_rate": stockout_rate(stock),
            "overstock_cost": overstock_cost(stock, col("max_stock"), unit_cost),
        }
    )


def compute_monthly_kpis(log_df: DataFrame, unit_cost: float = 1.0) -> DataFrame:
    """Compute monthly stock-out rate and overstock cost per category from daily closing stock, with 6-month ratios."""
    entries_df = drop_null_rows(log_df, "product_id", "received_date", "stock_quantity")
    closing_stock_df = get_latest_rows(
        entries_df.select(
            "product_id",
            "received_date",
            "entry_id",
            "category",
            "stock_quantity",
            "max_stock",
        ),
        ["product_id", "received_date"],
        ["entry_id"],
    )
    monthly_groups = closing_stock_df.groupBy(
        month_start(col("received_date")).alias("month_start"), "category"
    )
    month_window = Window.partitionBy("category").orderBy(
        month_index(col("month_start"))
    )
    comparison_window = month_window.rangeBetween(
        -KPI_COMPARISON_MONTHS, -KPI_COMPARISON_MONTHS
    )
    return monthly_groups.agg(
        count("*").alias("product_days"), *stock_kpi_aggregates(unit_cost)
    ).withColumns(
        {
            f"{ratio_name}_{KPI_COMPARISON_MONTHS}m": try_divide(
                kpi_col, F.max(kpi_col).over(comparison_window)
            )
            for ratio_name, kpi_col in {
                "stockout_ratio": "stockout_rate",
                "overstock_ratio": "overstock_cost",
            }.items()
        }
    )
