"""Schedule purchase orders from a demand forecast."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    date_sub,
    element_at,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfcast.functions.weather import travel_days
from shelfcast.operators.columns import drop_null_rows, alias_columns
from shelfcast.operators.deliveries import select_best_offers

# A shortfall this small is floating-point error and must not add a unit to the order.
UNIT_TOLERANCE = 1e-9

ORDER_SCHEMA = "supplier_id string, product_id string, offer_id bigint, due_date date, units bigint, order_date date"


def get_supply_terms(offers: DataFrame) -> DataFrame:
    """Return each `unique_id`'s best-rated, then nearest, offer of known distance, with `lead_days` and `min_stock`."""
    term_exprs = {
        "lead_days": travel_days(col("distance_km")),
        "min_stock": zeroifnull("min_stock"),
    }
    best_offers = select_best_offers(
        drop_null_rows(offers, "distance_km").drop("product", "supplier", "seasonality")
    )
    return best_offers.select(
        col("product_id").alias("unique_id"),
        "offer_id",
        "supplier_id",
        *alias_columns(term_exprs)
    )


def schedule_orders(
    forecasts: DataFrame, opening_stock: DataFrame, supply_terms: DataFrame
) -> DataFrame:
    """Project each series' daily stock from its forecast `yhat` and schedule the orders that replenish it.

    Series need an opening `stock_quantity` and terms from `get_supply_terms`. Nothing arrives in the first `lead_days`
    days. After that, `arriving_units` is the minimum needed to end the day with `min_stock`, ordered on `order_date`.
    Unmet demand is lost, so `projected_stock` is never negative. Negative forecasts are clipped to 0.
    """
    daily_forecast = struct("ds", greatest("yhat", lit(0.0)).alias("yhat"))
    series_forecasts = forecasts.groupBy("unique_id").agg(
        sort_array(collect_list(daily_forecast)).alias("days")
    )
    valid_stock = drop_null_rows(opening_stock, "stock_quantity").select(
        "unique_id", "stock_quantity"
    )
    initial_states = array(_build_day_end_state(lit(0), col("stock_quantity")))
    day_end_states = F.slice(
        aggregate("days.yhat", initial_states, _project_next_day), 2, size("days")
    ).alias("ends")
    plan_inputs = series_forecasts.join(valid_stock, "unique_id").join(
        supply_terms, "unique_id"
    )
    daily_plan = plan_inputs.select(
        *supply_terms.columns,
        posexplode(arrays_zip("days", day_end_states)).alias("place", "day")
    )
    order_date = when(
        col("place") >= col("lead_days"), date_sub("ds", "lead_days")
    ).alias("order_date")
    return daily_plan.select("*", "day.days.*").select(
        "unique_id",
        "ds",
        "offer_id",
        "supplier_id",
        "lead_days",
        order_date,
        "yhat",
        "day.ends.*",
    )


def write_orders(schedule: DataFrame, path: str) -> None:
    """Overwrite the order book with a schedule's orders, partitioned by order date and sorted by supplier."""
    renamed = schedule.withColumnsRenamed(
        {"unique_id": "product_id", "ds": "due_date", "arriving_units": "units"}
    )
    orders = renamed.filter("units > 0").orderBy(
        "order_date", "supplier_id", "product_id"
    )
    order_book = orders.select(
        "supplier_id", "product_id", "offer_id", "due_date", "units", "order_date"
    )
    order_book.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partitionBy="order_date"
    )


def read_orders(
    spark: SparkSession,
    path: str,
    supplier_id: str | None = None,
    order_date: date | None = None,
) -> DataFrame:
    """Read the order book, optionally filtered by supplier or order date. Filters are pushed down to the scan."""
    orders = spark.read.schema(ORDER_SCHEMA).parquet(path)
    for name, value in {"supplier_id": supplier_id, "order_date": order_date}.items():
        orders = orders if value is None else orders.filter(col(name) == value)
    return orders


def _project_next_day(ends: Column, demand: Column) -> Column:
    """Append the next end-of-day state to `ends`, whose first element is the state before the plan starts."""
    remaining = element_at(ends, -1)["projected_stock"] - demand
    shortfall = greatest(ceil(col("min_stock") - remaining - UNIT_TOLERANCE), lit(0))
    arriving_units = when(size(ends) > col("lead_days"), shortfall).otherwise(0)
    return concat(
        ends,
        array(
            _build_day_end_state(
                arriving_units, greatest(remaining + arriving_units, lit(0.0))
            )
        ),
    )


def _build_day_end_state(arriving_units: Column, stock: Column) -> Column:
    return struct(
        arriving_units.cast("bigint").alias("arriving_units"),
        stock.cast("double").alias("projected_stock"),
    )
