"""Backtest reorder policies against the sales that follow their training period."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    ceil,
    col,
    collect_list,
    date_add,
    floor,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from shelfcast.functions.stock import DEFAULT_SERVICE_FACTOR, lead_time_demand_std
from shelfcast.operators.aggregation import latest_value
from shelfcast.operators.columns import alias_columns

DAY_OUTCOME_SCHEMA = "struct<received_units bigint, demand double, lost_units double, closing_stock double, ordered_units bigint>"

# Round before flooring so that floating-point error cannot reduce a whole-number quantity by one.
QUANTITY_DECIMALS = 9


def fit_policies(
    sales: DataFrame, log: DataFrame, service_factor: float = DEFAULT_SERVICE_FACTOR
) -> DataFrame:
    """Fit `rop`, `reorder_quantity`, `delivery_days` and `opening_stock` per series, ignoring negative values.

    Demand and stock come from the `sales` panel, and delivery times from `log`. Series missing a statistic are dropped.
    """
    demand_stats = (
        _nullify_negatives(sales, "y", "stock_quantity")
        .groupBy("unique_id")
        .agg(
            avg("y").alias("avg_sales"),
            stddev_samp("y").alias("std_sales"),
            latest_value("stock_quantity", ["ds"]).alias("opening_stock"),
        )
    )
    supply_stats = (
        _nullify_negatives(log, "delivery_lag", "lead_time")
        .groupBy(col("product_id").alias("unique_id"))
        .agg(
            avg("delivery_lag").alias("avg_lag"),
            stddev_samp("delivery_lag").alias("std_lag"),
            latest_value("lead_time", ["received_date", "entry_id"]).alias("lead_time"),
        )
    )
    demand_std = lead_time_demand_std(
        *map(col, ("avg_sales", "std_sales", "avg_lag", "std_lag"))
    )
    quantity = floor(F.round(col("avg_sales") * col("lead_time"), QUANTITY_DECIMALS))
    policy_exprs = {
        "rop": col("avg_sales") * col("avg_lag") + service_factor * demand_std,
        "reorder_quantity": greatest(quantity, lit(1)),
        "delivery_days": greatest(ceil("avg_lag"), lit(1)).cast("int"),
    }
    return (
        demand_stats.join(supply_stats, "unique_id")
        .dropna()
        .select("unique_id", *alias_columns(policy_exprs), "opening_stock")
    )


def simulate_policies(policies: DataFrame, panel: DataFrame, start: date) -> DataFrame:
    """Simulate daily receipts, demand, lost sales, closing stock and orders from `start` to each series' last date.

    Each day depends on the previous one, so a series is folded as a single array, whose size the calendar bounds.
    """
    actuals_by_day = map_from_entries(
        collect_list(struct("ds", struct("y", "stock_quantity")))
    )
    by_series = panel.filter(col("ds") >= start).groupBy("unique_id")
    actuals = by_series.agg(
        actuals_by_day.alias("recorded"),
        sequence(lit(start), F.max("ds")).alias("days"),
    )
    daily_demand = transform(
        "days", lambda day: greatest(col("recorded")[day]["y"], lit(0.0))
    )
    initial_state = _build_state(
        col("opening_stock"),
        lit(0).cast("bigint"),
        array().cast(f"array<{DAY_OUTCOME_SCHEMA}>"),
    )
    outcomes = aggregate(
        daily_demand, initial_state, _simulate_day, lambda state: state["outcomes"]
    )
    daily_outcomes = policies.join(actuals, "unique_id").select(
        "*", posexplode(outcomes).alias("number", "outcome")
    )
    day = date_add(lit(start), "number")
    recorded_stock = col("recorded")[day]["stock_quantity"].alias("recorded_stock")
    return daily_outcomes.select(
        "unique_id",
        day.alias("ds"),
        "rop",
        "reorder_quantity",
        "outcome.*",
        recorded_stock,
    )


def _simulate_day(state: Column, demand: Column) -> Column:
    """Receive due orders, fulfill demand from available stock, and order enough lots to reach the reorder point."""
    received = zeroifnull(
        try_element_at(state["outcomes"], -col("delivery_days"))["ordered_units"]
    )
    available = state["stock"] + received
    on_order = state["on_order"] - received
    lot_size = col("reorder_quantity")
    closing_stock = greatest(available - demand, lit(0.0))
    ordered = (
        greatest(ceil((col("rop") - closing_stock - on_order) / lot_size), lit(0))
        * lot_size
    )
    outcome = struct(
        received, demand, greatest(demand - available, lit(0.0)), closing_stock, ordered
    ).cast(DAY_OUTCOME_SCHEMA)
    return _build_state(
        closing_stock, on_order + ordered, array_append(state["outcomes"], outcome)
    )


def _build_state(stock: Column, on_order: Column, outcomes: Column) -> Column:
    return struct(
        alias_columns({"stock": stock, "on_order": on_order, "outcomes": outcomes})
    )


def _nullify_negatives(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: when(col(name) >= 0, col(name)) for name in columns})
