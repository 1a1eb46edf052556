"""Inventory control formulas as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, struct, when

from shelfcast.functions.numeric import safe_sqrt, total

# Service level (percent) mapped to the z-score conventionally used in inventory planning.
SERVICE_FACTORS = {80: 0.84, 85: 1.04, 90: 1.28, 95: 1.64, 98: 2.05, 99: 2.33}
DEFAULT_SERVICE_FACTOR = SERVICE_FACTORS[95]

OVERSTOCK, UNDERSTOCK, SAFE = STOCK_CLASSES = ("Overstock", "Understock", "Safe")


def lead_time_demand_std(
    avg_sales: Column, std_sales: Column, avg_lead_time: Column, std_lead_time: Column
) -> Column:
    """Compute the standard deviation of lead time demand when both daily sales and lead time (in days) vary."""
    return safe_sqrt(avg_lead_time * std_sales**2 + avg_sales**2 * std_lead_time**2)


def stock_class(stock: Column, min_stock: Column, max_stock: Column) -> Column:
    """Classify stock as understock, overstock or safe, or return null if any input is null.

    Understock takes precedence when `min_stock` exceeds `max_stock`.
    """
    all_non_null = stock.isNotNull() & min_stock.isNotNull() & max_stock.isNotNull()
    return when(
        all_non_null,
        when(stock < min_stock, UNDERSTOCK)
        .when(stock > max_stock, OVERSTOCK)
        .otherwise(SAFE),
    )


def stockout_rate(stock: Column) -> Column:
    """Aggregate function: return the fraction of non-null stock levels at or below zero."""
    return avg((stock <= 0).cast("int"))


def overstock_cost(stock: Column, max_stock: Column, unit_cost: float = 1.0) -> Column:
    """Aggregate function: return the total cost of the units held above `max_stock`."""
    return total(when(stock > max_stock, stock - max_stock)) * unit_cost


def supplier_sort_key(rating: Column, distance: Column, tiebreaker: Column) -> Column:
    """Build a sort key that orders suppliers by rating descending, then distance ascending, with nulls last."""
    return struct(rating.isNull(), -rating, distance.isNull(), distance, tiebreaker)
