"""Forecast error metrics, as aggregates over actual and predicted columns. Rows where either is null are ignored."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide, when

from shelfcast.functions.numeric import total

Metric = Callable[[Column, Column], Column]

# A stockout means a lost sale, so it costs more per unit than holding excess stock.
OVERSTOCK_UNIT_COST = 1.0
STOCKOUT_UNIT_COST = 3.0


def pair_count(actual: Column, predicted: Column) -> Column:
    """Count the rows where both the actual and the prediction are non-null."""
    return count(predicted - actual)


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    error = predicted - actual
    return sqrt(avg(error * error))


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(predicted - actual))


def bias(actual: Column, predicted: Column) -> Column:
    """Compute the mean error. Positive values indicate over-forecasting."""
    return avg(predicted - actual)


def smape(actual: Column, predicted: Column) -> Column:
    """Compute the symmetric mean absolute percentage error on a 0 to 1 scale. The error is 0 if both values are 0."""
    denominator = F.abs(actual) + F.abs(predicted)
    return avg(
        F.abs(predicted - actual) / when(denominator == 0, 1).otherwise(denominator)
    )


def smape_percent(actual: Column, predicted: Column) -> Column:
    """Compute sMAPE on the conventional 0 to 200 scale."""
    return 200 * smape(actual, predicted)


def over_units(actual: Column, predicted: Column) -> Column:
    """Sum the units forecast but not sold."""
    return total(when(predicted > actual, predicted - actual))


def under_units(actual: Column, predicted: Column) -> Column:
    """Sum the units sold but not forecast."""
    return total(when(actual > predicted, actual - predicted))


def inventory_cost(
    actual: Column,
    predicted: Column,
    overstock: float = OVERSTOCK_UNIT_COST,
    stockout: float = STOCKOUT_UNIT_COST,
) -> Column:
    """Compute the total cost of stocking to the forecast, with separate unit costs for overstock and stockouts."""
    return overstock * over_units(actual, predicted) + stockout * under_units(
        actual, predicted
    )


def mean_inventory_cost(actual: Column, predicted: Column) -> Column:
    """Compute the mean inventory cost per non-null pair of actual and prediction."""
    return try_divide(inventory_cost(actual, predicted), pair_count(actual, predicted))


ACCURACY_METRICS: dict[str, Metric] = {"rmse": rmse, "mae": mae, "smape": smape}
