"""Distribution-free prediction intervals using conformal calibration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, lit, percentile_approx

from shelfcast.forecasting.features import compute_level_scale
from shelfcast.operators.columns import collection_literal

# Errors scale with this power of the forecast: between square-root (as for count data) and linear growth.
ERROR_SCALE_EXPONENT = 0.75

# Fallback margin, in units of the error scale, used when the backtest has no errors to calibrate on.
UNCALIBRATED_MARGIN = 2.0

# Accuracy of `percentile_approx` for the error quantiles used as margins; the relative rank error is 1 / accuracy.
MARGIN_PERCENTILE_ACCURACY = 500


def with_intervals(
    forecasts: DataFrame, backtest: DataFrame, models: Sequence[str], level: int = 90
) -> DataFrame:
    """Add `<model>_lo_<level>` and `<model>_hi_<level>`, calibrated to cover `level`% of the backtest's actuals.

    Each week of the horizon has its own margin. Weeks that the backtest does not cover use the widest margin.
    """
    week = floor((col("step") - 1) / 7).cast("string")
    scaled_errors = [
        F.abs(col("y") - col(model)) / _compute_error_scale(model) for model in models
    ]
    error_quantiles = array(
        [
            percentile_approx(error, level / 100, MARGIN_PERCENTILE_ACCURACY)
            for error in scaled_errors
        ]
    )
    weekly_quantiles = backtest.groupBy(week).agg(error_quantiles).collect()

    bounds = {}
    for index, model in enumerate(models):
        margins = {
            week_key: quantiles[index] for week_key, quantiles in weekly_quantiles
        }
        max_margin = lit(max(margins.values(), default=UNCALIBRATED_MARGIN))
        margin = coalesce(
            collection_literal(margins, "map<string, double>")[week], max_margin
        ) * _compute_error_scale(model)
        bounds |= {
            f"{model}_lo_{level}": col(model) - margin,
            f"{model}_hi_{level}": col(model) + margin,
        }
    return forecasts.withColumns(bounds)


def _compute_error_scale(model: str) -> Column:
    return compute_level_scale(col(model)) ** ERROR_SCALE_EXPONENT
