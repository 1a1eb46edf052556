"""Check for look-ahead bias: forecasts must not depend on the actuals of the days they predict."""

import pytest
from pyspark.sql.functions import col

from shelfcast.plans.catalog import JOBS
from shelfcast.session import run_concurrently
from shelfcast.settings import TRAINING_CUTOFF
from tests import awkward_tables
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("name", "altered", "predictions"),
    [
        ("next_day_tree_forecast", ["y", "stock_quantity"], ["rf", "xgb"]),
        ("stock_level_forecast", ["y", "stock_quantity"], ["stock_forecast"]),
        ("forecast_reload_predict", ["y"], ["yhat_before", "yhat"]),
        ("forecast_intervals", ["y", "stock_quantity"], ["yhat", "lo_90", "hi_90"]),
        (
            "raw_log_forecast",
            ["sales_volume", "stock_quantity"],
            ["yhat_before", "yhat"],
        ),
    ],
)
def test_forecast_is_independent_of_future_actuals(
    spark, awkward_dir, tmp_path, name, altered, predictions
):
    tables = awkward_tables.build()
    for row in tables["demand_panel"] + tables["inventory_log"]:
        if (
            row_date := row.get("ds") or row.get("received_date")
        ) and row_date >= TRAINING_CUTOFF:
            row.update(dict.fromkeys(altered, 54321.0))

    def collect_predictions(data_dir):
        forecasts_df = JOBS[name](spark, data_dir)
        # Next-day predictions use the actuals up to the day before, so only their first day must be unchanged.
        if name == "next_day_tree_forecast":
            forecasts_df = forecasts_df.filter(col("ds") == TRAINING_CUTOFF)
        return collect_sorted_rows(forecasts_df, "unique_id", "ds", *predictions)

    altered_dir = awkward_tables.write(tmp_path, tables)
    expected, actual = run_concurrently(
        spark,
        [
            lambda: collect_predictions(awkward_dir),
            lambda: collect_predictions(altered_dir),
        ],
    )
    assert expected
    assert_same_rows(actual, expected)
