"""Test joint forecasts with planned inputs against hand-computed values, and the backtest against a NumPy reference."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from shelfcast.errors import SchemaError
from shelfcast.forecasting.joint import (
    VectorAutoregression,
    backtest_vector_autoregression,
)
from shelfcast.operators.columns import create_literal_dataframe
from shelfcast.plans.forecasts import queries
from shelfcast.sources.tables import DEMAND_PANEL
from tests.helpers import assert_same_rows, day, read_pandas, collect_sorted_rows

PANEL_SCHEMA = "unique_id string, ds date, y double, stock_quantity double"

# Sales are half of the previous day's stock, and stock decreases by the previous day's sales.
MODEL = VectorAutoregression(
    ["y"], ["stock_quantity"], [1], [0.0, 0.0], [[0.0, 0.5], [-1.0, 1.0]]
)


@pytest.fixture(scope="module")
def history(spark):
    return create_literal_dataframe(
        spark,
        [("planned", day(1), 2.0, 10.0), ("open", day(2), 2.0, 10.0)],
        PANEL_SCHEMA,
    )


def test_planned_values_override_predictions_and_propagate_to_later_steps(
    spark, history
):
    plan_rows = [("planned", day(2), None, 20.0)] * 2 + [
        ("planned", day(4), 30.0, float("nan"))
    ]
    plan_rows += [
        ("planned", day(1), 99.0, 99.0),
        ("planned", day(6), 99.0, 99.0),
        ("unknown", day(2), 99.0, 99.0),
    ]
    assert collect_sorted_rows(
        MODEL.predict(
            history, 4, create_literal_dataframe(spark, plan_rows, PANEL_SCHEMA)
        )
    ) == [
        ("open", day(3), 1, 5, 8, False, False),
        ("open", day(4), 2, 4, 3, False, False),
        ("open", day(5), 3, 1.5, 0, False, False),
        ("open", day(6), 4, 0, 0, False, False),
        ("planned", day(2), 1, 5, 20, False, True),
        ("planned", day(3), 2, 10, 15, False, False),
        ("planned", day(4), 3, 30, 5, True, False),
        ("planned", day(5), 4, 2.5, 0, False, False),
    ]


def test_rejects_plan_with_conflicting_values_or_no_target_columns(spark, history):
    plan_df = create_literal_dataframe(
        spark,
        [("planned", day(2), None, 20.0), ("planned", day(2), None, 21.0)],
        PANEL_SCHEMA,
    )
    with pytest.raises(PySparkException, match="disagree"):
        MODEL.predict(history, 2, plan_df).collect()
    with pytest.raises(SchemaError, match="at least one of"):
        MODEL.predict(history, 2, plan_df.select("unique_id", "ds"))


def test_empty_plan_leaves_joint_forecast_unchanged(spark, awkward_dir, empty_dir):
    planned_df = queries.partly_planned_forecast(
        spark, awkward_dir, future_inputs=f"{empty_dir}/demand_panel.parquet"
    )
    baseline_df = queries.joint_sales_stock_forecast(spark, awkward_dir)
    assert_same_rows(
        planned_df.select(baseline_df.columns).collect(), baseline_df.collect()
    )


def test_backtest_matches_numpy_refit_at_each_cutoff(spark, small_dir):
    panel = read_pandas(small_dir, "demand_panel").sort_values("ds")
    cutoffs = queries.BACKTEST_CUTOFFS[:2]
    actuals = {
        column: panel.set_index(["unique_id", "ds"])[column].dropna().to_dict()
        for column in ("y", "stock_quantity")
    }
    expected = []
    for cutoff in cutoffs:
        series = dict(list(panel[panel.ds <= cutoff].groupby("unique_id")))
        histories = {
            series_id: [*zip(rows.y.fillna(0), rows.stock_quantity.ffill().fillna(0))]
            for series_id, rows in series.items()
        }
        samples = np.array(
            [
                [1, *h[t - 1], *h[t - 3], *h[t]]
                for h in histories.values()
                for t in range(3, len(h))
            ]
        )
        joint_weights = np.linalg.lstsq(samples[:, :5], samples[:, 5:])[0]
        univariate_weights = np.zeros((5, 2))
        for target, feature_indices in enumerate([[0, 1, 3], [0, 2, 4]]):
            univariate_weights[feature_indices, target] = np.linalg.lstsq(
                samples[:, feature_indices], samples[:, 5 + target]
            )[0]
        for series_id in panel.unique_id[panel.ds == cutoff]:
            trajectories = [[(0, 0)] * 3 + histories[series_id] for _ in range(3)]
            for step in range(1, 10):
                for values, weights in zip(
                    trajectories, (joint_weights, univariate_weights)
                ):
                    values.append(
                        np.maximum([1, *values[-1], *values[-3]] @ weights, 0).tolist()
                    )
                key = series_id, cutoff + timedelta(days=step)
                for i, (column, actuals_by_key) in enumerate(actuals.items()):
                    expected.append(
                        (
                            *key,
                            cutoff,
                            step,
                            column,
                            actuals_by_key.get(key),
                            *(values[-1][i] for values in trajectories),
                        )
                    )
    assert expected
    forecasts_df = backtest_vector_autoregression(
        DEMAND_PANEL.read(spark, small_dir), cutoffs, 9, lags=[1, 3]
    )
    assert_same_rows(forecasts_df.collect(), expected, 1e-6)
