"""Test the global autoregressive models against NumPy least squares on the raw rows."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.forecasting.retraining import retrain_monthly, build_version_report
from shelfcast.forecasting.run_store import RunStore
from shelfcast.plans.forecasts import queries
from shelfcast.settings import TRAINING_CUTOFF
from shelfcast.sources.tables import DEMAND_PANEL
from tests.helpers import assert_same_rows, read_pandas

LAGS = [1, 2, 7]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_sorted_panel(data_dir):
    panel = read_pandas(data_dir, "demand_panel").sort_values(["unique_id", "ds"])
    return panel.assign(
        actual=panel.y.astype(object).where(panel.y.notna(), None), y=panel.y.fillna(0)
    )


def build_lagged_examples(panel, lags):
    features = np.column_stack(
        [
            np.ones(len(panel)),
            *[panel.groupby("unique_id").y.shift(lag) for lag in lags],
        ]
    )
    has_all_lags = ~np.isnan(features).any(axis=1)
    return (
        features[has_all_lags],
        panel.y.to_numpy()[has_all_lags],
        panel.ds.to_numpy()[has_all_lags],
    )


def recursive_forecast(history, weights, horizon):
    series = [0.0] * 7 + list(history)
    for _ in range(horizon):
        series.append(float(weights @ [1, *[series[-lag] for lag in LAGS]]))
    return series[-horizon:]


def compute_rmse(weights, features, targets):
    return float(np.sqrt(np.mean((features @ weights - targets) ** 2)))


def test_recursive_forecast(spark, data_dir):
    panel = read_sorted_panel(data_dir)
    history = panel[panel.ds < TRAINING_CUTOFF]
    weights = np.linalg.lstsq(*build_lagged_examples(history, LAGS)[:2])[0]
    expected = [
        (unique_id, rows.ds.max() + timedelta(days=step), step, yhat)
        for unique_id, rows in history.groupby("unique_id")
        for step, yhat in enumerate(recursive_forecast(rows.y, weights, 28), start=1)
    ]
    assert_same_rows(
        queries.recursive_linear_forecast(spark, data_dir).collect(), expected
    )


def test_rolling_origin_backtest(spark, data_dir):
    panel, expected = read_sorted_panel(data_dir), []
    actuals = panel.set_index(["unique_id", "ds"]).actual.to_dict()
    for cutoff in queries.BACKTEST_CUTOFFS:
        history = panel[panel.ds <= cutoff]
        weights = np.linalg.lstsq(*build_lagged_examples(history, LAGS)[:2])[0]
        for unique_id, rows in history.groupby("unique_id"):
            for step, yhat in enumerate(
                (
                    recursive_forecast(rows.y, weights, 7)
                    if rows.ds.max() == cutoff
                    else []
                ),
                start=1,
            ):
                forecast_date = cutoff + timedelta(days=step)
                expected.append(
                    (
                        unique_id,
                        cutoff,
                        forecast_date,
                        actuals.get((unique_id, forecast_date)),
                        rows.y.iloc[-1],
                        yhat,
                    )
                )
    assert_same_rows(
        queries.rolling_origin_backtest(spark, data_dir).collect(), expected
    )


def test_ridge_penalty_search(spark, data_dir):
    panel = read_sorted_panel(data_dir)
    features, targets, dates = build_lagged_examples(
        panel[panel.ds < TRAINING_CUTOFF], range(1, 8)
    )
    train_mask = dates < date(2025, 4, 12)
    expected = []
    for penalty in queries.RIDGE_PENALTIES:
        regularized_gram = features[train_mask].T @ features[
            train_mask
        ] + penalty * train_mask.sum() * np.diag([0] + [1] * 7)
        weights = np.linalg.solve(
            regularized_gram, features[train_mask].T @ targets[train_mask]
        )
        errors = [
            compute_rmse(weights, features[mask], targets[mask])
            for mask in (train_mask, ~train_mask)
        ]
        expected.append((penalty, train_mask.sum(), (~train_mask).sum(), *errors))
    best = min(expected, key=lambda row: row[4])
    assert_same_rows(
        queries.ridge_penalty_search(spark, data_dir).collect(),
        [(*row, row is best) for row in expected],
    )


def test_penalty_search_without_training_rows_returns_null_rmse(spark, awkward_dir):
    rows = queries.ridge_penalty_search(
        spark, awkward_dir, validation_days=400
    ).collect()
    outcomes = {
        (row.train_rows, row.train_rmse, row.validation_rmse, row.is_best)
        for row in rows
    }
    assert outcomes == {(0, None, None, False)}
    assert len(rows) == 5 and rows[0].validation_rows > 0


def expected_versions(data_dir):
    features, targets, dates = build_lagged_examples(read_sorted_panel(data_dir), LAGS)
    months = np.array([value.replace(day=1) for value in dates])
    expected = []
    previous_weights = None
    for month in sorted(set(months))[1:]:
        train_mask = months < month
        eval_mask = months == month
        weights = np.linalg.lstsq(features[train_mask], targets[train_mask])[0]
        previous_rmse = (
            None
            if previous_weights is None
            else compute_rmse(previous_weights, features[eval_mask], targets[eval_mask])
        )
        expected.append(
            (
                month,
                train_mask.sum(),
                eval_mask.sum(),
                compute_rmse(weights, features[eval_mask], targets[eval_mask]),
                previous_rmse,
            )
        )
        previous_weights = weights
    return expected


def test_periodic_retraining(spark, data_dir):
    assert_same_rows(
        queries.periodic_retraining(spark, data_dir).collect(),
        expected_versions(data_dir),
    )


def test_retraining_resumes_from_first_incomplete_month(spark, small_dir, tmp_path):
    panel_df = DEMAND_PANEL.read(spark, small_dir)
    store = RunStore(spark, str(tmp_path))
    assert retrain_monthly(panel_df.where(col("ds") < date(2025, 3, 15)), store)[
        -1
    ] == date(2025, 3, 1)
    assert [month.month for month in retrain_monthly(panel_df, store)] == [3, 4, 5, 6]
    assert retrain_monthly(panel_df, store) == []
    assert_same_rows(
        build_version_report(store).collect(), expected_versions(small_dir)
    )
