"""Joint, per-period and ridge forecasts match NumPy reference implementations."""

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from shelfcast.functions.dates import parse_frequency
from shelfcast.operators.panel import forecast_panel
from shelfcast.plans.forecasts import queries
from shelfcast.settings import TRAINING_CUTOFF
from tests.helpers import assert_same_rows, day, read_pandas, collect_sorted_rows

# Maps each frequency to an early start date aligned to a period boundary and the equivalent pandas offset alias.
CALENDARS = {
    "business_day": ("2022-01-03", "B"),
    "fortnight": ("2022-01-03", "14D"),
    "quarter": ("2022-01-01", "QS"),
    "4 business_days": ("2022-01-03", "4B"),
    "2 months": ("2022-01-01", "2MS"),
    "8 days": ("2022-01-03", "8D"),
}


def period_starts(name):
    return pd.date_range(CALENDARS[name][0], "2027-01-01", freq=CALENDARS[name][1]).date


def read_training_series(data_dir):
    panel = read_pandas(data_dir, "demand_panel").sort_values("ds").fillna({"y": 0})
    return dict(list(panel[panel.ds < TRAINING_CUTOFF].groupby("unique_id")))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_joint_forecast_matches_numpy_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    series = read_training_series(data_dir)
    trajectories = {
        series_id: [(0, 0)] * 7
        + list(zip(rows.y, rows.stock_quantity.ffill().fillna(0)))
        for series_id, rows in series.items()
    }

    def build_features(values, t):
        return [1, *values[t - 1], *values[t - 2], *values[t - 7]]

    samples = np.array(
        [
            [*build_features(values, t), *values[t]]
            for values in trajectories.values()
            for t in range(14, len(values))
        ]
    )
    weights = np.linalg.lstsq(samples[:, :-2], samples[:, -2:])[0]
    for series_id, values in trajectories.items():
        for step in range(1, 29):
            values.append(
                np.maximum(build_features(values, len(values)) @ weights, 0).tolist()
            )
            expected.append(
                (
                    series_id,
                    series[series_id].ds.max() + timedelta(days=step),
                    step,
                    *values[-1],
                )
            )
    assert_same_rows(
        queries.joint_sales_stock_forecast(spark, data_dir).collect(), expected, 1e-6
    )


def test_period_starts_match_pandas_calendar(spark):
    days = [date(2023, 12, 1) + timedelta(days=n) for n in range(130)]
    start_cols = [parse_frequency(name).start(col("d")) for name in CALENDARS]
    calendars = [*map(period_starts, CALENDARS)]
    expected = [
        (d, *(starts[starts.searchsorted(d, "right") - 1] for starts in calendars))
        for d in days
    ]
    assert (
        collect_sorted_rows(
            spark.createDataFrame([(d,) for d in days], "d date").select(
                "d", *start_cols
            )
        )
        == expected
    )


@pytest.mark.parametrize("name", ["decade", "0 days", "1.5 weeks", "-2 months", ""])
def test_rejects_unknown_frequencies(name):
    with pytest.raises(ValueError, match="Unknown frequency"):
        parse_frequency(name)


def test_business_day_panel_excludes_weekends(spark):
    entries = [
        ("a", day(2), 1.0),
        ("a", day(3), 2.0),
        ("a", day(5), 4.0),
        ("b", day(7), 8.0),
    ]
    log_df = spark.createDataFrame(entries, "id string, d date, sold double")
    sales = {"a": [1, 6, 0, 0], "b": [0, 0, 0, 8]}
    expected = [
        (series_id, day(n), y)
        for series_id in sales
        for n, y in zip([2, 3, 6, 7], sales[series_id])
    ]
    assert (
        collect_sorted_rows(
            forecast_panel(log_df, "id", "d", "sold", frequency="business_day")
        )
        == expected
    )


def test_period_forecasts_match_least_squares_on_dense_panel(spark, small_dir):
    log_pdf = read_pandas(small_dir, "inventory_log").dropna(
        subset=["product_id", "received_date"]
    )
    expected = []
    for frequency in CALENDARS:
        starts = period_starts(frequency)
        log_pdf["period"] = starts.searchsorted(log_pdf.received_date, "right") - 1
        cutoff_period, grouped = starts.searchsorted(
            TRAINING_CUTOFF, "right"
        ) - 1, log_pdf.groupby(["product_id", "period"])
        dense_pdf = (
            grouped.sales_volume.sum()
            .unstack()
            .reindex(columns=range(len(starts)))
            .fillna(0)
        )
        dense_pdf = dense_pdf.loc[
            log_pdf[log_pdf.period < cutoff_period].product_id.unique()
        ]
        samples = np.array(
            [
                [1, *y[t - 2 : t + 1]]
                for y in dense_pdf.to_numpy()
                for t in range(log_pdf.period.min() + 2, cutoff_period)
            ]
        )
        weights = np.linalg.lstsq(samples[:, :-1], samples[:, -1])[0]
        for product_id, y in dense_pdf.iterrows():
            values = list(y[:cutoff_period])
            for step in range(4):
                values.append(float(weights @ [1, *values[-2:]]))
                expected.append(
                    (
                        frequency,
                        product_id,
                        starts[cutoff_period + step],
                        step + 1,
                        float(y[cutoff_period + step]),
                        values[-1],
                    )
                )
    forecasts_df = queries.period_demand_forecast(
        spark, small_dir, frequencies=list(CALENDARS)
    )
    assert_same_rows(forecasts_df.collect(), expected, 1e-6)


def reference_ridge_forecasts(data_dir, penalty):
    series = read_training_series(data_dir)
    static_features = (
        pd.concat(series.values())
        .groupby("unique_id")[["category", "sub_category"]]
        .last()
    )
    one_hot = (
        pd.get_dummies(static_features.fillna(static_features.mode().iloc[0]))
        .astype(float)
        .T.to_dict("list")
    )
    trajectories = {
        series_id: [0.0] * 7 + list(rows.y) for series_id, rows in series.items()
    }

    def build_features(series_id, t):
        return [
            1,
            trajectories[series_id][t - 1],
            trajectories[series_id][t - 2],
            trajectories[series_id][t - 7],
            *one_hot[series_id],
        ]

    samples = np.array(
        [
            [*build_features(series_id, t), y[t]]
            for series_id, y in trajectories.items()
            for t in range(14, len(y))
        ]
    )
    samples = np.vstack([samples, penalty**0.5 * np.eye(samples.shape[1])[1:-1]])
    weights = np.linalg.lstsq(samples[:, :-1], samples[:, -1])[0]
    for series_id, values in trajectories.items():
        for step in range(1, 8):
            values.append(float(weights @ build_features(series_id, len(values))))
            yield series_id, series[series_id].ds.max() + timedelta(days=step), values[
                -1
            ]
