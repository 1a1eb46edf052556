"""Check sketches, correlations and stationarity tests against brute-force pandas and NumPy implementations."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators.correlation import compute_correlations
from shelfcast.operators.diagnostics import run_adf_test
from shelfcast.operators.profiling import profile_text_columns
from shelfcast.plans.exploration import queries as exploration
from shelfcast.plans.features import queries as features
from shelfcast.session import session_setting
from tests.helpers import assert_same_rows, day, read_pandas


def brute_force_adf(values):
    diffs = np.diff(values)
    if len(values) < 30:
        return None
    design = np.array([[1, values[t], *diffs[t - 7 : t]] for t in range(7, len(diffs))])
    target = diffs[7:]
    if np.linalg.matrix_rank(np.column_stack([design, target])) < 10:
        return None
    coefficients = np.linalg.lstsq(design, target)[0]
    variance = np.sum((target - design @ coefficients) ** 2) / (len(values) - 17)
    return float(
        coefficients[1] / np.sqrt(variance * np.linalg.inv(design.T @ design)[1, 1])
    )


def brute_force_kpss(values):
    residuals = values - values.mean()
    lags = int(np.ceil(12 * (len(values) / 100) ** 0.25))
    weighted_autocov = residuals @ residuals + sum(
        2 * (1 - k / (lags + 1)) * residuals[k:] @ residuals[:-k]
        for k in range(1, lags + 1)
    )
    return float(np.sum(residuals.cumsum() ** 2) / (len(values) * weighted_autocov))


def brute_force_correlation(left, right):
    finite_mask = np.isfinite(left) & np.isfinite(right)
    has_variance = len(set(left[finite_mask])) > 1 and len(set(right[finite_mask])) > 1
    return int(finite_mask.sum()), (
        float(np.corrcoef(left[finite_mask], right[finite_mask])[0, 1])
        if has_variance
        else None
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_unit_root_statistics(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for series_id, series_pdf in read_pandas(data_dir, "demand_panel").groupby(
        "unique_id"
    ):
        values = (
            series_pdf.set_index(pd.to_datetime(series_pdf.ds))
            .y.sort_index()
            .asfreq("D")
            .fillna(0)
            .to_numpy()
        )
        statistic = brute_force_adf(values)
        expected.append(
            (
                series_id,
                len(values),
                statistic,
                None if statistic is None else statistic < -2.86,
            )
        )
    assert_same_rows(
        exploration.stationarity_adf(spark, data_dir).collect(), expected, 1e-7
    )


def test_stationarity_of_daily_totals(spark, small_dir):
    log_pdf = read_pandas(small_dir, "inventory_log")
    totals = (
        log_pdf.groupby(pd.to_datetime(log_pdf.received_date))[
            ["sales_volume", "stock_quantity"]
        ]
        .sum()
        .asfreq("D")
    )
    expected = []
    for measure, values in totals.fillna(0).items():
        adf = brute_force_adf(values.to_numpy())
        kpss = brute_force_kpss(values.to_numpy())
        expected.append(
            (
                measure,
                len(values),
                adf,
                adf < -2.86,
                kpss,
                kpss <= 0.463,
                adf < -2.86 and kpss <= 0.463,
            )
        )
    assert_same_rows(
        exploration.daily_totals_stationarity(spark, small_dir).collect(),
        expected,
        1e-7,
    )


def test_adf_statistic_is_null_for_degenerate_series(spark):
    series_fns = {
        "line": lambda t: 0.1 * t,
        "weekly": lambda t: float(t % 7),
        "late_spike": lambda t: float(t == 58),
    }
    rows = [
        (name, day(t), series_fn(t))
        for name, series_fn in series_fns.items()
        for t in range(60)
    ]
    adf_df = run_adf_test(
        spark.createDataFrame(rows, "unique_id string, ds date, y double")
    )
    assert [row.adf_statistic for row in adf_df.collect()] == [None] * 3


def test_correlations_across_arrow_batches_and_partitions(spark):
    rng = np.random.default_rng(5)
    noise = rng.normal(size=400)
    nan_mask = np.where(np.arange(400) % 3 == 0, np.nan, 1.0)
    columns = {
        "noise": noise,
        "far_from_zero": 1e6 + noise + rng.normal(size=400),
        "gappy": nan_mask * rng.normal(size=400),
        "constant_beside_gappy": np.where(np.isnan(nan_mask), 1e6 * noise, 0.1),
        "constant": np.full(400, 0.3),
        "constant_per_task": np.arange(400) // 100 * 0.7,
        "with_infinity": np.where(noise > 1, np.inf, -noise),
        "empty": np.full(400, np.nan),
    }
    names = list(columns)
    rdd = spark.sparkContext.parallelize(
        np.column_stack(list(columns.values())).tolist(), 4
    )
    expected = [
        (a, b, *brute_force_correlation(columns[a], columns[b]))
        for b, a in combinations(names, 2)
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 37):
        assert_same_rows(
            compute_correlations(spark.createDataFrame(rdd, names), names).collect(),
            expected,
        )


def test_finds_highly_correlated_feature_pairs(spark, small_dir, tmp_path):
    features.feature_table_build(spark, small_dir, str(tmp_path))
    features_pdf = pd.read_parquet(tmp_path / "features").drop(
        columns=["product_id", "month_start"]
    )
    numeric_pdf = features_pdf.assign(
        **{
            name: features_pdf[name].map(date.toordinal)
            for name in ("received_date", "lpo")
        }
    ).astype(float)
    pairs = [
        (a, b, *brute_force_correlation(numeric_pdf[a], numeric_pdf[b]))
        for b, a in combinations(features_pdf, 2)
    ]
    correlated_pairs = [
        pair for pair in pairs if pair[3] is not None and pair[3] >= 0.7
    ]
    assert correlated_pairs
    assert_same_rows(
        features.engineered_feature_correlations(spark, small_dir).collect(),
        correlated_pairs,
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_text_profile_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_pdf = read_pandas(data_dir, "inventory_log")
    profiles = exploration.text_column_profile(spark, data_dir).collect()
    assert len(profiles) == 16
    for row in profiles:
        values = log_pdf[row.column_name].dropna()
        counts = values.value_counts()
        assert (row.value_count, row.null_count) == (
            len(values),
            len(log_pdf) - len(values),
        )
        assert row.blank_count == (values.str.strip(" ") == "").sum()
        assert abs(row.distinct_estimate - len(counts)) <= max(1, 0.05 * len(counts))
        assert counts[row.top_value] >= counts.max() - 0.001 * len(values)


def test_text_profile_handles_high_cardinality_and_all_null_columns(spark):
    df = spark.range(60_000).selectExpr(
        "string(id) AS distinct",
        "string(null) AS absent",
        "if(id % 3 = 0, null, string(if(id % 200 = 1, -1, id))) AS mixed",
    )
    profiles = {
        row.column_name: row for row in profile_text_columns(df, df.columns).collect()
    }
    assert profiles["distinct"].distinct_estimate == pytest.approx(60_000, rel=0.05)
    assert 0 <= int(profiles["distinct"].top_value) < 60_000
    assert (profiles["absent"].distinct_estimate, profiles["absent"].top_value) == (
        0,
        None,
    )
    assert profiles["mixed"].top_value == "-1"


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_pdf = read_pandas(data_dir, "inventory_log")
    outlier_stats = exploration.approx_quartile_fences(spark, data_dir).collect()
    assert len(outlier_stats) == 13
    for row in outlier_stats:
        values = log_pdf[row.column_name].dropna()
        assert row.value_count == len(values)
        for probability, quartile in [
            (0.25, row.q1),
            (0.5, row.median_value),
            (0.75, row.q3),
        ]:
            assert (values < quartile).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * len(values) - 1
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_limit, row.upper_limit) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert (
            row.outlier_count
            == (~values.between(row.lower_limit, row.upper_limit)).sum()
        )
