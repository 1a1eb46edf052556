"""Tests for the encoders, covering brute-force NumPy comparisons and save/load round trips."""

import numpy as np
import pandas as pd
import pytest
from shelfcast.encoders.imputation import Imputer
from shelfcast.encoders.model_input import (
    ModelInputEncoder,
    ModelInputEncoderModel,
    OrdinalPowerEncoder,
)
from shelfcast.encoders.power import PowerScaler
from shelfcast.errors import NotFittedError
from shelfcast.plans.encoding import queries
from shelfcast.settings import TRAINING_CUTOFF
from tests.helpers import read_pandas, collect_sorted_rows


def yeo_johnson_transform(values, power):
    base = np.abs(values) + 1
    exponent = np.where(values >= 0, power, 2 - power)
    power_term = (base**exponent - 1) / np.where(exponent == 0, 1, exponent)
    return np.sign(values) * np.where(exponent == 0, np.log(base), power_term)


def brute_force_power(values):
    def log_likelihood(power):
        mean_log = np.mean(np.sign(values) * np.log1p(np.abs(values)))
        return (power - 1) * mean_log - np.log(
            yeo_johnson_transform(values, power).var()
        ) / 2

    coarse_power = max(np.arange(-50, 51) / 10, key=log_likelihood)
    return max(
        np.clip(np.round(coarse_power + np.arange(-400, 401) / 4000, 6), -5, 5),
        key=log_likelihood,
    )


def brute_force_scores(column, is_training):
    values = column.fillna(0).to_numpy(float)
    transformed = yeo_johnson_transform(values, brute_force_power(values[is_training]))
    return (transformed - transformed[is_training].mean()) / transformed[
        is_training
    ].std()


def reference_ordinal_codes(column, is_training):
    return column.map(
        {
            value: code
            for code, value in enumerate(sorted(set(column[is_training].dropna())))
        }
    )


def is_before_cutoff(dates):
    return (pd.to_datetime(dates) < pd.Timestamp(TRAINING_CUTOFF)).to_numpy()


@pytest.fixture
def training(spark):
    values = [
        ("b", True, 1.0),
        ("a", False, 4.0),
        ("b", None, None),
        (None, True, 4.0),
        ("B", False, 11.0),
    ]
    rows = [(*row, row_id) for row_id, row in enumerate(values, start=1)]
    return spark.createDataFrame(
        rows, "kind string, flag boolean, amount double, id int"
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_yeo_johnson_lambdas_maximise_log_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_pdf = read_pandas(data_dir, "inventory_log")
    fits = queries.yeo_johnson_fit(spark, data_dir).collect()
    assert len(fits) == 13
    for fit in fits:
        values = (
            log_pdf[fit.column_name][is_before_cutoff(log_pdf.received_date)]
            .fillna(0)
            .to_numpy(float)
        )
        transformed = yeo_johnson_transform(values, fit.lambda_value)
        assert fit.lambda_value == pytest.approx(brute_force_power(values), abs=0.0005)
        assert (
            fit.row_count,
            fit.transformed_mean,
            fit.transformed_std,
        ) == pytest.approx(
            (len(values), transformed.mean(), transformed.std()), rel=1e-9
        )


def test_power_scaler_handles_extreme_and_constant_columns(spark):
    rng = np.random.default_rng(1)
    columns = {
        "far_from_zero": 5000 + rng.exponential(20, 500),
        "negative": -rng.lognormal(3, 1, 500),
        "huge": 10.0 ** rng.uniform(0, 200, 500),
        "constant": np.full(500, 3.0),
    }
    df = spark.createDataFrame(pd.DataFrame(columns))
    scaler_model = PowerScaler(list(columns)).fit(df)
    scaled_pdf = scaler_model.transform(df).toPandas()
    assert (
        scaler_model.fits["far_from_zero"]["power"],
        scaler_model.fits["constant"]["power"],
    ) == (-5, 1)
    assert (scaled_pdf.constant_z == 0).all()
    for name in ("far_from_zero", "negative", "huge"):
        values = scaled_pdf[f"{name}_z"].to_numpy()
        assert (values.mean(), values.std()) == pytest.approx((0, 1), abs=1e-6)
        assert (np.diff(values[np.argsort(columns[name])]) > 0).all()


def test_model_input_encoding_matches_brute_force(spark, awkward_dir):
    sort_keys = ["unique_id", "ds"]
    panel_pdf = read_pandas(awkward_dir, "demand_panel").sort_values(
        sort_keys, ignore_index=True
    )
    actual_pdf = (
        queries.model_input_encoding(spark, awkward_dir)
        .toPandas()
        .sort_values(sort_keys, ignore_index=True)
    )
    is_training = is_before_cutoff(panel_pdf.ds)

    def impute_mode(name):
        return panel_pdf[name].where(
            panel_pdf[name].notna(), min(panel_pdf[name][is_training].mode())
        )

    for name in ("category", "sub_category"):
        np.testing.assert_array_equal(
            actual_pdf[f"{name}_slot"],
            reference_ordinal_codes(impute_mode(name), is_training),
        )
    for name in ("in_season", "is_holiday"):
        np.testing.assert_array_equal(actual_pdf[name], impute_mode(name).astype(int))
    for name in ("stock_quantity", "shelf_life_days"):
        np.testing.assert_allclose(
            actual_pdf[f"{name}_z"],
            brute_force_scores(panel_pdf[name], is_training),
            atol=0.003,
        )


def test_ordinal_power_encoding_matches_brute_force(spark, awkward_dir):
    log_pdf = read_pandas(awkward_dir, "inventory_log").sort_values(
        "entry_id", ignore_index=True
    )
    actual_pdf = (
        queries.ordinal_power_encoding(spark, awkward_dir)
        .toPandas()
        .sort_values("entry_id", ignore_index=True)
    )
    is_training = is_before_cutoff(log_pdf.received_date)
    assert (actual_pdf.category_code == -1).any()
    for name in ("product", "supplier", "category"):
        np.testing.assert_array_equal(
            actual_pdf[f"{name}_code"],
            reference_ordinal_codes(
                log_pdf[name].fillna("missing"), is_training
            ).fillna(-1),
        )
    for name in ("sales_volume", "stock_quantity"):
        np.testing.assert_allclose(
            actual_pdf[f"{name}_z"],
            brute_force_scores(log_pdf[name], is_training),
            atol=0.003,
        )


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("constant", 0.0), ("mean", 5.0), ("median", 4.0), ("mode", 4.0)],
)
def test_imputer_strategies(training, strategy, fill):
    assert (
        Imputer(["amount"], strategy)
        .fit(training)
        .transform(training)
        .where("id = 3")
        .first()
        .amount
        == fill
    )


def test_reloaded_encoder_preserves_feature_names_and_encodes_unseen_rows(
    spark, training, tmp_path
):
    fitted = ModelInputEncoder(["kind"], ["flag"], ["amount"]).fit(training)
    fitted.save_in(spark, str(tmp_path))
    loaded = ModelInputEncoderModel.load_from(spark, str(tmp_path))
    unseen_df = spark.createDataFrame(
        [("new", None, 2.0, 8), (None, True, None, 9)], training.schema
    )
    assert collect_sorted_rows(loaded.feature_names()) == list(
        enumerate(["kind_B", "kind_a", "kind_b", "flag", "amount_z"])
    )
    assert collect_sorted_rows(loaded.transform(unseen_df)) == collect_sorted_rows(
        fitted.transform(unseen_df)
    )
    z_scores = dict(collect_sorted_rows(loaded.transform(unseen_df), "id", "amount_z"))
    vectors = {
        row_id: vector.toArray().tolist()
        for row_id, vector in loaded.with_vector(unseen_df).collect()
    }
    assert vectors == {8: [0, 0, 0, 0, z_scores[8]], 9: [0, 0, 1, 1, z_scores[9]]}


def test_missing_columns_are_skipped(training):
    encoder = OrdinalPowerEncoder(
        ["kind", "colour"], ["amount", "price"], scale=False
    ).fit(training)
    assert encoder.transform(training).columns == ["flag", "amount", "id", "kind_code"]
    assert encoder.feature_names() == ["kind_code", "amount"]
    assert encoder.transform(training.select("id")).columns == ["id"]


def test_transform_before_fit_raises(training):
    with pytest.raises(NotFittedError):
        OrdinalPowerEncoder(["kind"]).transform(training)
