"""Tests for time-series grid search over a chain, compared with a pandas/NumPy reference implementation."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from shelfcast.encoders.chains import FittedChain
from shelfcast.encoders.imputation import Imputer
from shelfcast.encoders.regression import RidgeRegressor
from shelfcast.encoders.tuning import ChainGridSearch, rank_candidates
from shelfcast.operators.columns import create_literal_dataframe
from shelfcast.plans.encoding.queries import chain_settings_search
from tests import awkward_tables
from tests.helpers import assert_same_rows, day, collect_sorted_rows

LAG_COLUMNS = ["y_lag1", "y_lag3"]
PIPELINE_STEPS = [
    {"step": "earlier", "lags": [1, 3]},
    {"step": "fill", "columns": LAG_COLUMNS},
    {"step": "ridge", "columns": LAG_COLUMNS},
]
PARAM_GRID = {"fill.strategy": ["constant", "mean"], "ridge.penalty": [0, 50]}


@pytest.fixture(scope="module")
def sales():
    rng = np.random.default_rng(0)
    rows = [
        (f"p{n}", day(d), 10 * n + d % 3 + rng.normal())
        for n in range(4)
        for d in range(1 + 4 * n, 25)
    ]
    return pd.DataFrame(rows, columns=["unique_id", "ds", "y"])


def reference_predictions(sales, cutoff, strategy, penalty):
    is_training = (sales.ds < cutoff).to_numpy()
    lagged = pd.DataFrame(
        {lag: sales.groupby("unique_id").y.shift(lag) for lag in (1, 3)}
    )
    features = lagged.fillna(
        lagged[is_training].mean() if strategy == "mean" else 0
    ).to_numpy()
    centred = features - features[is_training].mean(axis=0)
    target = sales.y.to_numpy()[is_training]
    x_train = centred[is_training]
    weights = np.linalg.solve(
        x_train.T @ x_train + penalty * len(x_train) * np.eye(2), x_train.T @ target
    )
    return target.mean() + centred @ weights


def test_scores_match_reference_and_shared_steps_are_fitted_once(
    spark, sales, monkeypatch
):
    fit_calls, original_fit = [], Imputer._fit
    monkeypatch.setattr(
        Imputer,
        "_fit",
        lambda imputer, df: fit_calls.append(imputer) or original_fit(imputer, df),
    )
    search = ChainGridSearch(
        PIPELINE_STEPS, PARAM_GRID, [day(12), day(17)], validation_days=5
    )
    expected = []
    for index, params in enumerate(search.candidates()):
        for cutoff_day in (12, 17):
            residuals = sales.y - reference_predictions(
                sales, day(cutoff_day), *params.values()
            )
            residuals = residuals[
                sales.ds.between(day(cutoff_day), day(cutoff_day + 4))
            ]
            expected.append(
                (
                    index,
                    json.dumps(params),
                    day(cutoff_day),
                    len(residuals),
                    math.sqrt((residuals**2).mean()),
                )
            )
    assert_same_rows(
        search.scores(spark.createDataFrame(sales).coalesce(1)).collect(), expected
    )
    assert len(fit_calls) == 4


def test_job_saves_best_chain_refitted_on_all_rows_before_cutoff(
    spark, sales, tmp_path
):
    data_dir = awkward_tables.write(
        tmp_path, {"demand_panel": sales.to_dict("records")}
    )
    grid = {"ridge.penalty": [1e6, 0]}
    report_df = chain_settings_search(
        spark, data_dir, f"{tmp_path}/out", day(20), {"own": PIPELINE_STEPS}, grid, 1, 3
    )
    assert collect_sorted_rows(report_df, "candidate", "scored_rows", "is_best") == [
        (0, 12, False),
        (1, 12, True),
    ]
    (model_path,) = tmp_path.glob("out/own/*")
    chain = FittedChain.load(str(model_path)).copy()
    predictions = collect_sorted_rows(
        chain.transform(spark.createDataFrame(sales)), "unique_id", "ds", "prediction"
    )
    assert_same_rows(
        predictions,
        zip(
            sales.unique_id,
            sales.ds,
            reference_predictions(sales, day(20), "constant", 0),
        ),
    )
    assert chain.recipe[-1]["penalty"] == 0


@pytest.mark.parametrize(
    "scores, best",
    [
        ([(9, 2.0), (9, 1.0), (9, 1.0)], [(1,)]),
        ([(3, 0.1), (9, 5.0)], [(1,)]),
        ([(0, None), (0, None)], []),
    ],
    ids=["the first of a tie", "not one that leaves rows out", "none without errors"],
)
def test_rank_candidates_selects_best(spark, scores, best):
    rows = [(index, "{}", *score) for index, score in enumerate(scores)]
    scores_df = create_literal_dataframe(
        spark, rows, "candidate int, settings string, scored_rows long, error double"
    )
    assert (
        collect_sorted_rows(rank_candidates(scores_df).where("is_best"), "candidate")
        == best
    )


def test_ridge_fits_on_complete_rows_and_predicts_null_for_missing_features(spark):
    rows = [
        (0, 1.0, 3.0),
        (1, 2.0, 5.0),
        (2, None, 9.0),
        (3, math.nan, 9.0),
        (4, 4.0, None),
    ]
    df = spark.createDataFrame(rows, "n int, `price.net` double, y double")
    ridge = RidgeRegressor(["price.net"])
    assert_same_rows(
        collect_sorted_rows(ridge.fit(df).transform(df), "n", "prediction"),
        enumerate([3, 5, None, None, 9]),
    )
    assert set(
        collect_sorted_rows(ridge.fit(df.limit(0)).transform(df), "prediction")
    ) == {(None,)}


@pytest.mark.parametrize(
    "grid", [{"ridge.depth": [1]}, {"forest.depth": [1]}, {"ridge.penalty": []}]
)
def test_invalid_param_grid_fails_fast(grid):
    with pytest.raises(ValueError):
        ChainGridSearch(PIPELINE_STEPS, grid, [day(9)]).scores(None)
