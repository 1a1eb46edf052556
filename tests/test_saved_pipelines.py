"""Tests for configuring, fitting, saving and loading pipelines of encoders and named stages."""

import pytest

from shelfcast.encoders.chains import STAGE_REGISTRY, Chain, FittedChain
from shelfcast.encoders.imputation import Imputer
from shelfcast.encoders.steps import DateParts
from shelfcast.errors import ArtifactError, NotFittedError
from tests.helpers import day, collect_sorted_rows

KEY_PARAMS = {"series": "unique_id", "day": "ds"}

# Maps each stage type to example params and a column expected in its output.
STEP_EXAMPLES = {
    "complete": ({"columns": ["stock"]}, "stock"),
    "drop": ({"columns": ["stock", "absent"]}, "y"),
    "rename": ({"names": {"y": "sold"}}, "sold"),
    "merge": ({**KEY_PARAMS, "sums": ["y"], "frequency": "2 weeks"}, "entries"),
    "aggregate": ({"keys": ["unique_id"], "rules": {"y": "max"}}, "y"),
    "regularize": (
        {**KEY_PARAMS, "target": "y", "order": ["n"], "fill_numbers": 0},
        "entries",
    ),
    "forecast_panel": ({**KEY_PARAMS, "target": "stock"}, "y"),
    "fill_both_ways": ({"columns": ["stock"]}, "stock"),
    "difference": ({"columns": ["y"], "order": "ds", "keys": ["unique_id"]}, "y_diff"),
    "lags": ({"column": "stock", "lags": [2]}, "stock_lag2"),
    "earlier": ({"lags": [2]}, "y_lag2"),
    "ridge": ({"columns": ["stock"], "penalty": 1}, "prediction"),
    "rolling": ({"day": "ds", "column": "y", "windows": [2]}, "y_mean_2d"),
    "slot_lags": ({"day": "ds", "column": "y", "order": "n"}, "y_lag_3"),
    "date_parts": ({"day": "ds"}, "dayofweek"),
    "holiday": ({}, "is_holiday"),
    "tokenize": ({"columns": ["kind", "unique_id"]}, "tokens"),
    "model_ready": ({}, "stock"),
    "fill": ({"columns": ["stock"]}, "stock"),
    "code": ({"columns": ["kind"]}, "kind_code"),
    "power": ({"columns": ["y"]}, "y_z"),
    "target_encode": ({"columns": ["kind"]}, "kind_encoded"),
    "model_input": ({"categories": ["kind"]}, "kind_slot"),
    "ordinal_power": ({"texts": ["kind"]}, "kind_code"),
}


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        ("a", 1, 1.0, 2.0, "x"),
        ("a", 2, 4.0, None, None),
        ("a", 4, 2.0, 9.0, "y"),
        ("b", 2, 8.0, 1.0, "x"),
    ]
    schema = "n long, unique_id string, ds date, y double, stock double, kind string"
    return spark.createDataFrame(
        [(n, name, day(d), *rest) for n, (name, d, *rest) in enumerate(data)], schema
    ).cache()


@pytest.mark.parametrize("kind", STAGE_REGISTRY)
def test_each_stage_runs_after_config_round_trip(rows, kind):
    params, output_col = STEP_EXAMPLES[kind]
    pipeline = Chain.of(Chain.of([{"step": kind, **params}]).recipe())
    assert pipeline.fit(rows).transform(rows).select(output_col).collect()


def test_gets_and_sets_params_by_name(rows):
    pipeline = Chain.of(
        [{"step": "fill", "columns": ["y"]}, {"step": "fill", "columns": ["stock"]}]
    )
    assert pipeline.step("fill_2").setParams(strategy="mean").getOrDefault(
        "columns"
    ) == ["stock"]
    assert pipeline.step("fill").settings.strategy == "constant" and pipeline.fit(
        rows
    ).stages[1].fills == {"stock": 4.0}
    imputer = Imputer(["stock"])
    assert (
        imputer.fit(rows, {imputer.constant: 7.0}).fills == {"stock": 7.0}
        and imputer.settings.constant == 0
    )


@pytest.mark.parametrize(
    "step, complaint",
    [
        ({"step": "polish"}, "Unknown steps"),
        ({"step": "fill", "colour": "red"}, "no settings"),
        ({"step": "fill", "strategy": "guess"}, "Unknown strategy"),
        ({"step": "fill"}, "needs the settings"),
    ],
)
def test_rejects_invalid_stage_config(rows, step, complaint):
    with pytest.raises(ValueError, match=complaint):
        Chain.of([step]).fit(rows)


def test_pipeline_requires_fit_before_transform_and_persists_params(rows, tmp_path):
    pipeline = Chain.of([{"step": "code", "columns": ["kind"], "missing": "missing"}])
    pipeline.save(str(tmp_path / "unfitted"))
    with pytest.raises(NotFittedError):
        Chain.load(str(tmp_path / "unfitted")).transform(rows)
    with pytest.raises(ArtifactError):
        FittedChain.load(str(tmp_path / "unfitted"))
    pipeline.fit(rows.filter("n < 2")).save(str(tmp_path / "fitted"))
    loaded = FittedChain.load(str(tmp_path / "fitted"))
    assert loaded.recipe == pipeline.recipe()
    assert collect_sorted_rows(loaded.transform(rows), "n", "kind_code") == [
        (0, 1),
        (1, 0),
        (2, -1),
        (3, 1),
    ]
