"""Test replenishment, delivery planning and model selection against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shelfcast.operators import evaluation
from shelfcast.operators.deliveries import plan_deliveries
from shelfcast.operators.replenishment import with_reorder_policy
from shelfcast.plans.features.queries import future_regressors
from tests.helpers import day, collect_sorted_rows


@pytest.fixture
def offers(spark):
    """Return offers for twelve products named in ID order; the last two are in season in July only."""
    return spark.range(12).selectExpr(
        "id AS offer_id",
        "string(id) AS product_id",
        "char(97 + id) AS product",
        "'Fruit' AS category",
        "'s' AS supplier_id",
        "double(id) AS supplier_rating",
        "10 AS distance_km",
        "if(id > 9, array('July'), NULL) AS seasonality",
    )


@pytest.fixture
def days(spark):
    rows = [
        (day(1), True, False, None),
        (day(2), False, False, None),
        (day(4), False, True, None),
    ]
    return spark.createDataFrame(
        rows, "ds date, is_holiday boolean, is_weekend boolean, weather_severity string"
    )


def test_reorder_policy_on_daily_panel(spark):
    rows = [
        ("a", 2.0, 1, 3, 2.0),
        ("a", 6.0, 3, 2, 0.0),
        ("idle", 0.0, 2, 2, 0.0),
        ("idle", 0.0, 2, 2, 0.0),
    ]
    schema = "product_id string, sales_volume double, delivery_lag int, lead_time int, inventory_turnover_rate double"
    policy_df = with_reorder_policy(
        spark.createDataFrame([*rows, ("once", 5.0, 1, 1, 1.0)], schema),
        service_factor=2.0,
    )
    actual = collect_sorted_rows(
        policy_df,
        "product_id",
        "rop",
        "reorder_point_coverage",
        "reorder_point_quantity_turnover",
    )
    safety_stock = 2 * math.sqrt(2 * 8 + 4**2 * 2)
    assert actual[0] == pytest.approx(
        ("a", 4 + safety_stock, 1 + safety_stock / 4, (4 + safety_stock - 12) / 2)
    )
    assert actual[1] == pytest.approx(
        ("a", 12 + safety_stock, 3 + safety_stock / 4, math.inf)
    )
    assert actual[2:] == [
        ("idle", 0, -1, None),
        ("idle", 0, -1, None),
        ("once", None, -1, None),
    ]


def test_deliveries_without_capacity_table(offers, days):
    result = plan_deliveries(offers, days)
    assert collect_sorted_rows(result.daily_stats, "ds", "products_delivered") == [
        (day(1), 0),
        (day(2), 6),
        (day(4), 1),
    ]
    assert (
        "".join(
            product for _, product in collect_sorted_rows(result.plan, "ds", "product")
        )
        == "abcdek" + "a"
    )


def test_deliveries_follow_custom_priority(offers, days):
    plan_df = plan_deliveries(
        offers, days, daily_limit=4, priority=[desc("supplier_rating")]
    ).plan
    assert collect_sorted_rows(plan_df, "ds", "product") == [
        (day(2), "j"),
        (day(2), "l"),
        (day(4), "j"),
    ]


def test_rejects_invalid_delivery_settings(offers, days):
    with pytest.raises(ValueError, match="share"):
        plan_deliveries(offers, days, out_of_season_share=1.5)


def test_future_regressors_include_imputed_static_columns(spark, awkward_dir):
    future_df = future_regressors(
        spark, awkward_dir, horizon=1, static=["category", "shelf_life_days"]
    )
    blank_row = future_df.filter("unique_id = 'blank'").first()
    assert (blank_row.category, blank_row.stock_quantity) == (
        "unknown",
        None,
    ) and blank_row.shelf_life_days is not None


def test_selects_best_models_with_custom_metrics_and_model_columns(spark):
    rows = [("a", day(2), day(1), 0.0, 3.0, 0.0), ("a", day(3), day(1), 0.0, 3.0, 4.0)]
    backtest_df = spark.createDataFrame(
        rows, ["unique_id", "ds", "cutoff", "y", "steady", "bold"]
    )
    metrics = {
        "worst": lambda y, yhat: F.max(F.abs(yhat - y)),
        "total": lambda y, yhat: F.sum(F.abs(yhat - y)),
    }
    best_models_df = evaluation.select_best_cv_models(backtest_df, metrics)
    assert collect_sorted_rows(best_models_df) == [
        ("a", "total", 6, 4, "bold"),
        ("a", "worst", 3, 4, "steady"),
    ]


def test_selects_best_forecasts_with_and_without_prediction_intervals(spark):
    rows = [(series_id, day(1), 1.0, 2.0, 0.5) for series_id in "abc"]
    forecasts_df = spark.createDataFrame(
        rows, "unique_id string, ds date, one double, two double, `one-lo-90` double"
    )
    best_models_df = spark.createDataFrame(
        [("a", "one"), ("b", "two"), ("c", None)], "unique_id string, best_model string"
    )
    best_forecasts_df = evaluation.select_best_forecasts(forecasts_df, best_models_df)
    assert collect_sorted_rows(best_forecasts_df.drop("ds")) == [
        ("a", "one", 1, 0.5, None),
        ("b", "two", 2, None, None),
    ]


def test_join_actuals_replaces_existing_target_column(spark):
    forecasts_df = spark.createDataFrame(
        [("a", day(1), 99.0, 4.0)], "unique_id string, ds date, y double, one double"
    )
    actuals_df = spark.createDataFrame(
        [("a", day(1), 5.0)], "unique_id string, ds date, y double"
    )
    assert collect_sorted_rows(
        evaluation.join_actuals(forecasts_df, actuals_df), "one", "y"
    ) == [(4, 5)]
