"""Test the physical plan properties that jobs rely on to scale on a large cluster."""

import re
from datetime import date

import pytest
from shelfcast.forecasting.forecaster import Forecaster
from shelfcast.operators import panel, quantiles
from shelfcast.plans.catalog import JOBS
from shelfcast.session import session_setting
from shelfcast.sources.workspace import materialize
from tests.helpers import physical_plan


@pytest.fixture
def plan_of(spark, small_dir):
    def get_job_plan(name, data_dir=small_dir):
        with (
            session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
            session_setting(spark, "spark.sql.maxMetadataStringLength", 1000),
        ):
            return physical_plan(JOBS[name](spark, data_dir))

    return get_job_plan


@pytest.mark.parametrize(
    "name",
    ["delivery_plan", "iqr_outliers", "fill_forward_backward", "row_differences"],
)
def test_global_aggregates_avoid_cross_join(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


@pytest.mark.parametrize(
    "name", ["panel_integrity", "prepare_forecast_panel", "panel_for_known_products"]
)
def test_dense_panel_is_never_shuffled_or_sorted(plan_of, name):
    plan_above_explode = plan_of(name).split("Generate explode(sequence")[0]
    assert not re.search("Exchange|Sort|Join", plan_above_explode)


@pytest.mark.parametrize(
    "name", ["column_profile", "stock_health_report", "iqr_outliers_by_product"]
)
def test_exact_medians_do_not_buffer_groups_in_memory(plan_of, name):
    assert not re.search(r"percentile\(|mode\(|collect_", plan_of(name))


def capture_materialized_plans(monkeypatch, module):
    """Patch the module's ``materialize`` and return a list that records the physical plan of each DataFrame passed to it."""
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


@pytest.mark.parametrize(
    "name", ["iqr_outliers", "aggregate_by_rules", "iqr_outliers_by_product"]
)
def test_small_group_quantiles_materialize_with_one_shuffle(plan_of, monkeypatch, name):
    plans = capture_materialized_plans(monkeypatch, quantiles)
    plan_of(name)
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_daily_panel_aggregates_log_once(plan_of, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, panel)
    plans.append(plan_of("panel_integrity"))
    shuffle_pattern = (
        r"hashpartitioning\(product_id#\d+, (?:received_date|_groupingexpression)"
    )
    assert len(re.findall(shuffle_pattern, "".join(plans))) == 1
    assert "FileScan" not in plans[-1]


def test_imputation_values_are_computed_only_for_series_that_need_them(
    spark, monkeypatch
):
    original_usual_values = panel._usual_values
    imputed_series = set()

    def usual_values_spy(intervals_df, *args):
        imputed_series.update(row.series for row in intervals_df.collect())
        return original_usual_values(intervals_df, *args)

    monkeypatch.setattr(panel, "_usual_values", usual_values_spy)
    entries = [
        ("whole", 1, 5),
        ("whole", 2, None),
        ("late", 2, 7),
        ("blank", 1, None),
        ("blank", 2, 9),
    ]
    rows = [
        (n, series, date(2025, 1, day), 1.0, stock)
        for n, (series, day, stock) in enumerate(entries)
    ]
    log_df = spark.createDataFrame(
        rows, "n long, series string, day date, sold double, stock int"
    )
    dense_df = panel.regularize(log_df, "series", "day", "sold", order=["n"])
    assert dense_df.columns == ["series", "day", "entries", "sold", "stock"]
    assert sorted(dense_df.select("series", "stock").collect()) == sorted(
        [("blank", 9), ("late", 7), ("whole", 5)] * 2
    )
    assert imputed_series == {"late", "blank"}


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = re.findall(r"FileScan.*", plan_of("safety_stock_levels"))[-1]
    assert (
        "LessThan(received_date,2025-05-10)" in scan and "IsNotNull(product_id)" in scan
    )
    assert (
        "struct<received_date:date,product_id:string,delivery_lag:int,sales_volume:double>"
        in scan
    )
