"""Check that larger inputs increase partition count rather than partition size, without changing results."""

import re

import pytest
from shelfcast.operators import tasks
from shelfcast.operators.aggregation import deduplicate_rows
from shelfcast.plans import get_expected_sql
from shelfcast.plans.catalog import JOBS
from shelfcast.session import session_setting
from shelfcast.sources.tables import replace_monthly_table
from tests.helpers import assert_matches_sql, day, physical_plan, collect_sorted_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 200)


def capture_executed_plans(spark, action):
    """Run `action` and return the physical plan of each SQL execution it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def list_executions():
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_execution_id
    ]


def max_shuffle_partitions(plan, key):
    return max(
        map(int, re.findall(rf"hashpartitioning\({key}#.*?, (\d+)\), [A-Z]", plan))
    )


def test_monthly_table_write_avoids_sort(spark, tmp_path):
    df = spark.createDataFrame(
        [(n, day(n * 37 % 700)) for n in range(100)], "n long, ds date"
    ).coalesce(1)
    (plan,) = capture_executed_plans(
        spark, lambda: replace_monthly_table(df, str(tmp_path), "ds")
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "n", "ds"
    ) == collect_sorted_rows(df)


def test_feature_table_partition_count_scales_with_log_size(
    spark, small_dir, small_tasks
):
    job = JOBS["feature_table_build"]
    plans = capture_executed_plans(
        spark,
        lambda: assert_matches_sql(
            job(spark, small_dir), small_dir, get_expected_sql(job)
        ),
    )
    (write_plan,) = (plan for plan in plans if "WriteFiles" in plan)
    assert max_shuffle_partitions(write_plan, "product_id") > 8


def test_skewed_keys_are_not_shuffled_before_aggregation(spark, small_tasks):
    df = spark.range(4000).selectExpr("id", "if(id % 2 = 0, NULL, id) AS key")
    non_skewed_df, skewed_df = tasks.split_for_aggregation(df, ["key"])
    assert (
        collect_sorted_rows(non_skewed_df)
        == collect_sorted_rows(df.filter("key IS NOT NULL"))
        and non_skewed_df.rdd.getNumPartitions() == 20
    )
    assert collect_sorted_rows(skewed_df) == collect_sorted_rows(
        df.filter("key IS NULL")
    ) and "Exchange" not in physical_plan(skewed_df)


def test_train_compare_split_shuffles_non_skewed_products_once(
    spark, small_dir, small_tasks
):
    job = JOBS["train_compare_split"]
    plans = capture_executed_plans(
        spark,
        lambda: assert_matches_sql(
            job(spark, small_dir), small_dir, get_expected_sql(job)
        ),
    )
    (window_plan,) = (plan for plan in plans if "Window" in plan)
    assert max_shuffle_partitions(window_plan, "product_id") > 8
    assert re.findall("Window|SortAggregate|Exchange", window_plan)[:4] == [
        "Window",
        *["SortAggregate"] * 2,
        "Exchange",
    ]


def test_distinct_entries_aggregates_only_after_shuffle(spark, small_dir, small_tasks):
    job = JOBS["distinct_entries"]
    distinct_df = job(spark, small_dir)
    assert re.findall("Aggregate|Exchange", physical_plan(distinct_df)) == [
        "Aggregate",
        "Aggregate",
        "Exchange",
    ]
    assert_matches_sql(distinct_df, small_dir, get_expected_sql(job))


def test_deduplication_counts_skewed_duplicates_and_unique_rows(spark, small_tasks):
    values = [0.0, -0.0] * 400 + [None] * 3 + [float(n) for n in range(1, 300)]
    df = spark.createDataFrame(list(enumerate(values)), "n long, value double")
    unique_rows = [(802 + n, n, 1) for n in range(1, 300)]
    assert collect_sorted_rows(deduplicate_rows(df, "n")) == [
        (0, 0, 800),
        (800, None, 3),
        *unique_rows,
    ]


def test_imputation_shuffles_only_segments_with_missing_values(
    spark, small_dir, small_tasks
):
    job = JOBS["panel_integrity"]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        panel_df = job(spark, small_dir)
        plan_nodes = re.findall("Union|Join|Exchange|Scan", physical_plan(panel_df))
    assert plan_nodes[:2] == ["Union", "Join"] and plan_nodes[-2:] == ["Scan", "Scan"]
    assert_matches_sql(panel_df, small_dir, get_expected_sql(job))


def test_sales_history_partition_count_scales_with_panel_size(
    spark, small_dir, small_tasks
):
    job = JOBS["sales_history_features"]
    features_df = job(spark, small_dir)
    plan = physical_plan(features_df)
    assert plan.count("Exchange") == 1 and max_shuffle_partitions(plan, "unique_id") > 8
    assert_matches_sql(features_df, small_dir, get_expected_sql(job))


def test_resolve_duplicate_days_sorts_only_after_shuffle(spark, small_dir, small_tasks):
    job = JOBS["resolve_duplicate_days"]
    daily_df = job(spark, small_dir)
    plan = physical_plan(daily_df)
    assert (
        "Sort" not in plan.partition("Exchange")[2]
        and max_shuffle_partitions(plan, "product_id") > 8
    )
    assert_matches_sql(daily_df, small_dir, get_expected_sql(job))
