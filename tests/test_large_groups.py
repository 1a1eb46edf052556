"""Operators that split skewed groups return exactly the same results as a single-node computation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    median,
    percentile,
    row_number,
    spark_partition_id,
    struct,
)

from shelfcast.operators import aggregation, joins, ordering
from shelfcast.operators import quantiles as selection
from shelfcast.operators.quantiles import (
    compute_quantiles,
    value_counts,
    compute_weighted_quantiles,
)
from shelfcast.session import session_setting
from tests.helpers import assert_same_rows, collect_sorted_rows

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return data with a hot key on half the rows, a null key, widely spaced ID clusters and values of all magnitudes."""
    rng = np.random.default_rng(3)
    values = rng.choice([-1, 1], NUM_ROWS) * 10.0 ** rng.uniform(-300, 300, NUM_ROWS)
    values[::2] = rng.choice([0.0, -0.0, 1.0, 1.00001, 1.00002, 7.5], NUM_ROWS // 2)
    keys = rng.choice(
        ["hot"] * 20 + [f"k{i}" for i in range(19)] + [None], NUM_ROWS
    ).tolist()
    ids = (
        rng.permutation(NUM_ROWS) + rng.choice([-(2**62), 0, 2**40], NUM_ROWS)
    ).tolist()
    rows = [
        (n, key, None if n % 11 == 0 else value)
        for n, key, value in zip(ids, keys, values.tolist())
    ]
    return spark.createDataFrame(
        [*rows, (2**62, "alone", 2.0)], "n long, key string, v double"
    ).cache()


@pytest.fixture
def small_tasks(monkeypatch):
    """Limit each task to sorting 100 values and record the group keys processed by each narrowing pass."""
    original_lumped = selection._lumped
    keys_per_pass = []

    def lumped_spy(counts_df, keys, *args):
        keys_per_pass.append(collect_sorted_rows(counts_df.select(*keys).distinct()))
        return original_lumped(counts_df, keys, *args)

    for name, value in {
        "TASK_VALUES": 100,
        "PARTS_PER_RANK": 8,
        "_lumped": lumped_spy,
    }.items():
        monkeypatch.setattr(selection, name, value)
    return keys_per_pass


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("narrowing", [False, True])
def test_quantiles_are_exact(skewed, request, keys, narrowing):
    if narrowing:
        request.getfixturevalue("small_tasks")
    probabilities = {
        "least": 0.0,
        "low": 0.25,
        "median": 0.5,
        "high": 0.9,
        "greatest": 1.0,
    }
    non_null_pdf = pd.DataFrame(
        collect_sorted_rows(skewed.dropna(subset="v"), "key", "v"), columns=["key", "v"]
    )
    groups = non_null_pdf.groupby(
        non_null_pdf.key.map(repr) if keys else np.zeros(len(non_null_pdf))
    )
    expected = [
        (
            *group.key[: len(keys)],
            len(group),
            *np.quantile(group.v, list(probabilities.values())),
        )
        for _, group in groups
    ]
    assert_same_rows(
        compute_quantiles(skewed, keys, "v", probabilities).collect(), expected
    )


@pytest.mark.parametrize("narrowing", [False, True])
def test_weighted_quantiles_are_exact(skewed, request, narrowing):
    keys_per_pass = request.getfixturevalue("small_tasks") if narrowing else []
    weight_expr = "CASE pmod(n, 13) WHEN 0 THEN NULL WHEN 1 THEN double('NaN') WHEN 2 THEN 40 ELSE pmod(n, 7) / 8 - 0.25 END"
    df = skewed.withColumn("w", expr(weight_expr))
    probabilities = {"least": 0.0, "low": 0.25, "high": 0.875, "greatest": 1.0}
    pdf = pd.DataFrame(df.select("key", "v", "w").collect(), columns=["key", "v", "w"])
    expected = []
    for _, group in pdf[pdf.v.notna() & (pdf.w > 0)].groupby(pdf.key.map(repr)):
        quantile_values = np.quantile(
            group.v,
            list(probabilities.values()),
            weights=group.w,
            method="inverted_cdf",
        )
        expected.append((*group.key[:1], group.w.sum(), *quantile_values))
    assert_same_rows(
        compute_weighted_quantiles(df, ["key"], "v", "w", probabilities).collect(),
        expected,
        tolerance=0,
    )
    assert bool(keys_per_pass) == narrowing


@pytest.mark.parametrize(
    "value", ["id - 1e12", "if(id = 0, 1e300, 1 + id * 1e-15)", "pow(1.1, id)"]
)
def test_large_group_is_narrowed_to_task_limit_for_any_distribution(
    spark, small_tasks, value
):
    df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 100 = 1, 'small', 'large') AS key", f"double({value}) AS v"
    )
    counts_df = selection.compact_value_counts(
        value_counts(df, ["key"], "v"), ["key"], [0.25, 0.5]
    )
    group_sizes = dict(counts_df.groupBy("key").count().collect())
    assert group_sizes["small"] == NUM_ROWS / 100 and group_sizes["large"] <= 100
    assert len(small_tasks) > 1 and all(keys == [("large",)] for keys in small_tasks)
    actual_df = selection.quantiles_from_counts(
        counts_df, ["key"], {"low": 0.25, "median": 0.5}
    )
    expected_df = df.groupBy("key").agg(count("*"), percentile("v", 0.25), median("v"))
    assert_same_rows(actual_df.collect(), expected_df.collect(), 1e-15)


def test_groups_within_task_limit_skip_narrowing(spark, small_tasks):
    df = spark.range(NUM_ROWS).selectExpr("id % 100 AS key", "id AS v")
    assert (
        compute_quantiles(df, ["key"], "v", {"median": 0.5}).count() == 100
        and not small_tasks
    )


def test_large_groups_are_batched_across_passes_when_pivot_limit_is_exceeded(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr(selection, "PASS_PIVOTS", 16)
    df = spark.range(600).selectExpr("nullif(id % 3, 0) AS key", "id AS v")
    assert collect_sorted_rows(compute_quantiles(df, ["key"], "v", {"m": 0.5})) == [
        (None, 200, 298.5),
        (1, 200, 299.5),
        (2, 200, 300.5),
    ]
    assert [*map(len, small_tasks)] == [2, 1]


def test_quantiles_handle_infinite_values(spark):
    df = spark.createDataFrame(
        [(-np.inf,), (5e-324,), (1.0,), (np.inf,), (np.inf,)], "v double"
    )
    actual = compute_quantiles(
        df, [], "v", {"least": 0.0, "low": 0.25, "median": 0.5, "high": 0.9}
    ).first()
    assert actual == (5, -np.inf, 5e-324, 1.0, np.inf)


def test_median_rule_matches_builtin_median_and_other_rules_are_lazy(skewed):
    dated_df = skewed.withColumn("day", expr("date_from_unix_date(int(pmod(n, 3)))"))
    rules = {"v": "median", "n": "count"}
    expected_df = (
        dated_df.dropna(subset="key").groupBy("key", "day").agg(median("v"), count("n"))
    )
    assert_same_rows(
        aggregation.apply_rules(dated_df, ["key", "day"], rules).collect(),
        expected_df.collect(),
    )
    aggregation.apply_rules(
        dated_df.where("raise_error('read') IS NULL"), ["key", "day"], {"n": "count"}
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_range_block_windows_match_builtin_windows(skewed, keys):
    blocked_df = ordering.with_range_blocks(skewed, "n")
    blocked_df = ordering.with_row_index(blocked_df, keys, "n", "position")
    blocked_df = ordering.with_previous_row(blocked_df, keys, "n", ["v"], "previous")
    blocked_df = ordering.with_preceding_max(
        blocked_df, keys, "n", col("v"), "greatest"
    )
    window = Window.partitionBy(*keys).orderBy("n")
    preceding_max = F.max("v").over(window.rowsBetween(Window.unboundedPreceding, -1))
    expected_df = skewed.select(
        "n", row_number().over(window) - 1, lag(struct("v")).over(window), preceding_max
    )
    assert collect_sorted_rows(
        blocked_df, "n", "position", "previous", "greatest"
    ) == collect_sorted_rows(expected_df)


def test_top_n_is_unchanged_above_window_group_limit_threshold(spark, skewed):
    def collect_top_n():
        return collect_sorted_rows(
            ordering.top_n_per_group(skewed, ["key"], [desc("n")], 40, "place")
        )

    expected = collect_top_n()
    with session_setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", 5):
        assert collect_top_n() == expected


def test_group_aggregates_join_to_every_row_without_partition_skew(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_GROUPS", 2)
    aggregates_df = skewed.groupBy("key").agg(
        count("*").alias("size"), F.min("n").alias("first")
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = joins.join_group_aggregates(skewed, aggregates_df, ["key"], "size")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            joins.null_safe_join(skewed, aggregates_df, ["key"])
        )
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < NUM_ROWS / 3
        )
