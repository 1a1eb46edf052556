"""Test panel regularization, aggregation and lag features against hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour

from shelfcast.errors import SchemaError
from shelfcast.operators import lags, panel
from shelfcast.operators.aggregation import apply_rules
from shelfcast.operators.columns import model_ready
from shelfcast.operators.seasons import explode_season_months, with_season_flag
from tests.helpers import day, collect_sorted_rows


@pytest.fixture
def bookings(spark):
    rows = [
        (1, "a", day(1), 1.0, "x", 9, None),
        (2, "a", day(1), 2.0, None, 5, day(1)),
        (3, "a", day(6), None, "", None, None),
        (4, "b", day(3), 4.0, "y", 1, None),
        (5, "b", day(4), 1.0, None, 7, None),
        (6, None, day(20), 8.0, "z", 2, None),
    ]
    return spark.createDataFrame(
        rows,
        "n int, id string, d date, sold double, tag string, size int, ordered date",
    )


def test_regularize_aggregates_forward_fills_and_imputes(bookings):
    epoch = date(1970, 1, 1)
    assert collect_sorted_rows(
        panel.regularize(bookings, "id", "d", "sold", order=["n"])
    ) == [
        ("a", day(1), 2, 3.0, "x", 5, day(1)),
        *[("a", day(n), 0, 0.0, "x", 5, day(1)) for n in range(2, 6)],
        ("a", day(6), 1, 0.0, "", 5, day(1)),
        ("b", day(1), 0, 0.0, "missing", 7, epoch),
        ("b", day(2), 0, 0.0, "missing", 7, epoch),
        ("b", day(3), 1, 4.0, "y", 1, epoch),
        ("b", day(4), 1, 1.0, "y", 7, epoch),
        ("b", day(5), 0, 0.0, "y", 7, epoch),
        ("b", day(6), 0, 0.0, "y", 7, epoch),
    ]


def test_regularize_keeps_known_series_without_rows(spark, bookings):
    known_df = spark.createDataFrame([("b",), ("silent",), ("b",)], "id string")
    panel_df = panel.regularize(
        bookings, "id", "d", "sold", order=["n"], known=known_df
    )
    totals_df = panel_df.groupBy("id").agg(count("*"), F.sum("sold"), F.max("size"))
    assert collect_sorted_rows(totals_df) == [
        ("b", 6, 5.0, 7),
        ("silent", 6, 0.0, None),
    ]


def test_hourly_panel(spark):
    timestamps = [
        datetime(2025, 3, 9, 1, 50),
        datetime(2025, 3, 9, 1, 10),
        datetime(2025, 3, 9, 3, 5),
    ]
    df = spark.createDataFrame(
        [(n, "a", timestamp, 1.0, str(n)) for n, timestamp in enumerate(timestamps)],
        "n int, id string, at timestamp_ntz, sold double, tag string",
    )
    hourly_df = panel.regularize(df, "id", "at", "sold", order=["n"], frequency="hour")
    assert collect_sorted_rows(hourly_df, hour("at"), "sold", "tag") == [
        (1, 2.0, "0"),
        (2, 0.0, "0"),
        (3, 1.0, "2"),
    ]


def test_forecast_panel_deduplicates_rows(bookings):
    def collect_panel(df):
        return collect_sorted_rows(
            panel.forecast_panel(df, "id", "d", "sold", {"size": "max"})
        )

    assert collect_panel(bookings.union(bookings)) == collect_panel(bookings)


def test_schema_error_reports_missing_columns(bookings):
    with pytest.raises(SchemaError, match="when"):
        panel.regularize(bookings, "id", "when", "sold", order=["n"])
    with pytest.raises(SchemaError, match="price"):
        panel.forecast_panel(bookings, "id", "d", "sold", {"price": "mean"})


def test_rejects_invalid_aggregation_rules(bookings):
    with pytest.raises(ValueError, match="mode"):
        apply_rules(bookings, ["id"], {"sold": "mode"})
    with pytest.raises(ValueError, match="order"):
        apply_rules(bookings, ["id"], {"sold": "last"})


def test_prepare_model_input_selects_columns_by_type(bookings):
    model_input_df = model_ready(
        bookings.withColumn("flag", col("sold") > 3), drop=["n", "absent"]
    )
    assert model_input_df.dtypes == [
        ("d", "date"),
        ("sold", "double"),
        ("size", "int"),
        ("ordered", "date"),
        ("flag", "int"),
    ]
    assert (day(6), 0.0, 0, None, 0) in collect_sorted_rows(model_input_df)


def test_slot_lags_skip_dates_without_that_slot(spark):
    rows = [
        (10, day(1), 1.0),
        (20, day(1), 2.0),
        (15, day(2), 3.0),
        (40, day(3), 5.0),
        (30, day(3), 4.0),
    ]
    lagged_df = lags.with_slot_lags(
        spark.createDataFrame(rows, "n long, d date, v double"),
        "d",
        "v",
        "n",
        1,
        fill=-1,
    )
    assert collect_sorted_rows(lagged_df, "v", "slot", "v_lag_1") == [
        (1, 0, -1),
        (2, 1, -1),
        (3, 0, 1),
        (4, 0, 3),
        (5, 1, 2),
    ]


def test_rolling_stats_with_min_periods_and_fill_value(bookings):
    rolling_df = lags.with_rolling_daily_stats(
        bookings, "d", "sold", [2], min_periods=1, fill=-1
    )
    assert collect_sorted_rows(rolling_df, "n", "sold_sum_2d") == [
        (1, 1.5),
        (2, 1.5),
        (3, 1.0),
        (4, 5.5),
        (5, 5.0),
        (6, 8.0),
    ]
    assert collect_sorted_rows(
        rolling_df.filter("n = 3"), "daily_sold", "sold_std_2d"
    ) == [(-1, -1)]


def test_season_table_accepts_array_column(spark):
    rows = [("a", [" May", None, "June"]), ("b", [])]
    seasons_df = spark.createDataFrame(
        rows, "unique_id string, seasonality array<string>"
    )
    assert collect_sorted_rows(explode_season_months(seasons_df)) == [
        ("a", "June"),
        ("a", "May"),
    ]
    days_df = spark.createDataFrame(
        [("a", date(2025, 5, 1)), ("a", day(1)), ("b", day(1))],
        "unique_id string, ds date",
    )
    assert [
        row[2] for row in collect_sorted_rows(with_season_flag(days_df, seasons_df))
    ] == [False, True, False]
    assert [
        row[2]
        for row in collect_sorted_rows(
            with_season_flag(days_df, seasons_df, unlisted=True)
        )
    ] == [False, True, True]


@pytest.mark.parametrize("schema", ["product_id string", "seasonality string"])
def test_rejects_season_table_with_missing_columns(spark, schema):
    with pytest.raises(SchemaError):
        explode_season_months(spark.createDataFrame([], schema))
