"""Test additional jobs against hand-calculated expected results on synthetic data."""

import pytest

from shelfcast.plans.catalog import JOBS
from tests import awkward_tables
from tests.helpers import assert_same_rows, day, collect_sorted_rows
from tests.test_worked_examples import CUTOFF, NAN, table


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, awkward_tables.write(tmp_path, tables)
    )


def test_distinct_entries(run):
    log = table(
        "product_id moq",
        ("a", None),
        ("A", None),
        ("a", None),
        ("", 1),
        (None, 1),
        (None, 1),
    )
    assert collect_sorted_rows(
        run("distinct_entries", inventory_log=log), "entry_id", "copies"
    ) == [(0, 2), (1, 1), (3, 1), (4, 2)]


def test_fill_forward_backward(run):
    rows = [
        ("a", day(1), None, None, 2),
        ("a", day(2), 5, "", None),
        ("a", day(9), None, "x", 8),
    ]
    rows += [("b", day(1), 1, "y", 9), ("c", day(1), None, None, None)]
    panel = table("unique_id ds stock_quantity category shelf_life_days", *rows)
    filled_rows = collect_sorted_rows(
        run("fill_forward_backward", demand_panel=panel).drop("y", "sub_category")
    )
    assert [row[2:] for row in filled_rows] == [
        (5, "", 2),
        (5, "", 2),
        (5, "x", 8),
        (1, "y", 9),
        (None, "unknown", 5),
    ]


def test_sales_history_features(run):
    # Days 32 and 59 are February 1 and 28; days 83 and 90 are March 24 and 31, both Mondays.
    panel = table(
        "unique_id ds y",
        *[("a", day(n), y) for n, y in [(32, 1), (59, 2), (83, 4), (85, 8), (90, 3)]]
    )
    latest_row = collect_sorted_rows(run("sales_history_features", demand_panel=panel))[
        -1
    ]
    assert latest_row == ("a", day(90), 3, None, 4, 2, 12, 3, -5)


def test_trading_calendar(run):
    log = table(
        "received_date sales_volume",
        (day(1), 2),
        (day(1), None),
        (day(4), 5),
        (None, 9),
    )
    assert collect_sorted_rows(run("trading_calendar", inventory_log=log)) == [
        (day(1), "Wednesday", False, "Holiday", 2, 2),
        (day(2), "Thursday", False, "Weekday", 0, 0),
        (day(3), "Friday", False, "Weekday", 0, 0),
        (day(4), "Saturday", True, "Saturday", 1, 5),
    ]


def test_column_profile(run):
    log = table("moq lead_time", (-1, 7), (1, None), (1, None), (7, None), (None, None))
    profile_df = run("column_profile", inventory_log=log).filter(
        "column_name IN ('moq', 'lead_time', 'min_stock')"
    )
    expected = [
        ("moq", 4, 1, -1, 7, 2, 12**0.5, 1),
        ("lead_time", 1, 4, 7, 7, 7, None, 7),
    ]
    assert_same_rows(
        profile_df.collect(), [*expected, ("min_stock", 0, 5, *[None] * 5)]
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("iqr_outliers", [(0, -5, 11), (7, -5, 11)]),
        ("iqr_outliers_by_product", [(0, -3, 9), (6, -3, 9)]),
    ],
)
def test_iqr_outliers(run, name, expected):
    log = table(
        "product_id sales_volume",
        *[("a", y) for y in (-100, 1, 2, 3, 4, 5, 11)],
        ("b", 12),
        (None, 1)
    )
    assert (
        collect_sorted_rows(
            run(name, inventory_log=log), "entry_id", "lower_limit", "upper_limit"
        )
        == expected
    )


def test_target_correlation(run):
    log = table(
        "sales_volume moq lead_time min_stock",
        (1, 6, 1, 5),
        (2, 4, 3, 5),
        (3, 2, 2, 5),
        (None, 9, 9, 9),
    )
    ranked_df = (
        run("target_correlation", inventory_log=log)
        .filter("target = 'sales_volume' AND place <= 3")
        .drop("target")
    )
    assert_same_rows(
        ranked_df.collect(),
        [("moq", 3, -1, 1), ("lead_time", 3, 0.5, 2), ("delivery_lag", 0, None, 3)],
    )


def test_daily_series_report(run):
    log = table(
        "received_date sales_volume",
        (day(1), 7),
        (day(8), 3),
        (day(8), 4),
        (day(15), 7),
    )
    report_df = (
        run("daily_series_report", inventory_log=log)
        .filter("measure = 'sales_volume'")
        .drop("measure")
    )
    daily_totals = {n: 7 * (n % 7 == 1) for n in range(1, 16)}
    full_window_days = range(4, 13)
    expected = [
        (
            day(n),
            y,
            1 if n in full_window_days else None,
            y - 1,
            0 if n in full_window_days else None,
        )
        for n, y in daily_totals.items()
    ]
    assert_same_rows(report_df.collect(), [(*row, -1 / 6) for row in expected])


def test_series_autocorrelation(run):
    panel = table(
        "unique_id ds y",
        *[("a", day(n), y) for n, y in [(1, 1), (2, 3), (3, 2), (4, None), (8, 5)]]
    )
    expected = [
        ("y", 1, 2, -1),
        ("y", 7, 1, None),
        ("stock_quantity", 1, 0, None),
        ("stock_quantity", 7, 0, None),
    ]
    assert_same_rows(
        run("series_autocorrelation", demand_panel=panel).drop("unique_id").collect(),
        expected,
    )


STOCKS = table(
    "product_id received_date stock_quantity min_stock max_stock reorder_point",
    ("crossed", day(1), 5, 8, 2, 5),
    ("over", day(2), 0, 1, 9, 3),
    ("over", day(2), 11, 1, 9, 3),
    ("over", day(1), 0, 1, 9, 3),
    ("safe", day(1), 9, 1, 9, None),
    ("safe", day(2), 99, None, 9, 1),
)


def test_stock_classification(run):
    classified_df = run("stock_classification", inventory_log=STOCKS)
    expected = [
        (0, "Understock", 3, True),
        (2, "Overstock", 2, False),
        (4, "Safe", 0, None),
    ]
    assert (
        collect_sorted_rows(
            classified_df, "entry_id", "stock_class", "units_off", "reorder_due"
        )
        == expected
    )


def test_stock_class_by_category(run):
    assert collect_sorted_rows(
        run("stock_class_by_category", inventory_log=STOCKS)
    ) == [(None, 1, 1, 1, 2, 3)]


def test_demand_by_severity(run):
    rows = [
        ("Severe", "High", 2),
        ("Severe", "High", 3),
        ("Severe", None, None),
        (None, "High", 1),
        (None, None, 4),
    ]
    result_df = run(
        "demand_by_severity",
        inventory_log=table("weather_severity sales_demand sales_volume", *rows),
    )
    expected = [
        ("Severe", "High", 2, 5, 2 / 3, True),
        ("Severe", None, 1, 0, 1 / 3, True),
    ]
    assert_same_rows(
        result_df.collect(),
        [*expected, (None, "High", 1, 1, 0.5, False), (None, None, 1, 4, 0.5, True)],
    )


def test_supplier_delivery_variation(run):
    rows = [
        ("s", 5, 2, 1),
        ("s", 5, 5, 4),
        ("s", 5, 8, None),
        ("s", None, 1, 5),
        ("t", 1, -1, None),
    ]
    log = table("supplier_id lead_time delivery_lag supplier_rating", *rows)
    expected = [("s", 3, 1, 1, 1, 0, 3, -3, 4), ("t", 1, 1, 0, 0, 2, None, 2, None)]
    assert_same_rows(
        run("supplier_delivery_variation", inventory_log=log).collect(), expected
    )


def test_supply_grid(run):
    offers = [
        (1, "a", 250, ["May"]),
        (1, "a", 250, ["May"]),
        (2, "a", 1750, []),
        (3, "b", None, ["January"]),
    ]
    grid_df = run(
        "supply_grid",
        product_offers=table("offer_id product_id distance_km seasonality", *offers),
        weather_days=table(
            "ds weather_severity day_classification", (day(4), "Extreme", "Saturday")
        ),
    )
    expected = [(1, False, 6, 7), (2, True, 21, 21), (3, True, None, None)]
    assert (
        collect_sorted_rows(
            grid_df, "offer_id", "is_in_season", "lead_time_low", "lead_time_high"
        )
        == expected
    )


def test_baseline_forecasts(run):
    panel = table(
        "unique_id ds y",
        ("a", day(1), 4),
        ("a", day(3), None),
        ("a", day(7), 2),
        ("a", day(CUTOFF), 99),
    )
    expected = [
        ("a", day(7 + step), step, 2, seasonal, 2, -1.28, 5.28)
        for step, seasonal in [(1, 4), (2, 2), (3, 0)]
    ]
    assert_same_rows(
        run("baseline_forecasts", demand_panel=panel).filter("step <= 3").collect(),
        expected,
    )


def test_forecast_cost_by_category(run):
    result_df = run(
        "forecast_cost_by_category",
        model_forecasts=table(
            "unique_id ds linear ridge rf xgb", *[("a", day(1), 8, 13, 9, NAN)] * 2
        ),
        demand_panel=table("unique_id ds y", ("a", day(1), 10)),
    )
    expected = [
        ("linear", 1, 0, 2, 6, 6, False),
        ("rf", 1, 0, 1, 3, 3, False),
        ("ridge", 1, 3, 0, 3, 3, True),
    ]
    assert collect_sorted_rows(result_df.drop("category")) == expected
