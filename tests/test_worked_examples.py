"""Check jobs against hand-computed results on synthetic rows with ties, nulls and boundary values."""

import math
from datetime import date

import pytest

from shelfcast.plans.catalog import JOBS
from tests import awkward_tables
from tests.helpers import assert_same_rows, day

NAN = float("nan")

# Day number of the training cutoff, which falls on a Saturday.
CUTOFF = 130


def table(columns, *rows):
    return [
        {"entry_id": entry_id, **dict(zip(columns.split(), row, strict=True))}
        for entry_id, row in enumerate(rows)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](
        spark, awkward_tables.write(tmp_path, tables)
    )


def test_purchase_recommendation(run):
    result = run(
        "purchase_recommendation",
        inventory_log=table(
            "product_id received_date stock_quantity moq delivery_lag",
            ("a", day(1), 50, 2, 4),
            ("a", day(1), 10, None, 4),
            ("a", day(CUTOFF), 999, 999, 9),
            ("even", day(1), 5, 30, None),
            ("lot", day(1), 4.5, 30, None),
        ),
        demand_panel=table(
            "unique_id ds y", *[("a", day(n), 2 * n) for n in (1, 2, 3)]
        ),
        model_forecasts=table(
            "unique_id ds xgb",
            *[
                ("a", day(CUTOFF + n), units)
                for n, units in [(0, 8), (0, 8), (1, -3), (2, NAN), (6, 1), (7, 100)]
            ],
            *[(name, day(CUTOFF), 5) for name in ("even", "lot", "unstocked")],
        ),
    )
    assert_same_rows(
        result.collect(),
        [
            ("a", 10, 2, 9, 6.56, 6),
            ("even", 5, 30, 5, 0, 0),
            ("lot", 4.5, 30, 5, 0, 30),
        ],
    )


def test_reorder_policy_backtest(run):
    history = [
        ("a", day(1), 2, 9),
        ("a", day(2), 2, 3),
        ("a", day(3), -5, -1),
        ("once", day(1), 2, 3),
    ]
    holdout = [
        ("a", day(CUTOFF + n), y, 7 if n else None)
        for n, y in [(0, 5), (1, -1), (3, 3)]
    ]
    result = run(
        "reorder_policy_backtest",
        inventory_log=table(
            "product_id received_date delivery_lag lead_time",
            *[(n, day(1), 2, 1) for n in "aa"],
        ),
        demand_panel=table(
            "unique_id ds y stock_quantity",
            *history,
            *holdout,
            ("once", day(CUTOFF), 1, 1),
        ),
    )
    expected_daily = [
        (0, 5, 2, 0, 4, None),
        (0, 0, 0, 0, 0, 7),
        (4, 0, 0, 4, 0, None),
        (0, 3, 0, 1, 4, 7),
    ]
    assert_same_rows(
        result.collect(),
        [
            ("a", day(CUTOFF + n), 4, 2, *metrics)
            for n, metrics in enumerate(expected_daily)
        ],
    )


def test_inventory_kpis(run):
    july = date(2025, 7, 1)
    rows = [
        ("a", day(1), 50, 10),
        ("a", day(1), 0, 10),
        ("a", day(1), None, 10),
        ("a", day(2), 14, 10),
    ]
    rows += [
        ("a", july, -1, None),
        ("b", july, 10, 10),
        ("c", july, 11, 10),
        ("d", july, 99, None),
        (None, july, 0, 0),
    ]
    result = run(
        "inventory_kpis",
        inventory_log=table("product_id received_date stock_quantity max_stock", *rows),
    )
    assert_same_rows(
        result.collect(),
        [(day(1), None, 2, 0.5, 4, None, None), (july, None, 4, 0.25, 1, 0.5, 0.25)],
    )


def test_expired_stock(run):
    rows = [
        ("a", "x", day(1), 8, 5),
        ("a", "x", day(1), 2, -4),
        (None, "x", day(1), 1, 2),
        ("b", "x", day(1), 9, 7),
    ]
    rows += [("c", None, day(2), 8, 1), ("d", "y", day(10), None, 1)]
    log = table(
        "product_id category received_date shelf_life_days stock_quantity", *rows
    )
    expected = [("x", day(10), 4, 3, 7, 1, 5), (None, day(10), 1, 0, 0, 0, 8)]
    assert_same_rows(run("expired_stock", inventory_log=log).collect(), expected)


def test_stock_health_report(run):
    rows = [
        ("x", "b", 5, 5, 5, 1),
        ("x", "B", 6, 1, 5, 2),
        ("x", None, 6, 7, 5, 9),
        (None, None, 6, None, 5, 4),
    ]
    log = table(
        "category sub_category stock_quantity min_stock max_stock inventory_turnover_rate",
        *rows,
    )
    expected = [
        ("all", None, 4, 1, 1, 1, 1, 1 / 3, 4, 3, "B"),
        ("category", "x", 3, 1, 1, 1, 0, 1 / 3, 4, 2, "B"),
        ("category", None, 1, 0, 0, 0, 1, None, 4, 4, None),
    ]
    assert_same_rows(run("stock_health_report", inventory_log=log).collect(), expected)


def test_safety_stock_levels(run):
    rows = [
        ("a", day(1), 1, 1),
        ("a", day(1), 1, 3),
        ("a", day(3), 4, 5),
        ("b", day(2), None, 2),
    ]
    log = table(
        "product_id received_date sales_volume delivery_lag",
        *rows,
        ("a", day(CUTOFF), 99, 99),
    )
    lead_time_demand_std = math.sqrt(3 * 2**2 + 2**2 * 2**2)
    expected = [
        (
            "a",
            95,
            1.64,
            2,
            2,
            3,
            2,
            lead_time_demand_std,
            1.64 * lead_time_demand_std,
            6 + 1.64 * lead_time_demand_std,
        )
    ]
    expected += [("b", 95, 1.64, 0, 0, 2, None, None, None, None)]
    assert_same_rows(
        run("safety_stock_levels", inventory_log=log)
        .filter("service_level = 95")
        .collect(),
        expected,
    )


def test_best_supplier_per_day(run):
    offers = [
        ("s1", 4, "100"),
        ("s2", 4, " 20 "),
        ("s3", 4, "20"),
        ("s1", 4, "1.5"),
        ("s4", None, "1"),
        (None, 5, "1"),
    ]
    rows = [
        *(("a", day(1), *offer) for offer in offers),
        ("a", day(2), "s1", None, "n/a"),
    ]
    log = table(
        "product_id received_date supplier_id supplier_rating distance_km", *rows
    )
    expected = [
        ("a", day(1), 1, "s2", None, 4, 20, 4),
        ("a", day(2), 6, "s1", None, None, None, 1),
    ]
    assert_same_rows(
        run("best_supplier_per_day", inventory_log=log).collect(), expected
    )


def test_demand_factor_bands(run):
    weather_rows = [
        (day(1), "Very Hot", None, True, "Sunday"),
        (day(2), "Very Cold", "Catastrophic", None, "Weekday"),
    ]
    result = run(
        "demand_factor_bands",
        weather_days=table(
            "ds temperature_classification weather_severity is_holiday day_classification",
            *weather_rows,
        ),
        product_offers=table(
            "offer_id product_id seasonality",
            (1, "a", []),
            (1, "a", []),
            (2, "b", ["january"]),
        ),
    )
    expected = [(day(1), 1, "a", 2.028, 3), (day(1), 2, "b", 1.014, 2.592)]
    assert_same_rows(
        result.collect(),
        [*expected, (day(2), 1, "a", 0.1, 0.448), (day(2), 2, "b", 0.1, 0.252)],
    )


def test_resampled_panel(run):
    rows = [
        ("a", day(5), 2, 7, None),
        ("a", day(1), 1, 9, "x"),
        ("b", day(6), None, None, None),
    ]
    log = table("product_id received_date sales_volume stock_quantity category", *rows)
    expected = [
        ("month", "a", day(1), 2, 3, 7, "x"),
        ("month", "b", day(1), 1, 0, 0, "missing"),
    ]
    expected += [
        ("week", "a", day(-1), 2, 3, 7, "x"),
        ("week", "a", day(6), 0, 0, 7, "x"),
    ]
    expected += [
        ("week", "b", day(-1), 0, 0, 0, "missing"),
        ("week", "b", day(6), 1, 0, 0, "missing"),
    ]
    assert_same_rows(run("resampled_panel", inventory_log=log).collect(), expected)


def test_future_stock_lags(run):
    history = [("a", day(CUTOFF - 14 + n), None if n == 8 else n) for n in range(1, 14)]
    panel = table("unique_id ds stock_quantity", *history, ("a", day(CUTOFF + 1), 21))
    result = run("future_stock_lags", demand_panel=panel).orderBy("ds").take(2)
    expected = [
        ("a", day(CUTOFF), 13, 12, 7, 83 / 12, 4),
        ("a", day(CUTOFF + 1), 21, 13, None, 8, None),
    ]
    assert_same_rows(result, expected)


def test_weekly_decomposition(run):
    rows = [
        ("a", day(1), 7),
        ("a", day(8), 7),
        ("a", day(14), None),
        ("short", day(1), 3),
    ]
    expected = [("short", day(1), 3, None, None, None)]
    for n in range(1, 15):
        y, trend, residual = 7 * (n in (1, 8)), *(
            (1, 0) if 4 <= n <= 11 else (None, None)
        )
        expected.append(("a", day(n), y, trend, y - 1, residual))
    assert_same_rows(
        run(
            "weekly_decomposition", demand_panel=table("unique_id ds y", *rows)
        ).collect(),
        expected,
    )


def test_model_leaderboard(run):
    forecasts = [
        ("a", day(1), 15, 11, 9),
        ("a", day(1), 15, 11, 9),
        ("b", day(1), NAN, 13, 7),
        ("c", day(1), 1, 1, 1),
    ]
    result = run(
        "model_leaderboard",
        model_forecasts=table("unique_id ds linear ridge rf", *forecasts),
        demand_panel=table(
            "unique_id ds y", ("a", day(1), 10), ("b", day(1), 10), ("c", day(1), None)
        ),
    )
    expected = [
        ("rf", 2, 2, math.sqrt(2), 2, 0, 1, True),
        ("ridge", 2, 2, math.sqrt(2), 2, 2, 2, False),
    ]
    expected += [
        ("linear", 1, 5, None, 5, 0, 3, False),
        ("xgb", 0, None, None, None, 0, 4, False),
    ]
    assert_same_rows(result.collect(), expected)


def test_interval_coverage(run):
    intervals = {1: (0, 1), 2: (5, 9), 3: (6, 8), 4: (NAN, 9), 7: (1, 4), 8: (0, 5)}
    result = run(
        "interval_coverage",
        model_forecasts=table(
            "unique_id ds rf_lo_90 rf_hi_90",
            *[("a", day(n), *bounds) for n, bounds in intervals.items()],
        ),
        demand_panel=table("unique_id ds y", *[("a", day(n), 5) for n in range(2, 9)]),
    )
    assert_same_rows(
        result.collect(), [("rf", 1, 3, 1, 1, 1 / 3, 3), ("rf", 2, 1, 0, 0, 1, 5)]
    )


def test_forecast_drift(run):
    result = run(
        "forecast_drift",
        model_forecasts=table(
            "unique_id ds linear ridge rf",
            *[("a", day(n), 12, 7, 10) for n in (3, 4, 5, 6)],
        ),
        demand_panel=table(
            "unique_id ds y", *[("a", day(n), 10) for n in (3, 4, 5, 6)]
        ),
        backtest_forecasts=table(
            "unique_id ds cutoff y linear ridge rf", ("a", day(1), day(0), 4, 5, 3, NAN)
        ),
    )
    expected = [
        ("a", "linear", day(-1), 3, 2, 2, 1, False),
        ("a", "linear", day(6), 1, 2, 2, 1, False),
    ]
    expected += [
        ("a", "ridge", day(-1), 3, 3, -3, 1, True),
        ("a", "ridge", day(6), 1, 3, -3, 1, False),
    ]
    expected += [
        ("a", "rf", day(-1), 3, 0, 0, None, None),
        ("a", "rf", day(6), 1, 0, 0, None, None),
    ]
    assert_same_rows(result.collect(), expected)
