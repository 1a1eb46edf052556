"""Tests for column expressions, compared with hand-computed values or Python reference implementations."""

import math
from datetime import date, timedelta

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col, lit, struct

from shelfcast.functions import dates, metrics, numeric, text, weather
from shelfcast.functions.json_text import description_entries, parameter_entries

INFINITY = float("inf")


def evaluate(spark, data_type, values, expr_fn):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expr_fn(col("x"))).collect()]


def test_whole_number_accepts_only_plain_integers(spark):
    cases = {
        " 40 ": 40,
        "+7": 7,
        "-0003": -3,
        "0" * 30 + "12": 12,
        "-2147483648": -(2**31),
        "2147483648": None,
        "12.5": None,
        "40 km": None,
        "": None,
        "5\n": None,
        "\t5": None,
        "٤٠": None,
        None: None,
    }
    assert evaluate(spark, "string", cases, text.whole_number) == list(cases.values())


def test_tokens_splits_on_all_unicode_whitespace(spark):
    cases = {
        "a b　c\r\nd\u0085e  e": ["a", "b", "c", "d", "e", "e"],
        "x​y": ["x​y"],
        " ": [],
        None: [],
    }
    assert evaluate(spark, "string", cases, lambda x: text.tokens([x])) == list(
        cases.values()
    )


def test_list_items_parses_all_supported_formats(spark):
    cases = {
        "['May', 'June']": ["May", "June"],
        '("May",)': ["May"],
        "May, June": ["May", "June"],
        " all (the) year ": ["all (the) year"],
        "May;June": ["May;June"],
        "[ ], ''": [],
        "x" + " " * 50_000 + ",y": ["x", "y"],
    }
    assert evaluate(spark, "string", cases, text.list_items) == list(cases.values())


def test_easter_sunday_matches_dateutil(spark):
    years = range(1583, 4100)
    assert evaluate(spark, "int", years, dates.easter_sunday) == [
        easter(year) for year in years
    ]


def test_national_holidays_in_2023_and_2024(spark):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(731)]
    flags = evaluate(spark, "date", [*days, None], dates.is_national_holiday)
    fixed_holidays = [
        "01-01",
        "04-21",
        "05-01",
        "09-07",
        "10-12",
        "11-02",
        "11-15",
        "12-25",
    ]
    expected = {
        f"{year}-{month_day}" for year in (2023, 2024) for month_day in fixed_holidays
    } | {"2023-04-07", "2024-03-29", "2024-11-20"}
    assert {str(day) for day, flag in zip(days, flags) if flag} == expected
    assert flags[-1] is None


def test_date_parts_at_year_boundary(spark):
    part_names = [
        "year",
        "weekofyear",
        "dayofweek",
        "day_name",
        "month_name",
        "is_month_end",
    ]
    days = [date(2024, 12, 30), None]
    actual = evaluate(
        spark, "date", days, lambda x: struct(*dates.date_parts(x, part_names).values())
    )
    assert list(map(tuple, actual)) == [
        (2024, 1, 0, "Monday", "December", False),
        (None,) * 6,
    ]


def test_unknown_date_part_raises(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.date_parts(col("x"), ["year", "fortnight"])


def test_division_by_zero_returns_signed_infinity(spark):
    quotients = evaluate(
        spark,
        "double",
        [3.0, -3.0, 0.0, None],
        lambda x: numeric.divide_or_infinity(x, lit(0.0)),
    )
    assert quotients == [INFINITY, -INFINITY, None, None]


def test_argmin_name_ignores_nulls_and_returns_first_on_tie(spark):
    def argmin_expr(scores):
        return numeric.argmin_name({"z": scores[0], "a": scores[1]})

    assert evaluate(
        spark, "array<double>", [[1.0, 1.0], [None, 2.0], [None, None]], argmin_expr
    ) == ["z", "a", None]


def test_travel_days_rounds_half_to_even(spark):
    assert evaluate(
        spark, "int", [-400, 50, 150, 250, 251, 350, None], weather.travel_days
    ) == [1, 1, 2, 2, 3, 4, None]


def test_forecast_metrics_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(10.0, 13.0), (20.0, 16.0), (0.0, 0.0), (5.0, None)], "y double, p double"
    )
    metric_fns = [
        metrics.pair_count,
        metrics.rmse,
        metrics.mae,
        metrics.bias,
        metrics.smape,
        metrics.inventory_cost,
    ]
    actual = df.agg(*[metric_fn(df.y, df.p) for metric_fn in metric_fns]).first()
    assert list(actual) == pytest.approx(
        [3, math.sqrt(25 / 3), 7 / 3, -1 / 3, (3 / 23 + 4 / 36) / 3, 3 + 3 * 4]
    )


def test_parameter_entries_preserves_json_literals(spark):
    # Synthetic settings, including deliberately malformed ones.
    settings = """{"Fit": {"lags": [1, 7], "rate": 1e-05, "note": " a \\"b\\" \\u00e7", "n": 1, "depth": null},
                   "version": 2, "Quoted": "{\\"x\\": 1}", "Fit": {"n": 1.50, "map": {"a b": [true, "c d"]}},
                   "Modelos": {"rf": {"trees": 10}, "broken": [1]}}"""
    invalid_inputs = [
        None,
        "",
        "[]",
        '{"Fit": {"a": 1}',
        '{"Fit": {}} x',
        "{'Fit': {}}",
        '{"Fit": {"a": NaN}}',
    ]
    entries, empty_result, *invalid_results = evaluate(
        spark, "string", [settings, "{}", *invalid_inputs], parameter_entries
    )
    assert {(section, key): value for section, key, value in entries} == {
        ("Fit", "lags"): "[1,7]",
        ("Fit", "rate"): "1e-05",
        ("Fit", "note"): ' a "b" ç',
        ("Fit", "n"): "1.50",
        ("Fit", "depth"): None,
        ("Fit", "map"): '{"a b":[true,"c d"]}',
        ("Modelos", "model_rf_trees"): "10",
    }
    assert (
        len(entries) == 7
        and empty_result == []
        and invalid_results == [None] * len(invalid_inputs)
    )


def test_description_entries_requires_string_or_null_values(spark):
    actual = evaluate(
        spark,
        "string",
        ['{"a": "x", "b": "", "a": null}', '{"a": "x", "b": 1}'],
        description_entries,
    )
    assert dict(actual[0]) == {"a": None, "b": ""} and actual[1] is None
