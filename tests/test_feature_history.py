"""Tests for the history table bucketed by series: loads, physical plans and point-in-time features."""

import re

import pytest

from shelfcast.errors import ArtifactError, SchemaError
from shelfcast.forecasting.feature_history import (
    build_next_day_features,
    with_point_in_time_features,
)
from shelfcast.operators.lags import replace_with_lags
from shelfcast.sources import files
from shelfcast.sources.series_table import SeriesTable
from tests.helpers import day, physical_plan, collect_sorted_rows


def make_panel_df(spark, *rows):
    return spark.createDataFrame(
        [(series_id, day(n), stock) for series_id, n, stock in rows],
        "unique_id string, ds date, stock double",
    )


def test_loads_are_idempotent_and_append_only(spark, tmp_path, monkeypatch):
    table = SeriesTable(spark, str(tmp_path / "it's here"), buckets=3)
    with pytest.raises(ArtifactError):
        table.read()
    assert table.add(
        "first",
        make_panel_df(
            spark, ("a", 1, 5.0), ("a", 1, 5.0), ("b", 1, 2.0), (None, 1, 0.0)
        ),
    )
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    assert mtimes and not table.add("first", make_panel_df(spark, ("a", 9, 9.0)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_json", lambda *args: 1 / 0)
        table.add("second", make_panel_df(spark, ("stopped", 1, 1.0)))
    with pytest.raises(SchemaError, match="stock"):
        table.add("second", make_panel_df(spark).drop("stock"))

    spark.sql(f"DROP TABLE {table._table()}")
    reopened = SeriesTable(spark, str(tmp_path / "it's here"), buckets=50)
    assert reopened.add("second", make_panel_df(spark, ("a", 1, 4.0), ("a", 2, None)))
    assert collect_sorted_rows(reopened.read()) == [
        ("a", day(1), 4.0),
        ("a", day(2), None),
        ("b", day(1), 2.0),
    ]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    table = SeriesTable(spark, str(tmp_path_factory.mktemp("history")), buckets=4)
    table.add("late days", make_panel_df(spark, ("a", 6, 8.0), ("a", 7, None)))
    table.add("early days", make_panel_df(spark, ("a", 1, 1.0), ("a", 3, 3.0)))
    return table.read()


def test_per_series_operations_do_not_shuffle_history(spark, history):
    for df in (
        replace_with_lags(history, "stock"),
        history.groupBy("unique_id").count(),
    ):
        assert "Exchange" not in physical_plan(
            df
        ) and "Bucketed: true" in physical_plan(df)
    requests_df = spark.createDataFrame([], "product string, booked date")
    features_df = with_point_in_time_features(
        requests_df, history, "product", "booked", build_next_day_features("stock", "s")
    )
    assert not re.search(
        r"hashpartitioning\((unique_id|key)#", physical_plan(features_df)
    )


def test_point_in_time_features_use_only_prior_dates(spark, history):
    requests = [("a", day(n)) for n in (1, 2, 6, 7, 400)] + [("a", None), ("A", day(9))]
    requests_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(requests)],
        "n int, product string, booked date",
    )
    features_df = with_point_in_time_features(
        requests_df,
        history,
        "product",
        "booked",
        build_next_day_features("stock", "s", [1, 2], 2),
    )
    empty_features = (0, None, None, None, None, None)
    expected = [
        empty_features,
        (1, day(1), 1, None, 1, None),
        (2, day(3), 3, 1, 2, None),
        (3, day(6), 8, 3, 4, 2),
    ]
    expected += [(4, day(7), None, 8, 4, 5.5), empty_features, empty_features]
    assert collect_sorted_rows(features_df.drop("product", "booked")) == [
        (n, *row) for n, row in enumerate(expected)
    ]


@pytest.fixture
def corrected(spark, tmp_path):
    table = SeriesTable(spark, str(tmp_path), buckets=2)
    table.add(
        "first",
        make_panel_df(
            spark, ("a", 1, 5.0), ("a", 2, None), ("a", 3, 7.0), ("b", 1, 2.0)
        ),
    )
    table.add(
        "second",
        make_panel_df(
            spark, ("a", 1, 4.0), ("a", 2, 1.0), ("a", 3, 7.0), ("c", 1, None)
        ),
    )
    return table


def test_compaction_preserves_time_travel_and_change_feed(corrected):
    first_snapshot = [
        ("a", day(1), 5.0),
        ("a", day(2), None),
        ("a", day(3), 7.0),
        ("b", day(1), 2.0),
    ]
    expected_changes = [
        ("a", day(1), False, 5.0, 4.0),
        ("a", day(2), False, None, 1.0),
        ("c", day(1), True, None, None),
    ]
    latest_snapshot = collect_sorted_rows(corrected.read())
    for needs_compaction in (True, False):
        assert (
            collect_sorted_rows(corrected.read(as_of="first")) == first_snapshot
            and collect_sorted_rows(corrected.read()) == latest_snapshot
        )
        assert (
            collect_sorted_rows(corrected.changes("first")) == expected_changes
            and collect_sorted_rows(corrected.changes("second")) == []
        )
        assert "Exchange" not in physical_plan(corrected.changes("first"))
        assert corrected.compact() == needs_compaction
    assert list(corrected.loads()) == ["first", "second"]
    (partition,) = set(corrected.loads().values())
    assert (
        len(
            files.list_file_names(
                corrected.spark, f"{corrected.path}/rows/load_attempt={partition}"
            )
        )
        <= 2
    )
    with pytest.raises(ArtifactError, match="no load 'third'"):
        corrected.read(as_of="third")


def test_load_committed_during_compaction_takes_precedence(
    spark, corrected, monkeypatch
):
    original_publish = files.publish_json

    def publish_after_concurrent_load(*args):
        monkeypatch.setattr(files, "publish_json", original_publish)
        SeriesTable(spark, corrected.path).add(
            "third", make_panel_df(spark, ("a", 1, 0.0))
        )
        original_publish(*args)

    monkeypatch.setattr(files, "publish_json", publish_after_concurrent_load)
    assert corrected.compact() and not corrected.add(
        "first", make_panel_df(spark, ("a", 1, 5.0))
    )
    assert collect_sorted_rows(corrected.read().filter("unique_id = 'a'"), "stock") == [
        (0.0,),
        (1.0,),
        (7.0,),
    ]
