"""Test purchase schedules against hand-computed values and end to end."""

from shelfcast.forecasting.run_store import RunStore
from shelfcast.operators.purchasing import (
    read_orders,
    schedule_orders,
    get_supply_terms,
    write_orders,
)
from shelfcast.plans.inventory.queries import purchase_schedule
from shelfcast.settings import TRAINING_CUTOFF
from tests.helpers import day, physical_plan, read_pandas, collect_sorted_rows

OFFER_SCHEMA = "offer_id long, product_id string, supplier_id string, supplier_rating double, distance_km int, min_stock int"


def test_orders_maintain_minimum_stock_after_lead_time(spark, tmp_path):
    offers = [
        (1, "a", "far", 5.0, None, 0),
        (2, "a", "unrated", None, 1, 0),
        (4, "a", "twin", 4.0, 250, 9),
    ]
    offers += [
        (3, "a", "best", 4.0, 250, 2),
        (5, "b", "only", None, 0, None),
        (6, "unstocked", "only", 1.0, 1, 1),
    ]
    demand = {
        "a": [3.0, 3.0, 0.5, 0.5, -1.0],
        "b": [1.0, 0.25],
        "unstocked": [1.0],
        "unoffered": [1.0],
    }
    forecasts = [
        (product_id, day(10 + n), units)
        for product_id, daily_units in demand.items()
        for n, units in enumerate(daily_units)
    ]
    stock = [("a", 4.0), ("b", -2.0), ("unstocked", None), ("unoffered", 1.0)]
    schedule_df = schedule_orders(
        spark.createDataFrame(forecasts, "unique_id string, ds date, yhat double"),
        spark.createDataFrame(stock, "unique_id string, stock_quantity double"),
        get_supply_terms(spark.createDataFrame(offers, OFFER_SCHEMA)),
    )
    assert collect_sorted_rows(schedule_df) == [
        ("a", day(10), 3, "best", 2, None, 3, 0, 1),
        ("a", day(11), 3, "best", 2, None, 3, 0, 0),
        ("a", day(12), 3, "best", 2, day(10), 0.5, 3, 2.5),
        ("a", day(13), 3, "best", 2, day(11), 0.5, 0, 2),
        ("a", day(14), 3, "best", 2, day(12), 0, 0, 2),
        ("b", day(10), 5, "only", 1, None, 1, 0, 0),
        ("b", day(11), 5, "only", 1, day(10), 0.25, 1, 0.75),
    ]
    orders_path = str(tmp_path / "orders")
    write_orders(schedule_df, orders_path)
    orders_df = read_orders(spark, orders_path, "best", day(10))
    assert collect_sorted_rows(orders_df) == [("best", "a", 3, day(12), 3, day(10))]
    assert "PartitionFilters: [isnotnull(order_date" in physical_plan(orders_df)
    write_orders(schedule_df.where("unique_id = 'b'"), orders_path)
    assert collect_sorted_rows(read_orders(spark, orders_path), "product_id") == [
        ("b",)
    ]


def test_purchase_schedule_beats_naive_baseline_and_persists_run(
    spark, medium_dir, tmp_path
):
    schedule = purchase_schedule(spark, medium_dir, str(tmp_path)).toPandas()
    panel = read_pandas(medium_dir, "demand_panel")
    assert (
        set(schedule.groupby("unique_id").size()) == {28}
        and schedule.ds.min() == TRAINING_CUTOFF
    )
    last_values = (
        panel[panel.ds < TRAINING_CUTOFF]
        .sort_values("ds")
        .fillna({"y": 0})
        .groupby("unique_id")
        .y.last()
    )
    holdout = schedule.merge(panel).dropna(subset="y")
    assert (holdout.yhat - holdout.y).abs().mean() < 0.9 * (
        holdout.unique_id.map(last_values) - holdout.y
    ).abs().mean()
    store, (run_dir,) = RunStore(spark, str(tmp_path)), (tmp_path / "runs").iterdir()
    assert store.is_saved(run_dir.name) and store.forecast(run_dir.name).count() >= len(
        schedule
    )
    assert (
        read_orders(spark, f"{tmp_path}/orders").count()
        == (schedule.arriving_units > 0).sum()
    )
