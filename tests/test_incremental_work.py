"""Incremental loads and micro-batches process only their own rows, and jobs that persist output can be rerun."""

import os
import re
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from shelfcast.encoders.model_input import ModelInputEncoder
from shelfcast.forecasting.autoregression import Autoregression
from shelfcast.forecasting.run_store import RunStore
from shelfcast.functions import json_text
from shelfcast.plans import get_expected_sql
from shelfcast.plans.catalog import JOBS
from shelfcast.plans.live.queries import INITIAL_RUN_ID
from shelfcast.sources.tables import DEMAND_PANEL
from shelfcast.streaming.job import STREAM_SOURCE
from shelfcast.streaming.sales import DailySalesTable
from shelfcast.streaming.stock import CurrentStockStream, ReorderAlertStream
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    read_pandas,
    collect_sorted_rows,
)


def count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_incremental_load_scans_only_pending_row_groups(spark, tmp_path, monkeypatch):
    entry = {
        "product_id": "a",
        "received_date": day(1),
        "sales_volume": 1.0,
        "stock_quantity": 2.0,
    }
    entries = [
        {"entry_id": n, "loaded_at": datetime(2025, 1 + n // 100, 1), **entry}
        for n in range(900)
    ]
    pq.write_table(
        pa.Table.from_pylist(entries), tmp_path / "log.parquet", row_group_size=50
    )
    log_df = spark.read.parquet(str(tmp_path / "log.parquet"))
    sales = DailySalesTable(spark, str(tmp_path / "table"))
    original_merge, merged_dfs = sales.table.merge, []

    def merge_spy(df, *args, **kwargs):
        merged_dfs.append(df)
        return original_merge(df, *args, **kwargs)

    monkeypatch.setattr(sales.table, "merge", merge_spy)
    assert (
        len(sales.apply_quarters(log_df)) == 3 and sales.result().first().entries == 900
    )
    assert [count_scanned_rows(df) for df in merged_dfs[:3]] == [300] * 3
    assert count_scanned_rows(sales.pending(log_df)) == 0


def test_small_batch_writes_only_delta_rows_until_compaction(spark, tmp_path):
    job = CurrentStockStream(spark, str(tmp_path))
    job.table.compact_after, storage_counts = 2, []
    for batch_id, size in enumerate([500, 1, 1]):
        rows = [
            (f"p{n}", batch_id, day(1), float(batch_id), 1, "s") for n in range(size)
        ]
        job.process(spark.createDataFrame(rows, job.source.schema), batch_id)
        storage_counts.append(
            (job.table.deltas().count(), len(job.table.superseded_folders()))
        )
        assert collect_sorted_rows(
            job.result().where("product_id = 'p0'"), "stock_quantity", "entries"
        ) == [(batch_id, batch_id + 1)]
    assert storage_counts == [(500, 0), (501, 0), (500, 2)]


@pytest.mark.parametrize("name", ["stream_reorder_alerts", "stream_inventory_kpis"])
def test_file_backlog_is_processed_in_ordered_batches(
    spark, awkward_dir, tmp_path, name
):
    log_table = pq.read_table(f"{awkward_dir}/inventory_log.parquet").sort_by(
        "entry_id"
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_index, row_indices in enumerate(
        np.array_split(np.arange(len(log_table)), 6)
    ):
        pq.write_table(
            log_table.take(row_indices), input_dir / f"{9 - file_index}.parquet"
        )
        os.utime(
            input_dir / f"{9 - file_index}.parquet",
            (1000 + file_index, 1000 + file_index),
        )
    result_df = JOBS[name](
        spark, awkward_dir, str(tmp_path / "job"), str(input_dir), files_per_batch=2
    )
    assert_matches_sql(result_df, awkward_dir, get_expected_sql(JOBS[name]))
    if name == "stream_reorder_alerts":
        assert ReorderAlertStream(spark, str(tmp_path / "job")).table.applied() == {
            STREAM_SOURCE: 2
        }


def test_streamed_forecasts_do_not_depend_on_arrival_order(
    spark, awkward_dir, tmp_path
):
    panel_df = DEMAND_PANEL.read(spark, awkward_dir)
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    for bucket in range(2):
        panel_df.where(pmod(F.hash("ds"), lit(2)) == bucket).write.mode(
            "append"
        ).parquet(input_dir)
        out_of_order_df = JOBS["stream_forecast_refresh"](
            spark, awkward_dir, job_dir, input_dir
        )
    model = RunStore(spark, f"{job_dir}/models").load(INITIAL_RUN_ID, Autoregression)
    expected = []
    for series_id, rows in (
        read_pandas(awkward_dir, "demand_panel").sort_values("ds").groupby("unique_id")
    ):
        values = [0.0] * 7 + list(rows.y.fillna(0))
        last_date = rows.ds.max()
        for step in range(1, 8):
            values.append(
                model.intercept + float(np.dot(model.weights, values[:-8:-1]))
            )
            expected.append(
                (
                    series_id,
                    last_date + timedelta(days=step),
                    step,
                    last_date,
                    len(rows),
                    values[-1],
                )
            )
    assert_same_rows(out_of_order_df.collect(), expected)
    assert_same_rows(
        JOBS["stream_forecast_refresh"](spark, awkward_dir).collect(), expected
    )


@pytest.mark.parametrize("name", ["model_input", "ordinal_power"])
def test_each_encoding_run_registers_new_version(spark, awkward_dir, tmp_path, name):
    assert_same_rows(
        *(
            JOBS[f"{name}_encoding"](spark, awkward_dir, str(tmp_path)).collect()
            for _ in range(2)
        )
    )
    store = RunStore(spark, str(tmp_path))
    assert (
        store.registered_run(name, 1)
        != store.registered_run(name, 2)
        == store.registered_run(name)
    )


def test_feature_names_support_high_cardinality_columns(spark):
    encoding = ModelInputEncoder(["kind"]).fit(
        spark.range(12_000).selectExpr("format_string('%05d', id) AS kind")
    )
    assert collect_sorted_rows(encoding.feature_names()) == [
        (n, f"kind_{n:05d}") for n in range(12_000)
    ]


def test_delivery_plan_is_persisted_with_daily_stats(spark, awkward_dir):
    plan_df = JOBS["delivery_plan"](spark, awkward_dir)
    stats_df = spark.read.parquet(
        plan_df.inputFiles()[0].rsplit("/", 2)[0] + "/daily_stats"
    )
    assert collect_sorted_rows(stats_df) == collect_sorted_rows(
        JOBS["delivery_daily_stats"](spark, awkward_dir)
    )


def test_jvm_parser_matches_python_parser_for_typical_settings(spark, monkeypatch):
    # Synthetic settings.
    json_strings = [
        r'{"S": {"a": ["x\/y", 1.0], "b\n": "é\\", "c": {}, "d": "null", "a": [ "x\/y" , 2 ]}, "T": ["u", "v"]}',
        '{"Modelos": {"a_b": {"c": 1}, "a": {"b_c": 2E+3}, "n": null}, "": {"": "{\\"k\\":1},"}}',
    ]
    expected = [set(json_text._parameters(text)) for text in json_strings]
    monkeypatch.setattr(json_text, "_parameters", lambda text: None)
    df = spark.createDataFrame([(text,) for text in json_strings], "text string")
    assert [
        set(row[0])
        for row in df.select(json_text.parameter_entries(col("text"))).collect()
    ] == expected
    assert ("S", "a", r'["x\/y",2]') in expected[0] and (
        "Modelos",
        "model_a_b_c",
        "2E+3",
    ) in expected[1]
