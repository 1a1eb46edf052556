"""Check that streaming results are independent of micro-batch boundaries, session time zone and restarts."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, quarter, year

from shelfcast.plans import get_expected_sql
from shelfcast.plans.live import queries
from shelfcast.session import session_setting
from shelfcast.sources.tables import DEMAND_PANEL, INVENTORY_LOG, MODEL_FORECASTS
from shelfcast.streaming.accuracy import ForecastAccuracyStream
from shelfcast.streaming.backfill import backfill
from shelfcast.streaming.indicators import DailyIndicatorStream
from shelfcast.streaming.sales import DailySalesStream, DailySalesTable
from shelfcast.streaming.stock import CurrentStockStream, ReorderAlertStream
from tests.helpers import (
    assert_matches_sql,
    day,
    collect_sorted_rows,
    fail_on_second_batch,
)


@pytest.mark.parametrize(
    ("kind", "query", "after_merging"),
    [
        (DailySalesStream, queries.stream_daily_sales, True),
        (CurrentStockStream, queries.stream_current_stock, False),
        (ReorderAlertStream, queries.stream_reorder_alerts, False),
        (ReorderAlertStream, queries.stream_reorder_alerts, True),
    ],
)
def test_failed_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, kind, query, after_merging
):
    job = fail_on_second_batch(kind(spark, str(tmp_path)), after_merging)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        backfill(job, kind.source.read(spark, awkward_dir), batches=4)
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), awkward_dir, get_expected_sql(query)
    )


@pytest.mark.parametrize(
    "query", [queries.stream_daily_sales, queries.stream_current_stock]
)
def test_handles_out_of_order_records(spark, awkward_dir, tmp_path, query):
    log_df = INVENTORY_LOG.read(spark, awkward_dir)
    input_dir = str(tmp_path / "inbox")
    for bucket in range(2):
        log_df.filter(pmod(F.hash("entry_id"), lit(2)) == bucket).write.mode(
            "append"
        ).parquet(input_dir)
        result_df = query(spark, awkward_dir, str(tmp_path / "job"), input_dir)
    assert_matches_sql(result_df, awkward_dir, get_expected_sql(query))


def test_stream_continues_from_input_dir_after_backfill(spark, awkward_dir, tmp_path):
    log_df = INVENTORY_LOG.read(spark, awkward_dir)
    job_dir = str(tmp_path / "job")
    input_dir = str(tmp_path / "inbox")
    is_historical = year("loaded_at") == 2024
    backfill(
        ReorderAlertStream(spark, job_dir), log_df.filter(is_historical), batches=1
    )
    log_df.filter(~is_historical).write.parquet(input_dir)
    alerts_df = queries.stream_reorder_alerts(spark, awkward_dir, job_dir, input_dir)
    assert_matches_sql(
        alerts_df, awkward_dir, get_expected_sql(queries.stream_reorder_alerts)
    )


def test_handles_same_day_actuals_split_across_batches(spark, awkward_dir, tmp_path):
    panel_df = DEMAND_PANEL.read(spark, awkward_dir)
    input_dir = str(tmp_path / "inbox")
    job = ForecastAccuracyStream(
        spark, str(tmp_path / "job"), MODEL_FORECASTS.read(spark, awkward_dir)
    )
    for is_first_batch in (True, False):
        panel_df.filter((col("unique_id") < "c") == is_first_batch).write.mode(
            "append"
        ).parquet(input_dir)
        job.catch_up(input_dir)
    assert_matches_sql(
        job.result(), awkward_dir, get_expected_sql(queries.stream_forecast_accuracy)
    )


def test_watermark_closes_daily_window_one_day_after_end_in_any_time_zone(
    spark, tmp_path
):
    job = DailyIndicatorStream(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")

    def process_events(*event_times):
        rows = [(event_time, "Dairy", 2.0, 0.0, -3) for event_time in event_times]
        spark.createDataFrame(rows, job.source.schema).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        query = job.start(job.source.stream(spark, input_dir))
        query.awaitTermination()
        return (
            collect_sorted_rows(job.result()),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    with session_setting(spark, "spark.sql.session.timeZone", "America/Sao_Paulo"):
        assert process_events(
            datetime(2025, 1, 1),
            datetime(2025, 1, 1, 23, 59),
            datetime(2025, 1, 2, 23, 59, 59),
        ) == ([], 2)
        assert process_events(datetime(2025, 1, 3)) == (
            [(day(1), "Dairy", 2, 4.0, 1.0, 6.0)],
            2,
        )


def test_upserts_are_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    log_df = INVENTORY_LOG.read(spark, awkward_dir)
    table = DailySalesTable(spark, str(tmp_path))
    log_2025_df = log_df.filter(year("loaded_at") == 2025)
    assert table.apply_quarters(log_2025_df) == [
        date(2025, month, 1) for month in (1, 4, 7)
    ]
    assert table.apply_quarters(log_df) == [date(2024, 10, 1)]
    assert table.apply_quarters(log_df) == []
    assert_matches_sql(
        table.result(), awkward_dir, get_expected_sql(queries.daily_sales_upsert)
    )


def test_incremental_load_adds_only_new_records(spark, awkward_dir, tmp_path):
    log_df = INVENTORY_LOG.read(spark, awkward_dir).filter(quarter("loaded_at") == 2)
    incremental_table, rebuilt_table = (
        DailySalesTable(spark, str(tmp_path / name)) for name in ("grown", "rebuilt")
    )
    assert (
        incremental_table.apply_quarters(log_df.filter(F.month("loaded_at") == 4))
        == incremental_table.apply_quarters(log_df)
        == [date(2025, 4, 1)]
    )
    assert [rebuilt_table.apply_load("everything", log_df) for _ in range(2)] == [
        True,
        False,
    ]
    assert collect_sorted_rows(
        incremental_table.result().drop("load_count")
    ) == collect_sorted_rows(rebuilt_table.result().drop("load_count"))
