"""Tests for streaming forecast refresh: correctness across batches and restarts, and bucket pruning."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.forecasting.autoregression import Autoregression
from shelfcast.plans.live.queries import stream_model_rollover
from shelfcast.streaming.forecasts import ForecastStream, iter_model_versions
from tests.helpers import (
    assert_same_rows,
    day,
    write_input_batch,
    collect_sorted_rows,
    run_sql,
)

MODEL = Autoregression([1, 3], 1.0, [0.5, 0.25])
LONGER_LAG_MODEL = Autoregression([2, 5], 0.0, [1.0, -0.5])

SALES = [
    (series_id, day(n), float(n * ord(series_id)))
    for series_id in "abcdef"
    for n in range(1, 9)
]


def reference_forecasts(sales, model=MODEL, horizon=2):
    for series_id in {series_id for series_id, _, _ in sales}:
        history = sorted(
            (ds, y or 0.0) for unique_id, ds, y in sales if unique_id == series_id
        )
        values, last_date = [0.0] * max(model.lags) + [y for _, y in history], history[
            -1
        ][0]
        for step in range(1, horizon + 1):
            values.append(
                model.intercept
                + sum(w * values[-lag] for lag, w in zip(model.lags, model.weights))
            )
            yield series_id, last_date + timedelta(days=step), step, last_date, len(
                history
            ), values[-1]


def read_stored_forecasts(base_dir):
    return [
        row.values()
        for path in base_dir.glob("forecasts/*/*.parquet")
        for row in _read_parquet_rows(path)
    ]


def _read_parquet_rows(path):
    return pq.ParquetFile(path).read().to_pylist()


def test_stored_forecasts_match_reference_after_every_batch(spark, tmp_path):
    sales, input_dir = [], str(tmp_path / "inbox")
    for day_number, series_ids in [
        (2, "abc"),
        (5, "ab"),
        (6, "ad"),
        (4, "ab"),
        (1, "a"),
    ]:
        batch = [
            (
                series_id,
                day(day_number),
                None if series_id == "d" else float(day_number * ord(series_id)),
            )
            for series_id in series_ids
        ]
        sales += batch
        job = ForecastStream(spark, str(tmp_path), MODEL, horizon=2, buckets=day_number)
        write_input_batch(spark, batch, job.source.schema, input_dir)
        if day_number == 6:
            job.publish = lambda buckets: 1 / 0
            with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
                job.catch_up(input_dir)
            job = ForecastStream(spark, str(tmp_path), MODEL, horizon=2)
        job.catch_up(input_dir)
        assert_same_rows(read_stored_forecasts(tmp_path), reference_forecasts(sales))


def test_batch_reads_and_overwrites_only_affected_buckets(spark, tmp_path):
    job = ForecastStream(spark, str(tmp_path), MODEL, horizon=2, buckets=8)
    sales = [(f"p{n}", day(1), float(n)) for n in range(200)]
    job.process(spark.createDataFrame(sales, job.source.schema), 0)
    files_before = set(tmp_path.glob("forecasts/*/*.parquet"))
    original_with_sales = job._with_sales
    files_read = []
    job._with_sales = lambda state_df, batch_df: files_read.extend(
        state_df.inputFiles()
    ) or original_with_sales(state_df, batch_df)
    job.process(spark.createDataFrame([("p7", day(2), 3.0)], job.source.schema), 1)
    assert (
        len(files_read) == 1
        and len(files_before) == 8
        and sum(path.exists() for path in files_before) == 7
    )
    assert_same_rows(
        read_stored_forecasts(tmp_path),
        reference_forecasts([*sales, ("p7", day(2), 3.0)]),
    )


@pytest.fixture
def inbox(spark, tmp_path):
    """Return the input directory of a stream that has already processed `SALES` with `MODEL`."""
    job = ForecastStream(spark, str(tmp_path), MODEL, horizon=2, buckets=4, kept_rows=5)
    input_dir = f"{tmp_path}/inbox"
    write_input_batch(spark, SALES, job.source.schema, input_dir)
    job.catch_up(input_dir)
    return input_dir


def test_restart_with_new_model_also_refreshes_series_without_new_data(
    spark, tmp_path, inbox
):
    job = ForecastStream(spark, str(tmp_path), LONGER_LAG_MODEL, horizon=3)
    sales = [*SALES, ("a", day(9), 1.0)]
    assert set(collect_sorted_rows(job.revisions(), "yhat_before", "revision")) == {
        (None, None)
    }
    write_input_batch(spark, sales[-1:], job.source.schema, inbox)
    job.catch_up(inbox)
    assert_same_rows(
        read_stored_forecasts(tmp_path), reference_forecasts(sales, LONGER_LAG_MODEL, 3)
    )
    old_forecasts = [
        (series_id, step, yhat if step < 3 else None)
        for series_id, _, step, *_, yhat in reference_forecasts(sales, MODEL, 3)
    ]
    assert_same_rows(
        collect_sorted_rows(job.revisions(), "unique_id", "step", "yhat_before"),
        old_forecasts,
    )
    assert not job.roll_over()


def test_rollback_after_partial_rollover_restores_all_forecasts(spark, tmp_path, inbox):
    job = ForecastStream(spark, str(tmp_path), LONGER_LAG_MODEL, horizon=3)
    original_publish = job.publish
    bucket_subset = job.state.partitions_of(
        spark.createDataFrame(SALES[:1], job.source.schema)
    )
    job.publish = lambda: original_publish(bucket_subset) or 1 / 0
    with pytest.raises(ZeroDivisionError):
        job.catch_up(inbox)
    assert len(read_stored_forecasts(tmp_path)) > 12
    ForecastStream(spark, str(tmp_path), MODEL, horizon=2).catch_up(inbox)
    assert_same_rows(read_stored_forecasts(tmp_path), reference_forecasts(SALES))


def test_model_with_lookback_exceeding_state_retention_is_rejected(
    spark, tmp_path, inbox
):
    shutil.copytree(tmp_path / "state", tmp_path / "state alone" / "state")
    for base_dir in (tmp_path, tmp_path / "state alone"):
        with pytest.raises(ValueError, match="looks back 6 rows.* keeps 5"):
            ForecastStream(
                spark, str(base_dir), Autoregression([6], 0.0, [1.0]), kept_rows=100
            )


def test_rollover_job_matches_reference_and_is_idempotent(spark, small_dir, tmp_path):
    first_run = stream_model_rollover(
        spark, small_dir, str(tmp_path), buckets=2
    ).collect()
    assert_same_rows(
        stream_model_rollover(spark, small_dir, str(tmp_path)).collect(), first_run
    )
    sales = [
        tuple(row.values())
        for row in run_sql(
            small_dir, "SELECT unique_id, ds, y FROM demand_panel"
        ).to_pylist()
    ]
    new_forecasts, old_forecasts = (
        sorted(reference_forecasts(sales, version.model, 7))
        for version in iter_model_versions(spark, str(tmp_path))
    )
    assert_same_rows(read_stored_forecasts(tmp_path), new_forecasts, 1e-6)
    assert_same_rows(
        first_run,
        [
            (*new_row, old_row[-1], new_row[-1] - old_row[-1])
            for new_row, old_row in zip(new_forecasts, old_forecasts)
        ],
        1e-6,
    )
