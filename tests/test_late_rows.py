"""Late rows are counted or quarantined, and forecasts are joined to actuals regardless of arrival order."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans import get_expected_sql
from shelfcast.plans.live import queries
from shelfcast.streaming.backfill import backfill
from shelfcast.streaming.closing import DayClosingStream, evaluate_closing_delays
from shelfcast.streaming.indicators import DailyIndicatorStream
from shelfcast.streaming.matching import ForecastMatchingStream
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    write_input_batch,
    collect_sorted_rows,
    fail_on_second_batch,
)


def test_rows_behind_watermark_are_counted_per_batch_across_restarts(spark, tmp_path):
    for days in ([1, 2, 4], [1, 1, 1, 2, 3, 4], [2]):
        job = DailyIndicatorStream(spark, str(tmp_path / "job"), state_partitions=1)
        input_dir = str(tmp_path / "inbox")
        write_input_batch(
            spark,
            [(datetime(2025, 1, n), "Dairy", 2.0, 0.0, 3) for n in days],
            job.source.schema,
            input_dir,
        )
        job.catch_up(input_dir)
    assert collect_sorted_rows(job.result(), "load_day", "entries") == [
        (day(1), 1),
        (day(2), 1),
    ]
    batch_metrics = collect_sorted_rows(
        job.progress(), "batch", "late_rows", "released_rows"
    )
    assert batch_metrics == [(0, 0, 0), (1, 0, 2), (2, 4, 0), (3, 1, 0)]


@pytest.mark.parametrize(
    "cuts, counts", [([0, 7], [(7, 4, 3)]), ([0, 4, 7], [(4, 4, 0), (3, 0, 3)])]
)
def test_day_closing_is_independent_of_batch_boundaries(spark, tmp_path, cuts, counts):
    events = zip(
        [*map(day, [1, 2, 1, 3, 1]), None, day(0)],
        [1.0, 2.0, None, 8.0, 16.0, 32.0, 5.0],
    )
    entries = [
        {"entry_id": 10 * n, "received_date": ds, "sales_volume": y}
        for n, (ds, y) in enumerate(events)
    ]
    job = DayClosingStream(spark, str(tmp_path))
    for batch_id in [*range(len(counts)), 0]:
        job.process(
            spark.createDataFrame(
                entries[cuts[batch_id] : cuts[batch_id + 1]][::-1], job.source.schema
            ),
            batch_id,
        )
    assert collect_sorted_rows(job.result()) == [
        (None, 0, 0, 1, 32, None, False),
        (day(0), 0, 0, 1, 5, 3, True),
        (day(1), 2, 1, 1, 16, 2, True),
        (day(2), 1, 2, 0, 0, None, False),
        (day(3), 1, 8, 0, 0, None, False),
    ]
    rejected = [(40, "day_closed", 2), (50, "no_date", None), (60, "day_closed", 3)]
    assert (
        collect_sorted_rows(job.quarantine(), "entry_id", "reason", "days_behind")
        == rejected
    )
    assert collect_sorted_rows(job.batch_counts()) == sorted(
        (*row_counts, batch_id) for batch_id, row_counts in enumerate(counts)
    )
    with pytest.raises(ValueError, match="close after 2 days"):
        DayClosingStream(spark, str(tmp_path), closing_days=5)


def test_stream_rejections_match_report_for_recommended_delay(spark, tmp_path):
    events = zip(
        [*map(day, [1, 2, 1, 5, 1, 2]), None], [1.0, 2.0, None, 8.0, 16.0, 32.0, 64.0]
    )
    entries = [
        {"entry_id": n, "received_date": ds, "sales_volume": y}
        for n, (ds, y) in enumerate(events)
    ]
    log_df = spark.createDataFrame(entries, DayClosingStream.source.schema)
    assert collect_sorted_rows(evaluate_closing_delays(log_df, accepted_share=0.8)) == [
        (1, 3, 3 / 6, 3, 48, 2, False),
        (2, 4, 4 / 6, 2, 48, 2, False),
        (4, 5, 5 / 6, 1, 16, 1, True),
        (5, 6, 1, 0, 0, 0, False),
    ]
    job = DayClosingStream(spark, str(tmp_path), closing_days=4)
    job.process(log_df, 0)
    assert collect_sorted_rows(job.quarantine(), "reason", "sales_volume") == [
        ("day_closed", 16),
        ("no_date", 64),
    ]


@pytest.mark.parametrize("after_merging", [False, True])
def test_late_row_audit_is_exactly_once_after_failure(
    spark, awkward_dir, tmp_path, after_merging
):
    job = DayClosingStream(spark, str(tmp_path))
    audit_query = queries.stream_late_row_audit
    log_df = job.source.read(spark, awkward_dir)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        backfill(fail_on_second_batch(job, after_merging), log_df)
    assert job.batch_counts().count() == 1 + after_merging
    assert_matches_sql(
        audit_query(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        get_expected_sql(audit_query),
    )
    totals = job.batch_counts().groupBy().sum("read_rows", "rejected_rows").first()
    assert totals == (log_df.count(), job.quarantine().count())


@pytest.mark.parametrize("leader", [0, 1], ids=["forecasts lead", "actuals lead"])
def test_accuracy_is_independent_of_stream_arrival_order(spark, tmp_path, leader):
    job = ForecastMatchingStream(
        spark, str(tmp_path / "job"), ["m", "n"], grace_days=2, state_partitions=1
    )
    pre_epoch_date = date(1960, 1, 1)
    nan = float("nan")
    duplicate_row = ("a", day(90), 9.0, 9.0)
    forecasts = [
        [
            ("a", pre_epoch_date, 4.0, None),
            ("a", day(1), 5.0, nan),
            ("b", day(1), 1.0, None),
            duplicate_row,
        ],
        [duplicate_row],
    ]
    actuals = [
        [
            ("a", pre_epoch_date, 1.0),
            ("a", day(1), 9.0),
            ("b", day(1), None),
            ("c", day(90), 1.0),
        ],
        [("a", day(90), 9.0)],
    ]
    forecasts.insert(1 - leader, [])
    actuals.insert(leader, [])
    for source_batches in zip(forecasts, actuals):
        for table, rows in zip(job.sources, source_batches):
            write_input_batch(spark, rows, table.schema, str(tmp_path / table.name))
        job.catch_up(str(tmp_path))
    expected = [
        ("a", "m", 3, 0, day(90), (25 / 3) ** 0.5, 7 / 3),
        ("a", "n", 1, 0, day(90), 0, 0),
    ]
    assert_same_rows(
        job.result().collect(), [*expected, ("b", "m", 0, 1, None, None, None)]
    )
    progress = job.progress().orderBy("batch").collect()
    assert not any(batch.late_rows for batch in progress)
    assert (
        progress[-1].released_rows > 0
        and progress[-1].state_rows < progress[-2].state_rows
    )


@pytest.mark.parametrize("after_merging", [False, True])
def test_forecast_matching_is_exactly_once_after_failure(
    spark, awkward_dir, tmp_path, after_merging
):
    job = ForecastMatchingStream(spark, str(tmp_path), state_partitions=1)
    query = queries.stream_forecast_matching
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        fail_on_second_batch(job, after_merging).backfill(
            *(table.read(spark, awkward_dir) for table in job.sources), 2
        )
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), awkward_dir, get_expected_sql(query)
    )
