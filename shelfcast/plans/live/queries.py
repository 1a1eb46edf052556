"""Jobs that incrementally update a live table and return it.

Each stream processes the new files in its `inbox`, oldest first, `files_per_batch` at a time. Without an inbox,
it is backfilled once, in several batches, from the source table in the data directory.
Rerunning a job with the same `output_dir` resumes where it stopped.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.autoregression import (
    Autoregression,
    build_lag_examples,
    compute_moments,
)
from shelfcast.forecasting.history import get_history_before
from shelfcast.forecasting.run_store import RunStore
from shelfcast.settings import SERIES_BUCKETS, TRAINING_CUTOFF
from shelfcast.sources import files
from shelfcast.sources.tables import DEMAND_PANEL, INVENTORY_LOG, MODEL_FORECASTS
from shelfcast.sources.workspace import make_scratch_folder
from shelfcast.streaming.accuracy import ForecastAccuracyStream
from shelfcast.streaming.backfill import backfill
from shelfcast.streaming.closing import (
    TARGET_ACCEPTANCE_RATE,
    CLOSING_DAYS,
    DayClosingStream,
    evaluate_closing_delays,
)
from shelfcast.streaming.forecasts import (
    MAX_HISTORY_ROWS,
    ForecastStream,
    iter_model_versions,
)
from shelfcast.streaming.indicators import STATE_PARTITIONS, DailyIndicatorStream
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.matching import GRACE_DAYS, ForecastMatchingStream
from shelfcast.streaming.sales import DailySalesStream, DailySalesTable
from shelfcast.streaming.stock import CurrentStockStream, ReorderAlertStream

FILES_PER_BATCH = 1000

# ID of the run that `stream_forecast_refresh` trains when no `run_id` is given.
INITIAL_RUN_ID = "initial"

ONE_WEEK_LAGS = (1, 2, 3, 4, 5, 6, 7)
SEASONAL_LAGS = (*ONE_WEEK_LAGS, 14, 21, 28)


def _load_or_fit_model(
    store: RunStore, run_id: str, data_dir: str, cutoff: date, lags: Sequence[int]
) -> Autoregression:
    if not store.is_saved(run_id):
        history = get_history_before(DEMAND_PANEL.read(store.spark, data_dir), cutoff)
        store.save(
            run_id, compute_moments(build_lag_examples(history, lags), lags).fit()
        )
    return store.load(run_id, Autoregression)


def _process_available_files(
    job: StreamJob, data_dir: str, inbox: str | None, files_per_batch: int
) -> DataFrame:
    if inbox:
        job.catch_up(inbox, files_per_batch)
    else:
        backfill(job, job.source.read(job.spark, data_dir))
    return job.result()


def daily_sales_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the log into a product-day table one quarterly load at a time, including late-arriving rows."""
    table = DailySalesTable(
        spark, output_dir or make_scratch_folder(spark, "daily-sales")
    )
    table.apply_quarters(INVENTORY_LOG.read(spark, data_dir))
    return table.result()


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily sales per product from the log stream, updating past days when late rows arrive."""
    job = DailySalesStream(spark, output_dir or make_scratch_folder(spark, "sales"))
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def stream_inventory_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Publish each load day's stock-out rate, overstock cost and sales per category once the day is closed.

    The `batches` directory records how many late rows each batch dropped because their day was already published.
    """
    job = DailyIndicatorStream(
        spark, output_dir or make_scratch_folder(spark, "kpis"), state_partitions
    )
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def stream_current_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each product's current stock from the log stream. Late rows do not overwrite newer values."""
    job = CurrentStockStream(spark, output_dir or make_scratch_folder(spark, "stock"))
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert when a product's stock falls to its reorder point, and suppress repeats until it recovers."""
    job = ReorderAlertStream(spark, output_dir or make_scratch_folder(spark, "alerts"))
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each model's accuracy per day as actual sales arrive."""
    job_dir = output_dir or make_scratch_folder(spark, "accuracy")
    job = ForecastAccuracyStream(spark, job_dir, MODEL_FORECASTS.read(spark, data_dir))
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    runs_dir: str | None = None,
    run_id: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    buckets: int = SERIES_BUCKETS,
) -> DataFrame:
    """Refresh each series' forecast for the next week as sales arrive, without retraining.

    Uses the autoregression saved as `run_id` in the run store at `runs_dir`. If no run is given, a model with lags 1
    to 7 is fitted once on the panel before the cutoff and reused across restarts. The `forecasts` Parquet table holds
    only the current forecasts, so it can be read directly. Restarting with a different run replaces all of them.
    """
    job_dir = output_dir or make_scratch_folder(spark, "forecasts")
    store = RunStore(spark, runs_dir or files.join(job_dir, "models"))
    if run_id:
        model = store.load(run_id, Autoregression)
    else:
        model = _load_or_fit_model(
            store, INITIAL_RUN_ID, data_dir, cutoff, ONE_WEEK_LAGS
        )
    return _process_available_files(
        ForecastStream(spark, job_dir, model, buckets=buckets),
        data_dir,
        inbox,
        files_per_batch,
    )


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    runs_dir: str | None = None,
    run_id: str = "seasonal",
    lags: Sequence[int] = SEASONAL_LAGS,
    cutoff: date = TRAINING_CUTOFF,
    buckets: int = SERIES_BUCKETS,
) -> DataFrame:
    """Switch the live forecasts to a new model without replaying sales, and return how much each forecast changed.

    `output_dir` is the directory used by `stream_forecast_refresh`. The stream first processes its backlog with the
    currently served model. The new model is the run `run_id`; if not already saved, it is fitted with `lags` on data
    before the cutoff. Pass the same `run_id` to later refreshes.
    """
    job_dir = output_dir or make_scratch_folder(spark, "forecasts")
    store = RunStore(spark, runs_dir or files.join(job_dir, "models"))
    new_model = _load_or_fit_model(store, run_id, data_dir, cutoff, lags)
    if active_version := next(iter_model_versions(spark, job_dir), None):
        current_job = ForecastStream(
            spark, job_dir, active_version.model, active_version.horizon
        )
    else:
        initial_model = _load_or_fit_model(
            store, INITIAL_RUN_ID, data_dir, cutoff, ONE_WEEK_LAGS
        )
        current_job = ForecastStream(
            spark,
            job_dir,
            initial_model,
            buckets=buckets,
            kept_rows=max(MAX_HISTORY_ROWS, *new_model.lags),
        )
    new_job = ForecastStream(spark, job_dir, new_model, current_job.edition.horizon)
    _process_available_files(current_job, data_dir, inbox, files_per_batch)
    new_job.roll_over()
    return new_job.revisions()


def stream_late_row_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    closing_days: int = CLOSING_DAYS,
) -> DataFrame:
    """Close each business day as the log arrives, and compare on-time rows with rows rejected as late.

    Rejected rows are written to `quarantine` with a reason, and per-batch counts to `batches`.
    """
    job = DayClosingStream(
        spark, output_dir or make_scratch_folder(spark, "closing"), closing_days
    )
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def closing_delay_report(
    spark: SparkSession, data_dir: str, accepted_share: float = TARGET_ACCEPTANCE_RATE
) -> DataFrame:
    """Report how many late rows in the stored log each closing delay would reject, and recommend a delay.

    Run this before `stream_late_row_audit`, whose `closing_days` cannot be changed after its first run.
    """
    return evaluate_closing_delays(INVENTORY_LOG.read(spark, data_dir), accepted_share)


def stream_forecast_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    grace_days: int = GRACE_DAYS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Join the forecast and actual sales streams, and maintain each series' errors and unscored forecasts.

    `inbox` contains one subdirectory per stream: `model_forecasts` and `demand_panel`.
    """
    job_dir = output_dir or make_scratch_folder(spark, "matching")
    job = ForecastMatchingStream(
        spark, job_dir, grace_days=grace_days, state_partitions=state_partitions
    )
    if inbox:
        job.catch_up(inbox, files_per_batch)
    else:
        job.backfill(*(table.read(spark, data_dir) for table in job.sources))
    return job.result()
