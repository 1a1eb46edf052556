"""Monthly retraining of the demand model. Each version is saved and evaluated against the previous one."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, substr, to_date, when

from shelfcast.forecasting.autoregression import (
    Autoregression,
    Moments,
    build_lag_examples,
    compute_moments_by_period,
)
from shelfcast.forecasting.run_store import RunStore
from shelfcast.functions.dates import month_start
from shelfcast.functions.metrics import rmse
from shelfcast.operators.columns import create_literal_dataframe, alias_columns
from shelfcast.operators.lags import DEFAULT_LAGS

RUN_PREFIX = "monthly-"

# Metrics logged for each version, mapped to their data types in the report.
VERSION_METRIC_TYPES = {
    "train_rows": "bigint",
    "scored_rows": "bigint",
    "rmse": "double",
    "previous_rmse": "double",
}


class _ModelVersion(NamedTuple):
    """A month's model and the previous version, both loaded from the run store."""

    month: date
    model: Autoregression
    previous: Autoregression | None


def get_version_run_id(month: date) -> str:
    """Return the run ID of the model version trained on the first day of the given month."""
    return f"{RUN_PREFIX}{month}"


def retrain_monthly(panel_df: DataFrame, store: RunStore) -> list[date]:
    """Train, save and score a model version for each month after the first, and return the months processed.

    A month is complete once its logged metrics cover all of its rows. Reruns skip complete months, while a month
    that was scored on partial data is rescored with its saved model.
    """
    examples_df = build_lag_examples(panel_df).withColumn(
        "month", month_start(col("ds"))
    )
    moments_by_month = compute_moments_by_period(
        examples_df, DEFAULT_LAGS, col("month")
    )
    months = sorted(moments_by_month)
    scored_rows_by_month = dict(
        build_version_report(store).select("retrain_date", "scored_rows").collect()
    )

    pending_versions = []
    for index, month in enumerate(months[1:], start=1):
        if scored_rows_by_month.get(month) == moments_by_month[month].rows:
            continue
        if not store.is_saved(get_version_run_id(month)):
            train_moments = Moments.pooled(
                DEFAULT_LAGS,
                [moments_by_month[train_month] for train_month in months[:index]],
            )
            store.save(get_version_run_id(month), train_moments.fit())
        previous_model = (
            store.load(get_version_run_id(months[index - 1]), Autoregression)
            if index > 1
            else None
        )
        pending_versions.append(
            _ModelVersion(
                month,
                store.load(get_version_run_id(month), Autoregression),
                previous_model,
            )
        )
    if pending_versions:
        store.log_metrics(_compute_version_metrics(examples_df, pending_versions))
    return [version.month for version in pending_versions]


def build_version_report(store: RunStore) -> DataFrame:
    """Return one row per logged version with its `retrain_date`, row counts, RMSE and the previous version's RMSE."""
    retrain_date = to_date(substr("run_id", lit(len(RUN_PREFIX) + 1))).alias(
        "retrain_date"
    )
    agg_exprs = {
        name: F.max(when(col("log_key") == name, col("metric_value"))).cast(data_type)
        for name, data_type in VERSION_METRIC_TYPES.items()
    }
    return (
        store.metrics()
        .filter(col("run_id").startswith(RUN_PREFIX))
        .groupBy(retrain_date)
        .agg(*alias_columns(agg_exprs))
    )


def _get_coefficients(model: Autoregression | None) -> list[float] | None:
    return None if model is None else [model.intercept, *model.weights]


def _compute_version_metrics(
    examples_df: DataFrame, versions: Sequence[_ModelVersion]
) -> DataFrame:
    """Compute metric log rows for multiple model versions in a single pass over the examples."""
    rows = [
        (
            month,
            get_version_run_id(month),
            model.train_rows,
            _get_coefficients(model),
            _get_coefficients(previous_model),
        )
        for month, model, previous_model in versions
    ]
    schema = "month date, run_id string, train_rows bigint, current array<double>, previous array<double>"
    versions_df = create_literal_dataframe(examples_df.sparkSession, rows, schema)

    def compute_rmse(coefficients: Column) -> Column:
        terms = (
            coefficients[index + 1] * col(f"y_lag{lag}")
            for index, lag in enumerate(DEFAULT_LAGS)
        )
        return rmse(col("y"), sum(terms, coefficients[0]))

    agg_exprs = {
        "train_rows": F.max("train_rows"),
        "scored_rows": count("*"),
        "rmse": compute_rmse(col("current")),
        "previous_rmse": compute_rmse(col("previous")),
    }
    metrics_df = (
        examples_df.join(broadcast(versions_df), "month")
        .groupBy("run_id")
        .agg(*alias_columns(agg_exprs))
    )
    return metrics_df.unpivot(
        "run_id", list(agg_exprs), "log_key", "metric_value"
    ).withColumns({"kind": lit("metric"), "tag_value": lit(None).cast("string")})
