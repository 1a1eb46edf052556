"""Update each series' forecast from a saved model as sales arrive."""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    flatten,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.forecasting.autoregression import Autoregression
from shelfcast.operators.columns import (
    PANEL_COLUMNS,
    SERIES_KEY,
    create_literal_dataframe,
)
from shelfcast.settings import SERIES_BUCKETS, WEEK_HORIZON_DAYS
from shelfcast.sources import files
from shelfcast.sources.merged_table import MergedTable
from shelfcast.sources.tables import DEMAND_PANEL
from shelfcast.streaming.job import STREAM_SOURCE, StreamJob

STATE_SCHEMA = (
    "unique_id string, rows_seen bigint, latest array<struct<ds date, y double>>"
)

# Retain four weeks of sales per series so that a later model can use longer lags than the initial one.
MAX_HISTORY_ROWS = 28

MODEL_VERSIONS_FOLDER = "editions"


@dataclass(frozen=True)
class ModelVersion:
    """The model and horizon used to generate a forecast table."""

    model: Autoregression
    horizon: int


def iter_model_versions(spark: SparkSession, folder: str) -> Iterator[ModelVersion]:
    """Yield the model versions fully published by the `ForecastStream` in `folder`, newest first."""
    log_dir = files.join(folder, MODEL_VERSIONS_FOLDER)
    for log_version in range(files.get_latest_version(spark, log_dir), 0, -1):
        if entry := files.read_json(spark, files.version_path(log_dir, log_version)):
            yield ModelVersion(Autoregression(**entry["model"]), entry["horizon"])


class ForecastStream(StreamJob):
    """Maintain `forecasts`, a plain Parquet table that holds only the current forecast for each series.

    A separate `state` table holds each series' latest sales: `kept_rows` rows or the initial model's maximum lag,
    whichever is larger. A late row is inserted by date, or dropped if it is too old, so arrival order has no effect.

    Both tables are hash-partitioned by series into `buckets`. A batch reads and overwrites only the buckets that
    contain its series. The history length and bucket count are fixed on the first run.

    Starting with a different model or horizon recomputes all forecasts from the state without rereading any sales.
    """

    source = DEMAND_PANEL.only(*PANEL_COLUMNS)
    arrival_order = "ds"
    schema = "unique_id string, ds date, step int, last_ds date, rows_seen bigint, yhat double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Autoregression,
        horizon: int = WEEK_HORIZON_DAYS,
        buckets: int = SERIES_BUCKETS,
        kept_rows: int = MAX_HISTORY_ROWS,
    ):
        super().__init__(spark, folder)
        self.edition = ModelVersion(model, horizon)
        self._forecasts = files.join(folder, "forecasts")
        self._bucket = pmod(
            xxhash64("unique_id"),
            files.read_or_create_json(
                spark, files.join(folder, "buckets.json"), buckets
            ),
        )
        self.state = MergedTable(
            spark, files.join(folder, "state"), STATE_SCHEMA, self._bucket
        )
        self.kept_rows = self._settle_kept_rows(max(kept_rows, *model.lags))
        if max(model.lags) > self.kept_rows:
            raise ValueError(
                f"The model looks back {max(model.lags)} rows, but {folder} keeps {self.kept_rows} per series; "
                "backfill a new folder for it"
            )

    def start(self, rows: DataFrame, **trigger: Any) -> StreamingQuery:
        self.roll_over()
        return super().start(rows, **trigger)

    def roll_over(self) -> bool:
        """Update all stored forecasts to this job's model version, and return whether an update was needed.

        A null log entry marks the table as inconsistent until the update completes. After an interruption, the next
        start therefore republishes everything, even if it rolls back to the previous model.
        """
        log_dir = files.join(self.folder, MODEL_VERSIONS_FOLDER)
        entry = asdict(self.edition)
        last_log_version = files.get_latest_version(self.spark, log_dir)
        if (
            last_log_version
            and files.read_json(
                self.spark, files.version_path(log_dir, last_log_version)
            )
            == entry
        ):
            return False
        files.publish_json(
            self.spark, files.version_path(log_dir, last_log_version + 1), None
        )
        if self.state.applied():
            self.publish()
        files.publish_json(
            self.spark, files.version_path(log_dir, last_log_version + 2), entry
        )
        return True

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the state, then publish. A batch replayed after a restart is republished but not merged twice."""
        affected_buckets = self.state.partitions_of(batch_df)
        self.state.merge(
            batch_df, self._with_sales, STREAM_SOURCE, batch_id, affected_buckets
        )
        self.publish(affected_buckets)

    def publish(self, buckets: Iterable[str] | None = None) -> None:
        """Overwrite the forecasts in the given buckets, or in all buckets by default."""
        forecasts_df = _forecast_from_state(
            self.state.read(buckets), self.edition
        ).withColumn("bucket", self._bucket)
        writer = forecasts_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("bucket").parquet(self._forecasts)

    def result(self) -> DataFrame:
        if not files.exists(self.spark, self._forecasts):
            return create_literal_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(self._forecasts).drop("bucket")
        )

    def revisions(self) -> DataFrame:
        """Return the stored forecasts with `yhat_before`, the previous model version's forecast from the same sales.

        `yhat_before` and `revision` are null if there is no previous version, and for steps beyond its horizon.
        """
        versions = iter_model_versions(self.spark, self.folder)
        current_version = next(versions, None)
        if previous_version := next(
            (version for version in versions if version != current_version), None
        ):
            previous_df = _forecast_from_state(
                self.state.read(), previous_version
            ).select(*SERIES_KEY, col("yhat").alias("yhat_before"))
            comparison_df = self.result().join(previous_df, list(SERIES_KEY), "left")
        else:
            comparison_df = self.result().withColumn(
                "yhat_before", lit(None).cast("double")
            )
        return comparison_df.withColumn("revision", col("yhat") - col("yhat_before"))

    def _settle_kept_rows(self, history_rows: int) -> int:
        """Resolve the history length. For state saved without this setting, infer it from any truncated series."""
        config_path = files.join(self.folder, "kept_rows.json")
        if not files.exists(self.spark, config_path) and self.state.applied():
            truncated_df = self.state.read().filter(col("rows_seen") > size("latest"))
            history_rows = (
                truncated_df.agg(F.min(size("latest"))).first()[0] or history_rows
            )
        return files.read_or_create_json(self.spark, config_path, history_rows)

    def _with_sales(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge new sales into the state. Grouping by bucket first keeps each bucket in one task and one file."""
        sales_df = batch_df.select(
            "unique_id", lit(1), array(struct("ds", zeroifnull("y").alias("y")))
        )
        latest_sales = F.slice(
            sort_array(flatten(collect_list("latest")), asc=False), 1, self.kept_rows
        )
        bucketed_df = (
            state_df.union(sales_df)
            .withColumn("bucket", self._bucket)
            .repartition("bucket")
        )
        merged_df = bucketed_df.groupBy("bucket", "unique_id").agg(
            F.sum("rows_seen").alias("rows_seen"), latest_sales.alias("latest")
        )
        return merged_df.drop("bucket")


def _forecast_from_state(state_df: DataFrame, version: ModelVersion) -> DataFrame:
    predictions = posexplode(
        version.model.continuation(col("latest.y"), version.horizon)
    ).alias("place", "yhat")
    return (
        state_df.select(
            "unique_id",
            "rows_seen",
            col("latest")[0]["ds"].alias("last_ds"),
            predictions,
        )
        .withColumn("step", col("place") + 1)
        .withColumn("ds", date_add("last_ds", "step"))
        .select(*SERIES_KEY, "step", "last_ds", "rows_seen", "yhat")
    )
