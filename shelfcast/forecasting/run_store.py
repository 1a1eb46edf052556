"""Experiment tracking for training runs, stored as tables and files in a directory that any Spark job can query.

runs/<run id>/        the saved model
forecasts/<run id>/   the forecast saved with the run
parameters/           parameters of all runs, as key-value rows
metrics/              metrics of all runs, as key-value rows
summaries/            the latest CSV summary of each experiment
registry/<name>/      mapping from a registered model's versions to run IDs
"""

import json
import re
import uuid
from collections.abc import Mapping
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, lit, pmod

from shelfcast.errors import ArtifactError
from shelfcast.functions.json_text import parameter_entries
from shelfcast.operators.columns import drop_null_rows, create_literal_dataframe
from shelfcast.sources import files
from shelfcast.sources.artifacts import Artifact
from shelfcast.sources.csv_reports import read_report, write_report
from shelfcast.sources.merged_table import MergedTable
from shelfcast.sources.tables import replace_table

Saved = TypeVar("Saved", bound=Artifact)

METRIC_SCHEMA = (
    "log_key string, kind string, metric_value double, tag_value string, run_id string"
)
PARAMETER_SCHEMA = (
    "run_id string, section_name string, param_key string, param_value string, experiment_name string, "
    "is_readable boolean"
)

VALID_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


class RunStore:
    """Saves, logs and looks up training runs under a root directory.

    The parameter log is hash-partitioned by run ID, so logging or looking up a run touches only one partition.
    A store must always be opened with the same `num_parameter_buckets` it was created with.
    """

    def __init__(self, spark: SparkSession, root: str, num_parameter_buckets: int = 16):
        self.spark = spark
        self.root = root
        bucket = pmod(F.hash("run_id"), lit(num_parameter_buckets))
        self._parameters = MergedTable(
            spark, files.join(root, "parameters"), PARAMETER_SCHEMA, bucket
        )
        self._metrics = files.join(root, "metrics")

    def save(self, run_id: str, model: Artifact) -> None:
        """Save a run's model. Saved runs are immutable."""
        model.save_in(self.spark, self._path("runs", run_id))

    def is_saved(self, run_id: str) -> bool:
        """Return whether a run's model has been fully saved."""
        return Artifact.is_saved(self.spark, self._path("runs", run_id))

    def load(self, run_id: str, artifact_cls: type[Saved]) -> Saved:
        """Load a run's model, or raise `ArtifactError` if the run is unknown or only partially saved."""
        return artifact_cls.load_from(self.spark, self._path("runs", run_id))

    def keep_forecast(self, run_id: str, forecast_df: DataFrame) -> DataFrame:
        """Write a forecast under its run ID and read it back."""
        return replace_table(forecast_df, self._path("forecasts", run_id))

    def forecast(self, run_id: str) -> DataFrame:
        """Read the forecast saved with a run."""
        return self.spark.read.parquet(self._path("forecasts", run_id))

    def publish(self, name: str, model: Saved) -> Saved:
        """Save a model under a new run ID, register it as the latest version of `name`, and return it reloaded."""
        run_id = new_run_id()
        self.save(run_id, model)
        self.register(name, run_id)
        return self.load(run_id, type(model))

    def log_run(
        self,
        run_id: str,
        experiment: str,
        params_by_section: Mapping[str, Mapping[str, Any]],
    ) -> None:
        """Log the parameters of a single run, grouped by section."""
        row = [run_id, experiment, json.dumps(params_by_section, default=str)]
        self.log_settings(
            create_literal_dataframe(
                self.spark,
                [row],
                "run_id string, experiment_name string, params string",
            )
        )

    def log_settings(self, runs_df: DataFrame) -> None:
        """Flatten and log the JSON `params` of (`run_id`, `experiment_name`) rows, replacing those runs' parameters."""

        def upsert_runs(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            parsed_df = updates_df.withColumn(
                "entries", parameter_entries(col("params"))
            )
            is_readable = col("entries").isNotNull().alias("is_readable")
            params_df = parsed_df.select(
                "run_id", inline_outer("entries"), "experiment_name", is_readable
            )
            return existing_df.join(updates_df, "run_id", "left_anti").unionByName(
                params_df
            )

        self._parameters.merge(runs_df, upsert_runs)

    def parameters(self, run_id: str | None = None) -> DataFrame:
        """Return the logged parameters of one run, or of all runs if `run_id` is None."""
        if run_id is None:
            params_df = self._parameters.read()
        else:
            partitions = self._parameters.partitions_of(
                create_literal_dataframe(self.spark, [[run_id]], "run_id string")
            )
            params_df = self._parameters.read(partitions).filter(
                col("run_id") == run_id
            )
        return drop_null_rows(params_df, "param_key").drop("is_readable")

    def unreadable_runs(self) -> DataFrame:
        """Return the runs whose parameters were missing, malformed or not a JSON object."""
        return (
            self._parameters.read()
            .filter(~col("is_readable"))
            .select("run_id", "experiment_name")
        )

    def log_metrics(self, metrics_df: DataFrame) -> None:
        """Write metric rows, overwriting only the partitions of the runs they belong to."""
        writer = metrics_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("run_id").parquet(self._metrics)

    def metrics(self, run_id: str | None = None) -> DataFrame:
        """Return the logged metrics of one run, or of all runs if `run_id` is None."""
        if not files.exists(self.spark, self._metrics):
            return create_literal_dataframe(self.spark, [], METRIC_SCHEMA)
        metrics_df = self.spark.read.schema(METRIC_SCHEMA).parquet(self._metrics)
        return (
            metrics_df if run_id is None else metrics_df.filter(col("run_id") == run_id)
        )

    def publish_summary(self, experiment: str, summary_df: DataFrame) -> DataFrame:
        """Overwrite an experiment's CSV summary and read it back."""
        path = self._path("summaries", f"{experiment}_metrics.csv")
        write_report(summary_df, path)
        return read_report(self.spark, path, summary_df.schema)

    def register(self, name: str, run_id: str) -> int:
        """Register a saved run as the latest version of a named model and return the version number."""
        if not self.is_saved(run_id):
            raise ArtifactError(f"Run {run_id} has no saved model to register")
        registry_dir = self._path("registry", name)
        version = files.get_latest_version(self.spark, registry_dir) + 1
        files.publish_json(
            self.spark, files.version_path(registry_dir, version), {"run_id": run_id}
        )
        return version

    def registered_run(self, name: str, version: int | None = None) -> str:
        """Return the run ID of a registered model version, defaulting to the latest."""
        registry_dir = self._path("registry", name)
        path = files.version_path(
            registry_dir, version or files.get_latest_version(self.spark, registry_dir)
        )
        if not files.exists(self.spark, path):
            raise ArtifactError(f"Model {name} has no such version")
        return files.read_json(self.spark, path)["run_id"]

    def _path(self, subdir: str, name: str) -> str:
        if not VALID_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} cannot name a folder; use letters, digits, spaces, '.', '_' and '-'"
            )
        return files.join(self.root, subdir, name)
