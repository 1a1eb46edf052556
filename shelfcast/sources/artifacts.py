"""Persistence for fitted objects: JSON for parameters and Parquet for DataFrames, never pickle."""

from dataclasses import fields
from functools import partial
from types import UnionType
from typing import Any, Self, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ArtifactError
from shelfcast.session import run_concurrently
from shelfcast.sources import files

STATE_FILE = "state.json"


class Artifact:
    """Base class for dataclasses whose fields are JSON values, DataFrames or nested artifacts (optionally `| None`)."""

    def save_in(self, spark: SparkSession, path: str) -> None:
        """Save the artifact to a folder. The state file is written last and marks it as complete and immutable."""
        if self.is_saved(spark, path):
            raise FileExistsError(f"{path} already holds a saved artifact")
        state, tables = self._take_apart(path)
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, table_path, mode="overwrite")
                for table_path, df in tables.items()
            ],
        )
        files.publish_json(
            spark,
            files.join(path, STATE_FILE),
            {"kind": type(self).__name__, "fields": state},
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether the folder contains a fully saved artifact."""
        return files.exists(spark, files.join(path, STATE_FILE))

    @classmethod
    def load_from(cls, spark: SparkSession, path: str) -> Self:
        """Load an artifact written by `save_in`, using only the saved files."""
        if not cls.is_saved(spark, path):
            reason = (
                "was only half saved" if files.exists(spark, path) else "does not exist"
            )
            raise ArtifactError(f"The {cls.__name__} at {path} {reason}")
        state = files.read_json(spark, files.join(path, STATE_FILE))
        if state["kind"] != cls.__name__:
            raise ArtifactError(f"{path} holds a {state['kind']}, not a {cls.__name__}")
        return cls._put_together(spark, path, state["fields"])

    def _take_apart(self, path: str) -> tuple[dict[str, Any], dict[str, DataFrame]]:
        """Split the artifact into JSON values keyed by field name and DataFrames keyed by output path."""
        state, tables = {}, {}
        for field in fields(self):
            value = getattr(self, field.name)
            field_path = files.join(path, field.name)
            if isinstance(value, DataFrame):
                tables[field_path] = value
            elif isinstance(value, Artifact):
                state[field.name], nested_tables = value._take_apart(field_path)
                tables |= nested_tables
            else:
                state[field.name] = value
        return state, tables

    @classmethod
    def _put_together(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> Self:
        values = dict(state)
        type_hints = get_type_hints(cls)
        for field in fields(cls):
            field_type = type_hints[field.name]
            field_path = files.join(path, field.name)
            field_type = (
                get_args(field_type)[0]
                if get_origin(field_type) is UnionType
                else field_type
            )
            if field_type is DataFrame:
                values[field.name] = spark.read.parquet(field_path)
            elif (
                isinstance(field_type, type)
                and issubclass(field_type, Artifact)
                and state[field.name] is not None
            ):
                values[field.name] = field_type._put_together(
                    spark, field_path, state[field.name]
                )
        return cls(**values)
