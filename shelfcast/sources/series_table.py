"""A panel table bucketed by series, so that windows, aggregations and joins on the series ID need no shuffle."""

import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnull, lead, lit, struct, when
from pyspark.sql.types import StructType

from shelfcast.errors import ArtifactError
from shelfcast.operators.columns import (
    SERIES_KEY,
    drop_null_rows,
    collection_literal,
    quoted,
)
from shelfcast.settings import SERIES_BUCKETS
from shelfcast.sources import files
from shelfcast.sources.tables import Table

LOAD_ATTEMPT_COLUMN = "load_attempt"

# Maps each load name to the attempt ID of the partition that holds it, in commit order.
AttemptsByLoad = dict[str, str]


class SeriesTable:
    """An append-only Parquet table, bucketed by `unique_id` and sorted by `ds`.

    The first load sets the schema and the number of `buckets`. Each load attempt writes its own partition, which
    becomes visible once a versioned commit file references it. An interrupted load therefore adds no rows, and if
    two writers add the same load, only one succeeds. All state is stored in the table folder; a session's catalog
    only points to it.

    Partitions are immutable, so the table can be read as of any earlier load (time travel).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = SERIES_BUCKETS):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.buckets = buckets
        self._layout, self._commits = files.join(self.path, "layout.json"), files.join(
            self.path, "loads"
        )

    def add(self, load_name: str, df: DataFrame) -> bool:
        """Append a load unless its name already exists, and return whether it was added. Null-key rows are dropped."""
        if load_name in self.loads():
            return False
        attempt_id = self._write(drop_null_rows(df, *SERIES_KEY))
        return (
            self._commit(
                lambda loads: (
                    loads if load_name in loads else loads | {load_name: attempt_id}
                )
            )[load_name]
            == attempt_id
        )

    def compact(self) -> bool:
        """Compact all loads into one file per bucket, dropping superseded rows. Return False if there is nothing to do.

        Readers get the same rows from fewer files. Load names are preserved, as are loads committed concurrently.
        """
        loads_to_compact = self.loads()
        if len(set(loads_to_compact.values())) < 2:
            return False
        attempt_id = self._write(self._rows_of(loads_to_compact))
        self._commit(lambda loads: loads | dict.fromkeys(loads_to_compact, attempt_id))
        return True

    def loads(self, as_of: str | None = None) -> AttemptsByLoad:
        """Return the committed loads, either currently or as of the commit that added the load `as_of`."""
        version = files.get_latest_version(self.spark, self._commits)
        if as_of is not None:
            if as_of not in self._version(version):
                raise ArtifactError(f"{self.path} has no load {as_of!r}")
            version = bisect_left(
                range(version),
                True,
                key=lambda candidate: as_of in self._version(candidate),
            )
        return self._version(version)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Return one row per series and day, from the latest snapshot or as of the load `as_of`.

        Duplicates resolve to the latest load and, within a load, to the row whose values sort last.
        """
        return self._rows_of(self.loads(as_of))

    def changes(self, since: str) -> DataFrame:
        """Return the rows that have changed since the load `since`, using a single scan and no shuffle.

        Previous values are in `<name>_before`. `is_new` distinguishes an inserted row from one whose values were null.
        """
        old_attempt_ids = _distinct_partitions(self.loads(since))
        new_attempt_ids = _distinct_partitions(self.loads())
        df = self._scan([*old_attempt_ids, *new_attempt_ids])
        value_columns = df.drop(*SERIES_KEY, LOAD_ATTEMPT_COLUMN).columns

        def latest_values(attempt_ids: Sequence[str]) -> Column:
            ranked_row = struct(
                _partition_rank(attempt_ids),
                struct(*map(quoted, value_columns)).alias("row"),
            )
            return F.max(when(_partition_rank(attempt_ids) > 0, ranked_row))["row"]

        snapshots_df = df.groupBy(*SERIES_KEY).agg(
            latest_values(old_attempt_ids).alias("old"),
            latest_values(new_attempt_ids).alias("new"),
        )
        before_columns = [
            col("old")[name].alias(f"{name}_before") for name in value_columns
        ]
        changed_df = snapshots_df.filter(~col("old").eqNullSafe(col("new")))
        return changed_df.select(
            *SERIES_KEY, isnull("old").alias("is_new"), *before_columns, "new.*"
        )

    def _rows_of(self, loads: AttemptsByLoad) -> DataFrame:
        attempt_ids = _distinct_partitions(loads)
        df = self._scan(attempt_ids)
        value_columns = map(quoted, df.drop(*SERIES_KEY, LOAD_ATTEMPT_COLUMN).columns)
        next_ds = lead("ds").over(
            Window.partitionBy("unique_id").orderBy(
                "ds", _partition_rank(attempt_ids), *value_columns
            )
        )
        return (
            df.withColumn("_next", next_ds)
            .filter("_next IS DISTINCT FROM ds")
            .drop("_next", LOAD_ATTEMPT_COLUMN)
        )

    def _scan(self, attempt_ids: Sequence[str]) -> DataFrame:
        if not attempt_ids:
            raise ArtifactError(f"Nothing has been loaded into {self.path}")
        table_name = self._table()
        self.spark.catalog.recoverPartitions(table_name)
        return self.spark.table(table_name).filter(
            col(LOAD_ATTEMPT_COLUMN).isin(attempt_ids)
        )

    def _write(self, df: DataFrame) -> str:
        """Write a new, uncommitted partition and return its attempt ID."""
        attempt_id = uuid.uuid4().hex
        layout = files.read_or_create_json(
            self.spark,
            self._layout,
            {"columns": dict(df.dtypes), "buckets": self.buckets},
        )
        Table(self.path, layout["columns"]).check(df.schema)
        # Spark uses the same hash for bucketing and repartitioning, so this writes one file per bucket.
        repartitioned_df = df.select(*map(quoted, layout["columns"])).repartition(
            layout["buckets"], "unique_id"
        )
        writer = (
            repartitioned_df.withColumn(LOAD_ATTEMPT_COLUMN, lit(attempt_id))
            .write.format("parquet")
            .mode("append")
            .partitionBy(LOAD_ATTEMPT_COLUMN)
        )
        writer.bucketBy(layout["buckets"], "unique_id").sortBy(SERIES_KEY).saveAsTable(
            self._table()
        )
        return attempt_id

    def _commit(
        self, update_fn: Callable[[AttemptsByLoad], AttemptsByLoad]
    ) -> AttemptsByLoad:
        """Commit an update to the loads, retrying against the latest version on a write conflict."""
        while True:
            version = files.get_latest_version(self.spark, self._commits)
            loads = self._version(version)
            with suppress(FileExistsError):
                if (updated_loads := update_fn(loads)) != loads:
                    files.publish_json(
                        self.spark,
                        files.version_path(self._commits, version + 1),
                        updated_loads,
                    )
                return updated_loads

    def _version(self, version: int) -> AttemptsByLoad:
        return (
            files.read_json(self.spark, files.version_path(self._commits, version))
            if version
            else {}
        )

    def _table(self) -> str:
        """Register the table if needed and return its name. It is external, so the catalog does not own its files."""
        layout = files.read_json(self.spark, self._layout)
        table_name = (
            "series_"
            + hashlib.sha256(f"{self.path} {layout}".encode()).hexdigest()[:24]
        )
        columns_ddl = StructType.fromDDL(
            Table(table_name, layout["columns"]).schema
        ).toDDL()
        location = (
            files.join(self.path, "rows").replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, {LOAD_ATTEMPT_COLUMN} string) USING parquet PARTITIONED BY ({LOAD_ATTEMPT_COLUMN}) "
            f"CLUSTERED BY (unique_id) SORTED BY (unique_id, ds) INTO {layout['buckets']:d} BUCKETS "
            f"LOCATION '{location}'"
        )
        return table_name


def _distinct_partitions(loads: AttemptsByLoad) -> list[str]:
    return list(dict.fromkeys(loads.values()))


def _partition_rank(attempt_ids: Sequence[str]) -> Column:
    """Return the 1-based position of a row's partition in `attempt_ids`, or 0 if it is not listed."""
    return array_position(
        collection_literal(attempt_ids, "array<string>"), col(LOAD_ATTEMPT_COLUMN)
    )
