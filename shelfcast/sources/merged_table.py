"""A Parquet table with exactly-once merges."""

import logging
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from shelfcast.sources import files

logger = logging.getLogger(__name__)

# Takes the existing rows and the incoming rows, and returns the rows to write.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "all"


@dataclass
class _VersionManifest:
    """The folder of each partition and the last sequence number applied from each source."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


class MergedTable:
    """A copy-on-write table that supports upserts on plain Parquet.

    A merge rewrites only the affected partitions into a new folder, then commits a small manifest that records
    both the current folders and the load. A job that fails before the commit leaves the table unchanged, and one
    that fails after it finds the load recorded, so a restart neither loses nor duplicates rows. A writer retries
    the merge on a version conflict, which makes concurrent writes safe where renames are atomic, as on HDFS.

    `partition` is an expression over the key columns with a bounded number of simple, non-null values, such as
    a month or a hash bucket. Without it, every merge rewrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._versions = files.join(path, "versions")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions."""
        manifest = self._current()
        return self._scan(
            manifest, manifest.folders if partitions is None else partitions
        )

    def applied(self) -> dict[str, int]:
        """Return the last applied sequence number of each merged source."""
        return self._current().applied

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that the given rows belong to."""
        if self.partition is None:
            return [DEFAULT_PARTITION]
        return rows.agg(collect_set(self.partition).cast("array<string>")).first()[0]

    def merge(
        self,
        rows: DataFrame,
        merge_fn: MergeFunction,
        source: str | None = None,
        sequence: int = 0,
        touched: Collection[str] | None = None,
    ) -> bool:
        """Merge rows into the table. Return True if they were merged, or False if the load was already applied.

        A named load passes its name as `source`; a stream passes its name and its batch ID. Rows without a source
        are always merged, so `merge_fn` must be idempotent in that case. A caller that knows all the affected
        partitions can pass them as `touched` to avoid an extra scan of the rows.
        """
        while True:
            manifest = self._current()
            if source in manifest.applied and manifest.applied[source] >= sequence:
                return False
            touched = self.partitions_of(rows) if touched is None else touched
            applied = (
                manifest.applied
                if source is None
                else {**manifest.applied, source: sequence}
            )
            new_manifest = _VersionManifest(
                manifest.number + 1,
                self._rewrite(manifest, touched, rows, merge_fn),
                applied,
            )
            try:
                files.publish_json(
                    self.spark,
                    files.version_path(self._versions, new_manifest.number),
                    asdict(new_manifest),
                )
                return True
            except FileExistsError:
                logger.warning(
                    "Another writer changed %s first; merging again", self.path
                )

    def superseded_folders(self) -> list[str]:
        """List the folders the current version does not reference, for a retention job to delete between merges."""
        active_folders = set(self._current().folders.values())
        write_folders = [
            files.join("data", name)
            for name in files.list_file_names(self.spark, files.join(self.path, "data"))
        ]
        folders = [
            folder
            for write_folder in write_folders
            for folder in self._partition_folders(write_folder).values()
        ]
        return [
            files.join(self.path, folder)
            for folder in folders
            if folder not in active_folders
        ]

    def _current(self) -> _VersionManifest:
        version = files.get_latest_version(self.spark, self._versions)
        if not version:
            return _VersionManifest()
        return _VersionManifest(
            **files.read_json(self.spark, files.version_path(self._versions, version))
        )

    def _scan(self, manifest: _VersionManifest, partitions: Iterable[str]) -> DataFrame:
        folders = [
            files.join(self.path, manifest.folders[partition])
            for partition in partitions
            if partition in manifest.folders
        ]
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _rewrite(
        self,
        manifest: _VersionManifest,
        touched: Collection[str],
        rows: DataFrame,
        merge_fn: MergeFunction,
    ) -> dict[str, str]:
        """Rewrite the affected partitions and return the updated partition-to-folder mapping for the whole table."""
        if not touched:
            return manifest.folders
        write_folder = files.join("data", uuid.uuid4().hex)
        partition_expr = (
            lit(DEFAULT_PARTITION) if self.partition is None else self.partition
        )
        merged_df = merge_fn(self._scan(manifest, touched), rows).withColumn(
            PARTITION_COLUMN, partition_expr
        )
        merged_df.write.partitionBy(PARTITION_COLUMN).parquet(
            files.join(self.path, write_folder)
        )
        new_folders = self._partition_folders(write_folder)
        if unexpected_partitions := set(new_folders) - set(touched):
            raise ValueError(
                f"The rows also fall in the partitions {sorted(unexpected_partitions)}"
            )
        return {
            partition: folder
            for partition, folder in manifest.folders.items()
            if partition not in touched
        } | new_folders

    def _partition_folders(self, write_folder: str) -> dict[str, str]:
        names = files.list_file_names(self.spark, files.join(self.path, write_folder))
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): files.join(write_folder, name)
            for name in names
        }


class DeltaTable(MergedTable):
    """A merge-on-read table of aggregates that can be combined in any order, so a merge only writes its own rows.

    Deltas are combined at read time. Once there are `compact_after` of them, the next merge compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFunction,
        compact_after: int = 64,
    ):
        super().__init__(spark, path, schema)
        self.combine = merge_fn
        self.compact_after = compact_after

    def deltas(self) -> DataFrame:
        """Return the stored rows without combining them. Each delta has at most one row per key."""
        return super().read()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        deltas_df = super().read(partitions)
        return self.combine(deltas_df, deltas_df.limit(0))

    def _rewrite(
        self,
        manifest: _VersionManifest,
        touched: Collection[str],
        rows: DataFrame,
        merge_fn: MergeFunction,
    ) -> dict[str, str]:
        should_compact = len(manifest.folders) >= self.compact_after
        write_folder = files.join("data", uuid.uuid4().hex)
        merged_df = merge_fn(
            self._scan(manifest, manifest.folders if should_compact else ()), rows
        )
        merged_df.write.parquet(
            files.join(
                self.path, write_folder, f"{PARTITION_COLUMN}={manifest.number + 1}"
            )
        )
        return ({} if should_compact else manifest.folders) | self._partition_folders(
            write_folder
        )
