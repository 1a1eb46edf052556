"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import session_setting
from shelfcast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It may be unset only in local mode, where it defaults to a warehouse subfolder that is deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = files.make_temporary_folder(
            spark, spark.conf.get("spark.sql.warehouse.dir"), "scratch"
        )
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but use Parquet for compression, column pruning and size statistics for the planner."""
    return _write_and_read(
        df, files.join(make_scratch_folder(df.sparkSession, "table"), "rows")
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize_as_parquet` for one job's steps. Its tables are deleted on context exit."""
    with files.temporary_folder(spark, get_shared_folder(spark), "steps") as folder:
        yield lambda df: _write_and_read(df, files.join(folder, uuid.uuid4().hex))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted after each action instead of at garbage collection."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
