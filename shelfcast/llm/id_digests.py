"""Compute a checksum of each group's ID list, for groups of any size."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
)

EMPTY_DIGEST = hashlib.sha256().hexdigest()

DIGESTS_PER_BATCH = 10_000


def compute_id_list_digests(
    df: DataFrame, group_col: str, id_col: str, run_ids: int = 2**12
) -> DataFrame:
    """Return a `digest` per group: the SHA-256 of its decimal IDs, sorted in ascending order and joined with commas.

    IDs are sorted globally and serialized in runs of at most `run_ids`. SHA-256 cannot be parallelized, so each
    group's serialized runs are then streamed through the hash in order, using constant memory.
    """
    sorted_ids = df.select(
        col(group_col).alias("group"), col(id_col).alias("id")
    ).orderBy("group", "id")
    indexed_ids = sorted_ids.withColumn("place", monotonically_increasing_id())
    runs = indexed_ids.groupBy("group", expr(f"place DIV {run_ids}")).agg(
        F.min("id").alias("first"),
        array_join(sort_array(collect_list("id")).cast("array<string>"), ",")
        .cast("binary")
        .alias("spelling"),
    )
    sorted_runs = (
        runs.repartition("group")
        .sortWithinPartitions("group", "first")
        .select("group", "spelling")
    )
    schema = sorted_ids.select("group", lit("").alias("digest")).schema
    return sorted_runs.mapInArrow(_hash_id_runs, schema).toDF(group_col, "digest")


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(runs: Iterator[tuple[object, bytes]]) -> str:
        hasher = hashlib.sha256(next(runs)[1])
        for _, serialized_ids in runs:
            hasher.update(b"," + serialized_ids)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["group"], batch["spelling"].to_pylist())
    )
    digests = (
        (group, compute_digest(runs)) for group, runs in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
        groups, hex_digests = zip(*chunk)
        yield pa.record_batch(
            [pa.array(groups, groups[0].type), pa.array(hex_digests)],
            names=["group", "digest"],
        )
