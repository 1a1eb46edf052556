"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas."""

import base64
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
)
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    row_sums,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.text import map_text_batches, sanitize_text
from shelfcast.operators.columns import drop_null_rows, create_literal_dataframe
from shelfcast.sources import files
from shelfcast.sources.workspace import scratch_tables

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

COUNT_BATCH_BYTES = 2**23

GROUP_KEYS = ["source", "lang", "tokenizer"]
ENTRY_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long, sign int"
)
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def count_tokens(documents: DataFrame, rank_files: Sequence[Path]) -> DataFrame:
    """Return (`doc_id`, `source`, `lang`, `tokenizer`, `n_tokens`) for each document and byte-level BPE rank file.

    The tokenizer version is the stem of the rank file's name. Texts are not truncated, null text counts as empty,
    and special tokens are encoded as ordinary text. Other columns are ignored.
    """
    encodings = documents.sparkSession.sparkContext.broadcast(
        [_load_bpe_encoding(path) for path in rank_files]
    )
    counts_df = map_text_batches(
        documents,
        [sanitize_text("text")],
        lambda texts: [_count_text_tokens(texts, encodings.value)],
        "counts array<long>",
        keep=["doc_id", "source", "lang"],
        max_bytes=COUNT_BATCH_BYTES,
    )
    counts_by_version = map_from_arrays(
        lit([path.stem for path in rank_files]), "counts"
    )
    return counts_df.select(
        "doc_id",
        "source",
        "lang",
        explode(counts_by_version).alias("tokenizer", "n_tokens"),
    )


def _load_bpe_encoding(path: Path) -> tiktoken.Encoding:
    """Load an encoding for pre-tokenized pieces, since tiktoken's own splitter fails on very long whitespace runs."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.stem, pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )


def _count_text_tokens(
    texts: pa.Array, encodings: Sequence[tiktoken.Encoding]
) -> pa.ListArray:
    """Count the tokens in each text for each encoding.

    `SPLIT_PATTERN` always splits between a visible ASCII character and a space, so texts can be segmented there and
    each distinct segment encoded only once.
    """
    data, offsets = from_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
    segment_pieces = map(
        regex.compile(SPLIT_PATTERN).findall, segments.dictionary.to_numpy(False)
    )
    pieces, n_pieces = from_list_array(pa.array(segment_pieces, pa.list_(pa.string())))
    pieces, counts = pieces.dictionary_encode(), []
    for encoding in encodings:
        tokens_per_piece = np.fromiter(
            map(len, map(encoding.encode_ordinary, pieces.dictionary.to_numpy(False))),
            np.int64,
        )
        tokens_per_segment = row_sums(
            tokens_per_piece[pieces.indices.to_numpy()], lengths_to_offsets(n_pieces)
        )
        counts.append(
            row_sums(
                tokens_per_segment[segments.indices.to_numpy()],
                np.searchsorted(boundaries, offsets),
            )
        )
    return to_list_array(
        np.stack(counts, axis=1).ravel(), np.arange(len(texts) + 1) * len(encodings)
    )


class TokenLedger:
    """A file-backed ledger of signed per-document token counts and their running totals.

    Each batch writes its entries and the new totals to its own directory, and becomes visible once a numbered commit
    file references it. Commits are idempotent by batch ID, so a job can replay any batch after a failure. Concurrency
    is optimistic: on a commit conflict, the writer retries from the latest state. A null source or language forms its
    own group, and a null count is treated as 0.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._commits = []

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` by source, language and tokenizer, omitting empty groups."""
        self._catch_up()
        return self._latest_totals()

    def post(self, batch_id: str, entries: DataFrame) -> bool:
        """Add entries with `sign` 1 and retract those with `sign` -1. Return whether the batch was new.

        Suited to a change feed that includes pre-images. Reads only the batch and the latest totals.
        """
        return self._commit(batch_id, lambda: entries)

    def apply(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Delete documents by `doc_id`, then upsert counts. Return whether the batch was new.

        Existing entries are retracted, so an update may also change the source or language. Deleting an unknown
        document is a no-op. Rows with a null ID are dropped, and duplicates on ID and tokenizer resolve to the row
        with the most tokens. An empty batch is committed without changing the totals.
        """
        if self._is_committed(batch_id):
            return False
        empty_df = create_literal_dataframe(self._spark, [], ENTRY_SCHEMA)
        valid_df = drop_null_rows(
            empty_df if counts is None else counts, "doc_id", "tokenizer"
        )
        max_row = F.max(struct("n_tokens", "source", "lang")).alias("row")
        with scratch_tables(self._spark) as store:
            upserts = store(
                valid_df.groupBy("doc_id", "tokenizer")
                .agg(max_row)
                .select("doc_id", "tokenizer", "row.*")
            )
            deletes = (empty_df if deleted is None else deleted).select(
                "doc_id", lit(None).alias("tokenizer")
            )
            change_aggs = collect_set("tokenizer").alias("revised"), bool_or(
                isnull("tokenizer")
            ).alias("is_deleted")
            changed_docs = store(
                upserts.select("doc_id", "tokenizer")
                .union(deletes)
                .groupBy("doc_id")
                .agg(*change_aggs)
            )
            additions = upserts.withColumn("sign", lit(1))
            return self._commit(
                batch_id, lambda: additions.unionByName(self._retractions(changed_docs))
            )

    def _retractions(self, changed_docs: DataFrame) -> DataFrame:
        """Return entries that cancel the changed documents' current counts, skipping batches outside their ID range."""
        min_id, max_id = changed_docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        entry_paths = [
            files.join(self._path, commit["folder"], "entries")
            for commit in self._commits
            if None not in (min_id, commit["low"])
            and commit["low"] <= max_id
            and min_id <= commit["high"]
        ]
        if not entry_paths:
            return create_literal_dataframe(self._spark, [], ENTRY_SCHEMA)
        entries = (
            self._spark.read.schema(ENTRY_SCHEMA)
            .parquet(*entry_paths)
            .filter(col("doc_id").between(min_id, max_id))
        )
        affected = entries.join(changed_docs, "doc_id").filter(
            "is_deleted OR array_contains(revised, tokenizer)"
        )
        retractions = affected.groupBy("doc_id", *GROUP_KEYS, "n_tokens").agg(
            (-F.sum("sign")).cast("int").alias("sign")
        )
        return retractions.filter("sign <> 0")

    def _commit(self, batch_id: str, make_entries: Callable[[], DataFrame]) -> bool:
        while not self._is_committed(batch_id):
            batch_dir = f"batch-{uuid.uuid4().hex}"
            entries_path = files.join(self._path, batch_dir, "entries")
            make_entries().to(StructType.fromDDL(ENTRY_SCHEMA)).write.parquet(
                entries_path
            )
            entries = self._spark.read.schema(ENTRY_SCHEMA).parquet(entries_path)
            deltas = entries.select(
                *GROUP_KEYS, "sign", col("sign") * coalesce("n_tokens", lit(0))
            )
            sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
            totals = self._latest_totals().union(deltas).groupBy(GROUP_KEYS).agg(*sums)
            totals.filter("n_documents <> 0 OR n_tokens <> 0").write.parquet(
                files.join(self._path, batch_dir, "totals")
            )

            min_id, max_id = entries.agg(F.min("doc_id"), F.max("doc_id")).first()
            commit = {
                "batch_id": batch_id,
                "folder": batch_dir,
                "low": min_id,
                "high": max_id,
            }
            try:
                files.publish_json(self._spark, self._next_commit_path(), commit)
            except FileExistsError:
                continue
            return True
        return False

    def _is_committed(self, batch_id: str) -> bool:
        self._catch_up()
        return any(commit["batch_id"] == batch_id for commit in self._commits)

    def _catch_up(self) -> None:
        while files.exists(self._spark, self._next_commit_path()):
            self._commits.append(files.read_json(self._spark, self._next_commit_path()))

    def _next_commit_path(self) -> str:
        return files.version_path(
            files.join(self._path, "commits"), len(self._commits) + 1
        )

    def _latest_totals(self) -> DataFrame:
        if not self._commits:
            return create_literal_dataframe(self._spark, [], TOTALS_SCHEMA)
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(
            files.join(self._path, self._commits[-1]["folder"], "totals")
        )
