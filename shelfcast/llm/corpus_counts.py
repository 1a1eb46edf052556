"""Look up corpus-wide counts of each document's hashed features, shuffling only a few bytes per feature.

Documents are hash-partitioned into blocks by id. Each block pre-aggregates its features and sends each distinct one
once, to the bucket that owns its hash range. The bucket responds with the totals in request order, so the exchange
carries no document ids, and even a feature found in a third of the corpus costs only one entry per sender. Block
contents depend only on the data, so a retried task sends the same requests.

With a million buckets, a block would send one row per feature. Each sender is therefore limited to `FAN_OUT`
receivers. When there are more buckets, relays combine the requests of adjacent senders for a wider hash range and
forward them. One level of relays scales to about 140 TB of text, and each task still processes only one or two
blocks' worth of data.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, pmod, xxhash64

from shelfcast.llm.arrays import (
    from_binary_array,
    mark_run_starts,
    row_sums,
    find_runs,
    to_binary_array,
)
from shelfcast.operators.columns import drop_null_rows

BLOCK_BYTES = 2**22
BLOCKS_PER_BUCKET = 2
FAN_OUT = 2**12
MAX_COUNT = np.iinfo(np.uint16).max

REQUEST_SCHEMA = "bucket long, sender long, features binary, counts binary"
RESPONSE_SCHEMA = "bucket long, sender long, counts binary"


def map_with_corpus_counts(
    documents: DataFrame,
    count_features: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    map_block: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply `map_block` to each block of (`doc_id`, `text`) rows and the corpus totals of that block's features.

    `count_features` returns a block's distinct 64-bit features in ascending order, and their counts. Totals are
    consistent across blocks. They saturate at `MAX_COUNT` and otherwise never undercount, but they overcount the
    rare features that collide on both bucket and low 32 bits. Rows with a null `doc_id` are dropped, and the rest
    are deduplicated by `doc_id`, keeping the lexicographically greatest text.
    """
    texts = drop_null_rows(documents, "doc_id").select(
        col("doc_id").cast("long"), col("text").cast("string")
    )
    n_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0] or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    stage = ShuffleStage.towards(math.ceil(n_blocks / BLOCKS_PER_BUCKET), fan_out)

    def build_requests(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return stage.ask(key[0], *count_features(_deduplicate_by_doc_id(block)))

    def process_responses(block: pa.Table, answers: pa.Table) -> pa.Table:
        return map_block(_deduplicate_by_doc_id(block), _merge_responses(answers))

    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(n_blocks))
    ).repartition("block")
    responses = stage.answers(
        blocks.groupBy("block").applyInArrow(build_requests, REQUEST_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(process_responses, schema)
    )


@dataclass(frozen=True)
class ShuffleStage:
    """One shuffle stage: each sender writes to `width` of `n_buckets` hash ranges, and `n_further` stages follow."""

    width: int
    n_buckets: int
    n_further: int

    @classmethod
    def towards(cls, n_buckets: int, fan_out: int = FAN_OUT) -> Self:
        """Plan the fewest equal-width stages that reach at least `n_buckets` hash ranges, and return the first."""
        if fan_out < 2:
            raise ValueError("A sender must be able to write to at least two receivers")
        n_stages = 1
        while fan_out**n_stages < n_buckets:
            n_stages += 1
        width = min(math.ceil(n_buckets ** (1 / n_stages)), fan_out)
        return cls(width, width, n_stages - 1)

    def ask(
        self, sender: pa.Scalar, features: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build one request row per bucket from sorted features. Only relays need the high bits that select a bucket."""
        buckets = ((features >> 32) * np.uint64(self.n_buckets) >> 32).astype(np.int64)
        bucket_starts = np.flatnonzero(mark_run_starts(buckets))
        offsets = np.append(bucket_starts, len(features))
        return pa.table(
            {
                "bucket": buckets[bucket_starts],
                "sender": pa.repeat(sender, len(bucket_starts)),
                "features": to_binary_array(
                    features.astype(np.uint64 if self.n_further else np.uint32), offsets
                ),
                "counts": to_binary_array(
                    np.minimum(counts, MAX_COUNT).astype(np.uint16), offsets
                ),
            }
        )

    def answers(self, questions: DataFrame) -> DataFrame:
        """Return one response row of corpus totals for each request row."""
        if not self.n_further:
            return questions.groupBy("bucket").applyInArrow(
                _aggregate_requests, RESPONSE_SCHEMA
            )
        next_stage = ShuffleStage(
            self.width, self.n_buckets * self.width, self.n_further - 1
        )

        def forward_requests(
            key: tuple[pa.Scalar, ...], requests: pa.Table
        ) -> pa.Table:
            features, inverse = np.unique(
                from_binary_array(requests["features"], np.uint64)[0],
                return_inverse=True,
            )
            return next_stage.ask(
                key[0],
                features,
                np.bincount(
                    inverse, from_binary_array(requests["counts"], np.uint16)[0]
                ),
            )

        relay_requests = questions.withColumn(
            "relay", expr(f"sender DIV {self.width}")
        ).repartition("relay", "bucket")
        responses = next_stage.answers(
            relay_requests.groupBy("relay", "bucket").applyInArrow(
                forward_requests, REQUEST_SCHEMA
            )
        )
        responses_by_relay = responses.withColumn(
            "wider", expr(f"bucket DIV {self.width}")
        ).groupBy("sender", "wider")
        return (
            relay_requests.groupBy("relay", "bucket")
            .cogroup(responses_by_relay)
            .applyInArrow(_route_responses, RESPONSE_SCHEMA)
        )


def _deduplicate_by_doc_id(block: pa.Table) -> pa.Table:
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    return sorted_block.filter(mark_run_starts(sorted_block["doc_id"].to_numpy()))


def _merge_responses(answers: pa.Table) -> np.ndarray:
    """Concatenate one sender's responses into an array of totals aligned with its features."""
    return from_binary_array(answers.sort_by("bucket")["counts"], np.uint16)[0]


def _aggregate_requests(questions: pa.Table) -> pa.Table:
    features, offsets = from_binary_array(questions["features"], np.uint32)
    counts, _ = from_binary_array(questions["counts"], np.uint16)
    # Packing each feature with its index and sorting is several times faster than an argsort.
    packed = np.sort(
        features.astype(np.uint64) << 32 | np.arange(len(features), dtype=np.uint64)
    )
    order = packed.astype(np.uint32)
    run_starts, run_lengths = find_runs(mark_run_starts(packed >> 32))
    sums = row_sums(counts[order], np.append(run_starts, len(order)))
    totals = np.empty(len(order), np.uint16)
    totals[order] = np.repeat(
        np.minimum(sums, MAX_COUNT).astype(np.uint16), run_lengths
    )
    return _build_response(questions, totals, offsets)


def _route_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    features, offsets = from_binary_array(questions["features"], np.uint64)
    return _build_response(
        questions,
        _merge_responses(answers)[np.unique(features, return_inverse=True)[1]],
        offsets,
    )


def _build_response(
    questions: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return questions.select(["bucket", "sender"]).append_column(
        "counts", to_binary_array(totals, offsets)
    )
