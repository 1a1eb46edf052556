"""Pack documents into fixed-size training sequences, splitting only documents that are longer than a sequence.

Each piece starts in its own sequence. Pieces are assigned round-robin by length to groups of bounded size, so every
group has both long pieces and short ones to fill the gaps. Within a group, the swaps in `bin_search` fill some
sequences and empty others. Full sequences are final. The rest are randomly repartitioned into fewer groups, repeating
while the sequence count keeps falling. The search uses only the id and length of each piece.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.bin_search import swap_until_converged
from shelfcast.llm.documents import make_unique_column_name
from shelfcast.llm.text import map_text_batches, sanitize_text
from shelfcast.llm.token_ids import IdEncoder
from shelfcast.sources.workspace import (
    Materializer,
    scratch_tables,
    materialize_as_parquet,
)

# Small batches reuse the previous batch's memory for their working arrays; large ones keep allocating new pages.
ENCODE_BATCH_BYTES = 2**20

# Maximum number of groups whose pieces are sorted together in one window partition.
GROUPS_PER_DECK = 128

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# A sequence's id is the id of its first item.
PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_full boolean"
)


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of `capacity` tokens, appending `end_id` to each document.

    Each task packs about `group_pieces` pieces, and underfull sequences are regrouped for up to `max_passes` passes.
    """

    capacity: int = 2048
    end_id: int = 0
    group_pieces: int = 2**12
    max_passes: int = 8

    def cut(self, documents: DataFrame, tokenizer_path: Path) -> DataFrame:
        """Encode each row's full `text` with a `tokenizers` file, and split the ids every `capacity` tokens.

        Returns one row per piece: `doc_id`, the `piece` index, its `start` and `length` in the document, and `ids` as
        little-endian uint32. Null or empty text yields one piece holding only the end token. Duplicate rows and rows
        with a null id are processed normally, other columns are ignored, and empty input returns no rows.
        """
        encoder = documents.sparkSession.sparkContext.broadcast(
            IdEncoder(tokenizer_path.read_text(encoding="utf-8"))
        )
        inputs = [sanitize_text("text"), col("doc_id").cast("long")]
        return map_text_batches(
            documents,
            inputs,
            partial(self._cut_texts, encoder),
            PIECE_SCHEMA,
            max_bytes=ENCODE_BATCH_BYTES,
        )

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Assign each row a `sequence_id` and `offset` based on its `length`, which must be from 1 to `capacity`.

        Offsets are contiguous from 0. Duplicate rows are packed independently, and other columns are preserved.
        """
        item_col = make_unique_column_name(pieces, "item")
        length = col("length")
        length_error = raise_error(
            lit(f"The length of a piece must be from 1 to {self.capacity}")
        )
        validated_length = (
            when(length.between(1, self.capacity), length)
            .otherwise(length_error)
            .cast("long")
        )
        indexed_pieces = materialize_as_parquet(
            pieces.drop("sequence_id", "offset").withColumn(
                item_col, monotonically_increasing_id()
            )
        )
        with scratch_tables(pieces.sparkSession) as materialize:
            placements = self._places(
                indexed_pieces.select(item_col, validated_length).toDF(
                    "item", "length"
                ),
                materialize,
            )
            placements = materialize_as_parquet(
                placements.select(col("item").alias(item_col), "sequence_id", "offset")
            )
        return indexed_pieces.join(placements.hint("merge"), item_col).drop(item_col)

    @staticmethod
    def sequences(packed: DataFrame) -> DataFrame:
        """Aggregate packed pieces by `sequence_id` into `token_ids` and the pieces' `doc_ids` and `offsets`."""
        sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
        aggregated = packed.groupBy("sequence_id").agg(
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
            sorted_pieces["ids"].alias("ids"),
        )
        return map_text_batches(
            aggregated,
            ["ids"],
            _concat_token_ids,
            "token_ids array<long>",
            ["sequence_id", "doc_ids", "offsets"],
        )

    def _cut_texts(
        self, encoder: Broadcast, texts: pa.Array, doc_ids: pa.Array
    ) -> list[pa.Array | np.ndarray]:
        ids, n_ids = from_list_array(encoder.value.encode(texts))
        ids = np.insert(ids.to_numpy().astype("<u4"), np.cumsum(n_ids), self.end_id)
        n_ids = n_ids + 1
        n_pieces = -(-n_ids // self.capacity)
        doc_indices = lengths_to_row_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        start = piece_indices * self.capacity
        length = np.minimum(n_ids[doc_indices] - start, self.capacity)
        return [
            doc_ids.take(doc_indices),
            piece_indices.astype(np.int32),
            start,
            length,
            to_binary_array(ids, lengths_to_offsets(length)),
        ]

    def _places(self, items: DataFrame, materialize: Materializer) -> DataFrame:
        def pack_group(group: pa.Table) -> pa.Table:
            return _search(group, self.capacity)

        underfull = items.withColumn("sequence_id", col("item"))
        finished = []
        n_items = n_sequences = items.count()
        for pass_index in range(max(self.max_passes, 1)):
            n_groups = math.ceil(n_items / self.group_pieces) or 1
            hash_group = pmod(xxhash64("sequence_id", lit(pass_index)), lit(n_groups))
            grouped_items = underfull.withColumn(
                "group",
                (
                    _round_robin_group(n_groups)
                    if pass_index == 0 and n_groups > 1
                    else hash_group
                ),
            )
            placements = materialize(
                grouped_items.groupBy("group").applyInArrow(
                    pack_group, PLACEMENT_SCHEMA
                )
            )
            finished.append(placements.filter("is_full"))
            underfull = placements.filter("NOT is_full")
            is_first = col("offset") == 0
            is_underfull = ~col("is_full")
            n_sequences_after, n_underfull, n_items = placements.agg(
                *map(count_if, (is_first, is_first & is_underfull, is_underfull))
            ).first()
            if n_groups == 1 or n_sequences_after == n_sequences:
                break
            n_sequences = n_underfull
        return reduce(DataFrame.union, finished, underfull)


def _round_robin_group(n_groups: int) -> Column:
    """Assign groups round-robin by length within hash buckets, which stay bounded even if lengths are skewed."""
    n_buckets = math.ceil(n_groups / GROUPS_PER_DECK)
    bucket = pmod(xxhash64("item"), lit(n_buckets))
    groups_per_bucket = math.ceil(n_groups / n_buckets)
    return (
        bucket * groups_per_bucket
        + row_number().over(Window.partitionBy(bucket).orderBy("length", "item"))
        % groups_per_bucket
    )


def _search(items: pa.Table, capacity: int) -> pa.Table:
    items, bins = items.sort_by("item"), defaultdict(list)
    for row, sequence_id in enumerate(items["sequence_id"].to_pylist()):
        bins[sequence_id].append(row)
    rows, sizes = from_list_array(
        pa.array(
            swap_until_converged(bins.values(), items["length"].to_pylist(), capacity)
        )
    )
    item_ids, lengths = (
        items[name].take(rows).to_numpy() for name in ("item", "length")
    )
    bin_starts = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    token_offsets = lengths_to_offsets(lengths)
    is_full = np.repeat(
        np.diff(token_offsets[lengths_to_offsets(sizes)]) == capacity, sizes
    )
    columns = [
        item_ids,
        lengths,
        item_ids[bin_starts],
        token_offsets[:-1] - token_offsets[bin_starts],
        is_full,
    ]
    return pa.table(columns, ["item", "length", "sequence_id", "offset", "is_full"])


def _concat_token_ids(pieces: pa.Array) -> list[pa.Array]:
    flat_pieces, n_pieces = from_list_array(pieces)
    ids, offsets = from_binary_array(flat_pieces, np.dtype("<u4"))
    return [to_list_array(ids.astype(np.int64), offsets[lengths_to_offsets(n_pieces)])]
