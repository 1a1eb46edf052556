"""Exact substring deduplication with prefix-partitioned suffix trees, keeping the first occurrence.

Most suffixes diverge near the root, and shuffling them would move twenty times the corpus size. Two lossless
pruning steps shrink the input before the trees (`suffix_trees`) detect duplicates:

- A window can only repeat if its seed does. The seed is the window's minimizer: the half-length word n-gram with the
  smallest hash. Only passages whose seeds occur at least twice in the corpus are retained.
- Passages are split by content-defined chunking and deduplicated, so only the earliest copy enters the tree. A
  group of duplicates therefore adds few leaves, regardless of its size.

Finally, the duplicate windows in each document are merged into maximal repeated spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, lag, lit, struct

from shelfcast.llm.arrays import (
    intervals_to_mask,
    from_list_array,
    mix64,
    lengths_to_offsets,
    mark_run_starts,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    find_runs,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.corpus_counts import BLOCK_BYTES, map_with_corpus_counts
from shelfcast.llm.documents import deduplicate_documents, make_unique_column_name
from shelfcast.llm.suffix_trees import SuffixTree
from shelfcast.llm.text import Words, hash_ngrams, map_text_batches
from shelfcast.sources.workspace import scratch_tables, materialize_as_parquet

PASSAGE_SCHEMA = "doc_id long, start int, n_windows int, words string"
SEEDS_PER_PASSAGE = 4
MAX_PASSAGE_WINDOWS = 256


@dataclass(frozen=True)
class SubstringDedup:
    """Finds words in documents (`doc_id`, `text`) covered by a window of `window` words that occurred earlier.

    Occurrences are ordered by document id, then by position, and are matched against the original input. Words are
    split on ASCII whitespace and compared without normalisation. Null, blank and short texts are unchanged, and
    long texts are never truncated. Rows with a null id are dropped, and rows with the same id are deduplicated by
    keeping the maximum text. Empty input yields empty output.
    `group_suffixes` and `block_bytes` affect performance only.
    """

    window: int = 20
    group_suffixes: int = 2**18
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A window needs at least one word")

    def repeated_spans(self, documents: DataFrame) -> DataFrame:
        """Return maximal repeated spans as (`doc_id`, `start`, `end`), in zero-based word offsets, end exclusive."""
        with scratch_tables(documents.sparkSession) as materialize:
            passages = materialize(
                map_with_corpus_counts(
                    documents,
                    self._count_seeds,
                    self._passages,
                    PASSAGE_SCHEMA,
                    self.block_bytes,
                )
            )
            earliest = F.min(struct("doc_id", "start", "n_windows")).alias("earliest")
            distinct_passages = materialize(
                passages.groupBy("words").agg(earliest).select("earliest.*", "words")
            )
            duplicate_passages = passages.drop("words").join(
                distinct_passages, ["doc_id", "start"], "left_anti"
            )
            duplicate_windows = SuffixTree(self.window, self.group_suffixes).repeats(
                distinct_passages, materialize
            )
            return materialize_as_parquet(
                self._chain(
                    duplicate_passages.unionByName(
                        duplicate_windows.withColumn("n_windows", lit(1))
                    )
                )
            )

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Remove repeated spans from `text`, and add `n_words` (the original word count) and `n_removed`.

        Each span is removed along with its trailing whitespace; all other whitespace is preserved. Other columns
        pass through, but the two counts overwrite any columns with the same names.
        """
        spans_col = make_unique_column_name(documents, "spans")
        span_list = collect_list(struct("start", "end")).alias(spans_col)
        spans_by_doc = self.repeated_spans(documents).groupBy("doc_id").agg(span_list)
        with_spans = deduplicate_documents(documents).join(
            spans_by_doc, "doc_id", "left"
        )
        inputs = [col("text").cast("string"), spans_col]
        return map_text_batches(
            with_spans,
            inputs,
            _remove_spans,
            "text string, n_words long, n_removed long",
            documents.columns,
        )

    def _seeds(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window start indices, a mask of where the seed position changes, and the seed hashes there."""
        seed_length = (self.window + 1) // 2
        hashes = hash_ngrams(words.hashes(), seed_length)
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        n_candidates = self.window - seed_length + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        seed_positions = rolling_min[window_starts].astype(np.uint32)
        is_new_seed = mark_run_starts(seed_positions)
        return window_starts, is_new_seed, mix64(hashes[seed_positions[is_new_seed]])

    def _count_seeds(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._seeds(Words.of(block["text"]))[2], return_counts=True)

    def _passages(self, block: pa.Table, seed_counts: np.ndarray) -> pa.Table:
        """Extract runs of consecutive windows whose seeds occur more than once in the corpus."""
        words = Words.of(block["text"])
        window_starts, is_new_seed, seeds = self._seeds(words)
        seed_idx = np.cumsum(is_new_seed) - 1
        has_repeated_seed = (seed_counts[np.unique(seeds, return_inverse=True)[1]] > 1)[
            seed_idx
        ]
        is_boundary = is_new_seed & (seeds % SEEDS_PER_PASSAGE == 0)[seed_idx]
        window_starts = window_starts[has_repeated_seed]
        window_doc_idx = lengths_to_row_indices(words.counts)[window_starts]
        _, run_lengths = find_runs(
            is_boundary[has_repeated_seed]
            | mark_run_starts(
                window_doc_idx, window_starts - np.arange(len(window_starts))
            )
        )
        first_window_idx, n_windows = find_runs(
            concat_ranges(0, run_lengths) % MAX_PASSAGE_WINDOWS == 0
        )
        doc_idx = window_doc_idx[first_window_idx]
        starts = window_starts[first_window_idx]
        n_words = n_windows + self.window - 1
        return pa.table(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": (starts - words.offsets[doc_idx]).astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "words": pc.binary_join(
                    to_list_array(
                        words.strings(concat_ranges(starts, n_words)),
                        lengths_to_offsets(n_words),
                    ),
                    " ",
                ),
            }
        )

    def _chain(self, duplicates: DataFrame) -> DataFrame:
        """Merge overlapping or adjacent duplicate windows within each document."""
        window_spec = Window.partitionBy("doc_id").orderBy("start")
        intervals = duplicates.withColumn(
            "end", col("start") + col("n_windows") + (self.window - 1)
        )
        with_start_flag = intervals.withColumn(
            "opens", col("start") > lag("end", default=-1).over(window_spec)
        )
        with_span_id = with_start_flag.withColumn(
            "span", count_if("opens").over(window_spec)
        )
        bounds = F.min("start").alias("start"), F.max("end").alias("end")
        return with_span_id.groupBy("doc_id", "span").agg(*bounds).drop("span")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array | np.ndarray]:
    words = Words.of(texts)
    spans, n_spans = from_list_array(spans)
    text_idx = lengths_to_row_indices(n_spans)
    span_offsets = lengths_to_offsets(n_spans)
    start_word, end_word = (
        words.offsets[text_idx] + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    word_starts = np.append(words.starts, len(words.data))
    start_byte = word_starts[start_word]
    end_byte = np.minimum(word_starts[end_word], words.text_offsets[text_idx + 1])
    offsets = words.text_offsets - lengths_to_offsets(
        row_sums(end_byte - start_byte, span_offsets)
    )
    cleaned_texts = to_binary_array(
        words.data[~intervals_to_mask(start_byte, end_byte, len(words.data))], offsets
    ).view(pa.string())
    return [
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        words.counts,
        row_sums(end_word - start_word, span_offsets),
    ]
