"""Mix sources by temperature sampling: weights are token shares raised to a power from 0 (uniform) to 1 (proportional).

Each source is read as a stream of epochs. Each epoch reshuffles the source's blocks and the documents within each
block, and the stream is truncated at the source's token budget. With n documents there are about sqrt(n) blocks of
at most about sqrt(n) documents, so no step sorts an entire source in a single task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from shelfcast.llm.text import WORD_PATTERN
from shelfcast.operators.columns import drop_null_rows
from shelfcast.operators.joins import null_safe_join
from shelfcast.sources.workspace import materialize_as_parquet

BISECTION_ITERATIONS = 50

# The default target entropy lies this fraction of the way from the corpus entropy to that of uniform weights.
DEFAULT_ENTROPY_RATIO = 0.8


@dataclass(frozen=True)
class TemperatureMixer:
    """Samples `total_tokens` tokens, defaulting to the size of the corpus.

    Uses the largest exponent whose weights reach `target_entropy` bits. If that would repeat any source more than
    `max_epochs` times, uses the smallest exponent that stays within the limit.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    total_tokens: int | None = None
    seed: int = 0

    def budgets(self, sources: DataFrame) -> DataFrame:
        """Add `exponent`, `weight` and token `budget` columns, given one row per source with `source_tokens` > 0.

        Sources of equal size have equal weights, and N tokens allow fewer than sqrt(2 N) distinct sizes, so the
        search runs on a histogram of sizes regardless of the number of sources.
        """
        histogram = (
            sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
        )
        sizes, n_sources = (
            column.to_numpy().astype(float) for column in histogram.columns
        )
        total = (
            float(sizes @ n_sources) if self.total_tokens is None else self.total_tokens
        )
        exponent = self._exponent(sizes, n_sources, total) if len(sizes) else 1.0
        weight = F.pow("source_tokens", exponent) / float(sizes**exponent @ n_sources)
        budget = F.round(weight * total).cast("long")
        return sources.withColumns(
            {"exponent": lit(exponent), "weight": weight, "budget": budget}
        )

    def draw(self, documents: DataFrame, tokens: Column | None = None) -> DataFrame:
        """Sample documents (`doc_id`, `source`, `text`), returning one row each time a document is selected.

        The output has `doc_id`, `source`, `n_tokens`, a zero-based `epoch`, the source's `weight` and `budget`, the
        `exponent`, and a `position` from 0 to 1 that interleaves the sources evenly. A document is included in full
        if its midpoint is within the budget, so each source misses its budget by at most half a document.

        `tokens` defaults to the word count. Documents with no tokens and rows with a null id are never sampled; rows
        are deduplicated by id, keeping the longest. A null source is treated as a separate source. The sample is
        deterministic given the rows and the seed. Other columns are ignored, and empty input returns no rows.
        """
        tokens = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
        doc_sizes = drop_null_rows(documents, "doc_id").select(
            "doc_id", "source", tokens.cast("long").alias("n_tokens")
        )
        longest = F.max(struct("n_tokens", "source")).alias("row")
        doc_sizes = materialize_as_parquet(
            doc_sizes.groupBy("doc_id")
            .agg(longest)
            .select("doc_id", "row.*")
            .filter("n_tokens > 0")
        )
        doc_blocks = doc_sizes.withColumn(
            "block", pmod(self._lot("doc_id"), lit(math.isqrt(doc_sizes.count()) + 1))
        )

        scheduled_docs = null_safe_join(
            doc_blocks, self._scheduled_blocks(doc_blocks), ["source", "block"]
        )
        block_window = Window.partitionBy("source", "block", "epoch").orderBy(
            self._lot("epoch", "doc_id"), "doc_id"
        )
        midpoint = (
            col("block_start")
            + F.sum("n_tokens").over(block_window)
            - col("n_tokens") / 2
        )
        sampled_docs = scheduled_docs.withColumn(
            "position", midpoint / col("budget")
        ).filter("position < 1")
        return sampled_docs.select(
            "doc_id",
            "source",
            "epoch",
            "n_tokens",
            "position",
            "weight",
            "budget",
            "exponent",
        )

    def _scheduled_blocks(self, doc_blocks: DataFrame) -> DataFrame:
        """Return one row per block and epoch that starts within the budget, with its starting token offset."""
        blocks = doc_blocks.groupBy("source", "block").agg(
            F.sum("n_tokens").alias("block_tokens")
        )
        budgets = self.budgets(
            doc_blocks.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
        )
        epochs = sequence(
            lit(0), floor(col("budget") / col("source_tokens")).cast("int")
        )
        block_epochs = null_safe_join(blocks, budgets, ["source"]).withColumn(
            "epoch", explode(epochs)
        )
        epoch_window = Window.partitionBy("source", "epoch").orderBy(
            self._lot("source", "epoch", "block"), "block"
        )
        start = (
            col("epoch") * col("source_tokens")
            + F.sum("block_tokens").over(epoch_window)
            - col("block_tokens")
        )
        return block_epochs.withColumn("block_start", start).filter(
            "block_start < budget"
        )

    def _lot(self, *columns: str) -> Column:
        return xxhash64(lit(self.seed), *columns)

    def _exponent(
        self, sizes: np.ndarray, n_sources: np.ndarray, total: float
    ) -> float:
        """Find the exponent by bisection. Entropy and the maximum epoch count both decrease as it increases."""

        def weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ n_sources)

        def entropy(exponent: float) -> float:
            return -(weights(exponent) * np.log2(weights(exponent))) @ n_sources

        if total > self.max_epochs * (sizes @ n_sources):
            raise ValueError(
                f"{total:.0f} tokens are more than {self.max_epochs} epochs of the whole corpus"
            )
        target = self.target_entropy
        if target is None:
            target = entropy(1) + DEFAULT_ENTROPY_RATIO * (entropy(0) - entropy(1))
        return max(
            _bisect_threshold(lambda exponent: entropy(exponent) < target),
            _bisect_threshold(
                lambda exponent: (total * weights(exponent) / sizes).max()
                <= self.max_epochs
            ),
        )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] at which a monotonic predicate is true, or 1 if it is never true."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
