"""Train the hashed maximum-entropy model from `maxent` on a full corpus, and score documents with it.

Training uses iterative parameter mixing (McDonald et al., 2010). The corpus is hash-partitioned into shards. In each
step, a subset of the shards runs gradient updates from the current weights, and their deltas are averaged, weighting
each row by its example count per shard. Sharding depends only on the data, so cluster size does not affect the model.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, log10, pmod, xxhash64

from shelfcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.maxent import (
    FAN_OUT,
    LEAVES_PER_SLOT,
    N_SLOTS,
    FactoredSoftmax,
    tokenize,
)
from shelfcast.llm.text import map_text_batches, iter_slices
from shelfcast.llm.vocabulary import select_most_frequent, with_rare_word_totals
from shelfcast.operators.quantiles import compact_value_counts
from shelfcast.sources.workspace import (
    eager_shuffle_cleanup,
    scratch_tables,
    materialize_as_parquet,
)

# The weight table is shuffled in stripes, so each task averages one stripe from a bounded number of shards.
N_STRIPES = 32
SHARDS_PER_AVERAGE = 64
WEIGHT_DELTA_SCHEMA = "shard long, stripe long, change binary, n_examples binary"

PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_frequent long, frequent_part double, context_part double, rare_words array<long>, "
    "lift array<double>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The weight table has 2 ** `table_bits` rows of 64 bytes; `n_steps` steps make up one epoch.

    `broadcast_words` affects performance only, not results.
    """

    table_bits: int = 18
    n_steps: int = 4
    shard_tokens: int = 2**21
    broadcast_words: int = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `vocabulary` holds the count of every training word; `frequent` is the broadcast subset."""

    vocabulary: DataFrame
    frequent: pd.Series
    softmax: FactoredSoftmax
    slot_words: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> Self:
        """Train on each row's full `text`; `doc_id` is only used for sharding. Empty input gives uniform slots."""
        batch_counts = map_text_batches(
            documents,
            [col("text").cast("string")],
            _count_words,
            "word long, spelling long, n long",
        )
        vocabulary = materialize_as_parquet(
            batch_counts.groupBy("word").agg(
                F.min("spelling").alias("spelling"), F.sum("n").alias("n")
            )
        )
        frequent = select_most_frequent(
            vocabulary.select("word", "n"), "n", config.broadcast_words
        )
        counts = pd.Series(frequent["n"].to_numpy(), frequent["word"].to_numpy())
        boundaries = _compute_slot_boundaries(vocabulary)

        bucketizer = Bucketizer(
            splits=[-np.inf, *boundaries.tolist(), np.inf],
            inputCol="spelling",
            outputCol="slot",
        )
        leaf = col("slot").cast("long") * LEAVES_PER_SLOT + pmod(
            "word", lit(LEAVES_PER_SLOT)
        )
        leaves, *leaf_stats = (
            bucketizer.transform(vocabulary)
            .groupBy(leaf)
            .agg(F.sum("n"), count("*"))
            .toArrow()
            .columns
        )
        totals = np.zeros((2, N_SLOTS * LEAVES_PER_SLOT), np.int64)
        totals[:, leaves.to_numpy()] = [column.to_numpy() for column in leaf_stats]
        softmax = FactoredSoftmax.of(boundaries, *totals)
        slot_words = totals[1].reshape(N_SLOTS, -1).sum(axis=1)
        return cls(
            vocabulary, counts, softmax, slot_words, _train(documents, softmax, config)
        )

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including one end token per text."""
        return int(self.softmax.slot_counts.sum())

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

        `score` is the log10 probability of the full text and its end token, with one out-of-vocabulary word per
        slot. `base_score` is the same under a unigram baseline with add-one smoothing. Null text is treated as
        empty, so only its end token is scored. Duplicate rows and rows with a null id are scored normally, other
        columns are ignored, and empty input returns no rows.
        """
        model_broadcast = documents.sparkSession.sparkContext.broadcast(
            (self.frequent, self.weights)
        )
        softmax = self.softmax
        log_slot_mass = np.log10(self.softmax.slot_counts + self.slot_words + 1)

        def score_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            frequent, weights = model_broadcast.value
            tokens = tokenize(texts)
            slots = softmax.slots(tokens)
            words = tokens.hashes.view(np.int64)
            counts = frequent.reindex(words, fill_value=0).to_numpy()
            text_indices = lengths_to_row_indices(tokens.counts)
            n_rare = row_sums(counts == 0, lengths_to_offsets(tokens.counts))
            slot_log_probs, lift = softmax.log10_factors(tokens, slots, weights)
            return [
                tokens.counts,
                tokens.counts - n_rare,
                np.bincount(text_indices, np.log10(counts + 1)),
                np.bincount(
                    text_indices,
                    slot_log_probs - log_slot_mass[slots] + lift * (counts > 0),
                ),
                to_list_array(words[counts == 0], lengths_to_offsets(n_rare)),
                to_list_array(lift[counts == 0], lengths_to_offsets(n_rare)),
            ]

        is_known = col("n").isNotNull().cast("long")
        scored = with_rare_word_totals(
            map_text_batches(
                documents,
                [col("text").cast("string")],
                score_batch,
                PARTIAL_SCORE_SCHEMA,
                keep=["doc_id"],
            ),
            lambda words: words.join(
                self.vocabulary.select("word", "n"), "word", "left"
            ),
            {
                "n_rare_known": is_known,
                "rare_part": log10(col("n") + 1),
                "rare_lift": is_known * col("lift"),
            },
            beside=["lift"],
        )
        word_part = col("frequent_part") + col("rare_part")
        log_unigram_mass = math.log10(self.n_tokens + int(self.slot_words.sum()) + 1)
        return scored.select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + col("n_rare_known")).alias("n_known"),
            (word_part - col("n_tokens") * log_unigram_mass).alias("base_score"),
            (word_part + col("context_part") + col("rare_lift")).alias("score"),
        )


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    tokens = tokenize(texts)
    word_indices, words = pd.factorize(tokens.hashes.view(np.int64))
    spellings = np.empty(len(words), np.int64)
    spellings[word_indices] = tokens.spellings
    return [words, spellings, np.bincount(word_indices)]


def _compute_slot_boundaries(vocabulary: DataFrame) -> np.ndarray:
    """Return the slot split points: around each of the most frequent spellings, and at even quantiles of the rest."""
    probabilities = np.arange(1, N_SLOTS // 2) / (N_SLOTS // 2)
    with scratch_tables(vocabulary.sparkSession) as materialize:
        spellings = materialize(
            vocabulary.groupBy(col("spelling").cast("double"))
            .sum("n")
            .toDF("value", "frequency")
        )
        frequent = [
            row.value
            for row in spellings.orderBy(desc("frequency"), "value").take(N_SLOTS // 4)
        ] or [0.0]
        remaining = compact_value_counts(
            spellings.where(~col("value").isin(frequent)), [], probabilities.tolist()
        ).toArrow()
    values, counts = (
        column.to_numpy() for column in remaining.sort_by("value").columns
    )
    quantiles = (
        values[
            np.searchsorted(
                counts.cumsum(), np.floor((counts.sum() - 1) * probabilities), "right"
            )
        ]
        if remaining
        else []
    )
    return np.unique([*frequent, *np.add(frequent, 1), *quantiles]).astype(np.int64)


def _train(
    documents: DataFrame, softmax: FactoredSoftmax, config: TrainingConfig
) -> np.ndarray:
    spark = documents.sparkSession
    weights = np.zeros((2**config.table_bits, FAN_OUT), np.float32)
    n_seen = np.zeros(2**config.table_bits)
    n_shards = math.ceil(
        softmax.slot_counts.sum() / (config.n_steps * config.shard_tokens)
    )
    hashed_texts = documents.select(
        xxhash64("doc_id", "text").alias("lot"), col("text").cast("string")
    )
    for step in range(config.n_steps if n_shards else 0):
        state_broadcast = spark.sparkContext.broadcast((weights, n_seen))
        step_texts = hashed_texts.where(pmod("lot", lit(config.n_steps)) == step)
        with eager_shuffle_cleanup(spark):
            deltas = (
                _compute_averaged_deltas(step_texts, n_shards, softmax, state_broadcast)
                .toArrow()
                .sort_by("stripe")
            )
        state_broadcast.destroy()
        if len(deltas):
            weights = weights + from_binary_array(deltas["change"], np.float16)[
                0
            ].reshape(weights.shape)
            n_seen = n_seen + from_binary_array(deltas["n_examples"], np.float32)[0]
    return weights


def _compute_averaged_deltas(
    texts: DataFrame, n_shards: int, softmax: FactoredSoftmax, start: Broadcast
) -> DataFrame:
    """Train each shard from the weights in `start` and average the deltas by tree aggregation, one row per stripe."""

    def train_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        initial_weights, initial_n_seen = start.value
        # Unpickled arrays have their own dtype object, which sends `np.add.at` down a much slower code path.
        weights = initial_weights.view(np.float32).copy()
        n_seen = initial_n_seen.view(np.float64).copy()
        sorted_shard = shard.sort_by("lot")
        for batch in iter_slices(sorted_shard, sorted_shard["text"]):
            softmax.learn(tokenize(batch["text"]), weights, n_seen)
        return _build_stripe_table(
            key[0],
            np.arange(N_STRIPES),
            weights - initial_weights,
            n_seen - initial_n_seen,
        )

    shards = texts.withColumn("shard", pmod(xxhash64("lot"), lit(n_shards)))
    deltas = shards.groupBy("shard").applyInArrow(train_shard, WEIGHT_DELTA_SCHEMA)
    while n_shards > 1:
        n_shards = math.ceil(n_shards / SHARDS_PER_AVERAGE)
        grouped = deltas.withColumn("shard", col("shard") % n_shards).groupBy(
            "shard", "stripe"
        )
        deltas = grouped.applyInArrow(_average_stripe_deltas, WEIGHT_DELTA_SCHEMA)
    return deltas


def _average_stripe_deltas(key: tuple[pa.Scalar, ...], stripes: pa.Table) -> pa.Table:
    deltas = from_binary_array(stripes["change"], np.float16)[0].reshape(
        len(stripes), -1, FAN_OUT
    )
    n_examples = (
        from_binary_array(stripes["n_examples"], np.float32)[0]
        .reshape(len(stripes), -1, 1)
        .astype(np.float64)
    )
    total = n_examples.sum(axis=0)
    mean = sum(
        delta * weight for delta, weight in zip(deltas, n_examples)
    ) / np.maximum(total, 1)
    return _build_stripe_table(key[0], np.array([key[1].as_py()]), mean, total)


def _build_stripe_table(
    shard: pa.Scalar, stripes: np.ndarray, change: np.ndarray, n_examples: np.ndarray
) -> pa.Table:
    row_offsets = np.arange(len(stripes) + 1) * len(change) // len(stripes)
    return pa.table(
        {
            "shard": pa.repeat(shard, len(stripes)),
            "stripe": stripes,
            "change": to_binary_array(
                change.astype(np.float16).ravel().view(np.uint16), row_offsets * FAN_OUT
            ),
            "n_examples": to_binary_array(
                n_examples.astype(np.float32).ravel(), row_offsets
            ),
        }
    )
