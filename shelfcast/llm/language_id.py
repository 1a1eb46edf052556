"""Word-based language identification with character n-gram backoff (the HeLI method, Jauhiainen et al., 2016).

A word seen during training in any language is scored by its log relative frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known character n-grams, backing off to shorter ones as needed.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    desc,
    element_at,
    exp,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
)
from shelfcast.llm.text import Words, hash_spans, map_text_batches, sanitize_text
from shelfcast.llm.vocabulary import select_most_frequent, with_rare_word_totals
from shelfcast.operators.columns import drop_null_rows
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.sources.artifacts import Artifact
from shelfcast.sources.workspace import materialize_as_parquet

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1000

# A word or n-gram unseen in a language counts as this fraction of one occurrence in the largest language.
SMOOTHING_PSEUDOCOUNT = 0.5

# Batch size, in bytes of words, for n-gram extraction.
NGRAM_SLICE_BYTES = 2**18

RARE_NGRAMS_SCHEMA = "array<struct<key long, size long, counts array<long>>>"


@dataclass(frozen=True)
class LanguageIdentifier(Artifact):
    """A fitted language identification model that can be saved and loaded.

    `words` and `ngrams` hold per-language `counts` in the order of `languages`, which lists the most common first.
    `totals[0]` is the total word count per language, and `totals[n]` is the total count of n-grams of length n.
    """

    languages: list[str]
    totals: list[list[int]]
    words: DataFrame
    ngrams: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, max_ngram_size: int = 4) -> Self:
        """Fit the model on the full `text` of every row with a non-null `lang`. Words are lowercased runs of letters."""
        labeled = drop_null_rows(documents, "lang")
        language_counts = (
            labeled.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(language_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        languages = [row.lang for row in language_counts] or [UNDETERMINED_LANGUAGE]
        language_indices = range(len(languages))

        inputs = [
            sanitize_text("text"),
            array_position(lit(languages), col("lang").cast("string")) - 1,
        ]
        partial_word_counts = map_text_batches(
            labeled, inputs, _count_words, "word string, language long, n long"
        )
        counts = array(
            [
                F.sum(when(col("language") == i, col("n")).otherwise(0))
                for i in language_indices
            ]
        )
        words = materialize_as_parquet(
            partial_word_counts.groupBy("word").agg(
                counts.alias("counts"), F.sum("n").alias("n")
            )
        )

        count_ngrams = partial(_count_ngrams, max_ngram_size)
        schema = "size long, key long, counts array<long>, n long"
        partial_ngram_counts = map_text_batches(
            words, ["word", "counts"], count_ngrams, schema, max_bytes=NGRAM_SLICE_BYTES
        )
        summed_counts = array(
            [F.sum(col("counts")[i]) for i in language_indices]
        ).alias("counts")
        ngrams = materialize_as_parquet(
            partial_ngram_counts.groupBy("size", "key").agg(
                summed_counts, F.sum("n").alias("n")
            )
        )

        all_counts = ngrams.select("size", "counts").union(
            words.select(lit(0), "counts")
        )
        totals = dict(all_counts.groupBy("size").agg(summed_counts).collect())
        return cls(
            languages,
            [
                totals.get(size, [0] * len(languages))
                for size in range(max_ngram_size + 1)
            ],
            words,
            ngrams,
        )

    def predict(self, documents: DataFrame, broadcast_scores: int = 2**20) -> DataFrame:
        """Predict each row's language from its full `text` only, returning `doc_id`, `lang_pred`, `score` and `familiarity`.

        `score` is the softmax probability of the predicted language, multiplied by the fraction of words that could be
        scored. Text that is null or has no letters is labeled `und` with score 0, as is all text if the training data
        had no labels. Ties go to the more common language. Duplicate rows and rows with a null ID are processed like
        any other row, other columns are ignored, and empty input produces no rows.

        `familiarity` is low for text that is not in any language, even if one language clearly scores highest. It is a
        mean over words: 1 for a known word, otherwise the fraction of the word's longest n-grams that are known.

        Each of the two broadcast tables holds at most `broadcast_scores` scores. Rarer words and n-grams are looked up
        with joins, so the limit does not affect the results.
        """
        language_indices = range(len(self.languages))
        max_broadcast_rows = broadcast_scores // len(language_indices)
        hashed_words = map_text_batches(
            self.words,
            ["word"],
            lambda words: [_hash_words(words)],
            "key long",
            keep=["counts", "n"],
        )
        score_frequent = partial(
            _score_frequent_words,
            self._shared(hashed_words.withColumn("size", lit(0)), max_broadcast_rows),
        )
        frequent_ngrams = self._shared(self.ngrams, max_broadcast_rows)
        score_rare = partial(_score_rare_words, frequent_ngrams, np.array(self.totals))

        def add_rare_word_scores(words: DataFrame) -> DataFrame:
            with_counts = words.join(
                self.words.select("word", "counts"), "word", "left"
            )
            with_counts = self._with_rare_ngrams(with_counts, frequent_ngrams)
            inputs = ["word", "counts", "rare_ngrams"]
            schema = "scores array<double>, is_scored boolean, familiarity double"
            return map_text_batches(
                with_counts,
                inputs,
                score_rare,
                schema,
                words.columns,
                NGRAM_SLICE_BYTES,
            )

        schema = "n_words long, n_frequent long, scores array<double>, rare_words array<string>"
        scored = with_rare_word_totals(
            map_text_batches(
                documents,
                [sanitize_text("text")],
                score_frequent,
                schema,
                keep=["doc_id"],
            ),
            add_rare_word_scores,
            {"n_rare": col("is_scored").cast("long"), "n_familiar": col("familiarity")}
            | {f"rare_{i}": col("scores")[i] for i in language_indices},
        )
        # Words in a text are not independent, so scale the evidence to grow with the square root of the word count.
        damping = sqrt(greatest("n_words", lit(1)))
        evidence = array(
            [(col("scores")[i] + col(f"rare_{i}")) / damping for i in language_indices]
        )
        with_evidence = scored.withColumn("evidence", evidence).withColumn(
            "best", array_max("evidence")
        )
        return with_evidence.select("doc_id", *self._verdict())

    def _verdict(self) -> list[Column]:
        top_language = element_at(
            lit(self.languages), array_position("evidence", col("best")).cast("int")
        )
        softmax_denominator = aggregate(
            "evidence", lit(0.0), lambda acc, x: acc + exp(x - col("best"))
        )
        scored_fraction = try_divide(col("n_frequent") + col("n_rare"), "n_words")
        return [
            when(col("n_words") > 0, top_language)
            .otherwise(UNDETERMINED_LANGUAGE)
            .alias("lang_pred"),
            coalesce(scored_fraction / softmax_denominator, lit(0.0)).alias("score"),
            zeroifnull(
                try_divide(col("n_frequent") + col("n_familiar"), "n_words")
            ).alias("familiarity"),
        ]

    def _with_rare_ngrams(
        self, words: DataFrame, frequent_ngrams: Broadcast
    ) -> DataFrame:
        """Add `rare_ngrams`: for each word with null `counts`, its known n-grams that are missing from the broadcast."""
        if len(frequent_ngrams.value[0]) == self.ngrams.count():
            return words.withColumn("rare_ngrams", lit(None).cast(RARE_NGRAMS_SCHEMA))
        oov_words = words.where("counts IS NULL")
        find_missing = partial(
            _find_missing_ngrams, frequent_ngrams, len(self.totals) - 1
        )
        lookup_keys = materialize_as_parquet(
            map_text_batches(
                oov_words,
                ["word"],
                find_missing,
                "word long, key long",
                max_bytes=NGRAM_SLICE_BYTES,
            )
        )
        ngrams = self.ngrams.select(
            "key", struct("key", "size", "counts").alias("ngram")
        )
        lookup_results = join_group_aggregates(
            lookup_keys,
            lookup_keys.groupBy("key").count().join(ngrams, "key"),
            ["key"],
            "count",
        )
        ngrams_by_word = lookup_results.groupBy(col("word").alias("key")).agg(
            collect_set("ngram").alias("rare_ngrams")
        )
        hashed_words = map_text_batches(
            words,
            ["word"],
            lambda word_batch: [_hash_words(word_batch)],
            "key long",
            words.columns,
        )
        return hashed_words.join(ngrams_by_word, "key", "left")

    def _shared(self, counts_df: DataFrame, max_rows: int) -> Broadcast:
        """Broadcast the keys and scores of the `max_rows` most frequent rows."""
        score_table = _build_score_table(
            select_most_frequent(counts_df, "n", max_rows), np.array(self.totals)
        )
        return counts_df.sparkSession.sparkContext.broadcast(score_table)


def _build_score_table(
    table: pa.Table, totals: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the distinct keys and their scores from a table with `key`, `size` and `counts` columns."""
    keys, first_indices = np.unique(table["key"].to_numpy(), return_index=True)
    counts = _list_array_to_matrix(table["counts"], totals.shape[1])[first_indices]
    sizes = table["size"].to_numpy()[first_indices]
    return pd.Index(keys), _compute_log_frequencies(counts, totals[sizes])


def _compute_log_frequencies(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    totals = np.maximum(totals, 1)
    return np.log(
        counts / totals + SMOOTHING_PSEUDOCOUNT / totals.max(axis=-1, keepdims=True)
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct words in `texts`, and the word index and text index of each occurrence.

    The slow Unicode operations run only once per distinct whitespace-delimited token.
    """
    split_texts = Words.of(texts)
    tokens = split_texts.strings(np.arange(split_texts.offsets[-1])).dictionary_encode()
    parts, n_parts = from_list_array(
        pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+")
    )
    is_word = pc.match_substring_regex(parts, r"\pL")
    words = parts.filter(is_word).dictionary_encode()
    n_words = row_sums(is_word.to_numpy(False), lengths_to_offsets(n_parts))
    token_indices = tokens.indices.to_numpy()
    word_indices = words.indices.to_numpy()[
        concat_ranges(
            lengths_to_offsets(n_words)[token_indices], n_words[token_indices]
        )
    ]
    return (
        words.dictionary,
        word_indices.astype(np.int64),
        np.repeat(lengths_to_row_indices(split_texts.counts), n_words[token_indices]),
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = from_binary_array(words)
    return hash_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64)


def _hash_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every n-gram. Words are padded with a space on each side when `size` > 1."""
    padding = " " if size > 1 else ""
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    n_ngrams = np.maximum(np.diff(word_starts) - size + 1, 0)
    ngram_starts = concat_ranges(word_starts[:-1], n_ngrams)
    byte_starts = char_offsets[ngram_starts]
    byte_ends = char_offsets[ngram_starts + size]
    return lengths_to_row_indices(n_ngrams), hash_spans(
        data, byte_starts, byte_ends - byte_starts
    ).view(np.int64)


def _count_words(texts: pa.Array, languages: pa.Array) -> list[pa.Array | np.ndarray]:
    words, word_indices, text_indices = _tokenize_words(texts)
    pair_keys, counts = np.unique(
        word_indices * MAX_LANGUAGES + languages.to_numpy()[text_indices],
        return_counts=True,
    )
    return [words.take(pair_keys // MAX_LANGUAGES), pair_keys % MAX_LANGUAGES, counts]


def _count_ngrams(
    longest: int, words: pa.Array, word_counts: pa.Array
) -> list[pa.Array | np.ndarray]:
    word_counts = _list_array_to_matrix(word_counts, len(word_counts[0]))
    results_by_size = []
    for size in range(1, longest + 1):
        word_indices, keys = _hash_ngrams(words, size)
        ngram_indices, keys = pd.factorize(keys)
        results_by_size.append(
            (
                np.full(len(keys), size),
                keys,
                _sum_rows_by_group(
                    word_counts, word_indices, ngram_indices, len(keys)
                ).astype(np.int64),
            )
        )
    sizes, keys, counts = map(np.concatenate, zip(*results_by_size))
    return [sizes, keys, _matrix_to_list_array(counts), counts.sum(axis=1)]


def _score_frequent_words(
    shared: Broadcast, texts: pa.Array
) -> list[pa.Array | np.ndarray]:
    keys, scores = shared.value
    words, word_indices, text_indices = _tokenize_words(texts)
    row_indices = keys.get_indexer(_hash_words(words))[word_indices]
    is_frequent = row_indices >= 0
    n_words = np.bincount(text_indices, minlength=len(texts))
    n_frequent = np.bincount(text_indices[is_frequent], minlength=len(texts))
    score_sums = _sum_rows_by_group(
        scores, row_indices[is_frequent], text_indices[is_frequent], len(texts)
    )
    return [
        n_words,
        n_frequent,
        _matrix_to_list_array(score_sums),
        to_list_array(
            words.take(word_indices[~is_frequent]),
            lengths_to_offsets(n_words - n_frequent),
        ),
    ]


def _find_missing_ngrams(
    shared: Broadcast, longest: int, words: pa.Array
) -> list[np.ndarray]:
    word_indices, keys = map(
        np.concatenate,
        zip(*(_hash_ngrams(words, size) for size in range(1, longest + 1))),
    )
    is_missing = shared.value[0].get_indexer(keys) < 0
    return [_hash_words(words)[word_indices[is_missing]], keys[is_missing]]


def _score_rare_words(
    shared: Broadcast,
    totals: np.ndarray,
    words: pa.Array,
    counts: pa.Array,
    rare_ngrams: pa.Array,
) -> list[pa.Array | np.ndarray]:
    """Score words from their training counts, backing off to character n-grams for out-of-vocabulary words."""
    rare_ngram_table = pa.Table.from_batches(
        [pa.RecordBatch.from_struct_array(rare_ngrams.flatten())]
    )
    score_tables = [shared.value, _build_score_table(rare_ngram_table, totals)]
    max_ngram_size = len(totals) - 1
    is_scored = np.array(counts.is_valid())
    scores = np.zeros((len(words), totals.shape[1]))
    scores[is_scored] = _compute_log_frequencies(
        _list_array_to_matrix(counts, totals.shape[1]), totals[0]
    )
    familiarity = is_scored.astype(np.float64)
    for size in range(max_ngram_size, 0, -1):
        unscored = np.flatnonzero(~is_scored)
        (word_indices, keys), n_found, score_sums = (
            _hash_ngrams(words.take(unscored), size),
            0,
            0,
        )
        for ngram_keys, ngram_scores in score_tables:
            row_indices = ngram_keys.get_indexer(keys)
            n_found += np.bincount(
                word_indices[row_indices >= 0], minlength=len(unscored)
            )
            score_sums += _sum_rows_by_group(
                ngram_scores,
                row_indices[row_indices >= 0],
                word_indices[row_indices >= 0],
                len(unscored),
            )
        scores[unscored], is_scored[unscored] = (
            score_sums / np.maximum(n_found, 1)[:, None],
            n_found > 0,
        )
        if size == max_ngram_size:
            familiarity[unscored] = n_found / np.maximum(
                np.bincount(word_indices, minlength=len(unscored)), 1
            )
    return [_matrix_to_list_array(scores), is_scored, familiarity]


def _sum_rows_by_group(
    matrix: np.ndarray,
    row_indices: np.ndarray,
    group_indices: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Sum the selected rows of a matrix by group."""
    return np.stack(
        [
            np.bincount(group_indices, column[row_indices], n_groups)
            for column in matrix.T
        ],
        axis=1,
        dtype=np.float64,
    )


def _list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    return from_list_array(list_array)[0].to_numpy().reshape(-1, width)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
