"""Vocabulary lookups at any scale: a size-limited broadcast for the most frequent words, and a join for the rest."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
)

from shelfcast.operators.joins import join_group_aggregates
from shelfcast.sources.workspace import scratch_tables, materialize_as_parquet

LEVELS_PER_DOUBLING = 16


def select_most_frequent(df: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect the most frequent rows, using the lowest count threshold that selects at most `limit` of them.

    The threshold is a bucket boundary of a log-scale histogram, which avoids a global sort and tie-breaking.
    """
    bucket = floor(log2(count_col) * LEVELS_PER_DOUBLING)
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    n_top_buckets = int(
        np.searchsorted(np.cumsum([n_rows for _, n_rows in histogram]), limit, "right")
    )
    return (
        df
        if n_top_buckets == len(histogram)
        else df.filter(bucket > histogram[n_top_buckets][0])
    ).toArrow()


def with_rare_word_totals(
    df: DataFrame,
    enrich_words: Callable[[DataFrame], DataFrame],
    totals: dict[str, Column],
    beside: Sequence[str] = (),
) -> DataFrame:
    """Replace each row's `rare_words` array with sums of per-word attributes, or 0 if the array is empty.

    `enrich_words` receives one row per distinct `word`, with its `n_uses`, and adds the columns that `totals` sums.
    The `totals` expressions may also reference the array columns in `beside`, which hold one value per occurrence.
    """
    with scratch_tables(df.sparkSession) as store:
        indexed_df = store(df.withColumn("row", monotonically_increasing_id()))
        occurrences = indexed_df.select(
            "row", inline(arrays_zip(col("rare_words").alias("word"), *beside))
        )
        words = store(
            enrich_words(occurrences.groupBy("word").agg(count("*").alias("n_uses")))
        )
        enriched_df = join_group_aggregates(
            occurrences, words, ["word"], "n_uses", ["row"]
        )
        totals_df = enriched_df.groupBy("row").agg(
            *(F.sum(value).alias(name) for name, value in totals.items())
        )
        return materialize_as_parquet(
            indexed_df.join(totals_df, "row", "left")
            .drop("row", "rare_words", *beside)
            .fillna(0, list(totals))
        )
