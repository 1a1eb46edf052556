"""Measure overlap between document filters: what each removes in every order, and its overall contribution.

The filters are modelled as players in a cooperative game, where a coalition's worth is the number of documents that
fail any of its members. Each step of any order is the difference between two coalitions, so the corpus is evaluated
once, however many orders are reported. Shapley values come from the game's potential (Hart and Mas-Colell, 1989):

    P(S) = (worth(S) + sum of P(S without i) over the members i of S) / |S|
    Shapley value of i = P(all) - P(all without i)

Potentials are scaled by |S|! to keep them integers. A coalition is represented as a bitmask of its filters.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    factorial,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from shelfcast.llm.text import WORD_PATTERN
from shelfcast.operators.columns import collection_literal, alias_columns
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.sources.workspace import materialize_as_parquet

# Eight filters give 256 coalitions and 40,320 orders, and their potentials fit in 64 bits for 10 ** 13 documents.
MAX_FILTERS = 8

FILTER_STEPS_SCHEMA = (
    "array<struct<filter_order string, step int, filter string, earlier int, own int>>"
)


class ExactDuplicateFilter:
    """Rejects a document if one with a smaller `doc_id`, anywhere in the table, has identical text."""


def is_too_short(min_words: int) -> Column:
    """Return a condition that is true for texts with fewer than `min_words` words."""
    return size(_extract_words()) < min_words


def is_repetitive(min_distinct_percent: int) -> Column:
    """Return a condition that is true if the percentage of distinct words (case-sensitive) is below the minimum."""
    return 100 * size(array_distinct(_extract_words())).cast(
        "long"
    ) < min_distinct_percent * size(_extract_words()).cast("long")


def has_excessive_uppercase(max_uppercase_percent: int) -> Column:
    """Return a condition that is true if the letters A to Z exceed the given percentage of a text's code points."""
    n_uppercase = regexp_count(_text_or_empty(), lit("[A-Z]")).cast("long")
    return 100 * n_uppercase > max_uppercase_percent * length(_text_or_empty()).cast(
        "long"
    )


def matches_pattern(pattern: str) -> Column:
    """Return a condition that is true for texts containing a match of the regular expression."""
    return _text_or_empty().rlike(pattern)


@dataclass(frozen=True)
class FilterAudit:
    """Audits a set of named filters.

    Each filter is `ExactDuplicateFilter()` or a condition that is true for failing rows. A null result passes.
    """

    filters: Mapping[str, Column | ExactDuplicateFilter]

    def __post_init__(self) -> None:
        if not 0 < len(self.filters) <= MAX_FILTERS:
            raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters")

    def verdicts(self, documents: DataFrame, group_col: str = "source") -> DataFrame:
        """Return `doc_id`, `part` (the value of `group_col`) and a `failures` bitmask for each row.

        The first filter maps to the lowest bit. A null text or group is treated as an empty string, and texts are
        never truncated. Every row is counted, including repeated rows. Rows that share an id are not duplicates of
        each other, and rows with a null id take no part in duplicate detection. Other columns are ignored, and empty
        input returns no rows.
        """
        conditions = {
            self._bit(name): condition
            for name, condition in self.filters.items()
            if isinstance(condition, Column)
        }
        failure_mask = sum(
            (
                when(condition, bit).otherwise(0)
                for bit, condition in conditions.items()
            ),
            lit(0),
        )
        columns = [
            "doc_id",
            coalesce(col(group_col).cast("string"), lit("")).alias("part"),
            failure_mask.alias("failures"),
        ]
        duplicate_bits = self._everyone - sum(conditions)
        if not duplicate_bits:
            return documents.select(columns)

        rows = materialize_as_parquet(
            documents.select(
                *columns, unhex(sha2(_text_or_empty(), 256)).alias("digest")
            )
        )
        digest_groups = rows.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
        )
        joined = join_group_aggregates(
            rows, digest_groups.filter("n_rows > 1"), ["digest"], "n_rows", ["doc_id"]
        )
        duplicate_mask = when(
            col("doc_id") > col("first_id"), duplicate_bits
        ).otherwise(0)
        return joined.select(
            "doc_id", "part", (col("failures") + duplicate_mask).alias("failures")
        )

    def report(
        self,
        verdicts: DataFrame,
        labels: DataFrame | None = None,
        orders: Sequence[Sequence[str]] | None = None,
        separator: str = ",",
    ) -> DataFrame:
        """Return one row per `part`, `filter_order` and `step`, including steps with zero counts.

        All permutations are reported unless `orders` is given. Each row has the step's `filter` and counts of the
        documents `kept` after it, `removed` by it, failing it but already removed (`redundant`) and failing only it
        (`unique_fails`). `shapley` is the number of documents the filter removes, summed over all possible orders.

        `labels` has `doc_id` and boolean flag columns. Each flag adds `<flag>_lost`, the number of flagged documents
        that the step removes. A document is flagged if the flag is true in any of its rows in `labels`.
        """
        flags = [] if labels is None else labels.drop("doc_id").columns
        steps = self._games(verdicts, labels).select(
            "*",
            inline(
                collection_literal(self._steps(orders, separator), FILTER_STEPS_SCHEMA)
            ),
        )
        prior_mask = col("earlier")
        filter_bit = col("own")
        full_mask = lit(self._everyone)
        worth = col("worths")[0]
        potential = col("potentials")

        def count_removed(game_index: int) -> Column:
            return (
                col("worths")[game_index][prior_mask + filter_bit]
                - col("worths")[game_index][prior_mask]
            )

        metrics = {
            "kept": col("n_documents") - worth[prior_mask + filter_bit],
            "removed": count_removed(0),
            "redundant": worth[filter_bit] - count_removed(0),
            "unique_fails": worth[full_mask] - worth[full_mask - filter_bit],
            **{
                f"{flag}_lost": count_removed(game_index)
                for game_index, flag in enumerate(flags, 1)
            },
            "shapley": potential[full_mask]
            - len(self.filters) * potential[full_mask - filter_bit],
        }
        return steps.select(
            "part", "filter_order", "step", *alias_columns(metrics), "filter"
        )

    @property
    def _everyone(self) -> int:
        return 2 ** len(self.filters) - 1

    def _bit(self, name: str) -> int:
        return 2 ** list(self.filters).index(name)

    def _games(self, verdicts: DataFrame, labels: DataFrame | None) -> DataFrame:
        """Compute every coalition's `worths` (over all documents, then per flag) and `potentials` for each `part`."""
        rows, flags = verdicts.select("doc_id", "part", "failures"), []
        if labels is not None:
            label_cols = labels.drop("doc_id").columns
            flags = [f"flag_{i}" for i in range(len(label_cols))]
            renamed = labels.select("doc_id", *label_cols).toDF("doc_id", *flags)
            rows = rows.join(
                renamed.groupBy("doc_id").agg(*[F.max(f).alias(f) for f in flags]),
                "doc_id",
                "left",
            )
        mask_counts = rows.groupBy("part", "failures").agg(
            array(count("*"), *map(count_if, flags)).alias("counts")
        )
        histograms = mask_counts.groupBy("part").agg(
            collect_list(struct("failures", "counts")).alias("cells"),
            F.sum(col("counts")[0]).alias("n_documents"),
        )
        games = histograms.withColumn(
            "worths",
            array([self._worths(game_index) for game_index in range(len(flags) + 1)]),
        )
        return games.withColumn("potentials", self._potentials(col("worths")[0])).drop(
            "cells"
        )

    def _worths(self, game_index: int) -> Column:
        def coalition_worth(coalition: Column) -> Column:
            failing = F.filter(
                "cells", lambda cell: cell["failures"].bitwiseAND(coalition) > 0
            )
            return aggregate(
                failing,
                lit(0).cast("long"),
                lambda acc, cell: acc + cell["counts"][game_index],
            )

        return transform(sequence(lit(0), lit(self._everyone)), coalition_worth)

    def _potentials(self, worth: Column) -> Column:
        """Compute potentials in ascending mask order, so every subset is computed before its supersets."""
        bits = lit([self._bit(name) for name in self.filters])

        def append_potential(potentials: Column, coalition: Column) -> Column:
            members = F.filter(bits, lambda bit: coalition.bitwiseAND(bit) > 0)
            scaled_worth = factorial(bit_count(coalition) - 1) * worth[coalition]
            potential = aggregate(
                members,
                scaled_worth,
                lambda acc, bit: acc + potentials[coalition - bit],
            )
            return array_append(potentials, potential)

        return aggregate(
            sequence(lit(1), lit(self._everyone)),
            array(lit(0).cast("long")),
            append_potential,
        )

    def _steps(
        self, orders: Sequence[Sequence[str]] | None, separator: str
    ) -> list[dict[str, str | int]]:
        steps = []
        for order in itertools.permutations(self.filters) if orders is None else orders:
            if len(set(order) & set(self.filters)) < len(order):
                raise ValueError(
                    f"The order {list(order)} must name each of {list(self.filters)} at most once"
                )
            order_name, prior_mask = separator.join(order), 0
            for step, name in enumerate(order, 1):
                filter_bit = self._bit(name)
                steps.append(
                    {
                        "filter_order": order_name,
                        "step": step,
                        "filter": name,
                        "earlier": prior_mask,
                        "own": filter_bit,
                    }
                )
                prior_mask += filter_bit
        return steps


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _extract_words() -> Column:
    return regexp_extract_all(_text_or_empty(), lit(WORD_PATTERN), 0)
