"""A distributed word-level suffix tree, built as independent subtrees (based on ERA, Mansour et al., 2011).

The tree is truncated at a fixed depth. A suffix's path is one 16-bit label per word followed by a 64-bit digest of
those words, which resolves label collisions. Hot prefixes, those shared by too many suffixes, are extended until they
fit the size limit. Prefixes are then hash-partitioned into groups that fit in task memory, and each task builds the
subtrees for its prefixes. An internal node at full depth marks a repeat: its earliest leaf is the original, and the
other leaves are duplicates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    lpad,
    min_by,
    pmod,
    sequence,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from shelfcast.llm.arrays import from_binary_array, mark_run_starts
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.workspace import Materializer

# Cap each prefix at a quarter of a group and a thousandth of the tree so that hash partitioning stays balanced.
# Prefixes with only a few suffixes are not worth extending just for balance.
PREFIXES_PER_GROUP = 4
MIN_PREFIXES = 1000
FEW_SUFFIXES = 1000

# Inline up to this many hot prefixes as an IN list. Above that, use a join and salt the most skewed keys.
LISTED_PREFIXES = 10_000


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree truncated at `depth` words. `group_suffixes` is the number of leaves a task holds at a time."""

    depth: int
    group_suffixes: int

    def repeats(self, passages: DataFrame, materialize: Materializer) -> DataFrame:
        """Return (`doc_id`, `start`) for each suffix whose first `depth` words also occur at an earlier position.

        `passages` has columns (`doc_id`, `start`, `n_windows`, `words`). `words` is delimited by single spaces, and
        each of its first `n_windows` words starts a full-depth suffix.
        """
        labelled = materialize(
            passages.withColumn("labels", _hash_edge_labels(split("words", " ")))
        )
        n_suffixes = labelled.agg(F.sum("n_windows")).first()[0] or 1
        n_groups = max(
            math.ceil(n_suffixes / self.group_suffixes),
            get_shuffle_partitions(passages.sparkSession),
        )
        target_per_prefix = n_suffixes / max(
            PREFIXES_PER_GROUP * n_groups, MIN_PREFIXES
        )
        max_per_prefix = min(
            max(target_per_prefix, FEW_SUFFIXES),
            self.group_suffixes / PREFIXES_PER_GROUP,
        )
        suffixes, has_hot_prefixes = self._with_prefixes(
            self._suffixes(labelled), max_per_prefix, materialize
        )

        group_key = pmod("prefix", lit(n_groups)).alias("group")
        keyed_suffixes = suffixes.where(~col("crowded")).select(
            group_key, "labels", "digest", "doc_id", "start"
        )
        duplicates = keyed_suffixes.groupBy("group").applyInArrow(
            _find_duplicate_leaves, "doc_id long, start int"
        )
        if not has_hot_prefixes:
            return duplicates
        # A prefix still hot at full depth is already a full-depth node, so aggregate instead of building a subtree.
        hot_leaves = suffixes.where("crowded").withColumn(
            "leaf", xxhash64("doc_id", "start")
        )
        earliest = hot_leaves.groupBy("labels", "digest").agg(
            min_by("leaf", struct("doc_id", "start")).alias("leaf")
        )
        flagged = _add_membership_flag(
            hot_leaves,
            materialize(earliest.selectExpr("leaf", "1 AS count")),
            "is_earliest",
        )
        return duplicates.union(
            flagged.where("NOT is_earliest").select("doc_id", "start")
        )

    def _suffixes(self, passages: DataFrame) -> DataFrame:
        tokenized = passages.withColumn("words", split("words", " "))
        exploded = tokenized.withColumn(
            "offset", explode(sequence(lit(0), col("n_windows") - 1))
        )
        offset = col("offset")
        return exploded.select(
            "doc_id",
            (col("start") + offset).alias("start"),
            substring("labels", 2 * offset + 1, 2 * self.depth).alias("labels"),
            xxhash64(F.slice("words", offset + 1, self.depth)).alias("digest"),
        )

    def _with_prefixes(
        self, suffixes: DataFrame, max_per_prefix: float, materialize: Materializer
    ) -> tuple[DataFrame, bool]:
        """Add `prefix`, the hash of the shortest 1, 2, 4, ... word prefix shared by at most `max_per_prefix` suffixes.

        Also return whether any prefix still exceeds the limit at full depth. Its suffixes are flagged as `crowded`.
        """
        prefix_lengths = [2**power for power in range((self.depth - 1).bit_length())]
        suffixes = suffixes.withColumns({"crowded": lit(True), "prefix": lit(0)})
        for prefix in [
            *(
                xxhash64(substring("labels", 1, 2 * length))
                for length in prefix_lengths
            ),
            col("digest"),
        ]:
            extended = suffixes.withColumn("longer", prefix)
            suffixes = extended.withColumn(
                "prefix", expr("if(crowded, longer, prefix)")
            ).drop("crowded")
            prefix_counts = extended.where("crowded").groupBy("longer").count()
            hot_prefixes = materialize(
                prefix_counts.where(col("count") > max_per_prefix)
            )
            if hot_prefixes.isEmpty():
                return suffixes.withColumn("crowded", lit(False)), False
            suffixes = _add_membership_flag(suffixes, hot_prefixes, "crowded")
        return suffixes, True


def _add_membership_flag(
    rows: DataFrame, counts: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose key appears in `counts`, which holds distinct integer keys and the row `count` of each."""
    (key,), key_rows = counts.drop("count").columns, counts.take(LISTED_PREFIXES + 1)
    if len(key_rows) <= LISTED_PREFIXES:
        return rows.withColumn(
            flag_col, expr(f"{key} IN ({', '.join(str(row[key]) for row in key_rows)})")
        )
    with_counts = join_group_aggregates(
        rows, counts, [key], "count", ["doc_id", "start"]
    )
    return with_counts.withColumn(flag_col, isnotnull("count")).drop("count")


def _hash_edge_labels(words: Column) -> Column:
    return unhex(
        array_join(
            transform(
                words, lambda w: lpad(F.hex(F.hash(w).bitwiseAND(0xFFFF)), 4, "0")
            ),
            "",
        )
    )


def find_deepest_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of `paths` top-down. Return the leaf indices under full-depth internal nodes, and their node ids.

    At each level, every internal node branches on the next symbol. A branch with a single suffix is a leaf, so the
    rest of its path is skipped.
    """
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for level in range(paths.shape[1]):
        branches, _ = pd.factorize(nodes << 32 | paths[leaves, level])
        is_internal = np.bincount(branches)[branches] > 1
        leaves = leaves[is_internal]
        nodes = branches[is_internal]
    return leaves, nodes


def _find_duplicate_leaves(group: pa.Table) -> pa.Table:
    labels = from_binary_array(group["labels"], np.uint16)[0].reshape(len(group), -1)
    digests = group["digest"].to_numpy().view(np.uint16).reshape(len(group), -1)
    leaves, nodes = find_deepest_nodes(np.hstack([labels, digests]))
    positions = group.select(["doc_id", "start"]).take(leaves)
    order = np.lexsort(
        [positions["start"].to_numpy(), positions["doc_id"].to_numpy(), nodes]
    )
    return positions.take(order[~mark_run_starts(nodes[order])])
