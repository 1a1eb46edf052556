"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with token combinations.

1. Sort each shingle set by corpus frequency and compute its signatures (`shingle_prefixes`). Deduplicate identical sets.
2. Treat sets that share a signature as candidates. To avoid materializing every pair in a large group of
   near-duplicates, assign each set to the cluster (`family`) of its leader: the most central set it shares a signature with.
3. Compare the members of clusters that share signatures on all their shingles, in tiles of bounded size. A set is
   pruned if the set sizes, or the shingles that occur nowhere else, rule out every member of the other cluster.
"""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    from_list_array,
    mark_run_starts,
    lengths_to_row_indices,
    find_runs,
)
from shelfcast.llm.components import find_connected_components, build_star_forest
from shelfcast.llm.corpus_counts import BLOCK_BYTES, map_with_corpus_counts
from shelfcast.llm.shingle_prefixes import SIGNED_SET_SCHEMA, PrefixScheme
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.sources.workspace import (
    Materializer,
    scratch_tables,
    materialize_as_parquet,
)

SHINGLES_PER_TILE = 2**18
SHINGLES_PER_PRODUCT = 2**12
PAIR_SCHEMA = "left_id long, right_id long, jaccard double"

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Text is split on ASCII whitespace, only A to Z are lowercased, and shingles are compared by their 64-bit hashes.
    A text with fewer than `shingle_words` words is a single shingle; a null or blank text has none and matches nothing.
    Texts are never truncated. Rows with a null ID are dropped, and rows with the same ID are deduplicated by keeping
    the maximum text. Other columns are ignored, and empty input produces empty results.
    `class_limits`, `tile_documents` and `block_bytes` affect only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (32, 1024)
    tile_documents: int = 512
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must lie between 1 and 100"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest ID in its connected component.

        Cluster members that match their leader are already connected and are not compared with each other, so a group
        of near-duplicates costs about one comparison per document.
        """
        with scratch_tables(documents.sparkSession) as materialize:
            membership, shingle_sets = self._distinct_sets(documents, materialize)
            members = materialize(
                self._settle(
                    materialize(self._choose_leaders(shingle_sets)), shingle_sets
                )
            )
            tiles = self._tiles(members, shingle_sets, materialize)
            tile_edges = tiles.applyInArrow(
                lambda group: self._connect(group), "node long, root long"
            )
            leader_edges = members.filter("settled AND doc_id <> leader").select(
                "doc_id", "leader"
            )
            duplicate_edges = membership.filter("doc_id <> set_id").select(
                "doc_id", "set_id"
            )
            roots = find_connected_components(
                tile_edges.union(leader_edges).union(duplicate_edges), materialize
            ).withColumnRenamed("node", "doc_id")
            with_roots = membership.join(roots, "doc_id", "left")
            return materialize_as_parquet(
                with_roots.select(
                    "doc_id",
                    "n_shingles",
                    coalesce("root", "doc_id").alias("component_id"),
                )
            )

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the complete join result: each document's distinct shingle set, and all matching pairs of those sets.

        Membership rows are (`doc_id`, `n_shingles`, `set_id`), where `set_id` is the smallest ID with an identical set.
        Pairs are (`left_id`, `right_id`, `jaccard`) between set IDs. Each appears once, with the smaller ID on the left.
        """
        with scratch_tables(documents.sparkSession) as materialize:
            membership, shingle_sets = self._distinct_sets(documents, materialize)
            members = materialize(
                self._choose_leaders(shingle_sets).withColumn("settled", lit(False))
            )
            tiles = self._tiles(members, shingle_sets, materialize)
            return materialize_as_parquet(membership), materialize_as_parquet(
                tiles.applyInArrow(lambda group: self._verify(group), PAIR_SCHEMA)
            )

    def _distinct_sets(
        self, documents: DataFrame, materialize: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Deduplicate shingle sets, returning each document's membership and one row per distinct set with signatures."""
        scheme = PrefixScheme(self.shingle_words, self.percent, self.class_limits)
        signed_sets = materialize(
            map_with_corpus_counts(
                documents,
                scheme.document_frequencies,
                scheme.sign,
                SIGNED_SET_SCHEMA,
                self.block_bytes,
            )
        )
        digest_groups = signed_sets.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
        )
        doc_digests = signed_sets.select("doc_id", "n_shingles", "digest")
        with_groups = join_group_aggregates(
            doc_digests,
            digest_groups.filter("n_copies > 1"),
            ["digest"],
            "n_copies",
            ["doc_id"],
        )
        set_id = coalesce(when(col("n_shingles") > 0, col("first_id")), "doc_id")
        membership = materialize(
            with_groups.select("doc_id", "n_shingles", set_id.alias("set_id"))
        )
        duplicates = membership.filter("doc_id <> set_id")
        return membership, materialize(
            signed_sets.filter(size("signatures") > 0).join(
                duplicates, "doc_id", "left_anti"
            )
        )

    def _choose_leaders(self, shingle_sets: DataFrame) -> DataFrame:
        """Return (`doc_id`, `leader`, `salt`) for sets that share a signature. Salting splits large clusters to limit skew."""
        priority = struct("centrality", "doc_id").alias("standing")
        inverted_index = shingle_sets.select(
            "doc_id", priority, explode("signatures").alias("signature")
        )
        signature_stats = inverted_index.groupBy("signature").agg(
            count("*").alias("n_sets"), F.max("standing").alias("best")
        )
        leader_candidates = join_group_aggregates(
            inverted_index.drop("standing"),
            signature_stats.filter("n_sets > 1"),
            ["signature"],
            "n_sets",
            ["doc_id"],
        )
        salt = pmod(xxhash64("doc_id"), ceil(F.max("n_sets") / self.tile_documents))
        aggregations = F.max("best")["doc_id"].alias("leader"), salt.alias("salt")
        return (
            leader_candidates.filter(col("best").isNotNull())
            .groupBy("doc_id")
            .agg(*aggregations)
        )

    def _settle(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Add a `settled` flag that indicates whether each member matches its leader."""
        leader_shingles = shingle_sets.selectExpr(
            "doc_id AS leader", "shingles AS leading"
        )
        salted_leaders = (
            members.select("leader", "salt").distinct().join(leader_shingles, "leader")
        )
        pairs = members.join(shingle_sets.select("doc_id", "shingles"), "doc_id").join(
            salted_leaders, ["leader", "salt"]
        )
        overlap = size(array_intersect("shingles", "leading")).cast("long")
        total_size = size("shingles").cast("long") + size("leading")
        return pairs.select(
            *members.columns, self._is_link(overlap, total_size).alias("settled")
        )

    def _tiles(
        self, members: DataFrame, shingle_sets: DataFrame, materialize: Materializer
    ) -> GroupedData:
        """Group candidates by tile pair so that each candidate pair is compared in exactly one group."""
        # Only shingles that occur in other documents can overlap, which bounds the size of any matching set.
        max_match_size = expr(
            f"{100 + self.percent} * n_shared DIV {self.percent} - n_shingles"
        ).alias("reach")
        inverted_index = shingle_sets.join(members, "doc_id").select(
            "doc_id",
            "n_shingles",
            "salt",
            max_match_size,
            struct("leader", "settled").alias("family"),
            explode("signatures").alias("signature"),
        )
        cluster_bounds = inverted_index.groupBy(
            "signature", col("family").alias("other")
        ).agg(
            F.min("n_shingles").alias("least_size"),
            F.max("reach").alias("greatest_reach"),
        )
        salted_bounds = (
            inverted_index.select("signature", "salt")
            .distinct()
            .join(cluster_bounds, "signature")
        )
        signature_matches = inverted_index.join(
            salted_bounds, ["signature", "salt"]
        ).filter("family <> other OR NOT family.settled")
        size_filtered = signature_matches.filter(
            "least_size <= reach AND n_shingles <= greatest_reach"
        )
        candidates = materialize(
            size_filtered.select("doc_id", "n_shingles", "family", "other").distinct()
        )

        tiles_needed = greatest(
            count("*") / self.tile_documents, F.sum("n_shingles") / SHINGLES_PER_TILE
        )
        tile_counts = candidates.groupBy("family", "other").agg(
            count("*").alias("n_sets"), ceil(tiles_needed).alias("n_tiles")
        )
        other_tile_counts = tile_counts.selectExpr(
            "other AS family", "family AS other", "n_tiles AS n_facing"
        )
        cluster_pairs = materialize(
            tile_counts.join(other_tile_counts, ["family", "other"]).filter(
                "family <> other OR n_sets > 1"
            )
        )

        with_tile_counts = join_group_aggregates(
            candidates, cluster_pairs, ["family", "other"], "n_sets", ["doc_id"]
        )
        with_shingles = with_tile_counts.filter(col("n_sets").isNotNull()).join(
            shingle_sets.select("doc_id", "shingles"), "doc_id"
        )
        replicated = with_shingles.withColumn(
            "facing", explode(sequence(lit(0), col("n_facing") - 1))
        )
        own_tile = struct("family", pmod(xxhash64("doc_id"), "n_tiles").alias("tile"))
        other_tile = struct(col("other").alias("family"), col("facing").alias("tile"))
        return replicated.select(
            least(own_tile, other_tile).alias("left_tile"),
            greatest(own_tile, other_tile).alias("right_tile"),
            (own_tile <= other_tile).alias("is_left"),
            (own_tile >= other_tile).alias("is_right"),
            "doc_id",
            "shingles",
        ).groupBy("left_tile", "right_tile")

    def _verify(self, tile_pair: pa.Table) -> pa.Table:
        """Return the matches between the left and right sets. Both sides are the same when a tile is paired with itself."""
        doc_ids, is_left, is_right = (
            tile_pair[name].to_numpy() for name in ("doc_id", "is_left", "is_right")
        )
        shingles, sizes = from_list_array(tile_pair["shingles"])
        overlap = _compute_intersection_sizes(
            shingles.to_numpy(), sizes, is_left, is_right
        )
        total_size = sizes[is_left, None] + sizes[is_right]
        dedup_mask = ~is_right[is_left, None] | (
            doc_ids[is_left, None] < doc_ids[is_right]
        )
        match_indices = np.nonzero(self._is_link(overlap, total_size) & dedup_mask)
        left_ids = doc_ids[is_left][match_indices[0]]
        right_ids = doc_ids[is_right][match_indices[1]]
        jaccard = overlap[match_indices] / (
            total_size[match_indices] - overlap[match_indices]
        )
        return pa.table(
            {
                "left_id": np.minimum(left_ids, right_ids),
                "right_id": np.maximum(left_ids, right_ids),
                "jaccard": jaccard,
            }
        )

    def _connect(self, tile_pair: pa.Table) -> pa.Table:
        edges = self._verify(tile_pair)
        return pa.table(
            list(
                build_star_forest(
                    edges["left_id"].to_numpy(), edges["right_id"].to_numpy()
                )
            ),
            ["node", "root"],
        )

    def _is_link(self, overlap: Counts, total_size: Counts) -> Counts:
        """Check the Jaccard threshold using integer arithmetic. `total_size` is the sum of the two set sizes."""
        return (100 + self.percent) * overlap >= self.percent * total_size


def _compute_intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between left and right sets by multiplying their incidence matrices of shared shingles."""
    sort_order = np.argsort(shingles)
    run_lengths = find_runs(mark_run_starts(shingles[sort_order]))[1]
    row_indices = lengths_to_row_indices(sizes)[
        sort_order[np.repeat(run_lengths > 1, run_lengths)]
    ]
    col_indices = lengths_to_row_indices(run_lengths[run_lengths > 1])
    overlap = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    for start, length in zip(
        *find_runs(mark_run_starts(col_indices // SHINGLES_PER_PRODUCT))
    ):
        block_cols = col_indices[start : start + length] - col_indices[start]
        incidence = np.zeros((len(sizes), block_cols[-1] + 1), np.float32)
        incidence[row_indices[start : start + length], block_cols] = 1
        overlap += (incidence[is_left] @ incidence[is_right].T).astype(np.int64)
    return overlap
