"""Find near-duplicate embeddings by collision counting on sorted projections (QALSH, Huang et al., 2015).

Unit vectors are projected onto many random directions. Two vectors collide on a projection if one falls in a window
centred on the other, and pairs with enough collisions are verified by cosine similarity. The minimum collision count
comes from the binomial distribution of a pair exactly at the threshold, so recall is independent of the data.

Each window covers a fixed fraction of all vectors, which would make counting quadratic. Vectors are therefore first
partitioned into bounded-size LSH buckets ("cells") by the signs of additional projections, using as many independent
hash tables ("layouts") as the target recall requires. To count each pair once, it is assigned to the first hash table
in which both vectors share a bucket.

Hash tables are searched in small batches ("waves"), and each batch's shuffle files are released before the next. Disk
usage therefore stays a small multiple of the input size, even though the number of hash tables grows with the input.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.collisions import (
    find_set_bits,
    threshold_bitmaps,
    build_collision_bitmaps,
)
from shelfcast.llm.components import find_connected_components, build_star_forest
from shelfcast.operators.columns import drop_null_rows
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.sources.workspace import (
    Materializer,
    scratch_tables,
    materialize_as_parquet,
)

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
COLLISION_WINDOW = 1.5
QUERIES_PER_STRIP = 256
MATCH_SCHEMA = "vec_id long, n_links long, root long"


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links each pair of vectors with cosine similarity of at least `threshold`, with probability `recall` or more.

    `wave_layouts` is the number of hash tables per batch, and so the number of copies of the vectors shuffled at a
    time. It does not affect the result.
    """

    threshold: float = 0.9
    recall: float = 0.999
    n_projections: int = 48
    tile_vectors: int = 2048
    seed: int = 0
    wave_layouts: int = 2

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        if self.wave_layouts < 1:
            raise ValueError("A wave must hold at least one layout")

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that uses at most half the false-negative budget; bucketing gets the rest."""
        n = self.n_projections
        p = math.erf(COLLISION_WINDOW / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= (1 - self.recall) / 2 for probability in cdf)

    def layouts(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables, and the number of sign bits that gives buckets of about half a tile."""
        n_bits = max(math.ceil(math.log2(2 * max(n_vectors, 1) / self.tile_vectors)), 1)
        p_same_bucket = (1 - math.acos(self.threshold) / math.pi) ** n_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_same_bucket)),
            n_bits,
        )

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, `n_links`, `component_id` and `kept` for each vector in (`vec_id`, `embedding`).

        `component_id` is the smallest id in the connected component, and that vector is kept. Cosine similarity is
        computed in double precision, and pairs below the threshold are never linked. Vectors that are null, empty or
        zero, or contain a null, infinite or NaN element, have no links, and vectors of different dimensions are never
        linked. Rows with a null id are dropped, and duplicate ids are reduced to the greatest vector. Other columns
        are ignored, and empty input returns no rows.
        """
        with scratch_tables(embeddings.sparkSession) as materialize:
            vectors = materialize(_with_vector_digest(embeddings))
            aggregates = F.min("vec_id").alias("first_id"), count("*").alias("n_copies")
            digest_groups = vectors.groupBy("digest").agg(*aggregates)
            members = join_group_aggregates(
                vectors.drop("embedding"),
                digest_groups,
                ["digest"],
                "n_copies",
                ["vec_id"],
            )
            members = materialize(members.drop("digest"))
            distinct = vectors.filter(col("embedding").isNotNull()).join(
                members.filter("vec_id = first_id"), "vec_id"
            )
            matches = materialize(
                self._findings(
                    distinct.select("vec_id", "n_copies", "embedding"), materialize
                )
            )

            duplicate_edges = members.filter("vec_id <> first_id").select(
                "vec_id", "first_id"
            )
            roots = find_connected_components(
                matches.filter("vec_id <> root")
                .select("vec_id", "root")
                .union(duplicate_edges),
                materialize,
            )
            degrees = matches.groupBy(col("vec_id").alias("first_id")).agg(
                F.sum("n_links").alias("n_others")
            )
            group_stats = (
                members.filter("vec_id = first_id")
                .drop("vec_id")
                .join(degrees, "first_id", "left")
            )
            with_counts = join_group_aggregates(
                members.drop("n_copies"),
                group_stats,
                ["first_id"],
                "n_copies",
                ["vec_id"],
            )
            return materialize_as_parquet(
                with_counts.join(
                    roots.withColumnRenamed("node", "vec_id"), "vec_id", "left"
                ).select(
                    "vec_id",
                    (coalesce("n_others", lit(0)) + col("n_copies") - 1).alias(
                        "n_links"
                    ),
                    coalesce("root", "vec_id").alias("component_id"),
                    isnull("root").alias("kept"),
                )
            )

    def _findings(self, vectors: DataFrame, materialize: Materializer) -> DataFrame:
        """Return the link count and smallest connected id of each linked vector within each pair of tiles.

        Oversized buckets are split into tiles, which are compared pairwise. Links are counted and merged into
        components locally, within each tile pair.
        """
        n_tables, n_bits = self.layouts(vectors.count())

        @arrow_udf("struct<width int, vector binary, cells array<long>>")
        def assign_buckets(embeddings: pa.Array) -> pa.Array:
            return self._placed(n_tables, n_bits, embeddings)

        rows = vectors.withColumn("placed", assign_buckets("embedding"))
        bucketed = materialize(rows.select("vec_id", "n_copies", "placed.*"))
        bucket_key = ["width", "layout", "cell"]
        assignments = bucketed.select(
            "width", posexplode("cells").alias("layout", "cell")
        )
        oversized = materialize(
            assignments.groupBy(bucket_key)
            .count()
            .filter(col("count") > self.tile_vectors)
        )
        skewed_tables = set(oversized.agg(collect_set("layout")).first()[0])

        def search_batch(batch: range) -> DataFrame:
            buckets = [
                struct(
                    lit(table_id).alias("layout"), col("cells")[table_id].alias("cell")
                )
                for table_id in batch
            ]
            exploded = bucketed.select("*", inline(array(buckets))).drop("cells")
            n_tiles = lit(1)
            if skewed_tables.intersection(batch):
                batch_oversized = oversized.filter(col("layout").isin(*batch))
                exploded = join_group_aggregates(
                    exploded, batch_oversized, bucket_key, "count", ["vec_id", "layout"]
                )
                n_tiles = coalesce(ceil(col("count") / self.tile_vectors), n_tiles)
            replicated = exploded.withColumn(
                "tile", pmod(xxhash64("vec_id"), n_tiles)
            ).withColumn("facing", explode(sequence(lit(0), n_tiles - 1)))
            paired = replicated.withColumns(
                {"left": least("tile", "facing"), "right": greatest("tile", "facing")}
            )
            grouped = paired.drop("count", "facing").groupBy(
                *bucket_key, "left", "right"
            )
            return materialize(
                grouped.applyInArrow(
                    lambda tiles: self._search(tiles, n_bits), MATCH_SCHEMA
                )
            )

        batches = (
            range(start, n_tables)[: self.wave_layouts]
            for start in range(0, n_tables, self.wave_layouts)
        )
        return reduce(DataFrame.union, map(search_batch, batches))

    def _placed(self, n_tables: int, n_bits: int, embeddings: pa.Array) -> pa.Array:
        """Return each vector's dimension (`width`), its packed values and its bucket in every hash table.

        Values are packed as bytes so that Spark copies each vector as a single value.
        """
        values, widths = from_list_array(embeddings)
        values = values.to_numpy()
        offsets = lengths_to_offsets(widths)
        values = values if values.dtype == np.float32 else values.astype(np.float64)
        buckets = np.empty((len(widths), n_tables), np.int64)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            vectors = _l2_normalize(
                values[concat_ranges(offsets[rows], widths[rows])].reshape(-1, width)
            )
            for table_id in range(n_tables):
                buckets[rows, table_id] = self._cells(vectors, table_id, n_bits)
        bucket_lists = to_list_array(
            buckets.ravel(), np.arange(len(buckets) + 1) * n_tables
        )
        columns = [
            widths.astype(np.int32),
            to_binary_array(values, offsets),
            bucket_lists,
        ]
        return pa.StructArray.from_arrays(columns, ["width", "vector", "cells"])

    def _cells(self, vectors: np.ndarray, table_id: int, n_bits: int) -> np.ndarray:
        return (
            vectors
            @ _generate_random_projections(
                self.seed, 1 + table_id, vectors.shape[1], n_bits
            )
            > 0
        ) @ (1 << np.arange(n_bits))

    def _search(self, tiles: pa.Table, n_bits: int) -> pa.Table:
        tiles = tiles.sort_by([("tile", "ascending"), ("vec_id", "ascending")])
        ids, n_copies, tile = (
            tiles[name].to_numpy() for name in ("vec_id", "n_copies", "tile")
        )
        width, table_id, left, right = (
            tiles[name][0].as_py() for name in ("width", "layout", "left", "right")
        )
        packed = from_binary_array(tiles["vector"])[0].reshape(len(ids), -1)
        vectors = _l2_normalize(packed.view(f"f{packed.shape[1] // width}"))

        n_links = np.zeros(len(ids), np.int64)
        forest = (ids[:0], ids[:0])
        for query, target in self._candidates(
            vectors, (tile == left).sum(), (tile != right).sum()
        ):
            query, target = self._meeting_first(
                vectors, query, target, table_id, n_bits
            )
            if not len(query):
                continue
            (queries, row), (targets, column) = (
                np.unique(side, return_inverse=True) for side in (query, target)
            )
            is_link = (vectors[queries] @ vectors[targets].T)[
                row, column
            ] >= self.threshold
            query, target = query[is_link], target[is_link]
            np.add.at(n_links, query, n_copies[target])
            np.add.at(n_links, target, n_copies[query])
            forest = build_star_forest(
                np.append(forest[0], query), np.append(forest[1], target)
            )
        roots = ids.copy()
        roots[forest[0]] = ids[forest[1]]
        return pa.table({"vec_id": ids, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    def _meeting_first(
        self,
        vectors: np.ndarray,
        query: np.ndarray,
        target: np.ndarray,
        table_id: int,
        n_bits: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that do not share a bucket in any earlier hash table.

        Few pairs survive each table, so earlier buckets are recomputed here rather than shuffled.
        """
        for earlier_table_id in range(table_id):
            if not len(query):
                break
            buckets = self._cells(vectors, earlier_table_id, n_bits)
            buckets_differ = buckets[query] != buckets[target]
            query = query[buckets_differ]
            target = target[buckets_differ]
        return query, target

    def _candidates(
        self, vectors: np.ndarray, n_queries: int, first_target: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, target) index pairs with enough collisions.

        The queries are the first `n_queries` vectors, and each is paired only with targets at a higher index.
        """
        radius = COLLISION_WINDOW * math.sqrt(2 - 2 * self.threshold)
        projections = (
            _generate_random_projections(
                self.seed, 0, vectors.shape[1], self.n_projections
            ).T
            @ vectors.T
        )
        bitmaps = (
            build_collision_bitmaps(projection, radius, n_queries, first_target)
            for projection in projections
        )
        candidates = threshold_bitmaps(self.min_collisions, bitmaps)
        for start in range(0, n_queries, QUERIES_PER_STRIP):
            query, target = find_set_bits(
                candidates[start : start + QUERIES_PER_STRIP],
                len(vectors) - first_target,
            )
            is_ordered = start + query < first_target + target
            yield start + query[is_ordered], first_target + target[is_ordered]


@lru_cache(maxsize=256)
def _generate_random_projections(
    seed: int, purpose: int, width: int, n_lines: int
) -> np.ndarray:
    return np.random.default_rng([seed, purpose]).standard_normal((width, n_lines))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _with_vector_digest(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a 128-bit digest of each vector. Invalid vectors become null with a unique digest."""
    by_id = drop_null_rows(embeddings, "vec_id").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    cleaned = by_id.agg(F.max("embedding").alias("embedding")).withColumn(
        "embedding", when(is_valid, col("embedding"))
    )
    hash_inputs = "embedding", when(isnull("embedding"), col("vec_id"))
    return cleaned.withColumn(
        "digest", struct(xxhash64(*hash_inputs), xxhash64(lit(1), *hash_inputs))
    )
