"""A trie over a conversation corpus, used to measure the savings from prefix caching or tree-structured batching.

Each conversation is encoded as a path of 128-bit prefix hashes, so no text is shuffled. Paths are inserted into a
z-fast trie in batches:

1. The first batch is a sample of bounded size. Its trie, called the trunk, is broadcast.
2. Fat binary search finds each path's exit node in the trunk. Paths that exit by the same turn form a branch.
   A common prefix, such as a system prompt, is in the trunk, so its conversations are spread over many branches.
3. Branches share no nodes, so tasks insert them independently. A branch too large for one task is processed
   recursively with its own trunk.
4. Branch statistics are aggregated by exit node. The trunk is split at those nodes and aggregated in turn.

Compacted edges are expanded to one node per turn only in the final step.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    mark_run_starts,
    lengths_to_row_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.text import map_text_batches
from shelfcast.llm.zfast import (
    KEY_DTYPE,
    KEY_BYTES,
    ZFastTrie,
    keys_to_binary_array,
    look_up,
)
from shelfcast.operators.columns import (
    drop_null_rows,
    create_literal_dataframe,
    alias_columns,
)
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.workspace import (
    Materializer,
    scratch_tables,
    materialize_as_parquet,
)

ROOT_KEY = bytes(KEY_BYTES)

# The suffix of a conversation below the node `parent`: one key and token count per depth, starting at `first_depth`.
PATH_SCHEMA = "parent binary, first_depth long, keys binary, sizes array<long>"

# A compacted edge. Each entry in `steps` holds a node and the token count from that node to the end of the edge.
# `n_children` refers to the edge's last node, and `saved_tokens` to its first.
EDGE_SCHEMA = (
    "parent binary, parent_conv_id long, first_depth long, steps array<struct<node binary, tokens_left long>>, "
    "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)

# The contribution of one conversation to the statistics of its terminal node.
CONVERSATION_END_STATS = {
    "n_convs": 1,
    "n_children": 0,
    "n_leaves": 0,
    "saved_tokens": 0,
}

# Expected number of sampled paths from a branch large enough to fill a task, so the trunk rarely misses such a branch.
OVERSAMPLING_FACTOR = 16
MAX_TRUNK_SHARE = 1 / 8


@dataclass(frozen=True)
class BatchConfig:
    """Limits on turns per task and per trunk, accurate to within one conversation. Neither affects the result."""

    task_turns: int = 2**20
    trunk_turns: int = 2**18


@dataclass(frozen=True)
class ConversationTrie:
    """A trie stored as compacted `edges`, plus `ends`, which maps each `conv_id` to its terminal `node`."""

    edges: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        tokens: Column | None = None,
        batching: BatchConfig = BatchConfig(),
    ) -> Self:
        """Build the trie from (`conv_id`, `turn`, `role`, `text`) rows. `conversations` may add ids with no turns.

        Two turns are equal if their role and full text match, treating null as empty. Turns are ordered by `turn`,
        nulls first, with ties broken by hash. Duplicate rows count as separate turns. `tokens` computes a turn's
        size from its role and text, and defaults to the UTF-8 byte length of the text. Each conversation is stored
        as a single record of 24 bytes per turn. Rows with a null `conv_id` are dropped and other columns are ignored.
        If there are no conversations, the trie has no nodes, not even a root.
        """
        with scratch_tables(turns.sparkSession) as materialize:
            paths = materialize(
                _build_paths(
                    turns,
                    conversations,
                    octet_length("text") if tokens is None else tokens,
                )
            )
            terminal_nodes = paths.select(
                "conv_id", substring("keys", -KEY_BYTES, KEY_BYTES).alias("node")
            )
            return cls(
                materialize_as_parquet(_insert_paths(paths, batching, materialize)),
                materialize_as_parquet(terminal_nodes),
            )

    def nodes(self) -> DataFrame:
        """Return one row per distinct prefix of `depth` turns, with its `node` and `parent`. The root has depth 0.

        `n_convs` counts the conversations that share the prefix, and `conv_id` is their smallest id; `parent_conv_id`
        is the same for the parent. `n_children` counts direct children. Over the subtree, including the node itself,
        `n_leaves` counts the leaves and `saved_tokens` counts the tokens saved by storing each shared turn only once.
        """
        sized_edges = self.edges.withColumns(
            {"last": size("steps") - 1, "tokens": col("steps")[0]["tokens_left"]}
        )
        step_parents = concat(array("parent"), F.slice("steps.node", 1, col("last")))
        steps_with_parents = arrays_zip("steps", step_parents.alias("above"))
        exploded = sized_edges.select(
            "*", posexplode(steps_with_parents).alias("place", "pair")
        )
        position = col("place")
        tokens_before = col("tokens") - col("pair.steps.tokens_left")
        output_columns = {
            "node": col("pair.steps.node"),
            "parent": col("pair.above"),
            "conv_id": col("conv_id"),
            "depth": col("first_depth") + position,
            "parent_conv_id": when(position == 0, col("parent_conv_id")).otherwise(
                col("conv_id")
            ),
            "n_convs": col("n_convs"),
            "n_children": when(position == col("last"), col("n_children")).otherwise(1),
            "n_leaves": col("n_leaves"),
            "saved_tokens": col("saved_tokens") - (col("n_convs") - 1) * tokens_before,
        }
        return exploded.select(alias_columns(output_columns))

    def shared_turns(self, turns: DataFrame) -> DataFrame:
        """Deduplicate the turns the trie was built from into one (`node`, `parent`, `role`, `text`) row per node.

        Following `parent` from a conversation's terminal node reconstructs it, so this and `ends` can replace `turns`.
        """
        valid_turns = drop_null_rows(turns, "conv_id").select(
            "conv_id", "turn", *map(_coalesce_to_empty_string, ("role", "text"))
        )
        depth = row_number().over(
            Window.partitionBy("conv_id").orderBy("turn", _hash_turn())
        )
        node_turns = self.nodes().join(
            valid_turns.withColumn("depth", depth), ["conv_id", "depth"]
        )
        return node_turns.select("node", "parent", "role", "text")


def _coalesce_to_empty_string(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def _hash_turn() -> Column:
    serialized = concat_ws(
        ":",
        octet_length(_coalesce_to_empty_string("role")),
        _coalesce_to_empty_string("role"),
        _coalesce_to_empty_string("text"),
    )
    return substring(unhex(sha2(serialized, 256)), 1, KEY_BYTES)


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column
) -> DataFrame:
    step = struct(
        "turn",
        _hash_turn().alias("digest"),
        zeroifnull(tokens).cast("long").alias("size"),
    )
    steps = turns.select(col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    steps_by_conv = (
        drop_null_rows(steps, "conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    return map_text_batches(
        steps_by_conv,
        ["steps.digest", "steps.size"],
        _hash_prefixes,
        PATH_SCHEMA,
        keep=["conv_id"],
    )


def _hash_prefixes(digests: pa.Array, sizes: pa.Array) -> list[pa.Array | np.ndarray]:
    """Chain turn digests into prefix hashes. Paths start at the root, so empty conversations need no special case."""
    keys = [
        b"".join(
            accumulate(
                turn_digests,
                lambda prefix, digest: xxhash.xxh3_128_digest(prefix + digest),
                initial=ROOT_KEY,
            )
        )
        for turn_digests in digests.to_pylist()
    ]
    values, n_turns = from_list_array(sizes)
    sizes_with_root = to_list_array(
        np.insert(values.to_numpy(), lengths_to_offsets(n_turns)[:-1], 0),
        lengths_to_offsets(n_turns + 1),
    )
    return [
        pa.nulls(len(keys), pa.binary()),
        np.zeros(len(keys), np.int64),
        pa.array(keys, pa.binary()),
        sizes_with_root,
    ]


def _insert_paths(
    paths: DataFrame, batching: BatchConfig, materialize: Materializer
) -> DataFrame:
    """Build the compacted edges for `paths`. Edges whose parent is above these paths have a null `parent_conv_id`."""
    spark = paths.sparkSession
    sample_key = xxhash64("conv_id", "first_depth") / 2.0**64 + 0.5
    path_length = size("sizes")
    n_paths, n_turns, min_sample_key = paths.agg(
        count("*"), F.sum(path_length), F.min(sample_key)
    ).first()
    if not n_paths:
        return create_literal_dataframe(spark, [], EDGE_SCHEMA)
    n_tasks = max(
        math.ceil(n_turns / batching.task_turns), get_shuffle_partitions(spark)
    )
    sample_fraction = min(
        OVERSAMPLING_FACTOR * n_tasks / n_paths,
        batching.trunk_turns / n_turns,
        MAX_TRUNK_SHARE,
    )
    turns_before = (
        F.sum(path_length).over(Window.orderBy(sample_key, "conv_id")) - path_length
    )
    candidates = paths.filter(
        sample_key <= max(sample_fraction, min_sample_key)
    ).withColumn("fits", turns_before < batching.trunk_turns)
    sample = candidates.filter("fits").toArrow()

    keys, offsets = from_binary_array(sample["keys"], KEY_DTYPE)
    trunk = spark.sparkContext.broadcast(
        ZFastTrie.of(keys, offsets[:-1], np.diff(offsets))
    )
    input_columns = ["keys", "sizes", "parent", "first_depth"]
    suffixes = materialize(
        map_text_batches(
            paths,
            input_columns,
            partial(_strip_trunk_prefixes, trunk),
            PATH_SCHEMA,
            keep=["conv_id"],
        )
    )
    branch_edges = materialize(
        _build_branch_edges(
            suffixes.filter(path_length > 0), n_tasks, batching, materialize
        )
    )

    ending_in_trunk = suffixes.filter(path_length == 0).withColumns(
        {name: lit(value) for name, value in CONVERSATION_END_STATS.items()}
    )
    branch_roots = branch_edges.filter("parent_conv_id IS NULL").withColumn(
        "n_children", lit(1)
    )
    aggregations = [
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in CONVERSATION_END_STATS],
    ]
    exits = (
        ending_in_trunk.unionByName(branch_roots, allowMissingColumns=True)
        .groupBy(col("parent").alias("node"))
        .agg(*aggregations)
    )
    trunk_edges = spark.createDataFrame(
        _trunk_edges(sample, exits.toArrow()), EDGE_SCHEMA
    )

    parent_conv_ids = trunk_edges.select(
        element_at("steps.node", -1).alias("parent"), col("conv_id").alias("owner")
    )
    joined_edges = branch_edges.join(broadcast(parent_conv_ids), "parent", "left")
    return trunk_edges.unionByName(
        joined_edges.withColumn(
            "parent_conv_id", coalesce("parent_conv_id", "owner")
        ).drop("owner")
    )


def _strip_trunk_prefixes(
    trunk: Broadcast,
    keys: pa.Array,
    sizes: pa.Array,
    parents: pa.Array,
    first_depths: pa.Array,
) -> list[pa.Array | np.ndarray]:
    """Return the suffix of each path after its longest prefix match in the trunk."""
    keys, offsets = from_binary_array(keys, KEY_DTYPE)
    starts, lengths = offsets[:-1], np.diff(offsets)
    _, n_matched = trunk.value.locate(keys, starts, lengths)
    suffix_indices = concat_ranges(starts + n_matched, lengths - n_matched)
    suffix_offsets = lengths_to_offsets(lengths - n_matched)
    return [
        pc.if_else(
            n_matched > 0, keys_to_binary_array(keys[starts + n_matched - 1]), parents
        ),
        first_depths.to_numpy() + n_matched,
        to_binary_array(keys[suffix_indices], suffix_offsets),
        to_list_array(sizes.flatten().take(suffix_indices), suffix_offsets),
    ]


def _build_branch_edges(
    paths: DataFrame, n_tasks: int, batching: BatchConfig, materialize: Materializer
) -> DataFrame:
    def build_edges_per_task(df: DataFrame) -> DataFrame:
        partitioned = df.select(
            *paths.columns, pmod(xxhash64("branch"), lit(n_tasks)).alias("task")
        )
        return partitioned.groupBy("task").applyInArrow(_build_task_edges, EDGE_SCHEMA)

    keyed_paths = paths.withColumn("branch", substring("keys", 1, KEY_BYTES))
    branch_sizes = keyed_paths.groupBy("branch").agg(
        F.sum(size("sizes")).alias("n_turns"), count("*").alias("n_paths")
    )
    oversized_branches = branch_sizes.filter(
        (col("n_turns") > batching.task_turns) & (col("n_paths") > 1)
    )
    if oversized_branches.isEmpty():
        return build_edges_per_task(keyed_paths)
    flagged_paths = materialize(
        join_group_aggregates(
            keyed_paths, oversized_branches, ["branch"], "n_paths", ["conv_id"]
        )
    )
    oversized_branch_edges = _insert_paths(
        flagged_paths.filter("n_paths IS NOT NULL").select(paths.columns),
        batching,
        materialize,
    )
    return build_edges_per_task(flagged_paths.filter("n_paths IS NULL")).unionByName(
        oversized_branch_edges
    )


def _build_task_edges(paths: pa.Table) -> pa.Table:
    end_stats = {
        name: np.full(len(paths), value)
        for name, value in CONVERSATION_END_STATS.items()
    }
    last_key_indices = lengths_to_offsets(from_list_array(paths["sizes"])[1])[1:] - 1
    return _edges(
        paths, last_key_indices, pa.table({"conv_id": paths["conv_id"], **end_stats})
    )


def _trunk_edges(sample: pa.Table, exits: pa.Table) -> pa.Table:
    """Build the trunk's edges. Exit nodes not found in this trunk belong to an ancestor trunk and are skipped."""
    key_indices = look_up(
        from_binary_array(exits["node"], KEY_DTYPE)[0],
        from_binary_array(sample["keys"], KEY_DTYPE)[0],
    )
    return _edges(sample, key_indices[key_indices >= 0], exits.filter(key_indices >= 0))


def _edges(paths: pa.Table, key_indices: np.ndarray, node_stats: pa.Table) -> pa.Table:
    """Build the edges leading to `key_indices` in the flattened path keys, given one `node_stats` row per index."""
    keys, offsets = from_binary_array(paths["keys"], KEY_DTYPE)
    path_indices = lengths_to_row_indices(np.diff(offsets))
    starts = offsets[path_indices[key_indices]]
    trie = ZFastTrie.of(keys, starts, key_indices + 1 - starts)
    parent = trie.parents()
    edge_starts = trie.origin + trie.top
    edge_ends = trie.origin + trie.depth

    tokens_before = lengths_to_offsets(from_list_array(paths["sizes"])[0].to_numpy())
    tokens = tokens_before[edge_ends] - tokens_before[edge_starts]
    totals = _compute_subtree_totals(
        parent, trie.top, tokens, look_up(keys[key_indices], trie.extents()), node_stats
    )
    step_indices = concat_ranges(edge_starts, edge_ends - edge_starts)
    tokens_left = (
        np.repeat(tokens_before[edge_ends], edge_ends - edge_starts)
        - tokens_before[step_indices]
    )
    steps = pa.StructArray.from_arrays(
        [keys_to_binary_array(keys[step_indices]), pa.array(tokens_left)],
        ["node", "tokens_left"],
    )
    source_paths = paths.select(["parent", "first_depth"]).take(
        path_indices[edge_starts]
    )
    return pa.table(
        {
            "parent": pc.if_else(
                parent >= 0,
                keys_to_binary_array(keys[edge_starts - 1]),
                source_paths["parent"],
            ),
            "parent_conv_id": pa.array(totals["conv_id"][parent], mask=parent < 0),
            "first_depth": source_paths["first_depth"].to_numpy() + trie.top,
            "steps": to_list_array(steps, lengths_to_offsets(edge_ends - edge_starts)),
            **totals,
        }
    )


def _compute_subtree_totals(
    parent: np.ndarray,
    top: np.ndarray,
    tokens: np.ndarray,
    node_indices: np.ndarray,
    node_stats: pa.Table,
) -> dict[str, np.ndarray]:
    """Aggregate `node_stats` bottom-up from the nodes at `node_indices`, processing the deepest edges first."""
    min_conv_ids = np.full(len(parent), np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, node_indices, node_stats["conv_id"].to_numpy())
    sums = {name: np.zeros(len(parent), np.int64) for name in CONVERSATION_END_STATS}
    for name, values in sums.items():
        np.add.at(values, node_indices, node_stats[name].to_numpy())

    bottom_up_order = np.argsort(-top)
    for start, stop in pairwise(
        [*np.flatnonzero(mark_run_starts(top[bottom_up_order])), len(top)]
    ):
        level = bottom_up_order[start:stop]
        sums["n_leaves"][level] += sums["n_children"][level] == 0
        sums["saved_tokens"][level] += (sums["n_convs"][level] - 1) * tokens[level]
        level = level[parent[level] >= 0]
        np.minimum.at(min_conv_ids, parent[level], min_conv_ids[level])
        for name, values in sums.items():
            np.add.at(
                values, parent[level], 1 if name == "n_children" else values[level]
            )
    return {"conv_id": min_conv_ids, **sums}
