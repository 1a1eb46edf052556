"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) over the paths within a single task.

A path is a sequence of keys, each of which hashes the entire prefix up to that position. The trie is compacted: a node
covers the depth interval (`top`, `depth`] of one path. Each node is indexed by its handle, the key at the depth in that
interval with the most trailing zero bits. A search therefore takes a logarithmic number of probes, regardless of how
many nodes are on the path.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import mark_run_starts

KEY_BYTES = 16
KEY_DTYPE = np.dtype(f"S{KEY_BYTES}")


def two_fattest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the 2-fattest number in each interval (low, high]: the one divisible by the highest power of two."""
    shift = np.frexp(low ^ high)[1] - 1
    return high >> shift << shift


def keys_to_binary_array(keys: np.ndarray) -> pa.Array:
    """Convert keys to an Arrow binary array."""
    return pa.Array.from_buffers(
        pa.binary(KEY_BYTES), len(keys), [None, pa.py_buffer(keys)]
    ).cast(pa.binary())


def look_up(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence in `table`, or -1 if it is not found."""
    return (
        pc.index_in(keys_to_binary_array(keys), keys_to_binary_array(table))
        .fill_null(-1)
        .to_numpy()
    )


@dataclass(frozen=True)
class ZFastTrie:
    """Node n represents the prefix `keys[origin[n] : origin[n] + depth[n]]`, and its parent the first `top[n]` keys."""

    keys: np.ndarray
    origin: np.ndarray
    top: np.ndarray
    depth: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build a trie from slices of `keys`, with a node wherever a path ends or two paths diverge.

        Pending paths are inserted in batches. Among paths that exit the trie on the same key, a random one becomes a
        leaf and the rest are deferred to the next batch. The expected number of batches is logarithmic.
        """
        trie = cls(keys, *np.zeros((3, 0), np.int64))
        pending = np.random.default_rng(0).permutation(len(starts))
        while len(pending):
            node, match_lengths = trie.locate(keys, starts[pending], lengths[pending])
            trie = trie._split(node[node >= 0], match_lengths[node >= 0])
            has_suffix = match_lengths < lengths[pending]
            pending = pending[has_suffix]
            match_lengths = match_lengths[has_suffix]
            next_keys = keys[starts[pending] + match_lengths]
            is_first = look_up(next_keys, next_keys) == np.arange(len(pending))
            trie = trie._with_nodes(
                starts[pending[is_first]],
                match_lengths[is_first],
                lengths[pending[is_first]],
            )
            pending = pending[~is_first]
        return trie

    def locate(
        self, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's exit node (the last node it enters, or -1) and the length of its longest matching prefix."""
        node, node_depth = self._fat_search(keys, starts, lengths)
        # The search stops at the exit node or its parent. From the parent, the path's next key selects the child.
        unfinished = np.flatnonzero(node_depth < lengths)
        child = look_up(
            keys[starts[unfinished] + node_depth[unfinished]],
            self.keys[self.origin + self.top],
        )
        node[unfinished[child >= 0]] = child[child >= 0]

        low, high = np.zeros((2, len(starts)), np.int64)
        active = np.flatnonzero(node >= 0)
        low[active], high[active] = self.top[node[active]] + 1, np.minimum(
            self.depth[node[active]], lengths[active]
        )
        while len(active := active[low[active] < high[active]]):
            mid = (low[active] + high[active]) // 2
            is_match = (
                keys[starts[active] + mid] == self.keys[self.origin[node[active]] + mid]
            )
            low[active[is_match]], high[active[~is_match]] = (
                mid[is_match] + 1,
                mid[~is_match],
            )
        return node, low

    def extents(self) -> np.ndarray:
        """Return the last key of each node."""
        return self.keys[self.origin + self.depth - 1]

    def parents(self) -> np.ndarray:
        """Return the index of each node's parent, or -1 if it has none."""
        return np.where(
            self.top > 0,
            look_up(self.keys[self.origin + self.top - 1], self.extents()),
            -1,
        )

    def _fat_search(
        self, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a fat binary search for each path, returning the last node whose handle matched and that node's depth."""
        handles = self.keys[self.origin + two_fattest(self.top, self.depth) - 1]
        node = np.full(len(starts), -1)
        low = np.zeros(len(starts), np.int64)
        high = lengths.copy()
        active = np.arange(len(starts))
        while len(active := active[low[active] < high[active]]):
            probe = two_fattest(low[active], high[active])
            found = look_up(keys[starts[active] + probe - 1], handles)
            hits = active[found >= 0]
            misses = active[found < 0]
            node[hits] = found[found >= 0]
            low[hits], high[misses] = self.depth[node[hits]], probe[found < 0] - 1
        return node, low

    def _split(self, node: np.ndarray, split_depth: np.ndarray) -> Self:
        """Split nodes by inserting an ancestor at each `split_depth` that is strictly inside the node's interval."""
        is_interior = split_depth < self.depth[node]
        node, split_depth = np.divmod(
            np.unique(node[is_interior] * len(self.keys) + split_depth[is_interior]),
            len(self.keys),
        )
        updated_tops = self.top.copy()
        np.maximum.at(updated_tops, node, split_depth)
        ancestor_tops = np.where(
            mark_run_starts(node), self.top[node], np.roll(split_depth, 1)
        )
        return type(self)(self.keys, self.origin, updated_tops, self.depth)._with_nodes(
            self.origin[node], ancestor_tops, split_depth
        )

    def _with_nodes(
        self, origin: np.ndarray, top: np.ndarray, depth: np.ndarray
    ) -> Self:
        return type(self)(
            self.keys,
            *map(np.append, (self.origin, self.top, self.depth), (origin, top, depth)),
        )
