"""Local search for bin packing within a single task. A bin is a list of item indices.

Moving tokens from a bin to one that is at least as full always increases the sum of squared loads. Free space
therefore accumulates in the emptiest bins until they hold no items and can be dropped. Each bin chooses among its
candidate swaps by best fit.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby, islice

Bin = list[int]

# Swap types as (items out, items in): a plain move, one for one, and two for one in either direction.
SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))


class _BinSizeIndex:
    """Index of bins by size. The sizes present are tracked in an integer bitset for fast predecessor queries."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self._sizes |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._sizes ^= 1 << size

    def largest_up_to(self, limit: int) -> int:
        """Return the largest indexed size that is at most `limit`, or -1 if there is none."""
        return (self._sizes & ((2 << limit) - 1)).bit_length() - 1

    def newest(self, size: int) -> int:
        return next(reversed(self._bins[size]))


def swap_until_converged(
    bins: Iterable[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap items until no bin can be filled further from an emptier one, and return the remaining bins."""
    bins = [list(items) for items in bins]
    while _LocalSearchPass(bins, lengths, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _LocalSearchPass:
    """One pass over the underfull bins, fullest first, that fills each from the bins still in the queue."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int) -> None:
        self.bins = bins
        self.length_of = lengths.__getitem__
        self.capacity = capacity
        self.room = [capacity - sum(map(self.length_of, items)) for items in bins]
        self.queue = sorted(
            (free_space, bin_id)
            for bin_id, free_space in enumerate(self.room)
            if free_space
        )
        # `bundles` holds each queued bin's swappable subsets; `offers` indexes those bins by single-item and pair size.
        self.bundles: dict[int, list[dict[int, tuple[int, ...]]]] = {}
        self.offers = {1: _BinSizeIndex(), 2: _BinSizeIndex()}
        for _, bin_id in self.queue:
            self._offer(bin_id)

    def run(self) -> bool:
        """Update the bins in place and return whether any swap was made."""
        changed = False
        while self.queue:
            free_space, bin_id = heapq.heappop(self.queue)
            if bin_id in self.bundles and free_space == self.room[bin_id]:
                self._withdraw(bin_id)
                while self.room[bin_id] and self._exchange(bin_id):
                    changed = True
        return changed

    def _exchange(self, target_id: int) -> bool:
        """Apply the swap that most increases the target bin's load, and return whether one was found."""
        subsets = self._bundles_of(target_id)
        free_space = self.room[target_id]
        best_gain = 0
        best_swap = None
        for n_out, n_in in SWAP_SIZES:
            for size_out, items_out in subsets[n_out].items():
                size_in = self.offers[n_in].largest_up_to(size_out + free_space)
                if size_in - size_out > best_gain:
                    best_gain = size_in - size_out
                    best_swap = (items_out, n_in, size_in)
            if best_gain == free_space:
                break
        if best_swap is None:
            return False
        items_out, n_in, size_in = best_swap
        source_id = self.offers[n_in].newest(size_in)
        items_in = self.bundles[source_id][n_in][size_in]
        self._withdraw(source_id)
        for bin_id, removed, added in (
            (target_id, items_out, items_in),
            (source_id, items_in, items_out),
        ):
            self.bins[bin_id] = [
                *(item for item in self.bins[bin_id] if item not in removed),
                *added,
            ]
        self.room[target_id] -= best_gain
        self.room[source_id] += best_gain
        if self.bins[source_id]:
            self._offer(source_id)
            heapq.heappush(self.queue, (self.room[source_id], source_id))
        return True

    def _bundles_of(self, bin_id: int) -> list[dict[int, tuple[int, ...]]]:
        """Return a bin's subsets of zero, one and two items, keyed by total size. Two items per length suffice."""
        by_length = groupby(
            sorted(self.bins[bin_id], key=self.length_of), self.length_of
        )
        items = [
            (length, item) for length, group in by_length for item in islice(group, 2)
        ]
        pairs = {
            length_a + length_b: (item_a, item_b)
            for (length_a, item_a), (length_b, item_b) in combinations(items, 2)
        }
        return [{0: ()}, {length: (item,) for length, item in items}, pairs]

    def _offer(self, bin_id: int) -> None:
        self.bundles[bin_id] = self._bundles_of(bin_id)
        for n_items, size_index in self.offers.items():
            for size in self.bundles[bin_id][n_items]:
                size_index.add(size, bin_id)

    def _withdraw(self, bin_id: int) -> None:
        subsets = self.bundles.pop(bin_id)
        for n_items, size_index in self.offers.items():
            for size in subsets[n_items]:
                size_index.remove(size, bin_id)
