"""Best-fit decreasing bin packing for the chunks in one shard."""

import numpy as np


class OpenBins:
    """Open bins indexed by remaining capacity in a segment tree.

    Leaf r holds r if some bin has exactly that capacity left and 0 otherwise; an internal node
    holds the maximum of its subtree. Both operations take O(log capacity), regardless of bin count.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._with_room[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` as (id, remaining capacity), or None if no bin fits."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node if tree[2 * node] >= length else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal-length items are placed in input order."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    longest_first = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist(), strict=True
    ):
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[item_idx], offsets[item_idx] = bin_id, capacity - remaining
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bins, offsets
