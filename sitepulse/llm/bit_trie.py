"""Self-join of 64-bit fingerprints in a binary trie, with a limit on differing bits."""

from __future__ import annotations

import numpy as np

FRONTIER = 1 << 20  # node pairs held at once


class Linked:
    """Union of linked positions; every set is known by its smallest position."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        found = self.parent[at]
        while True:
            up = self.parent[found]
            if np.array_equal(up, found):
                return found
            found = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def link_close(prints: np.ndarray, groups: np.ndarray, budget: int) -> np.ndarray:
    """The smallest position reachable from each position by links inside its group.

    ``prints`` (uint64) is sorted within each group and ``groups`` is sorted. A trie
    node is a range of a group's prints that share their leading bits. Pairs of nodes
    are walked together, one bit at a time; a pair whose leading bits differ in more
    than ``budget`` places is dropped with everything below it.
    """
    linked = Linked(len(prints))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.empty(0, int)
    ends = np.r_[starts[1:], len(prints)]
    wide = ends - starts > 1
    starts, ends = starts[wide], ends[wide]
    waiting = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            waiting += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        a, a_end, b, b_end, differing = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if bit < 0:
            # equal leading bits to the end: all prints of a node are the same value
            linked.link(a, b)
            linked.link(*_with_first(a, a_end))
            continue
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= budget
            linked.link(x[near], y[near])
            pairs = pairs[:, ~single]
            a, a_end, b, b_end, differing = pairs
        if not pairs.shape[1]:
            continue
        ones = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        own = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differing]),
            np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, ~own]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
        lone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        waiting.append((bit - 1, below[:, ~lone]))
    return linked.roots(np.arange(len(prints)))


def _with_first(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of some ranges, each with the first of its range."""
    sizes = ends - starts
    first = np.repeat(starts, sizes)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return first + within, first
