"""Links between similar sets, found by matching sets against a prefix tree."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from horizonlog.llm.words import gather_runs

# Levels of the tree; survivors below it are compared item by item.
DEPTH = 64

# Candidate pairs handled at a time, which bounds working memory.
_PAIRS = 1 << 20


class _Sets:
    """Sets as ascending item ranks; rank 0 is the rarest item of all sets."""

    def __init__(self, group: np.ndarray, items: np.ndarray, bounds: np.ndarray,
                 threshold: Fraction):
        values, item, count = np.unique(items, return_inverse=True, return_counts=True)
        rank = np.empty(len(values), dtype=np.int64)
        rank[np.lexsort((values, count))] = np.arange(len(values))
        self.group, self.size, self.start = group, np.diff(bounds), bounds[:-1]
        owner = np.repeat(np.arange(len(group)), self.size)
        self.items = rank[item]
        self.items = self.items[np.lexsort((self.items, owner))]
        self.n_items = max(len(values), 1)
        self.top, self.bottom = threshold.numerator, threshold.denominator

    def spare(self, size: np.ndarray) -> np.ndarray:
        """Items of a set that a linked set can lack at most."""
        return size + -self.top * size // self.bottom


def link_sets(group: np.ndarray, items: np.ndarray, bounds: np.ndarray,
              threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that connect all sets linked within their group.

    Set i holds ``items[bounds[i]:bounds[i + 1]]``, distinct values, and links
    with another of its group when their Jaccard similarity reaches
    ``threshold``. The pairs returned are links, and enough of them to reach
    from any set all that it is connected to. A set found once isn't matched
    again, so a group of near copies costs about one comparison per set.
    """
    sets = _Sets(np.unique(group, return_inverse=True)[1], items, bounds, threshold)
    left, right = [], []
    waiting = np.ones(len(group), dtype=bool)
    asking = np.unique(sets.group, return_index=True)[1]
    while len(asking):
        waiting[asking] = False
        tree = _Tree(sets, np.flatnonzero(waiting))
        a, b = tree.match(asking)
        left.append(a)
        right.append(b)
        asking = np.unique(b)
    # what the first component of each group leaves: each set against later ones
    rest = np.flatnonzero(waiting)
    a, b = _Tree(sets, rest).match(rest, later=True)
    return np.concatenate([*left, a]), np.concatenate([*right, b])


class _Tree:
    """The first ``DEPTH`` items of some sets, level by level."""

    def __init__(self, sets: _Sets, members: np.ndarray):
        self.sets, self.levels = sets, []
        node, n_parents = sets.group[members], int(sets.group.max(initial=-1)) + 1
        self.group_size = np.bincount(node, minlength=n_parents)
        for depth in range(DEPTH):
            if not len(members):
                break
            key = node * sets.n_items + sets.items[sets.start[members] + depth]
            nodes, node = np.unique(key, return_inverse=True)
            size = sets.size[members]
            largest = np.zeros(len(nodes), dtype=np.int64)
            np.maximum.at(largest, node, size)
            done = (size == depth + 1) | (depth == DEPTH - 1)
            order = np.argsort(node[done], kind="stable")
            self.levels.append({
                "children": np.searchsorted(nodes // sets.n_items, np.arange(n_parents + 1)),
                "item": nodes % sets.n_items, "largest": largest,
                "sets": members[done][order],
                "ends": np.searchsorted(node[done][order], np.arange(len(nodes) + 1))})
            members, node, n_parents = members[~done], node[~done], len(nodes)

    def match(self, asking: np.ndarray, later: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Links from sets to members of the tree; ``later``: to members after them only."""
        found = [], []
        cost = np.cumsum(self.group_size[self.sets.group[asking]])
        first = 0
        while first < len(asking):
            before = cost[first - 1] if first else 0
            last = max(int(np.searchsorted(cost, before + _PAIRS, side="right")), first + 1)
            for pairs, new in zip(found, self._match(asking[first:last], later)):
                pairs.append(new)
            first = last
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in found)

    def _match(self, asking: np.ndarray, later: bool):
        sets = self.sets
        size = sets.size[asking]
        own = gather_runs(sets.start[asking], size)
        begins = np.cumsum(size) - size
        keys = np.repeat(np.arange(len(asking)), size) * sets.n_items + sets.items[own]
        spare = sets.spare(size)
        query, parent = np.arange(len(asking)), sets.group[asking]
        overlap = np.zeros(len(asking), dtype=np.int64)
        candidates = []
        for depth, level in enumerate(self.levels):
            first = level["children"][parent]
            n_children = level["children"][parent + 1] - first
            node = gather_runs(first, n_children)
            query, overlap = np.repeat(query, n_children), np.repeat(overlap, n_children)
            if not len(node):
                break
            shared, seen = _find(keys, query * sets.n_items + level["item"][node])
            overlap += shared
            # items passed on either side that the other lacks
            keep = (depth + 1 - overlap <= sets.spare(level["largest"][node])) \
                & (seen - begins[query] - overlap <= spare[query])
            query, node, overlap = query[keep], node[keep], overlap[keep]
            n_ends = level["ends"][node + 1] - level["ends"][node]
            ends = level["sets"][gather_runs(level["ends"][node], n_ends)]
            candidates.append((np.repeat(query, n_ends), ends, np.repeat(overlap, n_ends)))
            parent = node
        if not candidates:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        query, other, overlap = (np.concatenate(x) for x in zip(*candidates))
        keep = sets.size[other] * sets.top <= size[query] * sets.bottom
        keep &= size[query] * sets.top <= sets.size[other] * sets.bottom
        if later:
            keep &= other > asking[query]
        query, other, overlap = query[keep], other[keep], overlap[keep]
        overlap = overlap + self._count_below(keys, query, other)
        union = size[query] + sets.size[other] - overlap
        linked = overlap * sets.bottom >= union * sets.top
        return asking[query[linked]], other[linked]

    def _count_below(self, keys, query, other) -> np.ndarray:
        """Shared items below the tree's last level."""
        sets, total = self.sets, np.zeros(len(query), dtype=np.int64)
        rest = np.maximum(sets.size[other] - DEPTH, 0)
        cost, first = np.cumsum(rest), 0
        while first < len(query):
            before = cost[first - 1] if first else 0
            last = max(int(np.searchsorted(cost, before + 4 * _PAIRS, side="right")), first + 1)
            n = rest[first:last]
            item = sets.items[gather_runs(sets.start[other[first:last]] + DEPTH, n)]
            pair = np.repeat(np.arange(last - first), n)
            shared, _ = _find(keys, query[first:last][pair] * sets.n_items + item)
            total[first:last] = np.bincount(pair[shared], minlength=last - first)
            first = last
        return total


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the ascending keys, and how many keys are not above them."""
    at = np.searchsorted(keys, wanted)
    found = np.zeros(len(wanted), dtype=bool)
    inside = at < len(keys)
    found[inside] = keys[at[inside]] == wanted[inside]
    return found, at + found
