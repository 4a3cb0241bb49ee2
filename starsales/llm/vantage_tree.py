"""Exact search among 64-bit fingerprints by Hamming distance, with vantage-point trees."""

from __future__ import annotations

import numpy as np

LEAF = 2048


def distance(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point).astype(np.int16)


class VantageTree:
    """Points split by their distance to a vantage point, down to leaves that are searched whole.

    ``take`` returns the points within ``radius`` of a query and removes them from the tree. By the
    triangle inequality a branch can only hold such points if the query's own distance to the
    vantage point is within ``radius`` of the branch's range.
    """

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.points, self.rows, self.inner = points, rows, None
        if len(points) <= LEAF:
            return
        away = distance(points, points[0])
        middle = int(np.median(away))
        near = away <= middle
        if near.all():
            middle, near = middle - 1, away < middle
        if not near.any():
            return  # all equally far; nothing to split by
        self.vantage, self.middle = points[0], middle
        self.inner = VantageTree(points[near], rows[near])
        self.outer = VantageTree(points[~near], rows[~near])
        self.points = self.rows = points[:0]

    def take(self, query: np.uint64, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if self.inner is None:
            close = distance(self.points, query) <= radius
            if not close.any():
                return []
            found = self.points[close], self.rows[close]
            self.points, self.rows = self.points[~close], self.rows[~close]
            return [found]
        away, found = int(np.bitwise_count(self.vantage ^ query)), []
        if away - radius <= self.middle:
            found += self.inner.take(query, radius)
        if away + radius > self.middle:
            found += self.outer.take(query, radius)
        return found


def _groups_of(points: np.ndarray, nodes: np.ndarray, radius: int) -> np.ndarray:
    """For each point the smallest node connected with it over steps of at most ``radius``."""
    least = np.empty_like(nodes)
    tree, left = VantageTree(points, np.arange(len(points))), np.ones(len(points), bool)
    for first in range(len(points)):
        if not left[first]:
            continue
        members, queue = [], [points[first]]
        while queue:
            for close, rows in tree.take(queue.pop(), radius):
                left[rows] = False
                members.append(rows)
                queue.extend(close)
        group = np.concatenate(members)
        least[group] = nodes[group].min()
    return least


def linked_groups(
    points: np.ndarray, nodes: np.ndarray, starts: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links from nodes to the smallest node connected with them in the same shard.

    ``starts`` marks where each shard begins. Pairs are compared for all shards at once;
    only shards of more points, or with points in touch, are searched one by one.
    """
    stops = np.append(starts[1:], len(points))
    sizes = stops - starts
    busy = sizes > 64
    small = np.repeat(np.where(busy, 0, sizes), sizes)
    shard = np.repeat(np.arange(len(starts)), sizes)
    for step in range(1, int(small.max(initial=0))):
        same = np.flatnonzero((shard[step:] == shard[:-step]) & (small[step:] > 0))
        close = np.bitwise_count(points[same] ^ points[same + step]) <= radius
        busy[shard[same[close]]] = True
    a, b = [nodes[:0]], [nodes[:0]]
    for start, stop in zip(starts[busy].tolist(), stops[busy].tolist()):
        own = nodes[start:stop]
        least = _groups_of(points[start:stop], own, radius)
        a.append(own[own != least])
        b.append(least[own != least])
    return np.concatenate(a), np.concatenate(b)
