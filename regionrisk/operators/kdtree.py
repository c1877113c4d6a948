"""A small k-d tree on NumPy arrays, for use inside tasks. It imports nothing else of this package."""

from collections.abc import Iterator

import numpy as np

_SEARCH_LEAF = 192


class KdTree:
    """Cuts space into boxes, each holding about `leaf_size` of the given points at most."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(points, np.arange(len(points)), leaf_size)

    def _grow(self, points: np.ndarray, members: np.ndarray, leaf_size: int):
        if (
            len(members) > leaf_size
            and (extents := np.ptp(points[members], axis=0)).any()
        ):
            axis = int(extents.argmax())
            values = points[members, axis]
            cut = max(
                float(np.median(values)), float(np.nextafter(values.min(), np.inf))
            )
            low = members[values < cut]
            high = members[values >= cut]
            return (
                axis,
                cut,
                self._grow(points, low, leaf_size),
                self._grow(points, high, leaf_size),
            )
        self.leaves.append(members)
        return len(self.leaves) - 1

    def reach(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each leaf, the indexes of the points that lie in its box or closer to it than their radius."""
        pending = [(self._root, np.arange(len(points)), np.zeros(points.shape))]
        while pending:
            node, indexes, gaps = pending.pop()
            if not len(indexes):
                continue
            if isinstance(node, int):
                yield node, indexes
                continue
            axis, cut, low, high = node
            offsets = points[indexes, axis] - cut
            for child, inside in ((low, offsets < 0), (high, offsets >= 0)):
                child_gaps = gaps.copy()
                child_gaps[:, axis] = np.where(inside, gaps[:, axis], offsets**2)
                reached = inside | (child_gaps.sum(axis=1) < squared_radii[indexes])
                pending.append((child, indexes[reached], child_gaps[reached]))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """The leaf whose box holds each point."""
        homes = np.zeros(len(points), dtype=np.int32)
        for leaf, indexes in self.reach(points, np.zeros(len(points))):
            homes[indexes] = leaf
        return homes


def find_k_nearest(
    queries: np.ndarray, squared_radii: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the squared distances and indexes of the `count` nearest points within its radius.

    Rows ascend by distance. A place that no point fills keeps the radius and has index -1.
    """
    tree = KdTree(points, _SEARCH_LEAF)
    distances = np.repeat(squared_radii[:, None], count, axis=1)
    found = np.full(distances.shape, -1)

    def search(leaf: int, asking: np.ndarray) -> None:
        members = tree.leaves[leaf]
        fresh = sum(
            (mine[:, None] - theirs) ** 2
            for mine, theirs in zip(queries[asking].T, points[members].T)
        )
        pooled = np.hstack([distances[asking], fresh])
        owners = np.hstack([found[asking], np.broadcast_to(members, fresh.shape)])
        best = np.argpartition(pooled, count - 1, axis=1)[:, :count]
        distances[asking], found[asking] = np.take_along_axis(
            pooled, best, 1
        ), np.take_along_axis(owners, best, 1)

    homes = np.zeros(len(queries), dtype=np.int32)
    for leaf, asking in tree.reach(queries, np.zeros(len(queries))):
        homes[asking] = leaf
        search(leaf, asking)
    for leaf, asking in tree.reach(queries, distances.max(axis=1)):
        search(leaf, asking[homes[asking] != leaf])
    order = np.argsort(distances, axis=1)
    return np.take_along_axis(distances, order, 1), np.take_along_axis(found, order, 1)
