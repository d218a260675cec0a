"""A hierarchical navigable small-world graph over the vectors of one shard, in flat numpy arrays.

Every vector is a node of the lowest level; each higher level keeps about one
node in sixteen of the level below. A node's neighbours are one row of an
integer array, filled up with -1. A search walks down the levels, keeping on
each the best nodes seen so far, and starts the next level from them.

Nodes are inserted in blocks that double in size. All nodes of a block search
the graph built so far at the same time, as rows of the same arrays, and are
also compared with each other, so a block costs a few hundred numpy calls
instead of some per node.

Distances are Euclidean. A search for the largest inner product becomes one for
the smallest distance when each vector gets one more component that brings all
of them to the same length (see ``lifted``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Neighbours per node above the lowest level; the lowest level has twice as many.
DEGREE = 16
#: Nodes kept as the best while a new node looks for its neighbours.
BUILD_WIDTH = 64
#: Nodes inserted or searched at the same time.
BLOCK = 512


def lifted(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled so that the longest has length 1, with one more component that makes all as long."""
    vectors = vectors / np.abs(vectors).max(initial=np.finfo(np.float64).tiny).astype(np.float64)
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=np.finfo(np.float64).tiny))
    rest = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1).astype(np.float32)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Queries for a graph over lifted vectors: scaled to length 1, with 0 as the last component."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.concatenate([vectors, np.zeros((len(vectors), 1))], axis=1).astype(np.float32)


@dataclass
class Graph:
    """Points in order of insertion, and the neighbours on each level, from the lowest to the highest.

    A level holds the first so many points: as many as its array has rows.
    """

    points: np.ndarray
    levels: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nodes nearest to each query, or all if there are fewer; -1 fills up short rows."""
        found = [self._search_block(queries[at: at + BLOCK], width) for at in range(0, len(queries), BLOCK)]
        return np.concatenate(found) if found else np.zeros((0, width), np.int32)

    def _search_block(self, queries: np.ndarray, width: int) -> np.ndarray:
        if len(self.points) <= width:  # all nodes are kept, so none may depend on the links
            return np.tile(np.arange(len(self.points), dtype=np.int32), (len(queries), 1))
        entries = np.zeros((len(queries), 1), np.int32)
        for depth, level in reversed(list(enumerate(self.levels))):
            entries, _ = walk(self.points, level, queries, entries, width if depth == 0 else 8)
        return entries


def _distances(points: np.ndarray, nodes: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    gap = points[nodes] - queries[rows]
    return np.einsum("ij,ij->i", gap, gap)


def walk(points: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, entries: np.ndarray,
         width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one level for all queries at once.

    Each query keeps its ``width`` best nodes and visits the neighbours of the
    best one that it has not expanded yet, until all that it keeps are expanded.
    Returns (nodes, distances), nearest first, filled up with -1 and infinity.
    """
    n, width = len(queries), min(width, len(neighbours))
    start_nodes = entries[:, :width]
    nodes = np.full((n, width), -1, np.int32)
    far = np.full((n, width), np.inf, np.float32)
    done = np.ones((n, width), bool)
    seen = np.zeros((n, len(neighbours)), bool)
    rows, places = np.nonzero(start_nodes >= 0)
    first = start_nodes[rows, places]
    nodes[rows, places], done[rows, places], seen[rows, first] = first, False, True
    far[rows, places] = _distances(points, first, queries, rows)
    active = np.arange(n)
    while len(active):
        open_far = np.where(done[active], np.inf, far[active])
        best = open_far.argmin(axis=1)
        going = open_far[np.arange(len(active)), best] < np.inf
        active, best = active[going], best[going]
        if not len(active):
            break
        done[active, best] = True
        near = neighbours[nodes[active, best]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        at, _ = np.nonzero(fresh)
        ids = near[fresh]
        if not len(ids):
            continue
        owner = active[at]
        seen[owner, ids] = True
        new = _distances(points, ids, queries, owner)
        # Only nodes nearer than the worst one kept can change anything.
        better = new < far[owner, -1]
        at, ids, new = at[better], ids[better], new[better]
        if not len(ids):
            continue
        changed, slot = np.unique(at, return_inverse=True)
        starts = np.searchsorted(at, changed)
        column = np.arange(len(at)) - starts[slot]
        more = int(column.max()) + 1
        rows = active[changed]
        all_far = np.concatenate([far[rows], np.full((len(rows), more), np.inf, np.float32)], axis=1)
        all_nodes = np.concatenate([nodes[rows], np.full((len(rows), more), -1, np.int32)], axis=1)
        all_done = np.concatenate([done[rows], np.ones((len(rows), more), bool)], axis=1)
        all_far[slot, width + column], all_nodes[slot, width + column] = new, ids
        all_done[slot, width + column] = False
        order = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        far[rows] = np.take_along_axis(all_far, order, 1)
        nodes[rows] = np.take_along_axis(all_nodes, order, 1)
        done[rows] = np.take_along_axis(all_done, order, 1)
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1)


def spread(points: np.ndarray, nodes: np.ndarray, far: np.ndarray, degree: int) -> np.ndarray:
    """Choose neighbours in different directions: (n, degree), filled up with -1.

    ``nodes`` has each node's candidates, nearest first. One is taken when it is
    nearer to the node than to every neighbour taken before; free places go to
    the nearest of the others.
    """
    n, width = nodes.shape
    vectors = points[np.maximum(nodes, 0)]
    squares = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    behind = between < far[:, None, :]  # [i, k, j]: j is nearer to k than to the node itself
    chosen = np.zeros((n, width), bool)
    blocked = nodes < 0
    room = np.full(n, degree)
    for k in range(width):
        pick = ~blocked[:, k] & (room > 0)
        chosen[:, k] = pick
        room -= pick
        blocked |= behind[:, k] & pick[:, None]
    # Chosen candidates first, then the nearest others, then the empty places.
    order = np.argsort(np.where(chosen, 0, np.where(nodes >= 0, 1, 2)), axis=1, kind="stable")[:, :degree]
    out = np.take_along_axis(nodes, order, 1)
    if width < degree:
        out = np.concatenate([out, np.full((n, degree - width), -1, np.int32)], axis=1)
    return out


def _link_back(points: np.ndarray, neighbours: np.ndarray, sources: np.ndarray) -> None:
    """Give the neighbours of new nodes a link back; a full node keeps the links that ``spread`` chooses."""
    degree = neighbours.shape[1]
    links = neighbours[sources]
    rows, _ = np.nonzero(links >= 0)
    targets, origins = links[links >= 0], sources[rows]
    order = np.argsort(targets, kind="stable")
    targets, origins = targets[order], origins[order]
    nodes, starts, counts = np.unique(targets, return_index=True, return_counts=True)
    column = np.arange(len(targets)) - np.repeat(starts, counts)
    # A node that is near very many new ones is linked in several rounds.
    for low in range(0, int(counts.max(initial=0)), 2 * degree):
        part = (column >= low) & (column < low + 2 * degree)
        touched, slot = np.unique(targets[part], return_inverse=True)
        width = degree + int(column[part].max()) - low + 1
        merged = np.full((len(touched), width), -1, np.int32)
        merged[:, :degree] = neighbours[touched]
        merged[slot, degree + column[part] - low] = origins[part]
        # The same link can come from both ends.
        ordered = np.sort(merged, axis=1)
        ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
        room = (ordered >= 0).sum(axis=1) <= degree
        free = -np.sort(-ordered[room], axis=1)[:, :degree]
        neighbours[touched[room]] = free
        full, ordered = touched[~room], ordered[~room]
        for at in range(0, len(full), BLOCK):
            some, near = full[at: at + BLOCK], ordered[at: at + BLOCK]
            rows, places = np.nonzero(near >= 0)
            far = np.full(near.shape, np.inf, np.float32)
            far[rows, places] = _distances(points, near[rows, places], points, some[rows])
            by_distance = np.argsort(far, axis=1, kind="stable")
            neighbours[some] = spread(points, np.take_along_axis(near, by_distance, 1),
                                      np.take_along_axis(far, by_distance, 1), degree)


def _build_level(points: np.ndarray, size: int, degree: int, above: list[np.ndarray]) -> np.ndarray:
    """Insert the first ``size`` points into a new level; ``above`` holds the finished levels, highest first."""
    neighbours = np.full((size, degree), -1, np.int32)
    at = 0
    while at < size:
        new = np.arange(at, min(size, at + max(32, min(at, BLOCK))))
        queries = points[new]
        inner = queries @ queries.T
        squares = np.diag(inner)
        among = np.maximum(squares[:, None] + squares[None, :] - 2 * inner, 0)
        np.fill_diagonal(among, np.inf)
        keep = min(len(new) - 1, degree)
        close = np.argpartition(among, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(new), 0), np.int64)
        nodes, far = new[close].astype(np.int32), np.take_along_axis(among, close, 1).astype(np.float32)
        if at:
            entries = np.zeros((len(new), 1), np.int32)
            for level in above:
                entries, _ = walk(points, level, queries, entries, 8)
            # A level above may hold nodes of this very block; these aren't linked yet.
            entries = np.where(entries < at, entries, -1)
            entries = np.concatenate([entries, np.zeros((len(new), 1), np.int32)], axis=1)
            entries[(entries[:, :-1] == 0).any(axis=1), -1] = -1
            old, old_far = walk(points, neighbours[:at], queries, entries, BUILD_WIDTH)
            nodes, far = np.concatenate([old, nodes], axis=1), np.concatenate([old_far, far], axis=1)
        order = np.argsort(far, axis=1, kind="stable")
        neighbours[new] = spread(points, np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1), degree)
        _link_back(points, neighbours, new)
        at = int(new[-1]) + 1
    return neighbours


def build_graph(points: np.ndarray, degree: int = DEGREE) -> Graph:
    """Graph over float32 points. Their order decides the levels, so it must not depend on the values."""
    sizes = [len(points)]
    while sizes[-1] > 4 * degree:
        sizes.append(sizes[-1] // degree)
    levels: list[np.ndarray] = []
    for depth in reversed(range(len(sizes))):
        levels.append(_build_level(points, sizes[depth], degree if depth else 2 * degree, levels))
    return Graph(points, levels[::-1])
