"""A flat proximity graph over unit vectors, built by robust pruning and searched by range, in numpy.

Every function works on one shard of bounded size.
"""

from __future__ import annotations

import numpy as np

#: Edges of a node after pruning, and the nearest and the random nodes among which it chooses.
DEGREE, NEAREST, RANDOM = 16, 40, 8
#: How much nearer a kept neighbour must be to another candidate, in squared distance, to make that one needless.
SLACK = 1.44
#: Nodes a search looks at beyond those in range.
EFFORT = 24
MEDOIDS = 32


def unit(rows: list | np.ndarray) -> np.ndarray:
    vectors = np.asarray(np.stack(rows), np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build(vectors: np.ndarray, block: int = 512) -> np.ndarray:
    """Neighbours of each node, padded with -1: the nearest of several near ones in each direction."""
    n = len(vectors)
    edges = np.full((n, DEGREE), -1)
    near, rng = min(NEAREST, n - 1), np.random.default_rng(0)
    if n < 2:
        return edges
    for at in range(0, n, block):
        own = np.arange(at, min(at + block, n))
        alike = vectors[own] @ vectors.T
        alike[np.arange(len(own)), own] = -2
        chosen = np.argpartition(-alike, near - 1, axis=1)[:, :near]
        chosen = np.concatenate([chosen, rng.integers(0, n, (len(own), RANDOM))], axis=1)
        to_own = np.take_along_axis(alike, chosen, axis=1)
        order = np.argsort(-to_own, axis=1)
        chosen, to_own = np.take_along_axis(chosen, order, axis=1), np.take_along_axis(to_own, order, axis=1)
        between = np.einsum("ikd,ijd->ikj", vectors[chosen], vectors[chosen])
        open_, taken = to_own > -2, np.zeros(len(own), int)
        for k in range(chosen.shape[1]):
            take = np.flatnonzero(open_[:, k] & (taken < DEGREE))
            edges[own[take], taken[take]] = chosen[take, k]
            taken[take] += 1
            open_[take] &= SLACK * (1 - between[take, k]) > 1 - to_own[take]
    return edges


def medoids(vectors: np.ndarray) -> np.ndarray:
    """The most central node, and those farthest from all chosen before."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < min(MEDOIDS, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return np.array(chosen)


def search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, own: np.ndarray, least: float) -> np.ndarray:
    """Which nodes (columns) the search finds to be at least ``least`` alike to each query (row).

    It starts from the medoids, and from the query's ``own`` node where it has one (not -1), and always goes on
    from the most alike node seen.  It ends once it has left the range and looked at EFFORT nodes.
    """
    starts = medoids(vectors)
    seen = np.full((len(queries), len(vectors)), -2.0)
    waiting = np.full(seen.shape, -2.0)
    seen[:, starts] = waiting[:, starts] = queries @ vectors[starts].T
    inside = np.flatnonzero(own >= 0)
    seen[inside, own[inside]] = waiting[inside, own[inside]] = 1
    active, step = np.arange(len(queries)), 0
    while len(active):
        best = waiting[active].argmax(axis=1)
        score = waiting[active, best]
        go = score >= (least if step >= EFFORT else -1.5)
        active, best = active[go], best[go]
        waiting[active, best] = -2
        near = edges[best]
        row, column = np.nonzero((near >= 0) & (seen[active[:, None], near] == -2))
        query, node = active[row], near[row, column]
        seen[query, node] = waiting[query, node] = np.einsum("id,id->i", queries[query], vectors[node])
        step += 1
    return seen >= least
