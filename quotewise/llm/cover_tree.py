"""Cover trees over integer points, for assigning whole subtrees to their nearest centre.

Every node covers the points of one range of the tree's order; its centre is
the first of them and its radius the distance of the farthest. The children's
centres lie more than half the radius apart and cover the range within half
the radius. Sums over a node are differences of one cumulative sum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Ranges up to this many points are not divided further.
LEAF_POINTS = 8


class Tree(NamedTuple):
    order: np.ndarray  # point number at each place
    points: np.ndarray  # (points, components), in tree order
    start: np.ndarray  # per node: first place, place after the last, radius,
    stop: np.ndarray
    radius: np.ndarray
    child: np.ndarray  # number of the first child, and of children
    children: np.ndarray


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def build(points: np.ndarray) -> Tree:
    """The tree of a (points, components) array of integers held as doubles."""
    order, nodes, done = np.arange(len(points)), [(0, len(points))], 0
    radius, child, children = [], [], []
    while done < len(nodes):
        start, stop = nodes[done]
        done += 1
        held = order[start:stop]
        near = _distances(points[held], points[held[0]])
        radius.append(near.max())
        child.append(len(nodes))
        if len(held) <= LEAF_POINTS or radius[-1] == 0:
            children.append(0)
            continue
        owner, centres = np.zeros(len(held), dtype=np.int64), [0]
        while near.max() > radius[-1] / 2:
            far = near.argmax()
            other = _distances(points[held], points[held[far]])
            closer = other < near
            owner[closer], near[closer] = len(centres), other[closer]
            centres.append(far)
        first = np.ones(len(held), dtype=np.int64)
        first[centres] = 0
        order[start:stop] = held[np.lexsort((first, owner))]
        ends = start + np.cumsum(np.bincount(owner))
        nodes.extend(zip([start, *ends[:-1]], ends))
        children.append(len(ends))
    start, stop = np.array(nodes, dtype=np.int64).T
    return Tree(order, points[order], start, stop, np.array(radius), np.array(child), np.array(children))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(points, centres) squared distances; exact for integers whose squared norms stay below 2**52."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def assign(tree: Tree, centres: np.ndarray) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray]:
    """Nearest centre of every point, ties to the lower number.

    Returns (start, stop, centre) of the ranges that were assigned whole, and the
    places and centres of the points that needed a comparison of their own. A
    range goes whole when every other centre is farther from the node's centre
    than the nearest one by more than twice the radius.
    """
    whole, places, nearest = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    open_nodes = np.zeros(1, dtype=np.int64)
    while len(open_nodes):
        squares = squared_distances(tree.points[tree.start[open_nodes]], centres)
        best = squares.argmin(axis=1)
        away = np.sqrt(np.maximum(squares, 0))
        lead = away[np.arange(len(best)), best]
        away[np.arange(len(best)), best] = np.inf
        radius = tree.radius[open_nodes]
        clear = (radius == 0) | (away.min(axis=1) > (lead + 2 * radius) * (1 + 1e-9))
        sure = open_nodes[clear]
        whole.extend(zip(tree.start[sure], tree.stop[sure], best[clear]))
        open_nodes = open_nodes[~clear]
        leaf = tree.children[open_nodes] == 0
        single = open_nodes[leaf]
        if len(single):
            at = _ranges(tree.start[single], tree.stop[single] - tree.start[single])
            places.append(at)
            nearest.append(squared_distances(tree.points[at], centres).argmin(axis=1))
        inner = open_nodes[~leaf]
        open_nodes = _ranges(tree.child[inner], tree.children[inner])
    return whole, np.concatenate(places), np.concatenate(nearest)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start .. start + length - 1 of every range, one after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())
