"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Every node has a vantage fingerprint and a radius: what lies within the radius
goes to the inner branch, the rest to the outer one. Two fingerprints that
differ in at most ``reach`` bits have distances to the vantage point that
differ by at most ``reach`` (triangle inequality). So only a fingerprint close
to the radius can have such a neighbour on the other side, and only those are
put into both branches. Any two fingerprints within reach of each other then
share a leaf, and no other leaf has to be searched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Vantage points tried for a node; the one whose radius needs the fewest copies is taken.
CANDIDATES = 12
# Fingerprints compared with all others of their leaf at once.
BLOCK = 256


@dataclass
class Node:
    vantage: np.uint64
    radius: int
    inner: Node | int
    outer: Node | int


def grow(points: np.ndarray, reach: int, leaf_size: int) -> tuple[Node | int, int]:
    """A tree whose leaves hold about ``leaf_size`` of the given points, and its number of leaves.

    A leaf stays larger where no radius separates its points, as among
    fingerprints that all lie within a few bits of each other.
    """
    rng, leaves = np.random.default_rng(11), 0

    def node(points: np.ndarray) -> Node | int:
        nonlocal leaves
        best = _best_split(points, reach, rng) if len(points) > leaf_size else None
        if best is None:
            leaves += 1
            return leaves - 1
        vantage, radius = best
        far = np.bitwise_count(points ^ vantage)
        return Node(vantage, radius, node(points[far <= radius]), node(points[far > radius - reach]))

    return node(points), leaves


def _best_split(points: np.ndarray, reach: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the smallest larger branch, copies included."""
    best, size = None, 0.9 * len(points)
    for vantage in rng.choice(points, min(CANDIDATES, len(points)), replace=False):
        at_most = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65))
        below = np.concatenate([np.zeros(reach, np.int64), at_most])[:65]
        larger = np.maximum(at_most, len(points) - below)
        radius = int(np.argmin(larger))
        if larger[radius] < size:
            best, size = (vantage, radius), larger[radius]
    return best


def leaves_of(tree: Node | int, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of points and the leaves to search for them, one entry per point and leaf."""
    rows, leaves, todo = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [(tree, np.arange(len(points)))]
    while todo:
        node, at = todo.pop()
        if isinstance(node, int):
            rows.append(at)
            leaves.append(np.full(len(at), node, np.int32))
        elif len(at):
            far = np.bitwise_count(points[at] ^ node.vantage)
            todo += [(node.inner, at[far <= node.radius]), (node.outer, at[far > node.radius - reach])]
    return np.concatenate(rows), np.concatenate(leaves)


def groups_within(points: np.ndarray, reach: int, leaf_size: int = 512) -> np.ndarray:
    """For each of the distinct points, the position of the first point it is linked to, directly or in steps."""
    tree, _ = grow(points, reach, leaf_size)
    rows, leaves = leaves_of(tree, points, reach)
    order = np.argsort(leaves, kind="stable")
    group = np.arange(len(points))
    for members in np.split(rows[order], np.flatnonzero(np.diff(leaves[order])) + 1):
        for at in range(0, len(members), BLOCK):
            near = np.bitwise_count(points[members[at : at + BLOCK], None] ^ points[members[None, at:]]) <= reach
            a, b = np.nonzero(near)
            a, b = members[a + at], members[b + at]
            group = merge_groups(group, a[a != b], b[a != b])
    return group


def merge_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of a[i] and b[i]; every point then names the first point of its group."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group = group[group]
    return group
