"""Metric trees of balls, grown from anchors, that speed up exact nearest-entry searches.

About the square root of all points become anchors, each owning the points
nearest to it: these balls are the middle of the tree.  Pairs of them that fit
the smallest ball are joined upwards until one is left, and each is split
downwards by anchors of its own.  Every ball caches the sum of its points.

A search starts at the top with all codebook entries and passes down only those
that can be nearest to some point of the ball.  Once one entry is left it owns
the whole ball, whose points need no look.  All numbers are integers, so sums
are exact; the bounds on balls leave room for rounding.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROUNDING = 1e-9


class Tree(NamedTuple):
    """Balls 0 to ``leaves`` - 1 have no smaller ones inside; the last ball holds everything.

    Ball k holds the points order[first[k]:last[k]] and the balls
    inner[inner_bounds[k]:inner_bounds[k + 1]].
    """

    points: np.ndarray  # in the order of ``order``
    order: np.ndarray
    leaves: int
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray
    inner: np.ndarray
    inner_bounds: np.ndarray


def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges first..last, and the range each is from."""
    count = last - first
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner], owner


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the last axes."""
    return np.square(a - b).sum(axis=-1)


def deal_to_anchors(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The anchor, numbered from 0 in each group, that every point goes to.

    Group k is points[bounds[k]:bounds[k + 1]].  Each new anchor is the point
    farthest from its own.  Points closer to their anchor than half way to the
    new one cannot move and are not looked at.
    """
    starts, sizes = bounds[:-1], np.diff(bounds)
    wanted = np.ceil(np.sqrt(sizes)).astype(int)
    group, owner = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(points), int)
    anchors = np.zeros((len(sizes), max(1, wanted.max()), points.shape[1]), np.int64)
    anchors[:, 0] = points[starts]
    near = _squares(points, anchors[group, 0])
    for step in range(1, wanted.max()):
        farthest = np.maximum.reduceat(near, starts)
        growing = (step < wanted) & (farthest > 0)
        if not growing.any():
            break
        hits = np.flatnonzero(near == farthest[group])
        anchors[:, step] = points[hits[np.searchsorted(hits, starts)]]
        apart = _squares(anchors[:, :step], anchors[:, step:step + 1])
        at = np.flatnonzero(growing[group] & (4 * near > apart[group, owner]))
        away = _squares(points[at], anchors[group[at], step])
        moved = away < near[at]
        near[at[moved]], owner[at[moved]] = away[moved], step
    return owner


def _measure(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(centre, radius, sum) of each run of points."""
    total = np.add.reduceat(points, bounds[:-1], axis=0)
    size = np.diff(bounds)
    centre = total / size[:, None]
    return centre, np.sqrt(np.maximum.reduceat(_squares(points, np.repeat(centre, size, 0)), bounds[:-1])), total


def join_balls(centre: np.ndarray, radius: np.ndarray, size: np.ndarray) -> list[tuple[int, int]]:
    """Pairs to join, the smallest joint ball first; pair k makes ball number len(size) + k."""
    centre, radius, size = centre.copy(), radius.copy(), size.copy()
    names, pairs = list(range(len(size))), []

    def joint(k: int) -> np.ndarray:
        distance = np.sqrt(_squares(centre, centre[k]))
        return np.maximum((distance + radius + radius[k]) / 2, np.maximum(radius, radius[k]))

    cost = np.array([joint(k) for k in range(len(size))])
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(size) - 1):
        a, b = divmod(int(cost.argmin()), len(size))
        pairs.append((names[a], names[b]))
        names[a] = len(size) + len(pairs) - 1
        middle = (centre[a] * size[a] + centre[b] * size[b]) / (size[a] + size[b])
        radius[a] = max(np.sqrt(_squares(middle, centre[k])) + radius[k] for k in (a, b))
        centre[a], size[a] = middle, size[a] + size[b]
        gone = np.isinf(cost[a])
        gone[b] = True
        cost[b], cost[:, b] = np.inf, np.inf
        cost[a] = np.where(gone, np.inf, joint(a))
        cost[:, a] = cost[a]
    return pairs


def grow(points: np.ndarray) -> Tree:
    """The tree of at least one point, given as rows of integers."""
    owner = deal_to_anchors(points, np.array([0, len(points)]))
    order = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[order], np.arange(owner.max() + 2))
    centre, radius, _ = _measure(points[order], bounds)
    pairs = join_balls(centre, radius, np.diff(bounds))
    # Anchors are put in an order in which every joined ball is a run of them.
    runs = [[k] for k in range(len(bounds) - 1)]
    for a, b in pairs:
        runs.append(runs[a] + runs[b])
    rank = np.argsort(runs[-1])
    owner = rank[owner]
    order = np.argsort(owner, kind="stable")
    middle = np.searchsorted(owner[order], np.arange(len(rank) + 1))
    part = deal_to_anchors(points[order], middle)
    inside = np.lexsort((part, owner[order]))
    order, part, owner = order[inside], part[inside], owner[order][inside]
    edges = np.flatnonzero(np.diff(part) | np.diff(owner)) + 1
    small = np.concatenate(([0], edges, [len(points)]))
    points = points[order]

    measured = [_measure(points, small), _measure(points, middle)]
    first, last = [*small[:-1], *middle[:-1]], [*small[1:], *middle[1:]]
    leaves, anchors = len(small) - 1, len(middle) - 1
    inner, widths = [np.arange(leaves)], [0] * leaves + np.diff(np.searchsorted(small, middle)).tolist()
    place = [leaves + rank[k] for k in range(anchors)] + [leaves + anchors + k for k in range(len(pairs))]
    for a, b in pairs:
        a, b = place[a], place[b]
        first.append(min(first[a], first[b]))
        last.append(max(last[a], last[b]))
        inner.append(np.array([a, b]))
        widths.append(2)
        run = points[first[-1]:last[-1]]
        measured.append(_measure(run, np.array([0, len(run)])))
    centre, radius, total = (np.concatenate(column) for column in zip(*measured))
    return Tree(points, order, leaves, np.array(first), np.array(last), centre, radius, total,
                np.concatenate(inner), np.concatenate(([0], np.cumsum(widths))))


class Owners(NamedTuple):
    """Nearest entries: of whole balls, and of single points (by their place in the tree's order)."""

    balls: np.ndarray
    ball_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


def find_owners(tree: Tree, entries: np.ndarray) -> Owners:
    """The entry nearest to every point, the first of equally near ones."""
    apart = np.sqrt(_squares(entries[:, None], entries[None]))
    balls = np.array([len(tree.first) - 1])
    # An entry equal to an earlier one is never first.
    able = (np.argmax(apart == 0, axis=1) == np.arange(len(entries)))[None]
    owned, undecided = [], []
    while len(balls):
        away = np.where(able, _squares(tree.centre[balls][:, None], entries[None]), np.inf)
        best = away.argmin(axis=1)
        lead = away - away[np.arange(len(balls)), best][:, None]
        able = able & (lead <= 2 * tree.radius[balls][:, None] * apart[best] + ROUNDING * (1 + away))
        alone, leaf = able.sum(axis=1) == 1, balls < tree.leaves
        owned.append((balls[alone], best[alone]))
        undecided.append((balls[leaf & ~alone], able[leaf & ~alone]))
        further = np.flatnonzero(~leaf & ~alone)
        inside, owner = spread(tree.inner_bounds[balls[further]], tree.inner_bounds[balls[further] + 1])
        balls, able = tree.inner[inside], able[further[owner]]
    balls, able = (np.concatenate(x) for x in zip(*undecided))
    at, owner = spread(tree.first[balls], tree.last[balls])
    point, entry = np.nonzero(able[owner])
    point_entries = np.zeros(0, int)
    if len(at):
        away = _squares(tree.points[at[point]], entries[entry])
        starts = np.searchsorted(point, np.arange(len(at)))
        hits = np.flatnonzero(away == np.minimum.reduceat(away, starts)[point])
        point_entries = entry[hits[np.searchsorted(hits, starts)]]
    return Owners(*(np.concatenate(x) for x in zip(*owned)), at, point_entries)


def tally(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sum, number) of the points nearest to each entry."""
    found = find_owners(tree, entries)
    total, number = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    np.add.at(total, found.ball_entries, tree.total[found.balls])
    np.add.at(number, found.ball_entries, tree.last[found.balls] - tree.first[found.balls])
    np.add.at(total, found.point_entries, tree.points[found.points])
    np.add.at(number, found.point_entries, 1)
    return total, number


def nearest(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """The number of the nearest entry of every point, in the points' first order."""
    found = find_owners(tree, entries)
    result = np.zeros(len(tree.order), np.int64)
    at, owner = spread(tree.first[found.balls], tree.last[found.balls])
    result[tree.order[at]] = found.ball_entries[owner]
    result[tree.order[found.points]] = found.point_entries
    return result
