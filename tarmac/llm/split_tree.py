"""A multiway tree of split points with distance ranges between their subtrees.

Each node has up to eight split points, and a row belongs to the nearest one. For every split point and
every subtree of the node the tree keeps the least and largest distance from the point to the
subtree's rows. A search asks for rows whose distance from a question lies in a window. By the triangle
inequality their distances from a split point then lie in an interval as well; a subtree whose range does
not meet it, for any split point, holds no answer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WAYS = 8
SLACK = 1e-6  # of the distances, for rounding


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * (rows @ points.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    points: np.ndarray
    children: list[Node | int]  # an int is the number of a leaf
    number: int
    least: np.ndarray = field(init=False)  # [point, child]
    most: np.ndarray = field(init=False)

    def __post_init__(self):
        self.least = np.full((len(self.points),) * 2, np.inf)
        self.most = np.full((len(self.points),) * 2, -np.inf)


class SplitTree:
    """Built on a sample; ``widen`` must see every row before ``reachable`` is asked."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, seed: int = 7):
        self.random, self.nodes, self.leaves = np.random.default_rng(seed), [], 0
        self.root = self._grow(sample, max(leaf_rows, 2))

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> Node | int:
        points = self._spread(rows) if len(rows) > leaf_rows else rows[:1]
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        node = Node(points, [], len(self.nodes))
        self.nodes.append(node)
        nearest = distances(rows, points).argmin(axis=1)
        node.children = [self._grow(rows[nearest == i], leaf_rows) for i in range(len(points))]
        return node

    def _spread(self, rows: np.ndarray) -> np.ndarray:
        """Up to ``WAYS`` different rows, each the farthest from those before it among some drawn at random."""
        drawn = rows[self.random.choice(len(rows), min(len(rows), 12 * WAYS), replace=False)]
        chosen, away = [0], distances(drawn, drawn[:1])[:, 0]
        while len(chosen) < WAYS and away.max() > SLACK * np.abs(drawn).max():
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distances(drawn, drawn[chosen[-1:]])[:, 0])
        return drawn[chosen]

    def assign(self, rows: np.ndarray, widen: bool = False) -> np.ndarray:
        """The leaf of each row; with ``widen`` the distance ranges are made to hold them."""
        leaf = np.zeros(len(rows), np.int64)

        def down(node: Node | int, at: np.ndarray) -> None:
            if isinstance(node, int):
                leaf[at] = node
                return
            away = distances(rows[at], node.points)
            nearest = away.argmin(axis=1)
            for i, child in enumerate(node.children):
                mine = nearest == i
                if not mine.any():
                    continue
                if widen:
                    node.least[:, i] = np.minimum(node.least[:, i], away[mine].min(axis=0))
                    node.most[:, i] = np.maximum(node.most[:, i], away[mine].max(axis=0))
                down(child, at[mine])

        down(self.root, np.arange(len(rows)))
        return leaf

    def ranges(self) -> list[tuple[int, int, int, float, float]]:
        """(node, point, child, least, most) of every range that holds a row."""
        return [(n.number, int(i), int(j), float(n.least[i, j]), float(n.most[i, j])) for n in self.nodes for i, j in np.argwhere(np.isfinite(n.least))]

    def set_ranges(self, ranges) -> None:
        for node, i, j, least, most in ranges:
            self.nodes[node].least[i, j], self.nodes[node].most[i, j] = least, most

    def reachable(self, questions: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """For each question and leaf, whether it may hold rows between ``near`` and ``far`` away from the question."""
        out = np.zeros((len(questions), self.leaves), bool)

        def down(node: Node | int, at: np.ndarray) -> None:
            if isinstance(node, int):
                out[at, node] = True
                return
            away = distances(questions[at], node.points)
            slack = SLACK * (away + far[at, None] + 1)
            low = np.maximum(near[at, None] - away, away - far[at, None]) - slack
            high = away + far[at, None] + slack
            for i, child in enumerate(node.children):
                meets = ((low <= node.most[:, i]) & (high >= node.least[:, i])).all(axis=1)
                if meets.any():
                    down(child, at[meets])

        down(self.root, np.flatnonzero(near <= far))
        return out
