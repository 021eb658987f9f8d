"""A BK-tree of 64-bit fingerprints that reports which components a new one joins."""

from __future__ import annotations


class BKTree:
    """Fingerprints under a root; a child hangs under the edge numbered with its Hamming distance to the parent.

    By the triangle inequality, fingerprints within ``radius`` of a value at
    distance d from a node lie under its edges d - radius to d + radius only.
    """

    def __init__(self, radius: int):
        self._radius = radius
        self._values: list[int] = []
        self._children: list[dict[int, int]] = []
        self._above: list[int] = []  # towards the node that stands for the component
        self._alike: list[bool] = []  # the whole subtree is of the node's component

    def _root(self, node: int) -> int:
        above = self._above
        while above[node] != node:
            above[node] = above[above[node]]
            node = above[node]
        return node

    def add(self, value: int) -> list[int]:
        """Insert a value and return one fingerprint within the radius for each component that it joins."""
        values, children, radius, alike = self._values, self._children, self._radius, self._alike
        new, joined = len(values), []
        self._above.append(new)
        todo = [0] if new else []
        while todo:
            node = todo.pop()
            if joined and alike[node] and self._root(node) == self._root(new):
                continue  # nothing below could add a component
            distance = (values[node] ^ value).bit_count()
            if distance <= radius and self._root(node) != self._root(new):
                self._above[self._root(new)] = self._root(node)
                joined.append(values[node])
            for edge, child in children[node].items():
                if distance - radius <= edge <= distance + radius:
                    todo.append(child)
        values.append(value)
        children.append({})
        alike.append(True)
        node, own = 0, self._root(new)
        while node != new:
            alike[node] = alike[node] and self._root(node) == own
            node = children[node].setdefault((values[node] ^ value).bit_count(), new)
        return joined
