"""Adaptive radix tree over byte strings.

A node keeps the bytes that all keys below it share (path compression) and
its children in one of four layouts, the smallest that holds them: sorted
bytes beside 4 or 16 children, an index of 256 bytes to 48 children, or 256
direct places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable


class Sorted:
    """Up to 4 or 16 children beside their sorted bytes."""

    def __init__(self, room: int = 4) -> None:
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> Sorted | Indexed:
        """Add a child; returns the layout that now holds all."""
        if len(self.bytes) == self.room:
            larger = Sorted(16) if self.room == 4 else Indexed()
            for item in self.items():
                larger.put(*item)
            return larger.put(byte, node)
        at = bisect_left(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterable[tuple[int, Node]]:
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 children, found through one byte for each possible key byte."""

    def __init__(self) -> None:
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        at = self.places[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node: Node) -> Indexed | Direct:
        if len(self.nodes) == 48:
            larger = Direct()
            for item in self.items():
                larger.put(*item)
            return larger.put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def items(self) -> Iterable[tuple[int, Node]]:
        return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.places) if at)


class Direct:
    """A place for each of the 256 possible children."""

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterable[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


class Node:
    """Shared bytes, children by their next byte, and the values of the keys
    that end here."""

    __slots__ = ("path", "children", "values")

    def __init__(self, path: bytes, values: list[int]) -> None:
        self.path, self.children, self.values = path, Sorted(), values


def shared_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    """Values by key. The root has an empty path, so it stands for depth 0."""

    def __init__(self) -> None:
        self.root = Node(b"", [])

    def insert(self, key: bytes, value: int) -> None:
        node, at = self.root, 0
        while True:
            if not key.startswith(node.path, at):
                self._split(node, shared_length(node.path, key[at:at + len(node.path)]))
            at += len(node.path)
            if at == len(key):
                node.values.append(value)
                return
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at + 1:], [value]))
                return
            node, at = child, at + 1

    @staticmethod
    def _split(node: Node, at: int) -> None:
        """Let a node end after ``at`` bytes of its path and put the rest below it."""
        rest = Node(node.path[at + 1:], node.values)
        rest.children = node.children
        node.children, byte = Sorted(), node.path[at]
        node.path, node.values = node.path[:at], []
        node.children = node.children.put(byte, rest)
