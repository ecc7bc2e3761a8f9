"""An adaptive radix tree: a map from byte strings that can be walked in their order.

A node keeps the bytes that all keys below it continue with, so chains without branches take
one node. Its children lie in the smallest of three layouts that has room for them: a sorted
list of up to 16 (first 4) bytes, a table of 256 places in a list of up to 48, or 256 children.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class Listed:
    """Up to ``room`` children beside their sorted bytes."""

    __slots__ = ("room", "bytes", "nodes")

    def __init__(self):
        self.room, self.bytes, self.nodes = 4, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Node) -> Listed | Indexed:
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.bytes) == self.room:
            if self.room == 16:
                return _copied(self, Indexed()).put(byte, node)
            self.room = 16
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children in a list, and for every byte its place in it, from 1."""

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> Indexed | Direct:
        if place := self.places[byte]:
            self.nodes[place - 1] = node
        elif len(self.nodes) == 48:
            return _copied(self, Direct()).put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class Direct:
    """A child for any byte."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return filter(None, self.nodes)


def _copied(old: Listed | Indexed, new: Indexed | Direct) -> Indexed | Direct:
    for node in old:
        new = new.put(node.label[0], node)
    return new


class Node:
    """The bytes from the parent to here, the value of the key that ends here, and what follows."""

    __slots__ = ("label", "value", "children")

    def __init__(self, label: bytes, value: Any = None):
        self.label, self.value, self.children = label, value, Listed()


def _common(label: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``key`` from ``at`` on."""
    if key.startswith(label, at):
        return len(label)
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    def __init__(self):
        self.root = Node(b"")
        self.size = 0

    def insert(self, key: bytes, value: Any) -> None:
        """Set the value of a key; a value is never None."""
        above, node, at = None, self.root, 0
        while True:
            common = _common(node.label, key, at)
            if common < len(node.label):
                split = Node(node.label[:common])
                node.label = node.label[common:]
                split.children = split.children.put(node.label[0], node)
                above.children = above.children.put(split.label[0], split)
                node = split
            at += common
            if at == len(key):
                self.size += node.value is None
                node.value = value
                return
            following = node.children.get(key[at])
            if following is None:
                node.children = node.children.put(key[at], Node(key[at:], value))
                self.size += 1
                return
            above, node = node, following

    def walk(self) -> Iterator[tuple[Node, bool]]:
        """Every node twice: in the order of keys, with True, and with False once all below it are through."""
        yield self.root, True
        stack = [(self.root, iter(self.root.children))]
        while stack:
            node, rest = stack[-1]
            if (following := next(rest, None)) is None:
                stack.pop()
                yield node, False
            else:
                yield following, True
                stack.append((following, iter(following.children)))
