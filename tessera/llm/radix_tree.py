"""An adaptive radix tree over byte strings.

Bytes that only one branch has are kept as a node's ``prefix`` (path compression). A node stores its children in
the smallest of four layouts that holds them: sorted lists of up to 4 and up to 16 bytes, a table from byte to
place for up to 48 children, and one place for each of the 256 bytes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

LISTED, INDEXED = 16, 48  # most children of a sorted list, and of a table from byte to place


class Node:
    """Children and values below one byte string; ``prefix`` holds its bytes after the parent's."""

    __slots__ = ("prefix", "keys", "children", "values", "facts")

    def __init__(self, prefix: bytes) -> None:
        self.prefix, self.keys, self.children, self.values, self.facts = prefix, bytearray(), [], None, None

    def child(self, byte: int) -> Node | None:
        """The child whose prefix begins with ``byte``."""
        if len(self.children) == 256:
            return self.children[byte]
        if len(self.keys) == 256:
            place = self.keys[byte]
            return self.children[place - 1] if place else None
        place = bisect_left(self.keys, byte)
        return self.children[place] if place < len(self.keys) and self.keys[place] == byte else None

    def put(self, node: Node) -> None:
        """Add a child, or replace the one that begins with the same byte."""
        byte = node.prefix[0]
        if len(self.children) == 256:
            self.children[byte] = node
        elif len(self.keys) == 256:
            if self.keys[byte]:
                self.children[self.keys[byte] - 1] = node
            elif len(self.children) < INDEXED:
                self.children.append(node)
                self.keys[byte] = len(self.children)
            else:
                self.children, self.keys = [self.children[place - 1] if place else None for place in self.keys], bytearray()
                self.children[byte] = node
        else:
            place = bisect_left(self.keys, byte)
            if place < len(self.keys) and self.keys[place] == byte:
                self.children[place] = node
            elif len(self.children) < LISTED:
                self.keys.insert(place, byte)
                self.children.insert(place, node)
            else:
                table = bytearray(256)
                for i, key in enumerate(self.keys):
                    table[key] = i + 1
                self.keys = table
                self.put(node)

    def __iter__(self) -> Iterator[Node]:
        """The children in the order of their bytes."""
        if len(self.keys) == 256:
            return (self.children[place - 1] for place in self.keys if place)
        return (node for node in self.children if node is not None)


def insert(root: Node, key: bytes) -> Node:
    """The node that stands for ``key``; it is made if the tree has none."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            below = Node(key[at:])
            node.put(below)
            return below
        same = common(below.prefix, key[at : at + len(below.prefix)])
        if same < len(below.prefix):
            upper = Node(below.prefix[:same])
            below.prefix = below.prefix[same:]
            upper.put(below)
            node.put(upper)
            below = upper
        node, at = below, at + same
    return node


def common(a: bytes, b: bytes) -> int:
    """How many bytes two strings share at their beginning."""
    if a.startswith(b):
        return len(b)
    low, high = 0, min(len(a), len(b))
    while low < high:  # a[:low] == b[:low] always holds
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
