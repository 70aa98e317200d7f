"""An adaptive radix tree over byte strings.

Nodes hold up to 4, 16, 48 or 256 children and grow from one layout to the next
as children are added; a chain of bytes without a branch is kept in the node
below it, so that a long key with few relatives costs one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix


class Node:
    """``prefix`` are the bytes between the parent's branch and this node's.
    ``value`` belongs to the key that ends here."""

    __slots__ = ("children", "keys", "prefix", "value")

    #: Up to 16 children, ``keys`` has the first byte of each; up to 48, it
    #: tells the place of each of the 256 bytes in ``children``; beyond that,
    #: ``children`` has a place for every byte.
    SCANNED, INDEXED = 16, 48
    NONE = 255

    def __init__(self, prefix: bytes, value=None):
        self.prefix, self.value = prefix, value
        self.keys = bytearray()
        self.children: list[Node | None] = []

    def _place(self, byte: int) -> int:
        if len(self.children) <= self.SCANNED:
            return self.keys.find(byte)
        if len(self.children) <= self.INDEXED:
            return self.keys[byte] if self.keys[byte] != self.NONE else -1
        return byte

    def child(self, byte: int) -> Node | None:
        place = self._place(byte)
        return self.children[place] if place >= 0 else None

    def replace(self, byte: int, node: Node) -> None:
        self.children[self._place(byte)] = node

    def add(self, byte: int, node: Node) -> None:
        count = len(self.children)
        if count < self.SCANNED:
            self.keys.append(byte)
            self.children.append(node)
        elif count < self.INDEXED:
            if count == self.SCANNED:
                index = bytearray([self.NONE]) * 256
                for place, key in enumerate(self.keys):
                    index[key] = place
                self.keys = index
            self.keys[byte] = count
            self.children.append(node)
        else:
            if count == self.INDEXED:
                places, old = self.keys, self.children
                self.children = [old[p] if p != self.NONE else None for p in places]
                self.keys = bytearray()
            self.children[byte] = node

    def __iter__(self) -> Iterator[Node]:
        """Children in no particular order."""
        return (c for c in self.children if c is not None)


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def __setitem__(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while True:
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.add(key[at], Node(key[at:], value))
                return
            rest = key[at : at + len(below.prefix)]
            if rest != below.prefix:
                shared = len(commonprefix((rest, below.prefix)))
                fork = Node(below.prefix[:shared])
                node.replace(key[at], fork)
                below.prefix = below.prefix[shared:]
                fork.add(below.prefix[0], below)
                below = fork
            node, at = below, at + len(below.prefix)

    def get(self, key: bytes):
        node, at = self.root, 0
        while at < len(key):
            node = node.child(key[at])
            if node is None or not key.startswith(node.prefix, at):
                return None
            at += len(node.prefix)
        return node.value

    def bottom_up(self) -> Iterator[tuple[Node, int]]:
        """Every node after all nodes below it, with the length of its key."""
        stack = [(self.root, 0, False)]
        while stack:
            node, depth, done = stack.pop()
            if done:
                yield node, depth
            else:
                stack.append((node, depth, True))
                stack += [(c, depth + len(c.prefix), False) for c in node]
