"""An adaptive radix tree over keys made of fixed-width parts.

Nodes change their layout as they grow: up to 16 children stand beside a list of their bytes,
up to 48 behind an index of all 256 bytes, more in a table of 256 places.  A run of bytes without
a branch is one node's prefix, so a long unshared key costs a single node.
"""

from __future__ import annotations

from collections.abc import Iterator

LISTED, INDEXED = 16, 48


def common_bytes(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class Node:
    """``prefix``: bytes after the one that leads here; ``value``: of the key that ends here."""

    __slots__ = ("prefix", "value", "index", "children")

    def __init__(self, prefix: bytes, value=None):
        self.prefix, self.value = prefix, value
        self.index, self.children = bytearray(), []

    def child(self, byte: int) -> Node | None:
        if len(self.children) == 256:
            return self.children[byte]
        if len(self.index) == 256:
            at = self.index[byte] - 1
        else:
            at = self.index.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add or replace a child, changing the layout where it is full."""
        if len(self.children) == 256:
            self.children[byte] = node
            return
        indexed = len(self.index) == 256
        at = self.index[byte] - 1 if indexed else self.index.find(byte)
        if at >= 0:
            self.children[at] = node
            return
        self.children.append(node)
        if not indexed:
            self.index.append(byte)
            if len(self.children) > LISTED:
                places = bytearray(256)
                for place, known in enumerate(self.index):
                    places[known] = place + 1
                self.index = places
        elif len(self.children) > INDEXED:
            self.index[byte] = len(self.children)
            self.children = [self.children[p - 1] if p else None for p in self.index]
            self.index = bytearray()
        else:
            self.index[byte] = len(self.children)

    def branches(self) -> Iterator[tuple[int, Node]]:
        """(byte, child) of every child, in no particular order."""
        if len(self.children) == 256:
            return ((b, c) for b, c in enumerate(self.children) if c is not None)
        if len(self.index) == 256:
            return ((b, self.children[p - 1]) for b, p in enumerate(self.index) if p)
        return zip(self.index, self.children)


class RadixTree:
    """Distinct keys with one value each."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        """Store a value, which must not be None, replacing an equal key's."""
        above, way, node, at = None, 0, self.root, 0
        while True:
            shared = common_bytes(node.prefix, key[at: at + len(node.prefix)])
            at += shared
            if shared < len(node.prefix):
                # The key leaves inside the prefix: a new node takes its shared part.
                upper = Node(node.prefix[:shared])
                upper.put(node.prefix[shared], node)
                node.prefix = node.prefix[shared + 1:]
                if above is None:
                    self.root = upper
                else:
                    above.put(way, upper)
                node = upper
            if at == len(key):
                node.value = value
                return
            child = node.child(key[at])
            if child is None:
                node.put(key[at], Node(key[at + 1:], value))
                return
            above, way, node, at = node, key[at], child, at + 1

    def aligned(self, width: int) -> Iterator[tuple[int, bytes, object]]:
        """(parent, part, value) of every key prefix of whole parts, parents first.

        ``parent`` is the number of an earlier item, from 0; the empty prefix comes first, with
        parent -1.  Branches inside a part give no item; all keys must consist of whole parts.
        """
        yield -1, b"", self.root.value if not self.root.prefix else None
        count, waiting = 1, [(self.root, 0, b"")]
        while waiting:
            node, parent, begun = waiting.pop()
            begun += node.prefix
            whole = len(begun) - len(begun) % width
            for at in range(0, whole, width):
                yield parent, begun[at: at + width], node.value if at + width == len(begun) else None
                parent, count = count, count + 1
            begun = begun[whole:]
            waiting += [(child, parent, begun + bytes([byte])) for byte, child in node.branches()]
