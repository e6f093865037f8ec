"""A radix trie of whole texts, in which shared prefixes are stored and compared only once."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import Any

# Estimated memory overhead per node, excluding its label.
_NODE_BYTES = 400


class Node:
    """A trie node. On terminal nodes, `least_id` is the text's minimum id and `holders` counts the rows with that id."""

    __slots__ = ("label", "children", "least_id", "holders")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[bytes, Node] = {}
        self.least_id: Any = None
        self.holders: Counter | None = None


class RadixTrie:
    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def terminal(self, text: bytes) -> Node:
        """Return the terminal node for `text`, creating it if necessary."""
        node, offset = self.root, 0
        while first_byte := text[offset : offset + 1]:
            child = node.children.get(first_byte)
            if child is None:
                child = node.children[first_byte] = Node(text[offset:])
                self.size += _NODE_BYTES + len(child.label)
            elif not text.startswith(child.label, offset):
                child = node.children[first_byte] = _split_node(child, text, offset)
                self.size += _NODE_BYTES
            node, offset = child, offset + len(child.label)
        return node

    def terminals(self) -> Iterator[tuple[bytes, Node]]:
        """Yield (text, node) for every node with non-empty `holders`."""
        path, stack = bytearray(), [(0, self.root)]
        while stack:
            depth, node = stack.pop()
            path[depth:] = node.label
            if node.holders:
                yield bytes(path), node
            stack += ((len(path), child) for child in node.children.values())


def _split_node(node: Node, text: bytes, offset: int) -> Node:
    """Split `node` at the longest common prefix of its label and `text[offset:]`, and return the new parent."""
    label = memoryview(node.label)
    prefix_len = bisect_left(
        range(len(label)),
        True,
        key=lambda i: not text.startswith(label[: i + 1], offset),
    )
    parent, node.label = Node(node.label[:prefix_len]), node.label[prefix_len:]
    parent.children[node.label[:1]] = node
    return parent
