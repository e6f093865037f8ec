"""Wrappers: union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, VLDB 2001).

A wrapper is initialized from one page. Another page or wrapper is aligned with it token by token, and
each mismatch generalizes it: differing text turns fixed text into a slot, a consecutively repeated
sequence becomes a repeated group, and a sequence present on only one side becomes optional.

All traversals are iterative, so nesting depth is not bound by the recursion limit.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import zip_longest
from typing import NamedTuple, TypeVar

from xxhash import xxh64_hexdigest

Value = TypeVar("Value")


class Token(NamedTuple):
    """An element's tag, a label distinguishing it from others with that tag, and its semantic role."""

    tag: str
    label: str = ""
    role: str = ""


TEXT = Token("#text")
GROUP_TAG = "#group"


@dataclass(eq=False, repr=False)
class Node:
    """An element and its subtree, a group of siblings, or a text slot.

    `pages` counts the pages containing the node. If `is_open` is set, the element also matches arbitrary
    extra children. A slot tracks character counts outside (`plain`) and inside (`linked`) links, keeps a
    checksum in `fixed` while its text is identical on all pages, and lists its text `blocks` for a single page.
    """

    token: Token
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    plain: int = 0
    linked: int = 0
    fixed: int | None = None
    is_open: bool = False
    blocks: list[int] = field(default_factory=list)

    def walk(self) -> list[Node]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def upward(
        self, compute_value: Callable[[Node, list[Value]], Value]
    ) -> dict[Node, Value]:
        """Compute a value for every node bottom-up, from the node and its children's values."""
        values: dict[Node, Value] = {}
        for node in reversed(self.walk()):
            values[node] = compute_value(
                node, [values[child] for child in node.children]
            )
        return values

    def slots(self) -> list[Node]:
        return [node for node in self.walk() if node.token == TEXT]

    def shape(self) -> str:
        """Return a structural signature shared by patterns with the same tokens and nesting."""
        return "".join(
            [f"{'.'.join(node.token)}({len(node.children)})" for node in self.walk()]
        )

    def expression(self) -> str:
        """Render the pattern as a human-readable regular expression."""

        def render_node(node: Node, parts: list[str]) -> str:
            inner = "#ANY*".join(["", *parts, ""]) if node.is_open else "".join(parts)
            if node.token == TEXT:
                inner = "#TEXT" if node.fixed is None else "#FIXED"
            elif node.token.tag != GROUP_TAG:
                inner = (
                    f"<{node.token.tag}{node.token.label}>{inner}</{node.token.tag}>"
                )
            quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
            return f"({inner}){quantifier}" if quantifier else inner

        return self.upward(render_node)[self]


def collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse each consecutively repeated sequence of a page's siblings, of any length, into one repeated node."""
    while period := _shortest_repeat_length(tokens := [node.token for node in nodes]):
        # For each index, the number of consecutive tokens that match the token `period` positions ahead.
        match_lengths = [0] * (len(nodes) + 1)
        for index in reversed(range(len(nodes) - period)):
            match_lengths[index] = (
                match_lengths[index + 1] + 1
                if tokens[index] == tokens[index + period]
                else 0
            )
        collapsed, start = [], 0
        while start < len(nodes):
            end = start + (match_lengths[start] // period + 1) * period
            if end == start + period:
                collapsed.append(nodes[start])
                start += 1
            else:
                members = [
                    _merge_repeats(nodes[first:end:period])
                    for first in range(start, start + period)
                ]
                collapsed.append(members[0] if period == 1 else _make_group(members))
                collapsed[-1].repeated, start = True, end
        nodes = collapsed
    return nodes


def generalise(wrapper: Node, sample: Node, same_page: bool = False) -> Node:
    """Generalize `wrapper` in place to match everything `sample` matches. `sample` must not be reused."""
    pairs = [(wrapper, sample)]
    for node, other in pairs:
        node.optional |= other.optional
        node.repeated |= other.repeated
        node.pages += 0 if same_page else other.pages
        if node.token == TEXT:
            node.plain += other.plain
            node.linked += other.linked
            node.blocks += other.blocks
            if node.fixed != other.fixed:
                node.fixed = (
                    zlib.crc32(other.fixed.to_bytes(4), node.fixed)
                    if same_page
                    else None
                )
            continue
        merged = []
        for wrapper_child, sample_child in align(node.children, other.children):
            merged.append(wrapper_child or sample_child)
            if wrapper_child and sample_child:
                pairs.append((wrapper_child, sample_child))
            else:
                merged[-1].optional = True
        node.children, node.is_open = merged, node.is_open or other.is_open
    return wrapper


def match(wrapper: Node, page: Node) -> dict[Node, Node]:
    """Map each `page` node to its matching `wrapper` node. Nodes matched only by `#ANY` are omitted."""
    pairs = [(page, wrapper)]
    for page_node, wrapper_node in pairs:
        if page_node.children:
            pairs += (
                (child, pattern)
                for pattern, child in align(wrapper_node.children, page_node.children)
                if pattern and child
            )
    return dict(pairs)


def align(
    known: list[Node], new: list[Node]
) -> Iterator[tuple[Node | None, Node | None]]:
    """Align two sibling sequences in order, pairing unmatched nodes with None."""
    if len(known) == len(new) and [node.token for node in known] == [
        node.token for node in new
    ]:
        return zip(known, new)
    return _resolve_mismatches(
        _group_matching_repeats(known, new), _group_matching_repeats(new, known)
    )


def generalize_wrapper(wrapper: Node, least_share: float) -> Node:
    """Replace subtrees found in less than `least_share` of the pages with `#ANY`, in place.

    All previous matches are preserved. The node count is at most the per-page average divided by `least_share`.
    """
    if (min_pages := least_share * wrapper.pages) > 1:
        for node in wrapper.walk():
            frequent_children = [
                child for child in node.children if child.pages >= min_pages
            ]
            if (
                len(frequent_children) < len(node.children)
                and node.token.tag != GROUP_TAG
            ):
                node.children, node.is_open = frequent_children, True
    return wrapper


def dumps(wrapper: Node) -> bytes:
    rows = [
        [
            n.token,
            len(n.children),
            n.optional,
            n.repeated,
            n.pages,
            n.plain,
            n.linked,
            n.fixed,
            n.is_open,
        ]
        for n in wrapper.walk()
    ]
    return zlib.compress(json.dumps(rows, separators=(",", ":")).encode(), 1)


def loads(data: bytes) -> Node:
    rows = json.loads(zlib.decompress(data))
    first_child = 1
    nodes = [Node(Token(*token), [], *attributes) for token, _, *attributes in rows]
    for node, (_, n_children, *_) in zip(nodes, rows):
        node.children = nodes[first_child : first_child + n_children]
        first_child += n_children
    return nodes[0]


def _shortest_repeat_length(tokens: list[Token]) -> int:
    """Return the length of the shortest consecutively repeated sequence, or 0 if there is none.

    The distance to a token's previous occurrence is a candidate period, verified by scanning in both directions.
    """
    last_seen = {}
    scan_ends = defaultdict(int)
    shortest = len(tokens)
    for index, token in enumerate(tokens):
        period = index - last_seen.get(token, index)
        last_seen[token] = index
        if period == 1:
            return 1
        if 0 < period < shortest and index >= scan_ends[period]:
            start = end = index
            while start > period and tokens[start - 1] == tokens[start - 1 - period]:
                start -= 1
            while end < len(tokens) and tokens[end] == tokens[end - period]:
                end += 1
            scan_ends[period], shortest = end, (
                period if end - start >= period else shortest
            )
    return shortest if shortest < len(tokens) else 0


def _merge_repeats(repeats: list[Node]) -> Node:
    """Merge repeats pairwise to avoid repeatedly realigning the parts that differ in each one."""
    while len(repeats) > 1:
        repeats = [
            generalise(a, b, same_page=True) if b else a
            for a, b in zip_longest(repeats[::2], repeats[1::2])
        ]
    return repeats[0]


def _resolve_mismatches(
    known: list[Node], new: list[Node]
) -> Iterator[tuple[Node | None, Node | None]]:
    """Greedily match each token in `new` to its next occurrence in `known`, using a position index.

    Nodes skipped in `known` are missing from the new page; tokens with no match are insertions.
    """
    positions_by_token, cursor = defaultdict(list), 0
    for index, node in enumerate(known):
        positions_by_token[node.token].append(index)
    for node in new:
        positions = positions_by_token[node.token]
        if not positions or positions[-1] < cursor:
            yield None, node
            continue
        index = positions[bisect_left(positions, cursor)]
        yield from ((skipped, None) for skipped in known[cursor:index])
        yield known[index], node
        cursor = index + 1
    yield from ((skipped, None) for skipped in known[cursor:])


def _make_group(members: list[Node]) -> Node:
    token = Token(
        GROUP_TAG,
        xxh64_hexdigest(" ".join("".join(member.token) for member in members).encode()),
    )
    optional = all(member.optional for member in members)
    return Node(token, members, optional, pages=max(member.pages for member in members))


def _group_matching_repeats(nodes: list[Node], other_nodes: list[Node]) -> list[Node]:
    """Group single occurrences in `nodes` of sequences that are repeated groups in `other_nodes`."""
    sequences_by_prefix = defaultdict(set)
    for group in (node for node in other_nodes if node.token.tag == GROUP_TAG):
        members = tuple(member.token for member in group.children)
        sequences_by_prefix[members[:2]].add(members)
    if not sequences_by_prefix:
        return nodes
    tokens, grouped, start = tuple(node.token for node in nodes), [], 0
    while start < len(nodes):
        candidates = sequences_by_prefix.get(tokens[start : start + 2], ())
        length = min(
            (len(seq) for seq in candidates if tokens[start : start + len(seq)] == seq),
            default=1,
        )
        grouped.append(
            _make_group(nodes[start : start + length]) if length > 1 else nodes[start]
        )
        start += length
    return grouped
