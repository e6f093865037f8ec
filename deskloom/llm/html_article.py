"""Select the text slots that form a page's article, using statistics from the host's wrapper.

Elements marked as boilerplate and the site's static text are removed. The body is the element where
the host's non-static prose is concentrated. The article is the one declared in the markup or, failing
that, the span from the headline to the last part of the body.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Set
from itertools import pairwise, zip_longest
from typing import NamedTuple

from deskloom.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    PROSE,
)
from deskloom.llm.wrappers import GROUP_TAG, TEXT, Node

# Text is static if it is identical on at least this many pages, and on nearly all pages of a layout.
STATIC_TEXT_MIN_PAGES = 3
STATIC_TEXT_MIN_FRACTION = 0.9

_LINK_TO_PLAIN_TEXT_RATIO = 4
# Comments and teasers can outweigh an article, so boost the headline and down-weight records with a byline.
_HEADLINE_WEIGHT, _RECORD_WEIGHT = 4, 0.25
_EMBEDDED_CONTENT_TAGS = frozenset({"blockquote", "figure", "pre", "table"})
_FLOW_TAGS = (
    HEADING_TAGS
    | _EMBEDDED_CONTENT_TAGS
    | {TEXT.tag, "address", "details", "dl", "hgroup", "ol", "p", "ul"}
)
_FLOW_CHILD_TAGS = frozenset({"dd", "dt", "li", "section", "td", "th", "tr"})


def find_article_slots(page: Node) -> set[Node]:
    """Return the text slots of the article. Destructively modifies `page`."""
    _flatten_groups(page)
    _remove_boilerplate(page)
    static = _find_static_slots(page)
    features = _compute_node_features(page)
    scorer = _ContentScorer(
        page,
        features,
        static,
        {s for s in _find_title_slots(page, {"h1"}) - static if s.plain},
    )
    region = max(
        (node for node in page.walk() if node.token.role == MAIN),
        key=scorer.weight,
        default=page,
    )
    article = scorer.declared_article(region)
    # A declared article that is mostly identical across pages is duplicate content, not template text.
    if (
        article
        and 2 * _prose_length(set(article.slots()) - static) < features[article].prose
    ):
        scorer = _ContentScorer(page, features, frozenset(), scorer.headlines)
    path = (
        scorer.path_to_body(article)
        if article
        else scorer.from_headline(scorer.path_to_body(region))
    )
    trim_queue = [(node, body, 0.0) for node, body in zip_longest(path, path[1:])]
    for node, body, min_weight in trim_queue:
        trim_queue += scorer.trim(node, body, bool(article), min_weight)
    slots = set(scorer.content(path[0], story=set(path) if article else frozenset()))
    return slots if _find_title_slots(path[0], {"h1"}) else slots | scorer.headlines


class _NodeFeatures(NamedTuple):
    """Features of an element, aggregated over its subtree.

    Attributes:
        prose: Average number of non-link characters per page.
        is_box: A layout container, including a table with headings or repeated paragraphs.
        is_exhibit: Embedded content (code listing, figure, quotation or data table), or a container of only that.
        is_record: A repeated container that starts with a short line, such as a name, but not a section title.
        is_thread: An element with most of its prose in records.
    """

    prose: float
    holds_paragraphs: bool = False
    holds_heading: bool = False
    is_box: bool = False
    is_exhibit: bool = False
    is_record: bool = False
    is_thread: bool = False


class _ContentScorer:
    """Scores the nodes of a page, given its static text slots (`fixed`) and headline slots (`headlines`).

    A node's `weight` is the average length per page of the non-static prose in its subtree, excluding headlines.
    """

    def __init__(
        self,
        page: Node,
        features: dict[Node, _NodeFeatures],
        fixed: Set[Node],
        headlines: Set[Node],
    ):
        def compute_weight(node: Node, child_weights: list[float]) -> float:
            if node.token == TEXT:
                return 0 if node in fixed or node in headlines else features[node].prose
            return sum(child_weights) * (
                _RECORD_WEIGHT if features[node].is_record else 1
            )

        self.traits = features
        self.fixed = fixed
        self.headlines = headlines
        self.weight = page.upward(compute_weight).get
        self.is_headed = page.upward(
            lambda node, child_flags: node in headlines or any(child_flags)
        ).get

    def is_box(self, node: Node) -> bool:
        return self.traits[node].is_box

    def claim(self, node: Node) -> float:
        is_article_like = (
            node.token.role == ARTICLE or self.traits[node].holds_paragraphs
        )
        return self.weight(node) * (
            _HEADLINE_WEIGHT if is_article_like and self.is_headed(node) else 1
        )

    def declared_article(self, region: Node) -> Node | None:
        """Return the top-scoring declared article, unless it is a teaser or comment beside the headlined content."""
        best = max(
            (node for node in region.walk() if node.token.role == ARTICLE),
            key=self.claim,
            default=None,
        )
        is_aside = (
            best
            and self.headlines
            and not self.is_headed(best)
            and 2 * self.weight(best) < self.weight(region)
        )
        return None if is_aside else best

    def path_to_body(self, node: Node) -> list[Node]:
        """Return the path from `node` through the top-scoring containers to the one that holds the body text."""
        path = [node]
        while best := max(
            filter(self.is_box, path[-1].children), key=self.claim, default=None
        ):
            flow_nodes = [
                child for child in path[-1].children if not self.is_box(child)
            ]
            has_text = any(
                _is_paragraph(child) and self.weight(child) for child in flow_nodes
            )
            if (
                self.claim(best) <= sum(map(self.weight, flow_nodes))
                or has_text
                and not self.is_headed(best)
            ):
                break
            path.append(best)
        return path

    def from_headline(self, path: list[Node]) -> list[Node]:
        """Return the suffix of `path` from the innermost element with the headline or, failing that, a heading."""
        headline_depths = [
            depth for depth, node in enumerate(path) if self.is_headed(node)
        ]
        heading_depths = [
            depth
            for depth, pair in enumerate(pairwise(path))
            if self._headings_before(*pair)
        ]
        return path[max(headline_depths or heading_depths or [len(path) - 2, 0]) :]

    def trim(
        self, node: Node, body: Node | None, is_declared: bool, min_weight: float
    ) -> list[tuple]:
        """Prune non-article children. `body` is the child that holds the body text, or None if `node` itself does.

        Returns the `(node, body, min_weight)` entries for the headline containers that still need trimming.
        """
        indices = {child: index for index, child in enumerate(node.children)}
        body_nodes = (
            [body]
            if body
            else [
                child
                for child in indices
                if not self.is_box(child) and self.weight(child)
            ]
        )
        headings = set(filter(self.is_headed, indices)) or set(
            self._headings_before(node, body) if body else []
        )
        first = (
            min(map(indices.get, [*headings, *body_nodes]), default=0)
            if body or headings
            else 0
        )
        last = max(map(indices.get, body_nodes), default=len(indices))
        baseline = max(
            [min_weight, sum(map(self.weight, body_nodes)), *map(self.weight, indices)]
        )

        def should_keep(child: Node) -> bool:
            if child is body or child in headings:
                return True
            if not self.is_box(child):
                in_range = (
                    not body
                    or indices[child] < last
                    or _is_paragraph(child)
                    and child.repeated
                )
                return is_declared or indices[child] >= first and in_range
            has_citations = (
                is_declared
                and child.token.tag == "section"
                and any(slot.linked for slot in child.slots())
            )
            if (
                not has_citations
                and self._is_link_box(child)
                or indices[child] > last
                and self.traits[child].is_thread
            ):
                return False
            if (
                is_declared
                or child.token.role == PROSE
                or self.traits[child].is_exhibit
            ):
                return True
            is_continuation = (
                _is_body_continuation(child, body) if body else self._is_section(child)
            )
            return (indices[child] > first or not headings) and (
                is_continuation or 2 * self.weight(child) >= baseline
            )

        node.children = list(filter(should_keep, indices))
        return [
            (h, None, baseline)
            for h in headings
            if h is not body and self.is_box(h) and not is_declared
        ]

    def content(self, root: Node, story: Set[Node] = frozenset()) -> Iterator[Node]:
        """Yield the slots under `root`, excluding menus and static text. Headings are always kept.

        A link list directly inside a `story` node, or in one of its sections, is not treated as a menu. Static
        captions in a table or other embedded content are kept as long as some of that content varies.
        """
        queue = [(root, root in story, False)]
        for node, in_story, in_embedded in queue:
            for child in node.children:
                tag = child.token.tag
                if child.token != TEXT:
                    is_story = (
                        child in story
                        or in_story
                        and (tag in _FLOW_CHILD_TAGS or not self.is_box(child))
                    )
                    is_embedded = (
                        self.traits[child].is_exhibit or tag == "dl"
                    ) and self.weight(child) > 0
                    queue.append((child, is_story, in_embedded or is_embedded))
                    continue
                is_menu = (
                    child.linked > _LINK_TO_PLAIN_TEXT_RATIO * child.plain
                    and node.token.tag != "p"
                    and not in_story
                )
                if (
                    node.token.tag in HEADING_TAGS
                    or in_embedded
                    or not (is_menu or child in self.fixed)
                ):
                    yield child

    def _headings_before(self, node: Node, body: Node) -> list[Node]:
        preceding = node.children[: node.children.index(body)]
        return [
            child
            for child in preceding
            if child.token.tag in HEADING_TAGS and self.fixed.isdisjoint(child.slots())
        ]

    def _is_link_box(self, container: Node) -> bool:
        """Return whether `container` is all static text, or has only static text and links under its headings."""
        titles = _find_title_slots(container, HEADING_TAGS)
        return len(titles - self.fixed) < len(container.slots()) and titles.issuperset(
            self.content(container)
        )

    def _is_section(self, node: Node) -> bool:
        """Return whether a container continues the surrounding paragraphs. Other named containers are inserts."""
        is_plain = (
            node.token.tag == "section"
            or not node.token.label.startswith(".")
            or _has_paragraphs(node)
        )
        return is_plain and not any(
            slot in self.fixed for child in node.children[:1] for slot in child.slots()
        )


def _flatten_groups(page: Node) -> None:
    """Replace each repeated group with its members, marking them as repeated."""
    for node in reversed(page.walk()):
        node.children = [
            n
            for c in node.children
            for n in (c.children if c.token.tag == GROUP_TAG else [c])
        ]
        if node.token.tag == GROUP_TAG:
            for member in node.children:
                member.repeated = True


def _compute_node_features(page: Node) -> dict[Node, _NodeFeatures]:
    def compute_features(
        node: Node, child_features: list[_NodeFeatures]
    ) -> _NodeFeatures:
        if node.token == TEXT:
            return _NodeFeatures(node.plain / node.pages)
        tag = node.token.tag
        prose = sum(child.prose for child in child_features)
        is_record = False
        has_paragraphs = _has_paragraphs(node) or any(
            child.holds_paragraphs for child in child_features
        )
        has_heading = tag in HEADING_TAGS or any(
            child.holds_heading for child in child_features
        )
        is_box = (
            has_paragraphs or has_heading if tag == "table" else tag not in _FLOW_TAGS
        )
        is_embedded = (
            len(child_features) == 1 and child_features[0].is_exhibit
            if is_box
            else tag in _EMBEDDED_CONTENT_TAGS
        )
        if node.repeated and tag in ("div", "article") and len(child_features) > 1:
            first_child = node.children[0]
            is_section = tag == "div" and (
                first_child.token.tag in ("h1", "h2", "h3")
                or _is_paragraph(first_child)
            )
            is_record = not is_section and 2 * child_features[0].prose < prose
        is_thread = (
            is_record
            or 2 * sum(child.prose for child in child_features if child.is_thread)
            > prose
        )
        return _NodeFeatures(
            prose,
            has_paragraphs,
            has_heading,
            is_box,
            is_embedded,
            is_record,
            is_thread,
        )

    return page.upward(compute_features)


def _remove_boilerplate(page: Node) -> None:
    """Remove elements marked as boilerplate, unless they wrap the main content (e.g. a page-wide form)."""
    features = _compute_node_features(page)
    headlines = _find_title_slots(page, {"h1"})
    body_length = page.upward(
        lambda node, lengths: sum(
            lengths, 0 if node in headlines else node.plain / node.pages
        )
    )

    def mark_ancestors(targets: Set[Node]) -> dict[Node, bool]:
        return page.upward(
            lambda node, child_flags: node in targets or any(child_flags)
        )

    has_headline = mark_ancestors(headlines)
    has_main = mark_ancestors({n for n in features if n.token.role == MAIN})
    has_dynamic_h1 = mark_ancestors(
        {slot for slot in headlines if slot.pages > 1 and slot.fixed is None}
    )

    def should_keep(node: Node, in_content: bool) -> bool:
        if (
            node.token.role not in (HEADER, FURNITURE)
            or node.token.role == HEADER
            and (in_content or has_dynamic_h1[node])
        ):
            return True
        is_content_form = node.token.tag == "form" and any(
            features[child].holds_paragraphs for child in node.children
        )
        return (
            has_main[node]
            or (has_headline[node] or is_content_form)
            and 2 * body_length[node] > features[page].prose
        )

    queue = [(page, False)]
    for node, in_content in queue:
        node.children = [
            child for child in node.children if should_keep(child, in_content)
        ]
        queue += (
            (child, in_content or child.token.role in (ARTICLE, MAIN))
            for child in node.children
        )


def _find_static_slots(page: Node) -> set[Node]:
    """Return the slots that are constant across pages while the body varies. Empty if all pages are duplicates."""
    slots = page.slots()
    body = max(
        slots,
        key=lambda slot: (slot.fixed is None, slot.plain / slot.pages),
        default=None,
    )
    if body is None or body.fixed is not None:
        return set()
    min_pages = max(STATIC_TEXT_MIN_PAGES, STATIC_TEXT_MIN_FRACTION * body.pages)
    return {
        slot for slot in slots if slot.fixed is not None and slot.pages >= min_pages
    }


def _prose_length(slots: Set[Node]) -> float:
    return math.fsum(slot.plain / slot.pages for slot in slots)


def _find_title_slots(root: Node, tags: Set[str]) -> set[Node]:
    """Return the slots inside elements with any of the given tags."""
    queue, slots = [root], set()
    for node in queue:
        if node.token.tag in tags:
            slots.update(node.slots())
        else:
            queue += node.children
    return slots


def _is_paragraph(node: Node) -> bool:
    return node.token.tag == "p" and (node.repeated or not node.token.label)


def _has_paragraphs(node: Node) -> bool:
    return any(child.repeated and child.token.tag == "p" for child in node.children)


def _is_body_continuation(container: Node, body: Node) -> bool:
    """Return whether `container` has the same token as `body`, or has paragraphs and the same tag and label prefix."""
    prefixes = {
        (node.token.tag, re.split("[-_]", node.token.label)[0])
        for node in (container, body)
    }
    return (
        container.token == body.token
        or len(prefixes) == 1
        and _has_paragraphs(container)
    )
