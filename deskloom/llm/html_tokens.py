"""Parse HTML, including malformed markup, into a tree of block-element tokens and text blocks."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape

from deskloom.llm.wrappers import TEXT, Node, Token, collapse_repeats

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
PROSE = "prose"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which break the text flow. All other elements are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset("html head body tbody thead tfoot".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Maps tags, ARIA roles and `itemprop` values to element roles.
_SEMANTIC_ROLES = {
    "article": ARTICLE,
    "articlebody": ARTICLE,
    "main": MAIN,
    "header": HEADER,
    "banner": HEADER,
    **dict.fromkeys(
        """alert alertdialog aside button complementary contentinfo dialog footer form menu menubar nav
        navigation search select""".split(),
        FURNITURE,
    ),
}
# Keywords in class names and ids that indicate boilerplate around an article.
_COMMENT_WORDS = frozenset("comment comments discussion disqus replies reply".split())
_HEADER_WORDS = frozenset("header masthead topbar".split())
_ADVERT_WORDS = frozenset(
    "ad ads adv advert advertisement advertising adverts sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """aside banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer foot footer gdpr login
    menu modal nav navbar navigation newsletter notice overlay pager pagination popular popup promo recommended
    related share sharing sidebar signup social sponsor subscribe toolbar trending widget""".split()
)
# Generic keywords that only describe a container's type or position.
_CONTAINER_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container content entry form icons inline item
    left link links list page panel post posts reader right section site slot stories thread top unit user wrap
    wrapper""".split()
)
_LAYOUT_WORDS = _COMMENT_WORDS | _BOILERPLATE_WORDS | _CONTAINER_WORDS
# Keywords for parts of an article that often appear outside its body.
_PROSE_WORDS = frozenset(
    "abstract caption dek intro introduction lead lede pullquote standfirst subtitle".split()
)
_KEYWORD_ROLES = (
    (_BOILERPLATE_WORDS, FURNITURE),
    (_HEADER_WORDS, HEADER),
    (_PROSE_WORDS, PROSE),
)
# Modifier classes, such as `has-comments` or `tag-social`, describe a state or topic rather than a role.
_MODIFIER = re.compile(
    "(category|format|has|is|no|status|tag|with|without)[-_].*|.*[-_](closed|disabled|enabled|open)"
)

# Ids on these tags are usually anchors generated from page-specific text.
_ANCHOR_TARGET_TAGS = HEADING_TAGS | {"p", "section"}
_UNLABELED_CONTAINERS = Token("div"), Token("td")
# Label suffix for an element containing a headline, so it is not collapsed as a repeat of its siblings.
_HAS_HEADING_MARKER = "!"

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
            .*?(?:</\1\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        | !--(?:-?>|.*?(?:-->|\Z))
        | [!?][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate long decimal character references: eight digits are already out of range, and Python
# refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def parse_page(html: str) -> tuple[Node, list[str]]:
    """Parse HTML into a single-page wrapper and the text blocks that its slots reference by index."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            parser.text(html[offset : match.start()])
        offset = match.end()
        _, is_end, tag, attributes = match.groups()
        if is_end:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[offset:])
    return parser.finish(), parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.open = [Node(Token("body"))]
        self.tags = ["body"]
        self.open_tags, self.open_articles = Counter(), 0
        self.blocks: list[str] = []
        self.pieces: list[str] = []
        self.in_link, self.linked = False, 0

    def text(self, raw: str) -> None:
        self.pieces.append(
            unescape(_LONG_REFERENCE.sub(r"&#\1", raw) if "&#" in raw else raw)
        )
        if self.in_link:
            self.linked += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self.tags[-1] == "p" or self.tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._open(_build_token(tag, attributes, self.open_articles > 0))
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.pieces.append(" ")
        elif (
            tag not in _VOID_TAGS
            and tag not in _IGNORED_TAGS
            and not attributes.endswith("/")
        ):
            token = _build_token(
                tag,
                attributes,
                self.open_articles > 0,
                in_text=self.tags[-1] in ("p", "pre"),
            )
            if token.role == FURNITURE or self.open_tags[tag]:
                self._end_block()
                self._open(token)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                pass
            self.in_link = False
        elif tag in _BLOCK_TAGS or tag == "br":
            self.pieces.append(" ")

    def finish(self) -> Node:
        self._end_block()
        while len(self.open) > 1:
            self._close()
        self.open[0].children = collapse_repeats(self.open[0].children)
        return self.open[0]

    def _end_block(self) -> None:
        if self.pieces and (block := " ".join("".join(self.pieces).split())):
            link_chars = min(self.linked, len(block))
            slot = Node(
                TEXT,
                plain=len(block) - link_chars,
                linked=link_chars,
                fixed=zlib.crc32(block.encode()),
            )
            slot.blocks.append(len(self.blocks))
            self.open[-1].children.append(slot)
            self.blocks.append(block)
        self.pieces, self.linked = [], 0

    def _open(self, token: Token) -> None:
        self.open.append(Node(token))
        self.tags.append(token.tag)
        self.open_tags[token.tag] += 1
        self.open_articles += token.role == ARTICLE

    def _close(self) -> str:
        """Close the innermost element and return its tag. Elements without text are dropped, except articles."""
        node = self.open.pop()
        self.open_tags[node.token.tag] -= 1
        self.open_articles -= node.token.role == ARTICLE
        if node.children or node.token.role == ARTICLE:
            if node.token in _UNLABELED_CONTAINERS:
                # Distinguish unlabeled containers by their first child.
                first_child = node.children[0]
                first_tag = (
                    "a"
                    if first_child.linked > first_child.plain
                    else first_child.token.tag
                )
                node.token = node.token._replace(label=f":{first_tag}")
            if any(
                child.token.tag == "h1"
                or child.token.label.endswith(_HAS_HEADING_MARKER)
                for child in node.children
            ):
                node.token = node.token._replace(
                    label=node.token.label + _HAS_HEADING_MARKER
                )
            if len(node.children) > 1:
                node.children = collapse_repeats(node.children)
            self.open[-1].children.append(node)
        return self.tags.pop()


def _build_token(
    tag: str, attributes: str, in_article: bool, in_text: bool = False
) -> Token:
    if not attributes:
        return Token(tag, "", _SEMANTIC_ROLES.get(tag, ""))
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not _MODIFIER.fullmatch(name)
    ]
    ids = [] if tag in HEADING_TAGS else values.get("id", "").split()
    keywords = set().union(
        *(_extract_role_keywords(name, in_article) for name in classes),
        *(
            _extract_role_keywords(
                name, in_article, is_anchor=tag in _ANCHOR_TARGET_TAGS
            )
            for name in ids
        ),
    )
    if in_text:
        # Inside a paragraph or code listing, non-ad keywords describe inline styling rather than layout.
        keywords &= _ADVERT_WORDS
    role_hints = (
        values.get("role", "").lower(),
        values.get("itemprop", "").lower(),
        tag,
    )
    role = next(
        (_SEMANTIC_ROLES[hint] for hint in role_hints if hint in _SEMANTIC_ROLES), ""
    )
    if (
        "hidden" in values
        or _INVISIBLE.search(values.get("style", ""))
        or keywords & _COMMENT_WORDS
    ):
        role = FURNITURE
    elif not role and tag != "h1":
        role = next(
            (
                keyword_role
                for vocabulary, keyword_role in _KEYWORD_ROLES
                if keywords & vocabulary
            ),
            "",
        )
    label = "".join(
        f".{name}"
        for name in (classes if classes or tag in _ANCHOR_TARGET_TAGS else ids)
    )
    # Strip long numbers from the label, since they are usually page ids.
    return Token(tag, re.sub("[0-9]{3,}", "", label), role)


def _extract_role_keywords(
    name: str, in_article: bool, is_anchor: bool = False
) -> set[str]:
    """Return the keywords in a class name or id that indicate the element's role.

    Inside an article, names usually describe a topic, e.g. `share-price` or the anchor `discussion`. There, a
    name indicates boilerplate only if it consists entirely of layout keywords or is an ad or comments class.
    """
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    if (
        not in_article
        or words <= _LAYOUT_WORDS
        and not (is_anchor and words == {"discussion"})
    ):
        return words
    unambiguous_words = (
        frozenset() if is_anchor else _ADVERT_WORDS | {"comments", "disqus"}
    )
    return words - (_LAYOUT_WORDS - unambiguous_words)
