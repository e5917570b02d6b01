"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from gaugeway.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML element categories.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_FEATURE_TAGS = frozenset(
    "article aside blockquote button dl figure footer form h1 h2 h3 h4 header main nav ol p pre "
    "section table ul".split()
)
# Tags, ARIA roles and class name keywords that conventionally identify page sections.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer foot footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "side sidebar social sponsor sponsored subscribe topbar widget header".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_MODIFIER_PREFIXES = ("has-", "no-", "with-")

ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"


class Element(NamedTuple):
    """An open element and the state inherited from its ancestors.

    Elements get ids in document order. ``box`` is the id of the nearest block-level element,
    ``outer_box`` of its container, and ``furniture_box`` of the root of its boilerplate zone.
    """

    tag: str = ""
    ancestors: frozenset[str] = frozenset()
    zone: str = UNMARKED
    furniture_box: int = 0
    in_link: bool = False
    invisible: bool = False
    block_tag: str = ""
    box: int = 0
    outer_box: int = 0


class Block(NamedTuple):
    """Whitespace-normalized text, its link density, and the element in which it starts."""

    text: str
    link_share: float
    element: Element


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, tolerating missing and duplicate end tags.

    Some sites wrap everything in a form, or name a wrapper after its sidebar. If no article is
    marked, an element with the headline and most of the text is not treated as boilerplate.
    """
    # HTMLParser fails on unknown marked sections and on very long numeric character references.
    html = re.sub("&#[0-9]{100,}", "&#0", html.replace("<![", "<! ["))
    blocks = _BlockParser().cut(html)
    if any(block.element.zone == ARTICLE for block in blocks):
        return blocks
    wrapper_id = next(
        (b.element.furniture_box for b in blocks if b.element.block_tag == "h1"), 0
    )
    paragraphs = [
        b
        for b in blocks
        if b.element.furniture_box == wrapper_id and b.element.block_tag == "p"
    ]
    if wrapper_id and 2 * sum(len(b.text) for b in paragraphs) > sum(
        len(b.text) for b in blocks
    ):
        return _BlockParser(neutral_box=wrapper_id).cut(html)
    return blocks


class _BlockParser(HTMLParser):
    def __init__(self, neutral_box: int = 0) -> None:
        super().__init__()
        self._neutral_box = neutral_box
        self._blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._first = Element()
        self._link_chars = 0
        self._boxes = 0

    def cut(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_inline = tag in _INLINE_TAGS
        if tag == "br":
            self.handle_data(" ")
        elif (
            not is_inline
            and tag not in _INVISIBLE_TAGS
            and not self._open[-1].invisible
        ):
            self._end_block()
            if self._open[-1].block_tag == "p":
                self.handle_endtag("p")
        if tag in _VOID_TAGS:
            return
        if tag in _SIBLING_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self.handle_endtag(tag)
        parent = self._open[-1]
        self._boxes += 1
        self._open_tags[tag] += 1
        zone = (
            parent.zone
            if self._boxes == self._neutral_box
            else _classify_zone(tag, attrs, parent.zone)
        )
        self._open.append(
            Element(
                tag,
                parent.ancestors | {tag} if tag in _FEATURE_TAGS else parent.ancestors,
                zone,
                (parent.furniture_box or self._boxes) if zone == FURNITURE else 0,
                parent.in_link or tag == "a",
                parent.invisible or tag in _INVISIBLE_TAGS or _is_hidden(attrs),
                *(parent[-3:] if is_inline else (tag, self._boxes, parent.box)),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if tag not in _INLINE_TAGS and not self._open[-1].invisible:
            self._end_block()
        closed_tag = None
        # A misnested inline end tag must not close block elements opened after its start tag.
        while closed_tag != tag and (
            tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.invisible or not (self._pieces or data.strip()):
            return
        if not self._pieces:
            self._first = element
        self._pieces.append(data)
        self._link_chars += len(data) * element.in_link

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self._blocks.append(
                Block(text, min(self._link_chars / len(text), 1), self._first)
            )
            self._pieces, self._link_chars = [], 0


def _classify_zone(
    tag: str, attrs: list[tuple[str, str | None]], parent_zone: str
) -> str:
    """Classify an element by its markup. Children of boilerplate inherit it, except ``main``."""
    words = {
        word
        for name, value in attrs
        if name in ("class", "id", "role")
        and value
        and tag not in ("html", "body", "article")
        for token in value.split()
        if not token.startswith(_MODIFIER_PREFIXES)
        for word in map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", token))
    }
    if tag == "main":
        return ARTICLE
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
    ):
        return FURNITURE
    return ARTICLE if tag == "article" or words & _ARTICLE_WORDS else parent_zone


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or name == "style"
        and "display:none" in (value or "").replace(" ", "")
        for name, value in attrs
    )
