"""Segmentation of HTML into text blocks, annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_TAGS = frozenset("html head body".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Words after these qualifiers do not describe the element itself, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("and category has no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


class Zone(IntEnum):
    """Page region inferred from the markup, ordered from least to most likely to be content."""

    UNSEEN = 0
    FURNITURE = 1
    PAGE = 2
    MAIN = 3
    ARTICLE = 4


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its nearest block-level ancestor and the index range of the blocks it contains."""

    tag: str
    zone: Zone
    outer: "Element | None"
    first: int
    end: int = 0


class Block(NamedTuple):
    """Text between block-level tags. ``container`` is the element enclosing it and its siblings, if any."""

    text: str
    link_density: float
    tag: str
    zone: Zone
    container: Element | None

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADINGS

    @property
    def is_title(self) -> bool:
        return self.tag == "h1" and self.zone > Zone.PAGE


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Truncate long numeric references to stay under Python's int conversion limit of a few thousand digits.
    # Eight significant digits are still outside the Unicode range, so the decoded result is the same.
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html
        )
    )
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("", Zone.PAGE, None, 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        while tag in _IMPLICITLY_CLOSED_BY.get(self._block_element().tag, ()):
            self.handle_endtag(self._block_element().tag)
        if tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS and tag not in _PAGE_TAGS:
            self._open.append(
                Element(
                    tag,
                    self._zone(tag, dict(attrs)),
                    self._block_element(),
                    len(self.blocks),
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].zone is not Zone.UNSEEN:
            self._end_block()
        while self._open_tags[tag] and self._close_element().tag != tag:
            pass

    def handle_data(self, data: str) -> None:
        # Exclude inline boilerplate, such as an ad inside a paragraph, from the enclosing block.
        if self._open[-1].zone >= max(self._block_element().zone, Zone.FURNITURE):
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Older versions of ``HTMLParser`` raise instead."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._close_element()

    def _block_element(self) -> Element:
        element = self._open[-1]
        return element if element.tag in _BLOCK_TAGS else element.outer or element

    def _close_element(self) -> Element:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._block_element()
            container = (
                element if element.tag in ("", "td", "section") else element.outer
            )
            density = self._link_chars / len(text)
            self.blocks.append(
                Block(
                    text,
                    density,
                    element.tag,
                    element.zone,
                    container if container.tag else None,
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _zone(self, tag: str, attributes: dict[str, str | None]) -> Zone:
        parent_zone = self._open[-1].zone
        block = self._block_element()
        role = (attributes.get("role") or "").lower()
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        if parent_zone is Zone.UNSEEN or tag in _NON_TEXT_TAGS or is_hidden:
            return Zone.UNSEEN
        if "main" in (tag, role):
            return max(parent_zone, Zone.MAIN)
        if (
            tag == "h1"
            and block.outer
            and block.outer.zone > Zone.PAGE
            and block.tag in ("header", "div")
        ):
            return block.outer.zone
        if (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or _has_boilerplate_name(attributes)
        ):
            return Zone.FURNITURE
        if "article" in (tag, role) and parent_zone is not Zone.FURNITURE:
            # A nested article is a user comment, so treat it as boilerplate.
            return Zone.FURNITURE if parent_zone is Zone.ARTICLE else Zone.ARTICLE
        return parent_zone


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        for word in map(str.lower, _NAME_WORD.findall(name)):
            if word in _QUALIFIERS:
                break
            if word in _BOILERPLATE_WORDS:
                return True
    return False
