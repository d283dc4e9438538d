"""Parse a web page into blocks of visible text, each with its position in the DOM."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa

# HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_INVISIBLE_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}
# Class and id keywords that commonly indicate boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes such as "has-sidebar" and "tag-cookies" describe the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# These references are not valid code points, and the longest exceed Python's int parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
# Fast path: most tags are this simple and bypass the general parser, unless they start raw text.
_TEXT_AND_PLAIN_TAG = re.compile(
    r'([^<]*+)<(?:/([a-z][a-z0-9]*)|([a-z][a-z0-9]*)(?: ([a-z]+)="([^"&]*)")?)>'
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)


class Block(NamedTuple):
    """A block of visible text and its position in the DOM.

    ``slot`` is a hash of the block's DOM path (tags and classes), and ``depth`` is the path length.
    ``shared_depth`` is the number of ancestors shared with the previous block.
    ``article_depth`` is the depth of the enclosing element marked up as main content, or 0.
    ``is_furniture`` is true if the markup identifies the block as boilerplate.
    """

    text: str
    tag: str
    slot: int
    depth: int
    shared_depth: int
    article_depth: int
    link_share: float
    is_furniture: bool


BLOCK_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("tag", pa.string()),
        ("slot", pa.int64()),
        ("depth", pa.int32()),
        ("shared_depth", pa.int32()),
        ("article_depth", pa.int32()),
        ("link_share", pa.float64()),
        ("is_furniture", pa.bool_()),
    ]
)


def parse_blocks(html: str) -> list[Block]:
    """Parse possibly malformed HTML into blocks, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    return parser.blocks()


@dataclass
class _BoilerplateCandidate:
    """Likely boilerplate. Treated as a wrapper if it contains the title and most of the text."""

    tag: str
    outer: _BoilerplateCandidate | None
    characters: int = 0
    holds_title: bool = False


@dataclass(slots=True)
class _Element:
    tag: str
    slot: int = 0
    article_depth: int = 0
    is_hidden: bool = False
    furniture: _BoilerplateCandidate | None = None
    characters_before: int = 0
    titles_before: int = 0

    def hidden_child(self, tag: str) -> _Element:
        return _Element(tag, self.slot, self.article_depth, True, self.furniture)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_Element("")]
        self._open_tags = defaultdict(int)
        self._found: list[tuple[tuple, _BoilerplateCandidate | None]] = []
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = self._characters = self._titles = self._shared_depth = 0

    def blocks(self) -> list[Block]:
        self._end_block()
        while len(self._open) > 1:
            self._pop()

        def is_boilerplate(candidate: _BoilerplateCandidate) -> bool:
            return not (
                candidate.holds_title and 2 * candidate.characters > self._characters
            )

        return [
            Block(*fields, candidate is not None and is_boilerplate(candidate))
            for fields, candidate in self._found
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        self._in_link |= tag == "a" and "href" in attributes
        if tag in _INVISIBLE_TAGS or (attributes and _is_hidden(attributes)):
            if tag not in _VOID_TAGS:
                self._push(self._open[-1].hidden_child(tag))
        elif tag not in _INLINE_TAGS:
            if tag not in _VOID_TAGS:
                for end_tag in ["p", *_IMPLIED_END_TAGS.get(tag, [])]:
                    if self._open[-1].tag == end_tag:
                        self.handle_endtag(end_tag)
            if not self._open[-1].is_hidden:
                self._end_block()
            if tag not in _VOID_TAGS:
                self._push(self._describe(tag, attributes))
        elif self._open[-1].is_hidden and tag not in _VOID_TAGS:
            self._push(self._open[-1].hidden_child(tag))

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in _INLINE_TAGS and not self._open[-1].is_hidden:
            self._end_block()
            self._in_link &= tag not in ("li", "nav", "td")
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            if self._in_link:
                self._linked += len(data.strip())

    def parse_starttag(self, start: int) -> int:
        end = self._read_plain_tags(start)
        return end if end > start else super().parse_starttag(start)

    def parse_endtag(self, start: int) -> int:
        end = start if self.cdata_elem else self._read_plain_tags(start)
        return end if end > start else super().parse_endtag(start)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, since line numbers are never reported."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(start, report)

    def _read_plain_tags(self, pos: int) -> int:
        """Parse consecutive simple tags and the text between them, and return the end offset."""
        while match := _TEXT_AND_PLAIN_TAG.match(self.rawdata, pos):
            text, end_tag, start_tag, name, value = match.groups()
            if start_tag in _RAW_TEXT_TAGS:
                break
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag)
            else:
                self.handle_starttag(start_tag, [(name, value)] if name else [])
            pos = match.end()
        return pos

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        role = attributes.get("role")
        class_and_id = ""
        if attributes and tag not in ("html", "body"):
            class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        path_segment, has_boilerplate_name = _parse_class_and_id(tag, class_and_id)
        is_main = (
            tag == "main"
            or role == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        boilerplate = parent.furniture
        if (
            has_boilerplate_name
            or tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
        ):
            boilerplate = _BoilerplateCandidate(tag, boilerplate)
        elif tag in ("h1", "h2") and parent.article_depth and boilerplate:
            boilerplate = (
                boilerplate.outer if boilerplate.tag == "header" else boilerplate
            )
        element = _Element(
            tag,
            zlib.crc32(path_segment, parent.slot),
            len(self._open) if is_main or tag == "article" else parent.article_depth,
            parent.is_hidden,
            boilerplate,
            self._characters,
            self._titles,
        )
        self._titles += is_main or tag == "h1"
        return element

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        if not self._open[-1].is_hidden:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._shared_depth = min(self._shared_depth, len(self._open) - 1)
        if element.furniture and element.furniture is not self._open[-1].furniture:
            element.furniture.characters = self._characters - element.characters_before
            element.furniture.holds_title = self._titles > element.titles_before
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces).strip()
        link_chars = self._linked
        # Space is the only printable whitespace character, so most text can skip the split.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        self._pieces, self._linked = [], 0
        if text:
            element = self._open[-1]
            depth = len(self._open) - 1
            dom_position = (
                element.slot,
                depth,
                self._shared_depth,
                element.article_depth,
            )
            fields = text, element.tag, *dom_position, min(link_chars / len(text), 1.0)
            self._found.append((fields, element.furniture))
            self._characters += len(text)
            self._shared_depth = depth


@lru_cache(maxsize=4096)
def _parse_class_and_id(tag: str, naming: str) -> tuple[bytes, bool]:
    """Return an element's DOM path segment and whether its class or id indicates boilerplate."""
    names = [
        part.lower() for part in _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", naming))
    ]
    has_boilerplate_name = not _BOILERPLATE_NAMES.isdisjoint(names) or set(names) - {
        "site"
    } == {"header"}
    return " ".join(["/", tag, *names]).encode(errors="replace"), has_boilerplate_name


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
