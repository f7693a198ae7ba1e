"""Extract lines of text from a web page with the standard library's event-based HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header html main nav section td".split()
)
_BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    """address blockquote br caption center dd details dialog dl dt fieldset figcaption figure
    hgroup hr legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = """
    ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
_BOILERPLATE_WORD_PATTERN = re.compile(
    f"(main|page|side|site|sub|top|user)?({'|'.join(_BOILERPLATE_WORDS)})"
    "(area|bar|block|box|form|links|list|menu|slot|unit)?"
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Words that indicate a state or topic rather than boilerplate, e.g. "has-sidebar", "tag-social".
_STATE_WORDS = frozenset("has no with without category tag".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    classes: str = ""
    is_furniture: bool = False
    is_unseen: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, the tag count since the previous line, and its non-link character count."""

    text: str
    tags: int
    plain_chars: int
    block: Element
    has_plain_words: bool


def _has_boilerplate_attributes(attributes: dict[str, str | None]) -> bool:
    names = " ".join(attributes.get(key) or "" for key in _NAMING_ATTRIBUTES).split()
    label_words = (attributes.get("aria-label") or "").split()
    for name in names + label_words if len(label_words) == 1 else names:
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if (
            any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, words))
            and not words & _STATE_WORDS
        ):
            return True
    return False


class LineReader(HTMLParser):
    """Collects ``lines`` and ``blocks`` in page order, tolerating unclosed tags like a browser."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Element("html", None, 0)
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._parts = []
        self._tags = 0
        self._link_chars = 0
        self._has_words = False
        self.feed(html)
        self.close()
        while self._open:
            self._end_element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._is_embedded()
        if is_block:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while tag != "br" and (
                (block := self._open_blocks[-1].tag) == "p" or block in tags_to_close
            ):
                self._end_element()
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        element = Element(tag, self._open_blocks[-1], len(self.lines))
        element.is_furniture = tag in _BOILERPLATE_TAGS
        element.is_unseen = self._open[-1].is_unseen or tag in _IGNORED_TAGS
        if attrs and tag not in ("html", "body"):
            attributes = dict(attrs)
            element.classes = attributes.get("class") or ""
            element.is_furniture |= (
                tag not in HEADING_TAGS and _has_boilerplate_attributes(attributes)
            )
            is_link_or_code = (
                tag == "a" or self._open_tags["pre"] or self._open_tags["code"]
            )
            element.is_unseen |= element.is_furniture and not (
                is_block or is_link_or_code
            )
            element.is_furniture |= is_block and attributes.get("aria-hidden") == "true"
            element.is_unseen |= "hidden" in attributes
            element.is_unseen |= bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            while self._end_element() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))
            elif not self._has_words:
                self._has_words = any(map(str.isalpha, data))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as a comment, since the base class rejects unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def _is_embedded(self) -> bool:
        """Return whether the parser is inside a form control or embedded object.

        Block tags inside these do not close open elements or end the current line.
        """
        return self._open[-1].is_unseen and any(
            self._open_tags[tag] for tag in _IGNORED_TAGS
        )

    def _end_element(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._end_line()
            self._open_blocks.pop().end = len(self.lines)
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            plain_chars = max(0, len(text) - self._link_chars)
            block = self._open_blocks[-1]
            self.lines.append(
                Line(text, self._tags, plain_chars, block, self._has_words)
            )
            self._tags = 0
        self._parts, self._link_chars, self._has_words = [], 0, False
