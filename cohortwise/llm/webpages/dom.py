"""Parse HTML into a tree of block elements with text blocks as leaves."""

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"
# As in browsers, elements beyond this depth are attached as siblings. No text is lost.
MAX_DEPTH = 256


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADING_TAGS | _name_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table td th tr ul"
)
_BREAK_TAGS = _name_set("br hr")
_HIDDEN_TAGS = _name_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video"
)
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_name_set("li"), _name_set("ul ol menu")),
    "dd": (_name_set("dd dt"), _name_set("dl")),
    "dt": (_name_set("dd dt"), _name_set("dl")),
    "td": (_name_set("td th"), _name_set("table")),
    "th": (_name_set("td th"), _name_set("table")),
    "tr": (_name_set("tr"), _name_set("table")),
}
_NAMING_ATTRIBUTES = _name_set("class id role itemprop")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element or text block. ``names`` concatenates its class, id, role and itemprop values."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    shown: bool = True


@dataclass
class Page:
    """A parsed page's title and nodes in document order, starting with the root."""

    title: str = ""
    nodes: list[Node] = field(default_factory=lambda: [Node("body", 0, 0)])


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [0]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._hidden: list[str] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, per HTML; the base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._hidden.clear()
        elif tag in _HIDDEN_TAGS or (self._hidden and tag in _BLOCK_TAGS):
            self._hidden[MAX_DEPTH:] = [tag]
        elif self._hidden:
            return
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attrs)
        elif tag in _BREAK_TAGS:
            self.end_text()
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden:
            while self._hidden.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_text()
            if self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, ()):
                # An unclosed link or button ends with its enclosing block.
                self._in_link, self._hidden = False, []

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
        elif self._hidden == ["title"]:
            self.page.title += " ".join(data.split())

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.page.nodes.append(
                Node(TEXT, self._open[-1], len(self._open), "", text, link_chars)
            )
        self._pieces, self._link_chars = [], 0

    def _open_block(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_text()
        if len(self._open) == MAX_DEPTH or self.page.nodes[self._open[-1]].tag == "p":
            self._open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        names = " ".join(
            value for name, value in attrs if value and name in _NAMING_ATTRIBUTES
        )
        attr_map = dict(attrs)
        is_visible = "hidden" not in attr_map and not _DISPLAY_NONE_PATTERN.search(
            attr_map.get("style") or ""
        )
        self.page.nodes.append(
            Node(tag, self._open[-1], len(self._open), names, shown=is_visible)
        )
        self._open.append(len(self.page.nodes) - 1)

    def _close(self, tags: Container[str], boundary_tags: Container[str]) -> bool:
        """Close the innermost of ``tags``, stopping at ``boundary_tags``; return True if closed."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.page.nodes[self._open[depth]].tag
            if tag in tags:
                del self._open[depth:]
            if tag in tags or tag in boundary_tags:
                return tag in tags
        return False


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_text()
    return builder.page
