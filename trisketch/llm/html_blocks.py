"""Parse an HTML page into DOM leaf blocks: the runs of text between block-level tags."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements that start a new block. All others are treated as inline, except for custom elements.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt"
    " fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li"
    " main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# End-tag patterns for elements whose content is skipped.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I)
    for tag in "audio canvas iframe noscript object script select style svg template textarea"
    " title video".split()
}
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"button", "label"},
}
# Matches a comment, declaration or tag, including one truncated by the end of the input.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</?\Z"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.I | re.S,
)
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with its raw attribute string."""

    tag: str
    attributes: str
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    """A text block and its link density, with entities decoded and whitespace collapsed."""

    element: Element
    text: str
    link_share: float


class Page:
    """A parsed page: its ``elements``, parents first, and its ``blocks`` in document order.

    Accepts any string: unclosed elements end with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, source: str):
        self.elements = [Element("html", "", None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        position = int(source.startswith("\N{BYTE ORDER MARK}"))
        while match := _MARKUP.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if (
                tag in _SKIPPED_TAG_END_PATTERNS
                and not closing
                and not attributes.endswith("/")
            ):
                position = _SKIPPED_TAG_END_PATTERNS[tag].search(source, position).end()
            elif tag in _BLOCK_TAGS or "-" in tag:
                self._end_block()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            elif tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._add_text(" ")
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            # Truncate decimal references to eight digits, which is already outside the Unicode
            # range. Thousands of digits would exceed Python's integer conversion limit.
            text = html.unescape(
                _DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._current, text, min(self._link_chars / len(text), 1))
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
            self._pop()
        if tag != "hr":
            self._current = Element(tag, attributes, self._current)
            self._open[tag] += 1
            self.elements.append(self._current)

    def _close(self, tag: str) -> None:
        if self._open[tag]:
            while self._current.tag != tag:
                self._pop()
            self._pop()

    def _pop(self) -> None:
        self._open[self._current.tag] -= 1
        self._current, self._in_link = self._current.parent, False
