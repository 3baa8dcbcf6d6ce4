"""Parse possibly malformed HTML into blocks of visible text, each linked to its element in the tree."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Tags grouped by HTML parsing behavior. All other tags are inline and do not end a text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_AUTO_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?][^>]*>?
           | (/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``parent`` is its nearest block-level ancestor; ``names`` holds its class, id and role."""

    tag: str
    classes: str = ""
    names: str = ""
    hidden: bool = False
    parent: "Element | None" = None

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its block-level ancestors, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(slots=True)
class TextBlock:
    """The text between two block boundaries. ``link_chars`` is the number of its characters inside links."""

    text: str
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the block elements (root first, parents before children) and text blocks, both in document order."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(html, position).end()
        elif tag and tag not in _IMPLIED_TAGS:
            parser.start(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    """Parser state: the stack of open elements and the text buffered for the current block."""

    def __init__(self) -> None:
        self.elements, self.blocks = [Element("body")], []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            # Truncate numeric entities to 8 digits (already outside Unicode), as int() rejects very long digit strings.
            text = (
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0
            self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        if tag in _BLOCK_TAGS:
            self._end_nearest({"p"}, _BLOCK_TAGS)
        if tag in _AUTO_CLOSE_RULES:
            self._end_nearest(*_AUTO_CLOSE_RULES[tag])
        element = Element(
            tag,
            hidden=self._open[-1].hidden or tag in _NON_TEXT_TAGS,
            parent=self._container(),
        )
        if attributes:
            _apply_attributes(element, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.elements.append(element)

    def end(self, tag: str) -> None:
        closes_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
        self._end_nearest(
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            set() if closes_blocks else _BLOCK_TAGS,
        )

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(text, min(self._link_chars, len(text)), self._container())
                )
            self._pieces, self._link_chars, self._after_break = [], 0, False

    def _container(self) -> Element:
        innermost = self._open[-1]
        return (
            innermost if innermost.tag in _BLOCK_TAGS else innermost.parent or innermost
        )

    def _end_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is found first."""
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    if self._open[-1].tag in _BLOCK_TAGS:
                        self.end_block()
                    self._open_tags[self._open.pop().tag] -= 1
                return
            if self._open[depth].tag in boundary_tags:
                return


def _apply_attributes(element: Element, attributes: str) -> None:
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    element.classes = attrs.get("class", "")
    element.names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        element.hidden = True
