"""A lenient HTML parser that extracts a page's block-level elements and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags that make up body text, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption"
    " table thead tbody tfoot tr".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main nav aside header footer form fieldset address center details summary"
    " dialog menu hgroup td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
# Elements whose content is neither parsed as markup nor extracted as page text.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noframes noembed".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer dialog menu button select svg template canvas object audio video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination pager masthead footer sidebar widget related recommended"
    " share sharing social newsletter subscribe signup cookie cookies consent notice popup modal"
    " comment comments reply replies byline".split()
)
# Class names with these prefixes describe the element's state or topic, e.g. "has-sidebar".
_MODIFIER_WORDS = frozenset("has with without no is category tag".split())

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z]\w*")
# Python refuses to parse integers with thousands of digits. No valid code point is that long.
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``path`` hashes the tags and class names or ids from the root to it.

    Elements and blocks share one numbering in document order; descendants have a ``position``
    between this element's ``position`` and ``end``. ``chrome`` is its boilerplate category, if any.
    """

    tag: str
    path: int
    parent: "Element | None"
    position: int
    chrome: str = ""
    end: int = 0

    def holds(self, position: int) -> bool:
        """Return whether the position belongs to this element or one of its descendants."""
        return self.position <= position < self.end


@dataclass(eq=False, slots=True)
class Block:
    """A line of ``text``. ``linked`` is the number of its characters that are inside links."""

    element: Element
    position: int
    text: str
    linked: int


def parse_page(source: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements and text blocks in document order. The first element is the root."""
    parser, cursor = _PageParser(), 0
    while match := _MARKUP.search(source, cursor):
        parser.text(source[cursor : match.start()])
        closing, tag, attributes = match.groups()
        cursor, tag = match.end(), (tag or "").lower()
        if closing:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                source, cursor
            )
            cursor = end_match.start() if end_match else len(source)
        elif tag:
            parser.start(tag, attributes)
    parser.text(source[cursor:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self.elements = [Element("", 0, None, 0)]
        self.blocks = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        # The inline tag (e.g. button) whose text is being skipped, one entry per nesting level.
        self._muted, self._muted_in = [], None

    def text(self, source: str) -> None:
        if source and not self._muted:
            if "&" in source:
                source = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", source))
            self._pieces.append(source)
            self._linked += len(source.strip()) if self._in_link else 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _LINE_BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._start_element(tag, _parse_attributes(raw_attrs))
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._in_link |= tag == "a" and "href" in raw_attrs.lower()
            skip_text = (
                tag == self._muted[0]
                if self._muted
                else _classify_boilerplate(tag, _parse_attributes(raw_attrs))
            )
            if skip_text and not raw_attrs.endswith("/") and not self._open_tags["pre"]:
                self._muted_in = self._muted_in if self._muted else self._open[-1]
                self._muted.append(tag)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._muted and tag == self._muted[0]:
            self._muted.pop()
        elif tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self._end_block()
            tag = (
                self._open[-1].tag if {tag, self._open[-1].tag} <= HEADING_TAGS else tag
            )
            while self._open_tags[tag] and self._close().tag != tag:
                continue

    def finish(self) -> tuple[list[Element], list[Block]]:
        self._end_block()
        while self._open:
            self._close()
        return self.elements, self.blocks

    def _position(self) -> int:
        return len(self.elements) + len(self.blocks)

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_block()
        while (
            open_tag := self._open[-1].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        # Strip numeric suffixes, as in "post-123", because they vary between pages.
        names = attributes.get("class", "").split() or [attributes.get("id", "")]
        path_segment = (
            f"{tag}.{re.sub(r'(?<=[-_])[0-9]+$', '', names[0]) if names[0] else ''}"
        )
        parent = self._open[-1]
        path = xxhash.xxh3_64_intdigest(path_segment.encode(), parent.path)
        self._open.append(
            Element(
                tag,
                path,
                parent,
                self._position(),
                _classify_boilerplate(tag, attributes),
            )
        )
        self._open_tags[tag] += 1
        self.elements.append(self._open[-1])

    def _close(self) -> Element:
        element = self._open.pop()
        element.end = self._position()
        self._open_tags[element.tag] -= 1
        self._in_link = False
        if element is self._muted_in:
            self._muted.clear()
        return element

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._linked, len(text))
                self.blocks.append(
                    Block(self._open[-1], self._position(), text, link_chars)
                )
            self._pieces, self._linked = [], 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(raw_attrs) if raw_attrs else ()
    return {name.lower(): "".join(values) for name, *values in matches}


def _classify_boilerplate(tag: str, attributes: dict[str, str]) -> str:
    """Return an element's boilerplate category, or an empty string if it has none.

    "declared" means it is hidden or has a boilerplate tag or role. The others are weaker signals:
    an article can have its own "header", and a page-wide wrapper can be "named" like boilerplate.
    """
    if tag in _BOILERPLATE_TAGS:
        return "declared"
    words = set()
    if attributes:
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_hidden = is_hidden or _INVISIBLE.search(attributes.get("style", ""))
        if is_hidden or attributes.get("role") in _BOILERPLATE_ROLES:
            return "declared"
        # Ignore heading ids, which are generated from the heading text.
        names = [
            attributes.get("class", ""),
            "" if tag in HEADING_TAGS else attributes.get("id", ""),
        ]
        for name in " ".join(names).split():
            parts = [
                word.lower()
                for word in _NAME_WORDS.findall(_GENERATED_NAME.sub("", name))
            ]
            if parts and parts[0] not in _MODIFIER_WORDS:
                words.update(parts)
    if tag == "header" or "header" in words:
        return "header"
    return "named" if tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS) else ""
