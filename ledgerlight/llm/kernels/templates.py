"""Tokenize a page and split it into fixed text and content slots using its host's template.

A token is either an element's path or a block's text combined with that path, so the same text at
two different paths yields two tokens.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import xxhash

from ledgerlight.llm.kernels.markup import PROSE_TAGS, Block, Element, parse_page

# A slot whose fraction of link text exceeds this is treated as a menu.
_MAX_LINK_DENSITY = 0.6
# Text up to this length is a field value (e.g. a year or name), even if many articles share it.
_VALUE_CHARS = 40
# Score multiplier for a slot that is next to the headline or inside an article element.
_HEADLINE_BONUS = 4


@dataclass(slots=True)
class TokenOccurrence:
    """A token's positions on a page and the statistics of its text.

    ``path`` is the path of its element, and ``slot`` is the path of its layout container.
    Text is ``unmarked`` if the markup does not identify it as article, boilerplate or link.
    """

    path: int
    slot: int
    chars: int = 0
    linked: int = 0
    unmarked: bool = False
    positions: list[int] = field(default_factory=list)


class Page:
    """A parsed page. ``sightings`` maps each token to its occurrences."""

    def __init__(self, source: str):
        self.elements, self.blocks = parse_page(source)
        self.chrome = _find_boilerplate(self.elements)
        self.articles = _find_enclosing_elements(self.elements, "article")
        self.container: dict[Element, Element] = {}
        self.sightings: dict[int, TokenOccurrence] = {}
        for element in self.elements:
            is_prose = element.tag in PROSE_TAGS
            self.container[element] = (
                self.container[element.parent] if is_prose else element
            )
            self._sight(element.path, element).positions.append(element.position)
        for block in self.blocks:
            occurrence = self._sight(_hash_block(block), block.element)
            occurrence.chars, occurrence.linked = len(block.text), block.linked
            is_marked = self.articles[block.element] or block.element in self.chrome
            occurrence.unmarked |= not (is_marked or _is_link(block))
            occurrence.positions.append(block.position)

    def content(self) -> int:
        """Hash the page text, excluding links and boilerplate, to identify duplicate pages."""
        texts = (block.text for block in self._visible() if not _is_link(block))
        return xxhash.xxh3_64_intdigest("\n".join(texts).encode())

    def main_text(self, template: "Template") -> str:
        """Extract the text of the slot that contains the article, one block per line.

        Inside an article element, only boilerplate and fixed template text are removed. Inferred
        article bounds may also include menus and text shared across articles, which are dropped.
        """
        varying_paths = template.varying - {element.path for element in self.chrome}
        if not varying_paths:
            # All pages with this layout are duplicates, so their shared text is the article.
            template = Template([])
        visible = self._visible()
        title_positions = {
            block.position for block in visible if block.element.tag == "h1"
        }
        slot_positions = {path: set() for path in varying_paths}
        for block in visible:
            if (path := self.container[block.element].path) in varying_paths:
                slot_positions[path].add(block.position)
        fixed_positions = template.fixed_positions(
            self.sightings, title_positions, slot_positions
        )
        data_blocks = [
            block for block in visible if block.position not in fixed_positions
        ]
        stats = _SlotTextStats(self, data_blocks, template, fixed_positions)
        prose = [block for block in data_blocks if not stats.is_menu(block)]
        if not prose:
            return ""

        headlines = [
            block.element for block in data_blocks if block.element.tag == "h1"
        ]
        headline_scopes = {_find_headline_scope(headline) for headline in headlines[:1]}

        def score_slot(slot: Element) -> float:
            near_headline = not headline_scopes.isdisjoint(
                (slot, slot.parent, self.articles[slot])
            )
            num_signals = near_headline + (self.articles[slot] is not None)
            return stats.prose_per_occurrence(slot) * _HEADLINE_BONUS**num_signals

        slot = max(
            dict.fromkeys(self.container[block.element] for block in prose),
            key=score_slot,
        )
        if article := self.articles[slot]:
            region, blocks = article, data_blocks
        else:
            region = self._once_around(slot, template)
            shared_blocks = self._stock(prose, slot, region, template)
            blocks = [block for block in prose if block not in shared_blocks]
        title = headlines[0] if headlines and region.parent in headline_scopes else None
        return "\n".join(
            block.text
            for block in blocks
            if region.holds(block.position) or block.element is title
        )

    def _stock(
        self, blocks: list[Block], slot: Element, region: Element, template: "Template"
    ) -> set[Block]:
        """Return the blocks in standalone containers whose text also appears with other articles.

        Excludes body text, headings, lists, tables, quotations and repeated containers. Also
        excludes text with a body block's occurrence vector, as it belongs to this article's copies.
        """
        in_region = [block for block in blocks if region.holds(block.position)]
        body = [
            block
            for block in in_region
            if self.container[block.element].path == slot.path
        ]
        body_vectors = {None, *(template.vector(block) for block in body)}
        enclosing = _find_enclosing_elements(self.elements, *PROSE_TAGS - {"p"})

        def is_standalone(element: Element) -> bool:
            container = self.container[element]
            occurs_once = len(self.sightings[container.path].positions) == 1
            return (
                container is not region
                and occurs_once
                and enclosing[element] is enclosing[region.parent]
            )

        shared = (
            block for block in in_region if template.vector(block) not in body_vectors
        )
        return {
            b for b in shared if len(b.text) > _VALUE_CHARS and is_standalone(b.element)
        }

    def _visible(self) -> list[Block]:
        return [block for block in self.blocks if block.element not in self.chrome]

    def _sight(self, token: int, element: Element) -> TokenOccurrence:
        if token not in self.sightings:
            self.sightings[token] = TokenOccurrence(
                element.path, self.container[element].path
            )
        return self.sightings[token]

    def _once_around(self, slot: Element, template: "Template") -> Element:
        """Return the slot or, if its path repeats, its nearest non-repeating ancestor."""
        while len(self.sightings[slot.path].positions) > 1 or template.repeats(
            slot.path
        ):
            slot = slot.parent
        return slot


class Template:
    """A layout's token equivalence classes, outermost first, and the content slots between them."""

    def __init__(self, tokens: list[dict]):
        tokens = [token | {"token": token["token"] % 2**64} for token in tokens]
        self.elements = {
            token["token"]: token for token in tokens if token["is_element"]
        }
        self._vectors = {token["token"]: token["vector"] for token in tokens}
        structural = [token for token in tokens if token["is_structure"]]
        members = defaultdict(list)
        for token in sorted(
            structural, key=lambda token: (token["position"], token["token"])
        ):
            members[-token["pages"], token["occurrences"], token["vector"]].append(
                token["token"]
            )
        self.classes = [members[key] for key in sorted(members)]
        # Slots whose total prose across all pages exceeds their text on a single page.
        self.varying = {
            path
            for path, stats in self.elements.items()
            if stats["slot_prose"] * stats["pages"] > stats["slot_chars"]
        }

    def fixed_positions(
        self,
        occurrences: dict[int, TokenOccurrence],
        title_positions: set[int],
        slot_positions: dict[int, set[int]],
    ) -> set[int]:
        """Nest the equivalence classes that are valid on a page and return their positions.

        A class is valid if its tokens appear in order in every instance, and each instance fits in
        one gap of the enclosing classes. Out-of-order tokens are treated as data. So is an article
        duplicated across pages: an inner class with no varying slot of its own that covers one of
        the ``title_positions``, or all remaining text of a varying slot in ``slot_positions``.
        """
        fixed: list[int] = []
        for tokens in self.classes:
            matches = [
                occurrences[token].positions for token in tokens if token in occurrences
            ]
            if len(matches) < len(tokens) / 2:
                continue
            instances = [
                _longest_increasing_subsequence(inst) for inst in zip(*matches)
            ]
            is_ordered = all(
                prev[-1] < curr[0] for prev, curr in zip(instances, instances[1:])
            )
            is_nested = all(
                bisect_left(fixed, inst[0]) == bisect_left(fixed, inst[-1])
                for inst in instances
            )
            covered = {position for inst in instances for position in inst}
            fills_slot = any(
                covered & slot and covered >= slot.difference(fixed)
                for slot in slot_positions.values()
            )
            is_slot_content = bool(fixed) and slot_positions.keys().isdisjoint(tokens)
            is_article = is_slot_content and (
                fills_slot or not covered.isdisjoint(title_positions)
            )
            if is_ordered and is_nested and not is_article:
                fixed = sorted([*fixed, *covered])
        return set(fixed)

    def repeats(self, path: int) -> bool:
        """Return whether an element typically occurs more than once per page."""
        stats = self.elements.get(path)
        return bool(stats) and stats["occurrences"] >= 1.5 * stats["pages"]

    def vector(self, block: Block) -> int | None:
        """Return a hash of the pages containing the block's token, or None if there are too few."""
        return self._vectors.get(_hash_block(block))


class _SlotTextStats:
    """Text statistics for a page's slots: host-wide if the template has them, else page-level."""

    def __init__(
        self,
        page: Page,
        data_blocks: list[Block],
        template: Template,
        fixed_positions: set[int],
    ):
        self._known = template.elements
        self._fixed = fixed_positions
        self._chars = Counter()
        self._linked = Counter()
        self._prose = Counter()
        for block in data_blocks:
            self._chars[block.element.path] += len(block.text)
            self._linked[block.element.path] += block.linked
            self._prose[page.container[block.element]] += len(block.text) - block.linked

    def is_menu(self, block: Block) -> bool:
        path = block.element.path
        page_stats = {"chars": self._chars[path], "linked": self._linked[path]}
        all_stats = [page_stats, self._known.get(path, page_stats)]
        is_link_dense = all(
            stats["linked"] > _MAX_LINK_DENSITY * stats["chars"] for stats in all_stats
        )
        return is_link_dense and block.element.tag != "h1"

    def prose_per_occurrence(self, slot: Element) -> float:
        if slot.position not in self._fixed:
            return self._prose[slot]
        host_stats = self._known[slot.path]
        return host_stats["slot_prose"] / host_stats["occurrences"]


def _hash_block(block: Block) -> int:
    return xxhash.xxh3_64_intdigest(block.text.encode(), block.element.path ^ 1)


def _is_link(block: Block) -> bool:
    return (
        block.linked > _MAX_LINK_DENSITY * len(block.text) and block.element.tag != "h1"
    )


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the boilerplate elements (menus, ads, comments, etc.) and their descendants."""
    wrappers = set()
    for element in reversed(elements):
        has_main_content = element.tag in ("main", "h1") or element in wrappers
        if has_main_content and element.chrome != "declared":
            wrappers.update((element, element.parent))

    articles = _find_enclosing_elements(elements, "article", "main")
    boilerplate = set()
    for element in elements:
        is_exempt = (element.chrome == "named" and element in wrappers) or (
            element.chrome == "header" and articles[element] is not None
        )
        if element.parent in boilerplate or (element.chrome and not is_exempt):
            boilerplate.add(element)
    return boilerplate


def _find_enclosing_elements(
    elements: list[Element], *tags: str
) -> dict[Element | None, Element | None]:
    """Map each element to its nearest ancestor-or-self with one of the given tags."""
    nearest = {None: None}
    for element in elements:
        nearest[element] = element if element.tag in tags else nearest[element.parent]
    return nearest


def _find_headline_scope(headline: Element) -> Element:
    """Return the headline's nearest ancestor, skipping headers and single-child wrappers."""
    child, ancestor = headline, headline.parent
    while ancestor.parent and (
        ancestor.chrome == "header"
        or (ancestor.position + 1, ancestor.end) == (child.position, child.end)
    ):
        child, ancestor = ancestor, ancestor.parent
    return ancestor


def _longest_increasing_subsequence(values: tuple[int, ...]) -> list[int]:
    """Return the longest increasing subsequence. The values must be distinct."""
    tails, predecessors = [], {}
    for value in values:
        length = bisect_left(tails, value)
        predecessors[value] = tails[length - 1] if length else None
        tails[length : length + 1] = [value]
    subsequence = [tails[-1]]
    while predecessors[subsequence[-1]] is not None:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
