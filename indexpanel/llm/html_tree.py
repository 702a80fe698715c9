"""Parse possibly malformed HTML into an element tree and the text blocks that a browser would render."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from html.parser import HTMLParser
from operator import add
from typing import NamedTuple

from indexpanel.llm.html_names import ARTICLE_WORDS, NameScore, score_names

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
STRUCTURE_TAGS = frozenset("dl figure ol table tbody tfoot thead tr ul".split())
CELL_TAGS = frozenset(["td", "th"])
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | STRUCTURE_TAGS | CELL_TAGS | _CONTAINER_TAGS

# Tags that add no nesting level to the tree, and tags whose content is never rendered as body text.
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, innermost first. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Standard HTML tags and ARIA roles for main content and for the surrounding boilerplate.
_LANDMARK_TAGS = ("article", "main")
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Prose thresholds: maximum link density, minimum length of a sentence, and minimum length of any other text.
PROSE_LINK_DENSITY = 0.25
SENTENCE_CHARS = 25
_PROSE_CHARS = 80


class Element:
    """A node in the HTML tree. ``block`` is the element itself if block-level, else its nearest block ancestor."""

    def __init__(
        self, tag: str, parent: Element | None, attributes: dict[str, str | None]
    ):
        self.tag, self.parent = tag, parent
        self.classes = attributes.get("class") or ""
        self.id = attributes.get("id") or ""
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.naming = score_names(
            f"{self.classes} {self.id} {_get_semantic_names(attributes)}"
            if attributes
            else ""
        )
        self.is_clutter = _is_boilerplate_element(tag, parent, attributes)
        self.is_landmark = (
            tag in _LANDMARK_TAGS or attributes.get("role") in _LANDMARK_TAGS
        )
        self.in_link = tag == "a" and "href" in attributes
        self.in_time = tag == "time"
        self.href = (
            attributes["href"] if self.in_link else parent and parent.href
        ) or ""
        self.in_credit = self.in_link or self.in_time or tag == "cite"
        self.in_code = tag == "code" or bool(parent and parent.in_code)
        self.in_widget = (
            self.block is not self and self.naming.clutter == 1 and not self.in_code
        )
        self.is_hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or _is_hidden_style(attributes.get("style"))
        )
        if parent:
            self.in_link |= parent.in_link
            self.in_time |= parent.in_time
            self.in_credit |= parent.in_credit
            self.in_widget |= parent.in_widget
            self.is_hidden |= parent.is_hidden

    @property
    def is_header(self) -> bool:
        return self.tag == "header" or (
            self.tag in ("div", "section") and self.naming.is_header
        )

    @property
    def is_named_article(self) -> bool:
        return self.is_landmark or not ARTICLE_WORDS.isdisjoint(self.naming.words)


class Block(NamedTuple):
    """A span of text between two line breaks.

    ``has_credit`` is true if it contains a link, timestamp or citation. ``href`` is the target of its first link.
    """

    element: Element
    text: str
    number: int
    has_credit: bool = False
    link_chars: int = 0
    time_chars: int = 0
    href: str = ""

    @property
    def container(self) -> Element:
        return (
            self.element.parent.block
            if self.element.tag in PARAGRAPH_TAGS
            else self.element
        )

    @property
    def points(self) -> float:
        """Return the content score: up to 1 as a paragraph base score, 1 per comma, and up to 3 for length."""
        comma_count = (
            self.text.count(",") + self.text.count("，") + self.text.count("、")
        )
        return (
            min(len(self.text) / SENTENCE_CHARS, 1)
            + comma_count
            + min(len(self.text) / 100, 3)
        )

    @property
    def link_density(self) -> float:
        return self.link_chars / len(self.text)

    @property
    def is_sentence(self) -> bool:
        return self.text.rstrip("\"')’”»").endswith(
            (".", "!", "?", "…", "。", "！", "？")
        )

    @property
    def is_prose(self) -> bool:
        is_long = len(self.text) >= (
            SENTENCE_CHARS if self.is_sentence else _PROSE_CHARS
        )
        return (
            is_long
            and self.link_density <= PROSE_LINK_DENSITY
            and self.element.tag not in HEADING_TAGS
        )


class TextStats:
    """Per-element text statistics. ``runs`` holds the total score of the sibling paragraphs in each container.

    ``longest_run`` is the highest such score in an element's subtree. It is low for a thread of short posts.
    """

    def __init__(
        self,
        elements: list[Element],
        blocks: list[Block],
        score_fn: Callable[[Block], float],
    ):
        self.chars = Counter()
        self.link_chars = Counter()
        self.runs = Counter()
        self.longest_run = Counter()
        for block in blocks:
            self.chars[block.element] += len(block.text)
            if block.link_chars:
                self.link_chars[block.element] += block.link_chars
            score = score_fn(block)
            container = block.container
            self.runs[container] += score
            for element in {block.element, container}:
                self.longest_run[element] += score
        propagate_to_ancestors(elements, self.chars, self.link_chars)
        propagate_to_ancestors(elements, self.longest_run, combine=max)

    def link_density(self, element: Element) -> float:
        return (
            self.link_chars[element] / self.chars[element]
            if element in self.link_chars
            else 0.0
        )


def propagate_to_ancestors(
    elements: list[Element],
    *counters: Counter,
    combine: Callable[[float, float], float] = add,
) -> None:
    """Aggregate each element's counts into its ancestors in place, using ``combine``."""
    for counter in counters:
        for element in reversed(elements[1:]):
            if element in counter:
                counter[element.parent.block] = combine(
                    counter[element.parent.block], counter[element]
                )


def collect_subtrees(elements: list[Element], roots: Iterable[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    collected = set(roots)
    for element in elements[1:] if collected else ():
        if element.parent.block in collected:
            collected.add(element)
    return collected


def get_block_ranges(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, range]:
    """Map each element that contains text blocks to the range of their indexes."""
    starts = {
        block.element: index for index, block in reversed(list(enumerate(blocks)))
    }
    stops = {block.element: index for index, block in enumerate(blocks, 1)}
    for element in reversed(elements[1:]):
        if element in starts:
            parent = element.parent.block
            starts[parent] = min(starts.get(parent, len(blocks)), starts[element])
            stops[parent] = max(stops.get(parent, 0), stops[element])
    return {
        element: range(starts[element], stops[element])
        for element in elements
        if element in starts
    }


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements (root first) and the text blocks, both in document order."""
    builder = _TreeBuilder()
    # The standard library parser rejects unknown marked sections, which browsers treat as comments.
    builder.feed(html.lstrip("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("", None, {})
        self.elements, self.blocks = [self.current], []
        self.open: dict[str, list[Element]] = defaultdict(list)
        self.pieces: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _NON_NESTING_TAGS:
            if tag in ("br", "hr") and not self.current.is_hidden:
                self.end_block()
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.current.block.tag == implied_end_tag:
                    self._close(self.current.block)
        self.current = Element(tag, self.current, dict(attrs))
        self.open[tag].append(self.current)
        if tag in _BLOCK_TAGS:
            self.elements.append(self.current)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            element = self.open[tag][-1]
            # Misnested formatting, as in <b><p>one</b> two</p>, does not close a paragraph.
            if (
                tag in _BLOCK_TAGS
                or tag == "a"
                or element.is_hidden
                or element.block is self.current.block
            ):
                self._close(element)

    def handle_data(self, data: str) -> None:
        if not self.current.is_hidden:
            self.pieces.append((data, self.current))

    def end_block(self) -> None:
        """Flush the buffered text into a block.

        Class names and IDs never remove text from within a line. A widget, such as a button, is dropped only when
        it stands alone in a container.
        """
        if not self.pieces:
            return
        fragments, self.pieces, element = self.pieces, [], self.current.block
        non_blank = [
            (length, node) for data, node in fragments if (length := len(data.strip()))
        ]
        if non_blank and not (
            element.tag in _CONTAINER_TAGS
            and all(node.in_widget for _, node in non_blank)
        ):
            text = " ".join("".join([data for data, _ in fragments]).split())
            block = Block(element, text, len(self.blocks))
            self.blocks.append(
                _with_attribution_stats(block, non_blank)
                if any([node.in_credit for _, node in non_blank])
                else block
            )

    def _close(self, element: Element) -> None:
        if element.parent.block is not self.current.block:
            self.end_block()
        while self.current is not element.parent:
            self.open[self.current.tag].pop()
            self.current = self.current.parent


def _with_attribution_stats(
    block: Block, fragments: list[tuple[int, Element]]
) -> Block:
    """Return ``block`` with link and timestamp statistics computed from its ``(length, element)`` fragments."""
    link_chars = min(
        sum([length for length, node in fragments if node.in_link]), len(block.text)
    )
    time_lengths = [length for length, node in fragments if node.in_time]
    time_chars = (
        len(block.text)
        if len(time_lengths) == len(fragments)
        else min(sum(time_lengths), len(block.text) - 1)
    )
    href = next((node.href for _, node in fragments if node.in_link), "")
    return Block(
        block.element, block.text, block.number, True, link_chars, time_chars, href
    )


def _get_semantic_names(attributes: dict[str, str | None]) -> str:
    """Return the microdata and ARIA names that supplement classes and IDs. A multi-word label counts as one name."""
    item_type = (attributes.get("itemtype") or "").rpartition("/")[2]
    label = "-".join((attributes.get("aria-label") or "").split())
    return f"{attributes.get('itemprop') or ''} {item_type} {label}"


def _is_boilerplate_element(
    tag: str, parent: Element | None, attributes: dict[str, str | None]
) -> bool:
    """Check for boilerplate tags and ARIA attributes. Blockquote and figure footers are exempt: they cite a source."""
    if tag in _BOILERPLATE_TAGS:
        return not (tag == "footer" and parent.block.tag in ("blockquote", "figure"))
    return (
        attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("aria-hidden") == "true"
    )


def _is_hidden_style(style: str | None) -> bool:
    return bool(style and _HIDDEN_STYLE.search(style))
