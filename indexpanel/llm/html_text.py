"""Extract the main content of a web page by scoring its DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a weight that
decays at each level. A container's score is discounted by its link density. The top-scoring container is kept, along
with siblings that appear to continue it and the body text between them. Classes and ids only adjust the scores, so
enough prose can outweigh any name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from indexpanel.llm.html_clutter import remove_boilerplate
from indexpanel.llm.html_threads import find_threads
from indexpanel.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    PROSE_LINK_DENSITY,
    SENTENCE_CHARS,
    STRUCTURE_TAGS,
    Block,
    Element,
    TextStats,
    propagate_to_ancestors,
    get_block_ranges,
    parse,
    collect_subtrees,
)
from indexpanel.llm.texts import map_texts

# Fraction of a paragraph's score credited to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_NAMED_ARTICLE_POINTS, _TITLED_FACTOR = 25, 2
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_MENU_LINK_DENSITY = 0.7

# Score multiplier for text in a comment thread, or outside an article that contains the page's title.
_REMARK_SHARE = 0.1

_HOST = re.compile(r"(?:https?:)?//([^/?#]+)")
_HOME_PAGE = re.compile(rf"(?:{_HOST.pattern})?/?")


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, one per line.

    Character references are decoded and whitespace is collapsed. Menus, page headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are removed. Null, empty and boilerplate-only pages produce an
    empty string. Pages are parsed in full regardless of length or depth, and independently, so duplicates are kept.
    Ties between containers go to the first. Other columns pass through, but an existing ``text`` column is replaced.
    """
    return pages.withColumn("text", map_texts(_extract_text_batch, html, "string"))


def extract_page_text(html: str) -> str:
    """Extract the article text from a single page."""
    elements, page_blocks = parse(html)
    if not (blocks := remove_boilerplate(elements, page_blocks)):
        return ""
    article_blocks = _remove_trailing_threads(
        elements, _ContainerScores(elements, blocks).article()
    )
    return "\n".join(
        block.text for block in _remove_orphan_headings(article_blocks, page_blocks)
    )


def score_containers(html: str) -> dict[Element, float]:
    """Return the score of every container in a page, for debugging article selection."""
    elements, page_blocks = parse(html)
    scores = _ContainerScores(elements, remove_boilerplate(elements, page_blocks))
    return {element: scores.score(element) for element in scores.points}


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text(page) for page in pages.to_pylist()], pa.string()
    )


def _iter_ancestors(element: Element) -> Iterator[Element]:
    yield element
    while element.parent:
        element = element.parent.block
        yield element


def _have_same_tag_and_classes(left: Element, right: Element) -> bool:
    return bool(left.classes) and (left.tag, left.classes) == (right.tag, right.classes)


def _find_titled_article_elements(
    elements: list[Element], blocks: list[Block], title_containers: set[Element]
) -> set[Element]:
    """Return the elements of any ``article`` that encloses a title container, unless it has only headings.

    Per the HTML standard, a nested article is related content such as a comment, so it is only included if there is no
    other text.
    """
    title_counts = Counter(title_containers)
    propagate_to_ancestors(elements, title_counts)
    article_elements = collect_subtrees(
        elements, [element for element in title_counts if element.tag == "article"]
    )
    without_nested = article_elements - collect_subtrees(
        elements,
        [
            node
            for node in article_elements
            if node.tag == "article" and not title_counts[node]
        ],
    )
    text_elements = {
        block.element for block in blocks if block.element.tag not in HEADING_TAGS
    }
    return next(
        (
            candidate
            for candidate in (without_nested, article_elements)
            if not text_elements.isdisjoint(candidate)
        ),
        set(),
    )


def _remove_trailing_threads(
    elements: list[Element], article_blocks: list[Block]
) -> list[Block]:
    """Remove thread posts after the article's last prose block. If there is no other prose, the posts are kept."""
    post_elements = collect_subtrees(
        elements,
        [post for thread in find_threads(elements, article_blocks) for post in thread],
    )
    prose_indices = (
        index
        for index, block in enumerate(article_blocks)
        if post_elements and block.is_prose and block.element not in post_elements
    )
    last_prose_index = max(prose_indices, default=len(article_blocks))
    return [
        block
        for index, block in enumerate(article_blocks)
        if index <= last_prose_index or block.element not in post_elements
    ]


def _remove_orphan_headings(
    article_blocks: list[Block], page_blocks: list[Block]
) -> list[Block]:
    """Remove headings, other than the title, whose entire section was filtered out."""
    kept_blocks = []
    for block in reversed(article_blocks):
        tag = block.element.tag
        next_blocks = page_blocks[block.number + 1 : block.number + 2]
        if (
            tag in HEADING_TAGS
            and tag != "h1"
            and block is not article_blocks[0]
            and next_blocks
            and next_blocks != kept_blocks[-1:]
        ):
            is_section_empty = not kept_blocks or (
                kept_blocks[-1].element.tag in HEADING_TAGS
                and kept_blocks[-1].element.tag <= tag
            )
            if is_section_empty and block.container in _iter_ancestors(
                next_blocks[0].element
            ):
                continue
        kept_blocks.append(block)
    return kept_blocks[::-1]


class _ContainerScores(TextStats):
    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.elements = elements
        self.blocks = blocks
        self.spans = get_block_ranges(elements, blocks)
        self.titled = {block.container for block in blocks if block.element.tag == "h1"}
        self.with_forms = {
            element.parent.block for element in elements if element.tag == "form"
        }
        self.story = _find_titled_article_elements(elements, blocks, self.titled)
        weights = self._weights()
        super().__init__(
            elements, blocks, lambda block: block.points * weights[block.element]
        )
        self.points = Counter()
        for container, points in self.runs.items():
            for weight, ancestor in zip(_ANCESTOR_WEIGHTS, _iter_ancestors(container)):
                self.points[ancestor] += weight * points

    def score(self, element: Element) -> float:
        bonus = (
            _NAMED_ARTICLE_POINTS * (1 - element.naming.clutter)
            if element.is_named_article
            else 0
        )
        factor = _TITLED_FACTOR if element in self.titled and element.parent else 1
        return (self.points[element] * factor + bonus) * (
            1 - self.link_density(element)
        )

    def article(self) -> list[Block]:
        """Return the selected containers' blocks. Link lists are kept only between prose, or if they cite sources."""
        selected, menus = self._containers(), set()
        for element in self.elements[1:]:
            parent = element.parent.block
            if parent in selected and (
                element in self.story or parent not in self.story
            ):
                selected.add(element)
            if element in selected and (parent in menus or self._is_menu(element)):
                if (
                    parent in menus
                    or parent not in selected
                    or not self._cites_sources(element)
                ):
                    menus.add(element)
        blocks = [block for block in self.blocks if block.element in selected]
        if not menus:
            return blocks
        prose_indices = [
            block.number
            for block in blocks
            if (block.is_prose or block.is_sentence) and block.element not in menus
        ]
        prose_range = (
            range(prose_indices[0], prose_indices[-1]) if prose_indices else ()
        )
        link_containers = menus - collect_subtrees(
            self.elements,
            [node for node in menus if node.tag == "li" or node.tag in HEADING_TAGS],
        )
        return [
            block
            for block in blocks
            if block.element
            not in (link_containers if block.number in prose_range else menus)
        ]

    def _is_menu(self, element: Element) -> bool:
        """Check for a link list, or a link-heavy container without prose. Titles, paragraphs and tables are exempt."""
        if self.link_density(element) <= _MENU_LINK_DENSITY or (
            element in self.story and self._is_title(element)
        ):
            return False
        return element.tag in ("ol", "ul") or (
            element.tag in ("div", "section") and not self._has_prose(element)
        )

    def _cites_sources(self, element: Element) -> bool:
        """Check for a reference list: long items that link to several hosts.

        This excludes menus, which link to a single site, and share buttons, which have short labels.
        """
        entries = [block for block in self._blocks_in(element) if block.link_chars]
        if not all(
            entry.element.tag == "li" and len(entry.text) >= SENTENCE_CHARS
            for entry in entries
        ):
            return False
        return (
            len(
                {
                    host_match[1]
                    for entry in entries
                    if (host_match := _HOST.match(entry.href))
                }
            )
            > 1
        )

    def _has_prose(self, element: Element) -> bool:
        return any(block.is_prose for block in self._blocks_in(element))

    def _weights(self) -> dict[Element, float]:
        """Return each element's score multiplier, based on its worst enclosing name and any enclosing thread."""
        if self.story:
            downweighted = set(self.elements) - self.story
        else:
            comment_threads = (
                posts
                for posts in find_threads(self.elements, self.blocks)
                if posts[0].parent.block not in self.titled
            )
            downweighted = collect_subtrees(
                self.elements, [post for posts in comment_threads for post in posts]
            )
        name_weights = {self.elements[0]: 1.0}
        for element in self.elements[1:]:
            name_weights[element] = min(
                name_weights[element.parent.block],
                max(1 - element.naming.clutter, _REMARK_SHARE),
            )
        return {
            element: weight * (_REMARK_SHARE if element in downweighted else 1)
            for element, weight in name_weights.items()
        }

    def _containers(self) -> set[Element]:
        """Select the top-scoring container, expand it to the enclosing article, and add the article's other parts."""
        top_candidate = max(self.points, key=self.score)
        best = next(
            (
                element
                for element in _iter_ancestors(top_candidate)
                if element.tag == "article"
            ),
            top_candidate,
        )
        if self.link_density(best) > _MENU_LINK_DENSITY and not (
            best.is_named_article or self._has_prose(best)
        ):
            return set()
        while best.parent and best.tag != "article" and self._is_part(best):
            best = best.parent.block
        if not best.parent:
            return {best}
        min_score = _SIBLING_SHARE * self.score(top_candidate)
        selected = self._with_siblings(
            best, max(_SIBLING_POINTS, min_score)
        ) | self._in_other_rows(best, min_score)
        return selected | self._title_above(selected)

    def _with_siblings(self, best: Element, min_score: float) -> set[Element]:
        """Return ``best``, the siblings that continue it, and any headings, lists and tables between their prose."""
        has_title = any(block.element.tag == "h1" for block in self._blocks_in(best))
        siblings = [
            node
            for node in self.spans
            if node.parent and node.parent.block is best.parent.block
        ]
        selected = {
            sibling
            for sibling in siblings
            if sibling is best or self._continues(best, has_title, sibling, min_score)
        }
        prose_indices = [
            index
            for index, sibling in enumerate(siblings)
            if sibling is best or (sibling in selected and self._has_prose(sibling))
        ]
        return selected.union(
            filter(
                self._is_running_text, siblings[prose_indices[0] : prose_indices[-1]]
            )
        )

    def _is_running_text(self, element: Element) -> bool:
        tags = {block.element.tag for block in self._blocks_in(element)}
        is_content = (
            not element.naming.clutter
            and self.link_density(element) <= PROSE_LINK_DENSITY
        )
        return is_content and tags <= PARAGRAPH_TAGS | CELL_TAGS

    def _in_other_rows(self, best: Element, min_score: float) -> set[Element]:
        """Return the cells that continue the article in a grid layout, from the same column of the other rows."""
        row = best.parent.block
        if best.is_landmark or not (best.classes and row.classes):
            return set()
        other_rows = {
            node
            for node in self.spans
            if _have_same_tag_and_classes(row, node)
            and node.parent.block is row.parent.block
        } - {row}
        cells = (
            node
            for node in self.spans
            if _have_same_tag_and_classes(best, node)
            and node.parent.block in other_rows
        )
        return {
            cell
            for cell in cells
            if self.longest_run[cell] * (1 - self.link_density(cell)) >= min_score
        }

    def _title_above(self, selected: set[Element]) -> set[Element]:
        """Find the title preceding an article that has no opening heading, stopping at any prose or menu.

        A title may be a link, but a link to the home page is treated as the site name and ignored.
        """
        first = min(selected, key=lambda element: self.spans[element].start)
        for block in (
            ()
            if self._opening(first)
            else reversed(self.blocks[: self.spans[first].start])
        ):
            tag = block.element.tag
            if tag == "h1" or (
                tag in HEADING_TAGS and block.container is first.parent.block
            ):
                return (
                    set()
                    if block.href and _HOME_PAGE.fullmatch(block.href)
                    else {block.element}
                )
            if block.is_prose or block.link_density > _MENU_LINK_DENSITY:
                break
        return set()

    def _blocks_in(self, element: Element) -> list[Block]:
        return self.blocks[self.spans[element].start : self.spans[element].stop]

    def _opening(self, element: Element) -> str:
        """Return the tag of the element's first block if it is a heading, or an empty string otherwise."""
        tag = self.blocks[self.spans[element].start].element.tag
        return tag if tag in HEADING_TAGS else ""

    def _is_part(self, element: Element) -> bool:
        """Check for a fragment: a list, a table, its parent's only content, or a section of an article or section."""
        parent = element.parent.block
        if (
            element.tag in PARAGRAPH_TAGS
            or element.tag in STRUCTURE_TAGS
            or self.chars[parent] == self.chars[element]
        ):
            return True
        is_nested = (
            element.tag == parent.tag == "section"
            or _have_same_tag_and_classes(element, parent)
        )
        if is_nested and "" < self._opening(parent) < self._opening(element):
            return True
        return element.tag == "section" and (
            parent.is_named_article or parent in self.titled
        )

    def _continues(
        self, best: Element, has_title: bool, sibling: Element, min_score: float
    ) -> bool:
        """Check whether a sibling holds the title, scores high enough, or is prose that doesn't precede the title."""
        if self.link_density(sibling) > PROSE_LINK_DENSITY:
            return sibling.tag in ("ol", "ul") and self._is_menu(sibling)
        blocks = self._blocks_in(sibling)
        meets_min_score = self.longest_run[sibling] >= min_score
        if self._is_title(sibling):
            return not has_title
        if not has_title and self._is_lead_of(best, sibling):
            return True
        if best.is_landmark:
            return sibling.is_named_article and meets_min_score
        if self._may_be_notice(sibling):
            return meets_min_score
        has_same_markup = _have_same_tag_and_classes(best, sibling)
        is_unwrapped_content = not has_title and (
            sibling.tag in PARAGRAPH_TAGS or sibling.tag in STRUCTURE_TAGS
        )
        has_paragraph = any(
            block.is_prose and block.element.tag in PARAGRAPH_TAGS for block in blocks
        )
        is_prose = has_paragraph and len({block.container for block in blocks}) == 1
        is_valid_position = (
            not has_title or self.spans[sibling].start > self.spans[best].start
        )
        return (
            meets_min_score
            or has_same_markup
            or is_unwrapped_content
            or sibling.is_named_article
            or (is_prose and is_valid_position)
        )

    def _is_title(self, element: Element) -> bool:
        return all(block.element.tag == "h1" for block in self._blocks_in(element))

    def _is_lead_of(self, best: Element, sibling: Element) -> bool:
        """Check whether a sibling holds a title and lead paragraph directly above ``best``.

        If ``best`` starts with its own heading, the sibling may be the site name and tagline instead.
        """
        is_title_above = (
            self._opening(sibling) == "h1"
            and self.spans[sibling].stop == self.spans[best].start
        )
        return is_title_above and (
            best.parent.block.is_named_article or not self._opening(best)
        )

    def _may_be_notice(self, element: Element) -> bool:
        """Tell a box with a doubtful name, the text that goes with a form, and a copyright line."""
        has_boilerplate_name = element.naming.clutter > 0 and element.tag != "section"
        return (
            has_boilerplate_name
            or element in self.with_forms
            or all("©" in block.text for block in self._blocks_in(element))
        )
