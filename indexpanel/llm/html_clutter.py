"""Detect boilerplate by tag or role, by class and id penalties that exceed the content score, or by heading."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from indexpanel.llm.html_names import tokenise_name, score_names
from indexpanel.llm.html_threads import is_label
from indexpanel.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    TextStats,
    propagate_to_ancestors,
    get_block_ranges,
    collect_subtrees,
)

# Penalty for a class or id whose boilerplate ratio is 1. It falls steeply if the name also contains topic words.
_NAME_PENALTY, _PENALTY_POWER = 25, 4

# To be kept, an element with such a name must also score this many times as much as the rest of the page's prose.
_RIVAL_FACTOR = 20

# Elements with a body text tag get this bonus, which offsets the name penalty.
_TEXT_TAGS = PARAGRAPH_TAGS | CELL_TAGS | {"dl", "figure", "section", "table", "tr"}
_TEXT_TAG_POINTS = 2

# Separators between the links of a single-line menu.
_LINK_SEPARATOR = re.compile(r" ?[|·•»›] ?")

# A header inside an element whose name contains one of these words is an article header, not a page header.
_POST_WORDS = ("article", "entry", "post", "story")

# Headings that introduce reader comments. The bare word is ambiguous, as it may also head a section of the article.
_COMMENTS_WORD = re.compile(r"(?:comments?|replies|responses)", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    rf"(?:\d{{1,3}}|reader) {_COMMENTS_WORD.pattern}|{_COMMENTS_WORD.pattern} \(\d{{1,3}}\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Remove boilerplate blocks. Whole-page wrappers are exempt, and article headers keep their headings and prose."""
    _ignore_heading_anchor_ids(blocks)
    wrappers = _find_page_wrappers(elements, blocks)
    in_article = {block.container for block in blocks if block.element.tag == "h1"} - {
        elements[0]
    }
    dropped, in_article_header = set(), set()
    for element in elements[1:]:
        parent = element.parent.block
        words = element.naming.words
        if (
            parent in in_article
            or element.is_landmark
            or not words.isdisjoint(_POST_WORDS)
        ):
            in_article.add(element)
        if parent in dropped or (element.is_clutter and element not in wrappers):
            dropped.add(element)
        elif parent in in_article_header or element.is_header:
            (in_article_header if parent in in_article else dropped).add(element)
    blocks = [
        block
        for block in blocks
        if block.element not in dropped
        and (
            block.element not in in_article_header
            or block.element.tag in HEADING_TAGS
            or block.is_prose
        )
        and not _is_link_bar(block)
    ]
    dropped_by_name = collect_subtrees(
        elements, _find_boilerplate_by_name(elements, blocks, wrappers)
    )
    return _remove_comment_sections(
        elements, [block for block in blocks if block.element not in dropped_by_name]
    )


def _ignore_heading_anchor_ids(blocks: list[Block]) -> None:
    """Exclude ids that repeat a heading's text from name scoring, since they are link anchors.

    A section's id is only excluded if a sibling's id also repeats its heading.
    """
    anchor_groups = defaultdict(list)
    for heading, text, *_ in blocks:
        for element in (
            (heading, heading.parent.block) if heading.tag in HEADING_TAGS else ()
        ):
            if element.id and tokenise_name(element.id) == tokenise_name(text):
                anchor_groups[element.parent.block, element.tag].append(element)
    for (_, tag), siblings in anchor_groups.items():
        if tag in HEADING_TAGS or not all(
            element.naming.clutter for element in siblings
        ):
            for element in siblings:
                element.naming = score_names(element.classes)


def _find_page_wrappers(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements that contain most of the page's text and a landmark.

    If the page has no landmarks, a form qualifies by containing boilerplate or article regions instead.
    """
    articles = [element for element in elements if element.tag == "article"]
    only_article = (
        articles if len(articles) == 1 and not articles[0].naming.clutter else []
    )
    landmark_counts = Counter(
        [element for element in elements if element.tag in ("h1", "main")]
        or only_article
    )
    regions = (
        node
        for node in elements[1:]
        if node.is_clutter or node.naming.clutter or node.is_named_article
    )
    char_counts = Counter()
    region_counts = Counter(
        () if landmark_counts else (element.parent.block for element in regions)
    )
    for block in blocks:
        char_counts[block.element] += len(block.text)
    propagate_to_ancestors(elements, char_counts, landmark_counts, region_counts)
    forms = (
        element
        for element in region_counts
        if element.tag == "form" and not element.naming.clutter
    )
    return {
        element
        for element in (*landmark_counts, *forms)
        if 2 * char_counts[element] > char_counts[elements[0]]
    }


def _find_boilerplate_by_name(
    elements: list[Element], blocks: list[Block], wrappers: set[Element]
) -> set[Element]:
    """Return the elements whose class and id penalty exceeds their content score."""
    candidates = [
        element
        for element in elements
        if element.naming.clutter and element not in wrappers
    ]
    if not candidates:
        return set()
    in_candidates = collect_subtrees(elements, candidates)
    in_pure_boilerplate = collect_subtrees(
        elements, [node for node in candidates if node.naming.clutter == 1]
    )
    stats = TextStats(
        elements,
        [block for block in blocks if block.element in in_candidates],
        _block_content_score,
    )
    competing_score = sum(
        block.points * (1 - block.link_density)
        for block in blocks
        if block.element not in in_pure_boilerplate
    )

    def net_score(element: Element) -> float:
        content_score = stats.longest_run[element] + _TEXT_TAG_POINTS * (
            element.tag in _TEXT_TAGS
        )
        boilerplate_ratio = element.naming.clutter
        penalty = (
            _NAME_PENALTY * boilerplate_ratio**_PENALTY_POWER
            + _RIVAL_FACTOR * competing_score * (boilerplate_ratio == 1)
        )
        return content_score * (1 - stats.link_density(element)) - penalty

    return {element for element in candidates if net_score(element) < 0}


def _block_content_score(block: Block) -> float:
    """Score a block. Bare text in a generic container gets a quarter weight, as it is typical of adverts and notices."""
    return block.points if block.element.tag in _TEXT_TAGS else block.points / 4


def _is_link_bar(block: Block) -> bool:
    labels = _LINK_SEPARATOR.split(block.text) if block.link_chars else ()
    return len(labels) > 1 and sum(map(len, labels)) <= block.link_chars


def _remove_comment_sections(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Remove blocks from a comments heading to the next heading of equal or higher rank, or its container's end."""
    kept_blocks = []
    resume_index = 0
    heading_tag = ""
    block_ranges = None
    for index, block in enumerate(blocks):
        element = block.element
        if element.tag in HEADING_TAGS and (
            index >= resume_index or element.tag <= heading_tag
        ):
            resume_index, heading_tag = 0, element.tag
            if _is_comments_heading(block, blocks[index + 1 : index + 3]):
                block_ranges = block_ranges or get_block_ranges(elements, blocks)
                resume_index = block_ranges[element.parent.block].stop
        if index >= resume_index:
            kept_blocks.append(block)
    return kept_blocks


def _is_comments_heading(heading: Block, next_blocks: list[Block]) -> bool:
    if heading.element.tag == "h1":
        return False
    if _COMMENTS_WORD.fullmatch(heading.text):
        parent_id_match = _COMMENTS_WORD.fullmatch(heading.element.parent.block.id)
        return (
            bool(parent_id_match)
            or not next_blocks
            or (len(next_blocks) > 1 and is_label(next_blocks[0]))
        )
    return bool(_COMMENTS_HEADING.fullmatch(heading.text))
