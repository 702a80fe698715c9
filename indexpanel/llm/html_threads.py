"""Detect reader comment threads by their structure, independent of language and class names.

A thread is a group of similar sibling elements that each have an author signature. Glossaries, interviews and timelines
have the same structure, so a group must reach a minimum score based on its size, its separation from the preceding
text, and the links and dates in its signatures. Ambiguous groups are kept in the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate

from indexpanel.llm.html_tree import HEADING_TAGS, Block, Element, get_block_ranges

_POST_TAGS = ("article", "div", "li", "section")
_MANY_POSTS = 3
_MANY_POSTS_POINTS = 2
_THREAD_POINTS = 3
_MAX_LABEL_CHARS = 50

_INITIAL = re.compile(r"\b\w\.$")
_LETTER = re.compile(r"[^\W\d]")


def find_threads(elements: list[Element], blocks: list[Block]) -> list[list[Element]]:
    """Return the posts of each thread. A single post with most of the text is treated as an article with a byline."""
    block_ranges = get_block_ranges(elements, blocks)
    sibling_groups = defaultdict(dict)
    for element, block_range in block_ranges.items():
        if element.tag in _POST_TAGS and len(block_range) > 1:
            if signature := _find_author_signature(
                element, blocks[block_range[0]], blocks[block_range[-1]]
            ):
                sibling_groups[
                    element.parent.block, element.tag, element.classes.partition(" ")[0]
                ][element] = signature
    if not sibling_groups:
        return []

    threads = []
    char_offsets = list(accumulate((len(block.text) for block in blocks), initial=0))
    for (parent, *_), group in sibling_groups.items():
        first_range = block_ranges[next(iter(group))]
        is_article = (
            len(group) == 1
            and 2 * (char_offsets[first_range.stop] - char_offsets[first_range.start])
            > char_offsets[-1]
        )
        has_heading = first_range.start > 0 and blocks[
            first_range.start - 1
        ].element.tag in HEADING_TAGS - {"h1"}
        has_own_container = (
            len(group) > 1 and first_range.start == block_ranges[parent].start
        )
        if (
            not is_article
            and _score_thread(list(group.values()), has_heading or has_own_container)
            >= _THREAD_POINTS
        ):
            threads.append(list(group))
    return threads


def is_label(block: Block) -> bool:
    """Check for a short line that is neither a heading nor a sentence, allowing names that end with an initial."""
    is_sentence = block.is_sentence and not _INITIAL.search(block.text)
    return (
        len(block.text) <= _MAX_LABEL_CHARS
        and block.element.tag not in HEADING_TAGS
        and not is_sentence
    )


def _score_thread(signatures: list[Block], is_separated: bool) -> int:
    if _are_numbered_labels(signatures):
        return 0
    has_many_posts = len(signatures) >= _MANY_POSTS
    all_have_attribution = all(signature.has_credit for signature in signatures)
    all_have_name_and_date = all(
        0 < signature.time_chars < len(signature.text) for signature in signatures
    )
    return (
        _MANY_POSTS_POINTS * has_many_posts
        + is_separated
        + all_have_attribution
        + all_have_name_and_date
    )


def _find_author_signature(
    post: Element, first_block: Block, last_block: Block
) -> Block | None:
    """Return the post's author label, if any. A trailing label, or one in a list item, needs a link, time or source."""
    if (
        is_label(first_block)
        and not _is_lead_in(first_block)
        and (first_block.has_credit or post.tag != "li")
    ):
        return first_block
    return (
        last_block
        if is_label(last_block)
        and last_block.has_credit
        and first_block.element.tag not in HEADING_TAGS
        else None
    )


def _is_lead_in(label: Block) -> bool:
    """Check whether a label is a date or number that opens an entry, or the name of an interview speaker."""
    is_speaker = label.text.endswith((":", "：")) and not label.has_credit
    return (
        is_speaker
        or label.time_chars == len(label.text)
        or not _LETTER.search(label.text)
    )


def _are_numbered_labels(labels: list[Block]) -> bool:
    """Check whether labels form a numbered sequence, such as "Step 1" and "Step 2", rather than author signatures."""
    matches = (
        re.fullmatch(rf"\w+ {number}\W*", label.text)
        for number, label in enumerate(labels, 1)
    )
    return all(matches) and not any(label.has_credit for label in labels)
