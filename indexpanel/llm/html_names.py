"""Score an element's class names and id for how strongly they indicate boilerplate.

``sidebar`` and ``related-posts`` describe page regions, whereas ``side-effects`` and ``related-work`` describe topics.
Each name is therefore scored as a whole, by weighing its boilerplate words against its topic words.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Boilerplate keywords and their weights. The first group is nearly unambiguous, so it has a higher weight.
_BOILERPLATE_WEIGHTS = {
    **dict.fromkeys(
        "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs commentlist comments disqus footer "
        "masthead nav navbar newsletter popup promo sidebar signup sponsored topbar".split(),
        3,
    ),
    **dict.fromkeys(
        "advertising alert banner comment consent cookie cookies copyright dialog foot gdpr menu modal navigation "
        "notice notices pager pagination related replies reply respond share sharing side social sponsor subscribe "
        "toolbar widget".split(),
        1,
    ),
}

# Article keywords and generic layout words, which count as neither boilerplate nor topic words.
ARTICLE_WORDS = frozenset("article body content entry main post story".split())
_NEUTRAL_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block bottom box button buttons column container form global header icons inline inner item "
    "items label left link links list message outer page panel posts primary reader right row secondary section site "
    "slot stories text thread title tools top unit user wrap wrapper".split()
)

# Words of one or two letters are usually framework prefixes.
_MIN_TOPIC_WORD_LENGTH = 3

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DESCRIPTIVE = re.compile(
    r"(?:has|with|no|tag|category)[-_]|\w+-(?:closed|enabled|free|open)\b"
)


class NameScore(NamedTuple):
    """Class and id score. ``clutter`` ranges from 0 (no boilerplate words) to 1 (a name that is pure boilerplate)."""

    words: frozenset[str] = frozenset()
    clutter: float = 0.0
    is_header: bool = False


_EMPTY_NAME_SCORE = NameScore()


def score_names(names: str) -> NameScore:
    """Score space-separated class names and ids. A name made up only of article words halves the boilerplate score."""
    if not names.strip():
        return _EMPTY_NAME_SCORE
    tokenised_names = [
        tokenise_name(name) for name in names.split() if not _DESCRIPTIVE.match(name)
    ]
    boilerplate_score = max(map(_boilerplate_ratio, tokenised_names), default=0.0)
    if any(words and ARTICLE_WORDS.issuperset(words) for words in tokenised_names):
        boilerplate_score /= 2
    is_header = any(
        words[-1:] == ["header"]
        or ("header" in words and not _count_topic_words(words))
        for words in tokenised_names
    )
    return NameScore(
        frozenset(word for words in tokenised_names for word in words),
        boilerplate_score,
        is_header,
    )


def tokenise_name(name: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(name)]


def _boilerplate_ratio(words: list[str]) -> float:
    weight = sum(_BOILERPLATE_WEIGHTS.get(word, 0) for word in words)
    return weight and weight / (weight + _count_topic_words(words))


def _count_topic_words(words: list[str]) -> int:
    return sum(
        len(word) >= _MIN_TOPIC_WORD_LENGTH
        for word in set(words).difference(_NEUTRAL_WORDS, _BOILERPLATE_WEIGHTS)
    )
