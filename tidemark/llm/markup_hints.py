"""Heuristics that estimate how likely a DOM subtree is to be main content, based only on its markup."""

from __future__ import annotations

import re

from tidemark.llm.dom import HEADING_TAGS, Element

# Prior weights for a subtree with a boilerplate tag, a boilerplate name, and an ambiguous name, respectively.
DECLARED, NAMED, DOUBTFUL = 0.01, 0.1, 0.5

BOILERPLATE_TAGS = frozenset(
    "nav aside footer header menu form dialog button select".split()
)

# Words in ids, classes and roles that indicate boilerplate, and ambiguous words that can also label article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead footer contentinfo copyright sidebar aside complementary related recommended "
    "notice cookie cookies consent popup modal dialog newsletter subscribe signup login "
    "comment comments reply replies share sharing".split()
)
AMBIGUOUS_WORDS = frozenset("alert discussion search social widget".split())

# Names such as has-sidebar or comments-open describe an element's context, topic or state rather than its role.
DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"\b(?:has|with|no|without|tag|category)[-_]|[-_](?:open|closed|enabled|disabled)$"
)
WORD_PATTERN = re.compile("[a-z]+")


def content_prior(element: Element, in_article: bool) -> float:
    """Return the prior weight, from 0 to 1, that an element is main content.

    Headers inside an article are not penalized. A heading's names are ignored because they reflect its text.
    """
    if element.is_hidden:
        return 0
    if element.tag in BOILERPLATE_TAGS and not (in_article and element.tag == "header"):
        return DECLARED
    if (
        not element.names
        or element.tag in ("html", "body", "main")
        or element.tag in HEADING_TAGS
    ):
        return 1
    words = _words(element.names) - ({"header"} if in_article else set())
    return (
        NAMED
        if words & BOILERPLATE_WORDS
        else DOUBTFUL if words & AMBIGUOUS_WORDS else 1
    )


def is_insert(names: str) -> bool:
    """Check whether these names mark an inline element as boilerplate within a sentence, such as an ad."""
    return not BOILERPLATE_WORDS.isdisjoint(_words(names) - {"header", "related"})


def _words(names: str) -> set[str]:
    return {
        word
        for name in names.split()
        if not DESCRIPTIVE_NAME_PATTERN.search(name)
        for word in WORD_PATTERN.findall(name)
    }
