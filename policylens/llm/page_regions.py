"""Classify a page's text runs as article content, boilerplate or neither, based on its markup."""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from policylens.llm.html_markup import ADVERT_WORDS, Element, TextRun

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tags and class, id or role keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
_BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "alert aside banner breadcrumb breadcrumbs comentarios comment commentaires commentlist "
    "comments complementary consent contentinfo cookie cookiebar cookies copyright dialog "
    "disclaimer discussion disqus foot footer gdpr kommentare login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond responses search share sharing side sidebar signup social sponsor sponsored subscribe "
    "tags toolbar topbar widget".split()
)
_HEADER_WORDS = {"head", "header"}
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Boilerplate keywords that also appear on article wrappers, as in `content-sidebar-wrap`.
_LAYOUT_WORDS = {"aside", "side", "sidebar", "widget"}
# Article marker scores: no marker, an article keyword or `main` tag, or an `article` tag.
_UNMARKED, _LIKELY, _CERTAIN = range(3)

# Headings of comment and related-content sections, in English, German, Spanish and French.
_CLOSING_HEADING_RE = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments|one comment|replies|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|(?:leser)?kommentare|ähnliche artikel"
    r"|comentarios|artículos relacionados|commentaires|articles similaires)[\W\d]*",
    re.IGNORECASE,
)


class Region(NamedTuple):
    in_furniture: bool
    above_headline: bool
    in_article: bool
    page_has_article: bool


def classify_regions(elements: list[Element], runs: list[TextRun]) -> list[Region]:
    """Return the region of each run, in time linear in page size regardless of nesting depth."""
    scores = _score_article_markers(elements)
    boilerplate = {
        i
        for i, element in enumerate(elements)
        if _is_boilerplate(element, scores[element.parent])
    }
    boilerplate -= _find_article_wrappers(elements, runs, boilerplate, scores)
    boilerplate |= _find_secondary_articles(elements, runs, boilerplate)
    nearest_boilerplate = _find_nearest_ancestors(elements, boilerplate)
    closing_flags = _flag_closing_sections(elements, runs)
    in_boilerplate = [
        bool(nearest_boilerplate[run.element]) or is_closing
        for run, is_closing in zip(runs, closing_flags)
    ]

    content_runs = {i: run for i, run in enumerate(runs) if not in_boilerplate[i]}
    above_headline = _find_runs_above_headline(elements, content_runs, scores)
    page_score = _select_strongest_marker(
        [run for i, run in content_runs.items() if i not in above_headline], scores
    )
    in_article = [scores[run.element] >= max(page_score, _LIKELY) for run in runs]
    return [
        Region(
            in_boilerplate[i],
            i in above_headline,
            in_article[i] and i not in above_headline,
            page_score > _UNMARKED,
        )
        for i in range(len(runs))
    ]


def _score_article_markers(elements: list[Element]) -> list[int]:
    scores = [_UNMARKED]
    for tag, names, parent in elements[1:]:
        hint_score = _LIKELY if tag == "main" or names & _ARTICLE_WORDS else _UNMARKED
        scores.append(max(scores[parent], _CERTAIN if tag == "article" else hint_score))
    return scores


def _is_boilerplate(element: Element, parent_score: int) -> bool:
    if element.tag in _BOILERPLATE_TAGS or element.names & _BOILERPLATE_WORDS:
        return True
    is_header = element.tag == "header" or bool(element.names & _HEADER_WORDS)
    return is_header and parent_score == _UNMARKED


def _find_nearest_ancestors(elements: list[Element], candidates: set[int]) -> list[int]:
    """Return each element's nearest ancestor-or-self in `candidates`, or 0, stopping at `main`."""
    nearest = [0]
    for i, (tag, _, parent) in enumerate(elements[1:], 1):
        nearest.append(
            i if i in candidates else 0 if tag == "main" else nearest[parent]
        )
    return nearest


def _with_ancestors(elements: list[Element], indices: set[int]) -> set[int]:
    visited = set()
    for i in indices:
        while i and i not in visited:
            visited.add(i)
            i = elements[i].parent
    return visited


def _find_article_wrappers(
    elements: list[Element],
    runs: list[TextRun],
    boilerplate: set[int],
    scores: list[int],
) -> set[int]:
    """Elements that look like furniture but hold the article, such as a form around the page.

    They are looked for only if the page has neither a headline nor an article tag elsewhere.
    """
    nearest_boilerplate = _find_nearest_ancestors(elements, boilerplate)
    with_headline = {
        nearest_boilerplate[run.element] for run in runs if run.tag == "h1"
    }
    with_article = {
        nearest_boilerplate[run.element]
        for run in runs
        if scores[run.element] == _CERTAIN
    }
    if 0 in with_headline | with_article:
        return set()

    def is_wrapper_candidate(i: int) -> bool:
        tag, names, _ = elements[i]
        is_layout = tag == "div" and bool(names & _LAYOUT_WORDS)
        return tag == "form" or i in with_headline and (is_layout or i in with_article)

    word_counts = Counter()
    for run in runs:
        word_counts[nearest_boilerplate[run.element]] += (
            0 if run.tag in HEADING_TAGS else run.unlinked_words
        )
    candidates = sorted(filter(is_wrapper_candidate, with_headline | with_article))
    return _with_ancestors(
        elements, {max([0, *candidates], key=lambda i: word_counts[i])}
    )


def _find_secondary_articles(
    elements: list[Element], runs: list[TextRun], boilerplate: set[int]
) -> set[int]:
    """Find untitled articles (comments or teasers) when another has a headline and paragraphs."""
    articles = {i for i, element in enumerate(elements) if element.tag == "article"}
    if len(articles) < 2:
        return set()
    nearest_boilerplate = _find_nearest_ancestors(elements, boilerplate)
    nearest_article = _find_nearest_ancestors(elements, articles)

    def find_articles_with(tag: str) -> set[int]:
        return {
            nearest_article[run.element]
            for run in runs
            if run.tag == tag and not nearest_boilerplate[run.element]
        }

    titled = find_articles_with("h1") & articles
    return (
        articles - _with_ancestors(elements, titled)
        if titled & find_articles_with("p")
        else set()
    )


def _flag_closing_sections(
    elements: list[Element], runs: list[TextRun]
) -> Iterator[bool]:
    """Yield whether each run is a closing heading, such as "3 comments", or is in its section."""
    last_descendant = list(range(len(elements)))
    for i in range(len(elements) - 1, 0, -1):
        parent = elements[i].parent
        last_descendant[parent] = max(last_descendant[parent], last_descendant[i])
    section_heading = None
    for run in runs:
        element = elements[run.element]
        is_heading = run.tag in HEADING_TAGS
        if section_heading:
            is_next_section = (
                is_heading
                and element.parent == section_heading.parent
                and run.tag <= section_heading.tag
            )
            if (
                is_next_section
                or not section_heading.parent
                <= run.element
                <= last_descendant[section_heading.parent]
            ):
                section_heading = None
        if (
            not section_heading
            and is_heading
            and run.tag != "h1"
            and _CLOSING_HEADING_RE.fullmatch(run.text)
        ):
            section_heading = element
        yield section_heading is not None


def _find_runs_above_headline(
    elements: list[Element], runs: dict[int, TextRun], scores: list[int]
) -> set[int]:
    """Find the runs before the first `h1`'s parent, if they hold under half the non-link words."""
    headline = next((i for i, run in runs.items() if run.tag == "h1"), None)
    if headline is None:
        return set()
    headline_parent = elements[runs[headline].element].parent
    above_headline = {
        i
        for i, run in runs.items()
        if i < headline
        and run.element < headline_parent
        and scores[run.element] != _CERTAIN
    }
    total_words = sum(run.unlinked_words for run in runs.values())
    return (
        above_headline
        if 2 * sum(runs[i].unlinked_words for i in above_headline) < total_words
        else set()
    )


def _select_strongest_marker(runs: list[TextRun], scores: list[int]) -> int:
    """Return the page's highest marker score, ignoring one that covers only teaser-sized text."""
    words_by_score = Counter()
    for run in runs:
        words_by_score[scores[run.element]] += run.unlinked_words
    if words_by_score[_CERTAIN] > words_by_score[_LIKELY] / 5:
        return _CERTAIN
    return _LIKELY if words_by_score[_LIKELY] else _UNMARKED
