"""Split a web page into flat text blocks with features for classification.

Word counts and link densities follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate
Detection using Shallow Text Features" (2010). These can't distinguish a short paragraph from an
advert, or an article from a reader's comment, so blocks also have features from surrounding markup.
"""

from typing import NamedTuple

from policylens.llm.html_markup import parse_page
from policylens.llm.page_regions import HEADING_TAGS, classify_regions

_PARAGRAPH_TAGS = {"p", "pre", "blockquote"}


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_heading: bool
    is_paragraph: bool
    in_furniture: bool
    above_headline: bool
    in_article: bool
    page_has_article: bool


FEATURES = Block._fields[1:]


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed."""
    elements, runs = parse_page(html)
    shallow_features = [
        (0, 0.0),
        *((run.words, run.link_density) for run in runs),
        (0, 0.0),
    ]
    windows = zip(shallow_features, shallow_features[1:], shallow_features[2:])
    return [
        Block(
            run.text,
            *current,
            *previous,
            *following,
            run.tag in HEADING_TAGS,
            run.tag in _PARAGRAPH_TAGS,
            *region
        )
        for run, (previous, current, following), region in zip(
            runs, windows, classify_regions(elements, runs)
        )
    ]
