"""Parse possibly malformed HTML into block-level elements and their text runs."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements; any other element starts and ends a block.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd "
    "label mark math nobr noscript picture q rp rt ruby s samp script select small source span "
    "strike strong style sub sup svg time tt u var wbr".split()
)
# Elements without an end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never prose on the page.
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Elements whose classes describe the whole page.
_PAGE_LEVEL_TAGS = {"html", "head", "body", "main"}

# Words in a class or id that mark an advert, even on inline elements.
ADVERT_WORDS = set(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts anzeige publicidad "
    "publicite werbung".split()
)

_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as `has-sidebar` or `comments-open` describe a state, not the element.
_MODIFIER_CLASS_RE = re.compile(
    r"(?:^|[-_])(?:has|with|no|tag|category)[-_]|[-_](?:open|closed)$"
)

Attributes = dict[str, str | None]


class Element(NamedTuple):
    """A block-level element; `names` holds the words in its class, id and role attributes."""

    tag: str
    names: set[str]
    parent: int


class TextRun(NamedTuple):
    """The text between two block boundaries, with the index and tag of its element."""

    text: str
    words: int
    link_density: float
    element: int
    tag: str

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


def parse_page(html: str) -> tuple[list[Element], list[TextRun]]:
    """Return a page's elements and text runs in document order. Element 0 is a synthetic root.

    Entities are decoded and whitespace is collapsed. As in a browser, an unterminated comment or
    tag at the end of the page is not treated as text, and a marked section is parsed as a comment.
    """
    parser = _PageParser()
    # close() would emit unterminated markup as text; a trailing space flushes everything else.
    parser.feed(html.replace("<![", "<! [") + " ")
    parser.end_run()
    return parser.elements, parser.runs


def _extract_name_words(attributes: Attributes) -> set[str]:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    element_names = (name for name in names if not _MODIFIER_CLASS_RE.search(name))
    return {
        word.lower() for name in element_names for word in _NAME_WORD_RE.findall(name)
    }


def _is_hidden(attributes: Attributes) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
    )


class _OpenTag(NamedTuple):
    """An open tag, its own or enclosing block element, and whether its text is hidden or linked."""

    tag: str = ""
    element: int = 0
    unseen: bool = False
    link: bool = False


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", set(), 0)]
        self.runs: list[TextRun] = []
        self._open = [_OpenTag()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked_words = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in _INLINE_TAGS:
            self.end_run()
            if self._block == "p":
                self.handle_endtag("p")
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while self._open[-1].tag in tags_to_close or self._block in tags_to_close:
            self._open_tags[self._open.pop().tag] -= 1
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_run()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._open[-1].tag not in _INLINE_TAGS:
                self.end_run()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked_words += len(data.split()) if self._open[-1].link else 0

    def end_run(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = round(min(self._linked_words / len(words), 1.0), 2)
            element_index = self._open[-1].element
            self.runs.append(
                TextRun(
                    " ".join(words),
                    len(words),
                    link_density,
                    element_index,
                    self._block,
                )
            )
        self._pieces, self._linked_words = [], 0

    @property
    def _block(self) -> str:
        return self.elements[self._open[-1].element].tag

    def _enter(self, tag: str, attributes: Attributes) -> None:
        _, element_index, skip_text, in_link = self._open[-1]
        use_attributes = bool(attributes) and tag not in _PAGE_LEVEL_TAGS
        names = _extract_name_words(attributes) if use_attributes else set()
        skip_text = (
            skip_text
            or tag in _NON_CONTENT_TAGS
            or use_attributes
            and _is_hidden(attributes)
        )
        if tag in _INLINE_TAGS:
            skip_text = skip_text or bool(names & ADVERT_WORDS)
        else:
            self.elements.append(Element(tag, names, element_index))
            element_index = len(self.elements) - 1
        self._open.append(
            _OpenTag(
                tag,
                element_index,
                skip_text,
                in_link or tag == "a" and "href" in attributes,
            )
        )
        self._open_tags[tag] += 1
