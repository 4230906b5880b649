"""Generate synthetic labelled pages in common layouts to train the default main text extractor.

Only the markup and block lengths matter, so the words are filler. For a site with an unusual
layout, a tree trained on a few of its own pages works better.
"""

import random
import re
from collections.abc import Iterator

# In the templates below, {5-20} is a placeholder for 5 to 20 filler words.
_HEADER_TEMPLATES = (
    "<nav><ul><li><a href=/>{1-2}</a><li><a href=/>{1-2}</a><li>{1-2}</ul></nav>",
    "<header><h1>{1-4}</h1><p>{3-12}</p></header>",
    "<ul><li><a href=/>{1-2}</a><li><a href=/>{1-3}</a><li><a href=/>{1-2}</a></ul>",
    "<div><a href=/>{1-2}</a> | <a href=/>{1-2}</a> | <a href=/>{1-2}</a></div>",
    "<div class=cookie-notice><p>{15-60} <a href=/>{1-3}</a></p></div>",
    "<div class=ad>{3-40}</div>",
    "<form><label>{1-4}</label><input><p>{4-25}</p></form>",
    "<div>{1-5}</div><div><a href=/>{1-3}</a></div>",
)
_FOOTER_TEMPLATES = (
    "<footer>{3-40}</footer>",
    "<div id=footer><p>{5-40}</p></div>",
    "<aside><h3>{1-3}</h3><p>{10-70}</p></aside>",
    "<section id=comments><h2>{1-2}</h2><article><p>{3-120}</p></article><p>{3-60}</p></section>",
    "<div><h3>{1-3}</h3><ul><li><a href=/>{3-12}</a><li><a href=/>{3-12}</a> {1-2}</ul></div>",
    "<p><a href=/>{1-2}</a> <a href=/>{1-2}</a></p><div>{3-10}</div>",
    "<div>{2-5} <a href=/>{2-3}</a> <a href=/>{2-3}</a></div>",
)
_CONTENT_TEMPLATES = (
    "<p>{20-200}</p>",
    "<p>{8-40}</p>",
    "<p>{1-8}</p>",
    "<p>{6-40} <a href=/>{1-4}</a> {4-40}</p>",
    "<h2>{1-8}</h2><p>{3-90}</p>",
    "<p>{10-40}</p><ul><li>{1-15}</li><li>{1-15}</li></ul><p>{10-60}</p>",
    "<blockquote>{5-50}</blockquote>",
    "<div>{20-150}</div>",
)
# Main text that is identifiable only by its position inside a marked-up article.
_MARKED_CONTENT_TEMPLATES = (
    "<p>{1-3} <a href=/>{2-6}</a> {1-3}</p>",
    "<div>{1-20}</div>",
    "<table><tr><td>{1-3}</td><td>{1-6}</td></tr></table>",
)
_INLINE_BOILERPLATE_TEMPLATES = (
    "<div class=advert>{3-40}</div>",
    "<aside><p>{5-50}</p></aside>",
    "<div><a href=/>{1-2}</a> <a href=/>{1-2}</a></div>",
)
# Boilerplate that is identifiable only by its position outside a marked-up article.
_UNMARKED_BOILERPLATE_TEMPLATES = (
    "<div>{5-60}</div>",
    "<div><h3>{1-4}</h3><p>{5-80}</p></div>",
)
# Boilerplate that is identifiable only by its position above the headline.
_UNMARKED_NOTICE_TEMPLATES = (
    "<div><p>{8-30} <a href=/>{1-2}</a></p></div>",
    "<div><h2>{1-4}</h2></div>",
)
_ARTICLE_TEMPLATES = (
    "<article>%s</article>",
    "<main>%s</main>",
    "<div class=post-content>%s</div>",
)

_PLACEHOLDER_RE = re.compile(r"\{(\d+)-(\d+)\}")
_LINK_TAG_RE = re.compile(r"</?a\b[^>]*>")
_TAG_RE = re.compile(r"<[^>]*>")


def generate_labelled_pages(
    num_pages: int = 240, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield the HTML and main text of `num_pages` pages, a third of them without article markup."""
    rng = random.Random(seed)

    def generate_filler(match: re.Match) -> str:
        num_words = rng.randint(int(match[1]), int(match[2]))
        return f"w{rng.getrandbits(40)}" + " word" * (num_words - 1)

    def sample_html(templates: tuple[str, ...], min_count: int, max_count: int) -> str:
        return _PLACEHOLDER_RE.sub(
            generate_filler,
            "".join(rng.choices(templates, k=rng.randint(min_count, max_count))),
        )

    for page_index in range(num_pages):
        has_article_markup = page_index % 3 > 0
        content_templates = (
            _CONTENT_TEMPLATES + _MARKED_CONTENT_TEMPLATES * has_article_markup
        )
        headline = sample_html(("<h1>{1-14}</h1>",), 0, 1)
        leading_content = headline + sample_html(content_templates, 1, 4)
        trailing_content = sample_html(content_templates, 0, 4)
        body = (
            leading_content
            + sample_html(_INLINE_BOILERPLATE_TEMPLATES, 0, 1)
            + trailing_content
        )
        html = (
            sample_html(_UNMARKED_NOTICE_TEMPLATES, 0, 1 if headline else 0)
            + sample_html(
                _HEADER_TEMPLATES
                + _UNMARKED_BOILERPLATE_TEMPLATES * has_article_markup,
                0,
                3,
            )
            + (
                rng.choice(_ARTICLE_TEMPLATES)
                if has_article_markup
                else "<div>%s</div>"
            )
            % body
            + sample_html(
                _FOOTER_TEMPLATES
                + _UNMARKED_BOILERPLATE_TEMPLATES * has_article_markup,
                0,
                3,
            )
        )
        yield html, "\n".join(
            filter(
                None,
                _TAG_RE.split(_LINK_TAG_RE.sub("", leading_content + trailing_content)),
            )
        )
