"""Extract the main text of web pages by classifying each block with a decision tree."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from policylens.llm.corpus import sample_by_hash, clean_text
from policylens.llm.decision_tree import Tree, fit_tree, predict
from policylens.llm.html_blocks import FEATURES, extract_text_blocks
from policylens.llm.page_layouts import generate_labelled_pages
from policylens.llm.tasks import map_text_chunks

SAMPLE_PAGES = 1000

_MAX_TREE_DEPTH = 10
_MIN_LEAF_BLOCKS = 3


def extract_main_text(pages_df: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Replace the `html` column with `text`, which holds the article's blocks, one per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.
    If no `tree` from `train_block_classifier` is given, one is trained on the built-in layouts.

    A page that is null, empty or has no article yields an empty string, and malformed markup is
    parsed leniently. Each row is processed independently and in full. Other columns are passed
    through; an existing `text` column is overwritten.
    """
    tree = _fit_classifier(generate_labelled_pages()) if tree is None else tree

    def extract_page_text(html: str) -> str:
        return "\n".join(
            text
            for text, *features in extract_text_blocks(html)
            if predict(tree, features)
        )

    text_col = map_text_chunks(
        lambda chunk: list(map(extract_page_text, chunk)), "string", clean_text("html")
    )
    return pages_df.withColumn("text", text_col).drop("html")


def train_block_classifier(
    labelled_df: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> Tree:
    """Train a block classifier on at most `sample_pages` pages with `html` and its main `text`.

    A block is labelled as main text if it matches a line of `text`.
    """
    pages_df = labelled_df.select(
        clean_text("html").alias("html"), clean_text().alias("text")
    )
    sample_df = sample_by_hash(
        pages_df, xxhash64("html", "text"), sample_pages
    ).distinct()
    return _fit_classifier(sorted(sample_df.collect()))


def _fit_classifier(pages: Iterable[tuple[str, str]]) -> Tree:
    feature_rows, labels = [], []
    for html, main_text in pages:
        main_lines = set(main_text.split("\n"))
        for text, *features in extract_text_blocks(html):
            feature_rows.append(features)
            labels.append(text in main_lines)
    feature_matrix = np.array(feature_rows, float).reshape(-1, len(FEATURES))
    return fit_tree(
        feature_matrix, np.array(labels, bool), _MAX_TREE_DEPTH, _MIN_LEAF_BLOCKS
    )
