"""Text statistics used by quality rules and heuristic labellers."""

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from policylens.llm.corpus import doc_id, clean_text
from policylens.llm.tasks import map_text_chunks
from policylens.llm.words import assign_ngram_ids, assign_word_ids

_REPEAT_WINDOW = 3

# ASCII character classes used for the character counts: whitespace, symbols, uppercase, lowercase
# and punctuation.
_CHAR_CLASSES = (
    string.whitespace,
    "#*$%&|<>",
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.punctuation,
)
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in char_class for byte in range(256)] for char_class in _CHAR_CLASSES],
    int,
)


class TextStatistics(NamedTuple):
    """Counts for a single text, or for a batch of texts with one array per field."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_upper: int
    n_lower: int
    n_punctuation: int


def measure(text: str) -> TextStatistics:
    """Compute statistics over the full text.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. A word counts as
    repeated if it is part of a word trigram that occurs more than once in the text.
    """
    data = text.encode()
    (word_ids,) = assign_word_ids([data])
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n_whitespace, n_symbols, n_upper, n_lower, n_punctuation = (
        _CHAR_CLASS_MASKS @ byte_counts
    ).tolist()
    return TextStatistics(
        n_words=len(word_ids),
        word_chars=len(text) - n_whitespace,
        n_symbols=n_symbols,
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(word_ids),
        n_lines=len(lines),
        n_upper=n_upper,
        n_lower=n_lower,
        n_punctuation=n_punctuation,
    )


def measure_batch(texts: list[str]) -> TextStatistics:
    return TextStatistics(*np.array(list(map(measure, texts)), np.int64).T)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `TextStatistics` fields for each input row."""
    schema = ", ".join(f"{name} long" for name in TextStatistics._fields)
    counts = map_text_chunks(
        lambda texts: list(map(measure, texts)), schema, clean_text()
    )
    return docs.select(doc_id(), counts.alias("counts")).select("doc_id", "counts.*")


def _count_repeated_words(word_ids: np.ndarray) -> int:
    ngram_ids = assign_ngram_ids(word_ids, _REPEAT_WINDOW)
    order = np.argsort(ngram_ids)
    sorted_ids = ngram_ids[order]
    is_duplicate = sorted_ids[1:] == sorted_ids[:-1]
    starts = np.concatenate([order[1:][is_duplicate], order[:-1][is_duplicate]])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return int(np.count_nonzero(is_repeated))
