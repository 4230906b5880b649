"""Per-section and per-field token counts that sum to the document's total.

Encoding each section separately would miscount, because tokens can cross section boundaries.
Instead, the document is encoded once and its tokens are joined to its sections by character span.
A token that crosses a boundary is allocated to exactly one section, by one of these rules:

- `majority`: the section containing most of its characters, with ties going to the earliest;
- `first` or `last`: the section containing its first or last character.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, length, lit

from policylens.llm.corpus import doc_id, select_id_and_text, clean_text
from policylens.llm.tasks import cache_per_worker, iter_text_chunks
from policylens.llm.tokenizing import (
    WordCache,
    load_tokenizer,
    read_tokenizer_json,
    make_word_splitter,
)
from policylens.llm.words import enumerate_runs, is_run_start

ALLOCATION_RULES = ("majority", "first", "last")

SENTENCE_END_PATTERN = r"[.!?]\s+|\n\s*"

_SCHEMA = (
    "doc_id long, section long, start long, end long, n_tokens long, n_crossing long"
)


def count_by_section(
    docs: DataFrame,
    tokenizer_path: str,
    boundary: str = SENTENCE_END_PATTERN,
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per section, where each match of the regex `boundary` ends a section.

    Returns one row per section: `doc_id`, `section` (zero-based), `start` and `end` (code points,
    end exclusive), `n_tokens`, and `n_crossing` (how many of those tokens overlap another section).

    A null or empty text has one empty section. Each row is counted independently and in full,
    regardless of its doc_id. Other columns are ignored.
    """
    find_boundaries = re.compile(boundary).finditer

    def get_section_ends(chunk: pa.RecordBatch) -> list[list[int]]:
        return [
            sorted({match.end() for match in find_boundaries(text)} - {0} | {len(text)})
            for text in chunk["text"].to_pylist()
        ]

    return _count_section_tokens(
        select_id_and_text(docs), get_section_ends, tokenizer_path, rule
    )


def count_by_field(
    docs: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Concatenate the named columns with `separator` and count tokens, with one row per `field`.

    A separator belongs to the preceding field, and a null field is treated as empty. See
    `count_by_section` for the other output columns and edge cases.
    """
    field_texts = [concat(clean_text(name), lit(separator)) for name in fields[:-1]]
    field_texts.append(clean_text(fields[-1]))
    ends = array(*accumulate(map(length, field_texts)))
    concatenated = docs.select(
        doc_id(), concat(*field_texts).alias("text"), ends.alias("ends")
    )
    counts = _count_section_tokens(
        concatenated, lambda chunk: chunk["ends"].to_pylist(), tokenizer_path, rule
    )
    field_counts = counts.withColumn("section", lit(list(fields))[col("section")])
    return field_counts.withColumnRenamed("section", "field")


def _count_section_tokens(
    docs: DataFrame,
    get_section_ends: Callable[[pa.RecordBatch], list[list[int]]],
    tokenizer_path: str,
    rule: str,
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}.")
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    get_span_finder = cache_per_worker(
        docs.sparkSession, lambda: _make_span_finder(tokenizer_json)
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ends_by_row = get_section_ends(chunk)
            row_indices, section_indices = enumerate_runs(
                np.array([len(row_ends) for row_ends in ends_by_row])
            )
            ends = np.fromiter(chain.from_iterable(ends_by_row), np.int64)
            starts = np.where(section_indices == 0, 0, np.roll(ends, 1))
            token_starts, token_ends = get_span_finder()(chunk["text"].to_pylist())
            token_sections, crossing_indices = _allocate_tokens_to_sections(
                token_starts, token_ends, np.cumsum(ends - starts), rule
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "section": section_indices,
                    "start": starts,
                    "end": ends,
                    "n_tokens": np.bincount(token_sections, minlength=len(ends)),
                    "n_crossing": np.bincount(
                        token_sections[crossing_indices], minlength=len(ends)
                    ),
                }
            )

    return docs.mapInArrow(count_tokens, _SCHEMA)


def _make_span_finder(
    tokenizer_json: str,
) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to token start and end offsets in their concatenation."""
    tokenizer = load_tokenizer(tokenizer_json)
    split_words = make_word_splitter(tokenizer, keep_spaces=True)
    cache = WordCache(
        lambda word: chain(*tokenizer.encode(word, add_special_tokens=False).offsets)
    )

    def find_token_spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = list(chain.from_iterable(split_words(text.encode()) for text in texts))
        offsets, counts = cache.look_up(words)
        lengths = np.fromiter(map(len, map(bytes.decode, words)), np.int64, len(words))
        word_starts = np.repeat(np.cumsum(lengths) - lengths, counts // 2)
        return word_starts + offsets[::2], word_starts + offsets[1::2]

    return find_token_spans


def _allocate_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Range-join token spans to contiguous sections.

    Returns each token's section and the indices of the tokens that cross a section boundary.
    """
    last_sections = np.searchsorted(section_ends, token_ends - 1, "right")
    first_sections = np.minimum(
        np.searchsorted(section_ends, token_starts, "right"), last_sections
    )
    crossing_indices = np.flatnonzero(first_sections != last_sections)
    token_sections = last_sections if rule == "last" else first_sections
    if rule == "majority":
        run_ids, run_offsets = enumerate_runs(
            last_sections[crossing_indices] - first_sections[crossing_indices] + 1
        )
        token_indices = crossing_indices[run_ids]
        candidate_sections = first_sections[token_indices] + run_offsets
        section_starts = np.append(0, section_ends)[candidate_sections]
        overlap_ends = np.minimum(
            token_ends[token_indices], section_ends[candidate_sections]
        )
        overlaps = overlap_ends - np.maximum(
            token_starts[token_indices], section_starts
        )
        token_sections[crossing_indices] = candidate_sections[
            np.lexsort((-overlaps, run_ids))
        ][is_run_start(run_ids)]
    return token_sections, crossing_indices
