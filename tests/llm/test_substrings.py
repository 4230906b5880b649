import random
import re
from collections import defaultdict

import numpy as np
import pytest

from policylens.llm.queries import substring_dedup
from policylens.llm.substrings import remove_repeated_substrings
from policylens.llm.suffix_tree import PrefixPlan, count_prefixes, find_deep_nodes
from policylens.llm.words import hash_words
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import frame, to_sorted_tuples, generate_prose


def deduplicate_by_brute_force(rows, window):
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    doc_ids_by_ngram = defaultdict(list)
    for doc_id, words in tokenized_docs:
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            doc_ids_by_ngram[tuple(words[i : i + window])].append(doc_id)
    min_doc_ids = {ngram: min(ids) for ngram, ids in doc_ids_by_ngram.items()}
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        duplicate_starts = (
            i for i in starts if min_doc_ids[tuple(words[i : i + window])] < doc_id
        )
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, deduplicated_text, len(words), len(removed_positions)


def assert_equals_brute_force(docs, rows, window=13, **options):
    actual_df = remove_repeated_substrings(docs, window, **options).drop("repeats")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        deduplicate_by_brute_force(rows, window)
    )


def test_report_matches_reference_sql(spark, medium_dir):
    expected = corpora.run_reference_sql(medium_dir, "substring_dedup")
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(substring_dedup(spark, medium_dir), expected)


@pytest.mark.parametrize("window", [1, 6, 13])
def test_matches_brute_force_with_small_groups_and_skewed_data(spark, window):
    rng = random.Random(window)
    common_passage = generate_prose(0, 30)
    rows = [
        (
            doc_id,
            " ".join(
                rng.choices("ab", k=rng.randrange(60)) + [common_passage] * (doc_id % 2)
            ),
        )
        for doc_id in rng.sample(range(-200, 200), 300)
    ]
    assert_equals_brute_force(
        frame(spark, rows).repartition(5), rows, window, group_bytes=2000
    )


def test_handles_edge_case_rows(spark):
    rows = corpora.make_edge_case_rows() + [
        (30, generate_prose(1, 70_000)),
        (-5, generate_prose(3, 40)),
        (31, "x" * 20_000),
    ]
    assert_equals_brute_force(
        corpora.with_conflicting_columns(frame(spark, rows)), rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_corpus_with_no_full_window(spark, rows):
    assert_equals_brute_force(frame(spark, rows), rows)


def test_overlapping_repeats_are_merged_into_one_span(spark):
    rows = [(1, "a b c d"), (2, "c d e"), (3, "x a b c d e y a b c z a b")]
    last_doc = (
        remove_repeated_substrings(frame(spark, rows), 3).filter("doc_id = 3").first()
    )
    assert (last_doc.text, list(map(tuple, last_doc.repeats))) == (
        "x y z a b",
        [(1, 6), (7, 10)],
    )


def test_deep_nodes_group_identical_suffixes():
    suffixes = np.random.default_rng(0).choice([0, 2**30], (3000, 11))
    leaves, node_offsets = find_deep_nodes(suffixes)
    rows_by_suffix = defaultdict(set)
    for row, suffix in enumerate(suffixes):
        rows_by_suffix[suffix.tobytes()].add(row)
    nodes = {frozenset(node.tolist()) for node in np.split(leaves, node_offsets[1:])}
    assert nodes == {
        frozenset(rows) for rows in rows_by_suffix.values() if len(rows) > 1
    }


def test_only_frequent_prefixes_are_extended():
    word_hashes = hash_words(
        (" ".join(f"the w{n}" for n in range(500)) + " rare a rare b c").encode()
    )
    starts = np.arange(len(word_hashes) - 2)
    plan = PrefixPlan(count_prefixes(word_hashes, starts, 3, 2**16) > 10)
    subtree_ids, unsplit = plan.subtrees(word_hashes, starts)
    assert (
        len(set(subtree_ids[:1000:2])) == 500 and subtree_ids[1000] == subtree_ids[1002]
    )
    assert not len(unsplit)
