import random
import re
from itertools import combinations

import numpy as np
import pytest

from policylens.llm.corpus import working_tables
from policylens.llm.group_links import find_connected_components
from policylens.llm.minhash import MinHasher, SignatureMatcher
from policylens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from policylens.llm.queries import near_duplicates
from policylens.llm.rare_shingles import bucket_by_rare_shingles
from tests.llm import corpora
from tests.llm.corpora import frame, to_sorted_tuples, generate_prose


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def cluster_by_brute_force(rows, shingle_size, threshold_pct):
    def get_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {" ".join(words[start : start + shingle_size]) for start in starts}

    def is_similar(a, b):
        if not a or 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)):
            return False
        return 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b))

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    roots = find_component_roots(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return to_sorted_tuples(
        (i, len(shingles[i]), roots[i], roots[i] == i) for i in shingles
    )


def test_report_matches_brute_force(spark, medium_dir):
    expected = cluster_by_brute_force(corpora.read_sample_rows(medium_dir), 3, 85)
    assert to_sorted_tuples(near_duplicates(spark, medium_dir)) == expected


def test_block_splitting_preserves_clusters_near_threshold(spark):
    rng = random.Random(0)
    texts = [generate_prose(seed, 120).split() for seed in range(2)]
    for edit in range(90):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"edit{edit}"
        texts.append(words)
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    expected = cluster_by_brute_force(rows, 5, 80)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 60
    assert (
        to_sorted_tuples(
            find_near_duplicate_groups(frame(spark, rows), block_bytes=10_000)
        )
        == expected
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def make_text(n_shingles, prefix):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 2))

    texts = [
        make_text(20, "a"),
        make_text(17, "a"),
        make_text(19, "b"),
        make_text(16, "b"),
    ]
    texts += ["Ab c", "aB\tc", "ab", "É", "é", "", "", None, "x x x", "x " * 9]
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(frame(spark, rows), 3, 0.85)
    assert to_sorted_tuples(groups_df) == cluster_by_brute_force(rows, 3, 85)
    assert {row.doc_id for row in groups_df.collect() if not row.kept} == {1, 5, 13}


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    rows = corpora.make_edge_case_rows() + [
        (30, generate_prose(1, 69_000)),
        (31, generate_prose(2, 80)),
    ]
    docs = corpora.with_conflicting_columns(frame(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    actual = to_sorted_tuples(deduplicated_df)
    assert deduplicated_df.columns == docs.columns
    assert set(actual) <= {(*row, *corpora.CONFLICTING_COLUMNS) for row in rows}
    expected_ids = [*range(8), 20, 21, None, None, -(2**63), 2**63 - 1]
    assert to_sorted_tuples(row[:1] for row in actual) == to_sorted_tuples(
        zip(expected_ids)
    )


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(frame(spark, [])).collect() == []


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    hasher = MinHasher(1, 0.8, 192, 1e-6)

    def is_candidate_pair(seed, n_shared):
        texts = [
            " ".join(f"{seed}-{n}" for n in range(size)) for size in (100, n_shared)
        ]
        _, signatures, bands = zip(*map(hasher.sketch, texts))
        matches = SignatureMatcher(hasher, signatures)(0, np.array([1]))
        return (bands[0] == bands[1]).any() and len(matches)

    assert all(is_candidate_pair(seed, 80) for seed in range(2000))
    assert not any(is_candidate_pair(seed, 40) for seed in range(500))


def test_rejects_unachievable_false_negative_rate():
    with pytest.raises(ValueError, match="more hashes"):
        MinHasher(5, 0.1, 32, 1e-9)


def run_blockwise_linking(spark, group_size, block_size, edges, finish_crowds=True):
    """Cluster one group and return its component roots, comparison count and unresolved row count."""
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(names):
        def match(index, candidates):
            comparisons.add(len(candidates))
            return candidates[
                [tuple(sorted((names[index], names[i]))) in edges for i in candidates]
            ]

        return match

    members = spark.range(group_size).selectExpr(
        "7L AS group", "id AS doc_id", "1 AS weight"
    )
    details = members.selectExpr("doc_id", "doc_id AS name")
    with working_tables(spark) as materialize:
        roots, unresolved_df = find_connected_components(
            members, details, make_matcher, block_size, materialize, finish_crowds
        )
        return dict(roots.collect()), comparisons.value, unresolved_df.count()


def test_finds_cross_block_edges(spark):
    edges = {(n, n + 37) for n in range(1, 60, 3)} | {(n, n + 1) for n in range(70, 99)}
    roots, *_ = run_blockwise_linking(spark, 100, 8, edges)
    assert roots == {
        n: root
        for n, root in find_component_roots(range(100), edges).items()
        if n != root
    }


def test_star_graph_is_clustered_without_all_pairs_comparison(spark):
    edges = {(n, 1999) for n in range(1999)}
    roots, n_comparisons, _ = run_blockwise_linking(spark, 2000, 20, edges)
    assert roots == dict.fromkeys(range(1, 2000), 0)
    assert n_comparisons < 100 * 2000


def test_oversized_group_is_deferred_without_all_pairs_comparison(spark):
    roots, n_comparisons, n_unresolved = run_blockwise_linking(
        spark, 2000, 20, set(), finish_crowds=False
    )
    assert (roots, n_unresolved) == ({}, 2000)
    assert n_comparisons < 100 * 2000


def test_finds_near_duplicates_among_pages_sharing_a_template(spark):
    rng = random.Random(1)
    template = generate_prose(0, 150)
    pages = [
        f"{template} {generate_prose(seed, rng.randint(15, 60))}"
        for seed in range(1, 120)
    ]
    pages += [
        f"{page} {generate_prose(n, rng.randint(1, 60))}"
        for n, page in enumerate(pages[:60], 200)
    ]
    rows = list(zip(rng.sample(range(1000), len(pages)), pages))
    expected = cluster_by_brute_force(rows, 5, 80)
    assert 90 < sum(is_kept for *_, is_kept in expected) < 150
    assert (
        to_sorted_tuples(
            find_near_duplicate_groups(frame(spark, rows), block_bytes=10_000)
        )
        == expected
    )


def get_prefix_filter_candidates(spark, shingle_sets):
    rows = [
        (doc_id, len(words), " ".join(map(str, words)))
        for doc_id, words in enumerate(shingle_sets)
    ]
    docs = frame(spark, rows, "doc_id long, n_shingles long, text string")
    with working_tables(spark) as materialize:
        buckets = bucket_by_rare_shingles(
            docs, MinHasher(1, 0.8, 192, 1e-6), materialize
        )
        groups = buckets.groupBy("group").agg({"doc_id": "collect_list"}).collect()
    return {pair for _, members in groups for pair in combinations(sorted(members), 2)}


def test_pairs_at_or_above_threshold_share_a_rare_shingle(spark):
    rng = random.Random(2)
    shingle_sets = [set(rng.sample(range(16), rng.randint(1, 15))) for _ in range(300)]
    shingle_sets += [set(range(100, 120)), set(range(100, 116))]
    similar_pairs = {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    }
    assert (
        (300, 301) in similar_pairs <= get_prefix_filter_candidates(spark, shingle_sets)
    )


def test_shared_template_just_below_threshold_yields_no_candidates(spark):
    pages = [{*range(100), *range(100 * n, 100 * n + 13)} for n in range(1, 200)]
    near_duplicate = pages[0] | {-1}
    fragment = set(range(30))
    assert get_prefix_filter_candidates(spark, [*pages, near_duplicate, fragment]) == {
        (0, 199)
    }
