import re
from collections import Counter

import numpy as np
import pytest

from policylens.llm.corpus import read_table
from policylens.llm.isolation_forest import IsolationForest
from policylens.llm.quality_rules import drop_low_quality, evaluate_quality
from policylens.llm.queries import quality_scores, quality_verdicts
from policylens.llm.weak_labels import LabelModel, train_quality_classifier
from tests.compare import index_by_key
from tests.llm import corpora
from tests.llm.corpora import frame, to_sorted_tuples, generate_prose

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_low_quality_text(seed):
    """Generate synthetic text with a high symbol-to-word ratio."""
    return generate_prose(seed, 100).replace(" ", "### ")


def test_report_matches_reference_metrics(spark, medium_dir):
    expected = [
        (i, *compute_expected_metrics(text))
        for i, text in corpora.read_sample_rows(medium_dir)
    ]
    report = quality_verdicts(spark, medium_dir)
    assert to_sorted_tuples(report.select("doc_id", *BASE_COLUMNS)) == to_sorted_tuples(
        expected
    )
    assert report.filter("kept AND base_failed").isEmpty()


def test_threshold_generalizes_to_holdout_labels(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(docs, labels.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    holdout_df = quality_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        holdout_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_handles_edge_case_rows_and_labels(spark):
    rows = corpora.make_edge_case_rows() + [(40, "a\n \na\r\n \na\na b c a b c d")]
    rows += [
        (n, make_low_quality_text(n) if n % 5 == 0 else generate_prose(n, 60 + n % 40))
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(100, 250)] + [
        (101, 0),
        (None, 1),
        (20, None),
    ]
    docs = corpora.with_conflicting_columns(frame(spark, rows))
    labels = frame(spark, labels, LABELS_SCHEMA)

    def is_high_quality(text):
        return not compute_expected_metrics(text)[-1] and "###" not in text

    expected = [
        (doc_id, *compute_expected_metrics(text), is_high_quality(text))
        for doc_id, text in rows
    ]
    quality_df = evaluate_quality(docs, labels).select("doc_id", *BASE_COLUMNS, "kept")
    assert to_sorted_tuples(quality_df) == to_sorted_tuples(expected)
    high_quality_rows = [
        (*row, *corpora.CONFLICTING_COLUMNS) for row in rows if is_high_quality(row[1])
    ]
    assert to_sorted_tuples(drop_low_quality(docs, labels)) == to_sorted_tuples(
        high_quality_rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_only_base_rules_apply_without_both_label_classes(spark, labels):
    docs = frame(
        spark,
        enumerate(
            [
                generate_prose(1, 50),
                generate_prose(2, 70),
                make_low_quality_text(3),
                generate_prose(4, 49),
            ],
            1,
        ),
    )
    filtered_df = drop_low_quality(docs, frame(spark, labels, LABELS_SCHEMA))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 3]


def test_evaluation_and_scoring_handle_empty_corpus(spark):
    docs = frame(spark, [])
    assert evaluate_quality(docs, frame(spark, [(1, 1)], LABELS_SCHEMA)).collect() == []
    assert train_quality_classifier(docs).score(docs).collect() == []


def test_anomaly_scores_increase_with_distance_from_training_data():
    samples = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest.grow(samples, np.ones(3), 50, 256)
    centre_score, edge_score, outlier_score, extreme_score = forest.scores(
        np.outer([0, 2, 5, 50.0], np.ones(3))
    )
    assert centre_score < 0.5 < edge_score < outlier_score < extreme_score < 1


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    true_labels = rng.random(50_000) < 0.7
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    votes = np.where(is_correct == true_labels[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == true_labels)
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > majority_vote_accuracy + 0.03
    )


def test_classifier_agrees_with_unseen_labels(spark, medium_dir):
    scores = index_by_key(quality_scores(spark, medium_dir), "doc_id")
    labels = corpora.read_sample_rows(medium_dir, "labels", "doc_id", "quality")
    pass_rates = [
        np.mean([scores[i]["kept"] for i, label in labels if label == label_class])
        for label_class in (0, 1)
    ]
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_classifier_scores_edge_case_rows_independently_of_partitioning(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 5 == 0 else generate_prose(n, 100))
        for n in range(100, 300)
    ]
    docs = corpora.with_conflicting_columns(
        frame(spark, rows + corpora.make_edge_case_rows())
    )
    scores, repartitioned_scores = (
        to_sorted_tuples(train_quality_classifier(train_df, sample_rows=80).score(docs))
        for train_df in (docs, docs.repartition(3))
    )
    assert scores == repartitioned_scores and len(scores) == docs.count()
    assert [row for row in scores if row[0] in (0, 1, 2)] == [
        (n, 0.0, False) for n in range(3)
    ]
    assert all(
        is_kept == (n % 5 > 0) for n, _, is_kept in scores if n in range(100, 300)
    )
