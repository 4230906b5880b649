"""Filter out documents with anomalous text statistics.

Two fixed rules reject very short and very repetitive texts. The rest are scored by an isolation
forest, with the anomaly threshold calibrated on labelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when, xxhash64

from policylens.llm.corpus import (
    doc_id,
    sample_by_hash,
    materialize,
    clean_text,
    working_tables,
)
from policylens.llm.isolation_forest import IsolationForest
from policylens.llm.tasks import map_text_chunks
from policylens.llm.text_statistics import (
    TextStatistics,
    compute_document_statistics,
    measure_batch,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rounding scores to four decimals limits the calibration aggregate to 10,001 rows.
_SCORE_DECIMALS = 4

# Minimum split sampling weight, even for a feature that does not separate good from bad.
_MIN_SPLIT_WEIGHT = 0.05


@dataclass(frozen=True)
class ForestSize:
    """Isolation forest size. Training samples at most `trees * tree_rows` documents."""

    trees: int = 100
    tree_rows: int = 256


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, size: ForestSize = ForestSize()
) -> DataFrame:
    """Return `doc_id`, `TextStatistics` fields, `base_failed`, `anomaly` and `kept` per input row.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. The forest is trained on the good
    documents, and splits most often on the features in which the bad ones differ. A document is
    kept if it passes the fixed rules and its anomaly score does not exceed the threshold. The
    threshold minimizes misclassifications over all labelled documents; ties go to the highest.

    Null and empty texts have no words and fail. Duplicate rows get the same result, and rows with
    a null doc_id are evaluated normally. Null labels are ignored, and a doc_id with both labels
    counts as good. Without at least two good labels and one bad, only the fixed rules apply. Other
    columns are ignored.
    """
    statistics = materialize(compute_document_statistics(docs))
    forest, threshold = _fit_anomaly_model(statistics, labels, size)
    scored = statistics.withColumns(
        {
            "base_failed": _fails_fixed_rules(statistics),
            "anomaly": _anomaly_score_column(forest),
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") <= threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, size: ForestSize = ForestSize()
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all their columns.

    Text statistics are recomputed in the filter to avoid shuffling the corpus.
    """
    with working_tables(docs.sparkSession) as materialize_fn:
        forest, threshold = _fit_anomaly_model(
            materialize_fn(compute_document_statistics(docs)), labels, size
        )

    def passes_quality_checks(texts: list[str]) -> np.ndarray:
        counts = measure_batch(texts)
        return ~_fails_fixed_rules(counts) & (
            _compute_anomaly_scores(forest, counts) <= threshold
        )

    return docs.filter(map_text_chunks(passes_quality_checks, "boolean", clean_text()))


def _fails_fixed_rules(counts: TextStatistics | DataFrame) -> np.ndarray | Column:
    too_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | too_repetitive


def _compute_ratio_features(counts: TextStatistics) -> np.ndarray:
    """Build features from ratios only, so that length alone does not make a document anomalous."""
    ratios = [
        (counts.word_chars, counts.n_words),
        (counts.n_symbols, counts.n_words),
        (counts.n_punctuation, counts.word_chars),
        (counts.n_upper, counts.n_upper + counts.n_lower),
        (counts.n_dup_lines, counts.n_lines),
        (counts.n_repeat_words, counts.n_words),
    ]
    return np.column_stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in ratios]
    )


def _compute_anomaly_scores(
    forest: IsolationForest, counts: TextStatistics
) -> np.ndarray:
    return forest.scores(_compute_ratio_features(counts)).round(_SCORE_DECIMALS)


def _anomaly_score_column(forest: IsolationForest) -> Column:
    def score_batch(*counts: pa.Array) -> pa.Array:
        return pa.array(
            _compute_anomaly_scores(
                forest, TextStatistics(*(column.to_numpy() for column in counts))
            )
        )

    return arrow_udf(score_batch, "double")(*TextStatistics._fields)


def _fit_anomaly_model(statistics: DataFrame, labels: DataFrame, size: ForestSize):
    """Fit the forest and its threshold on the labelled documents that pass the fixed rules."""
    doc_labels = labels.groupBy(doc_id()).agg(
        (F.max(col("quality").cast("int")) > 0).alias("good")
    )
    labelled = statistics.filter(~_fails_fixed_rules(statistics)).join(
        doc_labels.dropna(), "doc_id"
    )

    def sample_features(is_good: bool) -> np.ndarray:
        class_rows = labelled.filter(col("good") == is_good)
        row_hash = xxhash64(*statistics.columns)
        sampled = sample_by_hash(class_rows, row_hash, size.trees * size.tree_rows)
        table = (
            sampled.select(row_hash.alias("draw"), *TextStatistics._fields)
            .distinct()
            .toArrow()
        )
        counts = table.sort_by("draw").drop_columns("draw")
        return _compute_ratio_features(
            TextStatistics(*(column.to_numpy() for column in counts))
        )

    good_features = sample_features(True)
    bad_features = sample_features(False)
    forest = IsolationForest.grow(
        good_features,
        _compute_split_weights(good_features, bad_features),
        size.trees,
        size.tree_rows,
    )
    if not forest.trees:
        return forest, 1.0
    net_errors = F.sum(when(col("good"), -1).otherwise(1))
    errors_by_score = labelled.groupBy(
        _anomaly_score_column(forest).alias("anomaly")
    ).agg(net_errors)
    return forest, _find_best_threshold(*np.array(sorted(errors_by_score.collect())).T)


def _compute_split_weights(
    good_features: np.ndarray, bad_features: np.ndarray
) -> np.ndarray:
    """Weight each feature by the share of bad documents outside the central 99% of good ones."""
    if not len(good_features) or not len(bad_features):
        return np.ones(good_features.shape[1])
    low, high = np.quantile(good_features, [0.005, 0.995], axis=0)
    return np.maximum(
        ((bad_features < low) | (bad_features > high)).mean(axis=0), _MIN_SPLIT_WEIGHT
    )


def _find_best_threshold(scores: np.ndarray, net_errors: np.ndarray) -> float:
    """Return the midpoint between ascending scores that minimizes the cumulative net errors."""
    errors = np.append(0, np.cumsum(net_errors))
    n_accepted = np.flatnonzero(errors == errors.min())[-1]
    return (
        1.0
        if n_accepted == len(scores)
        else float(np.append(0, scores)[n_accepted] + scores[n_accepted]) / 2
    )
