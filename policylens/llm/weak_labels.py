"""A weakly supervised document quality classifier.

Heuristic labeling functions vote on each document or abstain. Expectation-maximization (EM)
estimates their accuracies from their agreements and disagreements, as in Dawid and Skene (1979).
The posteriors then train a linear classifier on hashed features, which generalizes beyond the rules.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from policylens.llm.corpus import doc_id, select_id_and_text, sample_by_hash, clean_text
from policylens.llm.tasks import map_text_chunks
from policylens.llm.text_statistics import TextStatistics, measure_batch

# Maps the statistics of a batch of texts to one vote per text: 1 (good), -1 (bad) or 0 (abstain).
LabelingFunction = Callable[[TextStatistics], np.ndarray]

SAMPLE_ROWS = 5000

# The label model is fitted on vote pattern counts, and n labeling functions have 3 ** n patterns.
_MAX_LABELING_FUNCTIONS = 12
_EM_STEPS = 200

_NUM_BUCKETS = 2**16
_EXAMPLE_SCHEMA = "label double, buckets array<int>, values array<float>"
_TRAINING_STEPS = 60
_STEP_SIZE = 8.0
_MOMENTUM = 0.9
_PENALTY = 1e-5

# A word shape preserves punctuation and maps every other byte to A, a or 0.
_WORD_SHAPE_TABLE = bytes(
    ord(
        "A"
        if char.isupper()
        else "0" if char.isdigit() else "a" if char.isalpha() else char
    )
    for char in map(chr, range(128))
).ljust(256, b"a")


def _vote(is_good: np.ndarray, is_bad: np.ndarray) -> np.ndarray:
    return is_good.astype(np.int8) - is_bad


def _smoothed_ratio(
    count: np.ndarray, total: np.ndarray, usual: float, weight: float
) -> np.ndarray:
    """Smooth a ratio towards the prior `usual` to avoid extreme values on short texts."""
    return (count + usual * weight) / (total + weight)


def _lf_symbol_ratio(text: TextStatistics) -> np.ndarray:
    return -(text.n_symbols > 0.1 * text.n_words).astype(np.int8)


def _lf_uppercase(text: TextStatistics) -> np.ndarray:
    return -(text.n_upper > text.n_lower).astype(np.int8)


def _lf_repetition(text: TextStatistics) -> np.ndarray:
    is_repetitive = (text.n_repeat_words > 0.5 * text.n_words) | (
        text.n_dup_lines > 0.5 * text.n_lines
    )
    return -is_repetitive.astype(np.int8)


def _lf_punctuation(text: TextStatistics) -> np.ndarray:
    ratio = _smoothed_ratio(text.n_punctuation, text.word_chars, usual=0.03, weight=40)
    return _vote((0.01 <= ratio) & (ratio <= 0.07), (ratio < 0.003) | (ratio > 0.1))


def _lf_word_length(text: TextStatistics) -> np.ndarray:
    mean_length = _smoothed_ratio(text.word_chars, text.n_words, usual=5, weight=8)
    return _vote(
        (4 <= mean_length) & (mean_length <= 6.5),
        (mean_length < 3) | (mean_length > 10),
    )


def _lf_lexical_diversity(text: TextStatistics) -> np.ndarray:
    diversity = 1 - text.n_repeat_words / np.maximum(text.n_words, 1)
    plain_ratio = 1 - _smoothed_ratio(
        text.n_upper + text.n_punctuation, text.word_chars, usual=0.05, weight=40
    )
    return _vote(diversity * plain_ratio > 0.88, diversity * plain_ratio < 0.6)


LABELING_FUNCTIONS: Mapping[str, LabelingFunction] = {
    "symbols": _lf_symbol_ratio,
    "shouting": _lf_uppercase,
    "repetition": _lf_repetition,
    "punctuation": _lf_punctuation,
    "word_length": _lf_word_length,
    "varied_prose": _lf_lexical_diversity,
}


@dataclass(frozen=True)
class LabelModel:
    """Class priors (`shares`: bad, good) and each labeling function's vote probabilities per class.

    `chances[true_class, labeling_function, vote + 1]` includes abstentions, because they are
    informative for a labeling function that only ever votes for one class.
    """

    shares: np.ndarray
    chances: np.ndarray

    @staticmethod
    def fit(votes: np.ndarray, doc_counts: np.ndarray) -> "LabelModel":
        """Fit the model by EM on vote patterns and their counts, initialized by majority vote."""
        one_hot_votes = votes[..., None] == [-1, 0, 1]
        p_good = _sigmoid(votes.sum(axis=1))
        for _ in range(_EM_STEPS):
            expected = doc_counts * np.stack([1 - p_good, p_good])
            # Laplace smoothing keeps every probability above 0.
            counts = np.tensordot(expected, one_hot_votes, 1) + 1
            totals = expected.sum(axis=1) + 1
            model = LabelModel(
                totals / totals.sum(), counts / counts.sum(axis=2, keepdims=True)
            )
            p_good = model.posterior(votes)
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeling function, excluding abstentions."""
        joint_bad, joint_good = self.shares[:, None, None] * self.chances
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return correct / (correct + incorrect)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each row of votes."""
        log_ratios = np.log(self.chances[1] / self.chances[0])[
            np.arange(votes.shape[1]), votes + 1
        ]
        return _sigmoid(
            np.log(self.shares[1] / self.shares[0]) + log_ratios.sum(axis=1)
        )


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (the probability of being good) and `kept` for each input row.

        `kept` is true for scores of 0.5 or more. Null, empty or blank text scores 0. Each row is
        scored independently on its full text, regardless of doc_id. Other columns are ignored.
        """
        weights = self.weights

        def score_text(text: str) -> float:
            buckets, values = _extract_features(text)
            return float(_sigmoid(weights[buckets] @ values)) if len(buckets) else 0.0

        score = map_text_chunks(
            lambda texts: list(map(score_text, texts)), "double", clean_text()
        )
        return docs.select(doc_id(), score.alias("score")).withColumn(
            "kept", col("score") >= 0.5
        )


def train_quality_classifier(
    docs: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
    sample_rows: int = SAMPLE_ROWS,
) -> QualityClassifier:
    """Fit the label model on the votes for all rows, and the classifier on `sample_rows` texts.

    The sample is drawn by hash from the distinct texts, so duplicates count once. With empty input
    all weights are zero, so the classifier keeps every text that contains a word.
    """
    if not 0 < len(labeling_functions) <= _MAX_LABELING_FUNCTIONS:
        raise ValueError(f"There must be 1 to {_MAX_LABELING_FUNCTIONS} labellers.")

    def compute_votes(texts: list[str]) -> np.ndarray:
        stats = measure_batch(texts)
        return np.column_stack([lf(stats) for lf in labeling_functions.values()])

    votes = map_text_chunks(
        lambda texts: compute_votes(texts).tolist(), "array<tinyint>", clean_text()
    )
    pattern_counts = sorted(
        docs.select(votes.alias("votes")).groupBy("votes").count().collect()
    )
    label_model = LabelModel.fit(
        np.array([pattern for pattern, _ in pattern_counts], int).reshape(
            -1, len(labeling_functions)
        ),
        np.array([doc_count for _, doc_count in pattern_counts]),
    )

    def build_examples(texts: list[str]) -> list[tuple]:
        labels = label_model.posterior(compute_votes(texts))
        return [(label, *_extract_features(text)) for label, text in zip(labels, texts)]

    text_hash = xxhash64("text")
    sample = (
        sample_by_hash(select_id_and_text(docs), text_hash, sample_rows)
        .select("text")
        .distinct()
    )
    example = map_text_chunks(build_examples, _EXAMPLE_SCHEMA, clean_text())
    train_df = sample.select(text_hash.alias("draw"), example.alias("example")).select(
        "draw", "example.*"
    )
    return QualityClassifier(
        label_model, _fit_weights(train_df.toArrow().sort_by("draw"))
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash words, word shapes and repeated bigrams into a sparse unit vector (buckets, values)."""
    data = text.encode()
    words = np.fromiter(map(crc32, data.lower().split()), np.int64)
    shapes = np.fromiter(
        map(crc32, data.translate(_WORD_SHAPE_TABLE).split()), np.int64
    )
    bigrams = np.sort(words[:-1] << 31 ^ words[1:])
    repeats = np.zeros(np.count_nonzero(bigrams[1:] == bigrams[:-1]), np.int64)
    hashed = (np.concatenate([words, ~shapes, repeats]) & (_NUM_BUCKETS - 1)).astype(
        np.int32
    )
    buckets, counts = np.unique(hashed, return_counts=True)
    return buckets, np.sqrt(counts / max(len(hashed), 1), dtype=np.float32)


def _fit_weights(examples: pa.Table) -> np.ndarray:
    """Fit a logistic regression on soft labels using gradient descent with momentum."""
    examples = examples.filter(pc.list_value_length(pc.field("buckets")) > 0)
    labels = examples["label"].to_numpy()
    sizes = pc.list_value_length(examples["buckets"]).to_numpy()
    buckets = pc.list_flatten(examples["buckets"]).to_numpy().astype(np.intp)
    values = pc.list_flatten(examples["values"]).to_numpy()
    weights, velocity = np.zeros((2, _NUM_BUCKETS), np.float32)
    for _ in range(_TRAINING_STEPS if len(labels) else 0):
        logits = np.add.reduceat(
            weights.take(buckets) * values, np.cumsum(sizes) - sizes
        )
        errors = (_sigmoid(logits) - labels) / len(labels)
        gradient = np.bincount(buckets, errors.repeat(sizes) * values, _NUM_BUCKETS)
        velocity = _MOMENTUM * velocity - _STEP_SIZE * (gradient + _PENALTY * weights)
        weights += velocity
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
