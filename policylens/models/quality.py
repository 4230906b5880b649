"""Model evaluation metrics, returned as single-row DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide

from policylens.operators.ordered import add_running_totals
from policylens.runtime import checkpoint


def classifier_quality(scores: DataFrame, label: str, probability: str) -> DataFrame:
    """Compute ROC AUC and calibration metrics over the rows with a label of 0 or 1.

    The AUC is exact, with tied probabilities counting as half.
    """
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = checkpoint(
        scores.filter(col(label).isin(0, 1))
        .groupBy(lit(0).alias("curve"), col(probability).alias("level"))
        .agg(
            count_if(col(label) == 1).cast("double").alias("positives"),
            count_if(col(label) == 0).cast("double").alias("negatives"),
            F.sum(probability).alias("expected"),
        )
    )
    cumulative_df = add_running_totals(
        counts_by_score, "curve", ["level"], {"not_above": negatives}
    )
    negatives_below = col("not_above") - negatives / 2
    row_count = F.sum(positives + negatives)
    pair_count = F.sum(positives) * F.sum(negatives)
    return cumulative_df.agg(
        row_count.cast("long").alias("labelled_rows"),
        try_divide(F.sum(positives * negatives_below), pair_count).alias(
            "area_under_roc"
        ),
        (F.sum(positives) / row_count).alias("positive_share"),
        (F.sum("expected") / row_count).alias("mean_probability"),
    )


def evaluate_regression(
    scores: DataFrame, actual: str, predicted: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error of the predictions and of a baseline."""
    return scores.agg(
        count(actual).alias("labelled_rows"),
        avg(F.abs(col(predicted) - col(actual))).alias("mean_absolute_error"),
        avg(F.abs(baseline - col(actual))).alias("baseline_error"),
    )
