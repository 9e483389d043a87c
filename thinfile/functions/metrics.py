"""Proportions and classification metrics, with repayment as the positive class."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def predict_label(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5 and 0 otherwise, or null for null or NaN."""
    return F.when(~F.isnan(probability), (probability > 0.5).cast("int"))


def confusion_counts(probability: Column, label: Column) -> list[Column]:
    """Return aggregate expressions for the confusion matrix: `tp`, `fp`, `fn` and `tn`."""
    predicted_positive = predict_label(probability) == 1
    actual_positive = label == 1
    return [
        F.count_if(predicted_positive & actual_positive).alias("tp"),
        F.count_if(predicted_positive & ~actual_positive).alias("fp"),
        F.count_if(~predicted_positive & actual_positive).alias("fn"),
        F.count_if(~predicted_positive & ~actual_positive).alias("tn"),
    ]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def compute_accuracy_and_f1() -> dict[str, Column]:
    """Compute `accuracy` and `f1` from the confusion counts, for use with `withColumns`.

    F1 covers only the positive (repaid) class, whereas MLlib's evaluator averages both classes.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def smoothed_share(
    count: Column | int, total: Column | int, num_bins: Column | int
) -> Column | float:
    """Return a bin's share with additive smoothing of 0.5 per bin, so its logarithm is finite."""
    return (count + 0.5) / (total + 0.5 * num_bins)


def share_within(*columns: str) -> Column:
    """Return an aggregate for each group's share of the rows in its partition by `columns`."""
    return F.count("*") / F.sum(F.count("*")).over(Window.partitionBy(*columns))
