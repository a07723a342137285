"""Threshold-based predictions and classification reports for rows with a binary ``label`` (0 or 1) and a ``score``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import ratio_or_zero, rounded_ratio
from riskframe.operators.auc import exact_auc, n_pairs
from riskframe.operators.reshape import explode_records

DEFAULT_THRESHOLD = 0.5
# Maps each confusion matrix cell to its (actual, predicted) classes.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
REPORT_METRICS = {"precision": "Precision", "recall": "Recall", "f1": "F1-Score"}


def filter_scored(df: DataFrame) -> DataFrame:
    """Return rows with a non-null score."""
    return df.filter(F.isnotnull("score"))


def prediction(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold and 0 otherwise, or null if the score is null."""
    return (F.col("score") > threshold).cast("int")


def outcome_conditions(threshold: float = DEFAULT_THRESHOLD) -> dict[str, Column]:
    """Return a row predicate for each confusion matrix cell in ``OUTCOMES``."""
    label = F.col("label")
    pred_label = prediction(threshold)
    return {
        name: (label == actual) & (pred_label == predicted)
        for name, (actual, predicted) in OUTCOMES.items()
    }


def outcome_counts(threshold: float = DEFAULT_THRESHOLD) -> list[Column]:
    """Return aggregate expressions counting ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.count_if(condition).alias(name)
        for name, condition in outcome_conditions(threshold).items()
    ]


def count_outcomes(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one row of :func:`outcome_counts` for each group with at least one non-null score."""
    return filter_scored(scores_df).groupBy(*group_cols).agg(*outcome_counts(threshold))


def evaluate(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix counts and exact AUC for each group in a single scan."""
    return exact_auc(
        filter_scored(scores_df), group_cols, **outcome_conditions(threshold)
    )


def confusion_cells(
    outcomes_df: DataFrame, group_cols: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Unpivot confusion matrix counts into four ``(actual, predicted, n_rows)`` rows per group."""
    records = (
        {
            "actual": class_names[actual],
            "predicted": class_names[predicted],
            "n_rows": F.col(name),
        }
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return outcomes_df.select(*group_cols, explode_records(records))


def _class_fractions(label: int) -> dict[str, tuple[Column, Column]]:
    """Return precision, recall and F1 for a class as ``(numerator, denominator)`` pairs."""
    count = {cell: F.col(name) for name, cell in OUTCOMES.items()}
    correct = count[label, label]
    predicted = correct + count[1 - label, label]
    support = correct + count[label, 1 - label]
    return {
        "precision": (correct, predicted),
        "recall": (correct, support),
        "f1": (correct * 2, predicted + support),
    }


def class_metrics(
    outcomes_df: DataFrame, group_cols: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    fractions = [_class_fractions(label) for label in (0, 1)]
    neg, pos = (
        {name: ratio_or_zero(*fraction) for name, fraction in by_metric.items()}
        for by_metric in fractions
    )
    n_neg, n_pos = (by_metric["recall"][1] for by_metric in fractions)
    n_rows = n_neg + n_pos
    entries = {
        class_names[0]: (neg, n_neg),
        class_names[1]: (pos, n_pos),
        "accuracy": (dict.fromkeys(neg, (F.col("tn") + F.col("tp")) / n_rows), n_rows),
        "macro avg": ({name: (neg[name] + pos[name]) / 2 for name in neg}, n_rows),
        "weighted avg": (
            {name: (neg[name] * n_neg + pos[name] * n_pos) / n_rows for name in neg},
            n_rows,
        ),
    }
    records = (
        {"entry": entry, **metrics, "support": support}
        for entry, (metrics, support) in entries.items()
    )
    return outcomes_df.select(*group_cols, explode_records(records))


def format_report(
    evaluation_df: DataFrame, group_cols: Sequence[str], class_cols: Sequence[str]
) -> DataFrame:
    """Format :func:`evaluate` output with one row per metric, one column per class and AUC to four decimal places."""
    auc = rounded_ratio(F.col("points"), n_pairs() * 2, 4)
    fractions = {
        column: _class_fractions(label) for label, column in enumerate(class_cols)
    }

    def build_record(metric: str) -> dict:
        rounded = {
            column: F.coalesce(rounded_ratio(*fractions[column][metric], 2), F.lit(0.0))
            for column in fractions
        }
        return {"metric": REPORT_METRICS[metric], "auc": auc, **rounded}

    return evaluation_df.select(
        *group_cols, explode_records(map(build_record, REPORT_METRICS))
    )
