"""Classification metrics for label sets inferred from the data.

All functions take confusion counts: ``n`` rows per ``label`` and ``predicted`` label in each group. Null predictions
count as incorrect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_class_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute support, prediction count, true positives, precision, recall and F1 for each true or predicted label."""
    unpivot_sql = """inline(array(
        struct(label, n AS support, 0L AS n_called, if(label = predicted, n, 0L) AS n_hits),
        struct(predicted AS label, 0L AS support, n AS n_called, 0L AS n_hits)))"""
    sums = (F.sum(name).alias(name) for name in ("support", "n_called", "n_hits"))
    class_counts_df = (
        confusion_df.selectExpr(*group_cols, unpivot_sql)
        .dropna(subset="label")
        .groupBy(*group_cols, "label")
        .agg(*sums)
    )
    return class_counts_df.selectExpr(
        "*",
        "coalesce(try_divide(n_hits, n_called), 0D) AS precision",
        "coalesce(try_divide(n_hits, support), 0D) AS recall",
        "2 * n_hits / (support + n_called) AS f1",
    )


def compute_summary_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute accuracy, macro F1 over the observed labels, and Cohen's kappa for each group."""
    n_rows = F.sum("support")
    accuracy = F.sum("n_hits") / n_rows
    chance_agreement = F.expr("sum(double(support) * n_called)") / n_rows / n_rows
    metrics = {
        "n_rows": n_rows,
        "accuracy": accuracy,
        "f1_macro": F.avg("f1"),
        "kappa": F.try_divide(accuracy - chance_agreement, 1 - chance_agreement),
    }
    return (
        compute_class_metrics(confusion_df, group_cols)
        .groupBy(*group_cols)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
