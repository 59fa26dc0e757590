"""Classification metrics, derived from confusion counts that are computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfusion.functions.labels import decode_label
from riskfusion.operators.ranking import get_top_k_rows
from riskfusion.presets import ALTO, BAJO, CLASSES, RISK_LEVELS

SUMMARY_COLUMNS = ("n_rows", "accuracy", "f1_macro", "f1_alto", "kappa")


def _cell(actual: int, predicted: int) -> str:
    return f"n_{actual}_as_{predicted}"


CONFUSION_COLUMNS = tuple(
    _cell(actual, predicted) for actual in CLASSES for predicted in CLASSES
)
CONFUSION_SCHEMA = ", ".join(f"{cell} bigint" for cell in CONFUSION_COLUMNS)


def support(code: int) -> str:
    """Return a SQL expression for the number of rows whose actual class is ``code``."""
    return f"({' + '.join(_cell(code, predicted) for predicted in CLASSES)})"


def _predicted_count_sql(code: int) -> str:
    return f"({' + '.join(_cell(actual, code) for actual in CLASSES)})"


def _class_present_sql(code: int) -> str:
    return f"({support(code)} + {_predicted_count_sql(code)} > 0)"


def _class_metrics_sql(code: int) -> dict[str, str]:
    true_positives = _cell(code, code)
    ratios = {
        "precision": (true_positives, _predicted_count_sql(code)),
        "recall": (true_positives, support(code)),
        "f1": (
            f"2 * {true_positives}",
            f"{support(code)} + {_predicted_count_sql(code)}",
        ),
    }
    return {
        name: f"coalesce(try_divide({num}, {denom}), 0D)"
        for name, (num, denom) in ratios.items()
    }


def _total(terms: Sequence[str]) -> str:
    return f"({' + '.join(terms)})"


def _macro_average_sql(score: str) -> str:
    n_classes = _total([f"int({_class_present_sql(code)})" for code in CLASSES])
    return (
        f"{_total([_class_metrics_sql(code)[score] for code in CLASSES])} / {n_classes}"
    )


def _weighted_average_sql(score: str) -> str:
    return f"{_total([f'{_class_metrics_sql(code)[score]} * {support(code)}' for code in CLASSES])} / {_total(CONFUSION_COLUMNS)}"


def _get_group_columns(counts_df: DataFrame) -> list[str]:
    return [column for column in counts_df.columns if column not in CONFUSION_COLUMNS]


def compute_confusion_counts(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with a count column for each (``target``, ``predicted``) class pair."""
    return predictions_df.groupBy(*group_cols).agg(
        *(
            F.expr(
                f"count_if(target = {actual} AND predicted = {predicted}) AS {_cell(actual, predicted)}"
            )
            for actual in CLASSES
            for predicted in CLASSES
        )
    )


def compute_summary_metrics(counts_df: DataFrame) -> DataFrame:
    """Compute accuracy, macro F1 over the classes present, F1 for the highest risk level, and Cohen's kappa."""
    n = f"double({_total(CONFUSION_COLUMNS)})"
    accuracy = f"try_divide({_total([_cell(code, code) for code in CLASSES])}, {n})"
    expected_agreement = f"try_divide({_total([f'double({support(code)}) * {_predicted_count_sql(code)}' for code in CLASSES])}, {n} * {n})"
    return counts_df.selectExpr(
        *_get_group_columns(counts_df),
        f"{_total(CONFUSION_COLUMNS)} AS n_rows",
        f"{accuracy} AS accuracy",
        f"if({n} > 0, {_macro_average_sql('f1')}, NULL) AS f1_macro",
        f"{_class_metrics_sql(ALTO)['f1']} AS f1_alto",
        f"try_divide({accuracy} - {expected_agreement}, 1 - {expected_agreement}) AS kappa",
    )


def build_classification_report(counts_df: DataFrame) -> DataFrame:
    """Report support, prediction counts, precision, recall and F1 per class present, plus macro and weighted means."""

    def build_row_sql(
        label: str, include_sql: str, codes: Sequence[int], scores: dict[str, str]
    ) -> str:
        fields = {
            "shown": include_sql,
            "label": f"'{label}'",
            "support": _total([support(code) for code in codes]),
        }
        for predicted, level in enumerate(RISK_LEVELS):
            fields[f"as_{level.lower()}"] = _total(
                [_cell(code, predicted) for code in codes]
            )
        return f"struct({', '.join(f'{value} AS {name}' for name, value in (fields | scores).items())})"

    row_exprs = [
        build_row_sql(
            RISK_LEVELS[code],
            _class_present_sql(code),
            [code],
            _class_metrics_sql(code),
        )
        for code in CLASSES
    ]
    for label, average_fn in (
        ("macro", _macro_average_sql),
        ("weighted", _weighted_average_sql),
    ):
        row_exprs.append(
            build_row_sql(
                label,
                "true",
                CLASSES,
                {score: average_fn(score) for score in _class_metrics_sql(ALTO)},
            )
        )
    report_df = counts_df.filter(f"{_total(CONFUSION_COLUMNS)} > 0").selectExpr(
        *_get_group_columns(counts_df), f"inline(array({', '.join(row_exprs)}))"
    )
    return report_df.filter("shown").drop("shown")


def build_confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Return one row per (``actual``, ``predicted``) pair, including zero counts, with the actual class's support."""
    cells = (
        f"""struct('{RISK_LEVELS[actual]}' AS actual, '{RISK_LEVELS[predicted]}' AS predicted,
                   {_cell(actual, predicted)} AS n, {support(actual)} AS support)"""
        for actual in CLASSES
        for predicted in CLASSES
    )
    return counts_df.selectExpr(
        *_get_group_columns(counts_df), f"inline(array({', '.join(cells)}))"
    )


def get_misclassified_rows(
    predictions_df: DataFrame, key_cols: Sequence[str], context_cols: Sequence[str]
) -> DataFrame:
    """Return misclassified rows with their keys, decoded actual and predicted labels, and ``context_cols``."""
    labels = (
        decode_label("target").alias("actual"),
        decode_label("predicted").alias("predicted"),
    )
    return predictions_df.filter("target != predicted").select(
        *key_cols, *labels, *context_cols
    )


def rank_models(scores_df: DataFrame, metric: str, models: Sequence[str]) -> DataFrame:
    """Rank models (one row each) by ``metric`` descending, breaking ties by their order in ``models``."""
    model_order = F.array_position(F.lit(list(models)), F.col("model"))
    ranked_df = get_top_k_rows(
        scores_df, [F.round(metric, 12).desc(), model_order], len(models)
    )
    return ranked_df.select(
        "model", "rank", *(column for column in scores_df.columns if column != "model")
    )


def compute_class_balance(df: DataFrame, group_col: str) -> DataFrame:
    """Compute each class's row count, share, inverse prior and balanced weight per ``group_col``."""
    class_sizes = F.array(*(F.count_if(F.col("target") == code) for code in CLASSES))
    counts_df = (
        df.groupBy(group_col)
        .agg(class_sizes.alias("sizes"))
        .select("*", F.posexplode("sizes").alias("code", "n"))
    )
    n = F.col("n")
    window = Window.partitionBy(group_col)
    inverse_count = F.try_divide(F.lit(1), n)
    return counts_df.select(
        group_col,
        decode_label("code").alias("nivel_riesgo"),
        n,
        (n / F.sum(n).over(window)).alias("share"),
        F.coalesce(inverse_count / F.sum(inverse_count).over(window), F.lit(0.0)).alias(
            "inverse_prior"
        ),
        F.try_divide(
            F.sum(n).over(window), F.count(inverse_count).over(window) * n
        ).alias("balanced_weight"),
        F.try_divide(F.get("sizes", BAJO), F.get("sizes", ALTO)).alias(
            "bajo_alto_ratio"
        ),
    )
