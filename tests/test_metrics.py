import pytest

from riskfusion.ml import metrics
from riskfusion.session import create_local_dataframe
from tests.helpers import rows


def make_confusion_counts(spark, matrix):
    pairs = [
        (target, predicted)
        for target, row in enumerate(matrix)
        for predicted, n in enumerate(row)
        for _ in range(n)
    ]
    return metrics.compute_confusion_counts(
        create_local_dataframe(spark, pairs, "target int, predicted int")
    )


def test_metrics_for_known_confusion_matrix(spark):
    counts = make_confusion_counts(spark, [[13, 0, 0], [43, 9, 3], [0, 1, 4]])
    (summary,) = rows(metrics.compute_summary_metrics(counts))
    assert summary == pytest.approx(
        (73, 0.356164, 0.440134, 0.666667, 0.145667), abs=1e-6
    )
    expected_f1 = {
        "BAJO": 0.376812,
        "MEDIO": 0.276923,
        "ALTO": 0.666667,
        "macro": 0.440134,
        "weighted": 0.321406,
    }
    assert dict(
        rows(metrics.build_classification_report(counts), "label", "f1")
    ) == pytest.approx(expected_f1, abs=1e-6)
    assert ("MEDIO", "ALTO", 3, 55) in rows(metrics.build_confusion_matrix(counts))


def test_metrics_exclude_absent_classes(spark):
    assert rows(
        metrics.compute_summary_metrics(make_confusion_counts(spark, [[4]]))
    ) == [(4, 1.0, 1.0, 0.0, None)]
    assert rows(
        metrics.build_classification_report(make_confusion_counts(spark, [[4]])),
        "label",
    ) == [("BAJO",), ("macro",), ("weighted",)]
    assert rows(metrics.compute_summary_metrics(make_confusion_counts(spark, []))) == [
        (0, None, None, 0.0, None)
    ]


def test_inverse_priors_and_weights_offset_class_imbalance(spark):
    class_counts = {"full": (71, 134, 14), "calm": (3, 1, 0)}
    records = [
        (scope, target)
        for scope, counts in class_counts.items()
        for target, n in enumerate(counts)
        for _ in range(n)
    ]
    balance_df = metrics.compute_class_balance(
        create_local_dataframe(spark, records, "scope string, target int"), "scope"
    )
    inverse_priors = dict(
        rows(balance_df.filter("scope = 'full'"), "nivel_riesgo", "inverse_prior")
    )
    assert inverse_priors == pytest.approx(
        {"BAJO": 0.151486, "MEDIO": 0.080265, "ALTO": 0.768249}, abs=1e-6
    )
    assert rows(balance_df.filter("n = 0")) == [
        ("calm", "ALTO", 0, 0.0, 0.0, None, None)
    ]
