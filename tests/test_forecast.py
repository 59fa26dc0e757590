"""Test the next-day forecast for accuracy against the baseline and for look-ahead leakage."""

from datetime import timedelta

import numpy as np
import pytest

from riskfusion.ml.additive import PROBABILITY_COLUMNS
from riskfusion.plans.models.forecast import next_day_risk_forecast
from tests import brute_force
from tests.helpers import write_input_file, rows
from tests.odd_history import FIRST_DAY, generate_edge_case_history


def test_forecast_brier_score_is_within_tolerance_of_baseline(
    spark, data_dir, tmp_path
):
    days = brute_force.to_sorted_pandas(
        next_day_risk_forecast(spark, data_dir, str(tmp_path))
    )
    next_days = days.set_index(["area_id", "fecha"]).reindex(
        list(zip(days.area_id, days.forecast_day))
    )
    np.testing.assert_array_equal(days.actual, next_days.current_level)
    probabilities = days[list(PROBABILITY_COLUMNS)].to_numpy()
    assert (
        probabilities.sum(axis=1) == pytest.approx(1)
        and (probabilities.argmax(axis=1) == days.predicted).all()
    )

    y_one_hot = np.eye(3)[days.actual.fillna(0).astype(int)]
    is_train = next_days.split.values == "train"
    is_labelled_test = (days.split == "test") & days.actual.notna()
    transition_probs = np.array(
        [
            y_one_hot[is_train & (days.current_level == level)].mean(axis=0)
            for level in range(3)
        ]
    )
    model_brier, baseline_brier = (
        ((p - y_one_hot) ** 2).sum(axis=1)[is_labelled_test].mean()
        for p in (probabilities, transition_probs[days.current_level])
    )
    assert model_brier <= 1.1 * baseline_brier
    reported = spark.read.parquet(f"{tmp_path}/reports/forecast_scores").where(
        "split = 'test'"
    )
    assert dict(rows(reported, "model", "brier")) == pytest.approx(
        {"logistic": model_brier, "baseline": baseline_brier}
    )
    latest = brute_force.to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/latest_forecasts")
    )
    assert latest.p_alto.tolist() == pytest.approx(
        days.groupby("area_id").p_alto.last().tolist()
    )


def test_future_data_does_not_leak_into_training_period_forecasts(
    spark, odd_dir, tmp_path
):
    first_val_day = FIRST_DAY + timedelta(78)
    overrides = {"nivel_riesgo": "ALTO", "gdelt_n_eventos": 9999}
    modified_history = [
        day | overrides if day["fecha"] >= first_val_day else day
        for day in generate_edge_case_history()
    ]
    before, after = (
        brute_force.to_sorted_pandas(
            next_day_risk_forecast(spark, input_dir).where("split = 'train'")
        )
        for input_dir in (
            odd_dir,
            write_input_file(tmp_path, "area_days", modified_history),
        )
    )
    assert before.fecha.max() == first_val_day - timedelta(1)
    np.testing.assert_allclose(
        before[list(PROBABILITY_COLUMNS)], after[list(PROBABILITY_COLUMNS)], atol=1e-9
    )
