"""Test event count forecasts against the optimality conditions of their regularised regressions."""

from datetime import date, timedelta

import numpy as np
import pytest

from riskfusion.plans.models.counts import TARGET_MEASURES, event_count_forecast
from riskfusion.presets import MODEL_FEATURES
from tests import brute_force
from tests.helpers import write_input_file, rows, run_statement, read_records


def test_forecasts_use_optimal_coefficients_for_best_alpha(
    spark, history_dir, tmp_path
):
    forecasts = brute_force.to_sorted_pandas(
        event_count_forecast(spark, history_dir, str(tmp_path))
    )
    tables = (
        "models/event_counts",
        "reports/count_alpha_errors",
        "reports/count_errors",
        "latest_count_forecasts",
    )
    get_models, get_errors, get_scores, get_latest = (
        spark.read.parquet(f"{tmp_path}/{table}")
        .toArrow()
        .to_pandas()
        .groupby(["measure", "model"])
        .get_group
        for table in tables
    )
    days = (
        run_statement("area_daily_features", history_dir)
        .to_pandas()
        .sort_values(["area_id", "fecha"])
    )
    next_day_records = {
        (day["area_id"], day["fecha"] - timedelta(1)): day
        for day in read_records(history_dir, "area_days")
    }
    dates = sorted(set(days.fecha))
    features = days[list(MODEL_FEATURES)].to_numpy(float)
    assert len(forecasts) == 2 * len(TARGET_MEASURES) * len(days)

    for (measure, model_type), group in forecasts.groupby(["measure", "model"]):
        actual = np.array(
            [
                next_day_records.get(key, {}).get(measure)
                for key in zip(days.area_id, days.fecha)
            ],
            float,
        )
        is_train = (
            days.fecha < dates[len(dates) * 60 // 100 - 1]
        ).to_numpy() & ~np.isnan(actual)
        (model,), x = get_models(
            (measure, model_type)
        ).itertuples(), brute_force.standardised(features[is_train], features)
        fitted = model.intercept + x @ model.coefficients
        np.testing.assert_array_equal(group.actual, actual)
        np.testing.assert_allclose(group.predicted, fitted.clip(0), atol=1e-9)

        residuals = (actual - fitted)[is_train]
        neg_grad = x[is_train].T @ residuals / len(residuals) / model.alpha
        is_nonzero = model.coefficients != 0
        assert residuals.mean() == pytest.approx(0, abs=1e-9)
        if model_type == "ridge":
            assert neg_grad == pytest.approx(model.coefficients, abs=1e-6)
        else:
            assert (
                neg_grad[is_nonzero]
                == pytest.approx(np.sign(model.coefficients[is_nonzero]), abs=1e-3)
                and max(abs(neg_grad)) < 1.001
            )

        alpha_errors = get_errors((measure, model_type))
        is_val = (group.split == "val").to_numpy()
        assert len(alpha_errors) == 6 and alpha_errors.mse.min() == pytest.approx(
            ((group.predicted - group.actual)[is_val] ** 2).mean()
        )
        baseline_mse = (
            get_scores((measure, model_type)).set_index("split").repeat_mse["val"]
        )
        assert baseline_mse == pytest.approx(
            np.nanmean((days[measure].to_numpy() - actual)[is_val] ** 2)
        )
        latest_predictions = (
            get_latest((measure, model_type)).sort_values("area_id").predicted
        )
        assert (
            latest_predictions.tolist()
            == group.groupby("area_id").predicted.last().tolist()
        )


@pytest.mark.parametrize(("n_days", "n_rows"), [(3, 0), (4, 8)])
def test_measure_without_training_examples_returns_no_rows(
    spark, tmp_path, n_days, n_rows
):
    days = [
        {"area_id": 1, "fecha": date(2024, 1, day), "gdelt_n_eventos": day}
        for day in range(1, n_days + 1)
    ]
    forecasts = event_count_forecast(
        spark, write_input_file(tmp_path, "area_days", days)
    )
    assert (
        rows(forecasts, "measure", "alpha", "predicted")
        == [("gdelt_n_eventos", 0.01, 2.0)] * n_rows
    )
