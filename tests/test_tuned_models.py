"""Test the rebalanced models: holdout performance, reproducibility, persistence, alerts and audits."""

from datetime import date
from functools import partial

import numpy as np
import pytest

from riskfusion.ml import recipes
from riskfusion.ml.forest import Forest, ForestSettings
from riskfusion.ml.moments import TrainingSet
from riskfusion.plans.models import alerts, tuned
from riskfusion.presets import RISK_LEVELS, SHOCK_FEATURES
from tests import brute_force
from tests.helpers import rows, run_statement

# For tests of the logic around the random forest. Model quality is tested with the full-size forest.
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=10)


@pytest.fixture(scope="module")
def trained(spark, history_dir, tmp_path_factory):
    """Run both training jobs and return their shared output directory and each job's predictions."""
    output_dir = str(tmp_path_factory.mktemp("tuned"))
    jobs = {
        "knn_level": tuned.reduced_knn_training,
        "forest_level": tuned.forest_training,
    }
    return output_dir, {
        column: brute_force.to_sorted_pandas(job(spark, history_dir, output_dir))
        for column, job in jobs.items()
    }


@pytest.mark.parametrize(
    ("model", "lead"), [("knn_level", 0.35), ("forest_level", 0.4)]
)
def test_tuned_models_outperform_majority_class_baseline(shock, trained, model, lead):
    predictions = trained[1][model]
    assert len(predictions) == shock.later.count()
    train = brute_force.to_sorted_pandas(shock.train.rows)
    assert (
        brute_force.f1_gain_over_baseline(
            train.target, predictions.target, predictions.predicted
        )
        > lead
    )


def test_alerts_from_saved_models_match_original_predictions(
    spark, history_dir, trained
):
    result = brute_force.to_sorted_pandas(
        alerts.consensus_alerts(spark, history_dir, model_dir=f"{trained[0]}/models")
    )
    assert len(result) == len(
        run_statement("shock_features", history_dir)
    ) and result.notna().all(axis=None)
    codes = {
        column: result[column].map(RISK_LEVELS.index)
        for column in ("knn_level", "forest_level", "verdict")
    }
    for column, predictions in trained[1].items():
        assert (
            codes[column][result.split != "train"].tolist()
            == predictions.predicted.tolist()
        )
    assert (
        codes["verdict"] == np.maximum(codes["knn_level"], codes["forest_level"])
    ).all()
    assert (
        (result.confidence == "ALTA") == (result.knn_level == result.forest_level)
    ).all()
    assert len(
        result.merge(run_statement("alert_reasons", history_dir).to_pandas())
    ) == len(result)


def test_saved_models_require_only_feature_columns(shock, trained):
    levels = (
        alerts.score_features(
            shock.later.select(*SHOCK_FEATURES), f"{trained[0]}/models"
        )
        .toPandas()
        .forest_level
    )
    assert sorted(levels.map(RISK_LEVELS.index)) == sorted(
        trained[1]["forest_level"].predicted
    )


def test_forest_training_is_independent_of_partitioning(spark):
    points_df = spark.range(25000).selectExpr(
        "id", "int(id % 7 % 3) AS target", "array(double(id % 7), sin(id)) AS point"
    )
    model_a, model_b = (
        Forest.fit(df, ["id"], 25000, SMALL_FOREST_SETTINGS)
        for df in (points_df, points_df.repartition(5))
    )
    assert rows(model_a.predict(points_df)) == rows(model_b.predict(points_df))


@pytest.mark.parametrize(
    "recipe",
    [recipes.reduced_knn, partial(recipes.forest, settings=SMALL_FOREST_SETTINGS)],
)
def test_model_trained_on_single_class_always_predicts_that_class(shock, recipe):
    model = recipe(TrainingSet.of(shock.train.rows.where("target = 0"), SHOCK_FEATURES))
    assert rows(model.score(shock.val).select("predicted").distinct()) == [(0,)]


def test_pipeline_can_resume_from_last_stage(spark, tiny_dir, tmp_path):
    full_run_rows = rows(alerts.feeds_to_alerts(spark, tiny_dir, str(tmp_path)))
    assert [row[1] for row in full_run_rows] == ["train"] * 214 + ["val"] * 71 + [
        "test"
    ] * 73
    assert full_run_rows[0][0] == date(2024, 1, 9) and not any(
        None in row for row in full_run_rows
    )
    assert (
        rows(alerts.feeds_to_alerts(spark, {}, str(tmp_path), from_stage="alerts"))
        == full_run_rows
    )
