"""Test naive Bayes, k-NN and logistic regression against brute-force references, including model saving and loading."""

import numpy as np
import pytest

from riskfusion.ml import recipes, selection
from riskfusion.ml.additive import PROBABILITY_COLUMNS, SCORE_COLUMNS
from riskfusion.ml.features import Dataset
from riskfusion.ml.moments import TrainingSet
from riskfusion.plans.models import logistic, naive_bayes, nearest_days
from riskfusion.presets import MODEL_FEATURES
from riskfusion.sources.tables import read_history
from tests import brute_force
from tests.helpers import rows

FEATURES = list(MODEL_FEATURES)


@pytest.fixture(scope="module")
def days(base):
    return brute_force.to_sorted_pandas(base.rows)


@pytest.fixture(scope="module")
def trained(spark, history_dir, tmp_path_factory):
    """Run the three training jobs and return the model output directory and each job's validation scores."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    return output_dir, {
        "complement_nb": naive_bayes.naive_bayes_training(
            spark, history_dir, output_dir
        ).toPandas(),
        "knn": nearest_days.knn_model_selection(
            spark, history_dir, output_dir
        ).toPandas(),
        "logistic": logistic.logistic_model_selection(
            spark, history_dir, output_dir
        ).toPandas(),
    }


def distances_to_train(days, queries, metric):
    train = days[days.split == "train"][FEATURES].to_numpy()
    scaled = (
        brute_force.standardised(train, x)
        for x in (queries[FEATURES].to_numpy(), train)
    )
    return brute_force.pairwise_distances(*scaled, metric)


def test_knn_scores_match_brute_force(spark, history_dir, days):
    distances = distances_to_train(days, days[days.split != "train"], "manhattan")
    votes = brute_force.knn_votes(
        distances, days[days.split == "train"].target.to_numpy(), 3
    )
    actual = brute_force.to_sorted_pandas(nearest_days.knn_scores(spark, history_dir))
    assert actual.predicted.tolist() == votes.argmax(axis=1).tolist()
    np.testing.assert_allclose(actual.vote_share, votes.max(axis=1) / votes.sum(axis=1))
    np.testing.assert_allclose(
        actual[["nearest_distance", "farthest_distance"]],
        np.sort(distances, axis=1)[:, [0, 2]],
    )


def test_knn_grid_search_scores_every_candidate(days, trained):
    val = days[days.split == "val"]
    targets = days[days.split == "train"].target.to_numpy()
    expected = {
        (metric, k): brute_force.macro_f1(
            val.target, brute_force.knn_votes(distances, targets, k).argmax(axis=1)
        )
        for metric in selection.KNN_METRICS
        for distances in [distances_to_train(days, val, metric)]
        for k in selection.KNN_K_VALUES
    }
    actual = trained[1]["knn"].set_index(["metric", "k"])
    assert actual.f1_macro.to_dict() == pytest.approx(expected)
    best_params = max(expected, key=expected.get)
    assert (
        actual[actual.chosen].index.tolist()
        == actual.test_kappa.dropna().index.tolist()
        == [best_params]
    )


def test_approximate_neighbours_have_high_recall(spark, history_dir, shock):
    points = brute_force.to_sorted_pandas(
        recipes.fit_pca_encoder(shock.train).encode(shock.rows)
    )
    train, holdout = (
        points[(points.split == "train") == is_train] for is_train in (True, False)
    )
    exact_distances = brute_force.pairwise_distances(
        np.stack(holdout.point), np.stack(train.point)
    )
    actual = brute_force.to_sorted_pandas(
        nearest_days.approximate_neighbours(spark, history_dir),
        ["area_id", "fecha", "rank"],
    )
    keys = list(zip(actual.neighbour_area_id, actual.neighbour_fecha))
    neighbour_indices = train.set_index(["area_id", "fecha"]).index.get_indexer(keys)
    distances = actual.distance.to_numpy().reshape(-1, 7)
    np.testing.assert_allclose(
        distances,
        np.take_along_axis(exact_distances, neighbour_indices.reshape(-1, 7), axis=1),
    )
    assert (distances <= np.sort(exact_distances, axis=1)[:, [6]] + 1e-9).mean() >= 0.9


@pytest.mark.parametrize("levels", ["target >= 0", "target != 1"])
def test_logistic_fits_satisfy_optimality_conditions(spark, tiny_dir, levels):
    train = TrainingSet.of(
        Dataset.base(read_history(spark, tiny_dir)).train.rows.where(levels), FEATURES
    )
    days = brute_force.to_sorted_pandas(train.rows)
    classes = list(train.moments.classes)
    x = brute_force.standardised(*[days[FEATURES].to_numpy()] * 2)
    y_one_hot = days[["target"]].to_numpy() == classes
    sample_weights = y_one_hot @ (len(days) / len(classes) / y_one_hot.sum(axis=0))
    for penalty, model in zip(
        selection.PENALTIES, recipes.fit_logistic_grid(train, selection.PENALTIES)
    ):
        weights = np.array(model.classifier.weights)[classes]
        bias = np.array(model.classifier.bias, dtype=float)[classes]
        exp_logits = np.exp(x @ weights.T + bias)
        residuals = (
            penalty.c
            * (exp_logits / exp_logits.sum(axis=1, keepdims=True) - y_one_hot).T
            * sample_weights
        )
        neg_grad = -residuals @ x
        np.testing.assert_allclose(residuals.sum(axis=1), 0, atol=1e-3)
        if penalty.kind == "l2":
            np.testing.assert_allclose(neg_grad, weights, atol=1e-3)
        else:
            np.testing.assert_allclose(
                neg_grad,
                np.where(weights == 0, neg_grad.clip(-1, 1), np.sign(weights)),
                atol=1e-3,
            )


@pytest.mark.parametrize(
    "recipe", [recipes.gaussian_nb, recipes.complement_nb, recipes.logistic]
)
def test_single_class_model_always_predicts_that_class(base, recipe):
    model = recipe(TrainingSet.of(base.train.rows.where("target = 1"), FEATURES))
    assert rows(
        model.score(base.val)
        .select("predicted", *PROBABILITY_COLUMNS, SCORE_COLUMNS[0])
        .distinct()
    ) == [(1, 0, 1, 0, None)]


def test_logistic_scores_beat_majority_class_baseline(spark, history_dir, days):
    scored = brute_force.to_sorted_pandas(logistic.logistic_scores(spark, history_dir))
    probabilities = scored[list(PROBABILITY_COLUMNS)].to_numpy()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert scored.predicted.tolist() == probabilities.argmax(axis=1).tolist()
    assert (
        brute_force.f1_gain_over_baseline(
            days[days.split == "train"].target, scored.target, scored.predicted
        )
        > 0.35
    )


def test_top_coefficients_come_from_best_model(spark, history_dir, trained):
    search_results = trained[1]["logistic"]
    (best,) = search_results[search_results.chosen].itertuples()
    assert best.f1_macro == search_results.f1_macro.max()
    top = brute_force.to_sorted_pandas(
        logistic.logistic_top_coefficients(spark, history_dir), ["nivel_riesgo", "rank"]
    )
    assert set(zip(top.penalty, top.c)) == {(best.penalty, best.c)}
    for _, group in top.groupby("nivel_riesgo"):
        assert (
            group.feature.nunique() == 12
            and group.coefficient.abs().is_monotonic_decreasing
        )


def test_per_area_model_scores_match_brute_force(spark, history_dir, days):
    variants = {
        "gaussian_nb": (brute_force.standardised, brute_force.gaussian_nb),
        "complement_nb": (brute_force.minmax_scaled, brute_force.complement_nb),
    }
    expected = {}
    for (area_id, split), holdout in days[days.split != "train"].groupby(
        ["area_id", "split"]
    ):
        train = days[(days.area_id == area_id) & (days.split == "train")]
        x = train[FEATURES].to_numpy()
        for name, (scale, score) in (
            variants.items() if train.target.nunique() > 1 else ()
        ):
            scores = score(
                scale(x, x),
                train.target.to_numpy(),
                scale(x, holdout[FEATURES].to_numpy()),
            )
            expected[area_id, name, split, len(train)] = brute_force.macro_f1(
                holdout.target, scores.argmax(axis=1)
            )
    actual = naive_bayes.per_area_model_scores(spark, history_dir).collect()
    assert {tuple(row[:4]): row.f1_macro for row in actual} == pytest.approx(expected)
