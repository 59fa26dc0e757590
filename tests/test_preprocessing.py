"""Test PCA projection and resampling of the shock features."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfusion.ml import recipes
from riskfusion.ml.features import Dataset
from riskfusion.plans.features import history, prepared
from riskfusion.sources.tables import read_history
from tests import brute_force
from tests.helpers import write_input_file, rows, run_statement, read_records

KEY = ["area_id", "fecha"]
POINTS_SCHEMA = "id int, target int, point array<double>"


def assert_interpolated(resampled, columns, k):
    """Assert that classes are balanced and each SMOTE row lies between an original and one of its k nearest same-class neighbours."""
    assert resampled.target.value_counts().nunique() == 1
    for _, class_rows in resampled.groupby("target"):
        assert class_rows.row_no.tolist() == list(range(1, len(class_rows) + 1))
        assert class_rows.synthetic.is_monotonic_increasing
        originals = class_rows[~class_rows.synthetic].set_index(KEY)[columns]
        synthetic = class_rows[class_rows.synthetic]
        assert originals.index.is_monotonic_increasing
        if synthetic.empty:
            continue
        base_points = originals.loc[
            list(zip(synthetic.area_id, synthetic.fecha))
        ].to_numpy()
        neighbour_points = originals.loc[
            list(zip(synthetic.neighbour_area_id, synthetic.neighbour_fecha))
        ].to_numpy()
        np.testing.assert_allclose(
            synthetic[columns],
            base_points
            + synthetic[["gap"]].to_numpy() * (neighbour_points - base_points),
            atol=1e-12,
        )
        knn_distances = np.sort(
            brute_force.pairwise_distances(base_points, originals.to_numpy()), axis=1
        )[:, 1 : k + 1]
        is_selected_neighbour = np.isclose(
            knn_distances,
            np.linalg.norm(base_points - neighbour_points, axis=1, keepdims=True),
        )
        assert is_selected_neighbour.any(axis=1).all()
        assert is_selected_neighbour.mean(axis=0) == pytest.approx(1 / k, abs=0.1)
        assert synthetic.gap.between(
            0, 1
        ).all() and synthetic.gap.mean() == pytest.approx(0.5, abs=0.1)


def test_pca_matches_numpy_svd(spark, history_dir, shock):
    selected_features = sorted(
        run_statement("anova_feature_ranking", history_dir)
        .to_pandas()
        .query("selected")
        .feature
    )
    features_pdf = brute_force.to_sorted_pandas(shock.rows)
    is_train = (features_pdf.split == "train").to_numpy()
    scaled = brute_force.standardised(
        features_pdf[selected_features].to_numpy()[is_train],
        features_pdf[selected_features].to_numpy(),
    )
    _, singular_values, components = np.linalg.svd(
        scaled[is_train], full_matrices=False
    )
    components = np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components[:10]
        ]
    )

    loadings = brute_force.to_sorted_pandas(
        prepared.pca_loadings(spark, history_dir), ["component", "feature"]
    )
    np.testing.assert_allclose(loadings.loading, components.ravel(), atol=1e-8)
    np.testing.assert_allclose(
        loadings.explained_ratio[::15],
        (singular_values**2 / (singular_values**2).sum())[:10],
    )
    projected = brute_force.to_sorted_pandas(
        prepared.pca_projection(spark, history_dir)
    )
    np.testing.assert_allclose(
        projected[list(prepared.COMPONENT_COLUMNS)], scaled @ components.T, atol=1e-7
    )


def test_future_data_does_not_leak_into_pca_encoder(spark, tiny_dir):
    original_df = read_history(spark, tiny_dir)
    modified_df = original_df.withColumn(
        "gdelt_n_eventos", F.expr("if(month(fecha) > 8, 99999, gdelt_n_eventos)")
    )
    original_encoder, modified_encoder = (
        recipes.fit_pca_encoder(Dataset.shock(df).train)
        for df in (original_df, modified_df)
    )
    assert original_encoder == modified_encoder


def test_holdout_samples_20_percent_of_each_class(spark, history_dir):
    held_out_by_class = (
        brute_force.to_sorted_pandas(history.stratified_holdout(spark, history_dir))
        .groupby("target")
        .held_out
    )
    assert held_out_by_class.sum().tolist() == [
        round(size / 5) for size in held_out_by_class.size()
    ]


def test_prepared_dataset_is_empty_without_training_data(spark, tiny_dir, tmp_path):
    single_day_inputs = write_input_file(
        tmp_path, "area_days", read_records(tiny_dir, "area_days")[:1]
    )
    assert prepared.model_dataset_prepare(spark, single_day_inputs).isEmpty()
