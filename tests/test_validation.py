"""Test model validation using random forest feature importance."""

import numpy as np
import pytest
from riskfusion.ml.forest import Forest, ForestSettings
from riskfusion.plans.features.history import shock_features
from riskfusion.plans.models import tuned
from riskfusion.presets import MODEL_FEATURES, SHOCK_FEATURES
from tests.helpers import rows

# For testing the logic around the random forest.
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=10)


@pytest.fixture(scope="module")
def history_dir(data_dir):
    return data_dir


def test_forest_importance_ranks_label_determining_features_highest(spark, odd_dir):
    ranked_features = [
        feature
        for _, feature in rows(
            tuned.forest_feature_importance(spark, odd_dir), "rank", "feature"
        )
    ]
    assert (
        ranked_features[0] == "maritime_severidad_max"
        and "ukmto_n_incidentes" in ranked_features[:4]
    )
