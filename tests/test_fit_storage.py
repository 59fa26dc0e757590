"""Test resource limits and cleanup when fitting multiple models."""

import threading
import time
from pathlib import Path

from riskfusion.ml import forest
from riskfusion.presets import MODEL_FEATURES
from riskfusion.session import map_concurrently
from riskfusion.storage import store
from tests.helpers import rows


def test_low_memory_forest_fits_run_serially_with_identical_predictions(
    spark, monkeypatch
):
    points = spark.range(900).selectExpr(
        "id", "int(id % 7 % 3) AS target", "array(double(id % 5), sin(id)) AS point"
    )
    fit_lock = threading.Lock()
    cache_flags = []
    original_fit = forest._Estimator.fit

    def fit_exclusively(estimator, instances):
        assert fit_lock.acquire(blocking=False)
        time.sleep(0.3)
        cache_flags.append(estimator.getCacheNodeIds())
        model = original_fit(estimator, instances)
        fit_lock.release()
        return model

    def fit_and_predict(_):
        return rows(
            forest.Forest.fit(
                points, ["id"], 900, forest.ForestSettings(n_trees=5)
            ).predict(points)
        )

    expected = fit_and_predict(None)
    monkeypatch.setattr(forest, "CACHED_ROWS_PER_CORE", 100)
    monkeypatch.setattr(forest._Estimator, "fit", fit_exclusively)
    assert map_concurrently(spark, fit_and_predict, range(2)) == [expected] * 2
    assert cache_flags == [False] * 2
