"""Tests for importance resampling beyond the configuration used by its job."""

import pytest
from pyspark.sql import functions as F

from riskfusion.llm import importance
from riskfusion.llm.importance import SamplingConfig, FeatureConfig
from tests.helpers import rows


def test_gumbel_noise_samples_in_proportion_to_importance(spark):
    candidates_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "id div 2 AS duel", "id % 2 AS favoured"
    )
    score = F.col("favoured") * importance.FIXED_POINT_SCALE * F.log(
        F.lit(3)
    ) + SamplingConfig().noise(F.col("doc_id"))
    selected_df = candidates_df.groupBy("duel").agg(
        F.max_by("favoured", score).alias("won")
    )
    assert selected_df.agg(F.avg("won")).first()[0] == pytest.approx(0.75, abs=0.01)


@pytest.mark.parametrize(
    "settings", [(0, 1), (2, 1), (1, 1, 0), (1, 1, importance.MAX_BUCKETS + 1)]
)
def test_rejects_invalid_feature_config(settings):
    with pytest.raises(ValueError):
        FeatureConfig(*settings)
