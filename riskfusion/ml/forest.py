"""Class-weighted random forest built on MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.ml.additive import PROBABILITY_COLUMNS
from riskfusion.presets import CLASSES, SEED
from riskfusion.session import WeightedSemaphore
from riskfusion.storage import clean_up_shuffle_files

# Each task builds and shuffles statistics for all active tree nodes, which costs about as much as this many rows.
TASK_OVERHEAD_ROWS = 2000
MIN_TASK_ROWS = 3 * TASK_OVERHEAD_ROWS
# MLlib caches at least one value per row and tree, which limits the partition size.
MAX_TASK_ROWS = 250_000
# Concurrent fits share executor memory, and above this limit would evict each other's cached rows to disk.
CACHED_ROWS_PER_CORE = 400_000
# Caching node IDs speeds up training without changing the trees, but multiplies memory use by this factor.
NODE_CACHE_FACTOR = 4

_row_cache_budget = WeightedSemaphore()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The class weights make a missed high-risk day cost more than a false alarm."""

    n_trees: int = 200
    max_depth: int = 8
    class_weights: tuple[float, ...] = (1.0, 1.5, 3.0)
    seed: int = SEED


class _Model(RandomForestClassificationModel):
    """Disables ``trees``, which takes seconds to read, because PySpark reads every attribute when listing params."""

    trees = None

    @classmethod
    def load(cls, path: str) -> "_Model":
        return cls(RandomForestClassificationModel.read()._jread.load(path))


class _Estimator(RandomForestClassifier):
    def _create_model(self, java_model: object) -> _Model:
        return _Model(java_model)


def repartition_for_training(
    points: DataFrame, key: Sequence[str], n_rows: int, rows_per_fit: int | None = None
) -> DataFrame:
    """Repartition and sort the rows, choosing the partition count for a typical ``rows_per_fit`` (default ``n_rows``).

    MLlib's bootstrap sampling depends on partitioning and row order, so both are derived from the data alone to make
    the forest reproducible on any cluster. Sorting also groups rows that follow similar paths through the trees.
    """
    rows_per_fit = rows_per_fit or n_rows
    preferred_partitions = min(
        math.ceil(math.sqrt(rows_per_fit / TASK_OVERHEAD_ROWS)),
        rows_per_fit // MIN_TASK_ROWS,
    )
    n_partitions = max(preferred_partitions, math.ceil(n_rows / MAX_TASK_ROWS), 1)
    return points.repartition(n_partitions, *key).sortWithinPartitions(
        "target", "point"
    )


@dataclass(frozen=True)
class Forest:
    model: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        key: Sequence[str],
        n_rows: int,
        settings: ForestSettings = ForestSettings(),
    ) -> "Forest":
        """Fit bootstrapped Gini trees on the ``point`` and ``target`` of ``n_rows`` rows with a unique ``key``."""
        return cls.grow(repartition_for_training(points, key, n_rows), settings, n_rows)

    @classmethod
    def grow(
        cls,
        partitioned_df: DataFrame,
        settings: ForestSettings = ForestSettings(),
        n_rows: int | None = None,
    ) -> "Forest":
        """Fit on any subset of the output of ``repartition_for_training``, without another shuffle or sort."""
        spark = partitioned_df.sparkSession
        n_rows = partitioned_df.count() if n_rows is None else n_rows
        cache_capacity = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        cache_node_ids = NODE_CACHE_FACTOR * n_rows <= cache_capacity
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
        instances = partitioned_df.select(
            array_to_vector("point").alias("_features"),
            F.col("target").cast("double").alias("label", metadata=label_metadata),
            F.get(F.lit(list(settings.class_weights)), "target").alias("weight"),
        )
        estimator = _Estimator(
            featuresCol="_features",
            weightCol="weight",
            probabilityCol="_probabilities",
            rawPredictionCol="_votes",
            predictionCol="_prediction",
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            cacheNodeIds=cache_node_ids,
            seed=settings.seed,
        )
        with _row_cache_budget.taking(
            NODE_CACHE_FACTOR * n_rows if cache_node_ids else n_rows, cache_capacity
        ):
            model = estimator.fit(instances)
            clean_up_shuffle_files(spark, n_rows)
        return cls(model)

    def predict(self, points: DataFrame) -> DataFrame:
        """Add the ``predicted`` class and each class's probability."""
        scored_df = self.model.transform(
            points.withColumn("_features", array_to_vector("point"))
        )
        probabilities = vector_to_array(F.col("_probabilities"))
        probability_cols = (
            probabilities[code].alias(name)
            for code, name in enumerate(PROBABILITY_COLUMNS)
        )
        return scored_df.select(
            *points.columns, F.expr("int(_prediction) AS predicted"), *probability_cols
        )

    def importances(self) -> list[float]:
        """Return each feature's normalised mean decrease in impurity."""
        return self.model.featureImportances.toArray().tolist()

    def save(self, folder: str) -> dict:
        self.model.write().overwrite().save(f"{folder}/trees")
        return {}

    @classmethod
    def load(cls, _spark: SparkSession, folder: str, _settings: dict) -> "Forest":
        return cls(_Model.load(f"{folder}/trees"))
