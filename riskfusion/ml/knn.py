"""K-nearest neighbours classification with distance-weighted voting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.operators.neighbours import NeighbourIndex
from riskfusion.presets import CLASSES
from riskfusion.storage import write_table

VOTE_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnClassifier:
    """KNN classifier over an ``index`` of ``point`` and ``target``. Distance ties are ordered by the index columns."""

    index: NeighbourIndex
    k: int
    metric: str

    def predict(self, points: DataFrame) -> DataFrame:
        """Add the ``predicted`` class, its ``vote_share`` and the nearest ``neighbours``."""
        return predict_by_weighted_vote(self.index.search(points, self.k, self.metric))

    def save(self, folder: str) -> dict:
        write_table(self.index.points, f"{folder}/points")
        return {"k": self.k, "metric": self.metric}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: dict) -> "KnnClassifier":
        return cls(
            NeighbourIndex(spark.read.parquet(f"{folder}/points"), settings["k"]),
            **settings,
        )


def predict_by_weighted_vote(df: DataFrame) -> DataFrame:
    """Predict each row's class by an inverse-distance-weighted vote of its ``neighbours``.

    If a row has exact matches, only those are counted. Ties go to the lowest class code.
    """
    weight = (
        "if(neighbours[0].distance = 0, double(voter.distance = 0), 1 / voter.distance)"
    )
    class_votes = (
        f"aggregate(neighbours, 0D, (total, voter) -> if(voter.target = {code}, total + {weight}, total))"
        for code in CLASSES
    )
    when_clauses = (
        f"WHEN _votes[{code}] > greatest(array_max(_votes) - {VOTE_TIE_TOLERANCE}, 0) THEN {code}"
        for code in CLASSES
    )
    total_votes = " + ".join(f"_votes[{code}]" for code in CLASSES)
    return (
        df.withColumn("_votes", F.expr(f"array({', '.join(class_votes)})"))
        .withColumn("predicted", F.expr(f"CASE {' '.join(when_clauses)} END"))
        .withColumn("vote_share", F.expr(f"_votes[predicted] / ({total_votes})"))
        .drop("_votes")
    )
