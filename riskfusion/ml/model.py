"""Bundles a classifier with its preprocessing so that training and inference always use the same feature scaling."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskfusion.ml.additive import AdditiveClassifier
from riskfusion.ml.forest import Forest
from riskfusion.ml.knn import KnnClassifier
from riskfusion.ml.preprocessing import Projection, Scaler
from riskfusion.session import create_local_dataframe
from riskfusion.storage import WRITE_OPTIONS, is_committed

_CLASSIFIERS_BY_NAME = {
    cls.__name__: cls for cls in (AdditiveClassifier, KnnClassifier, Forest)
}


@dataclass(frozen=True)
class Encoder:
    """Selects and scales feature columns into a ``point`` array, with an optional PCA projection."""

    scaler: Scaler
    projection: Projection | None = None

    def encode(self, df: DataFrame) -> DataFrame:
        scaled_df = df.withColumn("point", self.scaler.point())
        return (
            scaled_df.withColumn("point", self.projection.of("point"))
            if self.projection
            else scaled_df
        )


@dataclass(frozen=True)
class Balance:
    """Training row counts per class code after resampling, and whether a class was too small to oversample."""

    class_sizes: list[int]
    fell_back: bool


@dataclass(frozen=True)
class RiskModel:
    encoder: Encoder
    classifier: AdditiveClassifier | KnnClassifier | Forest
    balance: Balance | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and the classifier's other outputs to a DataFrame with the model's feature columns."""
        return self.classifier.predict(self.encoder.encode(df)).drop("point")

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path``. The ``description`` metadata is written last, as the commit marker."""
        metadata = {
            "kind": type(self.classifier).__name__,
            "classifier": self.classifier.save(path),
            "balance": self.balance and asdict(self.balance),
            **asdict(self.encoder),
        }
        metadata_df = create_local_dataframe(
            spark, [(json.dumps(metadata),)], "value string"
        )
        metadata_df.write.options(**WRITE_OPTIONS).mode("overwrite").text(
            f"{path}/description"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load the model from ``path``. Raises FileNotFoundError if no committed model exists."""
        if not is_committed(spark, f"{path}/description"):
            raise FileNotFoundError(f"no saved model in {path}")
        metadata = json.loads(spark.read.text(f"{path}/description").first().value)
        return cls(
            Encoder(
                Scaler(**metadata["scaler"]),
                metadata["projection"] and Projection(**metadata["projection"]),
            ),
            _CLASSIFIERS_BY_NAME[metadata["kind"]].load(
                spark, path, metadata["classifier"]
            ),
            metadata["balance"] and Balance(**metadata["balance"]),
        )
