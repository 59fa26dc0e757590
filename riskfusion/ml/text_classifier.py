"""Complement naive Bayes (Rennie et al., 2003) text classification on TF-IDF features, for arbitrary label sets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.ml import tfidf
from riskfusion.operators.lookup import make_temp_column_name
from riskfusion.session import create_local_dataframe
from riskfusion.storage import Scratch, is_committed, store, write_table

# Capped because every term stores one weight per class, and the classes are collected to the driver.
MAX_CLASSES = 200
# Scores are compared at this precision so that floating-point error never breaks a tie.
DECIMALS = 11


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. ``vocabulary`` holds each ``term``, its ``idf`` and ``weights`` in sorted class order."""

    classes: Sequence[str]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, key_col: str, text_col: str, label_col: str
    ) -> "TextClassifier":
        """Fit on rows with a unique ``key_col`` and a non-null label. Rows without terms still count towards IDF."""
        class_sizes = dict(train_df.groupBy(label_col).count().take(MAX_CLASSES + 1))
        if len(class_sizes) > MAX_CLASSES:
            raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
        classes = sorted(class_sizes)
        term_counts_df = tfidf.count_terms(train_df, text_col, [key_col, label_col])
        complement_sums = (
            1 + F.sum(F.when(F.col(label_col) != label, F.col("value")).otherwise(0.0))
            for label in classes
        )
        with Scratch(train_df.sparkSession) as scratch:
            idf_df = scratch.store(
                tfidf.compute_idf(term_counts_df, sum(class_sizes.values()))
            )
            by_term = tfidf.compute_tfidf_vectors(
                term_counts_df, idf_df, key_col, [label_col]
            ).groupBy("term")
            sums_df = scratch.store(
                by_term.agg(
                    F.array(*complement_sums).cast("array<double>").alias("sums")
                )
            )
            totals = sorted(
                sums_df.select(F.posexplode("sums")).groupBy("pos").sum("col").collect()
            )
            weights = F.array(
                *(-F.log(F.col("sums")[i] / total) for i, total in totals)
            ).cast("array<double>")
            return cls(
                classes,
                store(
                    idf_df.join(sums_df, "term").select(
                        "term", "idf", weights.alias("weights")
                    )
                ),
            )

    def classify(
        self, df: DataFrame, text_col: str, key_col: str | None = None
    ) -> DataFrame:
        """Add the ``predicted`` class and its ``score``; both are null for texts with no in-vocabulary terms.

        Ties go to the first class. If no unique ``key_col`` is given, row IDs are generated and materialised first.
        """
        if key_col is None:
            key_col = make_temp_column_name()
            return self.classify(
                store(df.withColumn(key_col, F.monotonically_increasing_id())),
                text_col,
                key_col,
            ).drop(key_col)
        n_classes = len(self.classes)
        matched_terms_df = tfidf.join_vocabulary(
            tfidf.count_terms(df, text_col, [key_col]),
            self.vocabulary,
            key_col,
            8 * n_classes,
        )
        dot_products = (
            tfidf.aggregate_dot_products("weights", n_classes)
            .cast("array<double>")
            .alias("products")
        )
        by_text = matched_terms_df.withColumn(
            "value", F.col("count") * F.col("idf")
        ).groupBy(key_col)
        products_df = by_text.agg(
            dot_products, F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
        )
        rounded_scores = F.transform(
            "products", lambda product: F.round(product / F.col("length"), DECIMALS)
        )
        best_idx = (
            F.array_position(rounded_scores, F.array_max(rounded_scores)).cast("int")
            - 1
        )
        predicted = F.get(
            F.lit(list(self.classes)).cast("array<string>"), best_idx
        ).alias("predicted")
        predictions_df = products_df.select(
            key_col,
            predicted,
            (F.get("products", best_idx) / F.col("length")).alias("score"),
        )
        return df.drop("predicted", "score").join(predictions_df, key_col, "left")

    def save(self, path: str) -> None:
        """Overwrite the classifier at ``path``."""
        classes_df = create_local_dataframe(
            self.vocabulary.sparkSession,
            [(list(self.classes),)],
            "classes array<string>",
        )
        write_table(self.vocabulary, f"{path}/vocabulary")
        # Write inside the overwritten directory so an interrupted save cannot pair new weights with stale classes.
        write_table(classes_df, f"{path}/vocabulary/_meta/classes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load the classifier from ``path``. Raises FileNotFoundError if no committed classifier exists."""
        if not is_committed(spark, classes_path := f"{path}/vocabulary/_meta/classes"):
            raise FileNotFoundError(f"no saved classifier in {path}")
        return cls(
            spark.read.parquet(classes_path).first().classes,
            spark.read.parquet(f"{path}/vocabulary"),
        )
