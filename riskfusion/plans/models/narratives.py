"""Text analysis jobs: classification of conflict event narratives, and topic clustering across all text feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.text import strip
from riskfusion.ml import label_metrics
from riskfusion.ml.text_classifier import TextClassifier
from riskfusion.ml.text_clusters import cluster_texts
from riskfusion.operators.cleaning import dedupe_first, union_tagged
from riskfusion.operators.splits import TEST, TRAIN, VAL, filter_splits, temporal_split
from riskfusion.session import run_concurrently, repartition_for_parallelism
from riskfusion.sources import advisories, web
from riskfusion.sources.tables import Inputs, read_table
from riskfusion.storage import JobOutput, Scratch

SAVED_MODEL = "narrative_types"


def narrative_classification(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train an event type classifier on conflict narratives, classify every event, and save the model.

    The vocabulary, term weights and classifier are fit only on labelled events in the training split. The model is
    evaluated on holdout data against a majority-class baseline.
    """
    output = JobOutput(spark, output_dir)
    raw_events = read_table(spark, inputs, "conflict_events")
    deduped = dedupe_first(
        raw_events,
        ["event_id_cnty"],
        [F.desc("notes"), F.desc("event_type"), F.desc("event_date")],
    )
    label = F.nullif(F.lower(strip("event_type")), F.lit("")).alias("label")
    with Scratch(spark) as scratch:
        narratives = scratch.store(
            deduped.select(
                "event_id_cnty", F.col("event_date").alias("fecha"), label, "notes"
            )
        )
        events = temporal_split(
            repartition_for_parallelism(narratives, "event_id_cnty")
        )
        train_df = filter_splits(events, TRAIN).dropna(subset="label")
        classifier = TextClassifier.fit(train_df, "event_id_cnty", "notes", "label")
        predictions = classifier.classify(events, "notes", "event_id_cnty").selectExpr(
            "event_id_cnty",
            "fecha AS event_date",
            "split",
            "label",
            "predicted",
            "score",
        )
        saved_predictions, _ = run_concurrently(
            spark,
            lambda: output.table("narrative_types", predictions),
            lambda: classifier.save(output.model_path(SAVED_MODEL)),
        )
    _report_metrics(saved_predictions, output)
    return saved_predictions


def classify_narratives(
    df: DataFrame, model_dir: str, text_column: str = "notes"
) -> DataFrame:
    """Add ``predicted`` and ``score`` columns using the text classifier saved under ``model_dir``."""
    return TextClassifier.load(df.sparkSession, f"{model_dir}/{SAVED_MODEL}").classify(
        df, text_column
    )


def narrative_clusters(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Cluster conflict event, incident, advisory and headline texts into ``k`` topics, with their top terms.

    Reports each cluster's size, top terms and record count per feed, as well as the total inertia.
    """
    output = JobOutput(spark, output_dir)
    reports = advisories.extract_report_blocks(
        read_table(spark, inputs, "advisory_pages")
    )
    texts_by_feed = {
        "conflict": read_table(spark, inputs, "conflict_events").select("notes"),
        "incidents": read_table(spark, inputs, "maritime_incidents").select(
            "descripcion"
        ),
        "advisories": reports.select("descripcion"),
        "news": web.extract_articles(read_table(spark, inputs, "web_pages")).select(
            "titulo"
        ),
    }
    with Scratch(spark) as scratch:
        records = scratch.store(
            union_tagged(
                {feed: texts.toDF("text") for feed, texts in texts_by_feed.items()},
                "feed",
            )
        )
        assignments, clusters = cluster_texts(records, "text", k)
        clustered_counts = (
            records.groupBy("feed", "text").count().join(assignments, "text")
        )
        output.report(
            themes=clusters,
            theme_inertia=clusters.agg(
                F.count("*").alias("k"), F.sum("inertia").alias("inertia")
            ),
            theme_records=clustered_counts.groupBy("cluster", "feed").agg(
                F.sum("count").alias("n_records")
            ),
        )
    # Safe to broadcast: one row per cluster.
    return assignments.join(F.broadcast(clusters), "cluster").select(
        *assignments.columns, "top_terms"
    )


def _report_metrics(predictions: DataFrame, output: JobOutput) -> None:
    confusion_counts = (
        predictions.dropna(subset="label")
        .groupBy("split", "label", "predicted")
        .agg(F.count("*").alias("n"))
    )
    confusion = output.table("reports/narrative_confusion", confusion_counts)
    majority_class = (
        filter_splits(confusion, TRAIN)
        .groupBy("label")
        .sum("n")
        .orderBy(F.desc("sum(n)"), "label")
        .first()
    )
    holdout_counts = filter_splits(confusion, VAL, TEST)
    baseline_prediction = F.lit(majority_class and majority_class.label).cast("string")
    counts_by_model = union_tagged(
        {
            "complement_nb": holdout_counts,
            "commonest_label": holdout_counts.withColumn(
                "predicted", baseline_prediction
            ),
        },
        "model",
    )
    output.report(
        narrative_scores=label_metrics.compute_summary_metrics(
            counts_by_model, ["model", "split"]
        ),
        narrative_classes=label_metrics.compute_class_metrics(
            holdout_counts, ["split"]
        ),
    )
