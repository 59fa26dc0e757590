"""Consensus alerts with reasons, built from watch-area history or end to end from the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.labels import decode_label
from riskfusion.ml import features
from riskfusion.ml.ensemble import VERDICT_COLUMNS, Ensemble
from riskfusion.ml.features import Dataset
from riskfusion.operators.rules import ALERT_COLUMNS
from riskfusion.plans.daily.risk import DAILY_TABLE, daily_risk_table
from riskfusion.presets import AREA_DAY_KEY, SHOCK_FEATURES, STUDY_PERIOD, Period
from riskfusion.session import run_concurrently
from riskfusion.sources.tables import Inputs, read_history
from riskfusion.storage import JobOutput

STAGES = ("daily", "features", "models", "alerts")


def consensus_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every area-day with both tuned models, take the more conservative prediction, and add alert reasons.

    If ``model_dir`` is given, the models are loaded from it to score the history in ``inputs``. Otherwise they are fit
    on that history's training split, and saved if ``output_dir`` is set.
    """
    history = read_history(spark, inputs)
    dataset = Dataset.shock(history)
    ensemble = (
        Ensemble.load(spark, model_dir) if model_dir else Ensemble.fit(dataset.train)
    )
    if output_dir and not model_dir:
        ensemble.save(spark, JobOutput(spark, output_dir).path("models"))
    return _score_with_reasons(ensemble, dataset.rows, history).select(
        *AREA_DAY_KEY, "split", *VERDICT_COLUMNS, *ALERT_COLUMNS
    )


def score_features(df: DataFrame, model_dir: str) -> DataFrame:
    """Add both saved models' predictions and their consensus to a DataFrame of shock features. Labels are optional."""
    return Ensemble.load(df.sparkSession, model_dir).score(df)


def feeds_to_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    from_stage: str = STAGES[0],
) -> DataFrame:
    """Run the end-to-end pipeline: raw feeds, daily risk table, features, both tuned models and alerts with reasons.

    The stages are daily, features, models and alerts. Each writes its output under ``output_dir``, so the pipeline can
    be resumed from any stage with ``from_stage``.
    """
    if from_stage not in STAGES:
        raise ValueError(f"from_stage must be one of {', '.join(STAGES)}")
    output = JobOutput(spark, output_dir)
    stages_to_run = STAGES[STAGES.index(from_stage) :]
    if "daily" in stages_to_run:
        daily_risk_table(spark, inputs, output.folder, period)
    history = spark.read.parquet(output.path(DAILY_TABLE)).withColumn(
        "area_id", F.lit(0).cast("bigint")
    )
    if "features" in stages_to_run:
        output.table(
            "shock_features",
            features.add_split_column(features.build_shock_dataset(history)),
        )
    dataset = Dataset(spark.read.parquet(output.path("shock_features")), SHOCK_FEATURES)
    ensemble = (
        Ensemble.fit(dataset.train)
        if "models" in stages_to_run
        else Ensemble.load(spark, output.path("models"))
    )

    def write_alerts() -> DataFrame:
        alerts = _score_with_reasons(ensemble, dataset.rows, history).withColumn(
            "nivel_riesgo", decode_label("target")
        )
        return output.table(
            "alerts",
            alerts.select(
                "fecha", "split", "nivel_riesgo", *VERDICT_COLUMNS, *ALERT_COLUMNS
            ),
        )

    if "models" in stages_to_run:
        return run_concurrently(
            spark, write_alerts, lambda: ensemble.save(spark, output.path("models"))
        )[0]
    return write_alerts()


def _score_with_reasons(
    ensemble: Ensemble, df: DataFrame, history: DataFrame
) -> DataFrame:
    reasons = features.alert_reasons(history).select(*AREA_DAY_KEY, *ALERT_COLUMNS)
    return ensemble.score(df).join(reasons, list(AREA_DAY_KEY))
