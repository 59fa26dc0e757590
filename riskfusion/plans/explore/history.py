"""Profiling jobs for the labelled daily history across all areas. Null measures are treated as 0, as in the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion import presets
from riskfusion.functions.labels import encode_label
from riskfusion.functions.numbers import sum_or_zero
from riskfusion.ml import features, metrics
from riskfusion.operators import correlation, joins, profiling, windows
from riskfusion.operators.splits import temporal_split
from riskfusion.plans.features.history import area_daily_features
from riskfusion.presets import Period
from riskfusion.schemas import MEASURES
from riskfusion.sources.tables import Inputs, read_history

DAILY_FEATURES = (*MEASURES, *presets.CALENDAR_FEATURES, *presets.TRAILING_MEANS)
RISK_CODE_COLUMN = "nivel_num"
HISTOGRAM_BINS = 30


def source_coverage(
    spark: SparkSession, inputs: Inputs, period: Period = presets.STUDY_PERIOD
) -> DataFrame:
    """Compute date coverage per area and feed, so that zero-filled gaps are not mistaken for inactivity."""
    return profiling.source_coverage(
        read_history(spark, inputs),
        presets.SOURCE_COUNT_COLUMNS,
        period,
        features.AREA_KEY,
    )


def class_balance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the risk level distribution overall, per split and per month, with class priors and balancing weights."""
    split_df = temporal_split(
        features.filter_labelled_days(read_history(spark, inputs))
    )
    scopes = F.array(F.lit("all"), "split", F.date_format("fecha", "yyyy-MM"))
    return metrics.compute_class_balance(
        split_df.withColumn("scope", F.explode(scopes)), "scope"
    )


def risk_by_weekday_month(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean risk code per weekday, pivoted by month."""
    labelled_df = features.filter_labelled_days(read_history(spark, inputs))
    with_calendar_df = labelled_df.withColumns(
        {"dia_semana": F.weekday("fecha"), "mes": F.month("fecha")}
    )
    month_numbers = {
        name.lower(): number for number, name in enumerate(presets.MONTH_NAMES, 1)
    }
    means_df = profiling.pivot_means(
        with_calendar_df, "dia_semana", "mes", month_numbers, F.col("target")
    )
    return joins.reindex_categories(
        means_df, presets.WEEKDAY_NAMES, "dia_semana", "dia_nombre"
    )


def feature_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Describe every daily measure: missing values, mean, standard deviation and exact quartiles."""
    return profiling.describe_columns(read_history(spark, inputs), list(MEASURES))


def feature_histograms(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute histograms of the six key daily features."""
    bins_per_feature = dict.fromkeys(presets.KEY_FEATURES, HISTOGRAM_BINS)
    return profiling.compute_histogram(
        read_history(spark, inputs).fillna(0), bins_per_feature
    )


def feature_box_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) for the six key features by risk level."""
    labelled_df = features.filter_labelled_days(read_history(spark, inputs)).fillna(0)
    return profiling.compute_box_stats(
        labelled_df, presets.KEY_FEATURES, "nivel_riesgo"
    )


def feature_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find constant, sparse and highly skewed features before modelling."""
    return profiling.feature_audit(area_daily_features(spark, inputs), DAILY_FEATURES)


def feature_correlations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the correlation matrix of 17 daily features and the risk code.

    Unlabelled days are excluded only from pairs that involve the risk code.
    """
    encoded_df = (
        read_history(spark, inputs)
        .fillna(0)
        .withColumn(RISK_CODE_COLUMN, encode_label("nivel_riesgo"))
    )
    return correlation.compute_correlation_matrix(
        encoded_df, (*presets.CORRELATED_FEATURES, RISK_CODE_COLUMN)
    )


def target_correlations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank the daily features by their signed correlation with the risk level."""
    correlation_df = feature_correlations(spark, inputs)
    return correlation.rank_target_correlations(
        correlation_df, RISK_CODE_COLUMN, len(presets.CORRELATED_FEATURES)
    )


def collinear_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find highly correlated feature pairs in which one feature is redundant."""
    correlation_df = correlation.compute_correlation_matrix(
        area_daily_features(spark, inputs), DAILY_FEATURES
    )
    return correlation.find_collinear_pairs(correlation_df)


def escalation_episodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find runs of consecutive medium- or high-risk days per area, with duration, high-risk days and impact totals.

    ``ended_calm`` is true only if the next calendar day is labelled low risk. All steps share one shuffle, by area.
    """
    level = F.col("level")
    is_high_risk = F.col("level") == presets.ALTO
    history_df = read_history(spark, inputs).withColumn(
        "level", encode_label("nivel_riesgo")
    )
    history_df = history_df.withColumn(
        "calm_follows",
        windows.next_day("level", features.AREA_KEY).eqNullSafe(presets.BAJO),
    )
    elevated_risk_df = windows.find_consecutive_runs(
        history_df, level > presets.BAJO, features.AREA_KEY
    )
    return elevated_risk_df.groupBy(
        *features.AREA_KEY, F.col("run_start").alias("start_day")
    ).agg(
        F.max("fecha").alias("end_day"),
        F.count("*").alias("n_days"),
        F.count_if(is_high_risk).alias("n_alto"),
        F.min(F.when(is_high_risk, F.col("fecha"))).alias("first_alto_day"),
        sum_or_zero("acled_region_fatalities").alias("fatalities"),
        sum_or_zero("maritime_n_incidentes").alias("incidents"),
        sum_or_zero("ukmto_n_attacks").alias("attacks"),
        F.bool_or("calm_follows").alias("ended_calm"),
    )
