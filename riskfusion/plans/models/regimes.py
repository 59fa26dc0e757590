"""Conflict regime detection by clustering each area's monthly profiles."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfusion.ml import features
from riskfusion.ml.clustering import kmeans_sweep
from riskfusion.ml.moments import Moments
from riskfusion.ml.preprocessing import standard_scaler
from riskfusion.operators import profiling, rollups
from riskfusion.presets import MONTH_NAMES, REGIME_FEATURES
from riskfusion.session import create_local_dataframe
from riskfusion.sources.tables import Inputs, read_history
from riskfusion.storage import JobOutput, checkpoint

AREA_MONTH = ("area_id", "month_start")
REGIME_K_VALUES = (2, 3, 4, 5)
SILHOUETTE_TOLERANCE = 0.01
MIN_STDDEV = 1e-9


def monthly_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean conflict features and the share of elevated-risk days per area and month."""
    return rollups.compute_monthly_profile(
        features.build_model_dataset(read_history(spark, inputs)),
        REGIME_FEATURES,
        features.AREA_KEY,
    )


def regime_k_sweep(
    spark: SparkSession, inputs: Inputs, tolerance: float = SILHOUETTE_TOLERANCE
) -> DataFrame:
    """Compare area-month clusterings for k = 2 to 5 by inertia, silhouette score and Davies-Bouldin index.

    For large inputs, the silhouette score is estimated to within ``tolerance``.
    """
    return (
        RegimeClustering(monthly_profiles(spark, inputs), tolerance=tolerance)
        .sweep()
        .drop("silhouette_error")
    )


def monthly_regimes(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    tolerance: float = SILHOUETTE_TOLERANCE,
) -> DataFrame:
    """Cluster area-months into conflict regimes, selecting k by silhouette score. Risk labels do not affect the fit."""
    regimes = RegimeClustering(monthly_profiles(spark, inputs), tolerance=tolerance)
    JobOutput(spark, output_dir).report(
        regime_k_sweep=regimes.sweep(), regime_summary=regimes.summary()
    )
    return regimes.members.select(
        *AREA_MONTH, "k", "cluster", "distance", "pct_alto", "pct_medio"
    )


def regime_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each regime's feature means, their z-scores across regimes, and its months and risk shares."""
    summary_columns = ("n_months", "pct_alto", "pct_medio", "months")
    summary = RegimeClustering(monthly_profiles(spark, inputs)).summary()
    mean = F.col("value")
    feature_window = Window.partitionBy("feature")
    z_score = (mean - F.avg(mean).over(feature_window)) / (
        F.stddev_samp(mean).over(feature_window) + MIN_STDDEV
    )
    means = profiling.unpivot_columns(
        summary, REGIME_FEATURES, ["cluster", *summary_columns]
    )
    return means.select(
        "cluster",
        "feature",
        mean.alias("mean"),
        z_score.alias("z_score"),
        *summary_columns,
    )


class RegimeClustering:
    """Fits k-means to standardised monthly profiles for each k and selects the fit with the best silhouette score."""

    def __init__(
        self,
        profiles: DataFrame,
        counts: Sequence[int] = REGIME_K_VALUES,
        tolerance: float = SILHOUETTE_TOLERANCE,
    ) -> None:
        profiles = checkpoint(profiles)
        scaler = standard_scaler(
            Moments.of(profiles.withColumn("target", F.lit(0)), REGIME_FEATURES)
        )
        self._points = profiles.withColumn("point", scaler.point())
        self._candidates = kmeans_sweep(
            self._points, AREA_MONTH, counts, silhouette_tolerance=tolerance
        )
        self._chosen = max(
            self._candidates, key=lambda candidate: candidate.silhouette, default=None
        )

    def sweep(self) -> DataFrame:
        """Return one row of clustering metrics per candidate k."""
        rows = (
            (
                fit.k,
                int(fit.sizes.sum()),
                fit.inertia,
                candidate.silhouette,
                candidate.davies_bouldin,
                candidate is self._chosen,
            )
            + (candidate.silhouette_error,)
            for candidate in self._candidates
            for fit in [candidate.clustering]
        )
        schema = "k int, n_points bigint, inertia double, silhouette double, davies_bouldin double, chosen boolean"
        return create_local_dataframe(
            self._points.sparkSession, rows, f"{schema}, silhouette_error double"
        )

    @cached_property
    def members(self) -> DataFrame:
        """Profiles with ``k``, ``cluster`` and ``distance`` to the centroid; empty if too few profiles are distinct."""
        if self._chosen is None:
            return self._points.withColumns(
                {"k": F.lit(0), "cluster": F.lit(0), "distance": F.lit(0.0)}
            ).limit(0)
        clustering = self._chosen.clustering
        return clustering.assign(self._points, AREA_MONTH).withColumn(
            "k", F.lit(clustering.k)
        )

    def summary(self) -> DataFrame:
        """Return one row per regime with its size, calendar month names, and mean risk shares and features."""
        month_names = F.array_intersect(
            F.lit(list(MONTH_NAMES)), F.collect_set("mes_nombre")
        )
        means = (
            F.avg(column).alias(column)
            for column in ("pct_alto", "pct_medio", *REGIME_FEATURES)
        )
        clusters = self.members.groupBy("cluster")
        return clusters.agg(
            F.count("*").alias("n_months"),
            F.array_join(month_names, ", ").alias("months"),
            *means,
        )
