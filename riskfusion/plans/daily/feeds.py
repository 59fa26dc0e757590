"""Daily rollups of individual feeds."""

from pyspark.sql import DataFrame, SparkSession

from riskfusion.operators import rollups
from riskfusion.sources.advisories import get_original_advisories
from riskfusion.sources.feeds import Feeds
from riskfusion.sources.tables import Inputs


def conflict_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count conflict events, violent events and fatalities per day, for the whole region and for the focus box."""
    return rollups.conflict_daily(Feeds(spark, inputs).conflict)


def media_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate daily news volume, hostility and coverage over all stored events after deduplication."""
    return rollups.media_daily(Feeds(spark, inputs).media)


def flights_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate air traffic per requested day: total, airborne and grounded observations, mean altitude and speed."""
    return rollups.flights_daily(Feeds(spark, inputs).flights)


def advisories_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count original maritime advisories by day and type, excluding updates and duplicate pages."""
    return rollups.advisories_daily(
        get_original_advisories(Feeds(spark, inputs).advisories)
    )


def vessels_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count distinct vessels, tankers and anchored vessels per day, and compute the mean speed."""
    return rollups.vessels_daily(Feeds(spark, inputs).vessels)


def hotspots_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count satellite hotspot detections per day, and compute total and maximum radiative power."""
    return rollups.hotspots_daily(Feeds(spark, inputs).hotspots)
