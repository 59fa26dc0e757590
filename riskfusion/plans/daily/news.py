"""Jobs for news about the focus conflict: relevant events, daily tone and top days by event count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.geo import region_of
from riskfusion.operators import profiling, rollups
from riskfusion.operators.cleaning import dedupe_first
from riskfusion.operators.ranking import get_top_k_rows
from riskfusion.presets import FOCUS_NEWS_FILTER, NEWS_BOXES, RelevanceFilter
from riskfusion.session import run_concurrently
from riskfusion.sources import media
from riskfusion.sources.tables import Inputs, read_table
from riskfusion.storage import JobOutput

FOCUS_TABLE = "media_focus_events"


def media_focus_events(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    relevance: RelevanceFilter = FOCUS_NEWS_FILTER,
) -> DataFrame:
    """Filter and deduplicate news about the focus conflict, add date and region, and write events and daily tone."""
    output = JobOutput(spark, output_dir)
    deduped_df = dedupe_first(
        _read_relevant_events(spark, inputs, relevance),
        ["global_event_id"],
        ["date_added"],
    )
    enriched_df = deduped_df.withColumns(
        {
            "fecha": media.event_date(),
            "region": region_of(NEWS_BOXES, *media.POSITION_FIELDS),
        }
    )
    events_df = output.table(FOCUS_TABLE, enriched_df)
    region_stats_df = events_df.rollup("region").agg(
        F.count("*").alias("n_events"),
        F.avg("goldstein_scale").alias("mean_goldstein"),
        F.avg("avg_tone").alias("mean_tone"),
    )
    run_concurrently(
        spark,
        lambda: output.table("media_tone_daily", _aggregate_daily_tone(events_df)),
        lambda: output.report(
            focus_period=profiling.compute_date_coverage(events_df, "fecha"),
            focus_regions=region_stats_df.fillna({"region": "all"}),
        ),
    )
    return events_df


def media_tone_daily(
    spark: SparkSession, inputs: Inputs, relevance: RelevanceFilter = FOCUS_NEWS_FILTER
) -> DataFrame:
    """Aggregate the daily tone of news about the focus conflict."""
    return _aggregate_daily_tone(
        media.deduplicate_events(_read_relevant_events(spark, inputs, relevance))
    )


def busiest_media_days(
    spark: SparkSession, inputs: Inputs, n_days: int = 5
) -> DataFrame:
    """Return the top ``n_days`` days by relevant news event count, breaking ties by earliest date."""
    top_days_df = get_top_k_rows(
        media_tone_daily(spark, inputs), [F.desc("gdelt_n_eventos"), "fecha"], n_days
    )
    return top_days_df.select("rank", "fecha", "gdelt_n_eventos", "gdelt_tono_promedio")


def _read_relevant_events(
    spark: SparkSession, inputs: Inputs, relevance: RelevanceFilter
) -> DataFrame:
    return media.filter_relevant_events(
        read_table(spark, inputs, "media_events"), relevance
    )


def _aggregate_daily_tone(events_df: DataFrame) -> DataFrame:
    return rollups.media_tone_daily(events_df).drop("gdelt_tono_std")
