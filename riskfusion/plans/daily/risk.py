"""Jobs that build the labelled daily risk table from five feeds and refresh it with late-arriving events."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.operators import joins, profiling, rollups, rules, windows
from riskfusion.plans.ingest.media import backfill_store
from riskfusion.presets import (
    BACKFILL_PERIOD,
    FOCUS_BOX,
    FOCUS_REGION,
    SOURCE_COUNT_COLUMNS,
    STUDY_PERIOD,
    BoundingBox,
    Period,
    Thresholds,
)
from riskfusion.schemas import MEASURES
from riskfusion.session import run_concurrently
from riskfusion.sources import conflict
from riskfusion.sources.advisories import get_original_advisories
from riskfusion.sources.feeds import Feeds
from riskfusion.sources.stores import SEED_GENERATION, EventStore, Snapshot
from riskfusion.sources.tables import Inputs
from riskfusion.storage import JobOutput

DAILY_TABLE = "daily_risk"


def daily_risk_table(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    box: BoundingBox = FOCUS_BOX,
    focus_region: str = FOCUS_REGION,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Aggregate and join five feeds into one labelled row per day, with calendar columns and trailing means.

    Also writes the days with any recorded activity to ``active_days`` and reports the number of days per risk level.
    """
    output = JobOutput(spark, output_dir)
    daily_df = output.table(
        DAILY_TABLE,
        build_daily_risk_table(
            Feeds(spark, inputs), period, box, focus_region, thresholds
        ),
    )
    run_concurrently(
        spark,
        lambda: output.table("active_days", daily_df.filter(rules.is_active())),
        lambda: output.report(days_per_level=daily_df.groupBy("nivel_riesgo").count()),
    )
    return daily_df


def active_days(
    spark: SparkSession,
    inputs: Inputs,
    period: Period = STUDY_PERIOD,
    min_sources: int = 1,
) -> DataFrame:
    """Filter the daily risk table to days with data from at least ``min_sources`` feeds."""
    return build_daily_risk_table(Feeds(spark, inputs), period).filter(
        rules.is_active(min_sources=min_sources)
    )


def daily_feed_coverage(
    spark: SparkSession, inputs: Inputs, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute each feed's date coverage in the daily risk table, and identify feeds that end before the period does."""
    return profiling.source_coverage(
        build_daily_risk_table(Feeds(spark, inputs), period),
        SOURCE_COUNT_COLUMNS,
        period,
    )


def build_daily_risk_table(
    feeds: Feeds,
    period: Period,
    box: BoundingBox = FOCUS_BOX,
    focus_region: str = FOCUS_REGION,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Build the daily risk table as a single query plan. Feeds are pre-aggregated so only daily rows are joined."""
    rollup_dfs = (
        rollups.conflict_daily(feeds.conflict, box=box),
        rollups.media_daily(feeds.media),
        rollups.flights_daily(feeds.flights),
        rollups.incidents_daily(feeds.incidents, region=focus_region),
        rollups.advisories_daily(get_original_advisories(feeds.advisories)),
    )
    in_period = F.col("fecha").between(*period)
    spine_df = joins.build_date_spine(feeds.spark, period)
    return _add_labels_and_features(
        joins.join_daily_rollups(spine_df, (df.filter(in_period) for df in rollup_dfs)),
        thresholds,
    )


def _add_labels_and_features(
    measures_df: DataFrame, thresholds: Thresholds | None = None
) -> DataFrame:
    return windows.add_daily_features(
        rules.label_risk(measures_df, rules=rules.with_thresholds(thresholds or {}))
    )


def daily_risk_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    backfill_period: Period = BACKFILL_PERIOD,
) -> DataFrame:
    """Merge newly landed conflict and news events into their stores, and recompute the affected days.

    ``previous_level`` is a day's risk level before the latest append to the stores. The snapshot records which store
    generation it reflects, so the refresh is idempotent and an interrupted run resumes with the events already stored.
    """
    output = JobOutput(spark, output_dir)
    feeds = Feeds(spark, inputs)
    snapshot = Snapshot(spark, output.path("daily_risk_current"))
    existing_df = snapshot.read()
    stores_output = JobOutput(spark, output.path("refresh_stores"))
    generation = 1 + (
        SEED_GENERATION
        if existing_df is None
        else existing_df.select("generation").first()[0]
    )
    daily_df, conflict_store, media_store = run_concurrently(
        spark,
        lambda: (
            snapshot.replace(_build_initial_table(feeds, period))
            if existing_df is None
            else existing_df
        ),
        lambda: _update_conflict_store(feeds, stores_output, period, generation),
        lambda: backfill_store(
            inputs, stores_output, backfill_period, generation=generation
        ),
    )
    recomputed_dfs = [
        rollup_fn(store.on_days(affected_days)).fillna(0)
        for store, rollup_fn in (
            (conflict_store, rollups.conflict_daily),
            (media_store, rollups.media_daily),
        )
        if (affected_days := store.days_of(generation))
    ]
    if recomputed_dfs:
        measures_df = daily_df.select(
            "fecha", *MEASURES, F.col("nivel_riesgo").alias("previous_level")
        )
        updated_df = _add_labels_and_features(
            reduce(joins.overwrite_days, recomputed_dfs, measures_df)
        )
        daily_df = snapshot.replace(
            updated_df.withColumn("generation", F.lit(generation)).select(
                *daily_df.columns
            )
        )
    return daily_df.drop("generation")


def _build_initial_table(feeds: Feeds, period: Period) -> DataFrame:
    metadata_columns = {
        "previous_level": F.col("nivel_riesgo"),
        "generation": F.lit(SEED_GENERATION),
    }
    return build_daily_risk_table(feeds, period).withColumns(metadata_columns)


def _update_conflict_store(
    feeds: Feeds, output: JobOutput, period: Period, generation: int
) -> EventStore:
    seed_df = feeds.conflict
    store = EventStore(
        feeds.spark,
        output.path("conflict_store"),
        seed_df.schema,
        "event_id_cnty",
        F.col("event_date"),
    )
    store.seed(seed_df)
    incoming_df = conflict.filter_regional_events(
        conflict.flatten_pages(feeds.table("conflict_pages")), period
    )
    store.append_new(incoming_df, ["page_id", "item_no"], generation)
    return store
