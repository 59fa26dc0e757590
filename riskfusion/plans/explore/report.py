"""Exploratory report that runs the profiling jobs together and writes their results to one directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskfusion.operators import profiling, rollups
from riskfusion.operators.cleaning import union_tagged
from riskfusion.plans.explore import feeds as feed_profiles
from riskfusion.plans.explore import history
from riskfusion.presets import FOCUS_BOX
from riskfusion.session import map_concurrently
from riskfusion.sources.feeds import Feeds
from riskfusion.sources.media import event_date
from riskfusion.sources.tables import Inputs
from riskfusion.storage import JobOutput, checkpoint

# Feeds that are checkpointed because they require a shuffle or parsing, with the columns the report uses.
_SHARED_COLUMNS = {
    "media": (
        "event_day",
        "quad_class",
        "goldstein_scale",
        "avg_tone",
        "num_mentions",
        "num_articles",
        "action_geo_country_code",
    ),
    "flights": ("fecha", "origin_country", "baro_altitude", "velocity", "on_ground"),
    "advisories": (
        "doc_id",
        "line_no",
        "referencia",
        "fecha",
        "nombre",
        "mes",
        "es_update",
    ),
}

_STANDALONE_JOBS = (
    history.feature_summary,
    history.feature_box_stats,
    history.feature_histograms,
    history.feature_correlations,
    history.target_correlations,
    history.class_balance,
    history.risk_by_weekday_month,
    feed_profiles.violent_events_by_day,
    feed_profiles.incident_severity_by_region,
)


def exploratory_report(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Profile all feeds and the labelled history, write the report tables, and return the overview table.

    Each table is named after the equivalent job. Expensive feeds are decoded once and reused for all tables.
    """
    output = JobOutput(spark, output_dir)
    feeds = Feeds(spark, inputs)
    feeds.media, feeds.flights, feeds.advisories = map_concurrently(
        spark,
        lambda name: checkpoint(getattr(feeds, name).select(*_SHARED_COLUMNS[name])),
        _SHARED_COLUMNS,
    )
    table_builders = {
        "overview": partial(_overview, feeds),
        "source_category_counts": partial(feed_profiles.category_counts, feeds),
        "source_histograms": partial(feed_profiles.histograms, feeds),
        **{job.__name__: partial(job, spark, inputs) for job in _STANDALONE_JOBS},
        "source_measure_summary": partial(feed_profiles.measure_summary, feeds),
        "advisory_month_types": partial(feed_profiles.month_types, feeds),
        "media_daily": partial(rollups.media_daily, feeds.media),
    }
    return map_concurrently(
        spark, lambda name: output.table(name, table_builders[name]()), table_builders
    )[0]


def _overview(feeds: Feeds) -> DataFrame:
    datasets = {
        "conflict": (feeds.conflict, "event_date"),
        "conflict_focus": (feeds.conflict_within(FOCUS_BOX), "event_date"),
        "media": (feeds.media, event_date()),
        "flights": (feeds.flights, "fecha"),
        "incidents": (feeds.incidents, "fecha"),
        "advisories": (feeds.advisories, "fecha"),
        "area_days": (feeds.table("area_days"), "fecha"),
    }
    return union_tagged(
        {
            name: profiling.compute_date_coverage(*args)
            for name, args in datasets.items()
        },
        "dataset",
    )
