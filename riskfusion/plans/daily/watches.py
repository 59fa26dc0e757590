"""Run the risk pipeline concurrently for multiple watch configurations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskfusion.operators.cleaning import union_tagged
from riskfusion.plans.daily import news, risk
from riskfusion.plans.ingest import conflict
from riskfusion.presets import WATCH_CONFIGS, WatchConfig
from riskfusion.session import map_concurrently, run_concurrently
from riskfusion.sources.tables import Inputs, get_table_path
from riskfusion.storage import JobOutput

COMMON_TABLES = ("flight_responses", "maritime_incidents", "advisory_pages")


def configured_risk_run(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    profiles: Mapping[str, WatchConfig] = WATCH_CONFIGS,
) -> DataFrame:
    """Run conflict ingestion, news filtering and risk labelling for each profile, and union the daily tables.

    Each profile writes its conflict events, news events and daily table to ``profiles/<name>`` to keep runs isolated.
    """
    output = JobOutput(spark, output_dir)

    def run_profile(name: str) -> DataFrame:
        config = profiles[name]
        profile_output = JobOutput(spark, output.path(f"profiles/{name}"))
        run_concurrently(
            spark,
            lambda: conflict.conflict_page_ingest(
                spark,
                inputs,
                profile_output.folder,
                config.period,
                config.countries,
                config.box,
            ),
            lambda: news.media_focus_events(
                spark, inputs, profile_output.folder, config.relevance
            ),
        )
        profile_inputs = {
            table: get_table_path(inputs, table) for table in COMMON_TABLES
        }
        profile_inputs |= {
            "conflict_events": profile_output.path(conflict.REGIONAL_TABLE),
            "media_events": profile_output.path(news.FOCUS_TABLE),
        }
        settings = (config.period, config.box, config.focus_region, config.thresholds)
        return risk.daily_risk_table(
            spark, profile_inputs, profile_output.folder, *settings
        )

    daily_df = union_tagged(
        dict(zip(profiles, map_concurrently(spark, run_profile, profiles))), "profile"
    )
    output.report(
        days_per_profile_and_level=daily_df.groupBy("profile", "nivel_riesgo").count()
    )
    return daily_df
