"""Ingestion and export of conflict events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.geo import within_box
from riskfusion.presets import (
    CONFLICT_COUNTRIES,
    FOCUS_BOX,
    STUDY_PERIOD,
    BoundingBox,
    Period,
)
from riskfusion.schemas import CONFLICT_EVENTS
from riskfusion.session import run_concurrently
from riskfusion.sources import conflict, files
from riskfusion.sources.tables import Inputs, read_table
from riskfusion.storage import JobOutput, Scratch

REGIONAL_TABLE = "conflict_region"


def conflict_page_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    countries: Sequence[str] = CONFLICT_COUNTRIES,
    box: BoundingBox = FOCUS_BOX,
) -> DataFrame:
    """Parse raw conflict API pages into the regional event table and its subset within the focus bounding box.

    Unparseable pages and events with invalid dates are reported without failing the job.
    """
    output = JobOutput(spark, output_dir)
    with Scratch(spark) as scratch:
        parsed = scratch.store(
            conflict.flatten_pages(read_table(spark, inputs, "conflict_pages"))
        )
        in_focus = F.coalesce(within_box(box), F.lit(False))
        events = conflict.filter_regional_events(parsed, period, countries).withColumn(
            "in_focus", in_focus
        )
        regional_events, *_ = run_concurrently(
            spark,
            lambda: output.table(REGIONAL_TABLE, events),
            lambda: output.table("conflict_focus", events.filter("in_focus")),
            lambda: output.report(
                conflict_page_problems=conflict.get_page_errors(parsed)
            ),
        )
    return regional_events


def conflict_csv_handover(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export the conflict table as CSV with a header, and return the data read back from those files."""
    csv_dir = JobOutput(spark, output_dir).path("conflict_events_csv")
    files.write_csv(read_table(spark, inputs, "conflict_events"), csv_dir)
    return files.read_csv(spark, csv_dir, CONFLICT_EVENTS)
