"""Ingestion of flight states, vessel messages, satellite hotspots and the manually curated incident list."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.dates import SECONDS_PER_HOUR
from riskfusion.functions.geo import within_box
from riskfusion.operators import joins, rollups
from riskfusion.presets import (
    FLIGHT_BOXES,
    FOCUS_BOX,
    INCIDENT_SOURCE,
    KEY_DATES,
    BoundingBox,
)
from riskfusion.schemas import FLIGHT_STATE
from riskfusion.sources import flights, hotspots
from riskfusion.sources.feeds import Feeds
from riskfusion.sources.tables import Inputs
from riskfusion.storage import JobOutput, cached


def flight_state_flatten(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flatten the air-traffic API responses into one typed row per aircraft observation."""
    return Feeds(spark, inputs).flights


def flight_history_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    dates: Mapping[date, str] = KEY_DATES,
    boxes: Mapping[str, BoundingBox] = FLIGHT_BOXES,
) -> DataFrame:
    """Build the history of daytime aircraft observations within the bounding boxes on the labelled dates.

    Each observation is matched on its own timestamp and position rather than the request parameters, and counts
    towards every box that contains it.
    """
    output = JobOutput(spark, output_dir)
    feeds = Feeds(spark, inputs)
    observations = joins.join_observation_windows(
        feeds.flights.drop("fecha", "region"), dates, boxes, time="last_contact"
    )
    window_columns = ("fecha", "label", "region", "begin_ts", "end_ts")
    history = output.table(
        "flight_history",
        observations.select("request_id", "state_no", *window_columns, *FLIGHT_STATE),
    )
    output.report(
        failed_requests=flights.failed_requests(feeds.table("flight_responses")),
        observations_per_window=history.groupBy("fecha", "label", "region").count(),
    )
    return history


def flight_latest_snapshot(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the aircraft observed in the focus bounding box in the hour up to the latest request.

    If there are no observations, the previous snapshot is not overwritten.
    """
    feeds = Feeds(spark, inputs)
    latest_request_ts = F.lit(
        feeds.table("flight_responses")
        .select(F.unix_seconds(F.max("requested_at")))
        .first()[0]
    ).cast("bigint")
    is_recent = F.col("last_contact").between(
        latest_request_ts - SECONDS_PER_HOUR, latest_request_ts
    )
    with cached(
        feeds.flights.filter(is_recent & within_box(FOCUS_BOX)).drop("fecha", "region")
    ) as snapshot:
        return (
            snapshot
            if snapshot.isEmpty()
            else JobOutput(spark, output_dir).table("flight_snapshot", snapshot)
        )


def vessel_message_decode(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode the logged vessel position and identity messages into one flat, deduplicated table."""
    return Feeds(spark, inputs).whole_vessel_messages


def hotspot_ingest(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Combine the CSV responses for both satellite sensors into one hotspot table, tagged by sensor.

    The written table also retains the sensor-specific columns. Failed and non-CSV responses are reported.
    """
    output = JobOutput(spark, output_dir)
    feeds = Feeds(spark, inputs)
    output.report(
        failed_hotspot_files=hotspots.get_failed_files(feeds.table("hotspot_files"))
    )
    return output.table("hotspots", feeds.hotspots).drop("further")


def incident_daily_ingest(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the manually curated maritime incident list and its daily severity rollup, and return the rollup."""
    output = JobOutput(spark, output_dir)
    incidents = Feeds(spark, inputs).incidents
    output.table("incidents", incidents.withColumn("source", F.lit(INCIDENT_SOURCE)))
    return output.table("incidents_daily", rollups.incidents_daily(incidents))
