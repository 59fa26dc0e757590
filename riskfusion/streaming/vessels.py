"""Streaming jobs for the live ship-tracking feed."""

from pyspark.sql import DataFrame, SparkSession

from riskfusion.functions.dates import utc_day
from riskfusion.functions.geo import within_box
from riskfusion.operators.splits import get_distinct_dates
from riskfusion.presets import FOCUS_BOX, BoundingBox
from riskfusion.schemas import TABLES, to_ddl
from riskfusion.session import create_local_dataframe, repartition_for_parallelism
from riskfusion.sources.stores import EventStore
from riskfusion.sources.tables import Inputs
from riskfusion.sources.vessels import decode_vessels
from riskfusion.storage import JobOutput, cached
from riskfusion.streaming.runner import process_available_files
from riskfusion.streaming.ship_counts import ShipCounts

FEED = "vessel_messages"
# A backlog is processed in batches of this size, so completed batches are kept if a later one fails.
FILES_PER_BATCH = 1000


def vessel_capture_stream(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    box: BoundingBox = FOCUS_BOX,
) -> DataFrame:
    """Store each decoded ship message in the bounding box exactly once, despite late data, duplicates or restarts."""
    output = JobOutput(spark, output_dir)
    schema = decode_vessels(
        create_local_dataframe(spark, [], to_ddl(TABLES[FEED]))
    ).schema
    store = EventStore(
        spark,
        output.path("vessel_capture"),
        schema,
        "message_id",
        utc_day("received_at"),
    )

    def store_new_messages(messages: DataFrame, batch_id: int) -> None:
        # Duplicates have the same timestamp as the original, so deduplication only needs to scan the batch's dates.
        with cached(_inside(messages, box)) as messages_in_box:
            store.append_new(
                messages_in_box,
                ["received_at"],
                batch_id,
                get_distinct_dates(messages_in_box, store.day),
            )

    process_available_files(
        spark,
        FEED,
        inputs,
        store_new_messages,
        output.path("progress/vessel_capture"),
        files_per_batch,
    )
    return store.read().select(*store.schema.names)


def run_vessels_daily_stream(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    box: BoundingBox = FOCUS_BOX,
) -> DataFrame:
    """Update daily counts of ships, tankers and anchored ships in the bounding box from the live feed.

    Updates are incremental, so a day's earlier messages are never recounted. Distinct counts are exact,
    a late message counts towards the day of its timestamp, and a replayed batch is counted only once.
    """
    output = JobOutput(spark, output_dir)
    counts = ShipCounts(
        spark, output.path("vessels_daily"), output.path("vessels_daily_facts")
    )

    def update_counts(messages: DataFrame, batch_id: int) -> None:
        counts.add(_inside(messages, box), batch_id)

    process_available_files(
        spark,
        FEED,
        inputs,
        update_counts,
        output.path("progress/vessels_daily"),
        files_per_batch,
    )
    return counts.read()


def _inside(messages: DataFrame, box: BoundingBox) -> DataFrame:
    return decode_vessels(repartition_for_parallelism(messages)).filter(within_box(box))
