"""Streaming ingestion of the live news feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskfusion.presets import LATEST_NEWS_FILTER
from riskfusion.schemas import MEDIA_EVENTS, to_ddl
from riskfusion.session import repartition_for_parallelism
from riskfusion.sources import archives, media
from riskfusion.sources.stores import EventStore
from riskfusion.sources.tables import Inputs
from riskfusion.storage import JobOutput, Scratch
from riskfusion.streaming.runner import process_available_files


def run_media_file_stream(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    files_per_batch: int = media.FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally ingest relevant news events from new export archives, deduplicating across restarts.

    Archives are processed in ``file_id`` order, ``files_per_batch`` at a time, regardless of the layout or age of the
    Parquet files that contain them. The first row of each event is kept. Corrupt archives are reported.
    """
    output = JobOutput(spark, output_dir)
    schema = StructType.fromDDL(f"{to_ddl(MEDIA_EVENTS)}, file_id bigint, line_no int")
    store = EventStore(
        spark, output.path("media_live"), schema, "global_event_id", media.event_date()
    )

    def store_new_events(files: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as staging:
            batches = archives.split_into_batches(
                media.filter_export_files(files), "file_id", files_per_batch, staging
            )
            for first_id, batch_df in batches.items():
                with Scratch(spark) as scratch:
                    decoded_df = scratch.store(
                        media.decode(
                            repartition_for_parallelism(batch_df), LATEST_NEWS_FILTER
                        )
                    )
                    store.append_new(
                        media.extract_export_events(decoded_df),
                        media.ARRIVAL_ORDER,
                        batch_id,
                    )
                    output.table(
                        f"reports/damaged_live_archives/batch={first_id}",
                        media.get_corrupt_exports(decoded_df),
                    )

    process_available_files(
        spark,
        "media_files",
        inputs,
        store_new_events,
        output.path("progress/media_live"),
        order="file_id",
    )
    return store.read().select(*schema.names)
