"""Ingestion of the news feed: decoding exports, loading the latest ones and backfilling the event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.dates import stamp_range
from riskfusion.operators import joins
from riskfusion.operators.cleaning import dedupe_first
from riskfusion.presets import (
    BACKFILL_NEWS_FILTER,
    BACKFILL_PERIOD,
    LATEST_NEWS_FILTER,
    Period,
)
from riskfusion.schemas import MEDIA_EVENTS
from riskfusion.session import run_concurrently, repartition_for_parallelism
from riskfusion.sources import archives, media
from riskfusion.sources.files import read_binary_files
from riskfusion.sources.stores import SEED_GENERATION, EventStore
from riskfusion.sources.tables import Inputs, read_table
from riskfusion.storage import JobOutput, Scratch, checkpoint, exists


def media_archive_decode(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Decode the zipped news exports into one typed table that records each row's source file and line.

    Archives are read from ``folder`` if given, otherwise from ``media_files``. Corrupt archives are reported.
    """
    output = JobOutput(spark, output_dir)
    files = (
        read_binary_files(spark, folder)
        if folder
        else read_table(spark, inputs, "media_files")
    )
    decoded = output.table(
        "media_decoded",
        media.decode(repartition_for_parallelism(media.filter_export_files(files))),
        partition_by=["damaged"],
    )
    output.report(damaged_archives=media.get_corrupt_exports(decoded))
    return media.extract_export_events(decoded)


def media_latest_ingest(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load the exports listed in the manifests and write the relevant events, deduplicated by earliest arrival.

    Listed archives that are missing or corrupt are reported.
    """
    output = JobOutput(spark, output_dir)
    files = read_table(spark, inputs, "media_files")
    manifest_urls = output.table("media_announced", media.extract_manifest_urls(files))
    listed_exports = repartition_for_parallelism(media.filter_export_files(files)).join(
        manifest_urls, "url", "left_semi"
    )
    with Scratch(spark) as scratch:
        decoded = scratch.store(media.decode(listed_exports, LATEST_NEWS_FILTER))
        deduped = dedupe_first(
            media.extract_export_events(decoded),
            ["global_event_id"],
            media.ARRIVAL_ORDER,
        )
        missing_urls = manifest_urls.join(files, "url", "left_anti")
        latest_events, _ = run_concurrently(
            spark,
            lambda: output.table(
                "media_latest", deduped.select(*MEDIA_EVENTS, *media.ARRIVAL_ORDER)
            ),
            lambda: output.report(
                missing_archives=missing_urls,
                damaged_archives=media.get_corrupt_exports(decoded),
            ),
        )
    return latest_events


def media_pending_days(
    spark: SparkSession, inputs: Inputs, period: Period = BACKFILL_PERIOD
) -> DataFrame:
    """List the days with no loaded news export. Late-arriving events do not mark their event date as loaded."""
    return joins.find_pending_days(
        period, read_table(spark, inputs, "media_events"), "date_added"
    )


def media_backfill(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    period: Period = BACKFILL_PERIOD,
    files_per_batch: int = media.FILES_PER_BATCH,
) -> DataFrame:
    """Backfill the news event store under ``output_dir`` from the period's pending exports.

    Returns the store's contents, one row per event; ``is_new`` flags events that are not in ``media_events``.
    """
    store = backfill_store(
        inputs, JobOutput(spark, output_dir), period, files_per_batch
    )
    return store.read().select(
        *MEDIA_EVENTS, (F.col("generation") != SEED_GENERATION).alias("is_new")
    )


def backfill_store(
    inputs: Inputs,
    output: JobOutput,
    period: Period,
    files_per_batch: int = media.FILES_PER_BATCH,
    generation: int = 1,
) -> EventStore:
    """Seed the store from ``media_events`` once, then append events from pending exports in timestamp order.

    A batch is recorded in the load log after its events are written. If the job fails between the two steps, the batch
    is reprocessed without creating duplicates. Corrupt archives are reported and remain pending.
    """
    spark = output.spark
    load_log_path = output.path("media_loaded_files")
    seed_events = read_table(spark, inputs, "media_events")
    store = EventStore(
        spark,
        output.path("media_store"),
        seed_events.schema,
        "global_event_id",
        media.event_date(),
    )
    exports = media.filter_export_files(read_table(spark, inputs, "media_files"))
    _, pending_ids = run_concurrently(
        spark,
        lambda: store.seed(
            dedupe_first(seed_events, ["global_event_id"], ["date_added"])
        ),
        lambda: _find_pending_exports(exports, seed_events, load_log_path, period),
    )
    with Scratch(spark) as staging:
        pending_exports = repartition_for_parallelism(exports).join(
            pending_ids, "file_id", "left_semi"
        )
        for first_timestamp, batch in archives.split_into_batches(
            pending_exports, "file_stamp", files_per_batch, staging
        ).items():
            with Scratch(spark) as scratch:
                decoded = scratch.store(media.decode(batch, BACKFILL_NEWS_FILTER))
                store.append_new(
                    media.extract_export_events(decoded),
                    ["file_stamp", *media.ARRIVAL_ORDER],
                    generation,
                )
                report_name = (
                    f"reports/damaged_backfill_archives/batch={first_timestamp}"
                )
                loaded_files = batch.join(
                    output.table(report_name, media.get_corrupt_exports(decoded)),
                    "file_id",
                    "left_anti",
                )
                loaded_files.select("file_id", "file_stamp").write.parquet(
                    load_log_path, mode="append"
                )
    return store


def _find_pending_exports(
    exports: DataFrame, seed_events: DataFrame, load_log_path: str, period: Period
) -> DataFrame:
    """Return the ID and timestamp of the period's exports not covered by the seed events or the load log."""
    spark = exports.sparkSession
    file_timestamp = F.col("file_stamp")
    pending = exports.filter(file_timestamp.between(*stamp_range(*period))).select(
        "file_id", "file_stamp"
    )
    pending = pending.join(
        seed_events.select("date_added").distinct(),
        file_timestamp == F.col("date_added"),
        "left_anti",
    )
    if exists(spark, load_log_path):
        pending = pending.join(
            spark.read.schema(pending.schema).parquet(load_log_path),
            "file_id",
            "left_anti",
        )
    return checkpoint(pending)
