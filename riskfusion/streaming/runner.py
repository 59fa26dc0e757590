"""Run a stream until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.sources.tables import Inputs, stream_files, get_table_path
from riskfusion.streaming.ledger import FileLedger

# Number of low bits of a batch ID reserved for the micro-batch ID. The higher bits hold the file group number.
BATCH_BITS = 32


def process_available_files(
    spark: SparkSession,
    table: str,
    inputs: Inputs,
    process_batch: Callable[[DataFrame, int], object],
    progress_folder: str,
    files_per_batch: int | None = None,
    order: str | None = None,
) -> None:
    """Pass all data added to a table since the last run to ``process_batch`` in micro-batches, then stop.

    Batch IDs increase across runs. If ``order`` is given instead of ``files_per_batch``, the batches within a run are
    ordered by that column.

    An interrupted batch is replayed with the same ID on the next run, so ``process_batch`` must be idempotent. Jobs
    achieve this through their stored tables rather than streaming state: a watermark would let late duplicates
    through or drop late records, and state without a watermark would grow unbounded.
    """
    ledger = FileLedger(spark, progress_folder)
    ledger.admit(get_table_path(inputs, table), order)
    for file_group in ledger.pending():
        stream = stream_files(
            spark, file_group.folder, file_group.files, table, files_per_batch
        )
        if file_group.lowest is not None:
            stream = stream.filter(F.col(order) >= file_group.lowest)
        if file_group.below is not None:
            stream = stream.filter(F.col(order) < file_group.below)
        _run_streaming_query(
            stream,
            process_batch,
            file_group.number << BATCH_BITS,
            ledger.progress_folder(file_group.number),
        )
        ledger.finish(file_group)


def _run_streaming_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    batch_id_offset: int,
    checkpoint_dir: str,
) -> None:
    query = (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, batch_id_offset + batch_id
            )
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
