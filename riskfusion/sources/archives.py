"""Read zipped, headerless TSV files. Python only decompresses the archives; Spark splits lines and casts fields."""

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.payloads import with_pushdown_barrier
from riskfusion.functions.text import LINE_END
from riskfusion.operators.cleaning import coerce_types
from riskfusion.operators.ranking import add_row_numbers
from riskfusion.schemas import Schema
from riskfusion.storage import Scratch

CHUNK_BYTES = 4 << 20
# Parsing is much slower than decompression, so text from archives above this uncompressed size is worth shuffling.
LARGE_ARCHIVE_BYTES = 32 << 20
# ZIP header positions of the first member's uncompressed size (high byte first), and a typical compression ratio for text.
_SIZE_BYTE_POSITIONS = (26, 25, 24, 23)
TYPICAL_COMPRESSION_RATIO = 5
_CHUNK_TYPE = pa.struct(
    [("first_line", pa.int32()), ("text", pa.string()), ("error", pa.string())]
)


def decompress_archives(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Replace each ZIP ``content`` with the ``text`` of its first member, in line-aligned chunks.

    ``first_line`` is a chunk's starting line number. A corrupt archive yields a single row with ``error`` and no text.
    Each task holds about one decompressed chunk in memory at a time, regardless of the uncompressed size.
    """

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, chunks, buffered_size = [], [], 0
            for row_index, content in enumerate(batch["content"]):
                for chunk in _iter_chunks(content.as_py(), chunk_bytes):
                    row_indices.append(row_index)
                    chunks.append(chunk)
                    buffered_size += len(chunk.get("text", ""))
                    if buffered_size >= chunk_bytes:
                        yield _build_chunk_batch(batch, row_indices, chunks)
                        row_indices, chunks, buffered_size = [], [], 0
            if row_indices:
                yield _build_chunk_batch(batch, row_indices, chunks)

    passthrough_ddl = archives.drop("content").schema.toDDL()
    return archives.mapInArrow(
        decompress_batches,
        f"{passthrough_ddl}, first_line int, text string, error string",
    )


def decompress_and_rebalance(
    archives: DataFrame,
    large_bytes: int = LARGE_ARCHIVE_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``decompress_archives``, but rebalance the chunks of large archives by size to parse them in parallel.

    Text from smaller archives is not shuffled.
    """
    declared_size = F.conv(
        F.hex(
            F.concat(*(F.substring("content", pos, 1) for pos in _SIZE_BYTE_POSITIONS))
        ),
        16,
        10,
    )
    # An archive written as a stream has no size in its local header.
    estimated_size = F.greatest(
        declared_size.try_cast("bigint"),
        F.length("content").cast("bigint") * TYPICAL_COMPRESSION_RATIO,
        F.lit(0),
    )
    small = archives.filter(estimated_size <= large_bytes)
    large = archives.filter(estimated_size > large_bytes)
    return decompress_archives(small, chunk_bytes).union(
        decompress_archives(large, chunk_bytes).hint("rebalance")
    )


def _iter_chunks(content: bytes | None, chunk_bytes: int) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        if not archive.infolist():
            raise zipfile.BadZipFile("the archive has no member")
        # The checksum is only verified at EOF, so read the whole member once before yielding any lines.
        with archive.open(archive.infolist()[0]) as member:
            while member.read(chunk_bytes):
                pass
    except Exception as error:
        yield {"error": f"{type(error).__name__}: {error}"}
        return
    with archive.open(archive.infolist()[0]) as member:
        first_line, has_more = 1, True
        while has_more:
            block = member.read(chunk_bytes) + member.readline()
            yield {
                "first_line": first_line,
                "text": block.decode("utf-8", errors="replace"),
            }
            first_line, has_more = first_line + block.count(b"\n"), member.peek(1)


def _build_chunk_batch(
    batch: pa.RecordBatch, row_indices: list[int], chunks: list[dict]
) -> pa.RecordBatch:
    passthrough_batch = batch.drop_columns("content").take(row_indices)
    columns = passthrough_batch.columns + pa.array(chunks, _CHUNK_TYPE).flatten()
    return pa.record_batch(
        columns, names=passthrough_batch.schema.names + _CHUNK_TYPE.names
    )


def parse_tsv_records(chunks: DataFrame, schema: Schema) -> DataFrame:
    """Parse each non-empty line into a typed row with its ``line_no``, and emit one ``error`` row per corrupt archive.

    Fields map to ``schema`` by position; extra fields are dropped, and missing or empty ones become null. Records and
    errors are produced in a single pass, so the decompressed text never needs to be persisted.
    """
    passthrough_columns = [
        name for name in chunks.columns if name not in ("first_line", "text")
    ]
    field_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(schema)
    )
    records = (
        chunks.select(
            *passthrough_columns,
            "first_line",
            F.posexplode_outer(F.split("text", LINE_END)).alias("offset", "line"),
        )
        .filter("line != '' OR error IS NOT NULL")
        .withColumn("fields", with_pushdown_barrier(F.split("line", "\t")))
        .selectExpr(
            *passthrough_columns, "first_line + offset AS line_no", *field_exprs
        )
    )
    return coerce_types(records, schema)


def split_into_batches(
    archives: DataFrame, order_by: str, batch_size: int, scratch: Scratch
) -> dict[int, DataFrame]:
    """Split archives into batches of about ``batch_size``, keyed by lowest ``order_by`` value. Ties share a batch."""
    n_archives, min_value = archives.select(F.count("*"), F.min(order_by)).first()
    if n_archives <= batch_size:
        return {min_value: archives} if n_archives else {}
    ranked = add_row_numbers(
        archives.select(order_by, "file_id").toDF("start", "tie"), [], ["start", "tie"]
    )
    starts = sorted(
        {
            row["start"]
            for row in ranked.filter(f"(row_no - 1) % {batch_size} = 0").collect()
        }
    )
    # Archives arrive in any order. Writing them once, partitioned by batch, avoids a full scan for every batch.
    batch_start = F.array_max(
        F.filter(F.lit(starts), lambda start: start <= F.col(order_by))
    )
    partitioned = scratch.store(
        archives.withColumn("batch", batch_start), partition_by=["batch"]
    )
    return {
        start: partitioned.filter(F.col("batch") == start).drop("batch")
        for start in starts
    }
