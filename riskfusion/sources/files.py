"""File readers and writers: CSV with headers for data exchange, and directories of saved pages or archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.operators.cleaning import replace_nan_with_null
from riskfusion.schemas import Schema, to_ddl

# RFC 4180 quoting. The explicit line separator preserves carriage returns inside quoted fields.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so file size determines read parallelism.
CSV_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting ``path``. Nulls and empty strings both become empty fields."""
    df.write.options(
        **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=CSV_ROWS_PER_FILE
    ).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read multiline CSV files with headers. Invalid UTF-8 bytes are replaced; empty fields and NaN become null."""
    return replace_nan_with_null(
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_DIALECT, multiLine=True)
        .csv(path)
    )


def read_binary_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read files recursively into the ``media_files`` schema. ``file_id`` is a hash of the file path."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "path AS url",
        "modificationTime AS fetched_at",
        "content",
    )


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read saved UTF-8 pages recursively into the ``advisory_pages`` schema, labelled by file name."""
    return read_binary_files(spark, directory).select(
        F.col("file_id").alias("doc_id"),
        F.regexp_extract("url", r"([^/]+?)(\.[^./]*)?$", 1).alias("source_label"),
        F.lit(None).cast("string").alias("mes"),
        "fetched_at",
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
