"""Batch and stream readers for the input tables."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from riskfusion.operators.cleaning import replace_nan_with_null
from riskfusion.schemas import TABLES, to_ddl

Inputs = str | Mapping[str, str]
"""A job's input locations: a directory containing ``<table>.parquet`` for each table, or a table-to-path mapping."""

# By default a stream ignores files more than a week older than the newest it has seen, which can skip copied files.
NO_EXPIRY = "36500d"


def get_table_path(inputs: Inputs, table: str) -> str:
    return inputs[table] if isinstance(inputs, Mapping) else f"{inputs}/{table}.parquet"


def read_table(
    spark: SparkSession, inputs: Inputs, table: str, where: Column | None = None
) -> DataFrame:
    """Read an input table with its declared schema, converting NaN to null.

    Unlike later filters on doubles, ``where`` is pushed down to the scan. It sees raw NaN, which no closed range matches.
    """
    df = spark.read.schema(to_ddl(TABLES[table])).parquet(get_table_path(inputs, table))
    return replace_nan_with_null(df if where is None else df.filter(where))


def read_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the labelled daily history of the watch areas, one row per area and day."""
    return read_table(spark, inputs, "area_days")


def stream_files(
    spark: SparkSession,
    directory: str,
    files: Iterable[str],
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the given Parquet files of an input table in arrival order, without listing the directory."""
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "maxFileAge", NO_EXPIRY
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Escape twice: Hadoop expands glob alternatives containing a slash into separate paths, then globs each again.
    alternatives = ",".join(escape_glob(escape_glob(f"./{file}")) for file in files)
    return reader.parquet(f"{escape_glob(directory)}{{{alternatives}}}")


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[\\{},\[\]*?]", r"\\\g<0>", name)
