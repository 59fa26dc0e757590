"""Parse satellite hotspot detections from raw CSV responses, whose columns vary by sensor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.text import LINE_END
from riskfusion.operators.cleaning import coerce_types
from riskfusion.sources import responses

DETECTION = {
    "latitude": "double",
    "longitude": "double",
    "brightness": "double",
    "frp": "double",
    "acq_date": "date",
    "confidence": "string",
}


def parse_detections(files: DataFrame) -> DataFrame:
    """Parse each data line into a detection using its file's header, with the sensor as ``source``.

    Sensor-specific columns are preserved in the ``further`` map, keyed by column name.
    """
    lines = (
        responses.filter_successful_responses(files)
        .withColumn("header", _parse_header())
        .filter(_has_coordinate_columns(F.col("header")))
        .select(
            "file_id",
            "sensor",
            "header",
            F.posexplode(F.split("body", LINE_END)).alias("position", "line"),
        )
        .filter("position > 0 AND line != ''")
        .withColumn("fields", F.split("line", ","))
    )
    extra_columns = F.array_except("header", F.lit(list(DETECTION)))
    detections = lines.select(
        "file_id",
        (F.col("position") + 1).alias("line_no"),
        *(_get_field(F.lit(name)).alias(name) for name in DETECTION),
        F.col("sensor").alias("source"),
        F.map_from_arrays(extra_columns, F.transform(extra_columns, _get_field)).alias(
            "further"
        ),
    )
    return coerce_types(detections, DETECTION)


def get_failed_files(files: DataFrame) -> DataFrame:
    """Return requests that failed or whose body lacks a CSV header with coordinate columns."""
    return responses.failed(files, _has_coordinate_columns(_parse_header()))


def _parse_header() -> Column:
    return F.split(F.get(F.split("body", LINE_END, 2), 0), ",")


def _has_coordinate_columns(header: Column) -> Column:
    return F.array_contains(header, "latitude") & F.array_contains(header, "longitude")


def _get_field(name: Column) -> Column:
    value = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    return F.when(value != "", value)
