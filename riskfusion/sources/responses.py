"""Shared helpers for the feeds' raw HTTP responses, which all have ``http_status`` and ``body`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.session import repartition_for_parallelism

HTTP_OK = 200


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep HTTP 200 responses and repartition them for parallel parsing."""
    return repartition_for_parallelism(
        responses.filter(F.col("http_status") == HTTP_OK)
    )


def problem(is_parseable: Column) -> Column:
    """Return a response's failure reason, or null if the request succeeded and its body is parseable."""
    return (
        F.when(F.col("http_status") != HTTP_OK, "request failed")
        .when(is_parseable, None)
        .otherwise("unreadable body")
    )


def failed(responses: DataFrame, is_parseable: Column) -> DataFrame:
    """Return failed responses with the failure reason in ``problem`` and ``body`` dropped."""
    return (
        responses.withColumn("problem", problem(is_parseable))
        .filter("problem IS NOT NULL")
        .drop("body")
    )
