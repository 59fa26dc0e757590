"""Parse conflict events from raw API response pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.payloads import with_pushdown_barrier, parse_json_records
from riskfusion.operators.cleaning import coerce_types
from riskfusion.presets import CONFLICT_COUNTRIES, STUDY_PERIOD, Period
from riskfusion.schemas import CONFLICT_EVENTS, to_ddl
from riskfusion.session import repartition_for_parallelism
from riskfusion.sources import responses


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode each page's ``data`` array into typed events. An empty or unreadable page yields one placeholder row.

    ``problem`` describes a page-level error, or flags an event whose date is missing or invalid.
    """
    raw_schema = f"struct<{to_ddl(dict.fromkeys(CONFLICT_EVENTS, 'string'))}>"
    items = F.when(
        F.col("http_status") == responses.HTTP_OK,
        parse_json_records("body", "data", raw_schema),
    )
    exploded = (
        repartition_for_parallelism(pages)
        .withColumn("items", with_pushdown_barrier(items))
        .withColumn("problem", responses.problem(F.isnotnull("items")))
        .select(
            "page_id", "problem", F.posexplode_outer("items").alias("item_no", "item")
        )
        .select(
            "page_id",
            "item_no",
            "item.*",
            "problem",
            F.col("item.event_date").alias("sent_date"),
        )
    )
    error_reason = F.expr(
        "if(item_no IS NOT NULL AND event_date IS NULL, 'impossible date', problem)"
    )
    return coerce_types(exploded, CONFLICT_EVENTS).withColumn("problem", error_reason)


def filter_regional_events(
    events: DataFrame,
    period: Period = STUDY_PERIOD,
    countries: Sequence[str] = CONFLICT_COUNTRIES,
) -> DataFrame:
    """Filter flattened events to the given countries and period."""
    regional = events.filter(
        F.col("event_date").between(*period) & F.col("country").isin(*countries)
    )
    return regional.drop("problem", "sent_date")


def get_page_errors(events: DataFrame) -> DataFrame:
    """Return the flattened rows that have an error, with the raw event date."""
    return events.filter("problem IS NOT NULL").selectExpr(
        "page_id", "item_no", "sent_date AS event_date", "problem"
    )
