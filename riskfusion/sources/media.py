"""Parse the news feed's manifests and export archives, and filter and deduplicate its events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.dates import date_from_yyyymmdd
from riskfusion.functions.text import any_column_contains, any_column_in, split_lines
from riskfusion.presets import RelevanceFilter
from riskfusion.schemas import MEDIA_EVENTS
from riskfusion.sources import archives

EXPORT_NAME_PATTERN = r"([0-9]{14})\.export\.CSV\.zip\z"
MANIFEST_NAME = "lastupdate.txt"
# An archive backlog is processed in batches of this size, so completed batches survive a later failure.
FILES_PER_BATCH = 20_000

# Columns for the arrival order of decoded rows and for an event's coordinates.
ARRIVAL_ORDER = ("file_id", "line_no")
POSITION_FIELDS = ("action_geo_lat", "action_geo_long")

# Columns checked by the relevance filter.
COUNTRY_FIELDS = (
    "actor1_country_code",
    "actor2_country_code",
    "action_geo_country_code",
)
PLACE_FIELDS = ("actor1_geo_full_name", "actor2_geo_full_name", "action_geo_full_name")
ACTOR_FIELDS = ("actor1_name", "actor2_name")


def extract_manifest_urls(files: DataFrame) -> DataFrame:
    """Extract the distinct export URLs from the manifests' ``size checksum url`` lines."""
    lines = split_lines(F.make_valid_utf8(F.col("content").cast("string")))
    return (
        files.filter(F.col("url").endswith(MANIFEST_NAME))
        .select(F.explode(lines).alias("line"))
        .select(F.split("line", " ").alias("fields"))
        .filter("size(fields) = 3 AND contains(get(fields, 2), 'export')")
        .selectExpr("get(fields, 2) AS url")
        .distinct()
    )


def filter_export_files(files: DataFrame) -> DataFrame:
    """Filter raw files to event exports and extract ``file_stamp`` from each file name."""
    file_stamp = F.regexp_extract("url", EXPORT_NAME_PATTERN, 1).try_cast("bigint")
    return files.filter(F.col("url").rlike(EXPORT_NAME_PATTERN)).select(
        "file_id", "url", file_stamp.alias("file_stamp"), "content"
    )


def decode(exports: DataFrame, relevance: RelevanceFilter | None = None) -> DataFrame:
    """Decode exports into typed events, optionally filtered by relevance, plus an ``error`` row per corrupt archive."""
    chunks = archives.decompress_and_rebalance(exports)
    records = archives.parse_tsv_records(chunks, MEDIA_EVENTS).withColumn(
        "damaged", F.isnotnull("error")
    )
    return (
        records
        if relevance is None
        else records.filter(F.col("damaged") | _is_relevant(relevance))
    )


def extract_export_events(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded events with their source file and line number."""
    return decoded.filter("NOT damaged").select(
        "file_id", "line_no", "file_stamp", *MEDIA_EVENTS
    )


def get_corrupt_exports(decoded: DataFrame) -> DataFrame:
    """Return the archives that failed to decompress, each with its ``error``."""
    return decoded.filter("damaged").select("file_id", "url", "file_stamp", "error")


def filter_relevant_events(events: DataFrame, relevance: RelevanceFilter) -> DataFrame:
    """Keep events that have an ID and match a country, place or actor in ``relevance``."""
    return events.filter(_is_relevant(relevance))


def _is_relevant(relevance: RelevanceFilter) -> Column:
    return F.isnotnull("global_event_id") & (
        any_column_in(COUNTRY_FIELDS, relevance.country_codes)
        | any_column_contains(PLACE_FIELDS, relevance.places)
        | any_column_contains(ACTOR_FIELDS, relevance.actors)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ID, keeping the record from the earliest export.

    Rows with the same ID and ``date_added`` are exact duplicates, so each column can be aggregated independently. This
    allows partial aggregation and lets Spark prune columns that a query does not use.
    """
    agg_exprs = (
        F.expr(f"min_by({name}, date_added) AS {name}")
        for name in events.columns
        if name != "global_event_id"
    )
    return events.groupBy("global_event_id").agg(*agg_exprs)


def event_date() -> Column:
    """Return the date an event occurred, or null if invalid. It can be long before the event was reported."""
    return date_from_yyyymmdd("event_day")
