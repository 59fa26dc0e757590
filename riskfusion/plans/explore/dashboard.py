"""Pre-aggregated counts for every dashboard filter combination, so dashboard queries never scan the feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.dates import utc_day
from riskfusion.operators.joins import assign_region
from riskfusion.plans.daily.regions import normalized_events
from riskfusion.sources.tables import Inputs, read_table
from riskfusion.storage import JobOutput

TABLE = "dashboard_counts"
FILTER_COLUMNS = ("fecha", "region", "category", "source")
NO_FILTERS = "none"
SCHEMA = (
    "filters string, fecha date, region string, category string, source string, "
    "n_records bigint, n_days bigint, first_day date, last_day date"
)


def dashboard_filter_counts(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Build a cube of record and distinct-day counts for all seven feeds by day, region, category and source.

    ``filters`` lists the columns in a row's grouping set, which distinguishes a null value from an unset filter.
    Records are aggregated once at the finest grain, and the cube is computed from those counts.
    """
    events_df = normalized_events(spark, inputs)
    records_df = events_df.select(
        utc_day("event_time"), "event_type", "source", "lat", "lon"
    )
    boxes_df = read_table(spark, inputs, "watch_boxes")
    with_region_df = assign_region(
        records_df.toDF("fecha", "category", "source", "lat", "lon"),
        boxes_df,
        "lat",
        "lon",
    )
    base_counts_df = (
        with_region_df.groupBy(*FILTER_COLUMNS)
        .count()
        .withColumn("day", F.col("fecha"))
    )
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in FILTER_COLUMNS)
    )
    aggregations = {
        "filters": F.when(grouping_set == "", NO_FILTERS).otherwise(grouping_set),
        "n_records": F.sum("count"),
        "n_days": F.count_distinct("day"),
        "first_day": F.min("day"),
        "last_day": F.max("day"),
    }
    cube_df = base_counts_df.cube(*FILTER_COLUMNS).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return JobOutput(spark, output_dir).table(
        TABLE, cube_df.select("filters", *cube_df.drop("filters").columns), ["filters"]
    )


def query_dashboard_counts(
    spark: SparkSession,
    output_dir: str,
    by: Sequence[str] = (),
    **filter_values: object,
) -> DataFrame:
    """Read the stored counts matching ``filter_values``, broken down by the ``by`` columns.

    A filter value of None matches nulls. Only the partition for the requested grouping set is read. The result is
    empty if no records match.
    """
    if unknown_filters := {*by, *filter_values} - set(FILTER_COLUMNS):
        raise ValueError(f"the dashboard has no filters {sorted(unknown_filters)}")
    grouping_set = (
        ",".join(name for name in FILTER_COLUMNS if name in by or name in filter_values)
        or NO_FILTERS
    )
    counts_df = (
        spark.read.schema(SCHEMA)
        .parquet(f"{output_dir}/{TABLE}")
        .filter(F.col("filters") == grouping_set)
    )
    for name, value in filter_values.items():
        counts_df = counts_df.filter(F.col(name).eqNullSafe(value))
    return counts_df
