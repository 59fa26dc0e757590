"""Data profiling jobs for the raw feeds."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion import presets
from riskfusion.operators import joins, profiling, rollups, rules
from riskfusion.operators.cleaning import union_sources, union_tagged
from riskfusion.operators.ranking import add_row_numbers, get_top_k_rows
from riskfusion.session import map_concurrently
from riskfusion.sources import media
from riskfusion.sources.advisories import get_original_advisories
from riskfusion.sources.feeds import Feeds
from riskfusion.sources.tables import Inputs
from riskfusion.storage import checkpoint

# Categorical fields to count per dataset, and their top-N limits. Fields without a limit show all categories.
CATEGORY_FIELDS = {
    "conflict": ("event_type", "country"),
    "conflict_focus": ("event_type", "actor1", "month"),
    "media": ("quad_class", "action_geo_country_code"),
    "flights": ("origin_country",),
    "incidents": ("tipo", "actor", "region", "severidad"),
}
TOP_CATEGORY_LIMITS = {
    "country": 8,
    "actor1": 8,
    "action_geo_country_code": 8,
    "origin_country": 10,
}

MAIN_MEASURES = {
    "media": ("goldstein_scale", "avg_tone"),
    "flights": ("baro_altitude", "velocity"),
    "incidents": ("severidad",),
}


def source_category_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank the most frequent types, countries and actors in each feed."""
    return category_counts(Feeds(spark, inputs))


def category_counts(feeds: Feeds) -> DataFrame:
    month = F.when(F.isnotnull("event_type"), F.date_format("event_date", "yyyy-MM"))
    datasets = {
        "conflict": feeds.conflict,
        "conflict_focus": feeds.conflict_within(presets.FOCUS_BOX).withColumn(
            "month", month
        ),
        "media": feeds.media,
        "flights": feeds.flights,
        "incidents": feeds.incidents,
    }
    count_dfs = {
        name: profiling.value_counts(datasets[name], fields)
        for name, fields in CATEGORY_FIELDS.items()
    }
    limit = F.coalesce(
        *(
            F.when(F.col("field") == field, top_n)
            for field, top_n in TOP_CATEGORY_LIMITS.items()
        )
    )
    return profiling.get_top_categories(
        union_tagged(count_dfs, "dataset"), ["dataset", "field"], limit
    )


def source_measure_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute count, mean, standard deviation and range for the main measures of the raw feeds."""
    return measure_summary(Feeds(spark, inputs))


def measure_summary(feeds: Feeds) -> DataFrame:
    summary_dfs = {
        name: profiling.summarize_measures(getattr(feeds, name), columns)
        for name, columns in MAIN_MEASURES.items()
    }
    return union_tagged(summary_dfs, "dataset")


def source_histograms(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute histograms of news hostility, log-scaled news mentions and airborne flight altitude."""
    return histograms(Feeds(spark, inputs))


def histograms(feeds: Feeds) -> DataFrame:
    news_df = feeds.media.selectExpr(
        "goldstein_scale",
        "if(num_mentions >= 0, log1p(num_mentions), NULL) AS log_mentions",
    )
    flights_df = feeds.flights.filter("NOT on_ground").selectExpr(
        "baro_altitude AS airborne_altitude"
    )

    def compute_column_histograms(df: DataFrame, n_bins: int) -> DataFrame:
        return profiling.compute_histogram(
            checkpoint(df), dict.fromkeys(df.columns, n_bins), "measure"
        )

    return union_sources(
        map_concurrently(
            feeds.spark,
            lambda args: compute_column_histograms(*args),
            [(news_df, 40), (flights_df, 20)],
        )
    )


def violent_events_by_day(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count violent conflict events per day, pivoted by event type."""
    violent_df = Feeds(spark, inputs).conflict.filter(
        F.col("event_type").isin(*presets.VIOLENT_TYPES.values())
    )
    return profiling.pivot_counts(
        violent_df,
        F.col("event_date").alias("fecha"),
        "event_type",
        presets.VIOLENT_TYPES,
    )


def flights_by_key_date(
    spark: SparkSession,
    inputs: Inputs,
    date_labels: Mapping[date, str] = presets.KEY_DATES,
) -> DataFrame:
    """Count aircraft observations per requested day and label key dates, to compare attack and control days."""
    return joins.attach_labels(
        rollups.aggregate_daily(Feeds(spark, inputs).flights, "fecha", n=F.count("*")),
        date_labels,
    )


def latest_incidents(spark: SparkSession, inputs: Inputs, k: int = 20) -> DataFrame:
    """Return the ``k`` latest maritime incidents, most severe first within a day, with severity-based risk levels."""
    incidents_df = Feeds(spark, inputs).incidents.select(
        "fecha", "severidad", "vessel", "tipo", "region"
    )
    latest_df = get_top_k_rows(
        incidents_df,
        [F.desc("fecha"), F.desc_nulls_last("severidad"), "vessel", "tipo", "region"],
        k,
    )
    labelled_df = rules.label_risk(
        latest_df.withColumn("maritime_severidad_max", F.col("severidad"))
    )
    return labelled_df.select("rank", *incidents_df.columns, "nivel_riesgo")


def advisory_month_types(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count original advisories per archive month tab, pivoted by type, over a fixed list of months."""
    return month_types(Feeds(spark, inputs))


def month_types(feeds: Feeds) -> DataFrame:
    type_columns = {
        f"n_{advisory_type.lower()}": advisory_type
        for advisory_type in (
            *presets.ADVISORY_TYPES.values(),
            presets.DEFAULT_ADVISORY_TYPE,
        )
    }
    counts_df = profiling.pivot_counts(
        get_original_advisories(feeds.advisories), "mes", "tipo", type_columns
    )
    all_months_df = joins.reindex_categories(
        counts_df, presets.ARCHIVE_MONTHS, "month_no", "mes", start=1
    ).fillna(0)
    return all_months_df.selectExpr(
        "month_no", "mes", f"{' + '.join(type_columns)} AS n_originals", *type_columns
    )


def incident_severity_by_region(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank regions by mean maritime incident severity. Region names are not normalized."""
    grouped_incidents = (
        Feeds(spark, inputs).incidents.dropna(subset="region").groupBy("region")
    )
    region_stats_df = grouped_incidents.agg(
        F.count("*").alias("n_incidents"), F.avg("severidad").alias("mean_severity")
    )
    ranked_df = add_row_numbers(
        region_stats_df, [], [F.desc_nulls_last("mean_severity"), "region"], "rank"
    )
    return ranked_df.select(*region_stats_df.columns, F.col("rank").cast("int"))


def approximate_media_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute approximate daily quartiles of news hostility, tone and mentions, avoiding an expensive full sort."""
    events_df = Feeds(spark, inputs).media.withColumn("fecha", media.event_date())
    return profiling.approximate_quartiles(
        events_df, ("goldstein_scale", "avg_tone", "num_mentions"), ["fecha"]
    )
