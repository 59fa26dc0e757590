"""Geospatial jobs across all feeds: a unified event table, and features per watch box and day."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.dates import from_epoch_seconds, utc_day, utc_timestamp
from riskfusion.functions.geo import region_of
from riskfusion.operators import joins, rollups
from riskfusion.operators.cleaning import union_tagged
from riskfusion.operators.ranking import forward_fill
from riskfusion.presets import STUDY_PERIOD, BoundingBox, Period
from riskfusion.session import map_concurrently, run_concurrently
from riskfusion.sources import media
from riskfusion.sources.advisories import classify_advisory_type
from riskfusion.sources.feeds import Feeds
from riskfusion.sources.tables import Inputs
from riskfusion.sources.vessels import POSITION_TYPE
from riskfusion.storage import JobOutput

POSITION_COLUMNS = (
    "message_id",
    "received_at",
    "mmsi",
    "ship_name",
    "latitude",
    "longitude",
    "sog",
    "cog",
    "nav_status",
)


def normalized_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Union all seven feeds into a common schema: time, source, country, coordinates, text, type and value."""

    def select_with_aliases(df: DataFrame, **column_mapping: Column | str) -> DataFrame:
        return df.select(*column_mapping.values()).toDF(*column_mapping)

    feeds = Feeds(spark, inputs)
    coordinate_columns = {"lat": "latitude", "lon": "longitude"}
    source_dfs = {
        "conflict": select_with_aliases(
            feeds.conflict,
            event_time=utc_timestamp("event_date"),
            country="country",
            **coordinate_columns,
            text="notes",
            event_type="event_type",
            value=F.col("fatalities").cast("double"),
        ),
        "media": select_with_aliases(
            feeds.media,
            event_time=utc_timestamp(media.event_date()),
            country="action_geo_country_code",
            lat="action_geo_lat",
            lon="action_geo_long",
            text="action_geo_full_name",
            event_type="event_code",
            value="goldstein_scale",
        ),
        "flights": select_with_aliases(
            feeds.flights,
            event_time=from_epoch_seconds(F.col("last_contact")),
            country="origin_country",
            **coordinate_columns,
            text="callsign",
            value="baro_altitude",
        ),
        "incidents": select_with_aliases(
            feeds.incidents,
            event_time=utc_timestamp("fecha"),
            lat="lat",
            lon="lon",
            text="descripcion",
            event_type="tipo",
            value=F.col("severidad").cast("double"),
        ),
        "advisories": select_with_aliases(
            feeds.advisories,
            event_time=utc_timestamp("fecha", F.col("hora")),
            text="nombre",
            event_type=classify_advisory_type(),
        ),
        "vessels": select_with_aliases(
            feeds.whole_vessel_messages,
            event_time="received_at",
            **coordinate_columns,
            text="ship_name",
            event_type="msg_type",
            value="sog",
        ),
        "hotspots": select_with_aliases(
            feeds.hotspots,
            event_time=utc_timestamp("acq_date"),
            **coordinate_columns,
            text="source",
            value="frp",
        ),
    }
    columns = (
        "event_time",
        "source",
        "country",
        "lat",
        "lon",
        "text",
        "event_type",
        "value",
    )
    return union_tagged(source_dfs, "source").select(*columns)


def media_region_assignment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each news event to the highest-priority watch box that contains it."""
    feeds = Feeds(spark, inputs)
    with_region_df = joins.assign_region(
        feeds.media, feeds.table("watch_boxes"), *media.POSITION_FIELDS
    )
    return with_region_df.select("global_event_id", "region")


def vessel_position_table(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Enrich each vessel position with its watch box, day, and point-in-time ship type and destination.

    Type and destination are forward-filled from the vessel's latest identity message at or before the position report.
    To handle skew, a vessel with a large share of all messages is split across as many tasks as needed.
    """
    feeds = Feeds(spark, inputs)
    is_position = F.col("msg_type") == POSITION_TYPE
    identity = F.struct(
        "ship_type", "destination", F.col("received_at").alias("identity_at")
    )
    messages_df = feeds.whole_vessel_messages.withColumn(
        "identity", F.when(~is_position & F.isnotnull("mmsi"), identity)
    )
    filled_df = forward_fill(
        messages_df, ["mmsi"], ["received_at", is_position, "message_id"], "identity"
    )
    positions_df = (
        joins.BoxGridIndex(feeds.table("watch_boxes"))
        .place(filled_df.filter(is_position))
        .select(
            *POSITION_COLUMNS,
            "identity.*",
            F.coalesce("region", region_of({}, "latitude", "longitude")).alias(
                "region"
            ),
            _window_id(utc_day("received_at")),
        )
    )
    return JobOutput(spark, output_dir).table("vessel_positions", positions_df)


def _window_id(day: Column) -> Column:
    """Build the ``<day>_<region>`` key, which is null for records outside all watch boxes."""
    return F.concat(day.cast("string"), F.lit("_"), "region").alias("ventana_id")


def region_day_features(
    spark: SparkSession, inputs: Inputs, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Aggregate and join conflict, news, flight, vessel and hotspot data into one feature row per watch box and day.

    Each record is assigned to a single box by its own coordinates. Records outside the period or outside all boxes are
    filtered before aggregation, with predicates pushed down to the scan where a table has date or coordinate columns.
    """
    feeds = Feeds(spark, inputs)
    boxes_df = feeds.table("watch_boxes")
    extent_df = boxes_df.agg(
        F.min("lat_min"), F.max("lat_max"), F.min("lon_min"), F.max("lon_max")
    )
    grid_index, *rollup_specs = run_concurrently(
        spark,
        lambda: joins.BoxGridIndex(boxes_df),
        lambda: (
            rollups.conflict_types_daily,
            feeds.conflict_within(BoundingBox(*extent_df.first())),
        ),
        lambda: (rollups.media_tone_daily, feeds.media, *media.POSITION_FIELDS),
        lambda: (rollups.flights_daily, feeds.flights),
        lambda: (rollups.vessels_daily, feeds.vessels),
        lambda: (rollups.hotspots_daily, feeds.hotspots),
    )

    def aggregate_by_region(
        rollup_fn: Callable[..., DataFrame], df: DataFrame, *coordinate_columns: str
    ) -> DataFrame:
        with_region_df = grid_index.place(df, *coordinate_columns).filter(
            "region IS NOT NULL"
        )
        return rollup_fn(with_region_df, ["region"]).filter(
            F.col("fecha").between(*period)
        )

    rollup_dfs = map_concurrently(
        spark, lambda spec: aggregate_by_region(*spec), rollup_specs
    )
    joined_df = joins.join_daily_rollups(
        joins.build_date_spine(spark, period, boxes_df.select("region")), rollup_dfs
    )
    return joined_df.select("*", _window_id(F.col("fecha"))).selectExpr(
        "ventana_id",
        "fecha",
        "region",
        "acled_n_eventos",
        "acled_fatalidades",
        "acled_tipo_dominante",
        "gdelt_n_articulos",
        "gdelt_n_menciones AS gdelt_n_menciones_geo",
        "gdelt_tono_promedio",
        "gdelt_tono_std",
        "opensky_n_vuelos",
        "opensky_alt_media AS opensky_alt_promedio",
        "opensky_vel_media AS opensky_vel_promedio",
        "ais_n_buques",
        "ais_n_tanqueros",
        "ais_n_fondead",
        "ais_vel_promedio",
        "firms_n_hotspots",
        "firms_frp_total",
        "firms_frp_max",
    )
