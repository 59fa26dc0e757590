"""Daily rollups of each feed. ``keys`` adds series columns, such as a region, to the grouping.

Every rollup is partially aggregated before its shuffle, so data skew across dates adds no cost. Records with a null
date are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion import presets
from riskfusion.functions.dates import date_from_yyyymmdd, utc_day
from riskfusion.functions.geo import within_box
from riskfusion.functions.labels import decode_label
from riskfusion.functions.numbers import sum_or_zero
from riskfusion.presets import BoundingBox


def aggregate_daily(
    df: DataFrame, day: Column | str, keys: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Compute the named aggregates by ``keys`` and ``fecha``, dropping rows with a null date."""
    dated_df = df.withColumn(
        "fecha", F.col(day) if isinstance(day, str) else day
    ).filter("fecha IS NOT NULL")
    return dated_df.groupBy(*keys, "fecha").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def conflict_daily(
    events: DataFrame, keys: Sequence[str] = (), box: BoundingBox = presets.FOCUS_BOX
) -> DataFrame:
    """Aggregate daily events, violent events and fatalities, overall and within ``box``, in a single scan.

    The bounding box metrics are null on days with no events inside it.
    """
    event_type = F.col("event_type")
    in_box = F.col("_inside")
    is_violent = event_type.isin(*presets.VIOLENT_TYPES.values())
    any_in_box = F.bool_or(in_box)
    return aggregate_daily(
        events.withColumn("_inside", within_box(box)),
        "event_date",
        keys,
        acled_region_n_eventos=F.count(event_type),
        acled_region_n_violentos=F.count_if(is_violent),
        acled_region_fatalities=sum_or_zero("fatalities"),
        acled_region_n_explosions=F.count_if(
            event_type == presets.VIOLENT_TYPES["explosions"]
        ),
        acled_hormuz_n_eventos=F.when(any_in_box, F.count(F.when(in_box, event_type))),
        acled_hormuz_n_violentos=F.when(any_in_box, F.count_if(in_box & is_violent)),
        acled_hormuz_fatalities=F.when(
            any_in_box, sum_or_zero(F.when(in_box, F.col("fatalities")))
        ),
    )


def conflict_types_daily(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily events, fatalities and the most frequent event type, breaking ties by code point order."""
    by_type = aggregate_daily(
        events,
        "event_date",
        [*keys, "event_type"],
        n=F.count("event_type"),
        dead=F.sum("fatalities"),
    )
    return aggregate_daily(
        by_type,
        "fecha",
        keys,
        acled_n_eventos=F.sum("n"),
        acled_fatalidades=sum_or_zero("dead"),
        acled_tipo_dominante=F.min_by(
            "event_type", F.struct(-F.col("n"), "event_type")
        ),
    )


def media_daily(
    events: DataFrame,
    keys: Sequence[str] = (),
    conflict_class: int = presets.CONFLICT_QUAD_CLASS,
) -> DataFrame:
    """Aggregate daily news volume, conflict intensity and media coverage. ``events`` must be deduplicated."""
    return aggregate_daily(
        events,
        date_from_yyyymmdd("event_day"),
        keys,
        gdelt_n_eventos=F.count("*"),
        gdelt_goldstein_mean=F.avg("goldstein_scale"),
        gdelt_goldstein_min=F.min("goldstein_scale"),
        gdelt_n_mentions=sum_or_zero("num_mentions"),
        gdelt_n_articles=sum_or_zero("num_articles"),
        gdelt_n_conflicto=F.count_if(F.col("quad_class") == conflict_class),
    )


def media_tone_daily(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily news tone statistics and media coverage. ``events`` must be deduplicated."""
    return aggregate_daily(
        events,
        date_from_yyyymmdd("event_day"),
        keys,
        gdelt_n_eventos=F.count("*"),
        gdelt_tono_promedio=F.avg("goldstein_scale"),
        gdelt_tono_min=F.min("goldstein_scale"),
        gdelt_tono_std=F.stddev_samp("goldstein_scale"),
        gdelt_avgtone=F.avg("avg_tone"),
        gdelt_n_menciones=sum_or_zero("num_mentions"),
        gdelt_n_articulos=sum_or_zero("num_articles"),
    )


def flights_daily(observations: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count daily total, airborne and grounded observations (not distinct aircraft), with mean altitude and speed."""
    return aggregate_daily(
        observations,
        "fecha",
        keys,
        opensky_n_vuelos=F.count("icao24"),
        opensky_n_airborne=F.count_if(~F.col("on_ground")),
        opensky_n_grounded=F.count_if("on_ground"),
        opensky_alt_media=F.avg("baro_altitude"),
        opensky_vel_media=F.avg("velocity"),
    )


def incidents_daily(
    incidents: DataFrame, keys: Sequence[str] = (), region: str = presets.FOCUS_REGION
) -> DataFrame:
    """Aggregate daily incident counts and severity. The focus region is matched by exact name, not by coordinates."""
    return aggregate_daily(
        incidents,
        "fecha",
        keys,
        maritime_n_incidentes=F.count("tipo"),
        maritime_severidad_max=F.max("severidad"),
        maritime_severidad_sum=sum_or_zero("severidad"),
        maritime_n_hormuz=F.count_if(F.col("region") == region),
        maritime_n_ataques_directos=F.count_if(
            F.col("tipo").isin(*presets.DIRECT_ATTACK_TYPES)
        ),
    )


def advisories_daily(
    original_advisories: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count original advisories per day, in total and by type."""
    advisory_type = F.col("tipo")
    return aggregate_daily(
        original_advisories,
        "fecha",
        keys,
        ukmto_n_incidentes=F.count("*"),
        ukmto_n_attacks=F.count_if(advisory_type == "Attack"),
        ukmto_n_suspicious=F.count_if(advisory_type == "Suspicious"),
        ukmto_n_hijack=F.count_if(advisory_type == "Hijack"),
    )


def vessels_daily(messages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count distinct vessels, tankers and anchored vessels per UTC day, with the mean speed over all messages.

    Pre-aggregating by vessel gives all three exact distinct counts with a single shuffle of the messages.
    """
    by_vessel = aggregate_daily(
        messages,
        utc_day("received_at"),
        [*keys, "mmsi"],
        tanker=F.bool_or(F.col("ship_type") == presets.TANKER_SHIP_TYPE),
        anchored=F.bool_or(F.col("nav_status") == presets.ANCHORED_STATUS),
        speed_total=F.sum("sog"),
        n_speeds=F.count("sog"),
    )
    return aggregate_daily(
        by_vessel,
        "fecha",
        keys,
        ais_n_buques=F.count("mmsi"),
        ais_n_tanqueros=F.expr("count(mmsi) FILTER (WHERE tanker)"),
        ais_n_fondead=F.expr("count(mmsi) FILTER (WHERE anchored)"),
        ais_vel_promedio=F.try_divide(F.sum("speed_total"), F.sum("n_speeds")),
    )


def hotspots_daily(detections: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily hotspot counts with total and peak fire radiative power."""
    return aggregate_daily(
        detections,
        "acq_date",
        keys,
        firms_n_hotspots=F.count("*"),
        firms_frp_total=sum_or_zero("frp"),
        firms_frp_max=F.max("frp"),
    )


def compute_monthly_profile(
    daily_df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute feature means and the percentages of days with a high or medium ``target`` per calendar month."""
    target = F.col("target")
    return daily_df.groupBy(*keys, F.trunc("fecha", "month").alias("month_start")).agg(
        decode_label(F.month(F.min("fecha")) - 1, presets.MONTH_NAMES).alias(
            "mes_nombre"
        ),
        F.count("*").alias("n_days"),
        *(F.avg(feature).alias(feature) for feature in features),
        (100 * F.count_if(target == presets.ALTO) / F.count("*")).alias("pct_alto"),
        (100 * F.count_if(target == presets.MEDIO) / F.count("*")).alias("pct_medio"),
    )
