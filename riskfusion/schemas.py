"""Explicit input table schemas, as ordered ``{column: SQL type}`` mappings. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _build_actor_schema(prefix: str) -> Schema:
    return {
        f"{prefix}_code": "string",
        f"{prefix}_name": "string",
        f"{prefix}_country_code": "string",
    }


def _place(prefix: str) -> Schema:
    fields = {
        "type": "int",
        "full_name": "string",
        "country_code": "string",
        "lat": "double",
        "long": "double",
    }
    return {f"{prefix}_geo_{name}": data_type for name, data_type in fields.items()}


# Column order matches the fields in the export files.
MEDIA_EVENTS = {
    "global_event_id": "bigint",
    "event_day": "int",
    "month_year": "int",
    "event_year": "int",
    "fraction_date": "double",
    **_build_actor_schema("actor1"),
    **_build_actor_schema("actor2"),
    "is_root_event": "int",
    "event_code": "string",
    "event_base_code": "string",
    "event_root_code": "string",
    "quad_class": "int",
    "goldstein_scale": "double",
    "num_mentions": "bigint",
    "num_sources": "bigint",
    "num_articles": "bigint",
    "avg_tone": "double",
    **_place("actor1"),
    **_place("actor2"),
    **_place("action"),
    "date_added": "bigint",
    "source_url": "string",
}

CONFLICT_EVENTS = {
    "event_id_cnty": "string",
    "event_date": "date",
    "event_type": "string",
    "sub_event_type": "string",
    "actor1": "string",
    "actor2": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "fatalities": "bigint",
    "notes": "string",
}

# Column order matches the values in a state vector.
FLIGHT_STATE = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "bigint",
    "last_contact": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "sensors": "array<int>",
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "int",
}

MARITIME_INCIDENTS = {
    "fecha": "date",
    "vessel": "string",
    "tipo": "string",
    "actor": "string",
    "lat": "double",
    "lon": "double",
    "region": "string",
    "severidad": "int",
    "descripcion": "string",
}

# Daily aggregates from the five feeds.
MEASURES = {
    "acled_region_n_eventos": "bigint",
    "acled_region_n_violentos": "bigint",
    "acled_region_fatalities": "bigint",
    "acled_region_n_explosions": "bigint",
    "acled_hormuz_n_eventos": "bigint",
    "acled_hormuz_n_violentos": "bigint",
    "acled_hormuz_fatalities": "bigint",
    "gdelt_n_eventos": "bigint",
    "gdelt_goldstein_mean": "double",
    "gdelt_goldstein_min": "double",
    "gdelt_n_mentions": "bigint",
    "gdelt_n_articles": "bigint",
    "gdelt_n_conflicto": "bigint",
    "opensky_n_vuelos": "bigint",
    "opensky_n_airborne": "bigint",
    "opensky_n_grounded": "bigint",
    "opensky_alt_media": "double",
    "opensky_vel_media": "double",
    "maritime_n_incidentes": "bigint",
    "maritime_severidad_max": "int",
    "maritime_severidad_sum": "bigint",
    "maritime_n_hormuz": "bigint",
    "maritime_n_ataques_directos": "bigint",
    "ukmto_n_incidentes": "bigint",
    "ukmto_n_attacks": "bigint",
    "ukmto_n_suspicious": "bigint",
    "ukmto_n_hijack": "bigint",
}

TABLES: Mapping[str, Schema] = {
    "media_events": MEDIA_EVENTS,
    "media_files": {
        "file_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "content": "binary",
    },
    "conflict_events": CONFLICT_EVENTS,
    "conflict_pages": {
        "page_id": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "flight_responses": {
        "request_id": "bigint",
        "fecha": "date",
        "region": "string",
        "requested_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "vessel_messages": {
        "message_id": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
    "hotspot_files": {
        "file_id": "bigint",
        "sensor": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "maritime_incidents": MARITIME_INCIDENTS,
    "advisory_pages": {
        "doc_id": "bigint",
        "source_label": "string",
        "mes": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "web_pages": {
        "page_id": "bigint",
        "url": "string",
        "site": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
    "area_days": {
        "area_id": "bigint",
        "fecha": "date",
        **MEASURES,
        "nivel_riesgo": "string",
    },
    "watch_boxes": {
        "region": "string",
        "priority": "int",
        "lat_min": "double",
        "lat_max": "double",
        "lon_min": "double",
        "lon_max": "double",
    },
}
