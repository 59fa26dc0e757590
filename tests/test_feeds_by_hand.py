"""Test the daily jobs on a small synthetic dataset against hand-computed expected values."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from riskfusion.catalog import discover_jobs
from riskfusion.presets import (
    FOCUS_BOX,
    RED_SEA_BOX,
    Period,
    RelevanceFilter,
    WatchConfig,
)
from tests.helpers import write_input_file, rows

DAY, NEXT = date(2024, 4, 13), date(2024, 4, 14)
NOON = datetime(2024, 4, 13, 12, tzinfo=UTC)
EXPLOSION_EVENT_TYPE = "Explosions/Remote violence"


def records(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def message(message_id, offset_hours, mmsi, lat=26.0, **body):
    message_type = "ShipStaticData" if "Type" in body else "PositionReport"
    metadata = {"MMSI": mmsi, "Latitude": lat, "Longitude": 56.0}
    payload = json.dumps(
        {
            "MessageType": message_type,
            "Metadata": metadata,
            "Message": {message_type: body},
        }
    )
    return {
        "message_id": message_id,
        "received_at": NOON + timedelta(hours=offset_hours),
        "payload": payload,
    }


def state(icao24, lat, altitude, on_ground, speed):
    return [
        icao24,
        "TEST1",
        "Oman",
        None,
        int(NOON.timestamp()),
        56.0,
        lat,
        altitude,
        on_ground,
        speed,
    ]


BOXES = [
    {"region": "hormuz", "priority": 1, **FOCUS_BOX._asdict()},
    {"region": "mar_rojo", "priority": 2, **RED_SEA_BOX._asdict()},
]
FETCHED_EVENTS = records(
    "event_date country event_type latitude longitude",
    (str(DAY), "Iran", "Battles", 26, 56),
    (str(NEXT), "Eritrea", "Battles", 15, 42),
)
STATES = [
    state("a1", 26.0, 1000, False, 100),
    state("a1", 26.0, 0, True, None),
    state(None, 40.0, 5000, None, 200),
]
TABLES = {
    "watch_boxes": BOXES,
    "conflict_events": records(
        "event_date event_type latitude longitude fatalities",
        (DAY, EXPLOSION_EVENT_TYPE, 25.0, 58.0, 2),
        (DAY, "Battles", 26.0, 56.0, None),
        (DAY, "battles", float("nan"), 56.0, 4),
        (NEXT, None, 15.0, 42.0, 8),
    ),
    "conflict_pages": records(
        "page_id body", (1, json.dumps({"data": FETCHED_EVENTS}))
    ),
    "media_events": records(
        "global_event_id date_added event_day goldstein_scale num_articles quad_class action_geo_lat action_geo_long "
        "actor1_country_code",
        (1, 20240413000000, 20240413, -8.0, 3, 3, 26.0, 56.0, "IRN"),
        (1, 20240415000000, 20240413, 9.0, 99, 3, 26.0, 56.0, "IRN"),
        (2, 20240413000000, 20240413, 2.0, None, 4, 26.0, 56.0, "ERI"),
        (3, 20240415000000, 20240414, float("nan"), 5, 1, None, None, None),
        (4, 20240415000000, 20240231, 1.0, 7, 3, None, None, None),
    ),
    "flight_responses": records(
        "request_id fecha body",
        (1, DAY, json.dumps({"states": STATES})),
        (2, NEXT, json.dumps({"states": STATES}) + ',"time":1'),
    ),
    "maritime_incidents": records(
        "fecha tipo region severidad",
        (DAY, "seizure", "hormuz", 4),
        (DAY, None, "Hormuz", 2),
        (NEXT, "x", None, None),
    ),
    "advisory_pages": records(
        "doc_id body",
        (
            1,
            "UKMTO INCIDENT 1 13/04/2024 09:30 Hijack attack\nUKMTO INCIDENT 1/2 13/04/2024 10:00 Attack",
        ),
        (
            2,
            "UKMTO INCIDENT 1 14/04/2024 09:30 Saved again\nUKMTO INCIDENT 2 13/04/2024 25:00 suspicious craft",
        ),
    ),
    "vessel_messages": [
        message(1, 0, 7, Sog=10.0, NavigationalStatus=1),
        message(1, 0, 7, Sog=10.0, NavigationalStatus=1),
        message(2, 1, 7, Type=80),
        message(3, 2, None, Sog=20.0),
        message(4, 12, 8, lat=91.0, Type=81),
    ],
    "hotspot_files": records(
        "file_id sensor body",
        (
            1,
            "MODIS_NRT",
            "latitude,longitude,acq_date,frp\n26,56,2024-04-13,1.5\n0,0,2024-04-13,4\n15,42,2024-04-14,",
        ),
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("feeds")
    for table, table_records in TABLES.items():
        write_input_file(input_dir, table, table_records)
    return lambda job_name, **kwargs: discover_jobs()[job_name](
        spark, str(input_dir), **kwargs
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "conflict_daily",
            [(DAY, 3, 2, 6, 1, 2, 2, 2), (NEXT, 0, 0, 8, 0, None, None, None)],
        ),
        (
            "media_daily",
            [(DAY, 2, -3.0, -8.0, 0, 3, 1), (NEXT, 1, None, None, 0, 5, 0)],
        ),
        ("flights_daily", [(DAY, 2, 2, 1, 2000.0, 150.0)]),
        ("incident_daily_ingest", [(DAY, 1, 4, 6, 1, 1), (NEXT, 1, None, 0, 0, 0)]),
        ("advisories_daily", [(DAY, 2, 1, 1, 0)]),
        ("vessels_daily", [(DAY, 1, 1, 1, 15.0), (NEXT, 1, 0, 0, None)]),
        ("hotspots_daily", [(DAY, 2, 5.5, 4.0), (NEXT, 1, 0.0, None)]),
        ("flights_by_key_date", [(DAY, 3, "ataque_iran_israel_dia1")]),
    ],
)
def test_rollups(run, name, expected):
    assert rows(run(name)) == expected


def test_region_day_features(run):
    days = rows(
        run("region_day_features", period=Period(DAY, NEXT)).drop("fecha", "region")
    )
    assert days[0] == pytest.approx(
        (
            "2024-04-13_hormuz",
            2,
            2,
            "Battles",
            3,
            0,
            -3.0,
            50**0.5,
            2,
            500.0,
            100.0,
            1,
            1,
            1,
            15.0,
            1,
            1.5,
            1.5,
        )
    )
    assert days[1:] == [
        ("2024-04-13_mar_rojo", 0, 0, None, *[0] * 14),
        ("2024-04-14_hormuz", 0, 0, None, *[0] * 14),
        ("2024-04-14_mar_rojo", 0, 8, None, *[0] * 11, 1, 0, 0),
    ]


def test_normalized_events_keep_all_records_with_utc_timestamps(run):
    hour_expr = (
        f"int((unix_seconds(event_time) - {int(NOON.timestamp())}) / 3600 + 12) AS hour"
    )
    events = rows(
        run("normalized_events").selectExpr("source", hour_expr, "event_type")
    )
    assert len(events) == 25
    assert [event[1:] for event in events if event[0] == "advisories"] == [
        (None, "Suspicious"),
        (9, "Attack"),
        (10, "Attack"),
        (33, "Warning"),
    ]
    hours_by_source = {
        source: [hour for event_source, hour, _ in events if event_source == source]
        for source in ("media", "flights", "vessels")
    }
    assert hours_by_source == {
        "media": [None, 0, 0, 24],
        "flights": [12] * 3,
        "vessels": [12, 13, 14, 24],
    }


def test_late_arriving_events_do_not_mark_event_day_as_loaded(run):
    assert rows(run("media_pending_days", period=Period(DAY, date(2024, 4, 15)))) == [
        (NEXT, 20240414000000)
    ]


def test_active_days_and_feed_coverage(run):
    assert rows(run("active_days", min_sources=2), "fecha", "nivel_riesgo") == [
        (DAY, "ALTO"),
        (NEXT, "MEDIO"),
    ]
    assert rows(run("daily_feed_coverage", period=Period(DAY, date(2024, 4, 16)))) == [
        ("advisories", 1, 0.25, DAY, 3),
        ("conflict", 1, 0.25, DAY, 3),
        ("flights", 1, 0.25, DAY, 3),
        ("incidents", 2, 0.5, NEXT, 2),
        ("media", 2, 0.5, NEXT, 2),
    ]


def test_latest_incidents(run):
    assert rows(run("latest_incidents", k=2), "rank", "fecha", "nivel_riesgo") == [
        (1, NEXT, "BAJO"),
        (2, DAY, "ALTO"),
    ]


def test_each_profile_uses_its_own_config(spark, run, tmp_path):
    default_config = WatchConfig(period=Period(DAY, NEXT))
    custom_config = default_config._replace(
        countries=("Eritrea",),
        box=RED_SEA_BOX,
        focus_region="mar_rojo",
        relevance=RelevanceFilter(("ERI",), ()),
        thresholds={"ALTO": {"maritime_severidad_max": 5}},
    )
    days = run(
        "configured_risk_run",
        output_dir=str(tmp_path),
        profiles={"usual": default_config, "other": custom_config},
    )
    columns = (
        "profile",
        "fecha",
        "acled_hormuz_n_violentos",
        "gdelt_goldstein_min",
        "maritime_n_hormuz",
        "nivel_riesgo",
    )
    assert rows(days, *columns) == [
        ("other", DAY, 0, 2.0, 0, "MEDIO"),
        ("other", NEXT, 1, 0.0, 0, "ALTO"),
        ("usual", DAY, 1, -8.0, 1, "ALTO"),
        ("usual", NEXT, 0, 0.0, 0, "MEDIO"),
    ]
    assert len(days.columns) == 39
    assert rows(
        spark.read.parquet(f"{tmp_path}/profiles/other/conflict_region"), "country"
    ) == [("Eritrea",)]


def test_positions_are_enriched_with_latest_static_data_per_vessel(
    spark, tmp_path, many_slices
):
    static_messages = [
        message(100, 1, 7, Type=70, Destination="A"),
        message(102, 30, 7, Type=None),
        message(101, 30, 7, Type=80),
        message(103, 0, None, Type=60),
    ]
    reports = [message(hour, hour, 7) for hour in range(40)] + [
        message(50, 9, 8, lat=0.0),
        message(51, 9, None, None),
    ]
    write_input_file(tmp_path, "watch_boxes", BOXES)
    positions = discover_jobs()["vessel_position_table"](
        spark,
        write_input_file(
            tmp_path, "vessel_messages", reports + static_messages + reports
        ),
    )
    expected = (
        [(None, None)] + [(70, "A")] * 29 + [(None, "")] * 10 + [(None, None)] * 2
    )
    assert [
        row[1:] for row in rows(positions, "message_id", "ship_type", "destination")
    ] == expected
    assert rows(
        positions.filter("message_id >= 39"), "message_id", "region", "ventana_id"
    ) == [
        (39, "hormuz", "2024-04-15_hormuz"),
        (50, "region_amplia", None),
        (51, "desconocida", None),
    ]
