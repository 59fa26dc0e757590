"""Test JSON and CSV feed parsing on edge cases. All payloads, including the malformed ones, are synthetic."""

import json
from datetime import UTC, date, datetime

from riskfusion.plans.ingest import conflict, traffic
from riskfusion.presets import BoundingBox
from riskfusion.schemas import CONFLICT_EVENTS
from riskfusion.sources import files
from tests.helpers import write_input_file, rows

DAY = date(2024, 4, 13)
MIDNIGHT = int(datetime(2024, 4, 13, tzinfo=UTC).timestamp())


def make_response(request_id, *states, **columns):
    return {
        "request_id": request_id,
        "fecha": DAY,
        "region": "golfo",
        "body": json.dumps({"states": states}),
    } | columns


def state(contact_ts, lat=25.5, lon=55.75):
    return ["abc", "CS1  ", "Oman", contact_ts, contact_ts, lon, lat]


def test_conflict_ingest_keeps_valid_events_and_reports_errors(spark, tmp_path):
    event = {"event_date": "2024-03-01", "country": "Iran"}
    items = [
        event
        | {
            "latitude": " 25 ",
            "longitude": 58,
            "fatalities": "3.0",
            "notes": "",
            "unknown": 1,
        },
        "no object",
        event | {"event_date": "2024-02-30"},
        event | {"country": "iran"},
        event | {"event_date": "2023-12-31"},
        event | {"latitude": "NaN", "fatalities": 2.5},
    ]
    body = json.dumps({"data": items})
    pages = [
        {"page_id": 1, "body": body},
        {"page_id": 2, "body": body[:-1]},
        {"page_id": 3, "body": body, "http_status": 429},
        {"page_id": 4, "body": None},
        {"page_id": 5, "body": '{"data": []}'},
    ]
    events = conflict.conflict_page_ingest(
        spark, write_input_file(tmp_path, "conflict_pages", pages), str(tmp_path)
    )
    assert rows(
        events, "page_id", "item_no", "latitude", "fatalities", "notes", "in_focus"
    ) == [
        (1, 0, 25.0, 3, "", True),
        (1, 5, None, None, None, False),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/conflict_focus"), "item_no") == [(0,)]
    problems = spark.read.parquet(f"{tmp_path}/reports/conflict_page_problems")
    assert rows(problems) == [
        (1, 1, None, "impossible date"),
        (1, 2, "2024-02-30", "impossible date"),
        (2, None, None, "unreadable body"),
        (3, None, None, "request failed"),
        (4, None, None, "unreadable body"),
    ]


def test_csv_export_preserves_special_characters_and_is_idempotent(spark, tmp_path):
    notes = [
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "x\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        " pad ",
        "\t",
        "#x",
        "null",
        "NaN",
        "\\N",
        "a\x00b",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "\N{RING BUOY}é\N{LINE SEPARATOR}",
        "long " * 9000,
    ]
    events = [
        {
            "event_id_cnty": note,
            "event_date": DAY,
            "latitude": 0.1 + 0.2,
            "fatalities": index,
            "notes": note,
        }
        for index, note in enumerate(notes)
    ]
    blank_event = {
        "event_id_cnty": "",
        "event_date": DAY,
        "latitude": float("nan"),
        "fatalities": 99,
        "notes": "",
    }
    input_dir = write_input_file(tmp_path, "conflict_events", [*events, blank_event])
    conflict.conflict_csv_handover(spark, input_dir, str(tmp_path))
    actual = conflict.conflict_csv_handover(spark, input_dir, str(tmp_path))
    expected = [(index, note, 0.1 + 0.2, note) for index, note in enumerate(notes)] + [
        (99, None, None, None)
    ]
    assert rows(actual, "fatalities", "event_id_cnty", "latitude", "notes") == expected


def test_csv_reader_replaces_invalid_utf8_bytes(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(
        ",".join(CONFLICT_EVENTS).encode() + b"\nX1,2024-01-02,,,,,,,,,caf\xff\n"
    )
    assert rows(files.read_csv(spark, str(tmp_path), CONFLICT_EVENTS), "notes") == [
        ("caf\N{REPLACEMENT CHARACTER}",)
    ]


def test_flight_state_fields_are_cast_by_position(spark, tmp_path):
    full_state = [
        "00a",
        " X ",
        "",
        "12",
        13.0,
        "55.5",
        "n/a",
        "",
        "TRUE",
        1,
        2,
        3,
        [4, 5],
        6,
        "0042",
        True,
        0,
        "extra",
    ]
    on_ground_cases = [[None] * 8 + [value] for value in (True, "yes", 1, None)]
    responses = [
        make_response(1, full_state, *on_ground_cases, []),
        make_response(2, body='{"states": null}'),
        make_response(3, full_state, http_status=500),
    ]
    actual = traffic.flight_state_flatten(
        spark, write_input_file(tmp_path, "flight_responses", responses)
    )
    assert rows(actual)[0][4:] == (
        "00a",
        " X ",
        "",
        12,
        13,
        55.5,
        None,
        None,
        True,
        1,
        2,
        3,
        [4, 5],
        6,
        "0042",
        True,
        0,
    )
    assert rows(actual, "state_no", "on_ground") == list(
        enumerate([True, True, False, False, False, False])
    )


def test_flight_history_includes_window_bounds_and_overlapping_boxes(spark, tmp_path):
    begin_ts = MIDNIGHT + 6 * 3600
    end_ts = MIDNIGHT + 18 * 3600
    states = [
        state(begin_ts - 1),
        state(begin_ts),
        state(end_ts, lat=27.5),
        state(end_ts + 1),
    ]
    states += [state(None), state(begin_ts, lat=None)]
    input_dir = write_input_file(
        tmp_path,
        "flight_responses",
        [make_response(1, *states), make_response(2, http_status=429)],
    )
    boxes = {
        "north": BoundingBox(25, 27.5, 55.5, 58),
        "south": BoundingBox(23, 26, 50, 56),
    }
    history = traffic.flight_history_ingest(
        spark, input_dir, str(tmp_path), {DAY: "watched"}, boxes
    )
    assert rows(history, "state_no", "region") == [
        (1, "north"),
        (1, "south"),
        (2, "north"),
    ]
    assert set(rows(history, "fecha", "label", "begin_ts", "end_ts")) == {
        (DAY, "watched", begin_ts, end_ts)
    }
    assert rows(
        spark.read.parquet(f"{tmp_path}/reports/failed_requests"), "request_id"
    ) == [(2,)]


def test_empty_hour_does_not_overwrite_snapshot(spark, tmp_path):
    at_midnight = {"requested_at": datetime.fromtimestamp(MIDNIGHT + 0.9, UTC)}
    states = [
        state(MIDNIGHT - 3601),
        state(MIDNIGHT - 3600),
        state(MIDNIGHT),
        state(MIDNIGHT + 1),
    ]
    input_dir = write_input_file(
        tmp_path, "flight_responses", [make_response(1, *states, **at_midnight)]
    )
    assert rows(
        traffic.flight_latest_snapshot(spark, input_dir, str(tmp_path)), "state_no"
    ) == [(1,), (2,)]
    write_input_file(tmp_path, "flight_responses", [make_response(2, http_status=504)])
    assert traffic.flight_latest_snapshot(spark, input_dir, str(tmp_path)).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/flight_snapshot").count() == 2


def test_vessel_decoding_reads_only_body_matching_message_type(spark, tmp_path):
    bodies = {
        "PositionReport": {"Cog": [1, {}], "Sog": 1.5},
        "ShipStaticData": {"Name": "\xa0Heron ", "Type": 80},
    }
    payloads = [
        {
            "MessageType": "PositionReport",
            "Metadata": {"MMSI": 7, "ShipName": " Dawn\t"},
            "Message": bodies,
        },
        {"MessageType": "ShipStaticData", "MetaData": {"MMSI": 7}, "Message": bodies},
        {"MessageType": "PositionReport", "Metadata": "junk"},
        {"MessageType": "positionreport"},
        ["PositionReport"],
    ]
    messages = [
        {"message_id": index, "payload": json.dumps(payload)}
        for index, payload in enumerate(payloads)
    ]
    truncated = {
        "message_id": 9,
        "payload": '{"MessageType": "PositionReport", "Metadata": {',
    }
    decoded = traffic.vessel_message_decode(
        spark,
        write_input_file(
            tmp_path, "vessel_messages", [*messages, *messages, truncated]
        ),
    )
    assert rows(
        decoded, "message_id", "mmsi", "ship_name", "sog", "ship_type", "destination"
    ) == [
        (0, 7, "Dawn", 1.5, None, None),
        (1, None, "Heron", None, 80, ""),
        (2, None, "", None, None, None),
    ]


def test_hotspot_ingest_uses_per_file_headers(spark, tmp_path):
    responses = [
        {
            "file_id": 1,
            "sensor": "A",
            "body": "frp,longitude,latitude,bright_ti4\r\n2.5,56,26,300\r\n\r\nNaN,?\n",
        },
        {
            "file_id": 2,
            "sensor": "B",
            "body": "latitude,longitude,brightness,acq_date\n1,2,310.5,2024-02-30",
        },
        {
            "file_id": 3,
            "sensor": "B",
            "body": "Service notice\nlatitude,longitude\n1,2",
        },
    ]
    actual = traffic.hotspot_ingest(
        spark, write_input_file(tmp_path, "hotspot_files", responses), str(tmp_path)
    )
    assert rows(actual) == [
        (1, 2, 26.0, 56.0, None, 2.5, None, None, "A"),
        (1, 4, None, None, None, None, None, None, "A"),
        (2, 2, 1.0, 2.0, 310.5, None, None, None, "B"),
    ]
    stored = spark.read.parquet(f"{tmp_path}/hotspots")
    assert stored.filter("frp = 2.5").first().further == {"bright_ti4": "300"}
    assert rows(
        spark.read.parquet(f"{tmp_path}/reports/failed_hotspot_files"), "file_id"
    ) == [(3,)]
