from datetime import UTC, date, datetime

import pytest

from riskfusion.session import create_local_dataframe
from riskfusion.sources.stores import EventStore
from riskfusion.streaming import ship_counts, vessels
from tests.helpers import (
    assert_same_rows,
    write_input_file,
    rows,
    run_statement,
    read_records,
)


def test_resumed_capture_stream_ingests_month_old_file(spark, tiny_dir, tmp_path):
    messages = read_records(tiny_dir, "vessel_messages")
    vessels.vessel_capture_stream(
        spark,
        write_input_file(tmp_path, "vessel_messages", messages[::2]),
        str(tmp_path),
    )
    inputs = write_input_file(tmp_path, "vessel_messages", messages[1::2], days_old=30)
    resumed_df = vessels.vessel_capture_stream(spark, inputs, str(tmp_path))
    assert_same_rows(resumed_df, run_statement("vessel_capture_stream", tiny_dir))


def test_daily_stream_returns_empty_result_without_valid_messages(spark, tmp_path):
    inputs = write_input_file(
        tmp_path, "vessel_messages", [{"message_id": 1, "payload": "ping"}]
    )
    assert vessels.run_vessels_daily_stream(spark, inputs).isEmpty()


def test_ship_count_updates_are_incremental_and_idempotent(
    spark, tmp_path, monkeypatch
):
    def make_batch(*messages):
        records = [
            (message_id, datetime(2024, 1, day, tzinfo=UTC), *rest)
            for message_id, day, *rest in messages
        ]
        schema = "message_id bigint, received_at timestamp, mmsi bigint, sog double, nav_status int, ship_type int"
        return create_local_dataframe(spark, records, schema)

    counts = ship_counts.ShipCounts(spark, f"{tmp_path}/days", f"{tmp_path}/facts")
    counts.add(
        make_batch(
            *((message_id, 9, 7, 2.0, 0, None) for message_id in range(100)),
            (100, 1, 8, None, None, 80),
        ),
        0,
    )

    original_fn = ship_counts._as_days
    aggregated_facts = []
    monkeypatch.setattr(
        ship_counts,
        "_as_days",
        lambda df: aggregated_facts.append(rows(df, "fact")) or original_fn(df),
    )
    second_batch_df = make_batch(
        (5, 9, 7, 2.0, 0, None),
        (101, 9, 7, 103.0, 1, None),
        (102, 1, None, 4.0, 1, None),
    )
    for _ in range(2):
        counts.add(second_batch_df, 1)
        assert rows(counts.read()) == [
            (date(2024, 1, 1), 1, 1, 0, 4.0),
            (date(2024, 1, 9), 1, 0, 1, 3.0),
        ]
    assert aggregated_facts == [
        [
            ("2024-01-01 message 102",),
            ("2024-01-09 anchored 7",),
            ("2024-01-09 message 101",),
        ]
    ]
