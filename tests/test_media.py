"""Test media archive jobs against a pure-Python reference implementation and synthetic corrupt archives."""

import io
import re
import zipfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskfusion import presets
from riskfusion.plans.daily import risk
from riskfusion.plans.ingest import media as jobs
from riskfusion.schemas import MEDIA_EVENTS
from riskfusion.session import overridden
from riskfusion.sources import archives, media
from riskfusion.sources.stores import EventStore, Snapshot
from riskfusion.streaming.media import run_media_file_stream
from tests.helpers import (
    assert_same_rows,
    make_input_table,
    write_input_file,
    rows,
    run_statement,
    fail_after_call,
    read_records,
)


def make_zip(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for i, member in enumerate(members):
            archive.writestr(f"{9 - i}.csv", member)
    return buffer.getvalue()


def cast_value(text, data_type):
    if data_type == "string":
        return text or None
    if not re.fullmatch(r" *-?\d+(\.\d+)? *", text):
        return None
    return (
        float(text)
        if data_type == "double"
        else int(Decimal(text)) if Decimal(text) % 1 == 0 else None
    )


def is_relevant(event, news_filter):
    places = "|".join(event[field] or "" for field in media.PLACE_FIELDS).lower()
    matches_country = any(
        event[field] in news_filter.country_codes for field in media.COUNTRY_FIELDS
    )
    matches_place = any(place.lower() in places for place in news_filter.places)
    return event["global_event_id"] is not None and (matches_country or matches_place)


def deduplicate_by_id(events, *order_by):
    latest_first = sorted(
        events, key=lambda event: [event[column] for column in order_by], reverse=True
    )
    return {event["global_event_id"]: event for event in latest_first}


def assert_events(df, expected_events):
    actual = df.toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(list(expected_events), actual.schema))


@pytest.fixture(scope="module")
def files(data_dir):
    return sorted(
        read_records(data_dir, "media_files"), key=lambda file: file["file_id"]
    )


@pytest.fixture(scope="module")
def decoded(files):
    events = []
    for file in files:
        timestamp_match = re.search(r"(\d{14})\.export\.CSV\.zip$", file["url"])
        if timestamp_match and zipfile.is_zipfile(
            buffer := io.BytesIO(file["content"] or b"")
        ):
            archive = zipfile.ZipFile(buffer)
            text = archive.read(archive.namelist()[0]).decode(errors="replace")
            file_metadata = {
                "file_id": file["file_id"],
                "url": file["url"],
                "file_stamp": int(timestamp_match[1]),
            }
            for line_no, line in enumerate(text.replace("\r\n", "\n").split("\n"), 1):
                fields = zip(
                    MEDIA_EVENTS.items(), line.split("\t") + [""] * len(MEDIA_EVENTS)
                )
                if line:
                    event = {
                        name: cast_value(raw, data_type)
                        for (name, data_type), raw in fields
                    }
                    events.append(file_metadata | {"line_no": line_no} | event)
    return events


@pytest.fixture(scope="module")
def backfilled(data_dir, decoded):
    existing_events = [
        {name: value if value == value else None for name, value in event.items()}
        | {"is_new": False}
        for event in read_records(data_dir, "media_events")
    ]
    loaded_timestamps = {event["date_added"] for event in existing_events}
    candidates = [
        event | {"is_new": True}
        for event in decoded
        if 202404 <= event["file_stamp"] // 10**8 <= 202410
        and event["file_stamp"] not in loaded_timestamps
        and is_relevant(event, presets.BACKFILL_NEWS_FILTER)
    ]
    return list(
        (
            deduplicate_by_id(candidates, "file_stamp", *media.ARRIVAL_ORDER)
            | deduplicate_by_id(existing_events, "date_added")
        ).values()
    )


def test_archive_decode(spark, data_dir, decoded):
    assert_events(jobs.media_archive_decode(spark, data_dir), decoded)


def test_latest_ingest(spark, data_dir, files, decoded, tmp_path):
    manifests = [
        (file["content"] or b"").decode()
        for file in files
        if file["url"].endswith("lastupdate.txt")
    ]
    lines = [
        line.strip().split(" ")
        for manifest in manifests
        for line in manifest.split("\n")
    ]
    manifest_urls = {
        fields[2] for fields in lines if len(fields) == 3 and "export" in fields[2]
    }
    relevant_events = [
        event
        for event in decoded
        if event["url"] in manifest_urls
        and is_relevant(event, presets.LATEST_NEWS_FILTER)
    ]
    latest_df = jobs.media_latest_ingest(spark, data_dir, str(tmp_path))
    assert_events(
        latest_df, deduplicate_by_id(relevant_events, *media.ARRIVAL_ORDER).values()
    )
    missing_urls = manifest_urls - {file["url"] for file in files}
    assert rows(spark.read.parquet(f"{tmp_path}/reports/missing_archives")) == sorted(
        (url,) for url in missing_urls
    )


def test_backfill_is_resumable_and_idempotent(
    spark, data_dir, backfilled, tmp_path, monkeypatch
):
    fail_after_call(monkeypatch, EventStore, "append_new", 2)
    with pytest.raises(InterruptedError):
        jobs.media_backfill(spark, data_dir, str(tmp_path), files_per_batch=8)
    assert_events(jobs.media_backfill(spark, data_dir, str(tmp_path)), backfilled)
    files_before_rerun = set(tmp_path.glob("media_store/*/*/*.parquet"))
    assert jobs.media_backfill(spark, data_dir, str(tmp_path)).count() == len(
        backfilled
    )
    assert set(tmp_path.glob("media_store/*/*/*.parquet")) == files_before_rerun


@pytest.mark.parametrize("files_per_batch", [15, 1000])
def test_file_stream_resumes_with_old_out_of_order_part_files(
    spark, files, decoded, tmp_path, files_per_batch
):
    inputs = write_input_file(tmp_path, "media_files", files[:30])
    run_media_file_stream(spark, inputs, str(tmp_path))
    write_input_file(tmp_path, "media_files", files[55:], days_old=30)
    write_input_file(tmp_path, "media_files", files[30:55])
    expected = deduplicate_by_id(
        (event for event in decoded if is_relevant(event, presets.LATEST_NEWS_FILTER)),
        *media.ARRIVAL_ORDER,
    )
    assert_events(
        run_media_file_stream(spark, inputs, str(tmp_path), files_per_batch),
        expected.values(),
    )


def test_file_stream_keeps_lowest_file_id_even_from_newer_part_file(spark, tmp_path):
    export = {
        "url": "20240601000000.export.CSV.zip",
        "content": make_zip(b"7" + b"\t" * 7 + b"IRN"),
    }
    write_input_file(tmp_path, "media_files", [export | {"file_id": 2}], days_old=1)
    inputs = write_input_file(tmp_path, "media_files", [export | {"file_id": 1}])
    assert rows(
        run_media_file_stream(spark, inputs, files_per_batch=1),
        "global_event_id",
        "file_id",
    ) == [(7, 1)]


def test_resumed_or_repeated_refresh_matches_full_recompute(
    spark, data_dir, backfilled, tmp_path, monkeypatch
):
    conflict_events, media_events = (
        pq.read_table(f"{data_dir}/{table}.parquet")
        for table in ("conflict_events", "media_events")
    )
    ingested = run_statement("conflict_page_ingest", data_dir)
    ingested = ingested.sort_by([("page_id", "descending"), ("item_no", "descending")])
    excluded_ids = {None, *conflict_events["event_id_cnty"].to_pylist()}
    new_events = {
        event["event_id_cnty"]: event
        for event in ingested.to_pylist()
        if event["event_id_cnty"] not in excluded_ids
    }
    updated_tables = {
        "conflict_events": pa.concat_tables(
            [
                conflict_events,
                pa.Table.from_pylist(list(new_events.values()), conflict_events.schema),
            ]
        ),
        "media_events": pa.Table.from_pylist(backfilled, media_events.schema),
    }
    before = run_statement("daily_risk_table", data_dir).sort_by("fecha")
    after = run_statement("daily_risk_table", data_dir, **updated_tables).sort_by(
        "fecha"
    )
    assert before != after

    fail_after_call(monkeypatch, EventStore, "append_new", 2)
    with pytest.raises(InterruptedError):
        risk.daily_risk_refresh(spark, data_dir, str(tmp_path))
    for _ in range(2):
        refreshed_df = risk.daily_risk_refresh(spark, data_dir, str(tmp_path))
        assert_same_rows(
            refreshed_df, after.append_column("previous_level", before["nivel_riesgo"])
        )


def test_folder_decode_handles_corrupt_archives_and_malformed_records(spark, tmp_path):
    valid_zip = make_zip(
        b" 12.0 \t2.5\t\t\tNaN\t007\tcaf\xff\r\n\n" + b"x\t" * 50, b"99"
    )
    contents = [
        valid_zip,
        valid_zip[:-30],
        valid_zip.replace(b"12.0", b"13.0"),
        b"not a zip",
        make_zip(),
    ]
    (tmp_path / "zips").mkdir()
    for i, content in enumerate(contents):
        (tmp_path / "zips" / f"2024060100000{i}.export.CSV.zip").write_bytes(content)
    (tmp_path / "zips" / "20240601000000.mentions.CSV.zip").write_bytes(valid_zip)
    events_df = jobs.media_archive_decode(
        spark, {}, str(tmp_path), folder=str(tmp_path / "zips")
    )
    columns = (
        "line_no",
        "global_event_id",
        "event_day",
        "fraction_date",
        "actor1_code",
        "actor1_name",
        "source_url",
    )
    assert rows(events_df, *columns) == [
        (1, 12, None, None, "007", "caf\N{REPLACEMENT CHARACTER}", None),
        (3, None, None, None, "x", "x", "x"),
    ]
    corrupt_df = spark.read.parquet(f"{tmp_path}/reports/damaged_archives")
    assert rows(corrupt_df.selectExpr("file_stamp % 10")) == [(1,), (2,), (3,), (4,)]


def test_line_numbers_are_independent_of_chunk_size(spark):
    member = "".join(
        f"{number}\té\r\n" if number % 7 else "\n" for number in range(1, 200)
    ).encode()
    files_df = make_input_table(
        spark, "media_files", [{"file_id": 1, "content": make_zip(member)}]
    ).select("file_id", "content")
    records_df = archives.parse_tsv_records(
        archives.decompress_archives(files_df, chunk_bytes=10),
        {"n": "int", "e": "string"},
    )
    assert rows(records_df, "line_no", "n", "e") == [
        (number, number, "é") for number in range(1, 200) if number % 7
    ]


def test_only_large_archives_are_split_across_tasks(spark):
    contents = {
        1: make_zip(b"".join(b"%d\n" % n for n in range(1, 60_001))),
        2: make_zip(b"1\n2\n" * 3000),
        3: None,
    }
    files_df = make_input_table(
        spark,
        "media_files",
        [
            {"file_id": file_id, "content": content}
            for file_id, content in contents.items()
        ],
    )
    aqe_conf = {
        "advisoryPartitionSizeInBytes": "32k",
        "coalescePartitions.minPartitionSize": "1k",
    }
    with overridden(
        spark, {f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    ):
        chunks_df = archives.decompress_and_rebalance(
            files_df.select("file_id", "content"), large_bytes=100_000, chunk_bytes=4000
        )
        records = (
            archives.parse_tsv_records(chunks_df, {"n": "int"})
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    large, small, corrupt = (
        [record for record in records if record.file_id == file_id]
        for file_id in contents
    )
    assert sorted((record.line_no, record.n) for record in large) == [
        (n, n) for n in range(1, 60_001)
    ]
    assert (
        len({record.task for record in large}) >= 6
        and len({record.task for record in small}) == 1
    )
    assert len(small) == 6000 and [record.error is not None for record in corrupt] == [
        True
    ]


def test_snapshot_recovers_from_staging_directory(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path / "table"))
    assert snapshot.read() is None
    spark.range(3).write.parquet(str(tmp_path / "table_staging"))
    assert rows(snapshot.replace(snapshot.read().filter("id > 0"))) == [(1,), (2,)]
