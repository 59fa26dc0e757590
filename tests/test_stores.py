"""Test the event store's manifest and compaction."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from riskfusion.session import overridden, create_local_dataframe
from riskfusion.sources import versioned
from riskfusion.sources.manifest import Manifest
from riskfusion.sources.stores import EventStore
from tests.helpers import rows, fail_after_call


def make_events(spark, ids, copy=0):
    return create_local_dataframe(
        spark,
        [(key, date(2024, 1, 9), copy) for key in ids],
        "id bigint, at date, copy int",
    )


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(
        spark,
        str(tmp_path / "a store"),
        make_events(spark, []).schema,
        "id",
        F.col("at"),
    )


def test_append_prunes_files_by_key_range(spark, store, tmp_path, many_slices):
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        store.seed(make_events(spark, range(10_000, 50_000, 2)))
    keys = [10_100, 30_101, 49_998, 50_000, None]
    entries = store.manifest().entries.collect()
    pruned_files = [
        entry.file
        for entry in entries
        if not any(entry.min_key <= key <= entry.max_key for key in keys[:-1])
    ]
    assert (len(entries), len(pruned_files)) == (200, 197)
    for file in pruned_files:
        # Corrupt the file so that any attempt to read it fails.
        (tmp_path / "a store" / file).write_bytes(b"not Parquet")
    store.append_new(make_events(spark, keys), ["copy"])
    assert rows(store.of_generation(1), "id") == [(30_101,), (50_000,)]


def test_compaction_merges_small_files_and_keeps_first_row_per_key(spark, store):
    for batch_id in range(9):
        store.append_new(
            make_events(
                spark,
                [batch_id, 0] if batch_id in (3, 8) else [batch_id],
                copy=batch_id,
            ),
            ["copy"],
            batch_id,
        )
    expected = [(batch_id, batch_id, batch_id) for batch_id in range(9)]
    assert [file.split("/")[0] for file in store.manifest().files()] == [
        "_merged",
        "load=10",
    ]
    assert rows(store.read(), "id", "copy", "generation") == expected
    assert rows(spark.read.parquet(store.path), "id", "copy", "generation") == expected
    assert rows(store.of_generation(4), "id") == [(4,)]


def test_compaction_selects_only_small_files_of_similar_size_in_same_month(spark):
    sizes_by_month = {1: [5, 6, 7, 15, 16, 900], 2: [5, 6, 7], 3: [600_000] * 4}
    files = [
        (f"{month}-{n}", n, date(2024, month, 9))
        for month, sizes in sizes_by_month.items()
        for n in sizes
    ]
    manifest = Manifest(
        create_local_dataframe(spark, files, "file string, n_rows bigint, min_day date")
    )
    assert manifest.mergeable().files() == ["1-15", "1-5", "1-6", "1-7"]


def test_append_interrupted_before_commit_is_discarded(spark, store, monkeypatch):
    store.seed(make_events(spark, [1]))
    fail_after_call(monkeypatch, versioned, "write_table", 1)
    with pytest.raises(InterruptedError):
        store.append_new(make_events(spark, [2, 3], copy=1), ["copy"])
    assert rows(store.read(), "id") == [(1,)]
    store.append_new(make_events(spark, [3], copy=2), ["copy"])
    assert (
        rows(store.read(), "id", "copy")
        == rows(spark.read.parquet(store.path), "id", "copy")
        == [(1, 0), (3, 2)]
    )
