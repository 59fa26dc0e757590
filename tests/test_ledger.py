"""Test streams that track their input files in a persistent ledger."""

import pytest
from pyspark.errors import StreamingQueryException

from riskfusion.streaming import ledger
from riskfusion.streaming.runner import process_available_files
from tests.helpers import write_input_file, fail_after_call


@pytest.fixture(autouse=True)
def short_legs(monkeypatch):
    monkeypatch.setattr(ledger, "FILES_PER_LEG", 3)


def test_each_checkpoint_tracks_one_leg_and_each_file_is_in_one_batch(spark, tmp_path):
    def run_stream(fail_at=None):
        def process_batch(batch_df, batch_id):
            # Within a batch, Spark duplicates rows from files whose names look like glob patterns.
            batches.append(
                (
                    batch_id,
                    sorted({key for (key,) in batch_df.select("message_id").collect()}),
                )
            )
            assert len(batches) != fail_at

        process_available_files(
            spark,
            "vessel_messages",
            input_dir,
            process_batch,
            f"{tmp_path}/progress",
            files_per_batch=2,
        )

    batches, feeds_dir = [], tmp_path / "feeds [1]"
    for key in range(7):
        input_dir = write_input_file(
            feeds_dir, "vessel_messages", [{"message_id": key}]
        )
    table_dir = feeds_dir / "vessel_messages.parquet"
    (table_dir / "later").mkdir()
    (table_dir / "part-000.parquet").rename(
        table_dir / "later" / "é {a,b} [*]? 100%.parquet"
    )
    (table_dir / "_SUCCESS").touch()
    (table_dir / "part-999.parquet._COPYING_").write_bytes(b"half a file")
    with pytest.raises(StreamingQueryException):
        run_stream(fail_at=3)
    write_input_file(feeds_dir, "vessel_messages", [{"message_id": 7}], days_old=30)
    for _ in range(2):
        run_stream()

    assert (
        batches.pop(2) == batches[2]
        and batches == sorted(batches)
        and len(dict(batches)) == len(batches)
    )
    assert sorted(key for _, keys in batches for key in keys) == list(range(8))
    source_logs = (
        leg.glob("sources/0/[0-9]*") for leg in sorted(tmp_path.glob("progress/leg-*"))
    )
    assert [
        sum(log.read_text().count('"path"') for log in leg_logs)
        for leg_logs in source_logs
    ] == [3, 3, 1, 1]


def test_legs_preserve_row_order_when_file_key_ranges_overlap(spark, tmp_path):
    def process_batch(batch_df, _batch_id):
        batches.append(sorted(key for (key,) in batch_df.select("file_id").collect()))

    batches = []
    keys_per_file = [[9, 12], [1, 14], [], [7], [2, 3], [4, 13], [5, 6], [8], [10, 11]]
    for keys in keys_per_file:
        input_dir = write_input_file(
            tmp_path, "media_files", [{"file_id": key} for key in keys]
        )
    (tmp_path / "media_files.parquet/part-001.parquet").rename(
        tmp_path / "media_files.parquet/a+b é%.parquet"
    )
    process_available_files(
        spark,
        "media_files",
        input_dir,
        process_batch,
        f"{tmp_path}/progress",
        order="file_id",
    )
    assert batches == [[1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11, 12, 13, 14]]


def admit(file_ledger, landing_dir, *filenames):
    """Create empty files, register them in the ledger, and return the file names of each pending leg."""
    landing_dir.mkdir(exist_ok=True)
    for filename in filenames:
        (landing_dir / filename).touch()
    file_ledger.admit(str(landing_dir))
    return {
        leg.number: "".join(leg.files).replace("landing/", "")
        for leg in file_ledger.pending()
    }


@pytest.fixture
def book(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "VOLUME_ENTRIES", 3)
    return ledger.FileLedger(spark, str(tmp_path / "progress"))


def test_sealed_entries_are_immutable_and_their_files_remain_tracked(book, tmp_path):
    def get_volume_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("progress/volumes/*/*.parquet")
        }

    landing_dir = tmp_path / "landing"
    admit(book, landing_dir, *"ab")
    book.finish(next(book.pending()))
    admit(book, landing_dir, "c")
    assert admit(book, landing_dir, *"def") == {1: "c", 2: "def"}
    initial_mtimes = get_volume_mtimes()
    assert (
        admit(book, landing_dir, "g")
        == admit(book, landing_dir)
        == {1: "c", 2: "def", 3: "g"}
    )
    assert initial_mtimes and initial_mtimes.items() < get_volume_mtimes().items()
    assert book._recent.read().count() == 1


@pytest.mark.parametrize("is_complete", [True, False])
def test_interrupted_sealing_does_not_lose_or_duplicate_files(
    book, tmp_path, monkeypatch, is_complete
):
    landing_dir = tmp_path / "landing"
    admit(book, landing_dir, *"abc")
    fail_after_call(monkeypatch, ledger, "write_table", 1)
    with pytest.raises(InterruptedError):
        admit(book, landing_dir, "d")
    if not is_complete:
        (tmp_path / "progress/volumes/1/_SUCCESS").unlink()
    assert [leg.files for leg in book.pending()] == [
        ["landing/a", "landing/b", "landing/c"]
    ]
    assert admit(book, landing_dir, "e") == {0: "abc", 1: "de"}
