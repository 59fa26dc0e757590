"""Test the CLI and the checkpoint and scratch storage used by jobs."""

import inspect
from datetime import date
from pathlib import Path

import pytest

from riskfusion import cli, storage
from riskfusion.catalog import discover_jobs
from riskfusion.presets import FOCUS_NEWS_FILTER, RED_SEA_BOX, WatchConfig
from tests.helpers import rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_parameter_has_cli_option():
    job_params = {
        name
        for job in discover_jobs().values()
        for name in inspect.signature(job).parameters
    }
    assert job_params == {"spark", "inputs", "output_dir", *cli.SETTINGS}


def test_daily_risk_table_accepts_period_and_output_options(
    spark, tiny_dir, tmp_path, run
):
    run(
        "daily_risk_table",
        "--input",
        tiny_dir,
        "--output",
        tmp_path,
        "--period",
        "2024-02-01..2024-02-29",
    )
    assert spark.read.parquet(f"{tmp_path}/daily_risk").count() == 29
    assert 0 < spark.read.parquet(f"{tmp_path}/active_days").count() <= 29
    assert (
        sum(
            n for _, n in rows(spark.read.parquet(f"{tmp_path}/reports/days_per_level"))
        )
        == 29
    )


def test_query_job_accepts_table_override_and_writes_result(
    spark, tiny_dir, tmp_path, run
):
    table_override = f"media_events={tiny_dir}/media_events.parquet"
    run(
        "busiest_media_days",
        "--table",
        table_override,
        "--output",
        tmp_path,
        "--n-days",
        2,
    )
    assert rows(spark.read.parquet(f"{tmp_path}/busiest_media_days"), "rank") == [
        (1,),
        (2,),
    ]


def test_cli_parses_dates_and_bounding_boxes():
    options = [
        "flight_history_ingest",
        "--dates=2024-01-02=a;2024-01-03=b",
        "--boxes=x=-1,2,3,4.5",
    ]
    parsed = cli.build_parser().parse_args(options)
    assert (parsed.dates, parsed.boxes) == (
        {date(2024, 1, 2): "a", date(2024, 1, 3): "b"},
        {"x": (-1, 2, 3, 4.5)},
    )


@pytest.mark.parametrize(
    "option", ["--period=2024-02-01", "--period=2024-02-02..2024-02-01", "--table=x=y"]
)
def test_cli_rejects_invalid_options(run, option):
    with pytest.raises(SystemExit):
        run("daily_risk_table", option)


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    existing_files = set(Path(checkpoint_dir).rglob("part-*"))
    checkpointed_df = storage.checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).rglob("part-*")) - existing_files
        and checkpointed_df.count() == 3
    )
    assert storage.JobOutput(spark).folder.startswith(checkpoint_dir)


def test_local_scratch_folder_raises_for_cluster_master():
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage._get_local_scratch_folder("yarn")


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    stored_df = storage.store(spark.range(2))
    with storage.Scratch(spark) as scratch:
        part_file, *_ = scratch.store(spark.range(3)).inputFiles()
        assert storage.exists(spark, part_file)
    assert not storage.exists(spark, part_file) and stored_df.count() == 2


def test_profiles_load_from_file_with_defaults_for_omitted_settings(tmp_path):
    config_path = tmp_path / "profiles.toml"
    config_path.write_text(
        '[red_sea]\nbox = "11,20,41,45"\nrelevance = "actors="\nthresholds = "ALTO.ukmto_n_attacks=3"'
    )
    assert cli.profiles(str(config_path)) == {
        "red_sea": WatchConfig(
            box=RED_SEA_BOX,
            relevance=FOCUS_NEWS_FILTER._replace(actors=()),
            thresholds={"ALTO": {"ukmto_n_attacks": 3}},
        )
    }
