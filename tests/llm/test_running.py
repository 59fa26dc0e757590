"""Tests for the corpus job and pipeline CLIs, including resuming an interrupted run."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskfusion.llm import cli, queries
from riskfusion.storage import JobOutput
from tests.helpers import rows, fail_after_call


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    for module in (cli, corpus_pipeline):
        monkeypatch.setattr(module, "build_session", lambda _master: spark)


@pytest.mark.parametrize("text", ["max_epochs = 0", "epochs = 2", "seed ="])
def test_rejects_invalid_recipe_before_running_job(tmp_path, text):
    (tmp_path / "recipe.toml").write_text(text)
    with pytest.raises(SystemExit):
        cli.main(
            [
                "source_mixture",
                "--input=nowhere",
                "--output=nowhere",
                f"--recipe={tmp_path}/recipe.toml",
            ]
        )


@pytest.mark.parametrize(
    "job", ["language_predictions", "quality_scores", "language_model_scores"]
)
def test_saved_model_reproduces_predictions_on_unlabelled_subset(
    spark, tiny_dir, tmp_path, job
):
    unlabelled_df = queries.read(spark, tiny_dir).select("doc_id", "text")
    unlabelled_df.filter("doc_id < 9").write.parquet(f"{tmp_path}/documents.parquet")
    for output, input_dir in (("fitted", tiny_dir), ("applied", tmp_path)):
        cli.main(
            [
                job,
                f"--input={input_dir}",
                f"--output={tmp_path}/{output}",
                f"--model-dir={tmp_path}/model",
            ]
        )
    fitted, applied = (
        rows(spark.read.parquet(f"{tmp_path}/{output}/{job}"))
        for output in ("fitted", "applied")
    )
    assert applied == fitted[:9]
    with pytest.raises(ValueError, match="kind"):
        queries.personal_data_report(spark, tiny_dir, f"{tmp_path}/model")


def test_interrupted_pipeline_resumes_from_last_completed_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def make_stub_stage(name):
        return name, lambda _spark, docs_df, _folder: docs_df.withColumn(
            "source", F.concat("source", F.lit(name))
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        list(map(make_stub_stage, corpus_pipeline.STAGE_NAMES)),
    )
    fail_after_call(monkeypatch, JobOutput, "table", 3)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    completed_files = set(tmp_path.rglob("*.parquet"))

    with pytest.raises(FileNotFoundError, match="benchmark_decontamination"):
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path), from_stage="source_mixing")
    corpus_pipeline.main(
        [
            f"--input={tiny_dir}",
            f"--output={tmp_path}",
            "--from-stage=benchmark_decontamination",
        ]
    )
    assert completed_files < set(tmp_path.rglob("*.parquet"))
    assert rows(spark.read.parquet(f"{tmp_path}/source_mixing")) == rows(
        corpus_pipeline.run(spark, tiny_dir)
    )
