"""Five-stage pipeline from raw documents to a training mixture. Each stage is written to Parquet before the next runs.

Every stage takes a session, the previous stage's output, and the input table directory. All but the last return only
the ``documents`` columns. Texts are never truncated, duplicate rows are treated identically until deduplication keeps
the first, and empty input produces empty output at every stage.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.llm import decontamination, language_id, line_dedup, mixing, simhash
from riskfusion.llm.cli import add_location_arguments
from riskfusion.llm.queries import DEFAULT_MIXTURE_CONFIG, language_profiles, read
from riskfusion.llm.saved import has_model
from riskfusion.session import build_session
from riskfusion.storage import JobOutput, is_committed

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LANGUAGE_PROFILES_DIR = "language_profiles"

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no known language, and fill in missing ``lang`` values.

    Profiles are loaded from ``LANGUAGE_PROFILES_DIR`` in the input directory, or otherwise trained on ``lang``. If
    neither is available, a warning is logged and every text containing a letter passes through unchanged.
    """
    model_dir = f"{sf_dir}/{LANGUAGE_PROFILES_DIR}"
    if not (
        profiles := language_profiles(
            docs, model_dir if has_model(spark, model_dir) else None
        )
    ):
        log.warning(
            "languages are not checked: no document to learn from has a lang, and %s holds no profiles",
            model_dir,
        )
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    accepted = language_id.identify_language(docs, profiles).filter(
        language_id.is_accepted()
    )
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``. All rows are kept, including null texts.

    Identical pages are counted once, so a duplicated article reaches the next stage intact and one copy can be kept.
    """
    cleaned = line_dedup.drop_boilerplate(docs, count_copies=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    scanned = decontamination.find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return scanned.filter(~F.col("contaminated")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mixture: one row per document occurrence, with its epoch and offset in its source's token stream.

    Null and empty texts are never sampled, a null language or source is its own group, and duplicate rows count once.
    """
    return mixing.build_mixture(docs.select(*COLUMNS), DEFAULT_MIXTURE_CONFIG)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]
STAGE_NAMES = [name for name, _ in STAGES]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    from_stage: str = STAGE_NAMES[0],
) -> DataFrame:
    """Run the stages on ``documents``, write each stage's table to ``output_dir`` and return the mixture.

    Use ``from_stage`` to resume an interrupted run. The preceding stage's table must be committed in ``output_dir``.
    """
    if from_stage not in STAGE_NAMES:
        raise ValueError(f"from_stage must be one of {', '.join(STAGE_NAMES)}")
    output = JobOutput(spark, output_dir)
    start = STAGE_NAMES.index(from_stage)
    docs = (
        _read_completed_table(spark, output.path(STAGE_NAMES[start - 1]))
        if start
        else read(spark, sf_dir)
    )
    for name, stage in STAGES[start:]:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs


def _read_completed_table(spark: SparkSession, path: str) -> DataFrame:
    if not is_committed(spark, path):
        raise FileNotFoundError(
            f"{path} is missing or only partly written; start from an earlier stage"
        )
    return spark.read.parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    add_location_arguments(parser)
    parser.add_argument(
        "--from-stage",
        choices=STAGE_NAMES,
        default=STAGE_NAMES[0],
        help="go on with a stopped run",
    )
    args = parser.parse_args(argv)
    run(build_session(args.master), args.input, args.output, args.from_stage)


if __name__ == "__main__":
    main()
