"""Run one corpus job from the command line: ``python -m riskfusion.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import tomllib
from collections.abc import Sequence
from pathlib import Path

from riskfusion.llm.mixing import Recipe
from riskfusion.llm.queries import JOBS, source_mixture
from riskfusion.session import build_session
from riskfusion.storage import JobOutput


def recipe(path: str) -> Recipe:
    """Load a ``Recipe`` from a TOML file."""
    try:
        return Recipe(**tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def add_location_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the ``--input``, ``--output`` and ``--master`` options."""
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds <table>.parquet for each table",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where to keep the results"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskfusion.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        add_location_arguments(subparser)
        if "model_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--model-dir",
                metavar="FOLDER",
                help="apply the model there, or fit and save one",
            )
        if job is source_mixture:
            subparser.add_argument(
                "--recipe", type=recipe, metavar="FILE", default=argparse.SUPPRESS
            )
            subparser.add_argument(
                "--vocabulary",
                dest="ranks_path",
                metavar="FILE",
                help="count tokens, not words",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and write its result to the output directory as a table named after the job."""
    settings = vars(build_parser().parse_args(argv))
    name, input_dir, output_dir, master = map(
        settings.pop, ("job", "input", "output", "master")
    )
    spark = build_session(master)
    output = JobOutput(spark, output_dir)
    result = output.table(name, JOBS[name](spark, input_dir, **settings))
    print(f"{result.count()} rows in {output.path(name)}")
