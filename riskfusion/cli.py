"""Run one job from the command line: ``python -m riskfusion JOB --input FOLDER [--output FOLDER] [settings]``."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from riskfusion.catalog import discover_jobs
from riskfusion.presets import (
    FOCUS_NEWS_FILTER,
    BoundingBox,
    Period,
    RelevanceFilter,
    Thresholds,
    WatchConfig,
)
from riskfusion.schemas import TABLES
from riskfusion.session import build_session
from riskfusion.sources.tables import get_table_path
from riskfusion.storage import JobOutput

PREVIEW_ROWS = 20


def period(text: str) -> Period:
    parsed = Period(*map(date.fromisoformat, text.split("..")))
    if parsed.end < parsed.start:
        raise ValueError(text)
    return parsed


def box(text: str) -> BoundingBox:
    return BoundingBox(*map(float, text.split(",")))


def named_boxes(text: str) -> dict[str, BoundingBox]:
    return {name: box(bounds) for name, bounds in _parse_key_value_pairs(text)}


def labelled_dates(text: str) -> dict[date, str]:
    return {
        date.fromisoformat(day): label for day, label in _parse_key_value_pairs(text)
    }


def names(text: str) -> tuple[str, ...]:
    return tuple(filter(None, text.split(",")))


def relevance(text: str) -> RelevanceFilter:
    return FOCUS_NEWS_FILTER._replace(
        **{field: names(values) for field, values in _parse_key_value_pairs(text)}
    )


def thresholds(text: str) -> Thresholds:
    by_level = {}
    for key, value in _parse_key_value_pairs(text):
        level, metric = key.split(".")
        by_level.setdefault(level, {})[metric] = float(value)
    return by_level


def profiles(path: str) -> dict[str, WatchConfig]:
    """Load a TOML file with one table per profile. Values use the same syntax as the command-line options."""
    tables = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown_settings := {
        setting for table in tables.values() for setting in table
    } - set(WatchConfig._fields):
        raise argparse.ArgumentTypeError(
            f"a profile has no settings {sorted(unknown_settings)}"
        )
    return {
        name: WatchConfig(
            **{setting: SETTINGS[setting][0](text) for setting, text in table.items()}
        )
        for name, table in tables.items()
    }


def table_location(text: str) -> tuple[str, str]:
    name, location = text.split("=", 1)
    if name not in TABLES:
        raise ValueError(name)
    return name, location


def _parse_key_value_pairs(text: str) -> list[list[str]]:
    return [pair.split("=", 1) for pair in text.split(";")]


# Command-line converter and metavar for each optional job parameter.
SETTINGS: dict[str, tuple[Callable[[str], object], str]] = {
    "period": (period, "START..END"),
    "backfill_period": (period, "START..END"),
    "box": (box, "LAT_MIN,LAT_MAX,LON_MIN,LON_MAX"),
    "boxes": (named_boxes, "NAME=LAT_MIN,LAT_MAX,LON_MIN,LON_MAX;..."),
    "dates": (labelled_dates, "DATE=LABEL;..."),
    "countries": (names, "NAME,..."),
    "focus_region": (str, "NAME"),
    "relevance": (relevance, "country_codes=A,...;places=B,...;actors=C,..."),
    "thresholds": (thresholds, "LEVEL.MEASURE=VALUE;..."),
    "profiles": (profiles, "FILE"),
    "folder": (str, "FOLDER"),
    "model_dir": (str, "FOLDER"),
    "from_stage": (str, "STAGE"),
    "files_per_batch": (int, "N"),
    "min_sources": (int, "N"),
    "n_days": (int, "N"),
    "k": (int, "N"),
    "slack": (float, "FACTOR"),
    "tolerance": (float, "ERROR"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskfusion", description="Run one riskfusion job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            default=".",
            metavar="FOLDER",
            help="holds <table>.parquet for each table",
        )
        subparser.add_argument(
            "--table",
            type=table_location,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a table elsewhere",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="where to keep tables, reports and models",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for setting in (
            key for key in SETTINGS if key in inspect.signature(job).parameters
        ):
            (converter, metavar), option = SETTINGS[setting], setting.replace("_", "-")
            subparser.add_argument(
                f"--{option}",
                type=converter,
                metavar=metavar,
                default=argparse.SUPPRESS,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and preview its result. ``--output`` also saves the result of jobs that take no ``output_dir``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskfusion").setLevel(logging.INFO)

    job = discover_jobs()[args.job]
    spark = build_session(args.master)
    inputs = {table: get_table_path(args.input, table) for table in TABLES} | dict(
        args.table
    )
    settings = {name: value for name, value in vars(args).items() if name in SETTINGS}
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, inputs, args.output, **settings)
    elif args.output:
        result = JobOutput(spark, args.output).table(
            args.job, job(spark, inputs, **settings)
        )
    else:
        result = job(spark, inputs, **settings)
    result.show(PREVIEW_ROWS)
