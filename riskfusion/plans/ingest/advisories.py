"""Ingestion of maritime advisories from saved page text."""

from pyspark.sql import DataFrame, SparkSession

from riskfusion.sources import advisories
from riskfusion.sources.files import read_documents
from riskfusion.sources.tables import Inputs, read_table
from riskfusion.storage import JobOutput


def advisory_archive_ingest(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Extract the advisory archive, flag updates, and report the number of original advisories per month tab."""
    output = JobOutput(spark, output_dir)
    archive = output.table(
        "advisory_archive", advisories.extract_archive_rows(_read_pages(spark, inputs))
    )
    output.report(
        originals_per_month=advisories.get_original_advisories(archive)
        .groupBy("mes")
        .count()
    )
    return archive


def advisory_report_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse saved pages into one record per report, with type, date, description and location hint.

    Pages are read from the UTF-8 files under ``folder`` if given, otherwise from ``advisory_pages``.
    """
    output = JobOutput(spark, output_dir)
    reports = output.table(
        "advisory_reports",
        advisories.extract_report_blocks(_read_pages(spark, inputs, folder)),
    )
    output.report(
        reports_per_type_and_year=reports.groupBy("tipo", "report_year").count()
    )
    return reports


def advisory_loose_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Extract the semi-structured bulletins from all saved pages, deduplicated by title.

    Pages are read from the UTF-8 files under ``folder`` if given, otherwise from ``advisory_pages``.
    """
    bulletins = advisories.extract_bulletin_blocks(_read_pages(spark, inputs, folder))
    return JobOutput(spark, output_dir).table("advisory_bulletins", bulletins)


def _read_pages(
    spark: SparkSession, inputs: Inputs, folder: str | None = None
) -> DataFrame:
    return (
        read_documents(spark, folder)
        if folder
        else read_table(spark, inputs, "advisory_pages")
    )
