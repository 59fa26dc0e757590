"""Scraping of saved HTML pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.operators.cleaning import dedupe_first, union_tagged
from riskfusion.session import run_concurrently
from riskfusion.sources import advisories, web
from riskfusion.sources.tables import Inputs, read_table
from riskfusion.storage import JobOutput, Scratch, checkpoint

ADVISORY_LINK_KEYWORD = "ukmto"
RECORD_COLUMNS = (
    "doc_id",
    "layout",
    "line_no",
    "source_label",
    "mes",
    "referencia",
    "ukmto_id",
    "titulo",
    "tipo",
    "fecha",
    "fecha_raw",
    "hora",
    "report_year",
    "nombre",
    "es_update",
    "descripcion",
    "location_hint",
    "coordenadas",
)


def web_table_scrape(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Extract the cells of all wiki tables from the saved pages and write them partitioned by site.

    Tables and pages with no parseable content are reported.
    """
    output = JobOutput(spark, output_dir)
    tables = checkpoint(web.extract_html_tables(read_table(spark, inputs, "web_pages")))
    cells = web.explode_table_cells(tables)
    output.table("web_table_cells", cells, partition_by=["site"])
    output.report(
        skipped_tables=tables.filter("problem IS NOT NULL").drop("header", "cells")
    )
    return cells


def news_article_scrape(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Extract the maritime-security headlines from the saved news pages, with date and link.

    Unparseable pages are reported.
    """
    output = JobOutput(spark, output_dir)
    with Scratch(spark) as scratch:
        articles = scratch.store(
            web.scan_articles(read_table(spark, inputs, "web_pages"))
        )
        output.report(unreadable_news_pages=web.unreadable_pages(articles))
        return output.table("news_articles", web.filter_headlines(articles))


def advisory_links(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the distinct advisory links to fetch from the table rows of the saved pages."""
    return web.extract_links(
        read_table(spark, inputs, "web_pages"), ADVISORY_LINK_KEYWORD
    )


def page_body_text(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the visible text lines of each saved page as input for the advisory extractors."""
    return web.extract_body_text(read_table(spark, inputs, "web_pages"))


def advisory_detail_ingest(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Join advisory links to their saved pages, write an excerpt of each page, and flag unmatched links.

    The join key is the URL without its fragment, and each link matches the latest page with visible text. Text is only
    extracted from linked pages. Unparseable index pages are reported.
    """
    output = JobOutput(spark, output_dir)
    pages = read_table(spark, inputs, "web_pages")
    with Scratch(spark) as scratch:
        scanned_links = scratch.store(web.scan_links(pages))
        output.report(unreadable_index_pages=web.unreadable_pages(scanned_links))
        filtered_links = web.filter_links_containing(
            scanned_links, ADVISORY_LINK_KEYWORD
        )
        links = checkpoint(
            filtered_links.withColumn("url", F.substring_index("link", "#", 1))
        )
    linked_pages = pages.join(links.select("url").distinct(), "url", "left_semi")
    excerpts = web.extract_body_text(
        checkpoint(linked_pages), carry=["url", "fetched_at"]
    ).drop("body_text")
    latest_excerpts = dedupe_first(
        excerpts,
        ["url"],
        [F.col("excerpt") == "", F.desc("fetched_at"), F.desc("page_id")],
    )
    details = links.join(
        latest_excerpts.filter("excerpt != ''"), "url", "left"
    ).selectExpr(
        "link",
        "page_id IS NOT NULL AS found",
        "page_id",
        "fetched_at",
        "coalesce(excerpt, '') AS detail",
    )
    return output.table("advisory_details", details)


def advisory_html_ingest(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Extract and write advisory records in all three layouts from the saved HTML pages."""
    return ingest_advisory_html(
        read_table(spark, inputs, "web_pages"), JobOutput(spark, output_dir)
    )


def ingest_advisory_html(pages: DataFrame, output: JobOutput) -> DataFrame:
    """Write the archive rows, reports and bulletins found in the visible text of HTML pages, and return their union.

    ``pages`` requires ``page_id``, ``site``, ``fetched_at`` and ``html``; ``mes`` (the archive month tab) is optional.
    The extracted text is also written, using the ``advisory_pages`` schema. Pages with no visible text are reported.
    """
    pages_with_month = (
        pages
        if "mes" in pages.columns
        else pages.withColumn("mes", F.lit(None).cast("string"))
    )
    visible_text = web.extract_body_text(
        pages_with_month, carry=["site", "mes", "fetched_at"]
    ).selectExpr(
        "page_id AS doc_id",
        "site AS source_label",
        "mes",
        "fetched_at",
        "body_text AS body",
    )
    texts = output.table("advisory_pages", visible_text)
    lineage_columns = ["line_no", "source_label", "mes"]
    archive, reports, bulletins = run_concurrently(
        output.spark,
        lambda: output.table(
            "advisory_archive", advisories.extract_archive_rows(texts, ["source_label"])
        ),
        lambda: output.table(
            "advisory_reports", advisories.extract_report_blocks(texts, lineage_columns)
        ),
        lambda: output.table(
            "advisory_bulletins",
            advisories.extract_bulletin_blocks(texts, ["line_no", "mes"]),
        ),
    )
    records_by_layout = {
        "archive": archive,
        "report": reports,
        "bulletin": bulletins.withColumnRenamed("fecha", "fecha_raw"),
    }
    records = union_tagged(records_by_layout, "layout").select(*RECORD_COLUMNS)
    output.report(
        unreadable_pages=texts.filter("body = ''").select(
            "doc_id", "source_label", "fetched_at"
        ),
        records_per_layout=records.groupBy("source_label", "layout").count(),
    )
    return records
