"""Extract tables, articles, links and visible text from saved HTML pages.

Spark first strips hidden content and filters out pages that cannot match. Only the step that needs the element tree
runs in Python, one page at a time; cleaning, filtering and deduplication then run in Spark. A page that fails in the
Python step yields one record with the error in ``problem`` and does not affect other pages.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple
from xml.etree.ElementTree import Element

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.dates import parse_date
from riskfusion.functions.payloads import with_pushdown_barrier
from riskfusion.functions.text import (
    any_column_contains,
    clean_text,
    strip,
    split_lines,
)
from riskfusion.presets import HEADLINE_KEYWORDS
from riskfusion.session import repartition_for_parallelism
from riskfusion.sources.addresses import resolve_url
from riskfusion.sources.markup import (
    CELL_TAGS,
    ROW_GROUP_TAGS,
    TAG_REST,
    decode_entities,
    parse_page,
)
from riskfusion.sources.raw_text import TAG_NAME_END, normalize_markup

EXCERPT_LENGTH = 2000
# The largest spans that the HTML standard allows.
MAX_SPAN = {"colspan": 1000, "rowspan": 65534}
# Elements that start and end a line of visible text.
LINE_BREAK_TAGS = (
    "br|p|div|h[1-6]|ul|ol|li|table|caption|tr|nav|article|section|header|footer"
)

# Matches everything that may precede the page body.
_HEAD = (
    rf"(?is)\A(?:[\s\ufeff]|</?(?:html|head|meta|link|base|wbr){TAG_NAME_END}{TAG_REST}>"
    rf"|<(?:title|noframes){TAG_NAME_END}{TAG_REST}[^<]*+|</(?:title|noframes){TAG_NAME_END}{TAG_REST}>"
    rf"|<(noscript|template){TAG_NAME_END}.*?</\1\s*>)*+"
)


class _CellBounds(NamedTuple):
    """A cell's text and its inclusive row and column bounds in the table grid."""

    top: int
    bottom: int
    left: int
    right: int
    text: str


def extract_html_tables(pages: DataFrame, css_class: str = "wikitable") -> DataFrame:
    """Return one row per table with ``css_class``: its last ``header`` row, its data ``cells`` and any ``problem``.

    Each cell appears once, with its grid bounds. An unparseable table yields a row with no cells instead of raising.
    An unparseable page yields one such row with a null ``tabla_idx``.
    """
    cells_type = "array<struct<top int, bottom int, left int, right int, text string>>"

    def parse_table(table: Element) -> dict:
        try:
            return _build_table_grid(table)
        except Exception as error:
            return {"header": [], "cells": [], "problem": _format_error(error)}

    def parse_tables(page: Element, _url: str) -> list[dict]:
        return [
            parse_table(table)
            for table in page.iter("table")
            if css_class in table.get("class", "").split()
        ]

    tables = _extract_records(
        pages, "<table", parse_tables, f"header {cells_type}, cells {cells_type}"
    )
    return tables.withColumnRenamed("position", "tabla_idx")


def explode_table_cells(tables: DataFrame) -> DataFrame:
    """Explode data cells into one row per grid position they span, labelled with the column's header."""
    header_cell = F.get(
        F.filter(
            "header", lambda cell: F.col("col_no").between(cell["left"], cell["right"])
        ),
        0,
    )
    return (
        tables.select("page_id", "tabla_idx", "site", "header", F.inline("cells"))
        .withColumn("cell", clean_text("text"))
        .withColumn("col_no", F.explode(F.sequence("left", "right")))
        .withColumn("column_name", clean_text(header_cell["text"]))
        .withColumn("row_no", F.explode(F.sequence("top", "bottom")))
        .select(
            "page_id", "tabla_idx", "row_no", "col_no", "column_name", "cell", "site"
        )
    )


def scan_articles(pages: DataFrame) -> DataFrame:
    """Extract each article's ``heading`` fragments, first ``href`` and the ``datetime`` of its first time element."""

    def parse_articles(page: Element, _url: str) -> list[dict]:
        return [_parse_article(article) for article in page.iter("article")]

    return _extract_records(
        pages,
        "<article",
        parse_articles,
        "heading array<string>, href string, datetime string",
    )


def filter_headlines(
    articles: DataFrame, keywords: Sequence[str] = HEADLINE_KEYWORDS
) -> DataFrame:
    """Return the scanned articles whose headline contains a keyword, with their URL and date."""
    return articles.select(
        "page_id",
        F.col("position").alias("article_no"),
        parse_date(F.substring("datetime", 1, len("yyyy-MM-dd"))).alias("fecha"),
        F.array_join(F.transform("heading", strip), "").alias("titulo"),
        F.col("href").alias("url"),
        "site",
    ).where(any_column_contains(["titulo"], keywords))


def extract_articles(
    pages: DataFrame, keywords: Sequence[str] = HEADLINE_KEYWORDS
) -> DataFrame:
    """Extract articles from all parseable pages and apply ``filter_headlines``."""
    return filter_headlines(scan_articles(pages), keywords)


def scan_links(pages: DataFrame) -> DataFrame:
    """Extract the absolute URL of every ``link`` in a table row."""
    return _extract_records(
        pages, r"<table|\srole\s*=", _extract_row_links, "link string"
    )


def filter_links_containing(links: DataFrame, text: str) -> DataFrame:
    """Return the distinct scanned links that contain ``text``, ignoring case."""
    return links.select("link").where(any_column_contains(["link"], [text])).distinct()


def extract_links(pages: DataFrame, substring: str) -> DataFrame:
    """Extract the distinct URLs containing ``substring`` from the table rows of all parseable pages."""
    return filter_links_containing(scan_links(pages), substring)


def unreadable_pages(scan_results: DataFrame) -> DataFrame:
    """Return the pages whose article or link scan failed, with the error in ``problem``."""
    return scan_results.where("problem IS NOT NULL").select(
        "page_id", "site", "problem"
    )


def extract_body_text(
    pages: DataFrame, excerpt_length: int = EXCERPT_LENGTH, carry: Sequence[str] = ()
) -> DataFrame:
    """Extract each page's visible text as trimmed, non-blank lines in ``body_text``, and its prefix as ``excerpt``.

    Columns in ``carry`` are passed through. Only text that may contain an HTML entity is sent to the Python UDF.
    """

    @F.pandas_udf("string")
    def decode_entities_udf(texts: pd.Series) -> pd.Series:
        return texts.map(decode_entities, na_action="ignore")

    text = F.coalesce(normalize_markup("html"), F.lit(""))
    for pattern, replacement in (
        (_HEAD, ""),
        ("\n", " "),
        (rf"(</?[A-Za-z][^\s/>]*+){TAG_REST}>?", "$1>"),
        (rf"(?i)</?(?:{LINE_BREAK_TAGS})>", "\n"),
        (r"(?i)<t[dh]>", " "),
        (r"</?[A-Za-z][^\s>]*+>?", ""),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    stripped = repartition_for_parallelism(pages).select(
        "page_id", *carry, with_pushdown_barrier(text).alias("_bare")
    )
    decoded_text = F.coalesce(
        decode_entities_udf(F.when(F.col("_bare").contains("&"), F.col("_bare"))),
        "_bare",
    )
    lines = split_lines(F.regexp_replace(decoded_text, r"(?U)[^\S\n]+", " "))
    texts = stripped.select(
        "page_id", *carry, F.array_join(lines, "\n").alias("body_text")
    )
    return texts.withColumn("excerpt", F.substring("body_text", 1, excerpt_length))


def _extract_records(
    pages: DataFrame,
    pattern: str,
    extract: Callable[[Element, str], list[dict]],
    fields: str,
) -> DataFrame:
    """Apply ``extract`` to pages matching ``pattern``, returning one row per record with its ``position`` in the page."""

    def process_page(markup: str, url: str) -> list[dict]:
        try:
            return [
                record | {"position": position}
                for position, record in enumerate(extract(parse_page(markup), url))
            ]
        except Exception as error:
            return [{"problem": _format_error(error)}]

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            page_records = list(map(process_page, batch["markup"], batch["url"]))
            yield batch[["page_id", "site"]].assign(
                found=pd.Series(page_records, index=batch.index, dtype=object)
            )

    record_type = f"struct<position int, {fields}, problem string>"
    return (
        repartition_for_parallelism(pages)
        .select(
            "page_id",
            "site",
            "url",
            with_pushdown_barrier(normalize_markup("html")).alias("markup"),
        )
        .where(F.col("markup").rlike(f"(?i){pattern}"))
        .mapInPandas(
            process_batches, f"page_id bigint, site string, found array<{record_type}>"
        )
        .select("page_id", "site", F.inline("found"))
    )


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _build_table_grid(table: Element) -> dict:
    """Lay out a table's cells on a grid. Consecutive rows directly under the table form an implicit row group."""
    rows, cells = [], []
    children = (
        child for child in table if child.tag == "tr" or child.tag in ROW_GROUP_TAGS
    )
    for is_direct_row, elements in groupby(children, lambda child: child.tag == "tr"):
        for row_group in (
            [list(elements)]
            if is_direct_row
            else [element.findall("tr") for element in elements]
        ):
            cells += _place(row_group, len(rows))
            rows += row_group
    n_headers = next(
        (row_no for row_no, row in enumerate(rows) if row.find("td") is not None),
        len(rows),
    )
    data_cells = (cell for cell in cells if cell.bottom >= n_headers)
    return {
        "header": [
            cell._asdict() for cell in cells if cell.top < n_headers <= cell.bottom + 1
        ],
        "cells": [
            c._asdict()
            | {"top": max(c.top - n_headers, 0), "bottom": c.bottom - n_headers}
            for c in data_cells
        ],
        "problem": None if n_headers < len(rows) else "no data rows",
    }


def _place(row_group: list[Element], first_row: int) -> Iterator[_CellBounds]:
    """Yield cell bounds for a row group, clipping spans to the group. The earlier cell takes precedence on overlap."""
    next_free_row, group_end = [], first_row + len(row_group)
    for row_no, row in enumerate(row_group, first_row):
        left = 0
        for cell in (child for child in row if child.tag in CELL_TAGS):
            while left < len(next_free_row) and next_free_row[left] > row_no:
                left += 1
            text, colspan = "".join(cell.itertext()), _span(cell, "colspan") or 1
            end_row = min(
                row_no + (_span(cell, "rowspan") or len(row_group)), group_end
            )
            next_free_row += [0] * (left + colspan - len(next_free_row))
            for top, columns in groupby(
                [
                    max(free_row, row_no)
                    for free_row in next_free_row[left : left + colspan]
                ]
            ):
                right = left + len(list(columns))
                if top < end_row:
                    next_free_row[left:right] = [end_row] * (right - left)
                    yield _CellBounds(top, end_row - 1, left, right - 1, text)
                left = right


def _span(cell: Element, attribute: str) -> int:
    match = re.match(r"\s*\+?0*([0-9]{1,6})", cell.get(attribute, "1"))
    return min(int(match[1]), MAX_SPAN[attribute]) if match else 1


def _parse_article(article: Element) -> dict:
    heading = next(
        (element for tag in ("h2", "h3") for element in article.iter(tag)), None
    )
    return {
        "heading": None if heading is None else list(heading.itertext()),
        "href": next(
            (link.get("href") for link in article.iter("a") if "href" in link.attrib),
            None,
        ),
        "datetime": next((time.get("datetime") for time in article.iter("time")), None),
    }


def _extract_row_links(page: Element, url: str) -> list[dict]:
    rows = (
        element
        for element in page.iter()
        if element.tag == "tr" or element.get("role") == "row"
    )
    hrefs = {
        link.get("href") for row in rows for link in row.iter("a") if link.get("href")
    }
    return [{"link": resolve_url(url, href)} for href in sorted(hrefs)]
