"""Extract maritime advisories from the visible text of saved pages.

Pages come in three layouts: one-line archive rows, report blocks and free-form bulletins. Each page is parsed within
its own row, so only deduplication across pages needs a shuffle. ``extra_columns`` lists page columns to pass through to
the output. For blocks it may also include ``line_no``, the header's position among the page's non-blank lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.dates import parse_date
from riskfusion.functions.payloads import with_pushdown_barrier
from riskfusion.functions.text import (
    classify_by_keyword,
    clean_text,
    first_match,
    location_hint,
    strip,
    split_lines,
)
from riskfusion.operators.cleaning import dedupe_first
from riskfusion.presets import ADVISORY_TYPES, DEFAULT_ADVISORY_TYPE, ENGLISH_MONTHS
from riskfusion.session import repartition_for_parallelism

_INLINE_WHITESPACE = r"[^\S\n]+"
_BLOCK_COLUMNS = ("block_no", "line_no", "lines")

# Archive rows: identifier, date, time and name. An identifier that ends in a slash and digits marks an update.
ARCHIVE_ROW = (
    r"(?Us)^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)"
)
UPDATE_SUFFIX = r"(?U)/\d+$"

# Report blocks: a header like "Attack UKMTO #12", optionally followed by a date like "5 March 2024".
REPORT_HEADER = rf"(?iU)(Advisory|Attack|Suspicious Activity|Hijack|Warning){_INLINE_WHITESPACE}UKMTO{_INLINE_WHITESPACE}#(\d+)(?:\n|\z)"
REPORT_DATE = rf"(?iU)^\d{{1,2}}\s+(?:{'|'.join(ENGLISH_MONTHS)})\s+\d{{4}}\z"
DESCRIPTION_LENGTH = 500

# Free-form bulletins: a header has a type and a number; other lines are a date, coordinates or a long description.
BULLETIN_TYPES = ("Advisory", "Warning", "Incident")
BULLETIN_HEADER = (
    rf"(?U)(?=[^\n]*?(?:{'|'.join(BULLETIN_TYPES)}))[^\n]*?(?:UKMTO #\d+|\d{{4}}-\d+)"
)
BULLETIN_DATE = (
    rf"(?U)^\d{{1,2}}\s+(?:{'|'.join(month[:3] for month in ENGLISH_MONTHS)})\s+\d{{4}}"
)
BULLETIN_POSITION = r"(?Us)\d+°\d+'\s*[NS].*\d+°\d+'\s*[EW]"
SHORT_LINE_LENGTH = 30


def extract_archive_rows(
    pages: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract one advisory per archive row, including updates and duplicates. ``mes`` is the page's month tab."""
    # Extract all four fields in one regex pass. Newline is a safe delimiter because a line cannot contain one.
    parts = F.split(
        F.regexp_replace(strip("line"), ARCHIVE_ROW, "$1\n$2\n$3\n$4"), "\n"
    )
    rows = (
        repartition_for_parallelism(pages.filter(F.col("body").contains("INCIDENT")))
        .select(
            "doc_id",
            "mes",
            *extra_columns,
            F.posexplode(F.split("body", "\n")).alias("position", "line"),
        )
        .filter(F.col("line").contains("INCIDENT"))
        .withColumn("parts", with_pushdown_barrier(parts))
        .filter("size(parts) = 4")
    )
    identifier, raw_date, raw_time, name = (F.get("parts", index) for index in range(4))
    return rows.select(
        "doc_id",
        (F.col("position") + 1).alias("line_no"),
        identifier.alias("referencia"),
        parse_date(raw_date, "dd/MM/yyyy").alias("fecha"),
        raw_date.alias("fecha_raw"),
        raw_time.alias("hora"),
        name.alias("nombre"),
        "mes",
        identifier.rlike(UPDATE_SUFFIX).alias("es_update"),
        *extra_columns,
    )


def classify_advisory_type() -> Column:
    """Derive an archive row's advisory type from the keywords in its name."""
    return classify_by_keyword("nombre", ADVISORY_TYPES, DEFAULT_ADVISORY_TYPE)


def get_original_advisories(archive: DataFrame) -> DataFrame:
    """Drop updates, add the advisory type as ``tipo`` and deduplicate by reference, keeping the first saved row."""
    originals = archive.filter("NOT es_update").withColumn(
        "tipo", classify_advisory_type()
    )
    return dedupe_first(originals, ["referencia"], ["doc_id", "line_no"])


def extract_report_blocks(
    pages: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract one report per header. Only the next line is checked for a date; the remaining lines form the text.

    The location hint is extracted from the full text, before it is truncated to a description.
    """
    header = F.get("lines", 0)
    second_line = F.get("lines", 1)
    blocks = _split_into_blocks(pages, REPORT_HEADER).withColumn(
        "fecha_raw", F.when(second_line.rlike(REPORT_DATE), second_line)
    )
    text = F.expr(
        "array_join(slice(lines, if(fecha_raw IS NULL, 2, 3), size(lines)), ' ')"
    )
    return blocks.select(
        "doc_id",
        "block_no",
        F.regexp_extract(header, REPORT_HEADER, 2).try_cast("bigint").alias("ukmto_id"),
        F.regexp_extract(header, REPORT_HEADER, 1).alias("tipo"),
        parse_date(clean_text("fecha_raw"), "d MMMM yyyy").alias("fecha"),
        "fecha_raw",
        F.substring(text, 1, DESCRIPTION_LENGTH).alias("descripcion"),
        location_hint(text).alias("location_hint"),
        F.expr("try_cast(right(fecha_raw, 4) AS int)").alias("report_year"),
        *extra_columns,
    )


def extract_bulletin_blocks(
    pages: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract the first saved bulletin per title, with its last date, last coordinates and first description line."""

    def is_date(line: Column) -> Column:
        return line.rlike(BULLETIN_DATE)

    def is_position(line: Column) -> Column:
        return line.contains("°") & line.rlike(BULLETIN_POSITION) & ~is_date(line)

    def is_description(line: Column) -> Column:
        return (
            (F.length(line) > SHORT_LINE_LENGTH) & ~is_date(line) & ~is_position(line)
        )

    title = F.get("lines", 0)
    body_lines = F.expr("slice(lines, 2, size(lines))")
    bulletins = _split_into_blocks(pages, BULLETIN_HEADER).select(
        title.alias("titulo"),
        first_match(
            ((title.contains(kind), kind) for kind in BULLETIN_TYPES[:-1]),
            BULLETIN_TYPES[-1],
        ).alias("tipo"),
        F.try_element_at(F.filter(body_lines, is_date), F.lit(-1)).alias("fecha"),
        F.try_element_at(F.filter(body_lines, is_position), F.lit(-1)).alias(
            "coordenadas"
        ),
        F.get(F.filter(body_lines, is_description), 0).alias("descripcion"),
        "source_label",
        "doc_id",
        "block_no",
        *extra_columns,
    )
    return dedupe_first(bulletins, ["titulo"], ["doc_id", "block_no"]).drop("block_no")


def _split_into_blocks(pages: DataFrame, header_pattern: str) -> DataFrame:
    """Split each page before every line matching ``header_pattern``, into ``lines`` arrays numbered from 1."""

    def build_block(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("_starts", index + 1), F.size("_lines") + 1)
        return F.struct(index + 1, start, F.slice("_lines", start, end - start))

    header_positions = F.transform(
        "_lines",
        lambda line, index: F.when(line.rlike(rf"\A{header_pattern}"), index + 1),
    )
    return (
        repartition_for_parallelism(pages)
        .withColumn("_lines", with_pushdown_barrier(split_lines("body")))
        .withColumn("_starts", with_pushdown_barrier(F.array_compact(header_positions)))
        .select(
            *pages.drop("body").columns,
            F.inline(F.transform("_starts", build_block)).alias(*_BLOCK_COLUMNS),
        )
    )
