"""Boilerplate removal: drop lines that appear on too large a fraction of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.arrays import let, sorted_contains
from riskfusion.llm.frames import text_or_empty, with_fields
from riskfusion.operators.lookup import Lookup, make_temp_column_name
from riskfusion.storage import store

MAX_RATIO = 0.01
MIN_PAGES = 3
PADDING = " \t\x0b\x0c\r"


def find_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``n_pages`` and ``ratio`` for lines on more than ``max_ratio`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages, or a host with few pages would lose all its text. Lines are
    trimmed and counted once per page, and blank lines are ignored. Only hashes are shuffled, after partial aggregation.

    If ``count_copies`` is false, each host's pages are deduplicated first, so that a repeated article is not mistaken
    for boilerplate.
    """
    hashes = F.array_distinct(
        F.array_compact(F.transform(F.split(text_or_empty(), "\n"), _line_hash))
    )
    pages = docs.select(
        F.col(host_col).alias("host"),
        F.xxhash64("text").alias("page_hash"),
        hashes.alias("hashes"),
    )
    if not count_copies:
        pages = store(pages.distinct())
    host_totals = store(
        pages.groupBy(_site(F.col("host")).alias("key")).agg(
            F.count("*").alias("value")
        )
    )
    frequent_lines = (
        pages.select("host", F.explode_outer("hashes").alias("line_hash"))
        .dropna(subset="line_hash")
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    with_totals = Lookup(host_totals, _host_byte_length()).attach(
        frequent_lines, _site(F.col("host")), "n_host_pages", F.col("line_hash")
    )
    ratio = (F.col("n_pages") / F.col("n_host_pages")).alias("ratio")
    return with_totals.select("host", "line_hash", "n_pages", ratio).filter(
        F.col("ratio") > max_ratio
    )


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove the lines found by ``find_boilerplate_lines`` from ``text``, and add ``n_lines`` and ``n_dropped``.

    Remaining lines keep their order and whitespace. No rows are dropped: a page with only boilerplate becomes empty. A
    null text stays null and has no lines, but counts as a page. So does each duplicate row if ``count_copies`` is true.
    Long texts are not truncated. Null hosts are grouped as one host. A line at exactly ``max_ratio`` is kept. Empty
    input returns no rows, and the result columns overwrite existing columns of the same name.

    Regardless of page count, a host's boilerplate list is bounded by its mean lines per page divided by ``max_ratio``.
    """
    hashes_by_host = store(
        find_boilerplate_lines(docs, host_col, max_ratio, min_pages, count_copies)
        .groupBy(_site(F.col("host")).alias("key"))
        .agg(F.sort_array(F.collect_list("line_hash")).alias("value"))
    )
    boilerplate_col = make_temp_column_name()
    doc_id = F.col("doc_id")
    with_boilerplate = Lookup(
        hashes_by_host, _host_byte_length() + 8 * F.size("value")
    ).attach(docs, _site(F.col(host_col)), boilerplate_col, doc_id)

    def should_keep(line: Column) -> Column:
        is_boilerplate = let(
            _line_hash(line),
            lambda line_hash: sorted_contains(F.col(boilerplate_col), line_hash),
        )
        return F.col(boilerplate_col).isNull() | ~is_boilerplate.eqNullSafe(True)

    def clean_page(lines: Column) -> Column:
        return let(
            F.filter(lines, should_keep),
            lambda content_lines: F.struct(
                F.array_join(content_lines, "\n").alias("text"),
                F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
                F.coalesce(F.array_size(lines) - F.array_size(content_lines), F.lit(0))
                .cast("long")
                .alias("n_dropped"),
            ),
        )

    return with_fields(with_boilerplate, let(F.split("text", "\n"), clean_page)).drop(
        boilerplate_col
    )


def _line_hash(line: Column) -> Column:
    return let(
        F.btrim(line, F.lit(PADDING)),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def _site(host: Column) -> Column:
    """Wrap the host in a struct to make a null-safe join key."""
    return F.struct(host.alias("host"))


def _host_byte_length() -> Column:
    return F.coalesce(F.octet_length("key.host"), F.lit(0))
