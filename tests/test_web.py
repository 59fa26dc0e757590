"""Tests for HTML scraping, using synthetic pages and reference parses of the saved pages."""

import re
from datetime import date, timedelta
from html import unescape
from html.parser import HTMLParser
from itertools import count, takewhile
from urllib.parse import urljoin

import pytest

from riskfusion.plans.ingest import web as jobs
from riskfusion.presets import HEADLINE_KEYWORDS
from riskfusion.schemas import TABLES
from riskfusion.sources import web
from riskfusion.sources.addresses import resolve_url
from riskfusion.sources.markup import parse_page
from tests.helpers import (
    FETCHED_AT,
    make_input_table,
    write_input_file,
    rows,
    read_records,
)

HIDDEN_MARKUP = (
    '<script>"<article><h2>ship</h2></article>"</script>'
    '<!-- <table class="wikitable"><tr><td><a href="/ukmto/x"> -->'
)
LINE_BREAK_TAGS = set(
    "br p div h1 h2 h3 h4 h5 h6 ul ol li table caption tr nav article section header footer".split()
)


def records(*documents):
    url = "https://notices.example/ukmto/list/1"
    return [
        {"page_id": idx, "url": url, "site": f"s{idx}", "html": html}
        for idx, html in enumerate(documents)
    ]


def iter_visible_markup(data_dir):
    for page in read_records(data_dir, "web_pages"):
        yield page, re.sub(
            r"(?s)<!--.*?-->|<script>.*?</script>", "", page["html"] or ""
        )


class ReferencePageParser(HTMLParser):
    """Collect visible text lines and row links in a single pass. Assumes tables and rows are not nested."""

    def __init__(self, html):
        super().__init__()
        self.lines = [""]
        self.links = []
        self.hidden = False
        self.row_ends_at = None
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        self.hidden = tag in ("script", "style", "title")
        if tag in LINE_BREAK_TAGS:
            self.lines.append("")
        if tag in ("td", "th"):
            self.lines[-1] += " "
        if tag == "tr" or attributes.get("role") == "row":
            self.row_ends_at = "table" if tag == "tr" else tag
        if tag == "a" and self.row_ends_at and attributes.get("href"):
            self.links.append(attributes["href"])

    def handle_endtag(self, tag):
        self.hidden = False
        if tag in LINE_BREAK_TAGS:
            self.lines.append("")
        if tag == self.row_ends_at:
            self.row_ends_at = None

    def handle_data(self, data):
        if not self.hidden:
            self.lines[-1] += data


@pytest.fixture(scope="module")
def read_pages(data_dir):
    return [
        (page, ReferencePageParser(page["html"]))
        for page in read_records(data_dir, "web_pages")
    ]


def test_saved_page_body_text_matches_reference(spark, data_dir, read_pages):
    texts = {
        page["page_id"]: "\n".join(
            " ".join(line.split()) for line in parser.lines if line.strip()
        )
        for page, parser in read_pages
    }
    assert rows(jobs.page_body_text(spark, data_dir)) == sorted(
        (key, text, text[:2000]) for key, text in texts.items()
    )


def test_saved_page_links_match_reference(spark, data_dir, read_pages):
    links = {
        urljoin(page["url"], link)
        for page, parser in read_pages
        for link in parser.links
    }
    assert rows(jobs.advisory_links(spark, data_dir)) == sorted(
        (link,) for link in links if "ukmto" in link.lower()
    )


def test_saved_page_table_cells_match_reference(spark, data_dir):
    expected = []
    for page, markup in iter_visible_markup(data_dir):
        tables = re.findall(r"(?is)<table[^>]*wikitable['\"]>(.*?)</table>", markup)
        for table_idx, table in enumerate(tables):
            table_rows, grid = table.split("<tr>")[1:], {}
            for row_no, row in enumerate(table_rows):
                for direction, span, text in re.findall(
                    r'(?s)<t[dh](?: (\w+)span="(\d+)")?>(.*?)(?=<t[dh]|$)', row
                ):
                    start_col = next(
                        col_no for col_no in count() if (row_no, col_no) not in grid
                    )
                    for offset in range(int(span or 1)):
                        position = (
                            (row_no + offset, start_col)
                            if direction == "row"
                            else (row_no, start_col + offset)
                        )
                        grid.setdefault(
                            position,
                            " ".join(unescape(re.sub("<[^>]*>", "", text)).split())
                            or None,
                        )
            n_headers = len(list(takewhile(lambda row: "<td" not in row, table_rows)))
            expected += [
                (
                    page["page_id"],
                    table_idx,
                    row_no - n_headers,
                    col_no,
                    grid.get((n_headers - 1, col_no)),
                    text,
                    page["site"],
                )
                for (row_no, col_no), text in grid.items()
                if n_headers <= row_no < len(table_rows)
            ]
    assert rows(jobs.web_table_scrape(spark, data_dir)) == sorted(expected)


def test_saved_page_articles_match_reference(spark, data_dir):
    expected = []
    for page, markup in iter_visible_markup(data_dir):
        for article_idx, article in enumerate(
            re.findall(r"(?s)<article.*?</article>", markup)
        ):
            heading = re.search(r"(?is)<h2>(.*?)</h2>", article) or re.search(
                r"(?is)<h3>(.*?)</h3>", article
            )
            title = "".join(
                unescape(part).strip()
                for part in re.split("<[^>]*>", heading[1] if heading else "")
            )
            link = re.search(r"href=['\"](.*?)['\"]", article)
            day = re.search(r'datetime="([-\d]{10})', article)
            if any(keyword in title.lower() for keyword in HEADLINE_KEYWORDS):
                fields = (
                    day and date.fromisoformat(day[1]),
                    title,
                    link and unescape(link[1]),
                )
                expected.append((page["page_id"], article_idx, *fields, page["site"]))
    assert rows(jobs.news_article_scrape(spark, data_dir)) == sorted(expected)


def test_deep_nesting_is_parsed_in_linear_time():
    assert len(list(parse_page("<div><b>x" * 50_000).itertext())) == 50_000


def test_row_is_parsed_despite_misplaced_tags_and_oversized_entities():
    page = parse_page(
        f"<table><form><tr><b><td title='&#{'9' * 5000};'>&#{'9' * 5000};"
    )
    assert page.find("table/tr/td") is not None


def test_body_text_handles_edge_cases(spark):
    cases = {
        f"<title>t</title>{HIDDEN_MARKUP}a\n b<BR>c<td>d</td><b>e</b>&#10;f": "a b\nc de f",
        '<p title="a>b">1 < 2 &lt;p&gt;&nbsp;&amp;amp;</P><pre>x</pre>y<style>p{}': "1 < 2 <p> &amp;\nxy",
        "<html><head><meta charset=x></head><body></body>after": "after",
        "": "",
        None: "",
    }
    result_df = web.extract_body_text(
        make_input_table(spark, "web_pages", records(*cases))
    )
    assert [text for _, text in rows(result_df, "page_id", "body_text")] == list(
        cases.values()
    )


def test_tables_with_spans_and_omitted_end_tags(spark, tmp_path):
    html = f"""{HIDDEN_MARKUP}<table class="wikitable-lite"><tr><td>no</table><table class=wikitable></table>
        <TABLE CLASS='sortable wikitable'><caption>c<thead><tr><th colspan=3>Top<tr><th>A<th> B&nbsp; b<tbody>
        <tr><td rowspan="2">x<td><td rowspan=9><i>y</i>z
        <tr><td>1 &lt; 2
        <tr><th colspan="junk">h</table>"""
    cells_df = jobs.web_table_scrape(
        spark,
        write_input_file(tmp_path, "web_pages", records(html, None)),
        str(tmp_path),
    )
    assert rows(cells_df, "tabla_idx", "row_no", "col_no", "column_name", "cell") == [
        (1, 0, 0, "A", "x"),
        (1, 0, 1, "B b", None),
        (1, 0, 2, None, "yz"),
        (1, 1, 0, "A", "x"),
        (1, 1, 1, "B b", "1 < 2"),
        (1, 1, 2, None, "yz"),
        (1, 2, 0, "A", "h"),
        (1, 2, 2, None, "yz"),
    ]
    assert spark.read.parquet(f"{tmp_path}/web_table_cells/site=s0").count() == 8
    assert rows(
        spark.read.parquet(f"{tmp_path}/reports/skipped_tables"), "page_id", "tabla_idx"
    ) == [(0, 0)]


def test_articles_are_indexed_before_filtering(spark):
    html = f"""{HIDDEN_MARKUP}<article><p>ship without heading</article>
        <ARTICLE><a name=top></a><h3>Gulf desk</h3><H2> Red <em>ship</em> &amp; co</H2><a href="?a=1&amp;b=2&region=3">
            <time datetime="2024-05-05T23:30:00-05:00"></time></ARTICLE>
        <article><h2>Weather</h2></article>
        <article><time>then</time><time datetime="2024-01-01"></time><h3>Tirana</article>"""
    assert rows(
        web.extract_articles(make_input_table(spark, "web_pages", records(html))).drop(
            "page_id", "site"
        )
    ) == [
        (1, date(2024, 5, 5), "Redship& co", "?a=1&b=2&region=3"),
        (3, None, "Tirana", None),
    ]


def test_extracts_only_links_inside_rows(spark):
    html = f"""{HIDDEN_MARKUP}<table><tr><td><a href=" item-1">a<td><a href="//other.example/x"><td><a href="">
        <tr><td><a href="/UKMTO/2?a=1&amp;b"><a href="http://[broken/ukmto"></table><a href="after-table">
        <div role="row"><div><a href="../3"></a></div><a href="item-1"></a></div><a href="after-div"></a>
        <ul><li role=row><a href="4"></a><li><a href="next-item"></a></ul><tr><a href="no-table">"""
    site = "https://notices.example"
    assert rows(
        web.extract_links(
            make_input_table(spark, "web_pages", records(html, html, None)), "ukmto"
        )
    ) == [
        (f"{site}/UKMTO/2?a=1&b",),
        (f"{site}/ukmto/3",),
        (f"{site}/ukmto/list/4",),
        (f"{site}/ukmto/list/item-1",),
    ]


def test_markup_in_quoted_attribute_does_not_drop_content(spark):
    cases = {
        '<p title="a <!-- b">one<p>two': "one\ntwo",
        '<p><img alt="<script>">one<p>two': "one\ntwo",
        """<b title='<p a="'>one</b> "two" <!--><i>three""": 'one "two" three',
        "<b>x" * 20_000 + "<!-- y -->z": "x" * 20_000 + "z",
    }
    result_df = web.extract_body_text(
        make_input_table(spark, "web_pages", records(*cases))
    )
    assert [text for _, text in rows(result_df, "page_id", "body_text")] == list(
        cases.values()
    )
    pages = records(
        '<table><tr title="<!--"><td><a href="1"></a><td><a href="2"></a></table>'
    )
    assert (
        web.extract_links(make_input_table(spark, "web_pages", pages), "ukmto").count()
        == 2
    )


def test_inline_end_tag_does_not_close_block_element():
    assert (
        parse_page("<span><article></span><h2>Iran</h2></article>").find(
            ".//article/h2"
        )
        is not None
    )


@pytest.mark.parametrize(
    ("link", "address"),
    [
        ("x//y", "https://a.example/b/x//y"),
        ("r?", "https://a.example/b/r?"),
        ("https://ukmto.example/p/../q", "https://ukmto.example/q"),
        ("..\\up\\x?a\\b", "https://a.example/up/x?a\\b"),
        ("#", "https://a.example/b/c?q#"),
        ("//Other.example/%2E%2e/X/.", "https://Other.example/X/"),
        ("\tit\nem ", "https://a.example/b/item"),
        ("mailto:desk@a.example", "mailto:desk@a.example"),
        ("http://[broken/x", None),
    ],
)
def test_resolve_url_matches_browser_behavior(link, address):
    assert resolve_url("https://a.example/b/c?q#f", link) == address


def test_spans_are_clipped_to_row_group_and_exploded_in_spark(spark):
    clipped = "<table class=wikitable><thead><tr><th rowspan=2>A<th>B<tbody><tr><td>1<td>2</table>"
    overlapping = "<table class=wikitable><tr><td>a<td rowspan=2>b<tr><td colspan=3 rowspan=2>c<tr></table>"
    large = (
        f"<table class=wikitable><tr><td colspan=1000 rowspan=0>x{'<tr>' * 999}</table>"
    )
    tables_df = web.extract_html_tables(
        make_input_table(spark, "web_pages", records(clipped + overlapping + large))
    )
    assert rows(tables_df.selectExpr("tabla_idx", "size(cells)")) == [
        (0, 2),
        (1, 5),
        (2, 1),
    ]
    cells_df = web.explode_table_cells(tables_df)
    assert rows(cells_df.filter("tabla_idx = 0"), "col_no", "column_name", "cell") == [
        (0, "A", "1"),
        (1, "B", "2"),
    ]
    assert (
        "".join(
            cell
            for *_, cell in rows(
                cells_df.filter("tabla_idx = 1"), "row_no", "col_no", "cell"
            )
        )
        == "abcbcccc"
    )
    assert cells_df.filter("tabla_idx = 2").count() == 1_000_000


def test_table_parse_error_is_reported_without_dropping_other_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        web, "_span", lambda cell, _attribute: int(cell.get("width", "1"))
    )
    html = "<table class=wikitable><tr><td width=wide>a</table><table class=wikitable><tr><td>b</table>"
    cells_df = jobs.web_table_scrape(
        spark, write_input_file(tmp_path, "web_pages", records(html)), str(tmp_path)
    )
    assert rows(cells_df, "tabla_idx", "cell") == [(1, "b")]
    ((table_idx, error),) = rows(
        spark.read.parquet(f"{tmp_path}/reports/skipped_tables"), "tabla_idx", "problem"
    )
    assert table_idx == 0 and error.startswith("ValueError")


def test_link_joins_to_latest_non_empty_page_snapshot(spark, tmp_path):
    index_pages = records(
        '<table><tr><td><a href="a#top"><a href="a"><a href="A"><a href="blank"></table>'
    )
    snapshots = [
        ("a", 1, "old"),
        ("a", 2, "tied"),
        ("a", 2, "é" * 3000),
        ("a", 3, "<p> "),
        ("blank", 1, None),
    ]
    base_url = "https://notices.example/ukmto/list/"
    detail_pages = [
        {
            "page_id": idx,
            "url": base_url + name,
            "site": "s",
            "fetched_at": FETCHED_AT + timedelta(day),
            "html": html,
        }
        for idx, (name, day, html) in enumerate(snapshots, 1)
    ]
    details_df = jobs.advisory_detail_ingest(
        spark, write_input_file(tmp_path, "web_pages", index_pages + detail_pages)
    )
    assert rows(details_df, "link", "found", "page_id", "detail") == [
        (f"{base_url}A", False, None, ""),
        (f"{base_url}a", True, 3, "é" * 2000),
        (f"{base_url}a#top", True, 3, "é" * 2000),
        (f"{base_url}blank", False, None, ""),
    ]


def test_all_three_layouts_are_parsed_from_html(spark, tmp_path):
    html = """<script>Attack UKMTO #9</script><nav>Menu</nav>
        <table><tr><td>UKMTO INCIDENT 007/2<td>03/02/2024<td>10:30<td>Fire &amp; smoke</table>
        <h2>Warning   UKMTO #12</h2><p>5 March 2024<p>Skiffs seen 40NM west of Port Alpha, moving north."""
    df = jobs.advisory_html_ingest(
        spark,
        write_input_file(tmp_path, "web_pages", records(html, None)),
        str(tmp_path),
    )
    text = "Skiffs seen 40NM west of Port Alpha, moving north."
    assert rows(
        df,
        "layout",
        "line_no",
        "source_label",
        "fecha",
        "nombre",
        "ukmto_id",
        "titulo",
        "descripcion",
    ) == [
        ("archive", 2, "s0", date(2024, 2, 3), "Fire & smoke", None, None, None),
        ("bulletin", 3, "s0", None, None, None, "Warning UKMTO #12", text),
        ("report", 3, "s0", date(2024, 3, 5), None, 12, None, text),
    ]
    assert spark.read.parquet(f"{tmp_path}/advisory_pages").columns == list(
        TABLES["advisory_pages"]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/reports/unreadable_pages"), "doc_id"
    ) == [(1,)]
