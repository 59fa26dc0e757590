"""Test markup inside comments, scripts and raw text elements, and parse error handling. All pages are synthetic."""

import random
import re
from html import unescape

from riskfusion.plans.ingest import web as jobs
from riskfusion.sources import web
from riskfusion.sources.markup import parse_page
from tests.helpers import make_input_table, write_input_file, rows

URL = "https://notices.example/ukmto/list/1"
CONTENT = '<table class=wikitable><tr><td><a href="7">cell</a></table><article><h2>Gulf news</h2></article>'
OPENINGS = [
    "<title>The <script> tag</title>",
    "<title>a <!-- b</title>",
    "<TITLE lang='a>b'><style></titles></TITLE >",
    "<body><textarea><!-- x</textarea>",
    "<body><textarea><table class=wikitable><tr><td><a href=8><article><h2>ship</textarea>",
    "<body><xmp><script></xmp><iframe><!--</iframe><noembed><style></noembed><noframes><title></noframes>",
    "<script><!-- document.write('<script></script><article><h2>ship') --></script>",
    "<script src='</script><!--'></script>",
    "<body><svg><title/></svg>",
]


def records(*documents):
    return [
        {"page_id": page_id, "url": URL, "site": "s", "html": html}
        for page_id, html in enumerate(documents)
    ]


def collect_body_texts(spark, documents):
    text_df = web.extract_body_text(
        make_input_table(spark, "web_pages", records(*documents))
    )
    return [text for _, text in rows(text_df, "page_id", "body_text")]


def test_raw_text_content_does_not_affect_element_extraction(spark):
    pages_df = make_input_table(
        spark, "web_pages", records(*(prefix + CONTENT for prefix in OPENINGS))
    )
    page_ids = range(len(OPENINGS))
    cells_df = web.explode_table_cells(web.extract_html_tables(pages_df))
    assert rows(cells_df, "page_id", "tabla_idx", "cell") == [
        (page_id, 0, "cell") for page_id in page_ids
    ]
    assert rows(web.extract_articles(pages_df), "page_id", "titulo") == [
        (page_id, "Gulf news") for page_id in page_ids
    ]
    assert rows(web.scan_links(pages_df), "page_id", "link") == [
        (page_id, URL[:-1] + "7") for page_id in page_ids
    ]


def test_raw_text_content_is_not_parsed_as_markup(spark):
    cases = {
        f"<title>The <script> tag</title>{CONTENT}": "cell\nGulf news",
        "<title>a <!-- b</title><body><p>two": "two",
        "<body>a<textarea><!-- x</textarea><p>two": "a<!-- x\ntwo",
        "<body><textarea><p>&lt;b&gt; &amp;amp;</textarea>": "<p><b> &amp;",
        "<body><xmp><p>&lt;b&gt;</xmp>": "<p>&lt;b&gt;",
        "<title>never closed <p>so all of this is the title": "",
        "<title>t</title x><noframes><p>in the head</noframes><meta>shown": "shown",
        "<p>a<plaintext></plaintext><!-- &amp;": "a</plaintext><!-- &amp;",
        "<p>a</ not a tag>b</>c<?pi>d</": "abcd</",
        "<body>" + "<textarea><b></textarea>" * 20_000: "<b>" * 20_000,
        "<script><!--" + "<script>-<" * 50_000 + "--></script>end": "end",
    }
    assert collect_body_texts(spark, cases) == list(cases.values())


def script_length(rest):
    """Return the length of a script's content, following the HTML standard's three script data states."""
    state = "plain"
    for pos in range(len(rest)):
        end_tag = re.match(r"</script[\s/>]", rest[pos:], re.I)
        if end_tag and state != "inner":
            return pos
        if end_tag or state == "plain" and rest.startswith("<!--", pos):
            state = "comment"
        elif state == "comment" and re.match(r"<script[\s/>]", rest[pos:], re.I):
            state = "inner"
        elif rest.startswith("-->", pos):
            state = "plain"
    return len(rest)


def visible_text(rest):
    """Extract visible text one token at a time. Assumes the markup has no attributes or line breaks."""
    text = ""
    while rest:
        token = re.match(
            r"(?is)<!--(-?>|.*?-->|.*)|<([a-z][^\s/>]*)[^>]*>?|<([!?]|/(?=.))[^>]*>?|<|[^<]+",
            rest,
        )
        rest = rest[token.end() :]
        tag_name = (token[2] or "").lower()
        if tag_name in ("title", "textarea", "xmp", "style"):
            content = re.split(rf"(?i)</{tag_name}[\s/>]", rest)[0]
            text += {"xmp": content, "style": ""}.get(tag_name, unescape(content))
            rest = rest[len(content) :]
        elif tag_name == "script":
            rest = rest[script_length(rest) :]
        elif token[0] == "<" or token[0][0] != "<":
            text += unescape(token[0])
    return text


def test_body_text_matches_reference_tokenizer_on_random_markup(spark):
    tags = [
        f"<{slash}{name}>"
        for name in ("title", "TextArea", "xmp", "style", "script", "b")
        for slash in ("", "/")
    ]
    fragments = [
        *tags,
        "<script>",
        "<!--",
        "-->",
        "<!",
        ">",
        "1",
        "é",
        "&amp;",
        "-",
        "<2",
    ]
    rng = random.Random(0)
    bodies = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    assert collect_body_texts(spark, [f"<body>{body}" for body in bodies]) == list(
        map(visible_text, bodies)
    )


def test_parse_error_is_reported_without_affecting_other_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        web,
        "parse_page",
        lambda markup: parse_page(None if "poison" in markup else markup),
    )
    inputs = write_input_file(
        tmp_path, "web_pages", records(CONTENT + "poison", CONTENT)
    )
    output_dir = str(tmp_path)
    assert rows(
        jobs.web_table_scrape(spark, inputs, output_dir), "page_id", "cell"
    ) == [(1, "cell")]
    assert rows(
        jobs.news_article_scrape(spark, inputs, output_dir), "page_id", "titulo"
    ) == [(1, "Gulf news")]
    assert rows(jobs.advisory_detail_ingest(spark, inputs, output_dir), "link") == rows(
        jobs.advisory_links(spark, inputs)
    )
    for report in ("skipped_tables", "unreadable_news_pages", "unreadable_index_pages"):
        ((page_id, error),) = rows(
            spark.read.parquet(f"{output_dir}/reports/{report}"), "page_id", "problem"
        )
        assert page_id == 0 and error.startswith("TypeError")
