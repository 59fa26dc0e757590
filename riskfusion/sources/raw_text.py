"""Normalize the HTML segments that are not parsed as markup: comments, scripts and raw text elements.

A single left-to-right scan splits a page into these segments and the ordinary markup between them. As in a browser,
whichever construct opens first consumes everything up to its own end, e.g. a script tag in a title, or a comment in a
textarea or quoted attribute value. All quantifiers are possessive or lazy to stay linear and avoid stack overflows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfusion.sources.markup import TAG_REST

TAG_NAME_END = r"(?=[\s/>])"

# The HTML standard's text-only elements, with and without entity decoding. A plaintext element is never closed.
_ESCAPABLE_RAW_TEXT_TAGS = "title|textarea"
_RAW_TEXT_TAGS = "xmp|iframe|noembed|noframes|plaintext"

_HIDDEN_CONTENT_START = rf"<(?:[!?]|/[^a-z]|(?:script|style){TAG_NAME_END})"
# Inline SVG can contain self-closing title tags.
_RAW_TEXT_START = (
    rf"<(?!title ?/>)(?:{_ESCAPABLE_RAW_TEXT_TAGS}|{_RAW_TEXT_TAGS}){TAG_NAME_END}"
)
_MAX_OPENING_TAG_LENGTH = len("<plaintext>")

# Within a comment inside a script, an end tag that follows a nested script start tag closes only the nested script.
_SCRIPT_END = rf"</script{TAG_NAME_END}"
_IN_SCRIPT_COMMENT = rf"(?!-->|{_SCRIPT_END})."
_SCRIPT_COMMENT = rf"<!(?=--)(?:<script{TAG_NAME_END}(?:{_IN_SCRIPT_COMMENT})*+(?:</script)?+|{_IN_SCRIPT_COMMENT})*+"

_SEGMENT_PATTERNS = (
    rf"(?:[^<]++|(?!{_HIDDEN_CONTENT_START}|{_RAW_TEXT_START})<(?:/?[a-z]{TAG_REST})?+)++",
    r"<!--(?:-?>|.*?(?:--!?>|\z))",
    r"<[!?/][^>]*+>?",
    rf"<script{TAG_REST}(?:[^<]++|{_SCRIPT_COMMENT}|(?!{_SCRIPT_END})<)*+(?:</script{TAG_REST}>?)?",
    rf"<style{TAG_REST}.*?(?:</style{TAG_NAME_END}{TAG_REST}>?|\z)",
    r"<plaintext.*+",
    rf"<([a-z]++){TAG_REST}.*?(?=</\1{TAG_NAME_END}|\z)",
)


def normalize_markup(html: Column | str) -> Column:
    """Reduce HTML to tags and text, so that anything matching tag syntax is a real tag.

    Comments, declarations, scripts and styles are replaced with a void element to keep the adjacent text separate.
    The content of raw text elements is escaped.
    """

    def normalize_segment(segment: Column) -> Column:
        def starts_with(pattern: str) -> Column:
            return F.left(segment, F.lit(_MAX_OPENING_TAG_LENGTH)).rlike(
                rf"(?i)\A{pattern}"
            )

        start_tag = F.regexp_extract(segment, rf"\A<{TAG_REST}>?", 0)
        content = F.substr(segment, F.length(start_tag) + 1)
        text = F.when(
            starts_with(f"<(?:{_ESCAPABLE_RAW_TEXT_TAGS})"), content
        ).otherwise(F.replace(content, F.lit("&"), F.lit("&amp;")))
        escaped = F.concat(start_tag, F.replace(text, F.lit("<"), F.lit("&lt;")))
        return (
            F.when(starts_with(_HIDDEN_CONTENT_START), "<wbr>")
            .when(starts_with(_RAW_TEXT_START), escaped)
            .otherwise(segment)
        )

    segments = F.regexp_extract_all(
        F.make_valid_utf8(html), F.lit(f"(?is){'|'.join(_SEGMENT_PATTERNS)}"), 0
    )
    return F.array_join(F.transform(segments, normalize_segment), "")
