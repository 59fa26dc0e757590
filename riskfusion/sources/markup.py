"""Parse an HTML page into an element tree, inferring omitted end tags as browsers do."""

import html
import re
from collections import Counter
from xml.etree.ElementTree import Element, SubElement

# Matches from the tag name up to the closing ">", allowing ">" in quoted values. Works the same in Python and Spark.
TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG = re.compile(rf"<(/?)([A-Za-z][^\s/>]*+)({TAG_REST})(?:>|\Z)")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# In an attribute, "&region=" is part of a URL and not the entity "&reg".
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w{1,32};?|\w+;)")
_TEXT_ENTITY = re.compile(r"&[#\w]{1,32};?")

# Element categories from the HTML standard.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | {
    "address",
    "article",
    "aside",
    "blockquote",
    "div",
    "dl",
    "fieldset",
    "figure",
    "footer",
    "form",
    "header",
    "hr",
    "main",
    "nav",
    "ol",
    "p",
    "pre",
    "section",
    "ul",
}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
_SCOPE_TAGS = CELL_TAGS | {"table", "caption"}
# These cannot be closed by the end tag of a non-structural element, such as a span.
_STRUCTURAL_TAGS = _BLOCK_TAGS | {
    "button",
    "center",
    "dd",
    "details",
    "dt",
    "figcaption",
    "li",
    "summary",
}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ({"p"}, _SCOPE_TAGS)),
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS | {"p"}, _SCOPE_TAGS)),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_PART_TAGS, {"table"})),
    **dict.fromkeys(CELL_TAGS, (_TABLE_PART_TAGS - ROW_GROUP_TAGS - {"tr"}, {"table"})),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt", "p"}, _SCOPE_TAGS | {"dl"})),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table"}),
    "table": ({"table", "p"}, _SCOPE_TAGS - {"table"}),
    "li": ({"li", "p"}, _SCOPE_TAGS | {"ol", "ul"}),
    "a": ({"a"}, _SCOPE_TAGS | _BLOCK_TAGS),
}


def parse_page(markup: str) -> Element:
    """Parse markup, already stripped of comments and scripts, into a tree with lowercase names and decoded entities.

    Each text fragment gets its own node, so fragments separated by any tag are never merged.
    """
    builder = _TreeBuilder()
    tokens = _TAG.split(markup)
    for slash, name, raw_attributes, text in zip(
        tokens[1::4], tokens[2::4], tokens[3::4], tokens[4::4]
    ):
        if slash:
            builder.end(name.lower())
        else:
            builder.start(
                name.lower(),
                _parse_attributes(raw_attributes) if raw_attributes else {},
            )
        if text:
            SubElement(builder.path[-1], "#text").text = decode_entities(text)
    return builder.path[0]


def decode_entities(text: str) -> str:
    """Decode HTML entities. An encoded line feed is ordinary whitespace, so it becomes a space."""
    return _TEXT_ENTITY.sub(
        lambda entity: html.unescape(entity[0]).replace("\n", " "), text
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _ATTRIBUTE_ENTITY.sub(
            lambda entity: html.unescape(entity[0]), "".join(value)
        )
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


class _TreeBuilder:
    """Incremental tree builder. ``path`` is the stack of open elements, from the root to the innermost."""

    def __init__(self) -> None:
        self.path = [Element("page")]
        self._open = Counter()

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TABLE_PART_TAGS and not self._open["table"]:
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        while (
            tag in _TABLE_PART_TAGS
            and self.path[-1].tag != "table"
            and self.path[-1].tag not in _TABLE_PART_TAGS
        ):
            self._pop()
        if tag in CELL_TAGS and (
            self.path[-1].tag == "table" or self.path[-1].tag in ROW_GROUP_TAGS
        ):
            self.start("tr", {})
        element = SubElement(self.path[-1], tag, attributes)
        if tag not in _VOID_TAGS:
            self.path.append(element)
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, {"table", tag})
        elif tag not in ("body", "html"):
            targets = _HEADING_TAGS if tag in _HEADING_TAGS else {tag}
            self._close(
                targets,
                (
                    _SCOPE_TAGS | targets
                    if tag in _STRUCTURAL_TAGS
                    else _SCOPE_TAGS | _STRUCTURAL_TAGS | targets
                ),
            )

    def _close(self, targets: set[str], scope_boundaries: set[str]) -> None:
        if not any(map(self._open.get, targets)):
            return
        for depth in range(len(self.path) - 1, 0, -1):
            tag = self.path[depth].tag
            while tag in targets and len(self.path) > depth:
                self._pop()
            if tag in scope_boundaries or not any(map(self._open.get, targets)):
                return

    def _pop(self) -> None:
        self._open[self.path.pop().tag] -= 1
