"""Text cleaning and keyword matching."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property; Spark's built-in trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LINE_END = r"\r?\n"

# A distance and bearing from a place, like "40NM west of Port Alpha".
LOCATION_HINT = r"(?U)\d+NM\s+\w+\s+of\s+[^,.]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Return null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")), F.lit(""))


def split_lines(text: Column | str) -> Column:
    """Split the text into an array of trimmed, non-blank lines."""
    return F.array_remove(F.transform(F.split(text, "\n"), strip), "")


def any_column_in(columns: Iterable[str], values: Iterable) -> Column:
    """Check whether any column exactly matches one of the values."""
    values = list(values)
    return any_of(F.col(column).isin(values) for column in columns)


def any_column_contains(columns: Iterable[str], keywords: Sequence[str]) -> Column:
    """Check whether any column contains one of the keywords as a case-insensitive substring."""
    # A lookahead on the first character before trying each keyword halves the matching time per column.
    first_chars = "".join(sorted({re.escape(keyword[0]) for keyword in keywords}))
    pattern = f"(?iu)(?=[{first_chars}])(?:{'|'.join(map(re.escape, keywords))})"
    return any_of(F.col(column).rlike(pattern) for column in columns if keywords)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    result = F.lit(False)
    for condition in conditions:
        result = result | condition
    return result


def first_match(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    """Return the value of the first matching ``(condition, value)`` case, or ``default``."""
    return F.coalesce(
        *(F.when(condition, value) for condition, value in cases), F.lit(default)
    )


def classify_by_keyword(column: str, rules: Mapping[str, str], default: str) -> Column:
    """Return the label of the first keyword in ``rules`` found in the column (case-insensitive), or ``default``."""
    return first_match(
        (
            (any_column_contains([column], [keyword]), label)
            for keyword, label in rules.items()
        ),
        default,
    )


def location_hint(text: Column | str) -> Column:
    """Extract the first distance-and-bearing phrase, up to a comma or period. Return null if there is none."""
    return strip(F.regexp_substr(text, F.lit(LOCATION_HINT)))
