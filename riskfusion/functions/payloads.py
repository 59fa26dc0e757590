"""Strict payload parsing, evaluated once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so predicate pushdown cannot re-evaluate it per filter."""
    return F.explode(F.array(expr))


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields``. Return null unless the entire text is one well-formed object.

    ``from_json`` alone accepts trailing garbage and partially parses truncated input. To reject both, the payload is
    parsed as the first element of an array and accepted only if the next element is the appended sentinel. The
    sentinel is the payload's own hash, so the payload cannot spoof it.
    """
    sentinel = F.xxhash64(text)
    envelope = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        envelope, f"array<struct<{fields}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        F.array(parsed), lambda elements: F.get(elements, 1)["_seal"] == sentinel
    )
    return F.get(
        F.transform(validated, lambda elements: elements[0].dropFields("_seal")), 0
    )


def parse_json_records(text: Column | str, field: str, record_type: str) -> Column:
    """Parse the array ``field`` of a JSON object as ``record_type`` records. Return null if there is no such array.

    An element that does not match the schema fails the single-pass parse. The fallback parses each element separately,
    leaving the malformed element empty and preserving the positions of the others.
    """
    records = parse_json_object(text, f"{field} array<{record_type}>")[field]
    elements = parse_json_object(text, f"{field} array<string>")[field]
    return F.coalesce(
        records,
        F.transform(
            elements,
            lambda element: F.from_json(element, record_type, _STRICT_JSON_OPTIONS),
        ),
    )
