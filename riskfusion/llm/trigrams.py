"""Trigram inverted index and Boolean queries for finding candidate texts that may match a regular expression.

Based on Russ Cox's "Regular Expression Matching with a Trigram Index" (2012). The index and queries are lowercased,
so one index supports both case-sensitive and case-insensitive patterns.
"""

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.storage import Scratch

MAX_ALTERNATIVES = 16

# Syntax that Python accepts but interprets differently from Java: character class set operations, vertical whitespace
# and Unicode case folding.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\v|\(\?[a-z]*[ux]")


class TrigramQuery(NamedTuple):
    """An AND (if ``needs_all``) or OR query over ``parts``, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams())
        }

    def holds(self, trigrams_col: Column) -> Column:
        """Return a predicate that is true when the array column ``trigrams_col`` satisfies the query."""
        predicates = (
            (
                F.array_contains(trigrams_col, part)
                if isinstance(part, str)
                else part.holds(trigrams_col)
            )
            for part in self.parts
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            predicates,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, ())


def required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is guaranteed."""
    try:
        return (
            MATCH_ALL
            if _JAVA_ONLY_SYNTAX.search(pattern)
            else _sequence_query(syntax.parse(pattern))
        )
    except re.error:
        return MATCH_ALL


def text_key() -> Column:
    """Return the text hash used as the posting key. Duplicates share a key, and collisions only add candidates."""
    return F.xxhash64("text")


def build_index(
    docs: DataFrame,
    allowlist: Collection[str] | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Build and store (``trigram``, text ``key``) postings, optionally limited to the trigrams in ``allowlist``.

    Each task writes its own segment, sorted by trigram so readers can skip irrelevant pages. There is no shuffle, so
    frequent trigrams cause no skew. If ``scratch`` is given, it determines the lifetime of the index.
    """
    trigram_pattern = (
        "".join(
            f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*allowlist)
        )
        if allowlist
        else "..."
    )
    trigrams = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(f"(?s)(?=({trigram_pattern}))"), 1)
    )
    keyed_df = docs.select(text_key().alias("key"), trigrams.alias("trigrams"))
    postings = keyed_df.select(F.explode_outer("trigrams").alias("trigram"), "key")
    trigram_filter = (
        F.col("trigram").isNotNull()
        if allowlist is None
        else F.col("trigram").isin(*allowlist)
    )
    return (scratch or Scratch(docs.sparkSession)).store(
        postings.filter(trigram_filter).sortWithinPartitions("trigram", "key")
    )


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each text ``key`` that satisfies a query, with the matching query ``names`` and the text's ``n_rows``."""
    postings = index.filter(
        F.col("trigram").isin(*TrigramQuery(False, tuple(queries.values())).trigrams())
    )
    trigrams_by_key = postings.groupBy("key").agg(
        F.collect_set("trigram").alias("present"), F.count("*").alias("n_postings")
    )
    names = F.array(
        *(
            F.when(query.holds(F.col("present")), name)
            for name, query in queries.items()
        )
    )
    matched_names = F.array_compact(names.cast("array<string>")).alias("names")
    return trigrams_by_key.select(
        "key", matched_names, F.expr("n_postings div size(present) AS n_rows")
    ).filter("size(names) > 0")


def _all_of(parts: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(part for part in dict.fromkeys(parts) if part != MATCH_ALL)
    )


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def _strings_query(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(strings)
    )


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Require the trigrams of at least one expansion of each run of expandable nodes, and recurse into other nodes."""
    parts, prefixes = [], {""}
    for node in nodes:
        expansions = _expand_node(node)
        if (extended := _cross_concat(prefixes, expansions)) is None:
            parts += [_strings_query(prefixes), _inner_query(node)]
        prefixes = extended or expansions or {""}
    return _all_of([*parts, _strings_query(prefixes)])


def _inner_query(node: tuple) -> TrigramQuery:
    match node:
        case (syntax.SUBPATTERN, (_, _, _, body)) | (syntax.ATOMIC_GROUP, body):
            return _sequence_query(body)
        case (syntax.BRANCH, (_, branches)):
            return _any_of(map(_sequence_query, branches))
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_repeats, _, body),
        ) if min_repeats:
            return _sequence_query(body)
    return MATCH_ALL


def _expand_node(node: tuple) -> set[str] | None:
    """Return all lowercased strings a node matches, or None if it cannot be expanded to a small ASCII set."""
    match node:
        case (syntax.LITERAL, code_point) if code_point < 0x80:
            alternatives = [{chr(code_point).lower()}]
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            alternatives = [{""}]
        case (syntax.IN, members):
            alternatives = [_expand_node(member) for member in members]
        case (syntax.SUBPATTERN, (_, _, _, body)):
            alternatives = [_expand_sequence(body)]
        case (syntax.BRANCH, (_, branches)):
            alternatives = [_expand_sequence(branch) for branch in branches]
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, body)):
            alternatives = [{""}, _expand_sequence(body)]
        case _:
            return None
    return (
        None
        if None in alternatives or sum(map(len, alternatives)) > MAX_ALTERNATIVES
        else set().union(*alternatives)
    )


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_cross_concat, map(_expand_node, nodes), {""})


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_ALTERNATIVES:
        return None
    return {head + tail for head in heads for tail in tails}
