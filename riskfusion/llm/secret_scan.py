"""Scans a corpus for credentials, using a trigram index to select the candidate texts for each rule."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.frames import text_or_empty
from riskfusion.llm.spans import matches
from riskfusion.llm.sparse_lookup import join_sparse_lookup
from riskfusion.llm.trigrams import (
    MATCH_ALL,
    build_index,
    required_trigrams,
    search_index,
    text_key,
)
from riskfusion.operators.lookup import make_temp_column_name
from riskfusion.storage import Scratch, store


class SecretRule(NamedTuple):
    """A regex that detects one ``kind`` of secret. The capture ``group`` must be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of common credential types.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``spans`` column of detected secrets (``kind``, ``start``, ``end``), sorted by start, then rule order.

    Each rule yields its leftmost non-overlapping matches; spans from different rules may overlap. A rule runs only on
    texts whose postings satisfy its trigram query, or on all texts if it has no required trigram. By default, only the
    trigrams these rules need are indexed. Pass a full ``index`` from ``build_index`` to reuse it across rule sets.
    If the candidate set is too large to broadcast, only the texts that are likely candidates are shuffled.

    Null or empty texts have no spans, long texts are scanned in full, and duplicate rows get identical results. Empty
    input gives empty output, and an existing ``spans`` column is overwritten.
    """
    all_queries = {
        str(rule_id): required_trigrams(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    queries = {name: query for name, query in all_queries.items() if query != MATCH_ALL}
    with Scratch(docs.sparkSession) as scratch:
        if index is None:
            index = build_index(
                docs,
                {trigram for query in queries.values() for trigram in query.trigrams()},
                scratch,
            )
        candidates = store(
            search_index(index, queries).withColumnRenamed("names", "value")
        )
    rule_ids_col = make_temp_column_name()
    joined = join_sparse_lookup(
        docs, text_key(), candidates, rule_ids_col, 16 * F.size("value")
    )

    def apply_rule(rule_id: int) -> Column:
        is_candidate = (
            F.array_contains(rule_ids_col, str(rule_id))
            if str(rule_id) in queries
            else F.lit(True)
        )
        return F.when(
            is_candidate, _extract_rule_matches(rules[rule_id], rule_id)
        ).otherwise(F.array())

    ordered = F.sort_array(F.concat(*map(apply_rule, range(len(rules)))))
    spans = F.transform(
        ordered,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return joined.withColumn("spans", spans).drop(rule_ids_col)


def _extract_rule_matches(rule: SecretRule, rule_id: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    def to_span(match: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        return F.struct(
            start, F.lit(rule_id).alias("rule"), end, F.lit(rule.kind).alias("kind")
        )

    rule_matches = matches(text_or_empty(), rule.pattern)
    return F.transform(
        F.filter(rule_matches, is_long_enough) if rule.min_length else rule_matches,
        to_span,
    )
