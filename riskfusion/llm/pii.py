"""PII detection by weak supervision: regexes extract candidate spans, labelers vote, and a trained classifier scores them.

Extraction, labeling and classification are row-level Spark expressions. Training shuffles only partial counts.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.arrays import let, prefix_scan
from riskfusion.llm.frames import text_or_empty
from riskfusion.llm.label_model import SpanClassifier, fit_span_classifier
from riskfusion.llm.pii_kinds import (
    MARKER_PATTERN,
    TYPES_WITHOUT_MARKERS,
    Gazetteers,
    PiiType,
    build_pii_types,
)
from riskfusion.llm.spans import matches

# (pattern, bucket width) pairs. Each feature is the match count within a span, binned into five levels from 0 to 1.
SHAPE_FEATURES = (("(?s).", 8), ("[0-9]", 4), (r"[^\p{L}0-9]", 2))
# Binary features for the text adjacent to a span: a speech verb, a comma or newline, or an article.
CONTEXT_FEATURES = (
    (
        "after",
        r"^ (?:said|says|wrote|told|asked|sagte|schrieb|dit|écrit|dijo|escribió)\b",
    ),
    ("after", r"^[,\n]"),
    ("before", r"(?i)\b(?:the|an?|der|die|das|l[ae]s?|el|los) \z"),
)

PiiModel = Mapping[str, SpanClassifier]
"""One classifier per PII type."""


def find_candidate_spans(text: Column, pii_types: Mapping[str, PiiType]) -> Column:
    """Return candidate spans with ``kind``, ``start``, ``end``, ``certain``, labeler ``votes`` and ``traits`` (features).

    Loose matches contained in a ``certain`` span are redundant and are dropped.
    """
    spans_by_type = {
        name: _extract_candidates(text, name, pii_type)
        for name, pii_type in pii_types.items()
    }
    marker_spans = F.concat(
        *(
            spans
            for name, spans in spans_by_type.items()
            if name not in TYPES_WITHOUT_MARKERS
        )
    )
    candidates = F.concat(
        F.when(text.rlike(MARKER_PATTERN), marker_spans).otherwise(F.array()),
        *map(spans_by_type.get, TYPES_WITHOUT_MARKERS),
    )

    def drop_covered(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(
                sorted_spans,
                lambda span: F.when(span["certain"], span["end"]).otherwise(0),
            ),
            F.greatest,
        )
        return let(
            max_ends,
            lambda ends: F.filter(
                sorted_spans, lambda span, i: span["certain"] | (span["end"] > ends[i])
            ),
        )

    keyed = F.transform(
        candidates,
        lambda span: F.struct(span["start"], ~span["certain"], span.alias("candidate")),
    )
    return let(F.sort_array(keyed)["candidate"], drop_covered)


def fit_pii_model(docs: DataFrame, gazetteers: Gazetteers = Gazetteers()) -> PiiModel:
    """Fit a classifier per PII type on all candidates' votes. Collects at most 192,000 distinct patterns per type."""
    pii_types = build_pii_types(gazetteers)
    candidates = docs.select(F.inline(find_candidate_spans(text_or_empty(), pii_types)))
    patterns = sorted(
        candidates.groupBy("kind", "votes", "traits", "certain").count().collect()
    )

    def fit(name: str) -> SpanClassifier:
        type_patterns = [pattern for pattern in patterns if pattern["kind"] == name]
        return fit_span_classifier(
            np.array([pattern["votes"] for pattern in type_patterns]).reshape(
                -1, len(pii_types[name].labelers)
            ),
            np.array([pattern["traits"] for pattern in type_patterns]).reshape(
                -1, len(SHAPE_FEATURES + CONTEXT_FEATURES)
            ),
            np.array([pattern["certain"] for pattern in type_patterns], bool),
            np.array([pattern["count"] for pattern in type_patterns], float),
        )

    return {name: fit(name) for name in pii_types}


def find_pii(
    docs: DataFrame,
    model: PiiModel | None = None,
    min_probability: float = 0.5,
    gazetteers: Gazetteers = Gazetteers(),
) -> DataFrame:
    """Add a ``spans`` column of detected PII, with ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Spans are sorted by type, in ``build_pii_types`` order, then by start. ``certain`` spans are always kept. Others must
    score above ``min_probability`` under ``model``, which by default is fitted on ``docs``, including duplicate rows.
    They also need either a positive vote, or no votes and a match in ``CONTEXT_FEATURES``, which catches names missing
    from the gazetteers. Spans may overlap. Null or empty texts have no spans, and long texts are not truncated. Empty
    input gives empty output, and an existing ``spans`` column is overwritten.
    """
    model, pii_types = (
        fit_pii_model(docs, gazetteers) if model is None else model
    ), build_pii_types(gazetteers)

    def score_span(span: Column) -> Column:
        log_odds = F.coalesce(
            *(
                F.when(span["kind"] == name, _log_odds(model[name], span))
                for name in pii_types
            )
        )
        has_context = F.array_contains(
            F.slice(span["traits"], len(SHAPE_FEATURES) + 1, len(CONTEXT_FEATURES)), 1.0
        )
        is_eligible = (F.array_max(span["votes"]) > 0) | (
            (F.array_min(span["votes"]) == 0) & has_context
        )
        probability = F.when(span["certain"], 1.0).when(
            is_eligible, 1 / (1 + F.exp(-log_odds))
        )
        return F.struct(
            F.array_position(F.lit(list(pii_types)), span["kind"]).alias("order"),
            *(span[name].alias(name) for name in ("kind", "start", "end", "certain")),
            probability.alias("probability"),
        )

    scored = F.transform(find_candidate_spans(text_or_empty(), pii_types), score_span)
    accepted = F.filter(
        scored, lambda span: span["certain"] | (span["probability"] > min_probability)
    )
    return docs.withColumn(
        "spans",
        F.transform(F.sort_array(accepted), lambda span: span.dropFields("order")),
    )


def _extract_candidates(text: Column, name: str, pii_type: PiiType) -> Column:
    def tag_certainty(candidates: Column, certain: bool) -> Column:
        return F.transform(
            candidates, lambda match: match.withField("certain", F.lit(certain))
        )

    def featurize(match: Column) -> Column:
        counts = (
            F.floor(F.regexp_count(match["value"], F.lit(pattern)) / width)
            for pattern, width in SHAPE_FEATURES
        )
        context = (
            match[side].rlike(pattern).cast("double")
            for side, pattern in CONTEXT_FEATURES
        )
        return F.struct(
            F.lit(name).alias("kind"),
            *(match[field].alias(field) for field in ("start", "end", "certain")),
            F.array(*(labeler(match) for labeler in pii_type.labelers.values())).alias(
                "votes"
            ),
            F.array(
                *(F.least(count, F.lit(4)) / 4 for count in counts), *context
            ).alias("traits"),
        )

    candidates = tag_certainty(matches(text, pii_type.loose), False)
    if pii_type.strict:
        strict = matches(text, pii_type.strict)
        validated = (
            F.filter(strict, lambda match: pii_type.check(match["value"]))
            if pii_type.check
            else strict
        )
        candidates = F.concat(tag_certainty(validated, True), candidates)
    return F.transform(candidates, featurize)


def _log_odds(classifier: SpanClassifier, candidate: Column) -> Column:
    vote_terms = (
        F.lit(weights)[candidate["votes"][i] + 1]
        for i, weights in enumerate(classifier.vote_weights)
    )

    def score_features(bias: float, weights: list[float]) -> Column:
        return sum(
            (weight * candidate["traits"][i] for i, weight in enumerate(weights)),
            F.lit(bias),
        )

    voted_logit = sum(
        vote_terms, score_features(classifier.bias, classifier.trait_weights)
    )
    unvoted_logit = score_features(classifier.unvoted_bias, classifier.unvoted_weights)
    return F.when(
        F.exists(candidate["votes"], lambda vote: vote != 0), voted_logit
    ).otherwise(unvoted_logit)
