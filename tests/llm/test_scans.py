"""Tests for decontamination, PII detection and secret scanning. All names, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskfusion.llm import queries, trigrams
from riskfusion.llm.automaton import OOV_WORD_ID, build_automaton
from riskfusion.llm.label_model import fit_span_classifier
from riskfusion.llm.spans import redact
from riskfusion.session import create_local_dataframe
from tests.helpers import rows


def collect_redacted_texts(scanned_df):
    return [
        text
        for _, text in rows(
            scanned_df.select("doc_id", redact(F.col("text"), F.col("spans"), "█"))
        )
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(
    patterns=st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=7), min_size=1),
    seed=st.integers(0, 99),
)
def test_automaton_finds_all_nested_and_overlapping_matches(patterns, seed):
    lengths = np.array(list(map(len, patterns)))
    words = np.concatenate(patterns)
    automaton, states = build_automaton(words, np.cumsum(lengths) - lengths, lengths)
    text = np.random.default_rng(seed).choice([*words, OOV_WORD_ID], 400).tolist()
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, states)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(text)))) == sorted(expected)


def test_expectation_maximisation_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.8, 0.65, 0.6, 0.55])
    true_labels = rng.random(20_000) < 0.4
    votes = np.where(
        (rng.random((20_000, 5)) < accuracies) == true_labels[:, None], 1, -1
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_span_classifier(
        patterns, np.zeros((len(counts), 1)), np.zeros(len(counts), bool), counts
    )
    assert np.array(model.reliability)[1, :, 2] == pytest.approx(accuracies, abs=0.03)
    log_odds = model.bias + np.array(model.vote_weights)[np.arange(5), votes + 1].sum(
        axis=1
    )
    assert ((log_odds > 0) == true_labels).mean() > (
        (votes.sum(axis=1) > 0) == true_labels
    ).mean() + 0.05


def matches_query(query, text):
    matches = (
        part in text.lower() if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    )
    return all(matches) if query.needs_all else any(matches)


PATTERNS = st.recursive(
    st.sampled_from(["ab", "Cd", "xyz", "[ab]", "[^a]", "[a-c]", r"\d", "é", "."]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "{0,2}", "{1,2}", "{2}"])
    ),
    max_leaves=6,
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(pattern=PATTERNS, data=st.data())
def test_every_match_satisfies_its_trigram_query(pattern, data):
    assert matches_query(
        trigrams.required_trigrams(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True)),
    )


def test_trigram_queries_are_as_selective_as_patterns_allow():
    query = trigrams.required_trigrams(r"(?i)(token|api_?key)\s*=[0-9]+end")
    assert matches_query(query, "APIKEY=1end") and not any(
        matches_query(query, text) for text in ("token=1", "api key end")
    )
    for pattern in ("[0-9a-f]{24,}", "abc|x", "(abc)*", r"\p{L}abc", "[a[b]]cd"):
        assert trigrams.required_trigrams(pattern) == trigrams.MATCH_ALL


def test_redaction_merges_overlapping_and_nested_spans(spark):
    row = (0, "😀bcdefg\ufeffi", [(8, 9), (1, 6), (2, 3), (4, 7)])
    scanned_df = create_local_dataframe(
        spark, [row], "doc_id int, text string, spans array<struct<start int, end int>>"
    )
    assert collect_redacted_texts(scanned_df) == ["😀█\ufeff█"]
