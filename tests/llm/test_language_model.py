"""Tests for the n-gram model, from Elias-Fano encoding to scoring a multi-shard corpus."""

import random
from bisect import bisect_left
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskfusion.llm import ngram_trie
from riskfusion.llm.elias_fano import EliasFano
from riskfusion.llm.ngram_model import NgramModel
from riskfusion.llm.packing import pack, unpack
from tests.helpers import rows
from tests.llm.brute_force import LanguageModel

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 2**32) | st.integers(0, 2**54), max_size=200
)
SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def generate_markov_text(seed, n_words):
    """Generate text from a Markov chain with few transitions per word and one very frequent bigram."""
    rng, words = random.Random(seed), [0]
    while len(words) < n_words:
        words += (
            [0, 1] if rng.random() < 0.2 else [(3 * words[-1] + rng.randrange(3)) % 50]
        )
    return " ".join(f"W{word}" for word in words)


def assert_scores(scored_df, model, texts):
    expected = [(doc_id, *model.scores(text)) for doc_id, text in enumerate(texts)]
    np.testing.assert_allclose(rows(scored_df, *SCORE_COLUMNS), expected, rtol=1e-11)


@settings(max_examples=200, deadline=None, database=None)
@given(values=NUMBERS.map(sorted), others=NUMBERS)
def test_elias_fano_round_trips_and_finds_successors(values, others):
    sequence = EliasFano(EliasFano.encode(np.array(values, int)))
    targets = values + others
    assert sequence[np.arange(len(sequence))].tolist() == values
    positions, is_equal = sequence.successor(np.array(targets, int))
    assert positions.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]
    assert unpack(pack(np.array(others, int))).tolist() == others


def test_elias_fano_size_is_within_theoretical_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10**9, 100_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 2.1 + log2(
        10**9 / len(values)
    )


@pytest.mark.parametrize("largest", [2**12 - 1, 2**40])
def test_counts_distinct_windows_without_overflow(largest):
    windows = np.random.default_rng(0).choice(
        [0, 1, largest - 1, largest], size=(5, 3000)
    )
    distinct, counts = ngram_trie.count_distinct_windows(windows)
    assert list(zip(map(tuple, distinct.T), counts)) == sorted(
        Counter(map(tuple, windows.T)).items()
    )


def test_smoothed_probabilities_sum_to_one_and_quantisation_error_is_small():
    texts = [generate_markov_text(seed, 40) for seed in range(30)]
    exact = LanguageModel(texts, keep=float)
    quantised = LanguageModel(texts)
    for history in [*exact.after, ("w1", "unseen"), ("unseen", "w1")]:
        probs = {
            token: exact.probability(history, token)
            for token in [*exact.after[()], "unseen"]
        }
        assert sum(probs.values()) == pytest.approx(1)
        assert {
            token: quantised.probability(history, token) for token in probs
        } == pytest.approx(probs, rel=0.04)
