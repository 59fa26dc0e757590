"""Tests for language ID, the quality classifier, the quality rules and line deduplication."""

from collections import Counter

import numpy as np
import pytest

from riskfusion.llm import language_id, quality_rules, queries
from riskfusion.session import create_local_dataframe
from tests.helpers import rows


@pytest.mark.parametrize("chars_at_once", [1, 2, 7, 1000])
def test_char_ngrams_match_padded_words_for_any_chunk_size(monkeypatch, chars_at_once):
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", chars_at_once)
    padded = [f" {word} " for word in ("über", "a", "banana", "ж𐐨", "x")]
    ngrams = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del ngrams[" "]
    packed = {
        sum(ord(char) << 21 * i for i, char in enumerate(ngram[::-1])): n
        for ngram, n in ngrams.items()
    }
    assert (
        dict(zip(*language_id.count_char_ngrams("ÜBER, a  banana-Ж𐐀4x".encode())))
        == packed
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 200, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 5000)).tolist())
    assert quality_rules.fit_prior(
        create_local_dataframe(spark, counts, "n_docs int, n_failed int")
    ) == pytest.approx((2, 8), 0.1)
