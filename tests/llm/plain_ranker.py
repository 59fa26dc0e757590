"""Single-machine, row-by-row reference implementation of the quality ranker, with an independent solver."""

import math
import re
import string
import struct
from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import xxhash

STEP_SIZE = 0.01
L2_PENALTY = 0.1


def features(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = re.findall(rb"\S+", data)
    lines = [line.strip() for line in data.split(b"\n") if line.strip()]
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    byte_counts = Counter(data)
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        " ",
        "\n",
    ]
    byte_classes = [
        *(chars.encode() for chars in char_classes),
        range(128, 256),
        *(char.encode() for char in string.punctuation),
    ]
    feature_values = [
        min(math.log(n_words) / 12, 1),
        math.exp(-len(words) / 20),
        len(set(words)) / n_words,
        max(Counter(words).values(), default=0) / n_words,
        sum(word == next_word for word, next_word in pairwise(words)) / n_words,
        min(sum(map(len, words)) / n_words / 20, 1),
        sum(len(word) <= 3 for word in words) / n_words,
        sum(len(word) > 20 for word in words) / n_words,
        min(math.log(1 + len(words) / n_lines) / 8, 1),
        sum(count - 1 for count in Counter(lines).values()) / n_lines,
        sum(line[-1] in b'.?!"' for line in lines) / n_lines,
        *(
            math.sqrt(sum(byte_counts[byte] for byte in byte_class) / (len(data) or 1))
            for byte_class in byte_classes
        ),
    ]
    return np.float32(feature_values).tolist()


def seeded_hash(number: int) -> int:
    """Compute Spark's ``xxhash64(42, number)`` for a long value."""
    seed = xxhash.xxh64_intdigest(struct.pack("<i", 42), 42)
    return int.from_bytes(
        xxhash.xxh64_digest(struct.pack("<q", number), seed), signed=True
    )


def sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2


def fit_logistic_regression(examples: list, targets: list[int]) -> np.ndarray:
    """Fit a logistic regression using a fixed upper bound on the Hessian, so that the loss decreases monotonically."""
    matrix = np.array(examples)
    weights = np.zeros(matrix.shape[1])
    preconditioner = np.linalg.inv(
        matrix.T @ matrix / 4 + L2_PENALTY * np.eye(len(weights))
    )
    while (
        np.abs(
            gradient := matrix.T @ (sigmoid(matrix @ weights) - targets)
            + L2_PENALTY * weights
        ).max()
        > 1e-10
    ):
        weights -= preconditioner @ gradient
    return weights


def fit_weights(doc_features: list[tuple], labels: set[tuple]) -> np.ndarray:
    positives, negatives = (
        sorted(
            (doc_id for doc_id, quality in labels if quality == label), key=seeded_hash
        )
        for label in (1, 0)
    )
    n_pairs = 4 * max(len(positives), len(negatives)) if positives and negatives else 0
    pairs = [
        (positives[n % len(positives)], negatives[seeded_hash(n) % len(negatives)])
        for n in range(n_pairs)
    ]
    vectors = dict(sorted(doc_features, key=lambda row: row[1], reverse=True))
    diffs = [
        np.subtract(vectors[pos], vectors[neg])
        for pos, neg in pairs
        if pos in vectors and neg in vectors
    ]
    return (
        fit_logistic_regression(diffs, [1] * len(diffs))
        if diffs
        else np.zeros(len(features("")))
    )


def estimate_low_quality_fraction(
    binned_scores: list[tuple], labels: set[tuple]
) -> float:
    negatives, positives = (
        [score for doc_id, score in binned_scores if (doc_id, label) in labels]
        for label in (0, 1)
    )
    if not negatives or not positives:
        return 0.0
    centre = (fmean(set(negatives)) + fmean(set(positives))) / 2
    slope, bias = fit_logistic_regression(
        [(score - centre, 1) for score in negatives + positives],
        [0] * len(negatives) + [1] * len(positives),
    )
    return fmean(
        1 - sigmoid(slope * (score - centre) + bias) for _, score in binned_scores
    )


def quality_scores(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, score)`` for every document."""
    if not docs:
        return []
    valid_labels = {
        (doc_id, quality) for doc_id, quality in labels if doc_id is not None
    }
    doc_features = [(doc_id, features(text)) for doc_id, text in docs]
    weights = fit_weights(doc_features, valid_labels)
    raw_scores = [(doc_id, float(weights @ vector)) for doc_id, vector in doc_features]
    binned_scores = [
        (doc_id, math.floor(raw_score / STEP_SIZE) * STEP_SIZE)
        for doc_id, raw_score in raw_scores
    ]
    n_low_quality = estimate_low_quality_fraction(binned_scores, valid_labels) * len(
        docs
    )
    bins = sorted({score for _, score in binned_scores})
    cutoffs = [
        bins[0],
        *((low + STEP_SIZE + high) / 2 for low, high in pairwise(bins)),
        bins[-1] + STEP_SIZE,
    ]
    threshold = min(
        cutoffs,
        key=lambda cutoff: abs(
            sum(score + STEP_SIZE / 2 < cutoff for _, score in binned_scores)
            - n_low_quality
        ),
    )
    return [
        (doc_id, float(sigmoid(raw_score - threshold)))
        for doc_id, raw_score in raw_scores
    ]
