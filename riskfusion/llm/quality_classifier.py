"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a weighted sum of its features, and the probability of preferring it to another is the sigmoid
of their strength difference. Strengths are only relative, so the threshold is set from a quantile of the corpus.
"""

import math
import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.batches import apply_text_kernel
from riskfusion.llm.regression import fit_logistic, sigmoid
from riskfusion.operators.blocks import as_matrix
from riskfusion.operators.ranking import get_top_k_rows
from riskfusion.storage import Scratch, store

BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES], float
)

# Training set size limits: documents per label, and pairs per document.
MAX_PER_LABEL = 10_000
PAIRS_PER_DOCUMENT = 4
L2_PENALTY = 0.1
SEED = 42
STRENGTH_STEP = 0.01


class Ranker(NamedTuple):
    """Feature weights, and the minimum strength for a document to be classified as high quality."""

    weights: list[float]
    threshold: float


def text_features(text: bytes) -> list[float]:
    """Compute length, repetition, line structure and character features in [0, 1]. No vocabulary is required."""
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    frequencies = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_fractions = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    return [
        min(math.log(n_words) / 12, 1),
        math.exp(-len(words) / 20),
        len(frequencies) / n_words,
        max(frequencies.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        min(lengths.sum() / n_words / 20, 1),
        np.count_nonzero(lengths <= 3) / n_words,
        np.count_nonzero(lengths > 20) / n_words,
        min(math.log1p(len(words) / n_lines) / 8, 1),
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
        *np.sqrt(_BYTE_CLASS_MATRIX @ byte_fractions).tolist(),
    ]


def describe(docs: DataFrame) -> DataFrame:
    """Extract and materialize ``doc_id`` and ``features`` for every row. This is the only pass over the texts."""
    return store(
        docs.select(
            "doc_id",
            apply_text_kernel(lambda: text_features, "array<float>").alias("features"),
        )
    )


def build_preference_pairs(
    labels: DataFrame,
    max_per_label: int = MAX_PER_LABEL,
    pairs_per_doc: int = PAIRS_PER_DOCUMENT,
) -> DataFrame:
    """Pair the ids of documents with ``quality`` 1 (``winner``) and documents with quality 0 (``loser``).

    Samples at most ``max_per_label`` documents per label by id hash. Generates ``pairs_per_doc`` pairs per document in
    the larger class instead of a full cross join. Null labels and ids are ignored.
    """

    def sample_class(label: int, role: str) -> DataFrame:
        ids = (
            labels.filter(F.col("quality") == label)
            .select(F.col("doc_id").alias(role))
            .dropna()
            .distinct()
        )
        return store(
            get_top_k_rows(
                ids, [F.xxhash64(F.lit(SEED), role), role], max_per_label
            ).toDF(role, f"{role}_no")
        )

    winners = sample_class(1, "winner")
    losers = sample_class(0, "loser")
    n_winners = max(winners.count(), 1)
    n_losers = max(losers.count(), 1)
    pair_indices = labels.sparkSession.range(
        pairs_per_doc * max(n_winners, n_losers)
    ).select(
        (F.col("id") % n_winners + 1).alias("winner_no"),
        (F.pmod(F.xxhash64(F.lit(SEED), "id"), F.lit(n_losers)) + 1).alias("loser_no"),
    )
    return pair_indices.join(F.broadcast(winners), "winner_no").join(
        F.broadcast(losers), "loser_no"
    )["winner", "loser"]


def fit_ranker(
    doc_features: DataFrame,
    pairs: DataFrame,
    max_pairs: int = PAIRS_PER_DOCUMENT * MAX_PER_LABEL,
) -> list[float]:
    """Fit weights that minimize logistic loss on the feature differences between ``winner`` and ``loser``.

    Collects at most ``max_pairs`` pairs, sampled by hash. Pairs that reference an unknown document are ignored. If no
    pairs remain, all weights are 0.
    """
    ordered = (
        pairs.select("winner", "loser")
        .dropna()
        .orderBy(F.xxhash64("winner", "loser"), "winner", "loser")
    )
    sample = store(ordered.limit(max_pairs))
    sampled_ids = sample.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    examples = (
        doc_features.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    ids, vectors = examples.toArrow().columns
    row_by_id = {doc_id: row for row, doc_id in enumerate(ids.to_pylist())}
    valid_pairs = [
        [row_by_id[doc_id] for doc_id in pair]
        for pair in sorted(sample.collect())
        if row_by_id.keys() >= set(pair)
    ]
    if not valid_pairs:
        return [0.0] * len(text_features(b""))
    winners, losers = as_matrix(vectors).astype(float)[np.transpose(valid_pairs)]
    return fit_logistic(
        winners - losers,
        np.ones(len(valid_pairs)),
        np.ones(len(valid_pairs)),
        L2_PENALTY,
    ).tolist()


def strength(weights: list[float]) -> Column:
    """Compute the Bradley-Terry strength: the dot product of a row's ``features`` and ``weights``."""
    products = F.zip_with(
        "features", F.lit(weights), lambda feature, weight: feature * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def estimate_low_quality_fraction(strengths: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of documents in ``strengths`` whose true label is 0.

    Calibrates ``strength`` to a probability on the labelled documents and averages it over the corpus. Unlike the raw
    label ratio, this holds when corpus quality differs from the labelled sample. Returns 0 unless both labels occur.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    bins, quality, counts = _histogram(
        strengths.join(valid_labels, "doc_id"), "quality"
    )
    if len(set(quality)) < 2:
        return 0.0
    midpoint = (bins[quality == 0].mean() + bins[quality == 1].mean()) / 2
    slope, bias = fit_logistic(
        np.column_stack([bins - midpoint, np.ones_like(bins)]),
        quality,
        counts,
        L2_PENALTY,
    )
    bins, counts = _histogram(strengths)
    return float(np.average(sigmoid(-slope * (bins - midpoint) - bias), weights=counts))


def strength_quantile(strengths: DataFrame, quantile: float) -> float:
    """Approximate the given ``quantile`` of strength from a histogram with bin width ``STRENGTH_STEP``."""
    bins, counts = _histogram(strengths)
    if not len(bins):
        return 0.0
    thresholds = np.concatenate(
        [
            bins[:1],
            (bins[:-1] + STRENGTH_STEP + bins[1:]) / 2,
            bins[-1:] + STRENGTH_STEP,
        ]
    )
    return float(
        thresholds[
            np.abs(
                np.concatenate([[0], counts.cumsum()]) - quantile * counts.sum()
            ).argmin()
        ]
    )


def fit_quality_ranker(
    doc_features: DataFrame,
    labels: DataFrame,
    drop_fraction: float | None = None,
    max_per_label: int = MAX_PER_LABEL,
) -> Ranker:
    """Fit the weights and threshold used by ``score_quality``."""
    weights = fit_ranker(
        doc_features,
        build_preference_pairs(labels, max_per_label),
        PAIRS_PER_DOCUMENT * max_per_label,
    )
    with Scratch(doc_features.sparkSession) as scratch:
        strengths = scratch.store(
            doc_features.select("doc_id", strength(weights).alias("strength"))
        )
        quantile = (
            estimate_low_quality_fraction(strengths, labels)
            if drop_fraction is None
            else drop_fraction
        )
        return Ranker(weights, strength_quantile(strengths, quantile))


def apply_ranker(doc_features: DataFrame, ranker: Ranker) -> DataFrame:
    """Return the ``score_quality`` columns using a fitted ranker, possibly from another corpus. No labels are needed."""
    strengths = doc_features.select(
        "doc_id", strength(ranker.weights).alias("strength")
    )
    scored = strengths.withColumn(
        "score", 1 / (1 + F.exp(ranker.threshold - F.col("strength")))
    )
    return scored.selectExpr(
        "doc_id", "score", "int(score >= 0.5) AS predicted", "strength"
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_fraction: float | None = None,
    max_per_label: int = MAX_PER_LABEL,
) -> DataFrame:
    """Train on ``quality`` in ``labels`` and return ``doc_id``, ``score``, ``predicted`` and ``strength`` for each row.

    The score is the probability of being preferred to a document at the ``drop_fraction`` quantile of the corpus, which
    defaults to ``estimate_low_quality_fraction``. ``predicted`` is 1 when the score is at least 0.5. Scores depend only
    on the text, so identical texts get the same score and prediction. Null texts are treated as empty, and long texts
    are not truncated. Every score is 0.5 unless both labels occur. Labels are deduplicated, and a document with both
    labels belongs to both classes. Empty input gives empty output, and no other columns are read.

    The weights are fitted on at most ``max_per_label`` documents of each label. The threshold comes from all documents.
    """
    doc_features = describe(docs)
    return apply_ranker(
        doc_features,
        fit_quality_ranker(doc_features, labels, drop_fraction, max_per_label),
    )


def _histogram(strengths: DataFrame, *group_cols: str) -> np.ndarray:
    """Collect arrays of lower strength bin edges, ``group_cols`` values and row counts. Bounded features limit the size."""
    bin_counts = strengths.groupBy(
        F.floor(F.col("strength") / STRENGTH_STEP) * STRENGTH_STEP, *group_cols
    ).count()
    return (
        np.array(sorted(bin_counts.collect()), float).reshape(-1, len(group_cols) + 2).T
    )
