"""Sample documents that resemble a target corpus by importance resampling on hashed n-grams (Xie et al., 2023)."""

import json
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from riskfusion.llm.batches import apply_text_kernel
from riskfusion.llm.frames import select_rows_by_key, row_key
from riskfusion.llm.saved import has_model, load_or_fit
from riskfusion.operators.ranking import add_row_numbers
from riskfusion.storage import Scratch, store

# Word separators in lower-cased text: all ASCII characters except digits and lower-case letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# Log weights and noise are fixed-point integers (thousandths of a natural log), so sums are exact in any order.
FIXED_POINT_SCALE = 1000
# The pre-tokeniser uses about 100 times the input size in memory, so long texts are processed in chunks.
CHUNK_BYTES = 1 << 15
# Histograms are collected to the driver and log ratios are sent to every task. This caps them at a few megabytes.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class FeatureConfig:
    """Features are space-joined n-grams of ``min_words`` to ``max_words`` words, CRC-32 hashed into ``n_buckets``."""

    min_words: int = 1
    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_words <= self.max_words and 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"features need 1 <= min_words <= max_words, and 1 to {MAX_BUCKETS} buckets"
            )

    def of_text(self) -> Column:
        """Return a struct of each row's ``n_words``, ``n_features`` and sparse histogram (``buckets``, ``counts``)."""

        def make_kernel() -> Callable[[bytes], tuple]:
            splitter = Split(
                Regex(f"[^{SEPARATORS}]+"), behavior="removed", invert=True
            )
            return lambda text: self._histogram(
                text.decode(errors="replace").encode().lower(), splitter
            )

        return apply_text_kernel(
            make_kernel,
            "n_words long, n_features long, buckets array<int>, counts array<long>",
        )

    def _histogram(self, text: bytes, splitter: Split) -> tuple:
        n_words = 0
        overlap = []
        hashes = [np.empty(0, np.uint32)]
        for chunk, offsets in _word_offsets(text, splitter):
            words = overlap + [chunk[start:end] for start, end in offsets]
            for length in range(self.min_words, self.max_words + 1):
                first = max(len(overlap) - length + 1, 0)
                ngrams = zip(*(words[first + shift :] for shift in range(length)))
                hashes.append(
                    np.fromiter(map(crc32, map(b" ".join, ngrams)), np.uint32)
                )
            n_words = n_words + len(offsets)
            overlap = words[-self.max_words :]
        buckets, counts = np.unique(
            np.concatenate(hashes) % self.n_buckets, return_counts=True
        )
        return n_words, counts.sum(), buckets.astype(np.int32), counts


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def noise(self, doc_id: Column) -> Column:
        """Derive Gumbel noise from the seed and id. Taking the top-k noisy weights samples without replacement."""
        digest = F.sha2(
            F.concat_ws(":", F.lit(str(self.seed)), doc_id.cast("string")), 256
        )
        uniform = (
            F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5
        ) / 2.0**32
        return F.floor(-FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame | None,
    features: FeatureConfig = FeatureConfig(),
    sampling: SamplingConfig = SamplingConfig(),
    model_dir: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words``.

    Each bucket gets the log ratio of its add-one smoothed frequencies in ``target`` and ``docs``, multiplied by
    ``FIXED_POINT_SCALE`` and rounded down. The weight sums the log ratios of a text's features, and the score adds the
    sampling noise. Sampled rows are ranked from 1 by descending score and then by id; other rows have a null rank.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lower-cased. Null or empty texts have
    no features and weight 0, and long texts are not truncated. Duplicate rows are counted separately and get
    consecutive ranks. Rows with a null id share the same noise and sort last in ties. An empty target is uniform over
    the buckets, empty input returns no rows, and no other columns are read.

    If ``model_dir`` is given, the log ratios are saved there. If it already holds a model, that model is used and
    ``target`` may be None, so later batches of a crawl are weighted on the same scale.
    """
    ranked = _rank_documents(docs, target, features, sampling, model_dir)
    return ranked.select(
        "key.doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def resample(
    docs: DataFrame,
    target: DataFrame | None,
    features: FeatureConfig = FeatureConfig(),
    sampling: SamplingConfig = SamplingConfig(),
    model_dir: str | None = None,
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, adding or overwriting ``weight``, ``score`` and ``rank``."""
    sampled = _rank_documents(docs, target, features, sampling, model_dir).filter(
        "rank IS NOT NULL"
    )
    return select_rows_by_key(
        docs, row_key(), sampled.select("key", "weight", "score", "rank")
    )


def compute_bucket_log_ratios(
    target_counts: np.ndarray, source_counts: np.ndarray
) -> list[int]:
    """Compute each bucket's fixed-point log ratio of target to source frequency, with add-one smoothing."""
    target_size, source_size = (
        float(counts.sum() + len(counts)) for counts in (target_counts, source_counts)
    )
    ratios = (target_counts + 1.0) * source_size / ((source_counts + 1.0) * target_size)
    return [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]


def _rank_documents(
    docs: DataFrame,
    target: DataFrame | None,
    features: FeatureConfig,
    sampling: SamplingConfig,
    model_dir: str | None,
) -> DataFrame:
    """Score and rank documents, tokenising once and reusing the stored histograms for corpus totals and row weights."""
    if target is None and not has_model(docs.sparkSession, model_dir):
        raise ValueError("resampling needs a target, or a folder with saved gains")
    with Scratch(docs.sparkSession) as scratch:
        histograms = docs.select(
            row_key().alias("key"), features.of_text().alias("own")
        ).select("key", "own.*")
        source = scratch.store(
            histograms.withColumn("serial", F.monotonically_increasing_id())
        )
        log_ratios = F.from_json(
            F.lit(
                json.dumps(_load_or_fit_log_ratios(source, target, features, model_dir))
            ),
            "array<long>",
        )
        contributions = F.zip_with(
            "buckets", "counts", lambda bucket, count: log_ratios[bucket] * count
        )
        weighted = source.withColumn(
            "weight",
            F.aggregate(contributions, F.lit(0).cast("long"), lambda acc, x: acc + x),
        )
        score = F.col("weight") + sampling.noise(F.col("key.doc_id"))
        eligible = F.col("n_words") >= sampling.min_words
        scored = scratch.store(
            weighted.withColumns({"score": score, "eligible": eligible}).drop(
                "buckets", "counts"
            )
        )
        ranked = add_row_numbers(
            scored, ["eligible"], [F.desc("score"), "key", "serial"], "rank"
        )
        is_sampled = F.expr(
            f"eligible AND rank <= group_size * {sampling.percent:d} div 100"
        )
        return store(ranked.withColumn("rank", F.when(is_sampled, F.col("rank"))))


def _load_or_fit_log_ratios(
    source: DataFrame,
    target: DataFrame | None,
    features: FeatureConfig,
    model_dir: str | None,
) -> list[int]:
    """Load the saved log ratios, or fit them from the ``target`` texts and ``source`` histograms."""

    def fit() -> dict:
        target_histograms = target.select(features.of_text().alias("own")).select(
            "own.*"
        )
        log_ratios = compute_bucket_log_ratios(
            _total(target_histograms, features.n_buckets),
            _total(source, features.n_buckets),
        )
        return {"features": asdict(features), "gains": log_ratios}

    model = load_or_fit(source.sparkSession, model_dir, "importance gains", fit)
    if (model_features := FeatureConfig(**model["features"])) != features:
        raise ValueError(
            f"the gains in {model_dir} are those of {model_features}, not of {features}"
        )
    return model["gains"]


def _total(histograms: DataFrame, n_buckets: int) -> np.ndarray:
    sums = (
        histograms.select(F.inline(F.arrays_zip("buckets", "counts")))
        .groupBy("buckets")
        .sum("counts")
        .toArrow()
    )
    total = np.zeros(n_buckets, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _word_offsets(
    text: bytes, splitter: Split
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Yield consecutive chunks of the text, split at word boundaries, each with the byte offsets of its words."""
    separator = re.compile(f"[{SEPARATORS}]|\\Z".encode())
    start = 0
    while start < len(text):
        chunk = text[start : separator.search(text, start + CHUNK_BYTES).end()]
        splitter.pre_tokenize(pretokenized := PreTokenizedString(chunk.decode()))
        yield chunk, [
            offsets for _, offsets, _ in pretokenized.get_splits(offset_type="byte")
        ]
        start += len(chunk)
