"""Scores texts with an n-gram language model that is trained on a full corpus and need not fit on one machine.

The model uses interpolated absolute discounting (Ney, Essen and Kneser, 1994) with an add-one unigram base and no
pruning. Its trie is range-partitioned by sorted window, so a very frequent context simply spans more shards. Each
shard is a file that tasks memory-map. A bundle of texts sends each distinct window to its shard once, for counting or
lookup, and a lookup returns the quantised probabilities along that path of the trie.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.llm import vocabulary
from riskfusion.llm.batches import (
    STEP_SETTINGS,
    iter_bundles,
    configure_worker_memory,
    iter_rows,
)
from riskfusion.llm.ngram_training import write_trie
from riskfusion.llm.ngram_trie import ABSENT_CODE, Trie, group, dequantise
from riskfusion.llm.ngram_windows import END, TOKEN_FIELDS, Tokens, iter_shard_slices
from riskfusion.llm.packing import pack, unpack
from riskfusion.llm.saved import load_model_metadata, save_model_metadata
from riskfusion.session import overridden
from riskfusion.shared_files import SharedFiles
from riskfusion.storage import Scratch, get_shared_files, store, write_table

MODEL_KIND = "n-gram model"
WINDOWS_PER_BATCH = 1 << 15
REQUEST_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class NgramConfig:
    """N-gram order, bytes of text per bundle and tokens per shard. Only ``order`` affects scores."""

    order: int = 3
    bundle_bytes: int = vocabulary.BUNDLE_BYTES
    shard_tokens: int = 1_500_000

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError("order must be at least 2")


class CorpusStats(NamedTuple):
    """Counts of training texts, tokens and distinct tokens. The end-of-text marker counts as a token."""

    n_texts: int
    n_tokens: int
    n_types: int


@dataclass(frozen=True)
class NgramModel:
    """A stored model. Shard i + 1 of its trie starts at the window in column i of ``splitters``."""

    dictionary: vocabulary.Dictionary
    shards: SharedFiles
    splitters: np.ndarray
    totals: CorpusStats

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NgramModel":
        """Load the model from ``model_dir``. Raises FileNotFoundError if it is missing or incomplete."""
        metadata = load_model_metadata(spark, model_dir, MODEL_KIND)
        parts_dir = f"{model_dir}/{metadata['parts']}"
        return cls(
            vocabulary.Dictionary(
                spark.read.parquet(f"{parts_dir}/dictionary"), metadata["n_slots"]
            ),
            get_shared_files(spark, f"{parts_dir}/trie"),
            np.array(metadata["splitters"], int),
            CorpusStats(**metadata["totals"]),
        )


def fit_model(
    docs: DataFrame, model_dir: str, settings: NgramConfig = NgramConfig()
) -> NgramModel:
    """Train a model on the full text of every row, including duplicates, and save it to ``model_dir``.

    An existing model stays usable until the new one is complete, and its files are not deleted.
    """
    with overridden(docs.sparkSession, STEP_SETTINGS), Scratch(
        docs.sparkSession
    ) as scratch:
        return _fit(docs, [F.lit(0)], True, model_dir, settings, scratch)[0]


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    bundle_bytes: int = vocabulary.BUNDLE_BYTES,
) -> DataFrame:
    """Return each row's ``keep_cols`` and the likelihood scores of its text.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end-of-text token appended. ``n_known`` counts
    how many of the ``n_tokens`` occur among the model's ``train_tokens``. ``score`` is the text's log10 probability,
    ``base_score`` is the same under the add-one unigram distribution alone, and ``perplexity`` is per token. All
    out-of-vocabulary words map to a single unseen token.

    A null or empty text has only the end-of-text token, long texts are scored in full, and identical texts get
    identical scores. A model trained on no data scores every text 0. Empty input gives empty output, and no other
    columns are read.
    """
    spark = docs.sparkSession
    with overridden(spark, STEP_SETTINGS), Scratch(spark) as scratch:
        with Scratch(spark) as staging:
            bundles = staging.store(
                vocabulary.bundle_texts(
                    docs, keep_cols, lower=True, bundle_bytes=bundle_bytes
                )
            )
            encoded = scratch.store(_encode(bundles, model.dictionary))
        return _score(encoded, model, scratch)


def fit_and_score(
    docs: DataFrame,
    train_filter: Column,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    model_dir: str | None = None,
    settings: NgramConfig = NgramConfig(),
) -> DataFrame:
    """Train on the rows matching ``train_filter``, then score all rows as ``score_texts`` does, reading the texts once.

    The model is only kept if ``model_dir`` is given.
    """
    with overridden(docs.sparkSession, STEP_SETTINGS), Scratch(
        docs.sparkSession
    ) as scratch:
        model, encoded = _fit(
            docs,
            keep_cols,
            train_filter,
            model_dir or scratch.new_path(),
            settings,
            scratch,
        )
        return _score(encoded, model, scratch)


def _fit(
    docs: DataFrame,
    keep_cols: Sequence[Column | str],
    train_filter: Column | bool,
    model_dir: str,
    settings: NgramConfig,
    scratch: Scratch,
) -> tuple[NgramModel, DataFrame]:
    """Train and save a model, and return it with the encoded bundles of all rows."""
    spark = docs.sparkSession
    subdir = f"parts-{uuid.uuid4().hex}"
    with Scratch(spark) as staging:
        bundles = staging.store(
            vocabulary.bundle_texts(
                docs, keep_cols, True, train_filter, settings.bundle_bytes
            )
        )
        dictionary = vocabulary.build_dictionary(
            bundles, partial(write_table, path=f"{model_dir}/{subdir}/dictionary")
        )
        encoded = scratch.store(_encode(bundles, dictionary))
    n_texts = (
        encoded.select(F.explode("counted").alias("counted")).filter("counted").count()
    )
    counts = dictionary.slots.select(F.explode("counts").alias("count"))
    n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).fillna(0).first()
    stats = CorpusStats(n_texts, n_words + n_texts, n_distinct + (n_texts > 0))
    files = get_shared_files(spark, f"{model_dir}/{subdir}/trie")
    splitters = write_trie(
        encoded, files, stats.n_tokens, settings.order, settings.shard_tokens
    )
    layout = {
        "parts": subdir,
        "n_slots": dictionary.n_slots,
        "splitters": splitters.tolist(),
    }
    save_model_metadata(spark, model_dir, MODEL_KIND, totals=stats._asdict(), **layout)
    return NgramModel(dictionary, files, splitters, stats), encoded


def _encode(bundles: DataFrame, dictionary: vocabulary.Dictionary) -> DataFrame:
    return vocabulary.map_encoded(
        bundles, dictionary, lambda bundle: Tokens.of(bundle).packed(), TOKEN_FIELDS
    )


def _score(encoded: DataFrame, model: NgramModel, scratch: Scratch) -> DataFrame:
    order, stats = len(model.splitters), model.totals

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        configure_worker_memory()
        tokens = Tokens.unpacked(
            {name: bundle[name][0].as_py() for name in Tokens._fields}
        )
        codes = [
            unpack(packed.as_py()).reshape(order - 1, 2, -1)
            for packed in responses.sort_by("shard")["codes"]
        ]
        scores = _compute_text_scores(
            tokens, np.concatenate(codes, axis=2, dtype=np.int16), stats
        )
        return pa.table({"row": bundle["rows"][0].values, **scores})

    responses = scratch.store(_build_shard_lookups(encoded, model))
    row_ddl = encoded.select(F.col("rows")[0].alias("row")).schema.toNullable().toDDL()
    schema = f"{row_ddl}, n_tokens long, n_known long, base_score double, score double"
    return store(
        vocabulary.cogroup_bundles(
            encoded.drop("counted"), responses, score_bundle, schema
        )
    ).selectExpr(
        "row.*",
        "n_tokens",
        "n_known",
        f"{stats.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _build_shard_lookups(encoded: DataFrame, model: NgramModel) -> DataFrame:
    """Look up the ``codes`` of each bundle's distinct windows, returning one row per ``bundle`` and ``shard``."""
    sc, (order, n_splitters), files = (
        encoded.sparkSession.sparkContext,
        model.splitters.shape,
        model.shards,
    )
    splitters = sc.broadcast(model.splitters)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_worker_memory()
        for row in iter_rows(batches):
            windows = Tokens.unpacked(row).distinct_windows(order)[0]
            slices = iter_shard_slices(windows, splitters.value)
            yield _parcels(
                "windows",
                [
                    (row["bundle"], shard, pack(windows[:, span]))
                    for shard, span in slices
                ],
            )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_requests in groupby(iter_rows(batches), itemgetter("shard")):
            with files.open(f"{shard}.arrow") as file:
                trie = Trie(file)
                for chunk in iter_bundles(
                    shard_requests, "windows", REQUEST_BYTES_PER_BATCH
                ):
                    results = _look_up_window_codes(
                        trie,
                        [unpack(row["windows"]).reshape(order, -1) for row in chunk],
                    )
                    yield _parcels(
                        "codes",
                        [
                            (row["bundle"], shard, pack(codes))
                            for row, codes in zip(chunk, results)
                        ],
                    )

    requests = encoded.drop("rows", "counted").mapInArrow(
        build_requests, "bundle long, shard long, windows binary"
    )
    # Any task can open any shard, so Spark is free to split a skewed shard's requests across tasks.
    rebalanced = requests.hint(
        "rebalance", 2 * (n_splitters + 1), "shard"
    ).sortWithinPartitions("shard")
    return rebalanced.mapInArrow(
        process_requests, "bundle long, shard long, codes binary"
    )


def _parcels(payload_col: str, rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, zip(*rows))), ["bundle", "shard", payload_col]
    )


def _look_up_window_codes(trie: Trie, requests: list[np.ndarray]) -> list[np.ndarray]:
    """Return the codes for each request's windows. Lookups run in cache-sized batches regardless of request size."""
    windows = np.concatenate(requests, axis=1)
    batches = np.array_split(
        windows, math.ceil(windows.shape[1] / WINDOWS_PER_BATCH), axis=1
    )
    end_offsets = np.cumsum([request.shape[1] for request in requests])
    return np.split(
        np.concatenate(list(map(trie.look_up, batches)), axis=2),
        end_offsets[:-1],
        axis=2,
    )


def _compute_text_scores(
    tokens: Tokens, codes: np.ndarray, stats: CorpusStats
) -> dict[str, np.ndarray]:
    """Interpolate token probabilities from the distinct windows' ``codes`` and sum the log probabilities per text."""
    group_ids = group(tokens.windows(len(codes) + 1))[1]
    starts = np.cumsum(tokens.lengths) - tokens.lengths
    counts = np.where(tokens.terms == END, stats.n_texts, tokens.counts.astype(int))
    probs = ((counts + 1) / (stats.n_tokens + stats.n_types + 1)).take(tokens.codes)
    base_score = np.add.reduceat(np.log10(probs), starts)
    codes_per_token = np.ascontiguousarray(codes.transpose(2, 0, 1)).take(
        group_ids, axis=0
    )
    for lag, (weights, shares) in enumerate(codes_per_token.transpose(1, 2, 0)):
        # Longer contexts come from an earlier token's window. Mask them so they do not leak into the next text.
        for offset in range(lag):
            tail_indices = (starts + tokens.lengths - 1 - offset)[
                tokens.lengths > offset
            ]
            weights[tail_indices] = shares[tail_indices] = ABSENT_CODE
        shifted_probs = probs[lag:]
        shifted_probs *= dequantise(weights[: len(shifted_probs)], absent=1.0)
        shifted_probs += dequantise(shares[: len(shifted_probs)], absent=0.0)
    return {
        "n_tokens": tokens.lengths.astype(int),
        "n_known": np.add.reduceat((counts > 0).take(tokens.codes), starts, dtype=int),
        "base_score": base_score,
        "score": np.add.reduceat(np.log10(probs, out=probs), starts),
    }
