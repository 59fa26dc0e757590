"""Counts the n-grams of encoded texts in range-partitioned shards, smooths them and writes each shard's trie.

A context may span several shards. Such a context is always a prefix of a splitter, so it is the first or last node of
its level in each of them. Only these boundary nodes (``edges``) need cross-shard totals, which come from a small
aggregation.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskfusion.llm.batches import iter_bundles, configure_worker_memory, iter_rows
from riskfusion.llm.ngram_trie import build_trie_levels, encode_trie, group
from riskfusion.llm.ngram_windows import END, Tokens, iter_shard_slices
from riskfusion.llm.packing import pack, unpack
from riskfusion.operators.lookup import Lookup
from riskfusion.operators.ranking import add_row_numbers
from riskfusion.shared_files import SharedFiles
from riskfusion.storage import Scratch

SAMPLES_PER_SHARD = 64
# Splitters are broadcast to every task; this caps them at 8 MB per window position. Past the cap, shards grow instead.
MAX_SHARDS = 1 << 20
MERGE_BYTES = 8 << 20
EDGE_BYTES = 128

_SHARD_COUNTS_SCHEMA = """shard long, windows binary, counts binary,
              edges array<struct<gram array<long>, count long, n_successors long>>,
              rare array<struct<length int, n_once long, n_twice long>>"""


def write_trie(
    encoded: DataFrame, files: SharedFiles, n_tokens: int, order: int, shard_tokens: int
) -> np.ndarray:
    """Write the trie shards for the training texts, which total ``n_tokens``, and return the shard splitters."""
    spark = encoded.sparkSession
    texts = encoded.drop("rows")
    n_shards = min(
        max(math.ceil(n_tokens / shard_tokens), spark.sparkContext.defaultParallelism),
        MAX_SHARDS,
    )
    with Scratch(spark) as scratch:
        splitters = _select_splitters(
            scratch.store(
                _sample(texts, order, n_shards * SAMPLES_PER_SHARD / max(n_tokens, 1))
            )
        )
        splitters = np.array(splitters, int).reshape(-1, order).T
        shard_counts = scratch.store(
            _count_windows_by_shard(texts, spark.sparkContext.broadcast(splitters))
        )
        boundary_nodes = shard_counts.select("shard", F.inline("edges"))
        sum_exprs = (F.sum(name).alias(name) for name in ("count", "n_successors"))
        totals = scratch.store(boundary_nodes.groupBy("gram").agg(*sum_exprs))
        by_shard = (
            boundary_nodes.select(F.col("shard").alias("key"), "gram")
            .join(totals, "gram")
            .groupBy("key")
        )
        shard_totals = scratch.store(
            by_shard.agg(F.collect_list(F.struct(*totals.columns)).alias("value"))
        )
        joined = Lookup(shard_totals, EDGE_BYTES * F.size("value")).attach(
            shard_counts, F.col("shard"), "edges", None
        )
        _write_shards(joined, files, _estimate_discounts(shard_counts, totals, order))
    return splitters


def _sample(texts: DataFrame, order: int, fraction: float) -> DataFrame:
    """Return a deterministic sample of approximately ``fraction`` of the training windows."""

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            tokens = Tokens.unpacked(row).only(row["counted"])
            rng = np.random.default_rng(row["bundle"])
            positions = rng.random(
                rng.binomial(len(tokens.codes), min(fraction, 1))
            ) * len(tokens.codes)
            sampled = tokens.terms[tokens.windows(order)[:, positions.astype(int)]]
            yield pa.record_batch(
                {"window": pa.array(sampled.T.tolist(), pa.list_(pa.int64()))}
            )

    return texts.mapInArrow(sample_windows, "window array<long>").withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _select_splitters(sample: DataFrame) -> list[list[int]]:
    """Select evenly spaced windows from the sample. Sorting is distributed, so only these reach the driver."""
    quantiles = add_row_numbers(sample, [], ["window", "serial"]).where(
        f"row_no % {SAMPLES_PER_SHARD} = 0"
    )
    return sorted(
        window for (window,) in quantiles.select("window").distinct().collect()
    )


def _count_windows_by_shard(texts: DataFrame, splitters: Broadcast) -> DataFrame:
    """Return each shard's sorted ``windows``, their ``counts``, its ``edges`` and its ``rare`` interior node counts."""
    (order, n_splitters), schema = splitters.value.shape, to_arrow_schema(
        StructType.fromDDL(_SHARD_COUNTS_SCHEMA)
    )

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_worker_memory()
        for row in filter(lambda row: any(row["counted"]), iter_rows(batches)):
            windows, counts = (
                Tokens.unpacked(row).only(row["counted"]).distinct_windows(order)
            )
            slices = dict(iter_shard_slices(windows, splitters.value))
            columns = (
                [pack(values[..., span]) for span in slices.values()]
                for values in (windows, counts)
            )
            yield pa.record_batch(
                [list(slices), *columns], ["shard", "windows", "counts"]
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Include the next shard's first window with count 0, so a context exists in every shard queried for it.
        shard = key[0].as_py()
        upper_bound = splitters.value[:, shard : shard + 1]
        windows, counts = _merged(upper_bound, iter_rows(batches))
        packed = {"shard": shard, "windows": pack(windows), "counts": pack(counts)}
        yield pa.RecordBatch.from_pylist(
            [packed | _summarize_shard(windows, counts, upper_bound.size > 0)], schema
        )

    empty_payload = F.lit(pack(np.empty(0, int)))
    all_shards = texts.sparkSession.range(n_splitters + 1, numPartitions=1).select(
        "id", empty_payload, empty_payload
    )
    partial_counts = texts.mapInArrow(
        count_windows, "shard long, windows binary, counts binary"
    ).union(all_shards)
    by_shard = partial_counts.withColumn(
        "shard", F.col("shard").cast("int")
    ).repartitionById(n_splitters + 1, "shard")
    return by_shard.groupBy("shard").applyInArrow(merge_counts, _SHARD_COUNTS_SCHEMA)


def _merged(
    windows: np.ndarray, partial_counts: Iterable[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts in chunks, so that a window present in every bundle uses no more memory than any other."""
    configure_worker_memory()
    counts = np.zeros(windows.shape[1], int)
    for chunk in iter_bundles(partial_counts, "windows", MERGE_BYTES):
        windows = np.hstack(
            [
                windows,
                *(unpack(row["windows"]).reshape(len(windows), -1) for row in chunk),
            ]
        )
        counts = np.concatenate([counts, *(unpack(row["counts"]) for row in chunk)])
        unique_indices, group_ids = group(windows)
        windows, counts = windows.take(unique_indices, axis=1), np.bincount(
            group_ids, counts
        ).astype(int)
    return windows, counts


def _summarize_shard(
    windows: np.ndarray, counts: np.ndarray, has_upper_bound: bool
) -> dict[str, list]:
    """Return boundary node and rare n-gram counts. Successors on the upper bound's path count in the next shard."""
    boundaries, rare_counts = [], []
    for length, level in enumerate(
        build_trie_levels(windows, counts) if len(counts) else [], 1
    ):
        level.n_successors[-1] -= has_upper_bound and length < len(windows)
        for node in {0, len(level.first) - 1}:
            boundaries.append(
                (
                    windows[:length, level.first[node]].tolist(),
                    level.count[node],
                    level.n_successors[node],
                )
            )
        unpadded = level.count[1:-1][
            windows[max(length - 2, 0), level.first[1:-1]] != END
        ]
        rare_counts.append(
            (length, np.count_nonzero(unpadded == 1), np.count_nonzero(unpadded == 2))
        )
    return {"edges": boundaries, "rare": rare_counts}


def _estimate_discounts(
    shard_counts: DataFrame, boundary_totals: DataFrame, order: int
) -> list[float]:
    """Estimate a leave-one-out discount in (0, 1) for each length from 2, using the n-grams seen once and twice."""
    unpadded = boundary_totals.where(f"try_element_at(gram, -2) != {END}")
    boundary_rare = unpadded.selectExpr(
        "size(gram)", "bigint(count = 1)", "bigint(count = 2)"
    )
    rare_counts = (
        shard_counts.select(F.inline("rare"))
        .union(boundary_rare)
        .groupBy("length")
        .sum("n_once", "n_twice")
    )
    estimates = {
        length: (n_once + 1) / (n_once + 2 * n_twice + 2)
        for length, n_once, n_twice in rare_counts.collect()
    }
    return [estimates.get(length, 0.5) for length in range(2, order + 1)]


def _write_shards(
    shard_counts: DataFrame, files: SharedFiles, discounts: list[float]
) -> None:
    """Write each shard's trie. The ``edges`` column must already hold the totals across all shards."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_worker_memory()
        for row in iter_rows(batches):
            windows = unpack(row["windows"]).reshape(len(discounts) + 1, -1)
            levels = build_trie_levels(windows, unpack(row["counts"]).astype(int))
            for ngram, count, n_successors in map(dict.values, row["edges"] or []):
                level = levels[len(ngram) - 1]
                node = 0 if ngram == windows[: len(ngram), 0].tolist() else -1
                level.count[node], level.n_successors[node] = count, n_successors
            files.write(
                f"{row['shard']}.arrow", encode_trie(windows, levels, discounts)
            )
            yield pa.record_batch({"shard": [row["shard"]]})

    shard_counts.mapInArrow(write_partition, "shard long").write.format("noop").mode(
        "overwrite"
    ).save()
