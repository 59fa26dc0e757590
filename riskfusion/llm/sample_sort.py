"""Distributed sample sort of suffixes that computes a rank or a duplicate flag for each suffix.

Suffixes are encoded as rows of byte matrices and batched into parcels, one per text block and sort bucket. Spark
shuffles the parcels to their buckets and the results back to their blocks. A task holds one block or one bucket.
The parcel count grows faster than the text, so parcels are plain slices of one buffer and compression is left to Spark.

Positions are not shuffled. Each block stores the route of every position and uses it to restore the order of the
results. A route is twice the 1-based bucket number, plus one if the suffix goes to the block's own lane (a salted
partition for hot keys). The route is 0 at positions where no suffix starts.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from riskfusion.llm.batches import configure_worker_memory, iter_rows
from riskfusion.llm.packing import pack, unpack
from riskfusion.storage import Scratch

OVERSAMPLING = 32
MAX_BUCKETS = 50_000
MAX_WAVES = 3
BUCKETS_PER_WAVE = 32
COMMON_LANE = -1

# SHIFT[i % 3, j % 3] is the smallest shift such that neither i + shift nor j + shift is divisible by 3.
SHIFT = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]], np.uint8)


class RecordLayout(NamedTuple):
    """Byte layout of a suffix record: first two symbols, first two available ranks, a tail, and the position mod 3.

    Two records are compared by the symbols before their shift, then the rank at the shift, then the tail. For
    tail-only records, ``symbol_bytes`` and ``rank_bytes`` are both 0.
    """

    symbol_bytes: int
    rank_bytes: int
    tail_bytes: int

    @property
    def width(self) -> int:
        return 2 * self.symbol_bytes + 2 * self.rank_bytes + self.tail_bytes + 1

    def keys(self, records: np.ndarray, rows: np.ndarray, shift: int) -> np.ndarray:
        """Build sort keys of at least 8 bytes for the given ``rows``, which must have a rank at ``shift``."""
        sizes = [shift * self.symbol_bytes, self.rank_bytes, self.tail_bytes]
        first_rank_offset = 2 * self.symbol_bytes
        second_rank_offset = 2 * self.symbol_bytes + self.rank_bytes
        fields = {
            "names": ["head", "rank", "tail"],
            "formats": [f"V{size}" for size in sizes],
        }
        keys = np.zeros(len(rows), fields | {"itemsize": max(sum(sizes), 8)})
        selected = records.take(rows, axis=0)

        def view_with_rank_at(offset: int) -> np.ndarray:
            offsets = [0, offset, self.width - 1 - self.tail_bytes]
            return selected.view(
                fields | {"offsets": offsets, "itemsize": self.width}
            ).ravel()

        keys[:] = view_with_rank_at(second_rank_offset if shift else first_rank_offset)
        if shift == 1 and self.rank_bytes:
            # For an unsampled suffix, the rank at shift 1 is its first rank.
            np.copyto(
                keys["rank"],
                view_with_rank_at(first_rank_offset)["rank"],
                where=selected[:, -1] == 0,
            )
        return keys.view(f"S{keys.itemsize}")

    def count_not_above(
        self, sorted_records: np.ndarray, records: np.ndarray
    ) -> np.ndarray:
        """For each of ``records``, count the ``sorted_records`` that are less than or equal to it."""
        counts = np.zeros(len(records), np.int64)
        for residue, shifts in enumerate(SHIFT):
            idx = np.flatnonzero(records[:, -1] == residue)
            for shift in set(shifts.tolist()):
                if len(idx) and len(
                    others := np.flatnonzero(
                        shifts.take(sorted_records[:, -1]) == shift
                    )
                ):
                    counts[idx] += _searchsorted_right(
                        self.keys(sorted_records, others, shift),
                        self.keys(records, idx, shift),
                    )
        return counts

    def order(self, records: np.ndarray) -> np.ndarray:
        """Return the indices that sort ``records``, sorting sampled and unsampled suffixes separately and merging."""
        sampled = np.flatnonzero(records[:, -1] != 0)
        unsampled = np.flatnonzero(records[:, -1] == 0)
        sampled = sampled[_argsort(self.keys(records, sampled, 0))]
        if not len(unsampled):
            return sampled
        unsampled = unsampled[_argsort(self.keys(records, unsampled, 1))]
        insertion_points = self.count_not_above(
            records.take(sampled, axis=0), records.take(unsampled, axis=0)
        )
        return np.insert(sampled, insertion_points, unsampled)

    def same(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of records has equal sort keys. Most differ in the last byte, checked first."""
        equal = left[:, -2] == right[:, -2]
        candidates = np.flatnonzero(equal)
        shifts = SHIFT[left[candidates, -1], right[candidates, -1]]
        for shift in range(3):
            pairs = candidates[shifts == shift]
            equal[pairs] = self.keys(left, pairs, shift) == self.keys(
                right, pairs, shift
            )
        return equal


class Suffixes(Protocol):
    """The start positions and records of the suffixes in one block."""

    positions: np.ndarray

    def records(self, positions: np.ndarray) -> np.ndarray: ...


class SuffixRanks(NamedTuple):
    """A ``width``-byte integer per suffix: its bucket's base offset plus a bucket-local result of ``reply_type``."""

    routes: DataFrame
    replies: DataFrame
    reply_type: type
    bases: np.ndarray
    width: int

    def attach(self, blocks: DataFrame) -> DataFrame:
        """Add ``answers``, indexed by position, to each ``block``. One cogroup both shuffles and joins the results."""
        reply_type = self.reply_type
        bases = self.bases
        width = self.width

        def merge_results(block: pa.Table, results: pa.Table) -> pa.Table:
            configure_worker_memory()
            routes = _unpack_routes(block["routes"][0].as_py())
            results = results.sort_by("route")
            positions = np.argsort(routes, kind="stable")[-np.count_nonzero(routes) :]
            values = bases.take(routes.take(positions) // 2) + _concat_binary_values(
                results["answers"]
            ).view(reply_type)
            narrowed = (
                values.astype(">u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, -width:]
                .view(f"V{width}")[:, 0]
            )
            output = np.zeros(len(routes), narrowed.dtype)
            output[positions] = narrowed
            return block.drop_columns("routes").append_column(
                "answers", pa.array([output.tobytes()])
            )

        cogrouped = (
            blocks.join(self.routes, "block")
            .groupBy("block")
            .cogroup(self.replies.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            merge_results, _with_binary_field(blocks.schema, "answers")
        )


class SampleSort:
    """Sorts the roughly ``size`` suffixes that ``read_suffixes`` extracts from the materialized table ``blocks``.

    Only ``OVERSAMPLING`` records per bucket are collected to the driver, to choose the splitters. Each bucket holds
    about ``bucket_rows`` suffixes, or more once ``MAX_BUCKETS`` is reached. The blocks are rewritten to ``scratch``
    with their routes, so the input table can be dropped.
    """

    def __init__(
        self,
        blocks: DataFrame,
        read_suffixes: Callable[[dict], Suffixes],
        layout: RecordLayout,
        size: int,
        bucket_rows: int,
        scratch: Scratch,
    ) -> None:
        self._read, self._layout = read_suffixes, layout
        n_planned = min(size // bucket_rows + 1, MAX_BUCKETS)
        sample = (
            self._sample(blocks, OVERSAMPLING * n_planned / size)
            if n_planned > 1
            else _to_byte_matrix([], layout.width)
        )
        splitters = sample[OVERSAMPLING::OVERSAMPLING]
        self._n_buckets = len(splitters) + 1
        self._routed = scratch.store(self._with_routes(blocks, splitters))
        # Sort ranges of buckets in sequential waves to limit the shuffle data on disk.
        n_waves = min(n_planned // BUCKETS_PER_WAVE + 1, MAX_WAVES)
        self._wave_edges = [
            2 * (self._n_buckets * wave // n_waves + 1) for wave in range(n_waves + 1)
        ]

    def names(self, scratch: Scratch) -> SuffixRanks:
        """Compute the zero-based dense rank of each suffix. Collects one count per bucket to the driver."""

        def dense_rank(
            order: np.ndarray, is_group_start: np.ndarray, _lane: int
        ) -> np.ndarray:
            ranks = np.empty(len(order), np.uint32)
            ranks[order] = np.cumsum(is_group_start) - 1
            return ranks

        routes, results = self._exchange(dense_rank, scratch)
        counts = np.zeros(self._n_buckets + 1, np.int64)
        for route, n_distinct in (
            results.filter("route % 2 = 0")
            .groupBy("route")
            .max("n_different")
            .collect()
        ):
            counts[route // 2] = n_distinct
        width = max(-(-int(counts.sum()).bit_length() // 8), 1)
        return SuffixRanks(
            routes,
            results.drop("n_different"),
            np.uint32,
            np.cumsum(counts) - counts,
            width,
        )

    def repeats(self, scratch: Scratch) -> SuffixRanks:
        """Flag each suffix with 1 if an equal suffix occurs in an earlier block or earlier in the same block."""

        def flag_duplicates(
            order: np.ndarray, is_group_start: np.ndarray, lane: int
        ) -> np.ndarray:
            flags = np.ones(len(order), np.uint8)
            if lane == COMMON_LANE:
                flags[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = 0
            return flags

        routes, results = self._exchange(flag_duplicates, scratch)
        return SuffixRanks(
            routes,
            results.drop("n_different"),
            np.uint8,
            np.zeros(self._n_buckets + 1, np.int32),
            1,
        )

    def _sample(self, blocks: DataFrame, fraction: float) -> np.ndarray:
        read_suffixes = self._read

        def sample_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            configure_worker_memory()
            for row in iter_rows(batches):
                suffixes = read_suffixes(row)
                rng = np.random.default_rng(row["block"])
                if n_samples := rng.poisson(fraction * len(suffixes.positions)):
                    sampled = suffixes.records(
                        rng.choice(suffixes.positions, n_samples)
                    )
                    yield pa.record_batch({"records": [sampled.tobytes()]})

        parts = blocks.mapInArrow(sample_records, "records binary").collect()
        sample = _to_byte_matrix(
            [part["records"] for part in parts], self._layout.width
        )
        return sample[self._layout.order(sample)]

    def _with_routes(self, blocks: DataFrame, splitters: np.ndarray) -> DataFrame:
        """Add a ``routes`` column, dropping blocks that have no suffixes.

        A hot suffix, frequent enough to fill whole buckets, appears as a repeated splitter and is the minimum of its
        bucket. To avoid skew, each block routes one occurrence to the common lane and the rest to its own lane, where
        they get the same rank.
        """
        read_suffixes, layout = self._read, self._layout
        broadcast_splitters = blocks.sparkSession.sparkContext.broadcast(splitters)

        def assign_routes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            configure_worker_memory()
            bounds = broadcast_splitters.value
            is_hot = np.concatenate(
                [[False, False], layout.same(bounds[:-1], bounds[1:])]
            )
            for batch in batches:
                for index, suffixes in enumerate(
                    map(read_suffixes, iter_rows([batch]))
                ):
                    if not len(positions := suffixes.positions):
                        continue
                    records = suffixes.records(positions)
                    buckets = layout.count_not_above(bounds, records)
                    hot_idx = np.flatnonzero(is_hot.take(buckets))
                    hot_idx = hot_idx[
                        layout.same(records[hot_idx], bounds[buckets[hot_idx] - 1])
                    ]
                    routes = np.zeros(positions[-1] + 1, np.uint32)
                    routes[positions] = 2 * (buckets + 1)
                    routes[
                        positions[
                            np.delete(
                                hot_idx,
                                np.unique(buckets[hot_idx], return_index=True)[1],
                            )
                        ]
                    ] += 1
                    yield batch.slice(index, 1).append_column(
                        "routes", pa.array([pack(routes)])
                    )

        return blocks.mapInArrow(
            assign_routes, _with_binary_field(blocks.schema, "routes")
        )

    def _exchange(
        self, result_fn: Callable[..., np.ndarray], scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Sort every bucket and return the block routes and bucket results, both materialized in ``scratch``."""
        layout = self._layout

        def sort_bucket(parcels: pa.Table) -> pa.Table:
            configure_worker_memory()
            parcels = parcels.sort_by("block")
            records = _concat_binary_values(parcels["records"]).reshape(
                -1, layout.width
            )
            order = layout.order(records)
            sorted_records = records.take(order, axis=0)
            is_group_start = np.concatenate(
                [[True], ~layout.same(sorted_records[:-1], sorted_records[1:])]
            )
            results = result_fn(order, is_group_start, parcels["lane"][0].as_py())
            ends = np.cumsum(
                pc.binary_length(parcels["records"]).to_numpy() // layout.width
            )
            return pa.table(
                {
                    "block": parcels["block"],
                    "route": parcels["route"],
                    "n_different": np.full(
                        len(parcels), np.count_nonzero(is_group_start)
                    ),
                    "answers": _split_to_binary_array(results, ends[:-1]),
                }
            )

        schema = "block long, route long, n_different long, answers binary"
        wave_results = [
            scratch.store(
                self._parcels(*bounds)
                .groupBy("route", "lane")
                .applyInArrow(sort_bucket, schema)
            )
            for bounds in pairwise(self._wave_edges)
        ]
        return scratch.store(self._routed.select("block", "routes")), reduce(
            DataFrame.union, wave_results
        )

    def _parcels(self, low: int, high: int) -> DataFrame:
        """Return one row per block and route in ``[low, high)``, with its records in position order."""
        read_suffixes = self._read

        def partition_by_route(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            configure_worker_memory()
            for row in iter_rows(batches):
                routes = _unpack_routes(row["routes"])
                if not len(
                    positions := np.flatnonzero((low <= routes) & (routes < high))
                ):
                    continue
                routes = routes.take(positions)
                order = np.argsort(routes, kind="stable")
                splits = np.flatnonzero(np.diff(routes[order])) + 1
                unique_routes = routes[order[np.concatenate([[0], splits])]].astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "route": unique_routes,
                        "lane": np.where(unique_routes % 2, row["block"], COMMON_LANE),
                        "block": np.full(len(unique_routes), row["block"]),
                        "records": _split_to_binary_array(
                            read_suffixes(row).records(positions).take(order, axis=0),
                            splits,
                        ),
                    }
                )

        return self._routed.mapInArrow(
            partition_by_route, "route long, lane long, block long, records binary"
        )


def _with_binary_field(schema: StructType, name: str) -> StructType:
    return StructType([*schema, StructField(name, BinaryType())])


def _unpack_routes(packed: bytes) -> np.ndarray:
    """Unpack a block's routes into the narrowest dtype, since NumPy uses radix sort for 16-bit integers."""
    routes = unpack(packed)
    return routes.astype(np.min_scalar_type(routes.max()))


def _key_prefixes(keys: np.ndarray) -> np.ndarray:
    """Return 8-byte key prefixes as integers, which compare much faster than strings and resolve most comparisons."""
    return keys.view(
        {"names": ["word"], "formats": [">u8"], "itemsize": keys.itemsize}
    )["word"].astype(np.uint64)


def _argsort(keys: np.ndarray) -> np.ndarray:
    prefix_order = np.argsort(_key_prefixes(keys))
    return prefix_order[np.argsort(keys.take(prefix_order), kind="stable")]


def _searchsorted_right(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, count the ``sorted_keys`` that are less than or equal to it."""
    sorted_prefixes = _key_prefixes(sorted_keys)
    prefixes = _key_prefixes(keys)
    insertion_points = np.searchsorted(sorted_prefixes, prefixes, side="right")
    ties = np.flatnonzero(sorted_prefixes[insertion_points - 1] == prefixes)
    insertion_points[ties] = np.searchsorted(sorted_keys, keys.take(ties), side="right")
    return insertion_points


def _to_byte_matrix(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)


def _split_to_binary_array(rows: np.ndarray, splits: np.ndarray) -> pa.Array:
    """Split ``rows`` at the indices in ``splits`` into a zero-copy Arrow binary array."""
    offsets = pa.array(
        np.concatenate([[0], splits, [len(rows)]]) * rows[:1].nbytes, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(splits) + 1, [None, offsets.buffers()[1], pa.py_buffer(rows)]
    )


def _concat_binary_values(values: pa.ChunkedArray) -> np.ndarray:
    """Concatenate the binary ``values``, in order, into one byte array."""
    combined = values.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = combined.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]
