"""Distributed fixed-depth suffix sorting with the DC3 difference cover algorithm (Kärkkäinen and Sanders, 2003).

1. Sort the triples at positions not divisible by 3 and replace them with their lexicographic names (ranks).
2. Recursively suffix-sort the string of names to a third of the depth, which ranks the sampled suffixes.
3. Merge in the remaining suffixes: any two suffixes reach sampled positions after at most two symbols.
4. Compare adjacent suffixes in the merged order to check whether their prefixes are equal.

The recursion covers a multiple of 3 symbols, and the remaining symbols up to the depth are stored in each record as a
tail. Suffixes therefore tie exactly when their prefixes of that depth are equal, without relying on hashing.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskfusion.llm.batches import iter_bundles, iter_rows
from riskfusion.llm.sample_sort import SuffixRanks, RecordLayout, SampleSort
from riskfusion.storage import Scratch

# Base case of the recursion: prefixes of up to this many symbols are sorted directly.
MAX_DIRECT_SORT_DEPTH = 10
MIN_NAME_BYTES = 4
# Maximum scale factor for block and bucket sizes, to bound per-task memory.
MAX_GROWTH = 4


class Sizes(NamedTuple):
    """How much data a task holds at a time: bytes per text block and suffixes per sort bucket."""

    block_bytes: int = 1 << 20
    bucket_rows: int = 1 << 18
    grow_beyond_bytes: int = 1 << 29

    def for_text(self, n_bytes: int) -> "Sizes":
        """Scale both sizes with the square root of the input size to keep the data per block-bucket pair constant."""
        growth = min(max(n_bytes / self.grow_beyond_bytes, 1) ** 0.5, MAX_GROWTH)
        return self._replace(
            block_bytes=int(growth * self.block_bytes),
            bucket_rows=int(growth * self.bucket_rows),
        )


class RecursionLevel(NamedTuple):
    """A string of about ``size`` symbols of ``width`` bytes each, after ``n_samplings`` recursion steps.

    ``decode`` converts a block's ``data`` to symbols. A block's ``ends`` remain byte offsets into its original text.
    """

    blocks: DataFrame
    decode: Callable[[bytes], np.ndarray]
    width: int
    size: int
    n_samplings: int = 0


class BlockSuffixes:
    """The suffixes of one block that have at least ``depth`` symbols before the end of their text."""

    def __init__(
        self,
        decode: Callable[[bytes], np.ndarray],
        n_samplings: int,
        layout: RecordLayout,
        depth: int,
        row: dict,
    ) -> None:
        self._symbols = decode(row["data"])
        self._layout = layout
        self._depth = depth
        self._ranks = row.get("answers")
        ends = np.array(row["ends"])
        for _ in range(n_samplings):
            n_triples = -(-ends[-1] // 3)
            ends = np.hstack(
                [(ends - 1) // 3, n_triples, n_triples + (ends - 2) // 3, 2 * n_triples]
            )
        is_valid_start = np.ones(len(self._symbols), bool)
        is_valid_start[(ends[:, None] - np.arange(1, depth)).clip(0)] = False
        self.positions = np.flatnonzero(is_valid_start)

    def records(self, positions: np.ndarray) -> np.ndarray:
        layout = self._layout
        records = np.ones((len(positions), layout.width), np.uint8)

        def write_field(
            start: int,
            n_bytes: int,
            source: np.ndarray,
            indices: np.ndarray = positions,
        ) -> None:
            records[:, start : start + n_bytes].view(f"V{n_bytes}")[:, 0] = (
                _sliding_windows(source, f"V{n_bytes}")[indices]
            )

        tail_start = self._depth - layout.tail_bytes // self._symbols.shape[1]
        write_field(
            layout.width - 1 - layout.tail_bytes,
            layout.tail_bytes,
            self._symbols[tail_start:],
        )
        if layout.rank_bytes:
            ranks = np.empty((-(-len(self._symbols) // 3), 2), f"V{layout.rank_bytes}")
            flat_ranks = np.frombuffer(
                self._ranks.ljust(ranks.nbytes, b"\0"), ranks.dtype
            )
            ranks[:, 0], ranks[:, 1] = flat_ranks.reshape(2, -1)
            write_field(0, 2 * layout.symbol_bytes, self._symbols)
            write_field(
                2 * layout.symbol_bytes,
                2 * layout.rank_bytes,
                ranks.reshape(-1, 1).view(np.uint8),
                2 * positions // 3,
            )
            records[:, -1] = positions - positions // 3 * 3
        return records


def find_repeated_windows(
    texts: DataFrame, length: int, scratch: Scratch, sizes: Sizes = Sizes()
) -> DataFrame:
    """Return each ``owner``'s ``start`` to ``end`` runs of positions whose ``length``-byte window occurs earlier.

    ``texts`` must have a unique, sortable ``owner`` and binary ``data``. An occurrence is earlier if it has a smaller
    owner, or the same owner and a smaller position. ``length`` must be at least 2.
    """
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = StructType.fromDDL(f"owner {owner_type}, start int, end int")
    arrow_schema = to_arrow_schema(schema)

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            edges = np.flatnonzero(
                np.diff(np.frombuffer(row["answers"], np.uint8), prepend=0, append=0)
            )
            text_indices = np.searchsorted(row["ends"], edges[::2], side="right")
            text_starts = np.array([0, *row["ends"]])[text_indices]
            owners = [row["owners"][index] for index in text_indices]
            yield pa.record_batch(
                [owners, edges[::2] - text_starts, edges[1::2] - text_starts],
                schema=arrow_schema,
            )

    texts = texts.filter(F.length("data") >= length)
    if not (total_bytes := texts.agg(F.sum(F.length("data"))).first()[0]):
        return texts.sparkSession.createDataFrame(arrow_schema.empty_table(), schema)
    sizes = sizes.for_text(total_bytes)
    with Scratch(texts.sparkSession) as local_scratch:
        blocks = local_scratch.store(
            _build_blocks(texts, owner_type, sizes.block_bytes)
        )
        root_level = RecursionLevel(
            blocks.select("block", "data", "ends"), partial(_symbols, 1), 1, total_bytes
        )
        with Scratch(texts.sparkSession) as sort_scratch:
            repeat_flags = _build_suffix_sort(
                root_level, length, sizes, sort_scratch
            ).repeats(local_scratch)
        flagged_blocks = local_scratch.store(repeat_flags.attach(blocks.drop("data")))
        return scratch.store(flagged_blocks.mapInArrow(extract_runs, schema))


def _build_blocks(texts: DataFrame, owner_type: str, block_bytes: int) -> DataFrame:
    """Concatenate whole texts into blocks with their ``owners`` and ``ends``. Block ids preserve the owner order."""
    schema = StructType.fromDDL(
        f"block long, data binary, owners array<{owner_type}>, ends array<long>"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, bundle in enumerate(
            iter_bundles(iter_rows(batches), "data", block_bytes), first_block_id
        ):
            owners, parts = [row["owner"] for row in bundle], [
                row["data"] for row in bundle
            ]
            ends = np.cumsum([len(part) for part in parts])
            yield pa.record_batch(
                [[block_id], [b"".join(parts)], [owners], [ends]], schema=arrow_schema
            )

    return (
        texts.repartitionByRange("owner")
        .sortWithinPartitions("owner")
        .mapInArrow(pack_partition, schema)
    )


def _build_suffix_sort(
    level: RecursionLevel, depth: int, sizes: Sizes, scratch: Scratch
) -> SampleSort:
    """Build a sort of a level's suffixes by their first ``depth`` symbols, storing its dependencies in ``scratch``."""
    blocks = level.blocks
    layout = RecordLayout(0, 0, depth * level.width)
    with Scratch(blocks.sparkSession) as blocks_scratch:
        if depth > MAX_DIRECT_SORT_DEPTH:
            inner_depth = (depth - 2) // 3
            with Scratch(blocks.sparkSession) as ranks_scratch:
                ranks = _rank_sampled_suffixes(level, inner_depth, sizes, ranks_scratch)
                blocks = blocks_scratch.store(ranks.attach(blocks))
            layout = RecordLayout(
                level.width, ranks.width, (depth - 3 * inner_depth) * level.width
            )
        read_suffixes = partial(
            BlockSuffixes, level.decode, level.n_samplings, layout, depth
        )
        return SampleSort(
            blocks, read_suffixes, layout, level.size, sizes.bucket_rows, scratch
        )


def _rank_sampled_suffixes(
    level: RecursionLevel, depth: int, sizes: Sizes, scratch: Scratch
) -> SuffixRanks:
    """Rank the sampled suffixes by their first ``depth`` triples, releasing each intermediate table after use."""
    spark = level.blocks.sparkSession
    with Scratch(spark) as sort_scratch:
        with Scratch(spark) as level_scratch:
            suffix_sort = _build_suffix_sort(
                _build_reduced_level(level, sizes, level_scratch),
                depth,
                sizes,
                sort_scratch,
            )
        return suffix_sort.names(scratch)


def _build_reduced_level(
    level: RecursionLevel, sizes: Sizes, scratch: Scratch
) -> RecursionLevel:
    """Build the reduced string: the names of each block's triples at positions 1, 4, 7, ..., then at 2, 5, 8, ...

    Triples that fit in ``MIN_NAME_BYTES`` are used directly as their names.
    """
    decode = partial(_sampled_triples, level.decode)
    triples = RecursionLevel(
        level.blocks,
        decode,
        3 * level.width,
        2 * level.size // 3 + 1,
        level.n_samplings + 1,
    )
    if triples.width <= MIN_NAME_BYTES:
        return triples
    with Scratch(level.blocks.sparkSession) as names_scratch:
        names = _build_suffix_sort(triples, 1, sizes, names_scratch).names(
            names_scratch
        )
        blocks = scratch.store(
            names.attach(level.blocks.drop("data")).withColumnRenamed("answers", "data")
        )
    return triples._replace(
        blocks=blocks, decode=partial(_symbols, names.width), width=names.width
    )


def _symbols(width: int, data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, width)


def _sampled_triples(decode: Callable[[bytes], np.ndarray], data: bytes) -> np.ndarray:
    symbols = decode(data)
    padded = np.pad(symbols, [(0, -len(symbols) % 3 + 2), (0, 0)])
    return np.vstack([padded[1:-1], padded[2:]]).reshape(-1, 3 * symbols.shape[1])


def _sliding_windows(symbols: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view of overlapping ``dtype`` values, one starting at each symbol."""
    width = symbols.shape[1]
    return np.ndarray(
        (symbols.size - np.dtype(dtype).itemsize) // width + 1,
        dtype,
        symbols,
        strides=width,
    )
