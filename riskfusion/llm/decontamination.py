"""Detect benchmark contamination in a corpus using one Aho-Corasick automaton and a single pass over each text."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskfusion.llm.automaton import OOV_WORD_ID, Automaton, build_automaton
from riskfusion.llm.batches import text_bytes
from riskfusion.llm.frames import with_fields
from riskfusion.llm.vocabulary import split_words

# Words are runs of digits, ASCII letters and non-ASCII characters. Only A-Z are lowercased.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

WINDOW_WORDS = 10
# The automaton uses about 20x the benchmark's size in memory per Python worker, and twice that during construction.
MAX_BENCHMARK_BYTES = 32 << 20
SCAN_BYTES = 4 << 20

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start int, end int>>"


class BenchmarkIndex(NamedTuple):
    """Automaton of all benchmark n-grams over ``vocabulary``, with a mapping from n-grams to benchmark items.

    ``states`` is sorted. The n-gram with terminal state ``states[i]`` belongs to item ``item_ids[owners[i]]``.
    """

    vocabulary: pa.Array
    automaton: Automaton
    states: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: Sequence[bytes], n_words: int
    ) -> "BenchmarkIndex":
        words, lengths = _normalize_and_tokenize(texts)
        encoded = words.dictionary_encode()
        n_ngrams = np.minimum(lengths, np.maximum(lengths - n_words + 1, 1))
        owners = np.repeat(np.arange(len(texts), dtype=np.int32), n_ngrams)
        starts = _concat_ranges(np.cumsum(lengths) - lengths, n_ngrams)
        automaton, states = build_automaton(
            encoded.indices.to_numpy(), starts, np.minimum(lengths, n_words)[owners]
        )
        order = np.argsort(states)
        return cls(
            encoded.dictionary,
            automaton,
            states[order].astype(np.int32),
            owners[order],
            item_ids,
        )

    def scan(self, texts: Sequence[bytes]) -> list[tuple]:
        """Return the word count, matched word count, matching item ids and matched spans for each text."""
        words, lengths = _normalize_and_tokenize(texts)
        word_ids = pc.index_in(words, self.vocabulary).fill_null(OOV_WORD_ID).to_numpy()
        matches = np.stack(
            self.automaton.matches(np.insert(word_ids, np.cumsum(lengths), OOV_WORD_ID))
        )
        matches = matches[:, np.argsort(matches[0])]
        offsets = np.cumulative_sum(lengths + 1, include_initial=True)
        results = [(length, 0, [], []) for length in lengths.tolist()]
        bounds = np.searchsorted(matches[0], offsets)
        for text_idx in np.flatnonzero(np.diff(bounds)):
            starts, ends, states = matches[:, bounds[text_idx] : bounds[text_idx + 1]]
            starts, ends = _merged(starts - offsets[text_idx], ends - offsets[text_idx])
            spans = _word_ranges_to_char_offsets(texts[text_idx], starts, ends)
            results[text_idx] = (
                lengths[text_idx],
                (ends - starts).sum(),
                self._items(states),
                spans,
            )
        return results

    def _items(self, states: np.ndarray) -> list[str]:
        unique_states = np.unique(states).astype(self.states.dtype)
        starts, ends = (
            np.searchsorted(self.states, unique_states, side)
            for side in ("left", "right")
        )
        matched_ids = self.item_ids.take(
            np.unique(self.owners[_concat_ranges(starts, ends - starts)])
        )
        return sorted(matched_ids.drop_null().unique().to_pylist())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    n_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark's ``fields``, such as question and answer.

    An n-gram is ``n_words`` consecutive normalized words of a field; a shorter, non-empty field forms a single n-gram.
    Adds ``n_words``; ``n_hit``, the number of words covered by a match; ``item_ids``, as sorted strings; ``spans``, the
    merged code point offsets of the matches in the original text; and ``contaminated``.
    Duplicate items count once. Items with a null id still match but are omitted from ``item_ids``. Null or empty
    document and item texts have no words. Each row is scanned in full and matches never cross rows. An empty benchmark
    matches nothing, empty input produces empty output, and output columns overwrite existing columns of the same name.

    The corpus is read once, with no shuffle or materialization. The benchmark's size is checked before it is collected
    to the driver, and ``ValueError`` is raised if it exceeds ``max_benchmark_bytes``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    if n_bytes > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {n_bytes} bytes of text, and its automaton would take about 20 times that in every "
            "Python worker; raise max_benchmark_bytes if they and the driver have the memory"
        )
    item_ids, texts = (
        items.select("item_id", text_bytes().alias("text")).toArrow().columns
    )
    index = BenchmarkIndex.of(item_ids.combine_chunks(), texts.to_pylist(), n_words)
    # Broadcast plain tuples so workers can deserialize them without this package. Each worker does so only once.
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(index._replace(automaton=tuple(index.automaton)))
    )
    schema = DataType.fromDDL(_CONTAMINATION_SCHEMA)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, automaton, *rest = broadcast_index.value
        local_index = BenchmarkIndex(vocabulary, Automaton(*automaton), *rest)
        for batch in batches:
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(pc.binary_length(batch).to_numpy()) // SCAN_BYTES)
                )
                + 1
            )
            chunks = (
                batch[start:end].to_pylist()
                for start, end in zip([0, *split_points], [*split_points, len(batch)])
            )
            yield pa.array(
                [result for chunk in chunks for result in local_index.scan(chunk)],
                to_arrow_type(schema),
            )

    # Mark the UDF nondeterministic so a filter on its result does not make Spark run the scan twice.
    scanned = with_fields(
        docs, F.arrow_udf(scan, schema).asNondeterministic()(text_bytes())
    )
    return scanned.withColumn("contaminated", F.col("n_hit") > 0)


def _normalize_and_tokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pa.array(
            [text.translate(BYTE_NORMALIZATION_TABLE) for text in texts], pa.binary()
        ).view(pa.string())
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_disjoint = starts[1:] >= max_ends[:-1]
    return starts[np.append(True, is_disjoint)], max_ends[np.append(is_disjoint, True)]


def _word_ranges_to_char_offsets(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, int]]:
    """Convert word index ranges to code point offsets in the original text."""
    data = np.frombuffer(text.translate(BYTE_NORMALIZATION_TABLE), np.uint8)
    is_word_char = data[(data & 0xC0) != 0x80] != ord(" ")
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
    return list(zip(boundaries[2 * starts].tolist(), boundaries[2 * ends - 1].tolist()))
