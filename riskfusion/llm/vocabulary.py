"""Global dictionary encoding: map every distinct word in a corpus to a term ID that is consistent across all texts.

The dictionary grows with the corpus, so it is never broadcast. Texts are first grouped into bundles, each with a small
local dictionary. Only the local dictionaries' words are shuffled, as one request per slot (hash bucket) of the global
dictionary, so even the most frequent word is shuffled once per bundle. Words are split on ASCII whitespace and compared
byte by byte.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskfusion.llm.batches import configure_worker_memory, iter_rows
from riskfusion.llm.frames import text_or_empty
from riskfusion.llm.packing import pack, unpack

BUNDLE_BYTES = 16 << 20
# Per-row overhead counted towards the bundle size, which caps the number of empty texts in a bundle.
ROW_BYTES = 64
# Each task looks up this many bundles' worth of words, though its requests may come from any number of bundles.
BUNDLES_PER_TASK = 4
MAX_REQUESTS_PER_TASK = 100_000
MAX_TASKS = 1 << 17
# monotonically_increasing_id() stores the partition ID above this many low-order bits.
ID_ROW_BITS = 33
OOV_TERM_ID = -1


class Dictionary(NamedTuple):
    """Global dictionary. Each row of ``slots`` holds one hash range's ``words`` and ``counts``, by descending count.

    Term IDs are assigned round-robin across slots, so frequent words get small IDs without a global sort, and gaps
    occur only among the highest IDs.
    """

    slots: DataFrame
    n_slots: int

    def entries(self) -> DataFrame:
        """Return one row per ``word``, with its ``term`` ID and ``count``."""
        exploded_df = self.slots.select(
            "slot", F.posexplode(F.arrays_zip("words", "counts"))
        )
        term_id = F.col("pos").cast("long") * self.n_slots + F.col("slot")
        return exploded_df.select("col.words", term_id, "col.counts").toDF(
            "word", "term", "count"
        )


class EncodedBundle(NamedTuple):
    """Dictionary-encoded texts: their ``lengths`` in words, and a flat array of their word ``codes``.

    Each code indexes into ``terms`` and ``counts``, which hold the word's global term ID and count. Out-of-vocabulary
    words have ID ``OOV_TERM_ID`` and count 0.
    """

    lengths: np.ndarray
    codes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    # Splitting a blank text yields a single empty token.
    is_blank = pc.equal(pc.list_element(tokens, 0), "")
    words = pa.ListArray.from_arrays(tokens.offsets, tokens.values, mask=is_blank)
    return words.flatten(), words.value_lengths().fill_null(0).to_numpy()


def bundle_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    lower: bool = False,
    count_filter: Column | bool = True,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Return one row per ``bundle`` of whole texts, with their ``passthrough_cols`` in ``rows``.

    Materialise the result before using it. Null texts are treated as empty, and ``lower`` lowercases A to Z only. Each
    bundle's words are sorted by hash, and ``counts`` holds their frequencies in the rows that match ``count_filter``.
    """

    def encode_bundle(bundle: pa.RecordBatch) -> pa.RecordBatch:
        configure_worker_memory()
        words, lengths = split_words(
            pc.ascii_lower(bundle["text"]) if lower else bundle["text"]
        )
        encoded = words.dictionary_encode()
        is_counted = bundle["counted"].to_numpy(zero_copy_only=False)
        codes = encoded.indices.to_numpy()
        distinct_words = encoded.dictionary.view(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        counts = np.bincount(
            codes[np.repeat(is_counted, lengths)], minlength=len(distinct_words)
        )
        hashes = np.fromiter(map(crc32, distinct_words), np.int64)
        order = np.argsort(hashes)
        return to_single_row_batch(
            rows=bundle["row"],
            counted=is_counted,
            words=b" ".join(distinct_words[order]),
            hash_gaps=pack(np.diff(hashes[order], prepend=0)),
            counts=pack(counts[order]),
            lengths=pack(lengths),
            codes=pack(np.argsort(order).astype(np.int32)[codes]),
        )

    texts = docs.select(
        F.struct(*passthrough_cols).alias("row"),
        text_or_empty().alias("text"),
        F.lit(count_filter).eqNullSafe(True).alias("counted"),
    )
    schema = f"""{texts.select(F.array("row").alias("rows")).schema.toNullable().toDDL()}, counted array<boolean>,
                 words binary, hash_gaps binary, counts binary, lengths binary, codes binary"""
    bundles = texts.mapInArrow(
        lambda batches: map(
            encode_bundle, _split_batches_by_bytes(batches, bundle_bytes)
        ),
        schema,
    )
    return bundles.withColumn("bundle", F.monotonically_increasing_id())


def build_dictionary(
    bundles: DataFrame, store_fn: Callable[[DataFrame], DataFrame]
) -> Dictionary:
    """Build the global dictionary of all counted words, materialising its table with ``store_fn``."""
    n_slots = bundles.count() // BUNDLES_PER_TASK + 1

    def aggregate_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = []
        for requests in batches:
            counts = np.concatenate(
                list(map(unpack, requests["counts"].to_pylist())), dtype=np.int64
            )
            word_counts = pa.table(
                {"word": _split_request_words(requests["words"])[0], "count": counts}
            ).filter(counts > 0)
            by_word = pa.concat_tables([*totals, word_counts]).group_by(
                "word", use_threads=False
            )
            totals = [
                by_word.aggregate([("count", "sum")]).rename_columns(["word", "count"])
            ]
        words, counts = (
            totals[0].sort_by([("count", "descending"), ("word", "ascending")]).columns
        )
        yield to_single_row_batch(
            words=words.combine_chunks(), counts=counts.combine_chunks()
        ).add_column(0, "slot", [key[0]])

    by_slot = _group_round_robin(
        _parcels(bundles, n_slots).drop("bundle"), F.col("slot"), n_slots
    )
    return Dictionary(
        store_fn(
            by_slot.applyInArrow(
                aggregate_counts, "slot int, words array<string>, counts array<long>"
            )
        ),
        n_slots,
    )


def map_encoded(
    bundles: DataFrame,
    dictionary: Dictionary,
    map_fn: Callable[[EncodedBundle], dict],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each encoded bundle.

    The result has ``bundle``, ``rows`` and ``counted``, plus the columns from ``map_fn`` declared in ``fields_ddl``.
    """
    passthrough_cols = ["bundle", "rows", "counted"]

    def map_bundle(bundle: pa.Table, lookup_results: pa.Table) -> pa.Table:
        lengths, codes = (
            unpack(bundle[name][0].as_py()) for name in ("lengths", "codes")
        )
        term_ids, counts = (
            np.concatenate(
                [
                    np.empty(0, int),
                    *map(unpack, lookup_results.sort_by("slot")[name].to_pylist()),
                ]
            )
            for name in ("terms", "counts")
        )
        mapped = to_single_row_batch(
            **map_fn(EncodedBundle(lengths, codes, term_ids + OOV_TERM_ID, counts))
        )
        return pa.table(
            [*bundle.select(passthrough_cols).columns, *mapped.columns],
            [*passthrough_cols, *mapped.column_names],
        )

    schema = (
        f"{bundles.select(passthrough_cols).schema.toNullable().toDDL()}, {fields_ddl}"
    )
    return cogroup_bundles(
        bundles.select(*passthrough_cols, "lengths", "codes"),
        _look_up_terms(bundles, dictionary),
        map_bundle,
        schema,
    )


def cogroup_bundles(
    bundles: DataFrame,
    other_df: DataFrame,
    cogroup_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the materialised bundles with ``other_df`` by bundle ID and apply ``cogroup_fn`` to each group."""
    partition_id = F.shiftright("bundle", ID_ROW_BITS)
    row_index = F.col("bundle") % (1 << ID_ROW_BITS)
    n_partitions, stride = (
        bundles.agg(F.max(partition_id) + 1, F.max(row_index) + 1).fillna(1).first()
    )
    left, right = (
        _group_round_robin(df, partition_id * stride + row_index, n_partitions * stride)
        for df in (bundles, other_df)
    )
    return left.cogroup(right).applyInArrow(cogroup_fn, schema)


def to_single_row_batch(**values: bytes | np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a single-row record batch, storing each array as one list value."""

    def to_column(value: bytes | np.ndarray | pa.Array) -> pa.Array:
        return (
            pa.array([value])
            if isinstance(value, bytes)
            else pa.ListArray.from_arrays([0, len(value)], value)
        )

    return pa.record_batch({name: to_column(value) for name, value in values.items()})


def _look_up_terms(bundles: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the packed ``terms`` (as offsets from ``OOV_TERM_ID``) and ``counts`` for each ``bundle`` and ``slot``.

    Requests are salted by ``lane`` and each slot is replicated once per salt value, which bounds the requests per task
    even when the dictionary is small.
    """
    n_slots = dictionary.n_slots
    n_salts = max(
        math.ceil(
            bundles.count() / min(BUNDLES_PER_TASK * n_slots, MAX_REQUESTS_PER_TASK)
        ),
        1,
    )

    def resolve_requests(requests: pa.Table, slot: pa.Table) -> pa.Table:
        words, lengths = _split_request_words(requests["words"].combine_chunks())
        rank = (
            pc.index_in(words, pc.list_flatten(slot["words"]))
            .fill_null(-1)
            .to_numpy()
            .astype(int)
        )
        term_ids = np.where(
            rank < 0,
            OOV_TERM_ID,
            rank * n_slots + np.repeat(requests["slot"].to_numpy(), lengths),
        )
        counts = np.append(pc.list_flatten(slot["counts"]).to_numpy(), 0)[rank]
        end_offsets = np.cumsum(lengths)
        packed = (
            pa.array(map(pack, np.split(values, end_offsets)[:-1]), pa.binary())
            for values in (term_ids - OOV_TERM_ID, counts)
        )
        return pa.table(
            [requests["bundle"], requests["slot"], *packed],
            ["bundle", "slot", "terms", "counts"],
        )

    salted_requests = (
        _parcels(bundles, n_slots)
        .drop("counts")
        .withColumn("lane", F.pmod(F.hash("bundle"), F.lit(n_salts)))
    )
    replicas = dictionary.slots.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted_requests, replicas = (
        _group_round_robin(df, F.expr(f"slot * {n_salts} + lane"), n_slots * n_salts)
        for df in (salted_requests, replicas)
    )
    return salted_requests.cogroup(replicas).applyInArrow(
        resolve_requests, "bundle long, slot long, terms binary, counts binary"
    )


def _parcels(bundles: DataFrame, n_slots: int) -> DataFrame:
    """Return one request per ``bundle`` and ``slot``, with its space-separated ``words`` and packed ``counts``."""

    def split_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in filter(lambda row: row["words"], iter_rows(batches)):
            words, counts, hashes = (
                row["words"],
                unpack(row["counts"]),
                np.cumsum(unpack(row["hash_gaps"])),
            )
            slots, first_indices = np.unique(hashes * n_slots >> 32, return_index=True)
            byte_offsets = np.flatnonzero(
                np.frombuffer(b" " + words, np.uint8) == ord(" ")
            )[first_indices]
            slot_words = [
                words[start:end]
                for start, end in zip(byte_offsets, [*byte_offsets[1:], None])
            ]
            columns = [
                pa.repeat(row["bundle"], len(slots)),
                slots,
                slot_words,
                [*map(pack, np.split(counts, first_indices[1:]))],
            ]
            yield pa.record_batch(columns, ["bundle", "slot", "words", "counts"])

    words_df = bundles.select("bundle", "words", "hash_gaps", "counts")
    return words_df.mapInArrow(
        split_by_slot, "bundle long, slot long, words binary, counts binary"
    )


def _split_request_words(request_words: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
    return split_words(request_words.view(pa.string()))


def _group_round_robin(df: DataFrame, group_id: Column, n_groups: int) -> GroupedData:
    """Assign groups to partitions round-robin. With a few large groups, hash partitioning would cause skew."""
    # Both sides of a cogroup may derive from the same DataFrame; re-alias the columns to avoid ambiguous references.
    keyed_df = df.toDF(*df.columns).withColumn("turn", group_id.cast("int"))
    return keyed_df.repartitionById(min(n_groups, MAX_TASKS), "turn").groupBy("turn")


def _split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by size, ending each batch with the row that brings it to at least ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy().astype(int) + ROW_BYTES
            )
            last_index = min(
                np.searchsorted(cumulative_bytes, remaining_bytes), len(batch) - 1
            )
            buffer.append(batch[: last_index + 1])
            batch = batch[last_index + 1 :]
            remaining_bytes = remaining_bytes - cumulative_bytes[last_index]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)
