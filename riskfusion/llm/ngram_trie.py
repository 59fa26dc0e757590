"""One shard of an n-gram trie, in the Elias-Fano layout of Pibiri and Venturini (2017).

Windows of terms are the columns of a matrix. Level k of a trie has a node for each distinct prefix of k + 1 terms, in
sorted order, and consists of four sequences:

- ``terms``: each node's last term, offset by the previous context's largest value to keep the sequence monotonic;
- ``pointers``: the start offset of each node's successors in the next level;
- ``shares``: the quantised, discounted probability of the node's last term given the preceding terms;
- ``weights``: the quantised backoff weight, i.e. the probability mass a context leaves to the next shorter one.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskfusion.llm.elias_fano import EliasFano, BitPackedArray

# Probabilities are quantised on a fixed log scale, so the error stays within 2% regardless of sharding.
STEPS_PER_DECADE = 64
ABSENT_CODE = 0


class TrieLevel(NamedTuple):
    """Per-node arrays: index of the ``first`` window with that prefix, ``parent``, ``count`` and ``n_successors``."""

    first: np.ndarray
    parent: np.ndarray
    count: np.ndarray
    n_successors: np.ndarray


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to log-scale codes greater than ``ABSENT_CODE``."""
    return np.rint(-STEPS_PER_DECADE * np.log10(probabilities)).astype(np.int16) + 1


def dequantise(codes: np.ndarray, absent: float) -> np.ndarray:
    """Convert codes back to probabilities, mapping ``ABSENT_CODE`` to ``absent``."""
    return np.concatenate(
        [[absent], 10 ** (-np.arange(codes.max(initial=0)) / STEPS_PER_DECADE)]
    )[codes]


def group(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct window, in sorted window order, and the group id of every window."""
    keys = np.zeros(windows.shape[1], np.int64)
    for terms in windows:
        max_term = int(terms.max(initial=0))
        min_term = int(terms.min(initial=max_term))
        radix = max_term - min_term + 1
        if (int(keys.max(initial=0)) + 1) * radix >> 63:
            keys = group(keys[None])[1]
        keys *= radix
        keys += terms - min_term if min_term else terms
    sort_indices = np.argsort(keys)
    sorted_keys = keys.take(sort_indices)
    is_group_start = np.zeros(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_group_start[1:])
    keys[sort_indices] = np.cumsum(is_group_start, out=sorted_keys)
    is_group_start[:1] = True
    return sort_indices[is_group_start], keys


def count_distinct_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct windows and their counts. Windows that fit in one int64 sort much faster."""
    bit_width = int(windows.max(initial=0)).bit_length()
    if bit_width * len(windows) > 63:
        unique_indices, group_ids = group(windows)
        return windows[:, unique_indices], np.bincount(group_ids)
    keys = np.zeros(windows.shape[1], np.int64)
    for terms in windows:
        keys <<= bit_width
        keys |= terms
    keys, counts = np.unique(keys, return_counts=True)
    distinct = np.empty((len(windows), len(keys)), windows.dtype)
    for terms in distinct[::-1]:
        np.bitwise_and(keys, (1 << bit_width) - 1, out=terms)
        keys >>= bit_width
    return distinct, counts


def build_trie_levels(windows: np.ndarray, counts: np.ndarray) -> list[TrieLevel]:
    """Build the trie levels from sorted, distinct windows and their ``counts``."""
    level_starts, level_parents = zip(*_iter_level_nodes(windows))
    return [
        TrieLevel(
            starts,
            parents,
            np.add.reduceat(counts, starts),
            np.bincount(next_parents, minlength=len(starts)),
        )
        for starts, parents, next_parents in zip(
            level_starts, level_parents, [*level_parents[1:], np.empty(0, int)]
        )
    ]


def encode_trie(
    windows: np.ndarray, levels: Sequence[TrieLevel], discounts: Sequence[float]
) -> pa.Buffer:
    """Serialize a shard as an Arrow IPC file. ``discounts``, from bigrams up, move count mass to shorter contexts."""
    empty, rows = np.empty(0, int), []
    for depth, level in enumerate(levels):
        shares, weights, pointers = empty, empty, empty
        if depth:
            shares = quantise(
                (level.count - discounts[depth - 1])
                / levels[depth - 1].count[level.parent]
            )
        if depth < len(discounts):
            weights = quantise(discounts[depth] * level.n_successors / level.count)
            pointers = np.searchsorted(
                levels[depth + 1].parent, np.arange(len(level.first) + 1)
            )
        term_values = windows[depth, level.first].astype(np.int64) + 1
        is_last_child = np.diff(level.parent, append=-1) != 0
        context_offsets = np.cumulative_sum(
            term_values * is_last_child, include_initial=True
        )[:-1]
        rows.append(
            {
                "terms": EliasFano.encode(context_offsets + term_values),
                "pointers": EliasFano.encode(pointers),
                "shares": BitPackedArray.encode(shares),
                "weights": BitPackedArray.encode(weights),
            }
        )
    table = pa.Table.from_pylist(rows)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue()


class Trie:
    """A trie shard that is queried in its encoded form. Loading is zero-copy if the file is memory-mapped."""

    def __init__(self, file: pa.NativeFile | pa.Buffer) -> None:
        table = pa.ipc.open_file(file).read_all()
        views = {
            name: [memoryview(cell.as_buffer()).cast("B") for cell in table[name]]
            for name in table.column_names
        }
        self._terms, self._pointers = (
            [*map(EliasFano, views[name])] for name in ("terms", "pointers")
        )
        self._shares, self._weights = (
            [*map(BitPackedArray, views[name])] for name in ("shares", "weights")
        )

    def look_up(self, windows: np.ndarray) -> np.ndarray:
        """Return codes for the backoff weight and the next term's discounted probability, per context length from 1.

        Missing entries are ``ABSENT_CODE``. Adjacent windows share lookups of common prefixes, so sorted input is faster.
        """
        codes = np.full((len(windows) - 1, 2, windows.shape[1]), ABSENT_CODE, np.int16)
        nodes = np.zeros(1, int)
        for depth, (starts, parents) in enumerate(_iter_level_nodes(windows)):
            nodes = self._successors(depth, nodes, parents, windows[depth].take(starts))
            found = np.flatnonzero(nodes >= 0)
            run_lengths = np.diff(starts, append=windows.shape[1])
            for context, column, level_codes in (
                (depth, 0, self._weights),
                (depth - 1, 1, self._shares),
            ):
                if 0 <= context < len(codes):
                    node_codes = np.full(len(nodes), ABSENT_CODE, np.int16)
                    node_codes[found] = level_codes[depth][nodes[found]]
                    codes[context, column] = np.repeat(node_codes, run_lengths)
        return codes

    def _successors(
        self, depth: int, contexts: np.ndarray, parents: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Return each term's node, or -1 if missing. ``parents`` indexes ``contexts``, the previous level's nodes."""
        values = self._terms[depth]
        if depth:
            # For a missing context (-1), both bounds use the first pointer, giving an empty range.
            start, end = (
                self._pointers[depth - 1][index]
                for index in (np.maximum(contexts, 0), contexts + 1)
            )
            base = np.zeros_like(start)
            base[start > 0] = values[start[start > 0] - 1]
        else:
            base, end = np.array([[0], [len(values)]])
        position, is_equal = values.successor(base.take(parents) + terms + 1)
        return np.where(is_equal & (position < end.take(parents)), position, -1)


def _iter_level_nodes(windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per level, the start index of each run of windows sharing a prefix and the index of its parent run."""
    is_run_start = np.arange(windows.shape[1]) == 0
    for terms in windows:
        is_parent_start = is_run_start.copy()
        is_run_start[1:] |= terms[1:] != terms[:-1]
        starts = np.flatnonzero(is_run_start)
        yield starts, np.cumsum(is_parent_start[starts]) - 1
