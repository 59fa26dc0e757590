"""Builds sliding token windows from bundles of encoded texts and routes them to trie shards."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskfusion.llm.ngram_trie import count_distinct_windows
from riskfusion.llm.packing import pack, unpack
from riskfusion.llm.vocabulary import OOV_TERM_ID, EncodedBundle

# Special token ids. Word ids start after these.
BEGIN, END, UNKNOWN = range(3)
TOKEN_FIELDS = "lengths binary, codes binary, terms binary, counts binary"


class Tokens(NamedTuple):
    """The concatenated tokens of several texts, each terminated by ``END``, with per-text ``lengths``.

    ``codes`` index into ``terms``, which is sorted ascending, and ``counts``, the word counts in the training texts.
    """

    lengths: np.ndarray
    codes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, bundle: EncodedBundle) -> "Tokens":
        terms, inverse = np.unique(
            np.append(bundle.terms - OOV_TERM_ID + UNKNOWN, [BEGIN, END]),
            return_inverse=True,
        )
        counts = np.zeros(len(terms), int)
        counts[inverse[:-2]] = bundle.counts
        terminated_codes = np.insert(
            inverse.astype(np.int32)[bundle.codes], np.cumsum(bundle.lengths), END
        )
        return cls(bundle.lengths + 1, terminated_codes, terms, counts)

    @classmethod
    def unpacked(cls, row: dict) -> "Tokens":
        tokens = cls(*(unpack(row[name]) for name in cls._fields))
        return tokens._replace(terms=np.cumsum(tokens.terms))

    def packed(self) -> dict[str, bytes]:
        delta_encoded = self._replace(terms=np.diff(self.terms, prepend=0))
        return {name: pack(values) for name, values in delta_encoded._asdict().items()}

    def windows(self, order: int) -> np.ndarray:
        """Return a window of codes per token, starting one token earlier. Texts are padded with ``BEGIN``/``END``."""
        windows = np.empty((order, len(self.codes)), np.int32)
        prev_codes = np.roll(self.codes, 1)
        windows[0], windows[1] = (
            np.where(prev_codes == END, BEGIN, prev_codes),
            self.codes,
        )
        for depth in range(2, order):
            windows[depth] = np.where(
                windows[depth - 1] == END, END, np.roll(self.codes, 1 - depth)
            )
        return windows

    def only(self, text_mask: list[bool]) -> "Tokens":
        """Return the tokens of the texts selected by ``text_mask``."""
        return self._replace(
            lengths=self.lengths[text_mask],
            codes=self.codes[np.repeat(text_mask, self.lengths)],
        )

    def distinct_windows(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct windows, as term ids, and their counts."""
        windows, counts = count_distinct_windows(self.windows(order))
        return (
            self.terms.astype(np.min_scalar_type(-1 - self.terms[-1])).take(windows),
            counts,
        )


def iter_shard_slices(
    windows: np.ndarray, splitters: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Yield each shard with its slice of the sorted windows, if non-empty. Shard i + 1 starts at splitter i."""
    n_windows = windows.shape[1]
    splitter_ids = np.arange(splitters.shape[1])
    left = np.zeros(len(splitter_ids), int)
    right = np.full(len(splitter_ids), n_windows)
    while (is_active := left < right).any():
        middle = np.minimum((left + right) >> 1, n_windows - 1)
        diffs = windows[:, middle] - splitters
        is_less = diffs[(diffs != 0).argmax(axis=0), splitter_ids] < 0
        left = np.where(is_active & is_less, middle + 1, left)
        right = np.where(is_active & ~is_less, middle, right)
    boundaries = np.concatenate([[0], left, [n_windows]])
    for shard in np.flatnonzero(np.diff(boundaries)):
        yield int(shard), slice(boundaries[shard], boundaries[shard + 1])
