"""The sparse document-term matrix of a corpus, as shards of consecutive rows in compressed sparse row (CSR) format."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.vocabulary import (
    BUNDLE_BYTES,
    EncodedBundle,
    Dictionary,
    build_dictionary,
    bundle_texts,
    map_encoded,
)
from riskfusion.storage import Scratch


class TermMatrix(NamedTuple):
    """A document-term matrix whose ``dictionary`` maps each word to a term id (column index) shared by all ``shards``.

    Each shard lists its documents in ``rows``. Document i has the term ids ``indices[indptr[i]:indptr[i + 1]]``, in
    ascending order, and the same slice of ``data`` holds their counts. The three arrays can be passed directly to
    sparse matrix libraries.
    """

    dictionary: Dictionary
    shards: DataFrame

    def row_totals(self) -> DataFrame:
        """Return each document's ``row``, total word count (``n_words``) and distinct term count (``n_distinct``)."""

        def compute_totals(row: Column, i: Column) -> Column:
            start = F.col("indptr")[i]
            stop = F.col("indptr")[i + 1]
            row_sum = F.aggregate(
                F.slice("data", start + 1, stop - start),
                F.lit(0).cast("long"),
                lambda a, b: a + b,
            )
            return F.struct(
                row.alias("row"),
                row_sum.alias("n_words"),
                (stop - start).cast("long").alias("n_distinct"),
            )

        return self.shards.select(F.inline(F.transform("rows", compute_totals)))


def build_term_matrix(
    docs: DataFrame,
    scratch: Scratch,
    id_cols: Sequence[Column | str] = ("doc_id",),
    shard_bytes: int = BUNDLE_BYTES,
) -> TermMatrix:
    """Build the matrix from the full texts, one shard per ``shard_bytes``. It is valid for the lifetime of ``scratch``.

    Texts are split on ASCII whitespace and case is preserved. Each row of ``docs`` becomes a matrix row identified by
    ``id_cols``. Null or empty texts give rows with no entries, and empty input gives no shards.
    """
    bundles = scratch.store(bundle_texts(docs, id_cols, bundle_bytes=shard_bytes))
    dictionary = build_dictionary(bundles, scratch.store)
    csr_schema = "indptr array<int>, indices array<long>, data array<int>"
    return TermMatrix(
        dictionary,
        map_encoded(bundles, dictionary, _to_csr, csr_schema).drop("bundle", "counted"),
    )


def _to_csr(bundle: EncodedBundle) -> dict[str, np.ndarray]:
    terms, col_idx = np.unique(bundle.terms, return_inverse=True)
    n_cols = max(len(terms), 1)
    row_starts = np.arange(len(bundle.lengths) + 1) * n_cols
    flat_idx, data = np.unique(
        np.repeat(row_starts[:-1], bundle.lengths) + col_idx[bundle.codes],
        return_counts=True,
    )
    indptr = np.searchsorted(flat_idx, row_starts).astype(np.int32)
    return {
        "indptr": indptr,
        "indices": terms[flat_idx % n_cols],
        "data": data.astype(np.int32),
    }
