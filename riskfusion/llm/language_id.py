"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfusion.llm.batches import (
    iter_bundles,
    apply_text_kernel,
    iter_rows,
    text_bytes,
)
from riskfusion.llm.frames import with_fields
from riskfusion.session import overridden
from riskfusion.storage import Scratch

UNDETERMINED = "und"
MAX_PROFILE_CELLS = 100_000_000
BUNDLE_BYTES = 1 << 20
CHARS_AT_ONCE = 1 << 16
CODE_POINT_BITS = 21
SPACE_CODE_POINT = ord(" ")

LanguageProfiles = Mapping[str, Sequence[int]]
"""Each language's most frequent n-grams, commonest first. An n-gram is its code points packed into one integer."""


def count_char_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 1-, 2- and 3-grams of a text's lower-cased, space-padded letter runs, and their counts."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    follows_letter = np.concatenate([[True], is_letter[:-1]])
    chars = np.where(is_letter, code_points, SPACE_CODE_POINT)[
        is_letter | follows_letter
    ]
    chunk_counts = [
        _count_leading_ngrams(chars[start : start + CHARS_AT_ONCE + 2])
        for start in range(0, len(chars), CHARS_AT_ONCE)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


def _count_leading_ngrams(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams that start within the first ``CHARS_AT_ONCE`` characters, and their counts."""
    unigrams = chars[:CHARS_AT_ONCE]
    bigrams = chars[:-1].astype(np.int64) << CODE_POINT_BITS | chars[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | chars[2:]
    ngrams = [
        unigrams[unigrams != SPACE_CODE_POINT],
        bigrams[:CHARS_AT_ONCE],
        trigrams[chars[1:-1] != SPACE_CODE_POINT],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def fit_profiles(
    docs: DataFrame, label: str = "lang", size: int = 1000
) -> LanguageProfiles:
    """Return the ``size`` most frequent n-grams across the texts of each ``label``. Ties go to the smaller n-gram.

    Unlabelled rows are ignored. Tasks emit only counts, and only the top n-grams are collected to the driver, after
    checking that the resulting rank matrix will have at most ``MAX_PROFILE_CELLS`` cells.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bundle in iter_bundles(iter_rows(batches), "text", BUNDLE_BYTES):
            texts_by_lang = defaultdict(list)
            for row in bundle:
                texts_by_lang[row["lang"]].append(row["text"])
            for lang, texts in texts_by_lang.items():
                ngrams, counts = count_char_ngrams(b" ".join(texts))
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    labelled = docs.select(
        F.col(label).cast("string").alias("lang"), text_bytes().alias("text")
    ).dropna()
    totals = (
        labelled.mapInArrow(count_partition_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .sum("n")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("sum(n)"), "gram")
    )
    # Above this threshold Spark skips the pre-shuffle rank limit, so one task would get all n-grams of a language.
    group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(size)}
    with overridden(docs.sparkSession, group_limit_conf), Scratch(
        docs.sparkSession
    ) as scratch:
        top_ngrams = scratch.store(
            totals.select("lang", "gram", rank.alias("rank")).filter(
                F.col("rank") <= size
            )
        )
        n_languages, n_ngrams = top_ngrams.agg(
            F.count_distinct("lang"), F.count_distinct("gram")
        ).first()
        if n_languages * n_ngrams > MAX_PROFILE_CELLS:
            raise ValueError(
                f"{label} has {n_languages} values, too many for profiles of {size} n-grams"
            )
        profiles = top_ngrams.groupBy("lang").agg(
            F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
        )
        return dict(sorted(profiles.collect()))


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, max_ngrams: int = 300
) -> DataFrame:
    """Add the nearest language as ``lang_pred`` and a ``score`` from 0 to 1 to every row. Only the text is read.

    The out-of-place distance to a language sums the rank differences between text and profile over the text's
    ``max_ngrams`` most frequent n-grams. An n-gram missing from the profile gets the maximum penalty, the length of the
    longest profile, which also caps every difference. The score is 1 - distance / maximum possible distance. Ties are
    broken by language name. Null texts and texts without letters get ``und`` with score 0, as do all texts if there are
    no profiles. Each row is classified independently on its full text, empty input returns no rows, and the result
    columns overwrite existing columns of the same name.
    """
    languages = sorted(profiles)
    max_penalty = max(map(len, profiles.values()), default=0)
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def make_kernel() -> Callable[[bytes], tuple[str, float]]:
        vocab = np.unique(np.concatenate([[0], *profiles_bc.value.values()]))
        ranks = np.full((len(vocab), len(languages)), -max_penalty, np.int32)
        for column, language in enumerate(languages):
            ranks[np.searchsorted(vocab, profiles_bc.value[language]), column] = (
                np.arange(len(profiles_bc.value[language]))
            )

        def predict_language(text: bytes) -> tuple[str, float]:
            ngrams, counts = count_char_ngrams(text)
            if not (len(ngrams) and languages):
                return UNDETERMINED, 0.0
            top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:max_ngrams]]
            indices = np.searchsorted(vocab, top_ngrams, side="right") - 1
            rank_diffs = np.abs(
                ranks[np.where(vocab[indices] == top_ngrams, indices, 0)]
                - np.arange(len(top_ngrams))[:, None]
            )
            distances = np.minimum(rank_diffs, max_penalty).sum(axis=0)
            return languages[distances.argmin()], 1 - distances.min() / (
                max_penalty * len(top_ngrams)
            )

        return predict_language

    return with_fields(
        docs, apply_text_kernel(make_kernel, "lang_pred string, score double")
    )


def is_accepted(
    languages: Sequence[str] | None = None, min_score: float = 0.2
) -> Column:
    """Match rows identified as one of ``languages`` (default: any) with at least ``min_score``.

    Texts in unknown scripts score close to 0.
    """
    matches_language = (
        F.col("lang_pred") != UNDETERMINED
        if languages is None
        else F.col("lang_pred").isin(*languages)
    )
    return matches_language & (F.col("score") >= min_score)
