"""Rule-based quality filtering that combines per-document checks with per-host failure rates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.arrays import let
from riskfusion.llm.frames import text_or_empty
from riskfusion.operators.lookup import Lookup
from riskfusion.storage import store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_RUN_PATTERN = r"\p{Lu}{2,}"
WINDOW_WORDS = 8

# Minimum and maximum prior strength, as a pseudo-count of documents. The maximum applies when hosts do not differ.
PRIOR_STRENGTH = (2.0, 1000.0)


class QualityThresholds(NamedTuple):
    """Thresholds for the document-level rules and the host failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_word_length: float = 2.0
    max_word_length: float = 12.0
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    max_capitals_per_word: float = 0.5
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    alpha: float
    beta: float


def measures(text: Column) -> Column:
    """Return a struct of the text metrics used by the rules. All are computed per row, without a shuffle."""

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                _may_have_repeated_windows(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capital_runs": F.regexp_count(text, F.lit(UPPERCASE_RUN_PATTERN)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: let(nonblank_lines, lambda lines: compute_counts(words, lines)),
    )


def failed_rules(thresholds: QualityThresholds) -> Column:
    """Return the names of the rules that a row fails, based on its ``measures`` columns."""
    n_words = F.col("n_words")
    rules = {
        "too_short": n_words < thresholds.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > thresholds.max_repeat_percent * n_words,
        "word_length": ~F.col("word_chars").between(
            thresholds.min_word_length * n_words, thresholds.max_word_length * n_words
        ),
        "symbols": F.col("n_symbols") > thresholds.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > thresholds.max_duplicate_line_share * F.col("n_lines"),
        "capitals": F.col("n_capital_runs")
        > thresholds.max_capitals_per_word * n_words,
    }
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in rules.items()))
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior on true host failure rates by the method of moments, from ``n_docs`` and ``n_failed``.

    Hosts are weighted equally, so a large host cannot dominate the prior. The variance due to sampling noise is
    subtracted first.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = (
        hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs")))
        .fillna(0.0)
        .first()
    )
    excess_var = variance - mean * (1 - mean) * noise
    min_strength, max_strength = PRIOR_STRENGTH
    strength = (
        min(
            max(mean * (1 - mean) * (1 - noise) / excess_var - 1, min_strength),
            max_strength,
        )
        if excess_var > 0
        else max_strength
    )
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a failure rate smoothed towards the prior, and a blocked flag."""
    n_failed = F.count_if(F.size("failed_rules") > 0).alias("n_failed")
    hosts = store(
        rule_results.groupBy("host").agg(F.count("*").alias("n_docs"), n_failed)
    )
    prior = fit_prior(hosts)
    smoothed_rate = (F.col("n_failed") + prior.alpha) / (
        F.col("n_docs") + prior.alpha + prior.beta
    )
    return hosts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_blocked": smoothed_rate > max_failure_rate,
        }
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols``, the ``measures``, ``failed_rules``, the host's status and ``kept`` for each row.

    A document is kept if it passes every rule and its host is not blocked. Values equal to a threshold pass. Null or
    empty texts fail as too short, null hosts are grouped as one host, and duplicate rows are all counted. Empty input
    gives empty output, and result columns replace any ``keep_cols`` of the same name.

    Texts are scanned once, without truncation. Later steps read a materialized table of the metrics and ``keep_cols``.
    """
    metrics = docs.select(
        F.struct(*keep_cols).alias("carried"),
        F.col(host_col).alias("host"),
        measures(text_or_empty()).alias("measures"),
    )
    rule_results = (
        store(metrics)
        .select("carried", "host", "measures.*")
        .withColumn("failed_rules", failed_rules(thresholds))
    )
    host_status = evaluate_hosts(rule_results, thresholds.max_host_failure_rate).select(
        F.struct("host").alias("key"),
        F.struct("host_failure_rate", "host_blocked").alias("value"),
    )
    host_bytes = F.coalesce(F.octet_length("key.host"), F.lit(0))
    joined = Lookup(host_status, host_bytes).attach(
        rule_results, F.struct("host"), "verdict", F.col("carried")
    )
    passes_filters = (F.size("failed_rules") == 0) & ~F.col("verdict.host_blocked")
    results = joined.select("*", "verdict.*", passes_filters.alias("kept")).drop(
        "verdict"
    )
    result_cols = results.columns[1:]
    return results.select(
        *(
            F.col("carried")[name].alias(name)
            for name in keep_cols
            if name not in result_cols
        ),
        *result_cols
    )


def _may_have_repeated_windows(words: Column) -> Column:
    """Check whether any two word n-grams share a checksum. This prefilter lets most texts skip the exact count."""

    def combine_hashes(hashes: Column, offset: int) -> Column:
        n_hashes = F.size(hashes) - offset
        return F.zip_with(
            F.slice(hashes, 1, n_hashes),
            F.slice(hashes, offset + 1, n_hashes),
            lambda left, right: F.shiftrightunsigned(left, offset).bitwiseXOR(right),
        )

    checksums = F.transform(words, lambda word: F.xxhash64(word))
    for level in range(WINDOW_WORDS.bit_length() - 1):
        checksums = let(checksums, lambda hashes: combine_hashes(hashes, 1 << level))
    return (F.size(words) > WINDOW_WORDS) & let(
        checksums, lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(" ", *(words[start + i] for i in range(WINDOW_WORDS)))
        return F.struct(ngram_text.alias("wording"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["wording"].isin(
                F.get(sorted_ngrams, i - 1)["wording"],
                F.get(sorted_ngrams, i + 1)["wording"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram
    )
    return let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
