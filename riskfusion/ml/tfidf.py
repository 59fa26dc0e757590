"""TF-IDF weights in long format: one row per document and term. The vocabulary stays a DataFrame at any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.payloads import with_pushdown_barrier
from riskfusion.operators.lookup import Lookup

# Matches two or more consecutive Unicode letters or decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]{2,}"


def has_term(text_col: str) -> Column:
    return F.lower(text_col).rlike(TERM_PATTERN)


def count_terms(
    df: DataFrame, text_col: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct ``term`` of each lowercased document with its ``count`` and the ``passthrough_cols``."""
    terms = F.sort_array(
        F.regexp_extract_all(F.lower(text_col), F.lit(TERM_PATTERN), 0)
    )
    run_ends = F.expr(
        "array_compact(transform(terms, (term, i) -> if(term = get(terms, i + 1), NULL, i + 1)))"
    )
    counts_sql = "transform(ends, (stop, i) -> struct(terms[stop - 1] AS term, stop - ifnull(get(ends, i - 1), 0) AS count))"
    tokenized_df = df.select(
        *passthrough_cols, with_pushdown_barrier(terms).alias("terms")
    ).withColumn("ends", with_pushdown_barrier(run_ends))
    return tokenized_df.select(*passthrough_cols, F.inline(F.expr(counts_sql)))


def compute_idf(counts_df: DataFrame, n_docs: int) -> DataFrame:
    """Compute the smoothed ``idf`` of each ``term``: 1 + ln((1 + n_docs) / (1 + document frequency))."""
    return counts_df.groupBy("term").agg(
        (1 + F.log((1 + n_docs) / (1 + F.count("*")))).alias("idf")
    )


def join_vocabulary(
    terms_df: DataFrame, vocabulary_df: DataFrame, key_col: str, value_bytes: int = 0
) -> DataFrame:
    """Inner-join ``terms_df`` to a materialized vocabulary on ``term``, adding the vocabulary's other columns.

    ``value_bytes`` estimates the size of those columns per row. A vocabulary that is too large to broadcast uses a
    shuffle join, salted by ``key_col`` to avoid skew on frequent terms.
    """
    lookup_df = vocabulary_df.select(
        F.col("term").alias("key"),
        F.struct(*vocabulary_df.drop("term").columns).alias("value"),
    )
    joined_df = Lookup(lookup_df, F.octet_length("key") + value_bytes).attach(
        terms_df, F.col("term"), "_found", F.col(key_col)
    )
    return joined_df.filter("_found IS NOT NULL").select(*terms_df.columns, "_found.*")


def compute_tfidf_vectors(
    counts_df: DataFrame,
    idf_df: DataFrame,
    key_col: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the TF-IDF ``value`` per ``key_col`` and in-vocabulary ``term``, L2-normalized per document."""
    weighted_df = join_vocabulary(counts_df, idf_df, key_col).withColumn(
        "value", F.col("count") * F.col("idf")
    )
    l2_norm = F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
    docs_df = weighted_df.groupBy(key_col, *passthrough_cols).agg(
        F.collect_list(F.struct("term", "value")).alias("entries"), l2_norm
    )
    return docs_df.select("*", F.inline("entries")).selectExpr(
        key_col, *passthrough_cols, "term", "value / length AS value"
    )


def aggregate_dot_products(weights: str, n_outputs: int) -> Column:
    """Build an aggregate of a document's dot products with each of the ``n_outputs`` columns of ``weights``."""
    return F.expr(
        f"array({', '.join(f'coalesce(sum(value * {weights}[{i}]), 0D)' for i in range(n_outputs))})"
    )
