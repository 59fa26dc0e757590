"""Audit how document filters interact: removals, overlap and loss of labelled documents for every filter order.

Each filter's result is independent of what the others removed, so the corpus is aggregated to counts per combination
of failed filters, and every order is evaluated from those counts.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfusion.llm.batches import STEP_SETTINGS
from riskfusion.llm.frames import text_or_empty
from riskfusion.llm.term_matrix import build_term_matrix
from riskfusion.llm.vocabulary import BUNDLE_BYTES
from riskfusion.operators.lookup import Lookup
from riskfusion.session import overridden
from riskfusion.storage import Scratch, store

SYMBOLS = r"[#$%&*|]"
DIGEST_BYTES = 32
# Eight filters would produce 322,560 rows per part.
MAX_FILTERS = 7


def standard_filters() -> dict[str, Column]:
    """Return the default failure conditions: too short, too repetitive, too much upper case, symbols, or duplicate."""
    return {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_code_points"),
        "D": F.col("has_symbol"),
        "E": F.col("is_copy"),
    }


def compute_document_metrics(
    docs: DataFrame, part_col: str = "source", shard_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and the metrics used by the filters.

    ``n_words`` and ``n_distinct`` come from the document-term matrix. ``n_code_points`` is the text length,
    ``n_capitals`` counts A to Z, and ``has_symbol`` flags a match of ``SYMBOLS``. ``is_copy`` is true if a document
    with a smaller id, in any part, has the same text, compared by SHA-256.
    """
    text = text_or_empty()
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    row_columns = (
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.length(text).cast("long").alias("n_code_points"),
        text.rlike(SYMBOLS).alias("has_symbol"),
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    with overridden(docs.sparkSession, STEP_SETTINGS), Scratch(
        docs.sparkSession
    ) as scratch:
        matrix = build_term_matrix(
            docs, scratch, ["doc_id", digest, *row_columns], shard_bytes
        )
        metrics = scratch.store(
            matrix.row_totals().select("row.*", "n_words", "n_distinct")
        )
        id_ranges = metrics.groupBy("digest").agg(
            F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
        )
        first_ids = scratch.store(
            id_ranges.filter("first < last").selectExpr(
                "digest AS key", "first AS value"
            )
        )
        with_first_id = Lookup(first_ids, DIGEST_BYTES).attach(
            metrics, F.col("digest"), "first", F.col("doc_id")
        )
        is_duplicate = (F.col("first") < sort_key).eqNullSafe(True)
        return store(
            with_first_id.withColumn("is_copy", is_duplicate).drop("digest", "first")
        )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    part_col: str = "source",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step`` with that step's ``filter``, including zero counts.

    ``filters`` maps single letters to failure conditions on the columns of ``compute_document_metrics``, and defaults
    to ``standard_filters``. Within a part, ``kept`` counts the documents remaining after the step and ``removed`` those
    it drops. ``redundant`` counts those that fail its filter but were dropped earlier, and ``unique_fails`` those that
    fail only this filter. ``good_lost`` and ``toxic_lost`` count removed documents whose ``quality`` or ``toxic`` label
    is 1. ``shapley`` sums the filter's removals over all orders; divide by the number of orders for its Shapley value.

    Null texts and parts are treated as empty strings, and long texts are not truncated. Repeated rows are counted
    separately and are not flagged as duplicates of each other, since neither has the smaller id. Null ids sort last and
    have no labels. A label applies if any of the document's label rows has it. Empty input returns no rows. No other
    columns are read.
    """
    filters = standard_filters() if filters is None else filters
    if not 0 < len(filters) <= MAX_FILTERS or not all(
        len(name) == 1 and name.isalpha() for name in filters
    ):
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, each named by one letter"
        )
    label_flags = labels.groupBy(F.col("doc_id").alias("key")).agg(
        F.struct(
            F.expr("bool_or(quality = 1) AS good"),
            F.expr("bool_or(toxic = 1) AS toxic"),
        ).alias("value")
    )
    failed_mask = reduce(
        operator.add,
        (
            F.when(fails, 1 << bit).otherwise(0)
            for bit, fails in enumerate(filters.values())
        ),
    )
    metrics = compute_document_metrics(docs, part_col)
    labelled = Lookup(label_flags).attach(
        metrics, F.col("doc_id"), "label", F.struct(*metrics.columns)
    )
    failure_counts = labelled.groupBy("part", failed_mask.alias("failed")).agg(
        F.count("*").alias("n_docs"),
        *(F.count_if(f"label.{flag}").alias(f"n_{flag}") for flag in ("good", "toxic")),
    )
    return _evaluate_filter_orders(failure_counts, list(filters))


def _evaluate_filter_orders(
    failure_counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Evaluate every filter order from counts per ``part`` and ``failed`` bitmask, where bit i is the i-th filter."""
    orders = ",".join(map("".join, permutations(filter_names)))
    steps = (
        failure_counts.withColumn(
            "filter_order", F.explode(F.split(F.lit(orders), ","))
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filter_names)))))
        .withColumn("filter", F.substring("filter_order", F.col("step"), 1))
    )

    def to_bitmask(names: Column) -> Column:
        return reduce(
            operator.add,
            (
                names.contains(name).cast("int") * (1 << bit)
                for bit, name in enumerate(filter_names)
            ),
        )

    current_mask = to_bitmask(F.col("filter"))
    earlier_mask = to_bitmask(F.left("filter_order", F.col("step") - 1))
    fails, already_removed = (
        F.col("failed").bitwiseAND(mask) > 0 for mask in (current_mask, earlier_mask)
    )
    metric_specs = {
        "kept": (~fails & ~already_removed, "n_docs"),
        "removed": (fails & ~already_removed, "n_docs"),
        "redundant": (fails & already_removed, "n_docs"),
        "unique_fails": (F.col("failed") == current_mask, "n_docs"),
        "good_lost": (fails & ~already_removed, "n_good"),
        "toxic_lost": (fails & ~already_removed, "n_toxic"),
    }
    totals = steps.groupBy("part", "filter_order", "step", "filter").agg(
        *(
            F.sum(condition.cast("long") * F.col(count_col)).alias(name)
            for name, (condition, count_col) in metric_specs.items()
        )
    )
    shapley = (
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    )
    return totals.select(
        "part", "filter_order", "step", *metric_specs, shapley, "filter"
    )
