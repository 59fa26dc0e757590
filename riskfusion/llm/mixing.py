"""Mixes a corpus to target weights by allocating token budgets over a domain/language/source tree and sampling."""

import base64
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfusion.llm.batches import apply_text_kernel
from riskfusion.llm.frames import select_rows_by_key, row_key
from riskfusion.operators.lookup import Lookup
from riskfusion.storage import store

LEVELS = ("domain", "lang", "source")

# Pre-tokenization pattern that byte-level BPE applies before merging.
BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY = 1_000_000


@dataclass(frozen=True)
class Recipe:
    """Target composition and size of a mixture.

    ``domains`` maps each source to its domain. ``weights`` gives, per level in ``LEVELS``, each value's weight relative
    to its siblings. Unlisted values, including null, default to 1, and values with weight 0 are excluded. The mixture
    has ``total_tokens`` tokens (default: the corpus size) and uses each document at most ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if unknown_levels := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"weights can be given for {LEVELS}, not for {sorted(unknown_levels)}"
            )
        if any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError("weights cannot be negative")
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be positive and total_tokens cannot be negative"
            )

    def leaf(self) -> Column:
        """Return a document's leaf key: a struct of its domain, language and source."""
        domain = _lookup_or_default(self.domains, F.col("source"), self.default_domain)
        return F.struct(domain.alias("domain"), "lang", "source")

    def weight(self, level: str) -> Column:
        return _lookup_or_default(self.weights.get(level, {}), F.col(level), 1).cast(
            "double"
        )


class Tokenizer(NamedTuple):
    """Expressions to count a row's tokens (``length``) and truncate a text to a given token count (``prefix``)."""

    length: Column
    prefix: Callable[[Column, Column], Column]


def word_tokenizer() -> Tokenizer:
    """Return a tokenizer that splits on ASCII whitespace."""

    def truncate(text: Column, n_words: Column) -> Column:
        return F.array_join(
            F.slice(
                F.regexp_extract_all(text, F.lit(r"\G\s*+\S++"), 0),
                1,
                n_words.cast("int"),
            ),
            "",
        )

    return Tokenizer(
        apply_text_kernel(lambda: lambda text: len(text.split()), "long"), truncate
    )


def bpe_tokenizer(spark: SparkSession, ranks_path: str) -> Tokenizer:
    """Load a byte-level BPE tokenizer from a file of base64 tokens and their ranks. Requires ``tiktoken``."""
    import tiktoken

    rank_rows = spark.read.csv(ranks_path, "token string, rank int", sep=" ").take(
        MAX_VOCABULARY + 1
    )
    if len(rank_rows) > MAX_VOCABULARY:
        raise ValueError(f"{ranks_path} has more than {MAX_VOCABULARY} tokens")
    ranks = spark.sparkContext.broadcast(
        {base64.b64decode(token): rank for token, rank in rank_rows}
    )

    def build_encoding() -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "mixture",
            pat_str=BPE_SPLIT_PATTERN,
            mergeable_ranks=ranks.value,
            special_tokens={},
        )

    def make_kernel() -> Callable[[bytes], int]:
        encode = build_encoding().encode_ordinary
        return lambda text: len(encode(text.decode(errors="replace")))

    @F.arrow_udf("string")
    def truncate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        enc = build_encoding()
        for texts, lengths in batches:
            rows = zip(texts.to_pylist(), lengths.to_pylist())
            yield pa.array(
                [
                    text and enc.decode(enc.encode_ordinary(text)[:n], "ignore")
                    for text, n in rows
                ],
                "string",
            )

    return Tokenizer(apply_text_kernel(make_kernel, "long"), truncate)


def allocate_token_budgets(leaves: DataFrame, config: Recipe) -> DataFrame:
    """Add a token ``budget`` column to ``leaves``, which must have the ``LEVELS`` columns and a token ``supply``.

    Each node's budget is split among its children by weight, capped at each subtree's capacity. A source's shortfall is
    redistributed to the other sources in its language and domain, and moves up a level only when all are exhausted.
    Budgets are integers that sum to the requested total, or to the total capacity if that is lower. Rounding ties go to
    the larger subtree, then are broken by a seeded hash. Leaves with weight 0 are excluded.
    """
    is_included = F.least(*map(config.weight, LEVELS)) > 0
    capacities = leaves.withColumn(
        "capacity",
        F.when(is_included, F.col("supply") * config.max_epochs).otherwise(0),
    )
    supply, capacity = (
        capacities.agg(F.sum("supply"), F.sum("capacity")).fillna(0).first()
    )
    total_budget = min(
        supply if config.total_tokens is None else config.total_tokens, capacity
    )

    capacities = capacities.filter("capacity > 0")
    budgets = total_budget
    for depth in range(len(LEVELS)):
        path = LEVELS[: depth + 1]
        nodes = (
            capacities
            if path == LEVELS
            else capacities.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        )
        budgets = _allocate_child_budgets(budgets, nodes, path, config)
    return budgets.select(*leaves.columns, "budget")


def build_mixture(
    docs: DataFrame, config: Recipe, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Return one row per document use, with ``domain``, ``epoch``, ``token_offset``, ``n_tokens`` and ``n_taken``.

    Each leaf's documents are put in a seeded order per epoch and taken until the budget from ``allocate_token_budgets``
    is reached. ``n_taken`` sums to the budget and is below ``n_tokens`` only for a leaf's last, truncated row.
    ``text`` is unchanged, and ``cut_text`` holds the selected prefix on truncated rows only. Tokens default to words.

    Null or empty texts are never sampled, and long texts are counted in full. A null language or source forms its own
    branch. Rows are deduplicated by id, text, language and source. Empty input gives an empty mixture, and output
    columns overwrite input columns of the same name.
    """
    doc_key = F.struct(config.leaf().alias("leaf"), row_key().alias("doc"))
    tokenizer = tokenizer or word_tokenizer()
    lengths = docs.select(
        doc_key.alias("unit"), tokenizer.length.cast("long").alias("n_tokens")
    ).filter("n_tokens > 0")
    unique_docs = store(
        lengths.groupBy("unit.leaf", "unit.doc").agg(
            F.max("n_tokens").alias("n_tokens")
        )
    )
    leaves = unique_docs.groupBy("leaf").agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs")
    )
    budgets = allocate_token_budgets(
        store(leaves.select("leaf.*", "supply", "n_docs")), config
    ).select(
        F.struct(*LEVELS).alias("key"),
        F.struct("budget", "supply", "n_docs").alias("value"),
    )
    leaf_bytes = F.octet_length(
        F.concat_ws("", *(F.col("key")[level] for level in LEVELS))
    )
    with_budgets = Lookup(store(budgets), leaf_bytes).attach(
        unique_docs, F.col("leaf"), "grant", F.col("doc")
    )

    sampled = _select_within_budget(
        with_budgets.select(*unique_docs.columns, "grant.*"), config.seed
    ).select(
        F.struct("leaf", "doc").alias("key"),
        "leaf.domain",
        "epoch",
        "token_offset",
        "n_tokens",
        "n_taken",
    )
    to_trim = F.when(F.col("n_taken") < F.col("n_tokens"), F.col("text"))
    return select_rows_by_key(docs, doc_key, sampled).withColumn(
        "cut_text", tokenizer.prefix(to_trim, F.col("n_taken"))
    )


def _lookup_or_default(
    mapping: Mapping[str, object], key: Column, default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def _allocate_child_budgets(
    parents: DataFrame | int, nodes: DataFrame, path: Sequence[str], config: Recipe
) -> DataFrame:
    """Add a ``budget`` to ``nodes``, keyed by ``path``, by splitting the budgets of ``parents`` or an integer total.

    A parent may have millions of children, so siblings of equal capacity and weight are grouped into one ``kind``.
    A parent with t tokens has at most sqrt(2t) groups of distinct capacity, plus one group per configured weight.
    """
    *ancestors, level = path
    parent_key = (
        F.array(*(F.col(name).cast("string") for name in ancestors))
        .cast("array<string>")
        .alias("parent")
    )
    keyed_nodes = nodes.withColumn(
        "kind", F.struct(parent_key, "capacity", config.weight(level).alias("weight"))
    )
    groups = (
        keyed_nodes.groupBy("kind")
        .agg(F.count("*").alias("n_alike"))
        .select("*", "kind.*")
    )
    if ancestors:
        with_parent_budget = groups.join(
            parents.select(parent_key, F.col("budget").alias("to_share")), "parent"
        )
    else:
        with_parent_budget = groups.withColumn("to_share", F.lit(parents))
    allocations = _allocate_by_water_filling(with_parent_budget).select(
        F.col("kind").alias("key"),
        F.struct("n_alike", "whole", "n_rounded_up").alias("value"),
    )
    parent_bytes = F.octet_length(F.array_join("key.parent", ""))
    joined = Lookup(store(allocations), parent_bytes).attach(
        keyed_nodes, F.col("kind"), "share", F.col(level)
    )
    ranked = _add_seeded_running_total(
        joined.select("*", "share.*"),
        ["kind"],
        "n_alike",
        [level],
        F.lit(1),
        config.seed,
    )
    return ranked.withColumn(
        "budget", F.col("whole") + (F.col("ahead") < F.col("n_rounded_up")).cast("long")
    )


def _allocate_by_water_filling(groups: DataFrame) -> DataFrame:
    """Allocate the same number of tokens per unit of weight to all siblings, capped at each one's capacity.

    Each of a group's ``n_alike`` nodes gets ``whole`` tokens, and up to ``n_rounded_up`` of them get one more.
    """
    capacity, weight, base_budget, n_nodes = map(
        F.col, ("capacity", "weight", "whole", "n_alike")
    )
    by_parent = Window.partitionBy("parent")
    spent = (
        F.sum(n_nodes * capacity).over(
            by_parent.orderBy(capacity / weight, capacity, weight)
        )
        - n_nodes * capacity
    )
    remaining_weight = F.sum(n_nodes * weight).over(
        by_parent.orderBy(-capacity / weight, -capacity, -weight)
    )
    allocated = (
        groups.withColumn("rate", (F.col("to_share") - spent) / remaining_weight)
        .withColumn("exact", F.least(capacity, weight * F.max("rate").over(by_parent)))
        .withColumn("whole", F.floor("exact"))
    )
    by_remainder = by_parent.orderBy(
        base_budget >= capacity, base_budget - F.col("exact"), -capacity, -weight
    )
    remaining_budget = F.col("to_share") - F.sum(n_nodes * base_budget).over(by_parent)
    return allocated.withColumn(
        "n_rounded_up", remaining_budget - (F.sum(n_nodes).over(by_remainder) - n_nodes)
    )


def _select_within_budget(docs: DataFrame, seed: int) -> DataFrame:
    """Return the (document, epoch) rows whose token offset falls within their leaf's budget."""
    epochs = F.sequence(F.lit(0), F.expr("(budget - 1) div supply").cast("int"))
    doc_epochs = docs.filter("budget > 0").withColumn("epoch", F.explode(epochs))
    return (
        _add_seeded_running_total(
            doc_epochs,
            ["leaf", "epoch"],
            "n_docs",
            ["epoch", "doc"],
            F.col("n_tokens"),
            seed,
        )
        .withColumn("token_offset", F.col("epoch") * F.col("supply") + F.col("ahead"))
        .filter("token_offset < budget")
        .withColumn(
            "n_taken", F.least("n_tokens", F.col("budget") - F.col("token_offset"))
        )
    )


def _add_seeded_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    id_cols: Sequence[str],
    amount: Column,
    seed: int,
) -> DataFrame:
    """Add ``ahead``, the exclusive running total of ``amount`` per group, ordered by a seeded hash of ``id_cols``.

    A group of n rows (given by ``count_col``) is hashed into about sqrt(n) buckets. Running totals are computed across
    buckets and within each one, so no window partition has to hold an entire group.
    """
    bucket_cols = [*group_cols, "slot"]
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    bucketed = df.withColumns(
        {"ticket": row_hash, "slot": F.pmod(row_hash, F.ceil(F.sqrt(count_col)))}
    )
    bucket_totals = bucketed.groupBy(*bucket_cols).agg(F.sum(amount).alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("slot")
    ) - F.col("size")
    offset_in_bucket = (
        F.sum(amount).over(Window.partitionBy(*bucket_cols).orderBy("ticket", *id_cols))
        - amount
    )
    with_offsets = bucketed.join(
        bucket_totals.select(*bucket_cols, bucket_offset.alias("slot_start")),
        bucket_cols,
    )
    return with_offsets.select(
        *df.columns, (F.col("slot_start") + offset_in_bucket).alias("ahead")
    )
