"""Jobs that run each corpus operator over the full ``documents`` table with production settings.

Jobs that take a ``model_dir`` load the model from it, or fit one and save it there if none exists.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.llm import (
    decontamination,
    filter_audit,
    importance,
    language_id,
    line_dedup,
    mixing,
    ngram_model,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
)
from riskfusion.llm.arrays import total_span_length
from riskfusion.llm.label_model import SpanClassifier
from riskfusion.llm.pii_kinds import IDENTIFIER_TYPES
from riskfusion.llm.saved import has_model, load_or_fit
from riskfusion.sources.tables import Inputs, get_table_path

# Half of the tokens come from the open web and the rest from two groups of curated sources. English has twice the
# weight of any other language.
DEFAULT_MIXTURE_CONFIG = mixing.Recipe(
    domains={
        "src1": "books",
        "src2": "books",
        "src3": "news",
        "src4": "news",
        "src5": "news",
        "src6": "news",
    },
    weights={"domain": {"web": 0.5, "news": 0.3, "books": 0.2}, "lang": {"en": 2.0}},
)


def read(spark: SparkSession, inputs: Inputs, table: str = "documents") -> DataFrame:
    return spark.read.parquet(get_table_path(inputs, table))


def held_out(n_folds: int = 3, fold: int = 1) -> Column:
    """Flag documents in the holdout fold, which is excluded from training. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def source_mixture(
    spark: SparkSession,
    inputs: Inputs,
    recipe: mixing.Recipe = DEFAULT_MIXTURE_CONFIG,
    ranks_path: str | None = None,
) -> DataFrame:
    """Build the training mixture, one row per document occurrence. Counts BPE tokens if ``ranks_path`` is set, else words."""
    return mixing.build_mixture(
        read(spark, inputs),
        recipe,
        mixing.bpe_tokenizer(spark, ranks_path) if ranks_path else None,
    )


def benchmark_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which benchmark items match."""
    return decontamination.find_contamination(
        read(spark, inputs), read(spark, inputs, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, inputs))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def personal_data_report(
    spark: SparkSession, inputs: Inputs, model_dir: str | None = None
) -> DataFrame:
    """Report PII per document: counts and a digest of the ``certain`` spans, plus a list of all spans."""
    kinds = [name for name, pii_type in IDENTIFIER_TYPES.items() if pii_type.strict]
    docs = read(spark, inputs)
    model = load_or_fit(
        spark, model_dir, "personal data classifiers", lambda: pii.fit_pii_model(docs)
    )
    scanned = pii.find_pii(
        docs, {kind: SpanClassifier(*fields) for kind, fields in model.items()}
    )
    return _build_span_report(
        scanned, F.filter("spans", lambda span: span["certain"]), kinds
    )


def boilerplate_removal(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    return line_dedup.drop_boilerplate(read(spark, inputs)).select(
        "doc_id", "source", "text", "n_lines", "n_dropped"
    )


def quality_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and the filter results for it and its source."""
    return quality_rules.apply_quality_rules(read(spark, inputs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def language_predictions(
    spark: SparkSession, inputs: Inputs, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read(spark, inputs)
    predictions = language_id.identify_language(
        docs, language_profiles(docs, model_dir)
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def language_profiles(
    docs: DataFrame, model_dir: str | None = None
) -> language_id.LanguageProfiles:
    """Load the saved language profiles, or fit them on the labelled documents in the training split."""
    fit = partial(language_id.fit_profiles, docs.filter(~held_out()))
    return load_or_fit(docs.sparkSession, model_dir, "language profiles", fit)


def quality_scores(
    spark: SparkSession, inputs: Inputs, model_dir: str | None = None
) -> DataFrame:
    """Score each document's quality using a ranker fitted on the labels in the training split."""
    doc_features = quality_classifier.describe(read(spark, inputs))

    def fit() -> quality_classifier.Ranker:
        return quality_classifier.fit_quality_ranker(
            doc_features, read(spark, inputs, "labels").filter(~held_out())
        )

    ranker = quality_classifier.Ranker(
        *load_or_fit(spark, model_dir, "quality ranker", fit)
    )
    return quality_classifier.apply_ranker(doc_features, ranker).select(
        "doc_id", held_out(), "score", "predicted"
    )


def secret_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report secrets per document: counts and a digest of the spans matched by generic rules, plus a list of all spans."""
    kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    generic_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        secret_scan.find_secrets(read(spark, inputs)), generic_spans, kinds
    )


def repeated_passage_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how many of each document's bytes are in duplicate substrings of 100+ bytes, and a digest of the rest."""
    return substring_dedup.remove_duplicate_substrings(read(spark, inputs)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report what each of the five filters removes per source at each step of every ordering, and which labels are lost."""
    return filter_audit.audit_filters(
        read(spark, inputs), read(spark, inputs, "labels")
    )


def language_model_scores(
    spark: SparkSession, inputs: Inputs, model_dir: str | None = None
) -> DataFrame:
    """Score each document's probability under a trigram model trained with one of seven folds held out."""
    docs = read(spark, inputs)
    is_held_out = held_out(n_folds=7, fold=2)
    if has_model(spark, model_dir):
        return ngram_model.score_texts(
            docs, ngram_model.NgramModel.load(spark, model_dir), ["doc_id", is_held_out]
        )
    return ngram_model.fit_and_score(
        docs, ~is_held_out, ["doc_id", is_held_out], model_dir
    )


def importance_ranks(
    spark: SparkSession, inputs: Inputs, model_dir: str | None = None
) -> DataFrame:
    """Score each document's lexical similarity to the benchmark, and rank the 10% sampled by that score."""
    target = None if has_model(spark, model_dir) else read(spark, inputs, "benchmark")
    return importance.rank_by_importance(
        read(spark, inputs), target, model_dir=model_dir
    )


JOBS = {
    job.__name__: job
    for job in (
        language_predictions,
        quality_verdicts,
        quality_scores,
        boilerplate_removal,
        simhash_groups,
        repeated_passage_report,
        benchmark_overlap,
        personal_data_report,
        secret_report,
        filter_interactions,
        language_model_scores,
        importance_ranks,
        source_mixture,
    )
}


def _build_span_report(
    scanned: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
