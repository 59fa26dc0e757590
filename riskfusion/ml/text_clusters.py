"""Text clustering with k-means on TF-IDF vectors.

The most frequent terms dominate the cluster structure, so restarts run on those terms only, which bounds centroid
size. The best restart is then refined over the full vocabulary, with the centroids kept in a DataFrame.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfusion.ml import tfidf
from riskfusion.ml.sparse_kmeans import fit_centroids, encode_sparse_row
from riskfusion.operators.cleaning import dedupe_first
from riskfusion.operators.splits import bounded_sample
from riskfusion.session import create_local_dataframe, repartition_for_parallelism
from riskfusion.storage import Scratch, store

N_RESTARTS = 10
MAX_CLUSTERS = 200
# Maximum number of centroid values across all restarts. Each task receives and returns all of them.
CENTRE_VALUES = 200_000
INIT_SAMPLE_SIZE = 2000
MAX_LLOYD_ITERATIONS = 300
# Lloyd's algorithm converges when at most this fraction of texts would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.005
N_TOP_TERMS = 10

_CLUSTER_SCHEMA = "cluster int, n_texts bigint, inertia double, top_terms array<string>"


class TextClusteringResult(NamedTuple):
    """``members`` holds each text's ``cluster`` and centroid ``distance``; ``clusters`` summarises each cluster."""

    members: DataFrame
    clusters: DataFrame


def cluster_texts(
    rows: DataFrame, text: str = "text", n_clusters: int = 10
) -> TextClusteringResult:
    """Cluster the distinct texts that contain at least one term. Texts are not weighted by ``n_records``.

    No cluster is empty: with fewer distinct vectors than ``n_clusters``, each forms its own cluster. Clusters are
    numbered by their first text in code point order. ``top_terms`` lists the terms with the highest centroid weights.
    """
    if not 1 <= n_clusters <= MAX_CLUSTERS:
        raise ValueError(f"n_clusters must be from 1 to {MAX_CLUSTERS}")
    spark = rows.sparkSession
    distinct_df = (
        rows.filter(tfidf.has_term(text))
        .groupBy(F.col(text).alias("text"))
        .agg(F.count("*").alias("n_records"))
    )
    with Scratch(spark) as scratch:
        texts_df = scratch.store(
            distinct_df.withColumn("id", F.monotonically_increasing_id())
        )
        if not (n_texts := texts_df.count()):
            members_df = create_local_dataframe(
                spark, [], "text string, n_records bigint, cluster int, distance double"
            )
            return TextClusteringResult(
                members_df, create_local_dataframe(spark, [], _CLUSTER_SCHEMA)
            )
        term_counts_df = tfidf.count_terms(
            repartition_for_parallelism(texts_df), "text", ["id"]
        )
        idf_df = scratch.store(tfidf.compute_idf(term_counts_df, n_texts))
        tfidf_df = scratch.store(
            tfidf.compute_tfidf_vectors(term_counts_df, idf_df, "id")
        )
        initial_centroids_df = _fit_initial_centroids(
            texts_df, n_texts, tfidf_df, idf_df, n_clusters
        )
        distances_df = _compute_centroid_distances(
            texts_df.select("id", F.lit(0).alias("cluster")),
            tfidf_df,
            initial_centroids_df,
            n_clusters,
        )
        assignments_df, centroids_df = _run_lloyd_iterations(
            texts_df,
            distances_df.selectExpr("id", "nearest AS cluster"),
            tfidf_df,
            n_clusters,
            scratch,
        )
        return _build_clustering_result(
            texts_df.join(assignments_df, "id"), centroids_df
        )


def _fit_initial_centroids(
    texts_df: DataFrame, n_texts: int, tfidf_df: DataFrame, idf_df: DataFrame, k: int
) -> DataFrame:
    """Return the best restart's centroids as a ``means`` array per ``term``, with nulls for empty clusters."""
    spark = texts_df.sparkSession
    frequent_terms = [
        row.term
        for row in idf_df.orderBy("idf", "term").take(CENTRE_VALUES // (k * N_RESTARTS))
    ]
    term_index_df = F.broadcast(
        create_local_dataframe(
            spark, enumerate(frequent_terms), "position double, term string"
        )
    )
    sparse_entry = F.when(F.isnotnull("position"), F.array("position", "value"))
    vectors = tfidf_df.join(term_index_df, "term", "left").groupBy("id")
    vectors = vectors.agg(
        encode_sparse_row(F.collect_list(sparse_entry), len(frequent_terms)).alias(
            "row"
        )
    )
    sample_df = vectors.join(
        bounded_sample(texts_df, ["text"], INIT_SAMPLE_SIZE, n_texts), "id"
    ).orderBy("text")
    centroids = fit_centroids(vectors, sample_df, len(frequent_terms), k, N_RESTARTS)
    padded_means = (
        values + [None] * (k - len(centroids)) for values in centroids.T.tolist()
    )
    return create_local_dataframe(
        spark, zip(frequent_terms, padded_means), "term string, means array<double>"
    )


def _run_lloyd_iterations(
    texts_df: DataFrame,
    assignments_df: DataFrame,
    tfidf_df: DataFrame,
    k: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Run Lloyd's algorithm over the full vocabulary and return the assignments and centroids.

    An empty cluster is reseeded with the text farthest from its assigned centroid.
    """
    for _ in range(MAX_LLOYD_ITERATIONS):
        assignments_df = scratch.store(assignments_df)
        cluster_sizes = dict(assignments_df.groupBy("cluster").count().collect())
        mean_exprs = (
            f"sum(if(cluster = {i}, value, 0)) / {cluster_sizes.get(i, 'NULL')}"
            for i in range(k)
        )
        by_term = tfidf_df.join(assignments_df, "id").groupBy("term")
        centroids_df = scratch.store(
            by_term.agg(F.expr(f"array({', '.join(mean_exprs)}) AS means"))
        )
        distances_df = scratch.store(
            _compute_centroid_distances(assignments_df, tfidf_df, centroids_df, k)
        )
        (reassignment_rate,) = distances_df.selectExpr(
            "avg(int(cluster != nearest))"
        ).first()
        empty_clusters = sorted(set(range(k)) - set(cluster_sizes))
        sq_dist = F.round("square", 9)
        outlier = (
            distances_df.filter(sq_dist > 0)
            .join(texts_df, "id")
            .orderBy(sq_dist.desc(), "text")
            .first()
            if empty_clusters
            else None
        )
        if (
            reassignment_rate <= (0 if empty_clusters else CONVERGENCE_TOLERANCE)
            and not outlier
        ):
            break
        cluster_expr = (
            f"if(id = {outlier.id}, {empty_clusters[0]}, nearest)"
            if outlier
            else "nearest"
        )
        assignments_df = distances_df.selectExpr("id", f"{cluster_expr} AS cluster")
    return distances_df, centroids_df


def _compute_centroid_distances(
    assignments_df: DataFrame, tfidf_df: DataFrame, centroids_df: DataFrame, k: int
) -> DataFrame:
    """Return each text's ``cluster``, its squared distance to that centroid (``square``) and ``nearest`` cluster."""
    sq_norms = dict(
        centroids_df.select(F.posexplode("means"))
        .groupBy("pos")
        .agg(F.sum(F.col("col") ** 2))
        .collect()
    )
    dot_products = tfidf.join_vocabulary(tfidf_df, centroids_df, "id", 8 * k).groupBy(
        "id"
    )
    dot_products = dot_products.agg(
        tfidf.aggregate_dot_products("means", k).alias("products")
    )
    sq_distances = (
        1 + F.lit(sq_norms[i]) - 2 * F.coalesce(F.col("products")[i], F.lit(0.0))
        for i in range(k)
    )
    rounded = F.transform("squares", lambda sq_dist: F.round(sq_dist, 9))
    nearest = (
        (F.array_position(rounded, F.array_min(rounded)) - 1)
        .cast("int")
        .alias("nearest")
    )
    distances_df = assignments_df.join(dot_products, "id", "left").withColumn(
        "squares", F.array(*sq_distances)
    )
    return distances_df.select(
        "id",
        "cluster",
        F.expr("greatest(round(squares[cluster], 14), 0D) AS square"),
        nearest,
    )


def _build_clustering_result(
    members_df: DataFrame, centroids_df: DataFrame
) -> TextClusteringResult:
    stats_df = members_df.groupBy("cluster").agg(
        F.min("text").alias("first"), F.count("*"), F.sum("square")
    )
    sorted_stats = sorted(stats_df.collect(), key=lambda row: row["first"])
    weights_df = centroids_df.select(
        "term", F.posexplode("means").alias("cluster", "mean")
    ).filter("mean > 0")
    ranked_df = weights_df.withColumn("rank", F.struct(-F.round("mean", 12), "term"))
    grouped_top_terms = dedupe_first(
        ranked_df, ["cluster"], ["rank"], N_TOP_TERMS
    ).groupBy("cluster")
    top_terms = dict(
        grouped_top_terms.agg(F.sort_array(F.collect_list("rank"))["term"]).collect()
    )
    cluster_rows = (
        (new_id, size, inertia, top_terms[old_id])
        for new_id, (old_id, _, size, inertia) in enumerate(sorted_stats)
    )
    new_id = (
        F.array_position(
            F.lit([row.cluster for row in sorted_stats]), F.col("cluster")
        ).cast("int")
        - 1
    )
    renumbered_df = members_df.select(
        "text", "n_records", new_id.alias("cluster"), F.sqrt("square").alias("distance")
    )
    return TextClusteringResult(
        store(renumbered_df),
        create_local_dataframe(members_df.sparkSession, cluster_rows, _CLUSTER_SCHEMA),
    )
