"""Test narrative classification and clustering against dense-matrix references. Inline sample texts are synthetic."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskfusion.ml import label_metrics, text_clusters
from riskfusion.plans.models import narratives
from riskfusion.session import create_local_dataframe
from tests import brute_force
from tests.helpers import write_input_file, rows, read_records

EDGE_CASE_EVENTS = [
    ("a", 1, " Riots\xa0", "Crowd, CROWD and x 7 ٤٢ stones_thrown"),
    ("a", 2, "Battles", None),
    ("b", 1, "riots", None),
    ("c", 2, "Battles", "Shelling İn ÉTÉ and shelling"),
    ("c", 2, "Battles", "Shelling İn ÉTÉ and shelling"),
    ("d", 3, " ", "unseen crowd"),
    ("e", 4, "Protests", "été ٤٢ été"),
    ("f", 5, None, "unseen ² words"),
]


def terms(text):
    tokens = "".join(
        char if char.isalpha() or char.isdecimal() else " "
        for char in (text or "").lower()
    ).split()
    return Counter(token for token in tokens if len(token) > 1)


def vectorize_texts(texts, train_texts):
    doc_freq = pd.Series(
        Counter(term for text in train_texts for term in terms(text))
    ).sort_index()
    term_freq = pd.DataFrame(map(terms, texts), columns=doc_freq.index).fillna(0)
    tfidf = term_freq * (1 + np.log((1 + len(train_texts)) / (1 + doc_freq)))
    return tfidf.div(np.linalg.norm(tfidf, axis=1).clip(1e-9), axis=0)


def squared_distances(points, centroids):
    return (
        (points**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * points @ centroids.T
    )


def kmeans_inertia(points, k, seed):
    rng = np.random.default_rng(seed)
    centroids = points[rng.integers(len(points), size=1)]
    while len(centroids) < k:
        weights = squared_distances(points, centroids).min(axis=1).clip(0)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
        )
    for _ in range(40):
        membership = np.eye(k)[squared_distances(points, centroids).argmin(axis=1)].T
        centroids = membership @ points / membership.sum(axis=1, keepdims=True).clip(1)
    return squared_distances(points, centroids).min(axis=1).sum()


def assert_converged(assignments):
    """Check cluster numbering, distances and convergence, and return the TF-IDF vectors and centroids."""
    vectors = vectorize_texts(assignments.text, assignments.text)
    centroids = vectors.groupby(assignments.cluster).mean()
    sq_distances = squared_distances(vectors.to_numpy(), centroids.to_numpy())
    assigned_sq_distances = sq_distances[assignments.index, assignments.cluster]
    assert assignments.cluster.unique().tolist() == list(range(len(centroids)))
    np.testing.assert_allclose(
        assignments.distance**2, assigned_sq_distances, atol=1e-9
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.99
    return vectors, centroids


@pytest.fixture
def odd_events(tmp_path, no_broadcasts):
    fields = ("event_id_cnty", "event_date", "event_type", "notes")
    events = [
        dict(zip(fields, (event_id, date(2024, 1, day), *rest)))
        for event_id, day, *rest in EDGE_CASE_EVENTS
    ]
    return write_input_file(tmp_path, "conflict_events", events)


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_events"])
def test_classifier_matches_reference_before_and_after_reload(
    spark, request, tables, tmp_path
):
    inputs = request.getfixturevalue(tables)
    predictions = brute_force.to_sorted_pandas(
        narratives.narrative_classification(spark, inputs, str(tmp_path)),
        ["event_id_cnty"],
    )
    events = pd.DataFrame(read_records(inputs, "conflict_events"))
    events = events.sort_values(
        ["event_id_cnty", "notes", "event_type", "event_date"], na_position="first"
    )
    events = events.drop_duplicates("event_id_cnty", keep="last", ignore_index=True)
    labels = events.event_type.map(
        lambda event_type: (event_type or "").strip().lower() or None
    )
    dates = sorted(set(events.event_date))
    is_train = labels.notna() & (events.event_date < dates[len(dates) * 60 // 100])

    vectors = vectorize_texts(events.notes, events.notes[is_train])
    classes = sorted(set(labels[is_train]))
    complement_counts = pd.DataFrame(
        {label: 1 + vectors[is_train & (labels != label)].sum() for label in classes}
    )
    scores = (vectors @ -np.log(complement_counts / complement_counts.sum()))[
        vectors.any(axis=1)
    ]
    assert (predictions.event_date.tolist(), predictions.label.tolist()) == (
        events.event_date.tolist(),
        labels.tolist(),
    )
    assert (
        predictions.predicted.dropna().to_dict()
        == scores.round(11).idxmax(axis=1).to_dict()
    )
    assert predictions.score.dropna().to_dict() == pytest.approx(
        scores.max(axis=1).to_dict()
    )

    unlabelled_df = create_local_dataframe(
        spark, enumerate(events.notes), "count int, body string"
    )
    reloaded_predictions = brute_force.to_sorted_pandas(
        narratives.classify_narratives(unlabelled_df, f"{tmp_path}/models", "body"),
        ["count"],
    )
    assert reloaded_predictions.predicted.tolist() == predictions.predicted.tolist()


def test_predictions_are_null_without_training_data(spark, tmp_path):
    inputs = write_input_file(
        tmp_path,
        "conflict_events",
        [{"event_id_cnty": "a", "event_date": date(2024, 1, 1), "notes": "hi"}],
    )
    assert rows(narratives.narrative_classification(spark, inputs)) == [
        ("a", date(2024, 1, 1), "test", *[None] * 3)
    ]


def test_string_label_metrics_match_hand_computed_values(spark):
    confusion_counts = [
        ("a", "a", 3),
        ("a", "c", 1),
        ("b", "b", 2),
        ("b", "a", 1),
        ("b", None, 1),
    ]
    summary_df = label_metrics.compute_summary_metrics(
        create_local_dataframe(
            spark, confusion_counts, "label string, predicted string, n bigint"
        ),
        [],
    )
    assert summary_df.first() == pytest.approx(
        (8, 5 / 8, (6 / 8 + 4 / 6 + 0) / 3, (5 / 8 - 24 / 64) / (1 - 24 / 64))
    )


def test_narrative_cluster_quality_is_close_to_best_of_ten_kmeans_runs(
    spark, tiny_dir, tmp_path
):
    assignments = brute_force.to_sorted_pandas(
        narratives.narrative_clusters(spark, tiny_dir, str(tmp_path)), ["text"]
    )
    vectors, centroids = assert_converged(assignments)
    total_sum_squares = vectors.var(ddof=0).sum() * len(vectors)
    best_inertia = min(kmeans_inertia(vectors.values, 10, seed) for seed in range(10))
    assert len(centroids) == 10 and total_sum_squares - (
        assignments.distance**2
    ).sum() >= 0.9 * (total_sum_squares - best_inertia)
    for cluster, top_terms in assignments.groupby("cluster").top_terms.first().items():
        assert centroids.loc[cluster, top_terms].tolist() == pytest.approx(
            centroids.loc[cluster].nlargest(10).tolist()
        )
    note_counts = Counter(
        event["notes"]
        for event in read_records(tiny_dir, "conflict_events")
        if terms(event["notes"])
    )
    assert (
        note_counts.items()
        <= dict(zip(assignments.text, assignments.n_records)).items()
    )
    counts_by_feed = dict(
        rows(
            spark.read.parquet(f"{tmp_path}/reports/theme_records")
            .groupBy("feed")
            .sum("n_records")
        )
    )
    assert (
        len(counts_by_feed) == 4
        and sum(counts_by_feed.values()) == assignments.n_records.sum()
    )


def test_clustering_converges_on_full_vocabulary_regardless_of_partitioning(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(text_clusters, "CENTRE_VALUES", 3 * text_clusters.N_RESTARTS)
    texts = [
        "sea mine mine",
        "sea mine",
        "fire",
        "Fire!",
        "drone",
        "drone drone",
        "drone",
        "? x",
        None,
    ]
    texts_df = create_local_dataframe(spark, [(text,) for text in texts], "body string")
    baseline, repartitioned = (
        brute_force.to_sorted_pandas(
            text_clusters.cluster_texts(input_df, "body", 3).members, ["text"]
        )
        for input_df in (texts_df, texts_df.orderBy(F.desc("body")).repartition(3))
    )
    assert_converged(baseline)
    assert (
        baseline.cluster.nunique() == 3
        and baseline.cluster.tolist() == repartitioned.cluster.tolist()
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (
            ["b bb", "BB bb", "aa", "aa", "."],
            [("BB bb", 1, 0, 0.0), ("aa", 2, 1, 0.0), ("b bb", 1, 0, 0.0)],
        ),
        ([None, "x"], []),
    ],
)
def test_fewer_distinct_vectors_than_clusters(spark, texts, expected):
    assert (
        rows(
            text_clusters.cluster_texts(
                create_local_dataframe(spark, zip(texts), "text string")
            ).members
        )
        == expected
    )
