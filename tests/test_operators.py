from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskfusion.operators import correlation, joins, profiling, ranking, splits, windows
from riskfusion.presets import Period
from riskfusion.session import create_local_dataframe
from tests.helpers import make_input_table, rows

NEW_YEAR = date(2024, 1, 1)


def make_daily_series(spark, values):
    return create_local_dataframe(
        spark,
        [(NEW_YEAR + timedelta(offset), x) for offset, x in enumerate(values)],
        "fecha date, x double",
    )


def make_numeric_df(spark, pdf):
    records = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    return create_local_dataframe(
        spark, records, ", ".join(f"{name} double" for name in pdf)
    ).repartition(3)


def test_rollup_join_fills_gaps_and_drops_dates_outside_spine(spark):
    spine_df = joins.build_date_spine(spark, Period(date(2023, 12, 31), NEW_YEAR))
    assert rows(
        joins.join_daily_rollups(spine_df, [make_daily_series(spark, [5, 6])])
    ) == [(date(2023, 12, 31), 0), (NEW_YEAR, 5)]


def test_region_assignment_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    bounds = (
        np.sort(rng.integers(-24, 24, (40, 2, 2)) / 2, axis=2).reshape(40, 4).tolist()
    )
    bounds += [[80.0, 500.0, 170.0, 1e300], [5.0, 1.0, 0.0, 9.0]]
    boxes = [(i % 7, f"box{i}", *box) for i, box in enumerate(bounds)]
    columns = ("priority", "region", "lat_min", "lat_max", "lon_min", "lon_max")
    points = [
        *(rng.integers(-28, 28, (400, 2)) / 2).tolist(),
        [91.0, 181.0],
        [501.0, 181.0],
    ]
    assignments = joins.assign_region(
        create_local_dataframe(spark, points, "lat double, lon double"),
        make_input_table(
            spark, "watch_boxes", [dict(zip(columns, box)) for box in boxes]
        ),
        "lat",
        "lon",
    ).collect()
    assert len(assignments) == len(points)
    for lat, lon, region in assignments:
        containing_boxes = [
            box for box in boxes if box[2] <= lat <= box[3] and box[4] <= lon <= box[5]
        ]
        assert region == (
            min(containing_boxes)[1] if containing_boxes else "region_amplia"
        )


def test_trailing_mean_excludes_current_day(spark):
    means_df = windows.add_trailing_means(make_daily_series(spark, range(1, 11)), ["x"])
    assert [mean for _, mean in rows(means_df, "fecha", "x_ma7")] == [
        0,
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    ("n_days", "sizes"),
    [(366, (219, 73, 74)), (358, (214, 71, 73)), (4, (2, 0, 2)), (1, (0, 0, 1))],
)
def test_temporal_split_sizes(spark, n_days, sizes):
    actual = [
        split
        for _, split in rows(
            splits.temporal_split(make_daily_series(spark, range(n_days))),
            "fecha",
            "split",
        )
    ]
    assert actual == [
        name for name, size in zip(("train", "val", "test"), sizes) for _ in range(size)
    ]


def test_folds_without_training_data_are_skipped(spark):
    assert splits.build_expanding_folds(make_daily_series(spark, range(120))) == [
        (5, date(2024, 3, 1), date(2024, 4, 29))
    ]
    assert splits.assign_fold_roles(make_daily_series(spark, range(5)), []).isEmpty()


def test_row_numbers_and_running_totals_span_partitions(spark, many_slices):
    df = spark.range(500).selectExpr(
        "id", "if(id % 10 = 0, 'rare', 'hot') AS kind", "id % 3 + 1 AS weight"
    )
    expected = df.toPandas().sort_values("id", ascending=False)
    by_kind = expected.groupby("kind")
    numbered_df = ranking.add_row_numbers(df, ["kind"], [F.desc("id")])
    expected_row_numbers = zip(
        expected.id, by_kind.cumcount() + 1, by_kind.id.transform("size")
    )
    assert rows(numbered_df, "id", "row_no", "group_size") == sorted(
        expected_row_numbers
    )
    totals_df = ranking.running_total(df, ["kind"], [F.desc("id")], "weight")
    assert rows(totals_df, "id", "running_total") == sorted(
        zip(expected.id, by_kind.weight.cumsum())
    )


def test_stratified_holdout_is_exact_uniform_and_deterministic(spark, many_slices):
    df = spark.range(1011).selectExpr(
        "id", "CASE WHEN id < 3 THEN 2 WHEN id < 15 THEN 1 ELSE 0 END AS target"
    )
    holdout, repartitioned_holdout = (
        rows(splits.stratified_split(input_df, ["id"]).where("held_out"))
        for input_df in (df, df.repartition(7))
    )
    assert holdout == repartitioned_holdout
    assert Counter(target for _, target, _ in holdout) == {0: 199, 1: 2, 2: 1}
    assert all(
        35 < n < 65 for n in np.histogram([key for key, *_ in holdout], bins=4)[0]
    )


def test_stratified_folds_assign_remainder_to_first_folds(spark):
    df = spark.range(15).selectExpr("id", "int(id >= 12) AS target")
    folds = [fold for *_, fold in rows(splits.assign_stratified_folds(df, ["id"]))]
    assert folds == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4, 0, 1, 2]


@pytest.mark.parametrize("n", [1, 302])
def test_exact_quartiles(spark, many_slices, n):
    rng = np.random.default_rng(n)
    discrete_values = rng.choice([np.nan, 0, 1, 9], n)
    pdf = pd.DataFrame(
        {"smooth": rng.normal(size=n), "lumpy": discrete_values, "none": np.nan}
    )
    expected = pdf.fillna(0).describe().T.assign(missing=pdf.isna().sum())
    for actual_row in profiling.describe_columns(
        make_numeric_df(spark, pdf), list(pdf)
    ).collect():
        expected_row = expected.loc[
            actual_row.feature,
            ["count", "missing", "mean", "std", "min", "25%", "50%", "75%", "max"],
        ]
        assert np.array(actual_row[1:], dtype=float) == pytest.approx(
            expected_row.to_numpy(dtype=float), nan_ok=True
        )


def test_histogram_edges(spark):
    pdf = pd.DataFrame(
        {"tenths": [0, 0.1, 0.2, 0.3, 0.4], "constant": 7.0, "none": np.nan}
    )
    bins_df = profiling.compute_histogram(
        make_numeric_df(spark, pdf), {"tenths": 4, "constant": 2, "none": 3}
    )
    assert rows(bins_df.where("feature = 'constant'")) == [
        ("constant", 0, 6.5, 7.0, 0),
        ("constant", 1, 7.0, 7.5, 5),
    ]
    assert rows(bins_df.where("feature != 'constant'"), "bin", "n") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_skewness_of_sparse_columns(spark):
    pdf = pd.DataFrame(
        {f"ones{n_ones}": np.arange(366) < n_ones for n_ones in range(4)}, dtype=float
    )
    audit = rows(
        profiling.feature_audit(make_numeric_df(spark, pdf), list(pdf)),
        "feature",
        "is_constant",
        "skewness",
    )
    assert audit[0] == ("ones0", True, None)
    assert [skewness for *_, skewness in audit[1:]] == pytest.approx(
        [19.131, 13.472, 10.954], abs=1e-3
    )


def test_correlations_use_pairwise_complete_rows(spark):
    x = np.random.default_rng(0).normal(size=200)
    values_with_nans = np.where(x > 0, x**2, np.nan)
    pdf = pd.DataFrame(
        {
            "x": x,
            "far": 1e9 + x.round(),
            "gappy": values_with_nans,
            "step": np.sign(x) / 10,
            "constant": 0.1,
        }
    )
    expected = (pdf - pdf.median()).corr()
    for col_a, col_b, n, corr in correlation.compute_correlation_matrix(
        make_numeric_df(spark, pdf), list(pdf)
    ).collect():
        assert n == (pdf[col_a].notna() & pdf[col_b].notna()).sum()
        assert (np.nan if corr is None else corr) == pytest.approx(
            expected.loc[col_a, col_b], nan_ok=True
        )
