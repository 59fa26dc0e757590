"""Train/test splits and cross-validation folds for labelled daily data.

Temporal splits are computed from the distinct dates, a small set bounded by the calendar, and applied as date
predicates. Applying them needs no shuffle, and a date never spans two splits.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.numbers import seeded_hash, seeded_uniform
from riskfusion.functions.text import first_match
from riskfusion.operators.ranking import add_row_numbers
from riskfusion.presets import RISK_LEVELS, SEED

TRAIN, VAL, TEST = "train", "val", "test"


class Fold(NamedTuple):
    """A backtest fold that tests on a date range and trains on all earlier dates."""

    number: int
    first_test_day: date
    last_test_day: date

    def trains(self) -> Column:
        return F.col("fecha") < self.first_test_day

    def tests(self) -> Column:
        return F.col("fecha").between(self.first_test_day, self.last_test_day)


def get_distinct_dates(df: DataFrame, day: Column | str = "fecha") -> list[date]:
    """Return the distinct non-null dates in ascending order."""
    return sorted(
        value for (value,) in df.select(day).distinct().collect() if value is not None
    )


def temporal_split(
    df: DataFrame, train_percent: int = 60, val_percent: int = 20
) -> DataFrame:
    """Add ``split``, assigning dates chronologically to train, val and test. Train and val date counts round down."""
    dates = get_distinct_dates(df)
    n_train = len(dates) * train_percent // 100
    n_val = len(dates) * val_percent // 100
    cases = (
        (F.col("fecha") <= dates[end - 1], name)
        for name, end in ((TRAIN, n_train), (VAL, n_train + n_val))
        if end
    )
    return df.withColumn("split", first_match(cases, TEST))


def filter_splits(df: DataFrame, *names: str) -> DataFrame:
    """Return the rows in the named splits."""
    return df.filter(F.col("split").isin(*names))


def describe_splits(df: DataFrame) -> DataFrame:
    """Return the date range, row count and count per ``target`` risk level for each ``split``."""
    level_counts = (
        F.count_if(F.col("target") == code).alias(f"n_{level.lower()}")
        for code, level in enumerate(RISK_LEVELS)
    )
    summary_exprs = (
        F.min("fecha").alias("first_day"),
        F.max("fecha").alias("last_day"),
        F.count("*").alias("n_rows"),
    )
    return df.groupBy("split").agg(*summary_exprs, *level_counts)


def build_expanding_folds(
    df: DataFrame, n_folds: int = 5, test_days: int = 60
) -> list[Fold]:
    """Build consecutive expanding-window folds that test the latest dates, skipping folds with no training data."""
    dates = get_distinct_dates(df)
    starts = range(len(dates) - n_folds * test_days, len(dates), test_days)
    return [
        Fold(number, dates[start], dates[start + test_days - 1])
        for number, start in enumerate(starts, 1)
        if start > 0
    ]


def assign_fold_roles(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one row per ``fold`` that uses it, with its train or test ``role``."""
    role = F.lit(None).cast("string")
    for fold in folds:
        fold_role = F.when(fold.trains(), TRAIN).when(fold.tests(), TEST)
        role = F.when(F.col("fold") == fold.number, fold_role).otherwise(role)
    fold_numbers = F.lit([fold.number for fold in folds]).cast("array<int>")
    return (
        df.withColumn("fold", F.explode(fold_numbers))
        .withColumn("role", role)
        .filter("role IS NOT NULL")
    )


def bounded_sample(
    df: DataFrame, key: Sequence[str], size: int, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample at most ``size`` of the ``n_rows`` rows, ordered deterministically by a seeded hash of ``key``."""
    random_value = seeded_uniform(key, seed, "sample")
    return (
        df.filter(random_value < 2 * size / max(n_rows, 1))
        .orderBy(random_value)
        .limit(size)
    )


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    label: str = "target",
    percent: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Flag ``percent`` of each class as ``held_out``, exact to the nearest row and selected by a hash of ``key``."""
    ranked_df = add_row_numbers(
        df.withColumn("_lot", seeded_hash(key, seed, "holdout")),
        [label],
        ["_lot", *key],
        "_drawn",
    )
    return ranked_df.select(
        *df.columns,
        F.expr(f"_drawn <= (group_size * {percent} + 50) div 100 AS held_out"),
    )


def assign_stratified_folds(
    df: DataFrame, order: Sequence[str], label: str = "target", n_folds: int = 5
) -> DataFrame:
    """Add a 0-based ``fold``, splitting each class by ``order`` into contiguous folds whose sizes differ by at most one."""
    base_size = f"(group_size div {n_folds})"
    remainder = f"(group_size % {n_folds})"
    starts = (
        f"{fold} * {base_size} + least({fold}, {remainder})"
        for fold in range(1, n_folds)
    )
    fold_sql = " + ".join(f"int(_place > {start})" for start in starts)
    return add_row_numbers(df, [label], order, "_place").select(
        *df.columns, F.expr(f"{fold_sql} AS fold")
    )
