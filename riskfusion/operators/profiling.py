"""Exact descriptive statistics: summaries, quartiles, box plots, histograms, category counts and pivots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.operators.ranking import add_row_numbers, running_total
from riskfusion.presets import Period
from riskfusion.session import create_local_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5
# Absolute tolerance for floating-point error in outlier fences, bin edges and skewness.
TOLERANCE = 1e-9


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), name: str = "feature"
) -> DataFrame:
    """Unpivot numeric columns to long format: the ``by`` columns, the column name in ``name``, and ``value``."""
    numeric_df = df.selectExpr(
        *by, *(f"double({column}) AS {column}" for column in columns)
    )
    return numeric_df.unpivot(list(by), list(columns), name, "value")


def summarize_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per measure with counts, mean, sample standard deviation and range, even for empty input."""
    statistics = ", ".join(
        f"""struct('{name}' AS measure, count(*) AS n_rows, count({name}) AS n_values, avg({name}) AS mean,
                   stddev_samp({name}) AS deviation, double(min({name})) AS minimum, double(max({name})) AS maximum)"""
        for name in measures
    )
    return df.selectExpr(f"array({statistics}) AS statistics").select(
        F.inline("statistics")
    )


def compute_date_coverage(
    df: DataFrame, day: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, null date count, distinct date count and date range for each group."""
    return (
        df.groupBy(*by, (F.col(day) if isinstance(day, str) else day).alias("day"))
        .count()
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(count), 0) AS n_rows"),
            F.expr("coalesce(sum(count) FILTER (WHERE day IS NULL), 0) AS n_undated"),
            F.count("day").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, mean, standard deviation, range and exact quartiles, imputing nulls as 0."""
    counts = (
        unpivot_columns(df, columns)
        .groupBy("feature", F.zeroifnull("value").alias("value"))
        .agg(
            F.count("*").alias("count"), F.count_if(F.isnull("value")).alias("missing")
        )
    )
    cumulative_counts = running_total(counts, ["feature"], ["value"], "count")
    means = cumulative_counts.groupBy("feature").agg(
        F.expr("sum(value * count) / sum(count) AS mean")
    )
    stats_df = (
        # The means have one row per feature, so they are safe to broadcast.
        cumulative_counts.join(F.broadcast(means), "feature")
        .groupBy("feature")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum("missing").alias("n_missing"),
            F.max("mean").alias("mean"),
            F.expr(
                "sqrt(try_divide(sum(count * pow(value - mean, 2)), sum(count) - 1)) AS deviation"
            ),
            F.min("value").alias("minimum"),
            *_exact_quartiles(),
            F.max("value").alias("maximum"),
        )
    )
    return _reindex_by_feature(columns, stats_df).fillna(0, ["n_rows", "n_missing"])


def _reindex_by_feature(columns: Sequence[str], results: DataFrame) -> DataFrame:
    """Return one row per ``feature`` in ``columns``, with nulls where empty input produced no result."""
    features_df = create_local_dataframe(
        results.sparkSession, zip(columns), "feature string"
    )
    return features_df.join(F.broadcast(results), "feature", "left")


def compute_box_stats(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each column and ``by`` group.

    Whiskers extend to the most extreme values within the IQR fences.
    """
    group_cols = ["feature", by]
    counts = (
        unpivot_columns(df, columns, [by])
        .dropna()
        .groupBy(*group_cols, "value")
        .count()
    )
    cumulative_counts = running_total(counts, group_cols, ["value"], "count")
    quartiles_df = cumulative_counts.groupBy(*group_cols).agg(*_exact_quartiles())
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_margin = WHISKER_IQR_FACTOR * (q3 - q1) + TOLERANCE
    is_inlier = value.between(q1 - fence_margin, q3 + fence_margin)
    return (
        cumulative_counts.select(*group_cols, "value", "count")
        # The quartiles have one row per feature and group, so they are safe to broadcast.
        .join(F.broadcast(quartiles_df), group_cols)
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.sum("count").alias("n"),
            F.least(F.min(F.when(is_inlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("n_outliers"),
        )
        .select(
            *group_cols, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
        )
    )


def _exact_quartiles() -> list[Column]:
    """Build aggregate expressions that interpolate quartiles from a group's cumulative value counts.

    Spark's built-in exact ``percentile`` would collect every distinct value of the group in a single buffer.
    """

    def quantile_sql(probability: float) -> str:
        position = f"{probability}D * (group_size - 1)"
        lower, upper = (
            f"min(value) FILTER (WHERE running_total > {func}({position}))"
            for func in ("floor", "ceil")
        )
        return f"{lower} + max({position} % 1) * ({upper} - {lower})"

    return [
        F.expr(f"{quantile_sql(probability)} AS {name}")
        for name, probability in QUARTILES.items()
    ]


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quartiles and the exact count and range for each group and ``measure``.

    The relative rank error of the quartiles is at most 1 / ``accuracy``.
    """
    estimates = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        unpivot_columns(df, columns, by, "measure")
        .dropna()
        .groupBy(*by, "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("minimum"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("maximum"),
        )
    )


def compute_histogram(
    df: DataFrame, bins: Mapping[str, int], name: str = "feature"
) -> DataFrame:
    """Compute an equal-width histogram from min to max for each ``{column: number of bins}``, including empty bins.

    A value on an interior edge falls in the upper bin. ``df`` is scanned twice: for the ranges, then for the counts.
    """
    ranges = df.selectExpr(
        *(f"array(double(min({column})), double(max({column})))" for column in bins)
    ).first()
    bin_rows = []
    bin_exprs = dict.fromkeys(bins, F.lit(None))
    for (column, n_bins), (low, high) in zip(bins.items(), ranges):
        if low is None:
            continue
        if low == high:
            low, high = low - 0.5, high + 0.5
        width = (high - low) / n_bins
        edges = [low + bin_idx * width for bin_idx in range(n_bins)] + [high]
        bin_rows += [
            (column, bin_idx, edges[bin_idx], edges[bin_idx + 1])
            for bin_idx in range(n_bins)
        ]
        bin_idx = F.floor((F.col(column) - low) / width + TOLERANCE)
        bin_exprs[column] = F.when(bin_idx >= n_bins, n_bins - 1).otherwise(bin_idx)
    binned_df = df.select(
        *(bin_idx.cast("int").alias(column) for column, bin_idx in bin_exprs.items())
    )
    counts = (
        binned_df.unpivot([], list(bins), name, "bin")
        .groupBy(name, "bin")
        .agg(F.count("*").alias("n"))
    )
    bins_df = create_local_dataframe(
        df.sparkSession,
        bin_rows,
        f"{name} string, bin int, lower_edge double, upper_edge double",
    )
    return bins_df.join(counts, [name, "bin"], "left").fillna({"n": 0})


def feature_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's fraction of zeros, whether it is constant, and its bias-corrected sample skewness."""
    n = F.count("*").cast("double")
    is_constant = F.min("value") == F.max("value")
    skewness = F.when(
        ~is_constant & (n > 2), F.skewness("value") * F.sqrt(n * (n - 1)) / (n - 2)
    )
    audit_df = (
        unpivot_columns(df, columns)
        .groupBy("feature")
        .agg(
            (F.count_if(F.col("value") == 0) / n).alias("zero_share"),
            is_constant.alias("is_constant"),
            F.when(F.abs(skewness) <= TOLERANCE, 0.0)
            .otherwise(skewness)
            .alias("skewness"),
        )
    )
    return _reindex_by_feature(columns, audit_df)


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``field`` and non-null ``category``, for all fields in a single pass."""
    string_df = df.selectExpr(*(f"string({field}) AS {field}" for field in fields))
    categories = string_df.unpivot([], list(fields), "field", "category").dropna()
    return categories.groupBy("field", "category").agg(F.count("*").alias("n"))


def get_top_categories(
    counts: DataFrame, by: Sequence[str], limit: Column
) -> DataFrame:
    """Add each category's ``rank`` by descending ``n`` and keep the top ``limit`` per group; a null limit keeps all."""
    ranked_df = add_row_numbers(counts, by, [F.desc("n"), "category"], "rank")
    top_df = ranked_df.filter(limit.isNull() | (F.col("rank") <= limit))
    return top_df.select(*counts.columns, F.col("rank").cast("int"))


def pivot_counts(
    df: DataFrame, row: Column | str, column: str, values: Mapping[str, str]
) -> DataFrame:
    """Group by ``row`` and pivot to one count column per ``{name: value of column}``, with 0 for empty cells."""
    category = F.col(column)
    return df.groupBy(row).agg(
        *(F.count_if(category == value).alias(name) for name, value in values.items())
    )


def pivot_means(
    df: DataFrame,
    row: str,
    column: str,
    values: Mapping[str, int | str],
    measure: Column,
) -> DataFrame:
    """Group by ``row`` and pivot to one mean column per ``{name: value of column}``, with null for empty cells."""
    means = df.groupBy(row).pivot(column, list(values.values())).agg(F.avg(measure))
    return means.toDF(row, *values)


def source_coverage(
    daily_df: DataFrame,
    count_cols: Mapping[str, str],
    period: Period,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute date coverage of ``period`` and trailing missing days per series and ``{source: count column}``."""
    in_period = F.col("fecha").between(*period)

    def build_coverage_struct(source: str, count_col: str) -> Column:
        day = F.when(in_period & (F.col(count_col) > 0), F.col("fecha"))
        return F.struct(
            F.lit(source).alias("source"),
            F.count(day).alias("n_days"),
            F.max(day).alias("last_day"),
        )

    sources = F.array(
        *(
            build_coverage_struct(source, count_col)
            for source, count_col in count_cols.items()
        )
    ).alias("sources")
    return (
        daily_df.groupBy(*keys)
        .agg(sources)
        .select(*keys, F.inline("sources"))
        .select(
            *keys,
            "source",
            F.col("n_days").alias("days_with_data"),
            (F.col("n_days") / period.n_days).alias("coverage"),
            "last_day",
            F.coalesce(
                F.datediff(F.lit(period.end), "last_day"), F.lit(period.n_days)
            ).alias("days_missing_at_end"),
        )
    )
