"""Window features over daily time series.

Each series is identified by ``keys`` and has one row per ``fecha``, so window partition size is bounded by the number
of days regardless of table size. All features of a table share one shuffle and sort. Frames count rows, not days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskfusion.functions.dates import calendar_features
from riskfusion.functions.numbers import smoothed_ratio
from riskfusion.presets import LAGGED_FEATURES, TRAILING_MEASURES

DAYS_PER_WEEK = 7
SHOCK_EPSILON = 1e-6


def _series_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("fecha")


def add_trailing_means(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    n: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Add ``<column>_ma<n>``: the mean of up to ``n`` preceding rows, or 0 for the first row of a series."""
    trailing_window = _series_window(keys).rowsBetween(-n, -1)
    zero = F.lit(0.0)
    return df.withColumns(
        {
            f"{column}_ma{n}": F.coalesce(F.avg(column).over(trailing_window), zero)
            for column in columns
        }
    )


def rolling_mean(
    column: str, keys: Sequence[str] = (), n: int = DAYS_PER_WEEK
) -> Column:
    """Return the mean of the current and ``n - 1`` preceding rows, or null if there are fewer than ``n`` values."""
    rolling_window = _series_window(keys).rowsBetween(1 - n, 0)
    return F.when(
        F.count(column).over(rolling_window) == n, F.avg(column).over(rolling_window)
    )


def add_lag_features(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_lag1``, the previous row's value."""
    window = _series_window(keys)
    return df.withColumns(
        {f"{column}_lag1": F.lag(column).over(window) for column in columns}
    )


def add_daily_features(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add calendar columns and weekly trailing means. The means exclude the current day."""
    return add_trailing_means(
        df.withColumns(calendar_features("fecha")), TRAILING_MEASURES, keys
    )


def add_lethality_shock(
    df: DataFrame,
    keys: Sequence[str] = (),
    lagged: bool = True,
    lag_columns: Sequence[str] = LAGGED_FEATURES,
) -> DataFrame:
    """Add lethality (fatalities per event), its weekly rolling mean, the ratio of the two and lag features.

    If ``lagged``, the ratio comes from the previous row, so same-day fatalities do not leak into models. Otherwise it
    comes from the current row, for explanations. The warm-up rows at the start of each series are dropped.
    """
    window = _series_window(keys)
    lethality_index = F.col("indice_letalidad")
    lethality_mean = F.col("letalidad_ma7")
    if lagged:
        lethality_index = F.lag(lethality_index).over(window)
        lethality_mean = F.lag(lethality_mean).over(window)
    fatalities_per_event = smoothed_ratio(
        F.col("acled_region_fatalities"), F.col("acled_region_n_eventos"), 1
    )
    shock_df = (
        df.withColumn("indice_letalidad", fatalities_per_event)
        .withColumns(
            {
                "letalidad_ma7": rolling_mean("indice_letalidad", keys),
                "_day_no": F.row_number().over(window),
            }
        )
        .withColumn(
            "shock_letalidad",
            smoothed_ratio(lethality_index, lethality_mean, SHOCK_EPSILON),
        )
    )
    n_warm_up_rows = DAYS_PER_WEEK + 1 if lagged else DAYS_PER_WEEK
    return (
        add_lag_features(shock_df, lag_columns, keys)
        .filter(f"_day_no > {n_warm_up_rows}")
        .drop("_day_no")
    )


def find_consecutive_runs(
    df: DataFrame, condition: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Return rows matching ``condition``, with the ``run_start`` of each run of consecutive days (gaps and islands)."""
    window, day = _series_window(keys), F.col("fecha")
    is_run_start = ~F.datediff(day, F.lag(day).over(window)).eqNullSafe(1)
    return df.filter(condition).withColumn(
        "run_start", F.max(F.when(is_run_start, day)).over(window)
    )


def next_day(column: str, keys: Sequence[str] = ()) -> Column:
    """Return the column's value on the next calendar day, or null if the series has no row for that day."""
    window = _series_window(keys)
    return F.when(
        F.datediff(F.lead("fecha").over(window), "fecha") == 1,
        F.lead(column).over(window),
    )


def running_mean(
    value: Column, keys: Sequence[str] = (), n: int | None = None
) -> Column:
    """Return the mean of up to ``n`` rows ending at the current row, or the cumulative mean if ``n`` is None."""
    return F.avg(value).over(
        _series_window(keys).rowsBetween(
            Window.unboundedPreceding if n is None else 1 - n, 0
        )
    )
