"""Joins against date spines, category lists, bounding boxes and observation windows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.dates import (
    SECONDS_PER_DAY,
    date_to_yyyymmdd,
    epoch_seconds,
    start_of_day_stamp,
    stamp_range,
)
from riskfusion.functions.geo import region_of, within_box
from riskfusion.operators.cleaning import union_sources
from riskfusion.operators.lookup import Lookup
from riskfusion.presets import DAYTIME_HOURS, BoundingBox, Period
from riskfusion.session import create_local_dataframe
from riskfusion.storage import store

GRID_DEGREES = 2


def build_date_spine(
    spark: SparkSession, period: Period, series_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per day of the period as ``fecha``, repeated for each row of ``series_df`` if provided."""
    days = F.explode(
        F.sequence(F.lit(period.start), F.lit(period.end), F.expr("INTERVAL 1 DAY"))
    ).alias("fecha")
    return (
        spark.range(0, 1, numPartitions=1).select(days)
        if series_df is None
        else series_df.select("*", days)
    )


def join_daily_rollups(spine_df: DataFrame, rollups: Iterable[DataFrame]) -> DataFrame:
    """Left-join rollups to the date spine, dropping days outside it and filling numeric nulls with 0.

    A day with missing data thus looks like one with no activity; ``profiling.source_coverage`` tells them apart. Each
    rollup has one row per key and its own columns, so a union and a single aggregation can merge any number of them.
    """
    unioned_df = union_sources(
        [spine_df.withColumn("_on_spine", F.lit(True)), *rollups]
    )
    agg_exprs = (
        F.expr(f"max({column}) AS {column}")
        for column in unioned_df.columns
        if column not in spine_df.columns
    )
    return (
        unioned_df.groupBy(*spine_df.columns)
        .agg(*agg_exprs)
        .filter("_on_spine")
        .drop("_on_spine")
        .fillna(0)
    )


def overwrite_days(days: DataFrame, recount: DataFrame) -> DataFrame:
    """Update ``days`` with the non-null values of ``recount`` on matching dates."""
    update_cols = {
        column: f"_fresh_{column}" for column in recount.columns if column != "fecha"
    }
    joined_df = days.join(recount.withColumnsRenamed(update_cols), "fecha", "left")
    return joined_df.withColumns(
        {column: F.coalesce(update_cols[column], column) for column in update_cols}
    ).select(*days.columns)


def find_pending_days(
    period: Period, loaded_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return the period's days not yet loaded, with their midnight timestamps. ``timestamp_col`` is yyyyMMddHHmmss."""
    in_period_df = loaded_df.filter(F.col(timestamp_col).between(*stamp_range(*period)))
    loaded_days_df = in_period_df.selectExpr(
        f"{timestamp_col} div 1000000 AS loaded_day"
    ).distinct()
    spine_df = build_date_spine(loaded_df.sparkSession, period)
    pending_df = spine_df.join(
        loaded_days_df, date_to_yyyymmdd("fecha") == F.col("loaded_day"), "left_anti"
    )
    return pending_df.withColumn("file_stamp", start_of_day_stamp("fecha"))


def reindex_categories(
    df: DataFrame,
    categories: Sequence[str],
    index_col: str,
    name_col: str,
    start: int = 0,
) -> DataFrame:
    """Reindex to a fixed category list, returning one row per category with its ``index_col`` and ``name_col``.

    ``df`` must contain one of the two columns. Missing categories get nulls, and unlisted ones are dropped.
    """
    categories_df = create_local_dataframe(
        df.sparkSession,
        enumerate(categories, start),
        f"{index_col} int, {name_col} string",
    )
    return categories_df.join(
        df, index_col if index_col in df.columns else name_col, "left"
    ).select(
        index_col,
        name_col,
        *(column for column in df.columns if column not in (index_col, name_col)),
    )


def attach_labels(days: DataFrame, labels: Mapping[date, str]) -> DataFrame:
    """Add each day's ``label``, defaulting to the date as a string."""
    labels_df = create_local_dataframe(
        days.sparkSession, labels.items(), "fecha date, label string"
    )
    return days.join(labels_df, "fecha", "left").withColumn(
        "label", F.coalesce("label", F.col("fecha").cast("string"))
    )


class BoxGridIndex:
    """A spatial index of prioritised bounding boxes, keyed by the grid cells they intersect.

    Point lookup is an equi-join that never duplicates a point and tests it against nearby boxes only. The grid is
    built and materialized once for reuse across DataFrames, and its size is checked before broadcasting. If it is too
    large, the join is salted to spread the points of a hot cell across all tasks.
    """

    def __init__(self, boxes: DataFrame) -> None:
        grid_df = (
            boxes.filter("lat_min <= lat_max AND lon_min <= lon_max")
            .withColumn(
                "row",
                F.explode(
                    F.sequence(
                        _grid_axis_index("lat_min", 90), _grid_axis_index("lat_max", 90)
                    )
                ),
            )
            .withColumn(
                "column",
                F.explode(
                    F.sequence(
                        _grid_axis_index("lon_min", 180),
                        _grid_axis_index("lon_max", 180),
                    )
                ),
            )
            .groupBy(_grid_cell_id(F.col("row"), F.col("column")).alias("key"))
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("priority", "region", *BoundingBox._fields))
                ).alias("value")
            )
        )
        self._squares = Lookup(store(grid_df), F.octet_length(F.to_json("value")))

    def place(
        self,
        points_df: DataFrame,
        lat_col: str = "latitude",
        lon_col: str = "longitude",
    ) -> DataFrame:
        """Set ``region`` from the first box containing the point, by ascending priority then name; null if none does."""
        cell_id = _grid_cell_id(
            _grid_axis_index(lat_col, 90), _grid_axis_index(lon_col, 180)
        )
        first_match = F.get(
            F.filter("_boxes", lambda box: within_box(box, lat_col, lon_col)), 0
        )
        joined_df = self._squares.attach(points_df, cell_id, "_boxes", F.struct("*"))
        return joined_df.withColumn("region", first_match["region"]).drop("_boxes")


def assign_region(
    points_df: DataFrame, boxes: DataFrame, lat_col: str, lon_col: str
) -> DataFrame:
    """Set each point's ``region`` from ``boxes``, using the default labels for unmatched and unknown positions."""
    assigned_df = BoxGridIndex(boxes).place(points_df, lat_col, lon_col)
    return assigned_df.withColumn(
        "region", F.coalesce("region", region_of({}, lat_col, lon_col))
    )


def _grid_cell_id(row: Column, column: Column) -> Column:
    return row * (360 // GRID_DEGREES + 1) + column


def _grid_axis_index(coord_col: str, limit: int) -> Column:
    """Return a coordinate's grid index, clamping out-of-range values to keep the grid finite."""
    return F.expr(
        f"floor(least(greatest({coord_col}, {-limit}), {limit}) / {GRID_DEGREES})"
    )


def join_observation_windows(
    observations_df: DataFrame,
    labels_by_date: Mapping[date, str],
    boxes: Mapping[str, BoundingBox],
    time: str,
    hours: tuple[int, int] = DAYTIME_HOURS,
) -> DataFrame:
    """Join each observation to every window containing it. A window is one box during ``hours`` of a labelled date.

    ``time`` is in epoch seconds. Adds the window's ``fecha``, ``label``, ``region``, ``begin_ts`` and ``end_ts``.
    """
    windows_df = create_local_dataframe(
        observations_df.sparkSession,
        [
            (day, label, region, box._asdict())
            for day, label in labels_by_date.items()
            for region, box in boxes.items()
        ],
        f"fecha date, label string, region string, _box struct<{', '.join(f'{edge} double' for edge in BoundingBox._fields)}>",
    ).withColumns(
        {
            "begin_ts": epoch_seconds("fecha", hours[0]),
            "end_ts": epoch_seconds("fecha", hours[1]),
        }
    )
    same_day = F.floor(F.col(time) / SECONDS_PER_DAY) == F.unix_date("fecha")
    in_window = F.col(time).between(F.col("begin_ts"), F.col("end_ts")) & within_box(
        F.col("_box")
    )
    # Safe to broadcast: there is only one row per date and box passed in.
    return observations_df.join(F.broadcast(windows_df), same_day & in_window).drop(
        "_box"
    )
