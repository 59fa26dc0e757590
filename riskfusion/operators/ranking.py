"""Ranks, running totals and forward fills over groups that may be too large for a single task.

A window partitioned by such a group would sort the whole group in one task. These operators range-partition the rows
instead, so each partition only needs an offset from the preceding ones. Regardless of data size, the offset table has
fewer rows than the number of partitions plus the number of groups, so it is broadcast.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfusion.session import create_local_dataframe
from riskfusion.storage import checkpoint

SortOrder = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order: SortOrder, output_col: str = "row_no"
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``, plus ``group_size``. ``order`` must have no ties."""
    partitioned_df = _range_partition(df, by, order)
    totals = partitioned_df.groupBy(*by, "_slice").agg(
        F.count("*").alias("_total"), F.min("_position").alias("_first")
    )
    numbered_df = _add_partition_offsets(partitioned_df, totals, by).withColumn(
        output_col, F.expr("_before + _position - _first + 1")
    )
    return numbered_df.select(*df.columns, output_col, "group_size")


def running_total(
    df: DataFrame, by: Sequence[str], order: SortOrder, weight: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight`` per group, and ``group_size``, its total."""
    partitioned_df = _range_partition(df, by, order)
    totals = partitioned_df.groupBy(*by, "_slice").agg(F.sum(weight).alias("_total"))
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sum = (F.col("_before") + F.sum(weight).over(running_window)).alias(
        "running_total"
    )
    return _add_partition_offsets(partitioned_df, totals, by).select(
        *df.columns, cumulative_sum, "group_size"
    )


def forward_fill(
    df: DataFrame, by: Sequence[str], order: SortOrder, column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the previous non-null value in the group. On a union, this is an as-of join.

    At most one value carries over into a partition: the last non-null one before it, applied only to its own group.
    """
    partitioned_df = _range_partition(df, by, order)
    group_key = F.struct(*by)
    non_null_entry = F.when(
        F.isnotnull(column),
        F.struct("_position", group_key.alias("group"), F.col(column).alias("value")),
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = partitioned_df.groupBy("_slice").agg(
        F.max(non_null_entry).alias("_last")
    )
    carryover_df = carryover_df.select(
        "_slice",
        F.last("_last", ignorenulls=True).over(preceding_window).alias("_inherited"),
    )
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_value = F.coalesce(
        F.last(column, ignorenulls=True).over(running_window),
        F.when(F.col("_inherited.group") == group_key, F.col("_inherited.value")),
    )
    return (
        partitioned_df.join(F.broadcast(carryover_df), "_slice")
        .withColumn(column, filled_value)
        .select(*df.columns)
    )


def get_top_k_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order`` with their ``rank``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def _range_partition(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_slice`` and an increasing ``_position``.

    Spark resamples range bounds on every action, so the result is checkpointed to keep the partitions stable.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _add_partition_offsets(
    partitioned_df: DataFrame, totals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the ``totals`` columns, ``_before`` (the group's total over preceding partitions) and ``group_size``."""
    group_totals, offset_rows = Counter(), []
    for row in sorted(totals.collect(), key=lambda row: row["_slice"]):
        offset_rows.append((*row, group_totals[row[: len(by)]]))
        group_totals[row[: len(by)]] += row["_total"]
    rows = ((*row, group_totals[row[: len(by)]]) for row in offset_rows)
    offsets = create_local_dataframe(
        partitioned_df.sparkSession,
        rows,
        f"{totals.schema.toDDL()}, _before bigint, group_size bigint",
    )
    return partitioned_df.join(F.broadcast(offsets), [*by, "_slice"])
