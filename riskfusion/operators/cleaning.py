"""Type coercion, missing-value handling and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfusion.schemas import Schema

# A cast alone would also accept NaN, infinities, hexadecimal numbers and type suffixes such as "1d".
_EXTRACT_NUMBER_SQL = r"regexp_extract({0}, r'(?U)^\s*([-+.0-9eE]+)\s*$', 1)"
_WHOLE_NUMBER_SQL = f"get(filter(array(try_cast({_EXTRACT_NUMBER_SQL} AS decimal(38, 19))), number -> number % 1 = 0), 0)"
_CAST_INTEGER_SQL = (
    f"coalesce(try_cast({{0}} AS {{1}}), try_cast({_WHOLE_NUMBER_SQL} AS {{1}}))"
)
_CAST_SQL_BY_TYPE = {
    "string": "{0}",
    "double": f"try_cast({_EXTRACT_NUMBER_SQL} AS double)",
    "int": _CAST_INTEGER_SQL,
    "bigint": _CAST_INTEGER_SQL,
    "boolean": r"CASE WHEN {0} RLIKE r'(?i)^(true|false)\z' THEN boolean({0}) END",
    "date": r"CASE WHEN {0} RLIKE r'^(?!0000)\d\d\d\d-\d\d-\d\d\z' THEN try_cast({0} AS date) END",
    "array<int>": f"transform(from_json({{0}}, 'array<string>'), item -> {_CAST_INTEGER_SQL.format('item', 'int')})",
}


def coerce_types(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the string columns named in ``schema`` to their declared types; invalid values become null.

    Numbers may be padded with whitespace. ``3.0`` casts to the integer 3, while ``3.5`` becomes null. Booleans are
    ``true`` or ``false`` (case-insensitive), dates are ``yyyy-MM-dd`` and arrays are JSON.
    """
    cast_exprs = {
        name: _CAST_SQL_BY_TYPE[dtype].format(f"`{name}`", dtype)
        for name, dtype in schema.items()
    }
    return _replace_columns(df, cast_exprs)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark orders NaN above every number, so it would exceed any threshold."""
    return _replace_columns(
        df,
        {
            name: f"nanvl(`{name}`, NULL)"
            for name, dtype in df.dtypes
            if dtype == "double"
        },
    )


def _replace_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def dedupe_first(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], keep: int = 1
) -> DataFrame:
    """Deduplicate by ``key``, retaining the first ``keep`` rows per key when sorted by ``order``.

    Spark applies the limit before and after the shuffle, so even a hot key shuffles at most ``keep`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(f"_position <= {keep}")
        .drop("_position")
    )


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs_by_name: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``tag_col`` column with each row's source name."""
    return union_sources(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )
