"""Helpers for building small test inputs and comparing results."""

import math
import os
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskfusion.plans import statements
from riskfusion.schemas import TABLES, to_ddl
from riskfusion.session import create_local_dataframe

FETCHED_AT = datetime(2024, 6, 1, tzinfo=UTC)
_DEFAULTS = {
    "http_status": 200,
    "fetched_at": FETCHED_AT,
    "requested_at": FETCHED_AT,
    "received_at": FETCHED_AT,
}


def _fill_defaults(table: str, records: Iterable[Mapping]) -> list[dict]:
    return [
        {name: (_DEFAULTS | dict(record)).get(name) for name in TABLES[table]}
        for record in records
    ]


def make_input_table(
    spark: SparkSession, table: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build an input table from partial records, filling omitted columns with defaults or nulls."""
    return create_local_dataframe(
        spark,
        (list(record.values()) for record in _fill_defaults(table, records)),
        to_ddl(TABLES[table]),
    )


def write_input_file(
    folder: Path, table: str, records: Iterable[Mapping], days_old: float = 0
) -> str:
    """Add a Parquet file, last modified ``days_old`` days ago, to an input table under ``folder``; return the folder."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table])))
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(_fill_defaults(table, records), schema), part_file
    )
    os.utime(part_file, (time.time() - days_old * 86_400,) * 2)
    return str(folder)


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def fail_after_call(
    monkeypatch: pytest.MonkeyPatch,
    target_class: type,
    method_name: str,
    call_number: int,
) -> None:
    """Patch a method to raise after its ``call_number``-th call completes, simulating an interrupted job."""
    original = getattr(target_class, method_name)
    results = []

    def failing_wrapper(*args, **kwargs):
        results.append(result := original(*args, **kwargs))
        if len(results) == call_number:
            raise InterruptedError
        return result

    monkeypatch.setattr(target_class, method_name, failing_wrapper)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=_sort_key
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_statement(name: str, folder: str, **replaced: pa.Table) -> pa.Table:
    """Run a job's SQL statement in DuckDB on the tables in ``folder``, overriding any given in ``replaced``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            if table in replaced or path.exists():
                connection.register(
                    table, replaced[table] if table in replaced else pq.read_table(path)
                )
        return pa.table(connection.sql(statements.build_query(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        _normalize_timestamps(
            table.toArrow() if isinstance(table, DataFrame) else table
        )
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, left, right in zip(actual.schema.names, actual_row, expected_row):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance
                ), (name, left, right, actual_row)
            else:
                assert left == right, (name, left, right, actual_row)


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to timezone-naive UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.schema.names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key that compares non-float values before floats, with nulls first."""
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [round(value, 6) for value in row if isinstance(value, float)]
