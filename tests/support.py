"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.model import SCHEMAS

# Test ledgers that queries can run against. SPLIT is AWKWARD with every large-scale code path forced.
SUPPLIED = "supplied"
LARGER = "larger"
EMPTY = "empty"
AWKWARD = "awkward"
SPLIT = "split"
TANGLED = "tangled"

START = datetime(2022, 9, 3)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,2)": pa.decimal128(20, 2),
}


def make_transfer(
    number: int, hours: float | None, source, dest, amount="100", **overrides
) -> dict:
    """Build a US dollar transfer record labelled as normal, timestamped `hours` after `START`."""
    return {
        "transaction_id": number,
        "txn_time": None if hours is None else START + timedelta(hours=hours),
        "form_of_payment": "ACH",
        "source_account": source,
        "source_bank": "001",
        "dest_account": dest,
        "dest_bank": "001",
        "amount_sent": Decimal(amount),
        "currency_sent": "US Dollar",
        "amount_received": Decimal(amount),
        "currency_received": "US Dollar",
        "pattern_id": 10,
        **overrides,
    }


def write_table(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every ledger table to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, in order, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_rows_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered=False
) -> None:
    """Assert that the rows are equal, allowing a small tolerance for floats."""

    def sort_key(row: Sequence) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual, expected = list(actual), list(expected)
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class QueryRun:
    """A query's result for the tables in a folder, with a DuckDB connection to the same tables."""

    def __init__(self, query: Callable, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = query(spark, folder).toArrow()

    def rows(self, *columns: str) -> list[tuple]:
        names = columns or self.table.column_names
        return list(zip(*(self.table[name].to_pylist() for name in names)))

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect(config={"threads": 2})
        for name in SCHEMAS:
            connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(name)
        return connection

    def sql(self, statement: str) -> list[tuple]:
        return self.database.sql(statement).fetchall()


def parametrize_ledgers(query: Callable, *ledgers: str):
    """Parametrize a test over `ledgers`, passing each query result through the `run` fixture."""
    return pytest.mark.parametrize(
        "run", [(query, name) for name in ledgers], ids=ledgers, indirect=True
    )
