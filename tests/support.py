"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.definitions import get_sql_definition
from ledgerloom.sources.tables import SCHEMAS, table_location


def arrow_table(schema_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(directory: Path, **rows: list[tuple]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(SCHEMAS[name], rows.get(name, [])),
            table_location(str(directory), name),
        )
    return str(directory)


def table_rows(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_location(input_dir, name)).to_pylist()


def run_sql_definition(
    name: str, input_dir: str, **overrides: list[tuple]
) -> list[dict]:
    """Run a SQL definition in DuckDB over the tables in ``input_dir``, replacing any given in ``overrides``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if table in overrides:
                conn.register(table, arrow_table(SCHEMAS[table], overrides[table]))
            else:
                conn.read_parquet(table_location(input_dir, table)).create_view(table)
        result = conn.sql(get_sql_definition(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def list_data_files(output_dir: str, *datasets: str) -> set[Path]:
    """Return the part files of the given datasets. Spark generates new file names on every write."""
    files = [set(Path(output_dir, dataset).rglob("part-*")) for dataset in datasets]
    assert all(files), f"not all of {datasets} were written"
    return set.union(*files)


@contextmanager
def failing_once(owner: object, function: str) -> Iterator[None]:
    """Patch ``function`` to raise ``InterruptedError`` and assert that the enclosed job fails with it."""
    with mock.patch.object(
        owner, function, side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, within floating-point tolerance. Dict rows must have the same columns."""
    actual, expected = (
        records(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    if (
        actual
        and expected
        and isinstance(actual[0], dict)
        and isinstance(expected[0], dict)
    ):
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])} != {list(expected[0])}"
    actual, expected = (
        sorted(map(_values, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert _is_close(got, wanted), f"\n   got {got}\nwanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values(row: dict | tuple) -> list:
    return list(row.values() if isinstance(row, dict) else row)


def _sort_key(row: list) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
