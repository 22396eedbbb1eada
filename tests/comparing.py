"""Helpers for inspecting Spark results and comparing them with reference implementations."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from packhouse.plans.plain_sql import build_sql_statement
from packhouse.sources.tables import SCHEMAS


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(str(Path(folder, f"{table}.parquet"))).create_view(
                table
            )
        return connection.sql(statement).to_arrow_table()


def get_expected_rows(query_name: str, folder: str) -> list[dict]:
    """Run the library's named reference SQL query and return its rows."""
    return run_sql(build_sql_statement(query_name), folder).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_part_files(folder: str) -> str:
    """Concatenate the text of the part files in ``folder``, ordered by file name."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    """Assert that the DataFrame has the SQL result's columns and rows, allowing rounding error only in doubles."""
    actual = df.toArrow()
    expected = run_sql(statement, folder)
    assert actual.column_names == expected.column_names
    actual_rows = _to_sorted_rows(actual)
    expected_rows = _to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_sort_key)


def _sort_key(values: tuple | list) -> list:
    return [
        (value is None, _sort_key(value) if isinstance(value, list) else value)
        for value in values
    ]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
