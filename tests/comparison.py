"""Compare query results, ignoring row order and floating-point rounding error in sums."""

import math
from collections import defaultdict
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from kerbside.sources.tables import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b


def _group_by_exact_values(rows: DataFrame | Iterable) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in (
        collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    ):
        groups[
            repr([value for value in row if not isinstance(value, (float, list))])
        ].append(row)
    return groups


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    actual = _group_by_exact_values(actual)
    expected = _group_by_exact_values(expected)
    unexpected, missing = [], []
    for key in actual.keys() | expected.keys():
        unmatched = sorted(expected[key], key=repr)
        for row in sorted(actual[key], key=repr):
            match_index = next(
                (
                    i
                    for i, candidate in enumerate(unmatched)
                    if _is_close(row, candidate, tolerance)
                ),
                None,
            )
            if match_index is None:
                unexpected.append(row)
            else:
                del unmatched[match_index]
        missing += unmatched
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result. Values rounded to eight decimals may differ in the last digit."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall(), tolerance=2e-8)
