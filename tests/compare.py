"""Test helpers for collecting results and asserting on them."""

from __future__ import annotations

import contextlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from allotment.sources.filesystem import Location
from allotment.sources.tables import SCHEMAS


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func(case)`` for all cases in a thread pool and return the completed futures.

    Small jobs are dominated by scheduling overhead, so this saves minutes.
    """
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _to_multiset(table: pa.Table) -> Counter:
    rows = (row.values() for row in table.to_pylist())
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that ``result`` has the same columns and rows as the DuckDB query over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert _to_multiset(actual) == _to_multiset(expected)


def assert_valid_sales(df: DataFrame, requests, cap: int = 3) -> dict[str, str]:
    """Assert that ``df`` satisfies all sales constraints, and return the buyer of each sold item."""
    rows = collect_sorted_tuples(df, "item_id", "person_id")
    assert len(rows) == len(dict(rows))
    sales = {item: person for item, person in rows if person is not None}
    assert set(sales.items()) <= {(row.item_id, row.person_id) for row in requests}
    assert max(Counter(sales.values()).values(), default=0) <= cap
    return sales


def assert_maximal(sales: dict[str, str], requests, cap: int = 3) -> None:
    """Assert that no person below the cap has a request for an unsold item."""
    purchase_counts = Counter(sales.values())
    assert all(
        row.item_id in sales or purchase_counts[row.person_id] == cap
        for row in requests
    )


@contextlib.contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Inject and expect a failure at the ``number``-th table commit, after the data is written but before it is visible."""
    original_touch, calls = Location.touch, []

    def touch_or_fail(location: Location) -> None:
        calls.append(location)
        if len(calls) == number:
            raise OSError("stopped by the test")
        original_touch(location)

    with mock.patch.object(Location, "touch", touch_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_scan_metric(df: DataFrame, metric: str = "numOutputRows") -> int:
    """Execute a single-table filter query and return a scan metric, by default the number of rows read from files."""
    df = df.select("*")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric)
        .value()
    )
