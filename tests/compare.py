"""Helpers to load input tables for the reference implementation and compare its output with a DataFrame."""

import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "gps_records",
    "gps_lines",
    "bus_stops",
    "bus_fleet",
    "assignment_changes",
    "timetable",
)


def load_tables(data_dir):
    """Read the input tables into lists of rows, with timestamps as epoch milliseconds."""
    tables = {}
    for name in TABLES:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        for index, field in enumerate(table.schema):
            if pa.types.is_timestamp(field.type):
                millis = (
                    table[index]
                    .cast(pa.timestamp("ms", "UTC"), safe=False)
                    .cast(pa.int64())
                )
                table = table.set_column(index, field.name, millis)
        tables[name] = [SimpleNamespace(**row) for row in table.to_pylist()]
    return tables


def _normalize_value(value):
    if isinstance(value, datetime):
        return round(value.timestamp() * 1_000_000) // 1000
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row):
    """Sort by non-float values first, so that floating-point rounding errors don't reorder rows."""
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            abs(a) > 1e5 and math.isclose(a, b, rel_tol=2e-6)
        )
    return a == b


def collect_rows(df):
    """Collect a DataFrame's rows as tuples of normalized values."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_normalize_value(row) for row in zip(*columns, strict=True)]


def assert_same_rows(df, expected):
    """Assert that rows match in any order. Expected rows are tuples, or objects with an attribute for each column."""
    names = df.columns
    expected_rows = [
        _normalize_value(
            row if isinstance(row, tuple) else [getattr(row, name) for name in names]
        )
        for row in expected
    ]
    actual_rows = collect_rows(df)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key),
        sorted(expected_rows, key=_sort_key),
        strict=False,
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{names}: {actual_row} != {expected_row} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{names}: {len(actual_rows)} rows, {len(expected_rows)} expected"
