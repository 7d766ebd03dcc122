"""Test helpers for building input datasets and comparing results."""

import io
import json
import math
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wattshed.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def make_ts(day, hour=0, minute=0):
    """Build a naive timestamp, where day 1 is 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=day - 1, hours=hour, minutes=minute)


def make_market_body(*items):
    """Build a market response JSON body from ``(ts, fields)`` pairs."""
    return json.dumps(
        {
            "items": [
                {"date": f"{ts.isoformat()}+03:00", **fields} for ts, fields in items
            ]
        }
    )


def make_market_response(
    response_id, feed, fetched_at, *items, run_id=1, area_id=1, page_no=0, status=200
):
    return (
        response_id,
        run_id,
        area_id,
        feed,
        page_no,
        1,
        fetched_at,
        status,
        make_market_body(*items),
    )


def make_vendor_body(*records):
    """Build a vendor JSON payload from ``(ts, fields)`` pairs."""
    data = [
        {"From yyyy-mm-dd hh:mm": f"{ts:%Y-%m-%d %H:%M}", **fields}
        for ts, fields in records
    ]
    return json.dumps({"data": data})


def make_zip(members):
    """Return the bytes of a ZIP archive built from ``(name, content)`` pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of the input table ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(input_dir, **tables):
    for name in SCHEMAS:
        write_rows(table_path(input_dir, name), name, tables.get(name, []))
    return str(input_dir)


def read_rows(input_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(table_path(input_dir, table_name)).to_pylist()


def read_stored_tables(output_dir):
    """Read the rows of every table under ``output_dir`` with PyArrow, bypassing the code under test."""
    return {
        marker.parent.name: [
            tuple(row.values())
            for path in marker.parent.glob("part_*/**/*.parquet")
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        for marker in Path(output_dir).glob("*/_TABLE")
    }


def list_data_files(output_dir):
    return set(Path(output_dir).glob("*/part_*/**/*.parquet"))


def assert_same_tables(actual_dir, expected_dir):
    actual = read_stored_tables(actual_dir)
    expected = read_stored_tables(expected_dir)
    assert actual.keys() == expected.keys() and any(expected.values())
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


def run_sql(input_dir, sql):
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(input_dir, name)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_float_values,
        [value is None for value in row],
        [round(value, 5) for value in row if isinstance(value, float)],
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(got, list) and isinstance(wanted, list):
        # Compare by repr so that missing readings (NaN) are treated as equal.
        return repr(got) == repr(wanted)
    return got == wanted and type(got) is type(wanted)
