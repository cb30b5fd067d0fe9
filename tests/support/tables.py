"""Helpers to write small input tables and to read tables and results independently of Spark's time zone."""

import math
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kumopost.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(day: date, hours: float = 0) -> datetime:
    """Return the timestamp `hours` hours after midnight UTC on `day`."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
        hours=hours
    )


def add_file(data_dir, table: str, rows) -> None:
    """Append row tuples to a table as a new Parquet file."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(","))
        ]
    )
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir, **tables) -> str:
    """Write every input table, empty unless its rows are given."""
    for table in SCHEMAS:
        add_file(data_dir, table, tables.pop(table, []))
    assert not tables
    return str(data_dir)


def records(data_dir, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_tuples(table) -> list[tuple]:
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.register(table, pq.read_table(table_path(data_dir, table)))
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_counts, expected_counts = (
        Counter(rows if isinstance(rows, list) else collect_tuples(rows))
        for rows in (actual, expected)
    )

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    extra, missing = (
        sorted(rows.elements(), key=non_float_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(extra) == len(missing) and all(
        all(map(is_close, *pair)) for pair in zip(extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows like {extra[:3]}; {len(missing)} missing rows like {missing[:3]}"
