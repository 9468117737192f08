"""Helpers for building input tables, running the SQL statements and comparing results.

The sample dealers, clients and addresses are synthetic test data.
"""

import csv
import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from lotwatch.plans.statements import load_statements
from lotwatch.sources.schemas import SCHEMAS

STATEMENTS = load_statements()
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(day: int, hour: float = 0) -> datetime:
    """Return a UTC timestamp for the given day and hour of January 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day - 1, hours=hour
    )


def scrape(scrape_id: int, day: int = 10, **fields) -> dict:
    defaults = dict(
        job="scheduled", source="a", region="North", mark="Aro", url="search"
    )
    return (
        dict(
            defaults,
            scrape_id=scrape_id,
            captured_at=make_timestamp(day),
            received_at=make_timestamp(day, 1),
        )
        | fields
    )


def make_offer(
    scrape_id: int,
    arrival_seq: int,
    dealer: str | None = "Rival",
    price: int = 100_000,
    **fields,
) -> dict:
    vehicle_fields = dict(
        mark_model="Aro One",
        complectation="Base",
        modification="1.6",
        year="2023",
        in_stock="В наличии",
    )
    listing_fields = dict(
        dealer=dealer,
        price_with_discount=str(price),
        price_no_discount=str(price),
        link=f"ad-{arrival_seq}",
    )
    return (
        dict(scrape_id=scrape_id, arrival_seq=arrival_seq)
        | vehicle_fields
        | listing_fields
        | fields
    )


def make_task(task_id: int, **fields) -> dict:
    client_fields = dict(
        client="Client", dealer_name="Own", emails="sales@client.example"
    )
    return (
        dict(
            client_fields,
            task_id=task_id,
            job="scheduled",
            active="да",
            site="картест",
            url="search",
        )
        | fields
    )


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append rows to each given table as a new Parquet file, and create any other missing tables as empty."""
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if table in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Run ``check`` concurrently for every selected ``case`` in a module, since small jobs mostly wait."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            (case := item.callspec.params["case"]): pool.submit(check, *case)
            for item in items
        }
    finally:
        pool.shutdown(cancel_futures=True)


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    return connection.sql(sql).to_arrow_table().to_pylist()


def run_named_query(data_dir: Path | str, name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB and return its rows."""
    return run_sql(connect(data_dir), STATEMENTS[name])


def read_table_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def read_sheet(path: Path, separator: str = ",") -> list[list[str]]:
    """Read the rows of a CSV file, or of a directory's part files concatenated in order."""
    part_files = sorted(path.glob("part-*.csv")) if path.is_dir() else [path]
    text = b"".join(part_file.read_bytes() for part_file in part_files).decode()
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=separator))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free query and return the number of rows decoded by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(values: Iterable) -> tuple:
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value for value in values
    ]
    return tuple(
        (value is None, float(f"{value:.12g}") if isinstance(value, float) else value)
        for value in normalized
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that the DataFrame has the expected columns in order and the expected rows in any order."""
    actual = collect_rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if expected:
        assert df.columns == list(expected[0]), df.columns
    sorted_rows = [
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
