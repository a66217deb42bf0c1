"""Helpers for building small test tables and comparing results with DuckDB reference queries."""

import hashlib
import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from crm_lake.expected import expected_sql, shared_definitions_sql
from crm_lake.sources.catalog import ALL_TABLES, CORE_TABLES
from crm_lake.sources.table import Table

BASE_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
TENANT, RUN = "tenant-a", "run-1"
CORE_SCHEMAS = {layout.name: layout.schema for layout in CORE_TABLES}
ALL_SCHEMAS = {layout.name: layout.schema for layout in ALL_TABLES}
JSON_COLUMNS = ("properties", "payload", "record_json")


def make_timestamp(**offset: float) -> datetime:
    """Return a timestamp at the given offset from the start of 2026."""
    return BASE_TIME + timedelta(**offset)


def make_batch_id(
    page_no: int, resource: str = "deals", run: str = RUN, tenant: str = TENANT
) -> str:
    return hashlib.sha256(
        "\0".join([tenant, run, resource, str(page_no)]).encode()
    ).hexdigest()


def record(
    id: str | None, updated_at: datetime | None = BASE_TIME, companies=(), **properties
) -> dict:
    """Build a record in the provider's API format."""
    api_record = {"id": id, "properties": properties}
    if updated_at:
        api_record["updatedAt"] = updated_at.isoformat()
    if companies:
        api_record["associations"] = {
            "companies": {"results": [{"id": company_id} for company_id in companies]}
        }
    return api_record


def body(results: list, after: str | None = None) -> str:
    return json.dumps(
        {"results": results} | ({"paging": {"next": {"after": after}}} if after else {})
    )


def make_page(
    page_no: int, results: list, more: bool = False, resource: str = "deals", **columns
) -> dict:
    """Build a captured API page. Page n uses the request cursor "c<n>"; page 0 has no cursor."""
    return {
        "tenant_id": TENANT,
        "scan_id": RUN,
        "resource": resource,
        "page_no": page_no,
        "request_cursor": f"c{page_no}" if page_no else None,
        "extracted_at": make_timestamp(days=1, seconds=page_no),
        "body": body(results, f"c{page_no + 1}" if more else None),
    } | columns


def make_association_page(
    deal_id: str, number: int, companies: list, after: str | None = None, **columns
) -> dict:
    """Build a continuation page of a deal's company associations. Page n uses the request cursor "a<n>"."""
    return {
        "tenant_id": TENANT,
        "scan_id": RUN,
        "page_no": 0,
        "deal_id": deal_id,
        "assoc_page_no": number,
        "request_cursor": f"a{number}",
        "fetched_at": make_timestamp(days=1),
        "body": body([{"id": company_id} for company_id in companies], after),
    } | columns


def make_history_row(
    resource: str, id: str, properties: dict | None = None, day: float = 0, **columns
) -> dict:
    """Build a history row updated, and by default extracted, `day` days after the start of 2026."""
    payload = {
        "id": id,
        "properties": properties,
        "archived": columns.get("archived", False),
    }
    return {
        "id": id,
        "resource": resource,
        "properties": json.dumps(properties, sort_keys=True),
        "payload": json.dumps(payload, sort_keys=True),
        "company_ids": [],
        "archived": False,
        "scan_id": RUN,
        "tenant_id": TENANT,
        "updated_at": make_timestamp(days=day),
        "extracted_at": make_timestamp(days=day),
        "batch_id": f"batch-{day}",
    } | columns


def make_run(
    scan_id: str = RUN, status: str = "running", resources=("deals",), **columns
) -> dict:
    return {
        "scan_id": scan_id,
        "tenant_id": TENANT,
        "status": status,
        "resources": list(resources),
        "page_size": 100,
        "created_at": make_timestamp(days=1),
        "error": None,
    } | columns


def make_commit(
    page_no: int,
    n_records: int = 1,
    more: bool = True,
    resource: str = "deals",
    **columns,
) -> dict:
    return {
        "tenant_id": TENANT,
        "scan_id": RUN,
        "resource": resource,
        "page_no": page_no,
        "n_records": n_records,
        "next_cursor": f"c{page_no + 1}" if more else None,
        "max_updated_at": BASE_TIME,
        "committed_at": make_timestamp(days=1, seconds=page_no),
    } | columns


def make_watermark(
    watermark_at: datetime, resource: str = "deals", tenant_id: str = TENANT
) -> dict:
    return {"tenant_id": tenant_id, "resource": resource, "watermark_at": watermark_at}


def append_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in the data directory."""
    for name, table_rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(table_rows, to_arrow_schema(ALL_SCHEMAS[name]))
        # Spark ignores underscore-prefixed files, so a running stream never reads a partially written file.
        filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(table, table_dir / f"_{filename}")
        (table_dir / f"_{filename}").rename(table_dir / filename)
    return str(data_dir)


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Create a data directory with all core tables, leaving unspecified tables empty."""
    return append_tables(
        base_dir / "data", **({name: [] for name in CORE_SCHEMAS} | tables)
    )


def frame(spark: SparkSession, schema: str, values: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow."""
    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    row_dicts = [dict(zip(arrow_schema.names, row)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def write_json_lines(directory: Path, *lines: dict) -> str:
    """Create a directory containing a single JSON Lines file."""
    directory.mkdir()
    (directory / "lines.json").write_text(
        "".join(f"{json.dumps(line)}\n" for line in lines)
    )
    return str(directory)


def parquet_files(directory: Path | str) -> list[Path]:
    return sorted(path for path in Path(directory).rglob("*.parquet") if path.is_file())


def checksum_files(directory: Path | str) -> dict[Path, str]:
    """Return a checksum for every file under the directory, so tests can verify that nothing changed."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: hashlib.sha256(path.read_bytes()).hexdigest() for path in files}


def rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with timestamps in UTC."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _to_comparable_rows(table: pa.Table) -> list[tuple]:
    def normalize_value(name: str, value):
        if name in JSON_COLUMNS:
            return json.dumps(
                json.loads(value, parse_float=_normalize_number), sort_keys=True
            )
        return value

    # Put floating-point columns last so that rounding differences cannot change the row order.
    column_names = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return sorted(
        (
            tuple(normalize_value(name, row[name]) for name in column_names)
            for row in table.to_pylist()
        ),
        key=_sort_key,
    )


def _normalize_number(text: str) -> float | int:
    return int(Decimal(text)) if float(text).is_integer() else float(text)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        _to_comparable_rows(actual), _to_comparable_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert actual.num_rows == expected.num_rows


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the directory's core tables registered as views."""
    connection = duckdb.connect()
    for name in CORE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the shared SQL definitions loaded."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(shared_definitions_sql()).sql(sql).to_arrow_table()


def assert_matches_reference_sql(
    job: Callable, result_df: DataFrame, data_dir: str
) -> int:
    """Assert that a job's result matches its DuckDB reference query, and return the row count."""
    expected = run_query(data_dir, expected_sql(job))
    assert_same_table(result_df.toArrow(), expected)
    return expected.num_rows


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def crash_before_writing(table_name: str) -> Iterator[None]:
    """Inject and expect a crash after the table's files are written but before they are published."""
    original_publish = Table._publish

    def publish_or_crash(table: Table, *args) -> DataFrame:
        if table.layout.name == table_name:
            raise SimulatedCrash(f"crashed at {table_name}")
        return original_publish(table, *args)

    with patch.object(Table, "_publish", publish_or_crash), pytest.raises(
        Exception, match="crashed at"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
