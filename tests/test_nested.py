"""Tests that tenant-partitioned tables use Spark's directory layout without per-file work on the driver."""

import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crm_lake.plans.history.maintenance import compact_lake, purge_tenant
from crm_lake.schemas import HISTORY, INT, TEXT, TEXTS, TIME, columns
from crm_lake.sources import nested
from crm_lake.sources.catalog import LANDING
from crm_lake.sources.lake import Lake
from crm_lake.sources.landing import land_batches
from crm_lake.sources.nested import read_nested, write_nested
from tests.support import (
    crash_before_writing,
    make_page,
    parquet_files,
    record,
    rows,
    settings,
    write_tables,
)

SCHEMA = columns(kind=TEXT, month=TEXT, n=INT, tags=TEXTS, seen_at=TIME)
PARTITION_COLUMNS = ["kind", "month"]
# Synthetic partition values that need escaping or special handling in a path.
EDGE_CASE_KINDS = [
    None,
    "",
    "..",
    "a/b",
    "a=b",
    "%41",
    "a+b c",
    "x:y?#*",
    "[{^}]\\",
    "line\nbreak",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1500, 1, 2, tzinfo=UTC),
    datetime(9000, 1, 2, 3, 4, 5, 6000, tzinfo=UTC),
]


@pytest.fixture(params=["mounted", "other store"])
def root(request, spark, tmp_path):
    """Yield `tmp_path` as a file URI or as a ViewFS URI that only Spark can open."""
    mount_table_id = hashlib.sha256(bytes(tmp_path)).hexdigest()[:16]
    with settings(
        spark, {f"fs.viewfs.mounttable.s{mount_table_id}.link./root": tmp_path.as_uri()}
    ):
        yield (
            tmp_path.as_uri()
            if request.param == "mounted"
            else f"viewfs://s{mount_table_id}/root"
        )


def make_tenant_pages(tenants, page_no: int = 0) -> list[dict]:
    return [
        make_page(page_no, [record(id) for id in "312"], tenant_id=tenant)
        for tenant in tenants
    ]


def list_partition_dirs(path: Path) -> set[Path]:
    return {file.parent.relative_to(path) for file in parquet_files(path)}


def test_landed_files_are_listed_only_on_executors(spark, tmp_path, lake_dir):
    tenants = [f"tenant-{i}" for i in range(50)]
    batches_df = land_batches(
        spark, write_tables(tmp_path, api_pages=make_tenant_pages(tenants)), lake_dir
    )
    tenant_hashes = sorted(
        hashlib.sha256(tenant.encode()).hexdigest() for tenant in tenants
    )
    assert rows(batches_df, "tenant", "n_rows", "min_id", "max_id") == [
        (tenant_hash, 3, "1", "3") for tenant_hash in tenant_hashes
    ]
    assert len(parquet_files(lake_dir)) == len(tenants)
    assert batches_df.inputFiles() == []


def test_landed_files_are_read_without_partition_discovery(spark, tmp_path, root):
    batches_df = land_batches(
        spark, write_tables(tmp_path, api_pages=make_tenant_pages("ab")), f"{root}/lake"
    )
    assert (
        rows(batches_df, "resource", "year", "month", "n_rows")
        == [("deals", "2026", "01", 3)] * 2
    )
    # A column appears in PartitionFilters only if Spark found it through partition discovery.
    plan = (
        batches_df.filter("month = '01'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(r"PartitionFilters: \[[^]]*month#", plan)


def test_partition_layout_is_compatible_with_spark(spark, tmp_path, root):
    input_rows = [
        (kind, "01", n, ["x", None][:n], timestamp)
        for kind in EDGE_CASE_KINDS
        for n, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    input_df = spark.createDataFrame(input_rows, SCHEMA).coalesce(1)
    write_nested(input_df, f"{root}/by=tasks", PARTITION_COLUMNS, ["n"])
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        input_df.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{root}/by=spark")
    assert list_partition_dirs(tmp_path / "by=tasks") == list_partition_dirs(
        tmp_path / "by=spark"
    )
    expected = rows(input_df.replace("", None, "kind"))
    for path in (f"{root}/by=tasks", f"{root}/by=spark"):
        assert rows(spark.read.schema(SCHEMA).parquet(path), *SCHEMA.names) == expected
        assert (
            rows(read_nested(spark, [path], SCHEMA, ["by", *PARTITION_COLUMNS]))
            == expected
        )


def test_writes_one_sorted_compressed_file_per_partition_across_arrow_batches(
    spark, tmp_path
):
    input_df = spark.range(15_000, numPartitions=1).selectExpr(
        "'a' AS kind", "string(id % 3) AS month", "int(-id) AS n"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        write_nested(input_df, f"{tmp_path}/by=tasks", PARTITION_COLUMNS, ["n"])
    files = [pq.ParquetFile(file) for file in parquet_files(tmp_path)]
    assert [file.read()["n"].to_pylist() for file in files] == [
        sorted(range(-k, -15_000, -3)) for k in range(3)
    ]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    assert rows(
        read_nested(
            spark, [f"{tmp_path}/by=tasks"], input_df.schema, ["by", *PARTITION_COLUMNS]
        )
    ) == rows(input_df)


def test_file_write_is_atomic_and_idempotent_across_task_retries(spark, tmp_path):
    batch = pa.record_batch({"n": pa.array([1, 2], pa.int32())})
    partition_dir = f"{tmp_path}/by=tasks/kind=a/month=01"

    def yield_batch_then_fail():
        yield batch
        raise ConnectionError

    with patch.object(nested.TaskContext, "get") as mock_get_context:
        mock_get_context().partitionId.return_value = 0
        mock_get_context().taskAttemptId.side_effect = range(3)
        with pytest.raises(ConnectionError):
            nested._write_file(partition_dir, yield_batch_then_fail(), batch.schema)
        assert parquet_files(tmp_path) == []
        for _ in range(2):
            nested._write_file(partition_dir, iter([batch]), batch.schema)
    assert rows(
        read_nested(
            spark, [f"{tmp_path}/by=tasks"], columns(n=INT), ["by", *PARTITION_COLUMNS]
        )
    ) == [(1,), (2,)]


def test_batches_are_preserved_after_crash_compaction_and_purge_of_another_tenant(
    spark, tmp_path_factory, lake_dir
):
    def land_pages(page_no: int):
        data_dir = write_tables(
            tmp_path_factory.mktemp("pages"),
            api_pages=make_tenant_pages("ab", page_no) + make_tenant_pages("ab"),
        )
        return land_batches(spark, data_dir, lake_dir)

    land_pages(0)
    with crash_before_writing(LANDING.name):
        land_pages(1)
    land_pages(1)
    assert rows(land_pages(2), "n_rows") == [(3,)] * 6
    landing = Lake(spark, lake_dir)[LANDING]
    landed_rows = rows(landing.read())
    retained_rows = rows(landing.read().filter("tenant_id = 'b'"), *HISTORY.names)
    compact_lake(spark, lake_dir)
    assert len(landing.live_markers()) == 2 and rows(landing.read()) == landed_rows
    purge_tenant(
        spark,
        write_tables(tmp_path_factory.mktemp("pages"), api_pages=[]),
        lake_dir,
        tenant="a",
    )
    assert (
        len(retained_rows) == 9
        and rows(landing.read(), *HISTORY.names) == retained_rows
    )
