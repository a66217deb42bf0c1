"""Tests that landing, merging, compaction, retention and tenant purges are idempotent and avoid data loss."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crm_lake.plans.deals.report import current_records
from crm_lake.plans.history.maintenance import (
    compact_history,
    compact_lake,
    expire_history,
    merge_current_records,
    purge_tenant,
    start_lake,
)
from crm_lake.plans.pages.records import rejected_records
from crm_lake.schemas import CURRENT_COLUMNS, HISTORY
from crm_lake.sources.catalog import (
    CURRENT_RECORDS,
    EXPIRED_HISTORY,
    QUARANTINED_RECORDS,
)
from crm_lake.sources.lake import Lake, read_history
from crm_lake.sources.landing import land_batches, load_landed_files, write_all_text
from tests.support import (
    TENANT,
    make_timestamp,
    crash_before_writing,
    checksum_files,
    make_page,
    parquet_files,
    record,
    rows,
    make_history_row,
    write_tables,
)


def is_sorted_by(file: Path, *column_names: str) -> bool:
    keys = [
        tuple(row.values())
        for row in pq.ParquetFile(file).read(column_names).to_pylist()
    ]
    return keys == sorted(keys)


def test_landing_partitions_by_tenant_hash_and_is_idempotent(spark, tmp_path, lake_dir):
    pages = [
        make_page(
            0,
            [record(id) for id in "312"],
            extracted_at=make_timestamp(milliseconds=-1),
        ),
        make_page(1, [record(None)]),
    ]
    data_dir = write_tables(tmp_path, api_pages=pages)
    first_result = rows(land_batches(spark, data_dir, lake_dir))
    [file] = parquet_files(lake_dir)
    tenant_hash = hashlib.sha256(TENANT.encode()).hexdigest()
    assert file.parent.parts[-4:] == (
        "resource=deals",
        "year=2025",
        "month=12",
        f"tenant={tenant_hash}",
    )
    assert is_sorted_by(file, "tenant_id", "id")
    assert rows(
        land_batches(spark, data_dir, lake_dir)
    ) == first_result and parquet_files(lake_dir) == [file]


def test_all_text_layout_round_trips_and_loads_idempotently(
    spark, awkward_dir, tmp_path, lake_dir
):
    history_df = read_history(spark, awkward_dir)
    landing_dir = str(tmp_path / "landed")
    write_all_text(history_df.withColumn("bookkeeping", lit(1)), landing_dir)
    load_landed_files(spark, landing_dir, lake_dir)
    assert rows(
        load_landed_files(spark, landing_dir, lake_dir), *HISTORY.names
    ) == rows(history_df)


def test_load_fails_on_missing_files_or_invalid_timestamp(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_landed_files(spark, str(tmp_path))
    invalid_df = read_history(spark, awkward_dir).withColumns(
        {"company_ids": lit("[]"), "updated_at": lit("soon")}
    )
    invalid_df.withColumn("extracted_at", lit("2026-01-01")).write.parquet(
        str(tmp_path / "spoiled")
    )
    with pytest.raises(Exception, match="Bad updated_at"):
        load_landed_files(spark, str(tmp_path / "spoiled"))


def test_merge_is_crash_safe_and_idempotent(spark, awkward_dir, tmp_path, lake_dir):
    merge_current_records(
        spark,
        write_tables(
            tmp_path, record_history=[make_history_row("deals", "0", day=-999)]
        ),
        lake_dir,
    )
    table = Lake(spark, lake_dir)[CURRENT_RECORDS]
    initial_rows = rows(table.read())
    with crash_before_writing("current_records"):
        merge_current_records(spark, awkward_dir, lake_dir, cutoff="1970-01-01")
    assert rows(table.read()) == initial_rows

    merged_rows = rows(
        merge_current_records(spark, awkward_dir, lake_dir, cutoff="1970-01-01"),
        *CURRENT_COLUMNS,
    )
    assert len(merged_rows) == current_records(spark, awkward_dir).count() + 1
    rerun_df = merge_current_records(spark, awkward_dir, lake_dir, cutoff="1970-01-01")
    assert rows(rerun_df, *CURRENT_COLUMNS) == merged_rows
    assert rows(rerun_df.select("outcome").distinct()) == [("ignored",), ("untouched",)]


def test_compaction_combines_batches_into_sorted_files(spark, sample_dir, lake_dir):
    compacted_df = compact_history(spark, sample_dir, lake_dir)
    assert rows(compacted_df.agg(F.sum("n_loads"))) == [
        (read_history(spark, sample_dir).count(),)
    ]
    files = parquet_files(lake_dir)
    assert 0 < len(files) <= 8 and all(
        is_sorted_by(file, "tenant_id", "resource", "id") for file in files
    )


def test_in_place_expiry_is_crash_safe_and_preserves_current_records(
    spark, awkward_dir, lake_dir
):
    start_lake(spark, awkward_dir, lake_dir)
    with crash_before_writing("record_history"):
        expire_history(spark, lake_dir, lake_dir)
    expire_history(spark, lake_dir, lake_dir)
    assert (
        expire_history(spark, lake_dir, lake_dir).filter("expired_rows > 0").isEmpty()
    )

    lake = Lake(spark, lake_dir)
    full_history_df = lake.history.read().union(
        lake[EXPIRED_HISTORY].read().drop("digest")
    )
    assert rows(full_history_df) == rows(read_history(spark, awkward_dir))
    assert rows(current_records(spark, lake_dir)) == rows(
        current_records(spark, awkward_dir)
    )


def test_in_place_purge_covers_derived_tables_and_compaction_lists_obsolete_paths(
    spark, tmp_path, lake_dir
):
    tenants = [TENANT, TENANT.upper()]
    data_dir = write_tables(
        tmp_path,
        record_history=[
            make_history_row("deals", "1", tenant_id=tenant) for tenant in tenants
        ],
        api_pages=[
            make_page(0, [record(None)], tenant_id=tenant) for tenant in tenants
        ],
    )
    input_checksums = checksum_files(data_dir)
    start_lake(spark, data_dir, lake_dir)
    rejected_records(spark, lake_dir, lake_dir)
    purge_summary_df = purge_tenant(spark, lake_dir, lake_dir, tenant=TENANT).filter(
        "rows_removed > 0"
    )
    assert rows(purge_summary_df) == [
        (name, 2, 1, 1)
        for name in ("api_pages", "quarantined_records", "record_history")
    ]

    quarantine = Lake(spark, lake_dir)[QUARANTINED_RECORDS]
    assert rows(quarantine.read(), "tenant_id") == [(TENANT.upper(),)]
    assert rows(compact_lake(spark, lake_dir)) == [
        ("quarantined_records", f"{quarantine.path}/rows/revision=1")
    ]
    assert checksum_files(data_dir) == input_checksums
