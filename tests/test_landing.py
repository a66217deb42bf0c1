"""Tests that landing shuffles each page once and still splits a skewed feed across tasks."""

import re
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from crm_lake.operators.skew import GROUP_LIMIT_SETTING, estimate_skew
from crm_lake.sources import table
from crm_lake.sources.catalog import LANDING
from crm_lake.sources.lake import Lake
from crm_lake.sources.landing import land_batches
from crm_lake.sources.nested import write_nested
from tests.support import (
    TENANT,
    make_timestamp,
    make_association_page,
    make_page,
    parquet_files,
    record,
    rows,
    settings,
    write_tables,
)

# Ten full pages per task.
SMALL_TASK_CONF = {GROUP_LIMIT_SETTING: "1000"}


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_shuffles_pages_once_and_writes_one_file_per_partition(
    spark, tmp_path, lake_dir
):
    pages = [
        make_page(
            page_no,
            [record(str(page_no))],
            tenant_id=tenant,
            extracted_at=make_timestamp(days=5 * page_no),
        )
        for tenant in "abc"
        for page_no in range(10)
    ]
    plans = []

    def capture_plan_and_write(records_df, *args) -> None:
        plans.append(records_df._jdf.queryExecution().executedPlan().toString())
        write_nested(records_df, *args)

    data_dir = write_tables(
        tmp_path,
        api_pages=pages * 2,
        association_pages=[make_association_page("0", 0, ["c"], tenant_id="a")],
    )
    with patch.object(table, "write_nested", capture_plan_and_write):
        assert rows(land_batches(spark, data_dir, lake_dir), "n_rows") == [(1,)] * 30
    plan_above_scan = re.sub(r"#\d+L?", "", plans[0].partition("FileScan")[0])
    assert re.findall(r"Exchange \w+\((.*), \d+\)", plan_above_scan) == [
        "tenant_id, resource"
    ]
    assert (
        list(Counter(file.parent for file in parquet_files(lake_dir)).values())
        == [1] * 6
    )


def test_skewed_feed_is_written_by_multiple_tasks(spark, tmp_path, lake_dir):
    for start_page in range(0, 80, 20):
        pages = [
            make_page(page_no, [record(str(page_no))])
            for page_no in range(start_page, start_page + 20)
        ]
        data_dir = write_tables(tmp_path, api_pages=pages)
    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    with settings(
        spark,
        SMALL_TASK_CONF | {f"spark.sql.adaptive.{key}": "1k" for key in size_keys},
    ):
        assert rows(land_batches(spark, data_dir, lake_dir), "n_rows") == [(1,)] * 80
    assert max(pq.read_metadata(file).num_rows for file in parquet_files(lake_dir)) < 40


def test_handles_null_duplicate_and_empty_pages_regardless_of_feed_size(
    spark, tmp_path, lake_dir
):
    edge_case_pages = [
        make_page(0, [record("1"), record("1"), record(None)]),
        make_page(1, []),
        make_page(2, [], body=None),
    ]
    copies_by_tenant = {TENANT: 20, "small": 2, None: 2}
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            page | {"tenant_id": tenant}
            for tenant, n in copies_by_tenant.items()
            for page in edge_case_pages * n
        ],
        association_pages=[
            make_association_page("1", 0, ["c"], tenant_id=tenant)
            for tenant in copies_by_tenant
        ]
        * 2,
    )
    with settings(spark, SMALL_TASK_CONF):
        assert rows(land_batches(spark, data_dir, lake_dir), "n_rows") == [(2,)] * 3
    landed_rows = rows(
        Lake(spark, lake_dir)[LANDING].read(), "tenant_id", "company_ids"
    )
    assert (
        landed_rows == [(None, [])] * 2 + [("small", ["c"])] * 2 + [(TENANT, ["c"])] * 2
    )


def test_empty_input_writes_no_files(spark, tmp_path, lake_dir):
    assert (
        rows(land_batches(spark, write_tables(tmp_path), lake_dir))
        == parquet_files(lake_dir)
        == []
    )


def test_task_count_scales_with_non_skewed_rows(spark):
    keys_df = spark.range(30_000).selectExpr("least(id, 20000) AS key")
    with settings(spark, SMALL_TASK_CONF):
        is_skewed, n_tasks = estimate_skew(keys_df, ["key"])
    assert n_tasks == 20 and keys_df.filter(~is_skewed).filter("key = 20000").isEmpty()
