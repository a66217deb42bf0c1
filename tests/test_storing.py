"""Tests that loads avoid redundant reads of parsed records and replace only the batches they write rows to."""

from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from crm_lake.plans.ingest.loads import ingest_incremental
from crm_lake.sources.catalog import RECORD_HISTORY
from crm_lake.sources.lake import Lake
from crm_lake.sources.table import Table
from crm_lake.streaming.ingest import stream_ingest
from tests.support import (
    BASE_TIME,
    make_timestamp,
    make_batch_id,
    make_page,
    record,
    rows,
    make_history_row,
    make_watermark,
    write_tables,
)

STALE_RECORDS = [record(str(number), make_timestamp(days=-1)) for number in range(20)]


@pytest.fixture(params=[ingest_incremental, stream_ingest])
def load(request, spark, tmp_path, lake_dir):
    """Return a page loader that first seeds the history with one leftover row for each of pages 0-3."""

    def load_pages(*pages: dict) -> DataFrame:
        existing_rows = [
            make_history_row(
                "deals", f"leftover {page_no}", batch_id=make_batch_id(page_no)
            )
            for page_no in range(4)
        ]
        data_dir = write_tables(
            tmp_path,
            api_pages=pages,
            record_history=existing_rows,
            sync_watermarks=[make_watermark(BASE_TIME)],
        )
        Lake(spark, lake_dir).adopt(data_dir, RECORD_HISTORY)
        return request.param(spark, data_dir, lake_dir)

    return load_pages


def test_replaced_batches_are_identified_without_rereading_records(load):
    original_retire = Table._retire
    columns_read = set()

    def retire_spy(table: Table, revision: int, keys: DataFrame) -> None:
        # Scanning the existing history is unavoidable, so track only the files written by this load.
        files = (
            urlparse(file).path
            for file in keys.inputFiles()
            if "record_history.parquet" not in file
        )
        columns_read.update(
            name for file in files for name in pq.read_schema(file).names
        )
        original_retire(table, revision, keys)

    with patch.object(Table, "_retire", retire_spy):
        history = load(make_page(0, [*STALE_RECORDS, record("new")]))
    assert rows(history, "id") == [
        ("leftover 1",),
        ("leftover 2",),
        ("leftover 3",),
        ("new",),
    ]
    assert columns_read and "payload" not in columns_read


def test_empty_invalid_and_null_key_pages_do_not_replace_batches(spark, load, lake_dir):
    page_with_duplicates = make_page(
        2, [record("new"), *STALE_RECORDS, record("new")], more=True
    )
    history = load(
        make_page(0, [], more=True),
        make_page(0, [record("no tenant")], tenant_id=None),
        make_page(1, STALE_RECORDS, more=True),
        *[page_with_duplicates] * 2,
        make_page(3, [], body=None),
    )
    assert rows(history, "id") == [
        ("leftover 0",),
        ("leftover 1",),
        ("leftover 3",),
        ("new",),
        ("new",),
    ]
    commits = rows(
        Lake(spark, lake_dir).commits.read(), "page_no", "n_records", "max_updated_at"
    )
    assert commits == [(0, 0, None), (1, 0, make_timestamp(days=-1)), (2, 2, BASE_TIME)]
