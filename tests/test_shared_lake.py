"""Tests that jobs, streams and views sharing a lake lose no data and read only committed, undeleted rows."""

import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from crm_lake.plans.deals.report import build_report, current_records, deal_report
from crm_lake.plans.deals.views import publish_lake_views
from crm_lake.plans.history.maintenance import (
    compact_lake,
    expire_history,
    purge_tenant,
)
from crm_lake.plans.ingest.loads import (
    commit_watermarks,
    ingest_incremental,
    replace_batches,
)
from crm_lake.schemas import HISTORY
from crm_lake.sources.catalog import CURRENT_RECORDS, DEAL_CONTRIBUTIONS, RECORD_HISTORY
from crm_lake.sources.lake import Lake
from crm_lake.streaming.records import (
    stream_current_records,
    stream_deal_report,
    stream_stage_totals,
)
from tests.support import (
    TENANT,
    make_batch_id,
    crash_before_writing,
    make_page,
    parquet_files,
    record,
    rows,
    make_run,
    make_history_row,
    write_tables,
)


@pytest.fixture
def deals(spark):
    def make_deal_history(batch_id: str = "new", **amounts: int):
        history_rows = [
            make_history_row("deals", deal_id, {"amount": amount}, batch_id=batch_id)
            for deal_id, amount in amounts.items()
        ]
        return spark.createDataFrame(history_rows, HISTORY)

    return make_deal_history


def ids(lake: Lake) -> list[str]:
    return [record_id for record_id, in rows(lake.history.read(), "id")]


def test_interleaved_loads_expiry_and_purges_preserve_current_rows(
    spark, tmp_path, lake_dir
):
    history = [make_history_row("deals", "old", day=day) for day in (-300, -200)] + [
        make_history_row("deals", "left", batch_id=make_batch_id(0))
    ]
    data_dir = write_tables(
        tmp_path,
        record_history=history,
        api_pages=[make_page(0, [record("new")])],
        scan_runs=[make_run()],
    )
    lake = Lake(spark, lake_dir)
    commit_watermarks(spark, data_dir, lake_dir)
    ingest_incremental(spark, data_dir, lake_dir)
    assert ids(lake) == ["new", "old", "old"]

    for n_expired in (1, 0):
        assert rows(
            expire_history(spark, data_dir, lake_dir), "kept_rows", "expired_rows"
        ) == [(2, n_expired)]
    assert (
        purge_tenant(spark, data_dir, lake_dir, tenant="nobody")
        .filter("rows_removed > 0")
        .isEmpty()
    )
    assert ids(lake) == ["new", "old"] and rows(lake.runs.read(), "status") == [
        ("completed",)
    ]


def test_small_update_does_not_copy_or_read_unrelated_history(
    spark, tmp_path, lake_dir, deals
):
    data_dir = write_tables(
        tmp_path,
        record_history=[make_history_row("tickets", "t")],
        api_pages=[make_page(0, [record("o")], resource="owners")],
    )
    replace_batches(spark, data_dir, lake_dir)
    history = Lake(spark, lake_dir).history
    [file] = parquet_files(f"{history.path}/rows")
    # Corrupt the file so that any attempt to read it fails.
    file.write_bytes(b"no Parquet")
    history.replace(deals(d=1))
    assert rows(history.read_near(deals(d=1)), "id") == [("d",)]


@pytest.mark.parametrize(
    ("stream", "batch"),
    [(stream_current_records, current_records), (stream_deal_report, deal_report)],
)
def test_lake_stream_matches_equivalent_batch_job(
    spark, tmp_path, lake_dir, deals, stream, batch
):
    history = [
        make_history_row("deals", "gone", tenant_id="purged"),
        make_history_row("deals", "replaced", batch_id="b"),
        make_history_row("deals", "1"),
    ]
    lake = Lake(spark, lake_dir).adopt(
        write_tables(tmp_path, record_history=history), RECORD_HISTORY
    )

    def assert_stream_matches_batch(n_rows: int) -> None:
        stream_rows = rows(stream(spark, lake_dir, lake_dir))
        assert (
            stream_rows == rows(batch(spark, lake_dir)) and len(stream_rows) == n_rows
        )

    lake.history.replace(deals("b", a=1))
    with crash_before_writing("record_history"):
        lake.history.append(deals(unpublished=2))
    assert_stream_matches_batch(3)
    lake.history.append(deals(b=3))
    compact_lake(spark, lake_dir)
    assert_stream_matches_batch(4)
    purge_tenant(spark, lake_dir, lake_dir, tenant="purged")
    assert_stream_matches_batch(3)


def test_stream_with_new_checkpoint_rebuilds_stage_totals(
    spark, tmp_path, lake_dir, deals
):
    Lake(spark, lake_dir).history.append(deals(a=5))
    stream_stage_totals(spark, lake_dir, lake_dir)
    target_lake = Lake(spark, str(tmp_path / "moved"))
    purge_tenant(spark, lake_dir, target_lake.root, tenant="nobody")
    target_lake.history.append(deals(b=7))
    assert rows(stream_stage_totals(spark, target_lake.root, target_lake.root)) == [
        (TENANT, "", 2, Decimal("12.00"))
    ]
    changed_keys = spark.createDataFrame(
        [(TENANT, "b")], "tenant_id string, deal_id string"
    )
    assert rows(target_lake[DEAL_CONTRIBUTIONS].read_near(changed_keys), "deal_id") == [
        ("b",)
    ]


def test_continuous_stream_processes_lake_revisions_as_they_are_published(
    spark, lake_dir, deals
):
    lake = Lake(spark, lake_dir)
    lake.history.append(deals(a=1))

    def wait_for_records(n_records: int) -> None:
        deadline = time.monotonic() + 120
        while lake[CURRENT_RECORDS].read().count() != n_records:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_current_records, spark, lake_dir, lake_dir, every="5 seconds"
        )
        try:
            wait_for_records(1)
            lake.history.append(deals(b=2))
            wait_for_records(2)
        finally:
            while not stream_future.done() or spark.streams.active:
                for query in spark.streams.active:
                    query.stop()


def test_views_reflect_subsequent_loads_across_sessions(
    spark, awkward_dir, lake_dir, deals
):
    lake = Lake(spark, lake_dir).adopt(awkward_dir, RECORD_HISTORY)
    other_session = spark.newSession()
    assert publish_lake_views(spark, lake_dir, "shared").count() == 3

    def assert_view_matches_history() -> None:
        for session in (spark, other_session):
            assert rows(session.table("shared.record_history")) == rows(
                lake.history.read()
            )

    assert_view_matches_history()
    lake.history.append(deals(replaced=1))
    lake.history.replace(deals(a=12345678.5))
    with crash_before_writing("record_history"):
        lake.history.replace(deals(unpublished=2))
    assert_view_matches_history()
    assert rows(other_session.table("shared.deal_report")) == rows(
        build_report(lake.history.read())
    )
    assert rows(other_session.table("shared.current_records")) == rows(
        current_records(spark, lake_dir)
    )
    lake.history.compact_recent()
    assert_view_matches_history()
    publish_lake_views(spark, lake_dir, "shared")
    lake.history.compact()
    assert_view_matches_history()
