"""Tests that streams produce the expected result regardless of micro-batch boundaries, crashes and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crm_lake.plans.ingest.loads import ingest_incremental
from crm_lake.sources.catalog import (
    LOAD_RATE,
    QUARANTINED_PAGES,
    RECORD_HISTORY,
    STAGE_TOTALS,
)
from crm_lake.sources.lake import Lake
from crm_lake.streaming.commits import (
    stream_load_rate,
    stream_load_sessions,
    stream_run_progress,
)
from crm_lake.streaming.ingest import reconcile_commits_with_history, stream_ingest
from crm_lake.streaming.links import stream_deal_links
from crm_lake.streaming.records import (
    stream_current_records,
    stream_deal_report,
    stream_stage_totals,
)
from crm_lake.streaming.runner import BATCH_BYTES_SETTING
from tests.support import (
    assert_matches_reference_sql,
    make_timestamp,
    make_batch_id,
    make_commit,
    make_association_page,
    crash_before_writing,
    append_tables,
    make_page,
    parquet_files,
    record,
    rows,
    settings,
    make_history_row,
    write_tables,
)

# (streaming job, source tables, table whose write triggers the simulated crash)
STREAMS = [
    (stream_ingest, ["api_pages"], "page_commits"),
    (stream_deal_links, ["api_pages", "association_pages"], None),
    (stream_current_records, ["record_history"], "current_records"),
    (stream_deal_report, ["record_history"], "deal_report"),
    (stream_stage_totals, ["record_history"], "deal_contributions"),
    (stream_run_progress, ["page_commits"], "run_progress"),
    (stream_load_rate, ["page_commits"], "load_rate"),
    (stream_load_sessions, ["page_commits"], "load_sessions"),
]


def test_replay_of_written_but_uncommitted_page_is_idempotent(
    spark, tmp_path, lake_dir
):
    pages = [
        make_page(0, [record("1"), record("1")], more=True),
        make_page(1, [record(None)]),
    ]
    data_dir = write_tables(tmp_path, api_pages=pages)
    lake = Lake(spark, lake_dir)
    with crash_before_writing("page_commits"):
        stream_ingest(spark, data_dir, lake_dir)
    first_attempt = rows(lake.history.read())
    assert len(first_attempt) == 2 and lake.commits.read().isEmpty()

    append_tables(data_dir, api_pages=pages)
    assert rows(stream_ingest(spark, data_dir, lake_dir)) == first_attempt
    assert rows(
        reconcile_commits_with_history(lake), "page_no", "n_commits", "stored_rows"
    ) == [(0, 1, 2)]
    assert rows(lake[QUARANTINED_PAGES].read(), "page_no", "verdict") == [(1, "no_id")]


def test_uncommitted_rows_are_replaced_when_their_page_arrives_in_any_micro_batch(
    spark, tmp_path, lake_dir
):
    uncommitted_rows = [
        make_history_row(
            "deals", f"leftover {page_no}", batch_id=make_batch_id(page_no)
        )
        for page_no in range(3)
    ]
    first_page, second_page = (
        make_page(page_no, [record(str(page_no))]) for page_no in range(2)
    )
    data_dir = write_tables(
        tmp_path, record_history=uncommitted_rows, api_pages=[first_page]
    )
    append_tables(data_dir, api_pages=[second_page, first_page])
    lake = Lake(spark, lake_dir).adopt(data_dir, RECORD_HISTORY)
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert rows(stream_ingest(spark, data_dir, lake_dir), "id") == [
            ("0",),
            ("1",),
            ("leftover 2",),
        ]
    assert rows(
        reconcile_commits_with_history(lake), "page_no", "n_commits", "stored_rows"
    ) == [(0, 1, 1), (1, 1, 1)]
    assert (
        "Join"
        not in lake.commits.read()._jdf.queryExecution().optimizedPlan().toString()
    )


def test_backlog_is_split_into_micro_batches_without_changing_result(
    spark, tmp_path, lake_dir, awkward_tables
):
    data_dir = write_tables(tmp_path)
    history = awkward_tables["record_history"]
    for offset in range(3):
        append_tables(data_dir, record_history=history[offset::3])
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert (
            assert_matches_reference_sql(
                stream_stage_totals,
                stream_stage_totals(spark, data_dir, lake_dir),
                data_dir,
            )
            > 0
        )
    assert rows(
        Lake(spark, lake_dir)[STAGE_TOTALS].read().agg(F.max("micro_batch"))
    ) == [(3,)]


def test_continuous_stream_processes_new_files_until_stopped(spark, tmp_path, lake_dir):
    data_dir = write_tables(tmp_path, page_commits=[make_commit(0)] * 25_000)
    load_rate_table = Lake(spark, lake_dir)[LOAD_RATE]

    def wait_for_pages(n_pages: int) -> None:
        deadline = time.monotonic() + 120
        while rows(load_rate_table.read(), "n_pages") != [(n_pages,)]:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_load_rate, spark, data_dir, lake_dir, every="1 second"
        )
        try:
            wait_for_pages(1)
            append_tables(data_dir, page_commits=[make_commit(0), make_commit(1)])
            wait_for_pages(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(stream_future.result(), "n_pages") == [(2,)]


def test_skewed_deal_joins_early_association_pages_across_multiple_tasks(
    spark, tmp_path, lake_dir
):
    early_pages = [
        make_association_page("hot", page_no, [page_no]) for page_no in range(400)
    ]
    data_dir = write_tables(
        tmp_path,
        association_pages=[
            *early_pages,
            *early_pages[:9],
            make_association_page("spoiled", 0, ["x"]),
        ],
    )
    assert stream_deal_links(spark, data_dir, lake_dir).isEmpty()

    # The malformed timestamp is synthetic test data.
    invalid_record = record("spoiled", companies=["y"]) | {"updatedAt": "junk"}
    append_tables(
        data_dir,
        api_pages=[make_page(0, [record("hot"), invalid_record, None, record("hot")])]
        * 2,
    )
    links = rows(
        stream_deal_links(spark, data_dir, lake_dir),
        "pos",
        "assoc_page_no",
        "company_id",
    )
    assert links == [
        (pos, page_no, str(page_no)) for pos in (0, 3) for page_no in range(400)
    ]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in parquet_files(f"{lake_dir}/deal_links")
        )
        < len(links) / 2
    )


def test_late_commit_merges_two_sessions(spark, tmp_path, lake_dir):
    commits = [
        make_commit(page_no, committed_at=make_timestamp(minutes=10 * page_no))
        for page_no in range(3)
    ]
    data_dir = write_tables(tmp_path, page_commits=[commits[0], commits[2]])
    assert stream_load_sessions(spark, data_dir, lake_dir).count() == 2
    append_tables(data_dir, page_commits=commits[1:])
    merged_sessions = stream_load_sessions(spark, data_dir, lake_dir)
    assert rows(merged_sessions, "started_at", "ended_at", "n_pages") == [
        (make_timestamp(), make_timestamp(minutes=20), 3)
    ]


def test_streaming_report_reflects_incremental_loads_into_lake_history(
    spark, tmp_path, lake_dir
):
    deals = [
        make_history_row("deals", deal_id, day=-1, company_ids=["c"])
        for deal_id in "12"
    ]
    data_dir = write_tables(tmp_path, record_history=deals)
    Lake(spark, lake_dir).adopt(data_dir, RECORD_HISTORY)
    assert rows(
        stream_deal_report(spark, lake_dir, lake_dir), "deal_id", "company_name"
    ) == [("1", ""), ("2", "")]

    archived_deal = record("2") | {"archived": True}
    append_tables(
        data_dir,
        api_pages=[
            make_page(0, [record("c", name="Acme")], resource="companies"),
            make_page(0, [archived_deal]),
        ],
    )
    ingest_incremental(spark, data_dir, lake_dir)
    assert rows(
        stream_deal_report(spark, lake_dir, lake_dir), "deal_id", "company_name"
    ) == [("1", "Acme")]
