"""Tests for watermark filtering, crash recovery and idempotent page ingestion."""

import json
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from crm_lake.plans.deals import report
from crm_lake.plans.deals.report import build_report, current_records, deal_report
from crm_lake.plans.ingest.loader import get_failed_chains
from crm_lake.plans.ingest.loads import (
    commit_watermarks,
    ingest_checkpoints,
    ingest_full_load,
    ingest_incremental,
    sync_to_deal_report,
)
from crm_lake.plans.ingest.recovery import recover_interrupted_runs, resume_stopped_runs
from crm_lake.plans.ingest.rewind import rewind_watermarks
from crm_lake.schemas import RESOURCES
from crm_lake.sources.catalog import CHECKPOINTS, REFUSED_RUNS
from crm_lake.sources.lake import Lake, read_history
from tests.support import (
    BASE_TIME,
    TENANT,
    make_timestamp,
    make_batch_id,
    make_commit,
    crash_before_writing,
    append_tables,
    checksum_files,
    frame,
    make_page,
    parquet_files,
    record,
    rows,
    make_run,
    settings,
    make_history_row,
    make_watermark,
    write_tables,
)


def make_account_page(resource: str, page_no: int) -> dict:
    """Build page 0 or 1 of a synthetic account, with one record in the resource's API format."""
    id, has_more = str(page_no + 1), page_no == 0
    if resource == "engagements":
        note = {
            "engagement": {"id": int(id), "lastUpdated": 1767225600000},
            "metadata": {"body": "A note"},
        }
        response_body = json.dumps(
            {"results": [note], "hasMore": has_more, "offset": "c1"}
        )
        return make_page(page_no, [], resource=resource, body=response_body)
    records_by_resource = {
        "deals": record(
            id,
            companies=["1"] if has_more else [],
            dealname="A deal",
            amount="125.50",
            pipeline="1",
        ),
        "companies": record(id, name="A company", domain="example.test"),
        "pipelines": {
            "id": id,
            "updatedAt": BASE_TIME.isoformat(),
            "label": "Sales",
            "stages": [{"id": "won"}],
        },
    }
    return make_page(
        page_no, [records_by_resource.get(resource, record(id))], has_more, resource
    )


@pytest.fixture
def account(tmp_path) -> str:
    pages = [
        make_account_page(resource, page_no)
        for resource in RESOURCES
        for page_no in (0, 1)
    ]
    return write_tables(
        tmp_path, api_pages=pages, scan_runs=[make_run(resources=RESOURCES)]
    )


@pytest.mark.parametrize(
    "step", ["record_history", "page_commits", "checkpoints", "sync_watermarks"]
)
def test_recovers_from_crash_at_any_step_without_loss_or_duplicates(
    spark, account, lake_dir, step
):
    lake = Lake(spark, lake_dir)
    with crash_before_writing(step):
        commit_watermarks(spark, account, lake_dir)
    assert rows(lake.runs.read(), "status") == [("running",)]
    assert lake.commits.read().count() <= lake.history.read().count()

    recovered_df = recover_interrupted_runs(spark, account, lake_dir)
    assert rows(recovered_df, "status", "stored_rows") == [("completed", 16)]
    assert lake.commits.read().count() == current_records(spark, lake_dir).count() == 16
    assert rows(lake.watermarks.read(), "resource", "watermark_at") == [
        (resource, BASE_TIME) for resource in sorted(RESOURCES)
    ]
    assert rows(
        deal_report(spark, lake_dir),
        "deal_id",
        "amount",
        "company_name",
        "pipeline_name",
    ) == [
        ("1", 125.5, "A company", "Sales"),
        ("2", 125.5, "", "Sales"),
    ]


def test_sync_is_idempotent_and_does_not_modify_input(spark, account, lake_dir):
    input_checksums = checksum_files(account)
    first_report = rows(sync_to_deal_report(spark, account, lake_dir))
    assert (
        len(first_report) == 2
        and rows(sync_to_deal_report(spark, account, lake_dir)) == first_report
    )
    assert spark.table("record_history").count() == 16
    assert checksum_files(account) == input_checksums


def test_sync_report_scans_adopted_history_once(spark, account, lake_dir):
    with patch.object(
        report, "materialize", wraps=report.materialize
    ) as materialize_spy:
        report_df = sync_to_deal_report(spark, account, lake_dir)
    [([live_df], _)] = materialize_spy.call_args_list
    # One scan for the adopted files and one for the files added by the load.
    assert live_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2
    assert "payload" not in live_df.columns and report_df.inputFiles() == []


def test_single_scan_temporarily_reduces_max_partition_bytes_to_one_third(
    spark, account
):
    config_key = "spark.sql.files.maxPartitionBytes"
    observed_sizes = []
    original_materialize = report.materialize

    def materialize_spy(df):
        observed_sizes.append(int(spark.conf.get(config_key)))
        return original_materialize(df)

    with patch.object(report, "materialize", materialize_spy):
        with settings(spark, {config_key: "3m"}):
            build_report(read_history(spark, account), in_one_scan=True)
            assert observed_sizes == [2**20] and spark.conf.get(config_key) == "3m"
        build_report(read_history(spark, account), in_one_scan=True)
    assert spark.conf.get(config_key, None) is None


def test_sync_reads_lake_resource_partitions_without_materializing(
    spark, tmp_path, lake_dir
):
    data_dir = append_tables(tmp_path / "data", api_pages=[make_page(0, [record("1")])])
    report_df = sync_to_deal_report(spark, data_dir, lake_dir)
    assert rows(report_df, "deal_id") == [("1",)] and report_df.inputFiles()


def test_single_scan_report_matches_default_for_nulls_duplicates_and_empty_input(
    spark, tmp_path
):
    deal = make_history_row(
        "deals",
        "1",
        {"pipeline": "p", "amount": "x"},
        company_ids=["c", "c", None, "gone"],
    )
    history = [
        *[
            deal,
            deal,
            deal | {"tenant_id": None},
            deal | {"id": None},
            deal | {"resource": None},
        ],
        deal | {"id": "2", "properties": None, "payload": None, "company_ids": None},
        deal | {"id": "3", "archived": None},
        make_history_row("pipelines", "p", {"label": "Sales"}),
        make_history_row("companies", "c", {"name": "Acme"}),
        make_history_row("companies", "gone", {"name": "Gone"}),
        make_history_row("companies", "gone", day=1, archived=True),
        make_history_row("contacts", "c", {"name": "No company"}, day=1),
    ]
    history = read_history(spark, write_tables(tmp_path, record_history=history))
    expected = rows(build_report(history))
    assert (
        len(expected) == 13
        and rows(build_report(history, in_one_scan=True)) == expected
    )
    assert rows(build_report(history.limit(0), in_one_scan=True)) == []


def test_full_load_applies_filters_and_writes_compressed_files(
    spark, account, lake_dir
):
    history_df = ingest_full_load(
        spark, account, lake_dir, tenant=TENANT, resources=["owners", "deals"]
    )
    assert rows(history_df, "resource", "id") == [
        ("deals", "1"),
        ("deals", "2"),
        ("owners", "1"),
        ("owners", "2"),
    ]
    files = parquet_files(f"{lake_dir}/record_history")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


@pytest.mark.parametrize("resources", [["deals", "deals"], ["invoices"], []])
def test_rejects_duplicate_unknown_or_empty_resources(spark, account, resources):
    with pytest.raises(ValueError, match="Resources must"):
        ingest_full_load(spark, account, resources=resources)


def test_watermark_is_inclusive_and_applied_before_id_validation(
    spark, tmp_path, lake_dir
):
    stale_records = [
        record("old", make_timestamp(milliseconds=-1)),
        record(None, make_timestamp(days=-1)),
    ]
    recent_records = [
        record("equal"),
        record("new", make_timestamp(milliseconds=1)),
        record("undated", None),
    ]
    uncommitted_rows = [
        make_history_row(
            "deals", f"leftover {page_no}", batch_id=make_batch_id(page_no)
        )
        for page_no in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            make_page(0, stale_records, more=True),
            make_page(1, recent_records),
        ],
        sync_watermarks=[make_watermark(BASE_TIME)],
        record_history=uncommitted_rows,
    )
    state_dir = str(tmp_path / "state")
    history_df = ingest_incremental(spark, data_dir, lake_dir, state_dir)
    assert rows(history_df, "id") == [
        ("equal",),
        ("leftover 0",),
        ("new",),
        ("undated",),
    ]
    assert rows(Lake(spark, state_dir).commits.read(), "page_no", "n_records") == [
        (0, 0),
        (1, 3),
    ]


def test_page_chain_waits_for_missing_page_and_keeps_initial_watermark(
    spark, tmp_path, lake_dir
):
    pages = [
        make_page(page_no, [record(str(page_no))], more=page_no < 2)
        for page_no in range(3)
    ]
    data_dir = write_tables(tmp_path, api_pages=[pages[0], pages[2]])
    lake = Lake(spark, lake_dir)
    checkpoint_columns = [
        "n_pages",
        "n_records",
        "next_cursor",
        "watermark_at",
        "outcome",
    ]
    assert rows(ingest_checkpoints(spark, data_dir, lake_dir), *checkpoint_columns) == [
        (1, 1, "c1", None, "waiting")
    ]

    new_watermark_df = frame(
        spark,
        "tenant_id string, resource string, watermark_at timestamp",
        [(TENANT, "deals", make_timestamp(days=9))],
    )
    lake.watermarks.upsert(new_watermark_df)
    append_tables(data_dir, api_pages=[pages[1]])
    assert rows(ingest_checkpoints(spark, data_dir, lake_dir), *checkpoint_columns) == [
        (3, 3, None, None, "done")
    ]
    assert rows(lake.history.read(), "id") == [("0",), ("1",), ("2",)]


def test_only_completed_runs_advance_watermarks_capped_at_run_creation_time(
    spark, tmp_path, lake_dir
):
    future_records = [record("1", make_timestamp(days=5))]
    pages = [
        make_page(0, future_records),
        make_page(0, [record("1", None)], resource="owners"),
        make_page(0, [record("1", make_timestamp(days=-9))], resource="tickets"),
        make_page(0, future_records, resource="contacts", scan_id="failing"),
        make_page(
            0, future_records, more=True, resource="companies", scan_id="failing"
        ),
        make_page(1, [record(None)], resource="companies", scan_id="failing"),
    ]
    runs = [
        make_run(
            resources=["deals", "owners", "tickets"],
            created_at=make_timestamp(days=1, microseconds=999),
        ),
        make_run("failing", resources=["contacts", "companies"]),
    ]
    data_dir = write_tables(
        tmp_path,
        api_pages=pages,
        scan_runs=runs,
        sync_watermarks=[make_watermark(BASE_TIME, "tickets")],
    )
    expected = [("deals", make_timestamp(days=1)), ("tickets", BASE_TIME)]
    for _ in range(2):
        assert (
            rows(
                commit_watermarks(spark, data_dir, lake_dir), "resource", "watermark_at"
            )
            == expected
        )

    lake = Lake(spark, lake_dir)
    assert rows(lake.runs.read(), "status", "error") == [
        ("completed", None),
        ("failed", "companies stopped at page 1: no_id"),
    ]
    failed_chains_df = get_failed_chains(lake[CHECKPOINTS].read())
    assert rows(failed_chains_df, "resource", "page_no", "fault") == [
        ("companies", 1, "no_id")
    ]
    assert lake.history.read().filter("scan_id = 'failing'").count() == 2


def test_run_resumes_after_last_commit_unless_another_run_owns_its_resource(
    spark, tmp_path, lake_dir
):
    runs = [
        make_run(status="paused"),
        make_run("blocked", "failed", ["owners", "tickets"]),
        make_run("owner", "running", ["tickets"]),
    ]
    pages = [make_page(0, [record("1")], more=True), make_page(1, [record("2")])]
    pages.append(make_page(0, [record("3")], resource="owners", scan_id="blocked"))
    data_dir = write_tables(
        tmp_path, scan_runs=runs, api_pages=pages, page_commits=[make_commit(0)]
    )

    assert rows(resume_stopped_runs(spark, data_dir, lake_dir, run="blocked")) == []
    refused_runs_df = Lake(spark, lake_dir)[REFUSED_RUNS].read()
    assert rows(refused_runs_df, "scan_id", "owned_resources") == [
        ("blocked", ["tickets"])
    ]
    assert rows(resume_stopped_runs(spark, data_dir, lake_dir), "page_no", "id") == [
        (1, "2")
    ]


def test_watermark_rewind_lets_next_load_backfill_missed_records(
    spark, tmp_path, lake_dir
):
    records = [
        record("known", make_timestamp(days=-9)),
        record("changed", make_timestamp(days=-3)),
        record("new", make_timestamp(days=-2)),
    ]
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            make_page(0, records),
            make_page(0, [record("recent")], resource="tickets"),
        ],
        record_history=[
            make_history_row("deals", id, day=-9) for id in ("known", "changed")
        ],
        sync_watermarks=[
            make_watermark(BASE_TIME),
            make_watermark(BASE_TIME, "tickets"),
        ],
    )
    assert rows(rewind_watermarks(spark, data_dir, lake_dir)) == [
        (TENANT, "deals", BASE_TIME, make_timestamp(days=-3), 2)
    ]
    assert rewind_watermarks(spark, data_dir, lake_dir).isEmpty()
    loaded_df = ingest_incremental(spark, data_dir, lake_dir).filter(
        f"batch_id = '{make_batch_id(0)}'"
    )
    assert rows(loaded_df, "id") == [("changed",), ("new",)]
