"""Tests for pauses, cancellations and failed API calls during active runs."""

from crm_lake.cli import build_parser
from crm_lake.plans.extract.retries import provider_call_retries
from crm_lake.plans.ingest.interrupts import interrupt_runs
from crm_lake.plans.ingest.sync import sync, sync_runs
from crm_lake.plans.pages.scans import scan_deals
from crm_lake.plans.runs.control import control_runs
from crm_lake.sources.catalog import SCAN_RUNS
from crm_lake.sources.fetchers import create_paginated_fetcher
from crm_lake.sources.lake import Lake
from tests.support import (
    BASE_TIME,
    RUN,
    TENANT,
    make_timestamp,
    body,
    make_page,
    record,
    rows,
    make_run,
    write_json_lines,
    write_tables,
)


def make_responses(cursor: str | None, first_id: int, *attempts: tuple) -> list[dict]:
    """Build mock responses to one call from (status[, retry_after[, interval_ms]]) tuples."""
    call_fields = {
        "tenant_id": TENANT,
        "scan_id": RUN,
        "resource": "deals",
        "request_cursor": cursor,
    }
    return [
        call_fields
        | {
            "reply_id": first_id + attempt_no,
            "attempt_no": attempt_no,
            "replied_at": make_timestamp(milliseconds=500),
        }
        | dict(zip(("status", "retry_after", "interval_ms"), attempt))
        for attempt_no, attempt in enumerate(attempts)
    ]


def test_call_outcomes_and_backoff_follow_retry_policy(spark, tmp_path):
    responses = [
        *make_responses(None, 0, (None, "9"), (500,), (429,), (503,), (599,), (200,)),
        *make_responses(
            "dates",
            10,
            (429, "Mon, 01 Jan 2026 00:00:30 GMT"),
            (429, "Thu, 31 Feb 2026 00:00:30 GMT"),
            (200, "7"),
        ),
        *make_responses(
            "headers",
            20,
            (429, "", "9000"),
            (429, None, "250"),
            (429, "-3"),
            (503, "1.5", "9000"),
        ),
        *make_responses("refused", 30, (404,), (503,), (200,)),
    ]
    data_dir = write_tables(tmp_path, provider_replies=responses[::-1] * 2)
    columns = ["n_attempts", "last_status", "outcome"]
    assert rows(
        provider_call_retries(spark, data_dir),
        "first_reply_id",
        *columns,
        "wait_seconds"
    ) == [
        (0, 5, 599, "exhausted", 1 + 2 + 4 + 8),
        (10, 3, 200, "answered", 29.5 + 2),
        (20, 4, 503, "open", 1 + 0.25 + 0 + 1.5),
        (30, 1, 404, "refused", 0),
    ]
    single_retry_df = provider_call_retries(
        spark, data_dir, retries=1, first_wait=10
    ).filter("first_reply_id = 0")
    assert rows(single_retry_df, *columns, "wait_seconds") == [
        (2, 500, "exhausted", 10)
    ]


def test_cli_parses_retry_options():
    command_line = "sync_runs d --provider-url u --tokens-dir t --retries 2 --timeout 1.5 --interval-header X-Interval"
    options = build_parser().parse_args(command_line.split())
    assert (options.retries, options.timeout, options.interval_header) == (
        2,
        1.5,
        "X-Interval",
    )


def test_replayed_sync_fails_at_recorded_failure(spark, tmp_path, lake_dir):
    pages = [make_page(0, [record("1")], more=True), make_page(1, [record("2")])]
    responses = [
        *make_responses(None, 0, (429,), (200,)),
        *make_responses("c1", 10, (403,)),
    ]
    data_dir = write_tables(
        tmp_path, scan_runs=[make_run()], api_pages=pages, provider_replies=responses
    )
    result = sync_runs(spark, data_dir, lake_dir=lake_dir)
    assert rows(result, "status", "error", "n_records") == [
        ("failed", "deals stopped at page 1: HTTP 403", 1)
    ]


def test_cancel_stops_sync_after_current_round_without_advancing_watermark(
    spark, tmp_path, lake_dir
):
    data_dir = write_tables(
        tmp_path, scan_runs=[make_run(), make_run("short", resources=["owners"])]
    )
    lake = Lake(spark, lake_dir).adopt(data_dir, SCAN_RUNS)
    snapshots = []
    cancel_path = write_json_lines(
        tmp_path / "cancel", {"scan_id": RUN, "tenant_id": TENANT, "command": "cancel"}
    )
    responses = {
        "deals": [body([record("1")], "c1"), body([record("2")])],
        "owners": [body([record("o")])],
    }
    single_page_fetcher = create_paginated_fetcher(
        lambda request: responses[request["resource"]][request["step_no"]],
        pages_per_save=1,
    )

    def fetch(chains):
        if lake.commits.exists() and not snapshots:
            snapshots.extend(
                [rows(lake.history.read(), "id"), rows(lake.runs.read(), "status")]
            )
            control_runs(spark, lake_dir, cancel_path, lake_dir)
        return single_page_fetcher(chains)

    assert rows(sync(lake, fetch), "scan_id", "status", "n_pages") == [
        (RUN, "cancelled", 2),
        ("short", "completed", 1),
    ]
    assert snapshots == [[("1",), ("o",)], [("completed",), ("running",)]]
    assert rows(lake.watermarks.read(), "resource") == [("owners",)]
    assert rows(scan_deals(spark, lake_dir), "id") == [("1",), ("2",)]


def test_interrupt_takes_effect_at_page_boundary(spark, tmp_path, lake_dir):
    # Page n is fetched n seconds into the second day. Each tenant has exactly one run.
    def make_run_pages(
        run_id: str, resource: str = "deals", faulty_page: int | None = None
    ) -> list[dict]:
        page_records = [
            [record(None if page_no == faulty_page else str(page_no))]
            for page_no in range(3)
        ]
        return [
            make_page(
                n, page_records[n], n < 2, resource, tenant_id=run_id, scan_id=run_id
            )
            for n in range(3)
        ]

    command_specs = [
        *[
            ("paused", "pause", 1),
            ("cancelled", "pause", 0.5),
            ("cancelled", "cancel", 9),
            ("late", "cancel", 2),
        ],
        *[("failed", "pause", 9), ("held", "pause", 0), ("untold", "resume", 0)],
    ]
    commands = [
        {
            "command_id": n,
            "scan_id": run_id,
            "tenant_id": run_id,
            "command": command,
            "requested_at": make_timestamp(days=1, seconds=offset),
        }
        for n, (run_id, command, offset) in enumerate(command_specs)
    ]
    commands.append(commands[0] | {"command_id": 99, "scan_id": "untold"})
    run_ids = ["paused", "cancelled", "late", "held", "untold"]
    pages = [page for run_id in run_ids for page in make_run_pages(run_id)][:-1]
    pages += make_run_pages("failed", faulty_page=1) + make_run_pages(
        "held", "owners", faulty_page=0
    )
    runs = [
        make_run(
            run_id,
            tenant_id=run_id,
            resources=["deals", *["owners"] * (run_id == "held")],
        )
        for run_id in [*run_ids, "failed"]
    ]
    result = interrupt_runs(
        spark,
        write_tables(
            tmp_path, scan_runs=runs, api_pages=pages * 2, run_commands=commands
        ),
        lake_dir,
    )
    assert rows(result.drop("tenant_id")) == [
        ("cancelled", "deals", "cancelled", 1, 1, "c1", None),
        ("failed", "deals", "failed", 1, 1, "c1", None),
        ("held", "deals", "paused", 1, 1, "c1", None),
        ("held", "owners", "paused", 0, 0, None, None),
        ("late", "deals", "completed", 3, 3, None, BASE_TIME),
        ("paused", "deals", "paused", 2, 2, "c2", None),
        ("untold", "deals", "running", 2, 2, "c2", None),
    ]
    lake = Lake(spark, lake_dir)
    assert lake.history.read().count() == lake.commits.read().count() == 10
