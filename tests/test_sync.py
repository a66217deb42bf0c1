"""Tests for syncing from a provider to the history table, including resuming pagination and failed runs."""

import json
from pathlib import Path

from crm_lake.plans.extract.cursors import fetch_page_chains
from crm_lake.plans.extract.definitions import fetch_property_definitions
from crm_lake.plans.extract.live import fetch_live_provider
from crm_lake.plans.ingest.sync import sync_runs
from crm_lake.plans.runs.admission import start_runs
from crm_lake.plans.runs.control import control_runs
from crm_lake.sources.catalog import PROPERTY_DEFINITIONS, QUARANTINED_PAGES
from crm_lake.sources.fetchers import create_paginated_fetcher
from crm_lake.sources.lake import Lake
from crm_lake.sources.provider import FetchError
from tests.support import (
    BASE_TIME,
    RUN,
    TENANT,
    body,
    make_commit,
    make_page,
    record,
    rows,
    make_run,
    write_json_lines,
    write_tables,
)


def make_mock_provider(responses: dict[str, str], log_path: Path):
    """Return a mock provider that logs requests and serves responses keyed by "<resource or deal ID> <cursor>"."""

    def fetch_page(request: dict) -> str:
        request_key = f"{request.get('deal_id') or request['resource']} {request['request_cursor']}"
        with log_path.open("a") as file:
            file.write(f"{request_key}\n")
        if request_key not in responses:
            raise FetchError("HTTP 503")
        return responses[request_key]

    return fetch_page


def read_logged_requests(log_path: Path) -> list[str]:
    return sorted(log_path.read_text().splitlines())


def test_fetch_resumes_from_last_saved_cursor_and_detects_loop(
    spark, tmp_path, lake_dir
):
    data_dir = write_tables(tmp_path, api_pages=[make_page(0, [])])
    log_path = tmp_path / "log"
    responses = {
        "deals None": body([], "a"),
        "deals a": body([], "b"),
        "deals b": body([], "c"),
    }

    def fetch() -> list[tuple]:
        fetcher = create_paginated_fetcher(
            make_mock_provider(responses, log_path), pages_per_save=2
        )
        return rows(
            fetch_page_chains(spark, data_dir, lake_dir, fetcher), "step_no", "outcome"
        )

    assert fetch() == [(0, "more"), (1, "more"), (2, "unanswered")]
    responses["deals c"] = body([], "a")
    assert fetch() == [(0, "more"), (1, "more"), (2, "more"), (3, "loop")]
    assert (
        read_logged_requests(log_path).count("deals None")
        == read_logged_requests(log_path).count("deals b")
        == 1
    )


def test_extraction_handles_cursor_offset_and_association_pagination(
    spark, tmp_path, lake_dir
):
    deal = record("7", companies=["1"])
    deal["associations"]["companies"]["paging"] = {"next": {"after": "x"}}
    responses = {
        "deals None": body([deal, record("8")]),
        "7 x": body([{"id": "2"}], "y"),
        "7 y": body([{"id": "3"}]),
        "engagements None": json.dumps(
            {"results": [{"engagement": {"id": 1}}], "hasMore": True, "offset": 100}
        ),
        "engagements 100": json.dumps({"results": [], "hasMore": False, "offset": 100}),
        "tickets None": "<html>",
    }
    runs = [
        make_run(resources=["deals", "engagements", "owners", "tickets"]),
        make_run("over", "completed", ["contacts"]),
    ]
    data_dir = write_tables(tmp_path, scan_runs=runs)
    log_path = tmp_path / "log"
    report_df = fetch_live_provider(
        spark, data_dir, make_mock_provider(responses, log_path), lake_dir
    )
    assert rows(
        report_df,
        "resource",
        "n_pages",
        "n_records",
        "n_continuations",
        "outcome",
        "error",
    ) == [
        ("deals", 1, 2, 2, "last", None),
        ("engagements", 2, 1, 0, "last", None),
        ("owners", 0, 0, 0, "unanswered", "HTTP 503"),
        ("tickets", 1, 0, 0, "unreadable", None),
    ]

    sync_runs(spark, data_dir, make_mock_provider(responses, log_path), lake_dir)
    assert read_logged_requests(log_path) == sorted(
        [*responses, "owners None", "owners None"]
    )
    history_df = Lake(spark, lake_dir).history.read()
    assert rows(history_df, "id", "company_ids") == [
        ("1", []),
        ("7", ["1", "2", "3"]),
        ("8", []),
    ]


def test_resumed_run_refetches_only_the_failed_page(spark, tmp_path, lake_dir):
    log_path = tmp_path / "log"
    lake = Lake(spark, lake_dir)
    run_key = {"scan_id": RUN, "tenant_id": TENANT}
    responses = {
        "deals None": body([record("1")], "c1"),
        "deals c1": body([record(None)]),
    }

    def sync() -> list[tuple]:
        result_df = sync_runs(
            spark, lake_dir, make_mock_provider(responses, log_path), lake_dir
        )
        return rows(result_df, "status", "error", "n_pages", "n_records")

    start_runs(
        spark,
        lake_dir,
        write_json_lines(tmp_path / "start", run_key | {"resources": ["deals"]}),
        lake_dir,
    )
    assert sync() == [("failed", "deals stopped at page 1: no_id", 1, 1)]
    assert rows(lake[QUARANTINED_PAGES].read(), "page_no", "verdict") == [(1, "no_id")]
    assert lake.watermarks.read().isEmpty()

    responses["deals c1"] = body([record("2")])
    control_runs(
        spark,
        lake_dir,
        write_json_lines(tmp_path / "resume", run_key | {"command": "resume"}),
        lake_dir,
    )
    assert sync() == [("completed", None, 2, 2)]
    assert read_logged_requests(log_path) == ["deals None", "deals c1", "deals c1"]
    assert rows(lake.history.read(), "id") == [("1",), ("2",)]
    assert rows(lake.watermarks.read(), "watermark_at") == [(BASE_TIME,)]


def test_sync_starts_after_last_commit_and_reports_failed_request(
    spark, tmp_path, lake_dir
):
    runs = [make_run(), make_run("stopping", "pausing", ["owners"])]
    data_dir = write_tables(tmp_path, scan_runs=runs, page_commits=[make_commit(0)])
    log_path = tmp_path / "log"
    sync_runs(
        spark,
        data_dir,
        make_mock_provider({"deals c1": body([record("2")], "c2")}, log_path),
        lake_dir,
    )
    assert read_logged_requests(log_path) == ["deals c1", "deals c2"]
    assert rows(Lake(spark, lake_dir).runs.read(), "status", "error") == [
        ("failed", "deals stopped at page 2: HTTP 503"),
        ("paused", None),
    ]


def test_definitions_are_replaced_only_by_complete_listings_of_any_length(
    spark, tmp_path, lake_dir
):
    definitions = [
        {"name": "tier", "type": "enumeration", "options": [{"value": "gold"}, {}]},
        {"name": "tier", "type": "string"},
        {"name": "untyped"},
        None,
    ]

    def fetch_page(request: dict) -> str:
        step = request["step_no"]
        if request["tenant_id"] == TENANT:
            return body([], str(step)) if step < 600 else body(definitions)
        if request["tenant_id"] == "unfinished" and step > 0:
            raise FetchError("HTTP 503")
        return (
            body(definitions, "more")
            if request["tenant_id"] == "unfinished"
            else "<html>"
        )

    tenants = (TENANT, "unfinished", "unreachable")
    old_definitions = [
        {"tenant_id": tenant, "property": "old", "value_type": "bool"}
        for tenant in tenants
    ]
    data_dir = write_tables(
        tmp_path,
        scan_runs=[make_run(tenant, tenant_id=tenant) for tenant in tenants],
        property_definitions=old_definitions,
    )
    fetch_property_definitions(spark, data_dir, fetch_page, lake_dir)
    assert rows(Lake(spark, lake_dir)[PROPERTY_DEFINITIONS].read()) == [
        (TENANT, "tier", None, "enumeration", ["gold"]),
        ("unfinished", "old", None, "bool", None),
        ("unreachable", "old", None, "bool", None),
    ]
