"""Tests for starting, controlling, listing and removing runs."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, raise_error, size, when

from crm_lake.operators.skew import GROUP_LIMIT_SETTING
from crm_lake.plans.runs.admission import start_runs
from crm_lake.plans.runs.control import COMMANDS, control_runs
from crm_lake.plans.runs.removals import remove_runs
from crm_lake.plans.runs.reports import list_runs, run_status
from crm_lake.schemas import FINISHED_STATUSES, RESOURCES
from crm_lake.sources.lake import Lake
from tests.support import (
    RUN,
    TENANT,
    make_timestamp,
    make_commit,
    rows,
    make_run,
    settings,
    write_json_lines,
    write_tables,
)


def make_run_request(
    scan_id: str, minute: int = 0, tenant_id: str = TENANT, **fields
) -> dict:
    return {
        "scan_id": scan_id,
        "tenant_id": tenant_id,
        "requested_at": make_timestamp(minutes=minute).isoformat(),
    } | fields


def test_requests_start_runs_unless_invalid_duplicate_or_conflicting(
    spark, tmp_path, lake_dir
):
    existing_runs = [
        make_run("busy"),
        make_run("gone", "removed"),
        make_run("done", "completed", ["owners"]),
    ]
    cases = [
        (make_run_request("all", tenant_id="other"), "started"),
        (make_run_request("free", resources=["owners"], page_size=5), "started"),
        (make_run_request("second", 1, resources=["owners", "tickets"]), "overlap"),
        (make_run_request("owned", -1, resources=["deals", "owners"]), "overlap"),
        (make_run_request("third", 2, resources=["tickets"]), "started"),
        (make_run_request("retried", 3, type="companies", page_size=0), "invalid"),
        (make_run_request("retried", 4, type="companies"), "started"),
        (make_run_request("retried", 5, type="companies"), "duplicate"),
        (make_run_request("both", type="contacts", resources=["contacts"]), "invalid"),
        (make_run_request("busy"), "duplicate"),
        (make_run_request("busy", tenant_id="third"), "id_taken"),
        (make_run_request("free", 1, tenant_id="third"), "id_taken"),
        (make_run_request("gone"), "id_taken"),
        (make_run_request("bad id"), "invalid"),
        (make_run_request("long-tenant", tenant_id="t" * 129), "invalid"),
        (make_run_request("page-size", page_size=101), "invalid"),
        (make_run_request("repeats", resources=["contacts", "contacts"]), "invalid"),
        (make_run_request("unknown", resources=["invoices"]), "invalid"),
        (make_run_request("nothing", resources=[]), "invalid"),
    ]
    data_dir = write_tables(tmp_path, scan_runs=existing_runs)
    requests_path = write_json_lines(
        tmp_path / "requests", *(request for request, _ in cases * 2)
    )
    expected = sorted(
        (request["tenant_id"], request["scan_id"], outcome)
        for request, outcome in cases
    )
    assert (
        rows(start_runs(spark, data_dir, requests_path, lake_dir).drop("request_id"))
        == expected
    )

    assert (
        start_runs(spark, data_dir, requests_path, lake_dir)
        .filter("outcome = 'started'")
        .isEmpty()
    )
    pending_df = Lake(spark, lake_dir).runs.read().filter("status = 'pending'")
    assert rows(pending_df, "scan_id", "resources", "page_size") == [
        ("all", list(RESOURCES), 100),
        ("free", ["owners"], 5),
        ("retried", ["companies"], 100),
        ("third", ["tickets"], 100),
    ]


def test_commands_apply_only_where_status_tenant_and_resources_allow(
    spark, tmp_path, lake_dir
):
    cases = [
        (make_run("a", "running"), "pause", "applied", "pausing"),
        (make_run("b", "completed"), "cancel", "refused", "completed"),
        (make_run("c", "failed"), "resume", "overlap", "failed"),
        (
            make_run("d", "failed", ["owners"], error="boom"),
            "resume",
            "applied",
            "pending",
        ),
        (make_run("e", "failed", ["owners"]), "resume", "overlap", "failed"),
        (make_run("f", "paused", ["tickets"]), "resume", "applied", "pending"),
        (make_run("g", "paused", ["contacts"]), "cancel", "applied", "cancelling"),
        (make_run("h", "running", tenant_id="other"), "cancel", "not_found", "running"),
        (make_run("i", "running", ["companies"]), "explode", "refused", "running"),
    ]
    data_dir = write_tables(tmp_path, scan_runs=[run for run, *_ in cases])
    messages = [
        make_run_request(run["scan_id"], command=command) for run, command, *_ in cases
    ]
    commands_path = write_json_lines(tmp_path / "commands", *messages)
    outcomes = rows(
        control_runs(spark, data_dir, commands_path, lake_dir), "scan_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == [outcome for *_, outcome, _ in cases]
    updated_runs = rows(Lake(spark, lake_dir).runs.read(), "scan_id", "status", "error")
    assert [row[1:] for row in updated_runs] == [(status, None) for *_, status in cases]


def test_commands_apply_in_order_and_each_gets_an_outcome(spark, tmp_path, lake_dir):
    steps = [
        ("a", "cancel", "applied", "cancelling"),
        ("a", "resume", "refused", "cancelling"),
        ("b", "resume", "overlap", "failed"),
        ("a", "settle", "applied", "cancelled"),
        ("c", "resume", "applied", "pending"),
        ("b", "resume", "overlap", "failed"),
        ("c", "pause", "applied", "pausing"),
    ]
    data_dir = write_tables(
        tmp_path,
        scan_runs=[make_run("a"), make_run("b", "failed"), make_run("c", "failed")],
    )
    messages = [
        make_run_request(scan_id, n, command=command, command_id=-n)
        for n, (scan_id, command, *_) in enumerate(steps)
    ]
    outcomes_df = control_runs(
        spark, data_dir, write_json_lines(tmp_path / "commands", *messages), lake_dir
    )
    assert [row[2:] for row in reversed(rows(outcomes_df))] == steps
    assert rows(Lake(spark, lake_dir).runs.read(), "status") == [
        ("cancelled",),
        ("failed",),
        ("pausing",),
    ]


def test_commands_for_skewed_run_are_replayed_in_bounded_chunks(
    spark, tmp_path, lake_dir, monkeypatch
):
    def bounded_collect_list(column, collect=collect_list):
        return when(size(collect(column)) <= 128, collect(column)).otherwise(
            raise_error("too long a list")
        )

    cycle = ["pause", "resume", "settle", "explode", "resume"]
    commands = cycle * 3400 + ["cancel", "settle"] + cycle * 60
    status = "running"
    expected = []
    for command in commands:
        next_status = COMMANDS.get(command, {}).get(status)
        status = next_status or status
        expected.append(("applied" if next_status else "refused", status))
    messages = [
        make_run_request("a", n, command=command, command_id=n)
        for n, command in enumerate(commands)
    ]
    messages.append(make_run_request("b", command="pause", command_id=len(messages)))
    data_dir = write_tables(
        tmp_path,
        scan_runs=[make_run("a", "running"), make_run("b", "running", ["owners"])],
    )
    monkeypatch.setattr(F, "collect_list", bounded_collect_list)
    with settings(spark, {GROUP_LIMIT_SETTING: "1000"}):
        outcomes = rows(
            control_runs(
                spark,
                data_dir,
                write_json_lines(tmp_path / "commands", *messages),
                lake_dir,
            )
        )
    assert [row[4:] for row in outcomes] == [*expected, ("applied", "pausing")]
    assert rows(Lake(spark, lake_dir).runs.read(), "status") == [
        ("cancelled",),
        ("pausing",),
    ]


class SequentialRunModel:
    """In-memory reference model of the sample runs, for applying requests and commands sequentially."""

    def __init__(self, data_dir: str):
        self.read = lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        self.runs = {run["scan_id"]: run for run in self.read("scan_runs")}
        removal_keys = {
            (removal["scan_id"], removal["tenant_id"])
            for removal in self.read("run_removals")
        }
        for run in self.runs.values():
            run["removed"] = (
                run["status"] in FINISHED_STATUSES
                and (run["scan_id"], run["tenant_id"]) in removal_keys
            )

    def in_turn(self, table: str, id_column: str) -> list[dict]:
        deduplicated = {
            (row["requested_at"], row[id_column]): row for row in self.read(table)
        }
        return [deduplicated[key] for key in sorted(deduplicated)]

    def own_run(self, message: dict) -> dict | None:
        run = self.runs.get(message["scan_id"])
        return (
            run
            if run and run["tenant_id"] == message["tenant_id"] and not run["removed"]
            else None
        )

    def overlaps(self, candidate: dict) -> bool:
        other_active_runs = (
            run
            for run in self.runs.values()
            if run is not candidate and run["status"] not in FINISHED_STATUSES
        )
        resources_in_use = {
            name
            for run in other_active_runs
            if run["tenant_id"] == candidate["tenant_id"]
            for name in run["resources"]
        }
        return bool(resources_in_use & set(candidate["resources"]))


def test_sample_request_outcomes_match_sequential_model(spark, sample_dir):
    outcomes = dict(rows(start_runs(spark, sample_dir), "request_id", "outcome"))
    model = SequentialRunModel(sample_dir)
    requests = model.in_turn("run_requests", "request_id")
    for request in (
        row for row in requests if outcomes[row["request_id"]] != "invalid"
    ):
        resources = request["resources"] or (
            [request["type"]] if request["type"] else RESOURCES
        )
        candidate = request | {
            "resources": resources,
            "status": "pending",
            "removed": False,
        }
        if request["scan_id"] in model.runs:
            expected = "duplicate" if model.own_run(request) else "id_taken"
        elif model.overlaps(candidate):
            expected = "overlap"
        else:
            expected, model.runs[request["scan_id"]] = "started", candidate
        assert outcomes[request["request_id"]] == expected
    assert len(outcomes) == len(requests) and len(Counter(outcomes.values())) == 5


def test_sample_command_outcomes_match_sequential_model(spark, sample_dir, lake_dir):
    model = SequentialRunModel(sample_dir)
    expected = {}
    for command in model.in_turn("run_commands", "command_id"):
        if not (run := model.own_run(command)):
            outcome = "not_found"
        elif not (
            next_status := COMMANDS.get(command["command"], {}).get(run["status"])
        ):
            outcome = "refused"
        elif next_status == "pending" and model.overlaps(run):
            outcome = "overlap"
        else:
            outcome, run["status"] = "applied", next_status
        expected[command["command_id"]] = outcome
    assert rows(
        control_runs(spark, sample_dir, lake_dir=lake_dir), "command_id", "outcome"
    ) == sorted(expected.items())
    statuses = {scan_id: row["status"] for scan_id, row in model.runs.items()}
    assert (
        dict(rows(Lake(spark, lake_dir).runs.read(), "scan_id", "status")) == statuses
    )


def test_run_status_enforces_tenant_isolation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        scan_runs=[make_run(resources=["deals", "owners"])],
        page_commits=[make_commit(0, 3)] * 2,
    )
    status_df = run_status(spark, data_dir, tenant=TENANT, run=RUN)
    assert rows(status_df, "resource", "n_pages", "done", "run_records") == [
        ("deals", 1, False, 3),
        ("owners", 0, False, 3),
    ]
    assert run_status(spark, data_dir, tenant=TENANT.upper(), run=RUN).isEmpty()


@pytest.mark.parametrize("offset", [2, 1003])
def test_list_runs_paginates_at_small_and_large_offsets(spark, tmp_path, offset):
    data_dir = write_tables(
        tmp_path,
        scan_runs=[
            make_run(f"r{n}", created_at=make_timestamp(microseconds=-n))
            for n in range(1, 1006)
        ],
    )
    page_df = list_runs(spark, data_dir, offset=offset, limit=2)
    assert rows(page_df, "list_no", "scan_id") == [
        (position, f"r{position}") for position in (offset + 1, offset + 2)
    ]


@pytest.mark.parametrize("options", [{"limit": 0}, {"limit": 101}, {"offset": -1}])
def test_list_runs_rejects_out_of_range_limit_or_offset(spark, sample_dir, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        list_runs(spark, sample_dir, **options)


def test_run_removal_leaves_tombstone_and_is_idempotent(spark, tmp_path, lake_dir):
    removals = [
        {
            "scan_id": scan_id,
            "tenant_id": TENANT,
            "requested_at": make_timestamp(days=2),
        }
        for scan_id in ("over", "busy")
    ]
    data_dir = write_tables(
        tmp_path,
        scan_runs=[make_run("over", "failed", error="boom"), make_run("busy")],
        run_removals=removals,
    )
    for _ in range(2):
        outcomes = rows(remove_runs(spark, data_dir, lake_dir), "scan_id", "outcome")
        assert outcomes == [("busy", "active"), ("over", "removed")]
    runs_df = Lake(spark, lake_dir).runs.read()
    assert rows(runs_df.filter("scan_id = 'over'")) == [
        ("over", TENANT, "removed", None, None, None, None)
    ]
    assert rows(list_runs(spark, lake_dir), "scan_id") == [("busy",)]
