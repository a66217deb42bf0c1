"""Tests for the deal report, its views, and the CLI that exposes them."""

from pathlib import Path

import pytest

from crm_lake import cli
from crm_lake.jobs import JOBS
from crm_lake.plans.deals.report import current_records, deal_report, tenant_deals
from crm_lake.plans.deals.sales import deal_stage_totals
from tests.support import make_timestamp, rows, make_history_row, write_tables

SQL_INJECTION_TENANT = "o'Neil\" OR 1=1 --"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    history = [
        make_history_row(
            "deals",
            "shared",
            {"amount": "100", "pipeline": "p"},
            company_ids=["1", "1", "2", "3"],
        ),
        make_history_row("deals", "alone", {"amount": "n/a"}),
        make_history_row("deals", "archived", {"amount": "7"}),
        make_history_row("deals", "archived", day=1, archived=True),
        make_history_row("companies", "1", {"name": "Newer"}, day=2),
        make_history_row(
            "companies",
            "1",
            {"name": "Older, loaded later"},
            day=1,
            extracted_at=make_timestamp(days=9),
        ),
        make_history_row("companies", "2", {"name": "Archived"}, archived=True),
        make_history_row(
            "companies", "3", {"name": "Theirs"}, tenant_id=SQL_INJECTION_TENANT
        ),
        make_history_row(
            "deals",
            "theirs",
            {"pipeline": "p"},
            tenant_id=SQL_INJECTION_TENANT,
            company_ids=["3"],
        ),
        make_history_row("pipelines", "p", {"label": "First load"}),
        make_history_row(
            "pipelines",
            "p",
            {"label": "Second load"},
            extracted_at=make_timestamp(days=1),
        ),
    ]
    return write_tables(tmp_path_factory.mktemp("report"), record_history=history)


def test_report_joins_active_records_within_each_tenant(spark, data_dir):
    assert rows(
        deal_report(spark, data_dir),
        "deal_id",
        "company_id",
        "company_name",
        "pipeline_name",
        "amount",
    ) == [
        ("alone", "", "", "", None),
        *[("shared", "1", "Newer", "Second load", 100.0)] * 2,
        ("shared", "2", "", "Second load", 100.0),
        ("shared", "3", "", "Second load", 100.0),
        ("theirs", "3", "Theirs", "", None),
    ]


def test_stage_totals_count_each_deal_once(spark, data_dir):
    assert rows(
        deal_stage_totals(spark, data_dir).filter("n_priced > 0"),
        "n_deals",
        "total_amount",
    ) == [(1, 100)]


def test_tenant_deals_registers_views_and_prevents_sql_injection(spark, data_dir):
    assert rows(tenant_deals(spark, data_dir, SQL_INJECTION_TENANT), "deal_id") == [
        ("theirs",)
    ]
    assert tenant_deals(spark, data_dir, "nobody").isEmpty()
    counts = [
        spark.table(name).count()
        for name in ("record_history", "current_records", "deal_report")
    ]
    assert counts == [11, current_records(spark, data_dir).count(), 6]


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(args)


def test_cli_runs_job_and_writes_output(spark, data_dir, tmp_path, command_line):
    command_line(
        "tenant_deals",
        data_dir,
        "--tenant",
        SQL_INJECTION_TENANT,
        "--output",
        str(tmp_path / "out"),
    )
    assert rows(spark.read.parquet(str(tmp_path / "out")), "deal_id") == [("theirs",)]


def test_cli_runs_sql_query(data_dir, command_line, capsys):
    command_line(
        "sql",
        data_dir,
        "SELECT max(company_name) FROM deal_report LEFT JOIN scan_runs USING (tenant_id)",
    )
    assert "Theirs" in capsys.readouterr().out


def test_cli_options_are_typed_and_do_not_default_to_example_values(capsys):
    parser = cli.build_parser()
    options = parser.parse_args(
        [
            "scan_deals_options",
            "d",
            "--properties",
            "a",
            "b",
            "--archived",
            "--page-size",
            "5",
        ]
    )
    assert (options.properties, options.archived, options.page_size) == (
        ["a", "b"],
        True,
        5,
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["purge_tenant", "d"])
    assert "--tenant" in capsys.readouterr().err
    assert all(name in parser.format_help() for name in JOBS)


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
