"""Tests for the point-in-time report and subsequent changes, using synthetic history and hand-computed results."""

import pytest

from crm_lake.plans.deals.report import deal_report_as_of, deal_report_changes
from tests.support import (
    BASE_TIME,
    TENANT,
    make_timestamp,
    rows,
    make_history_row,
    write_tables,
)

HISTORY = [
    *[
        make_history_row("deals", "reloaded", {"amount": "1"}, day=day)
        for day in (-2, -2, 1)
    ],
    *[
        make_history_row("deals", "tied", {"amount": amount}, day=-2)
        for amount in ("3", "2")
    ],
    *[
        make_history_row("deals", "tied", {"amount": amount}, day=1)
        for amount in ("4", "5")
    ],
    make_history_row("deals", "late", {"amount": "6"}, day=-2),
    make_history_row(
        "deals", "late", {"amount": "7"}, day=-3, extracted_at=make_timestamp(days=1)
    ),
    make_history_row("deals", "archived", {"amount": "8"}, day=-2),
    make_history_row("deals", "archived", {"amount": "8"}, day=1, archived=True),
    make_history_row("deals", "restored", None, day=-2, archived=True),
    make_history_row("deals", "restored", None, day=0),
    make_history_row("deals", "moved", {"amount": "9"}, day=-2, company_ids=["x", "y"]),
    make_history_row("deals", "moved", {"amount": "9"}, day=1, company_ids=["x", "z"]),
    make_history_row("companies", "x", {"name": "Old"}, day=-2),
    make_history_row("companies", "x", {"name": "New"}, day=1),
    make_history_row("companies", "z", {"name": "Foreign"}, day=1, tenant_id="other"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("changes"), record_history=HISTORY)


def test_as_of_report_includes_only_records_extracted_before_cutoff(spark, data_dir):
    assert rows(
        deal_report_as_of(spark, data_dir, BASE_TIME),
        "deal_id",
        "company_name",
        "amount",
    ) == [
        ("archived", "", 8),
        ("late", "", 6),
        ("moved", "", 9),
        ("moved", "Old", 9),
        ("reloaded", "", 1),
        ("tied", "", 3),
    ]


def test_report_changes_exclude_unchanged_rows(spark, data_dir):
    changes = deal_report_changes(spark, data_dir, BASE_TIME)
    assert rows(
        changes,
        "tenant_id",
        "deal_id",
        "company_id",
        "company_name",
        "amount",
        "change_type",
    ) == [
        (TENANT, "archived", "", "", 8, "delete"),
        (TENANT, "moved", "x", "New", 9, "update"),
        (TENANT, "moved", "y", "", 9, "delete"),
        (TENANT, "moved", "z", "", 9, "insert"),
        (TENANT, "restored", "", "", None, "insert"),
        (TENANT, "tied", "", "", 5, "update"),
    ]
