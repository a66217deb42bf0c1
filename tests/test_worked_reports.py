"""Tests of sales, activity and support reports against hand-computed results, using synthetic history with ties, nulls and duplicates."""

import json
from decimal import Decimal

import pytest

from crm_lake.jobs import JOBS
from tests.support import make_timestamp, rows, make_history_row, write_tables


def make_engagement(engagement_id: str, day: float, deal_ids: list, **columns) -> dict:
    header = {
        "type": "CALL",
        "timestamp": int(make_timestamp(days=day).timestamp() * 1000),
    }
    payload = json.dumps({"engagement": header, "associations": {"dealIds": deal_ids}})
    return make_history_row("engagements", engagement_id, payload=payload, **columns)


def make_ticket(ticket_id: str, created_at: str, **properties) -> dict:
    return make_history_row(
        "tickets",
        ticket_id,
        {"hs_pipeline": "q"} | properties,
        payload=json.dumps({"createdAt": created_at}),
    )


HISTORY = [
    make_history_row("companies", "x", {"name": "X"}),
    make_history_row("companies", "y", None),
    make_history_row("deals", "1", {"dealstage": "open"}, day=-50),
    make_history_row("deals", "1", {"dealstage": "open"}, day=-48),
    *[
        make_history_row(
            "deals",
            "1",
            {"dealstage": "closed_won", "amount": "0.05"},
            day=-46,
            company_ids=["y", "y", "z"],
        )
    ]
    * 2,
    make_history_row("deals", "2", {"dealstage": "open"}, day=-50, archived=True),
    make_history_row("deals", "2", {"amount": "7"}, day=-40, company_ids=["x"]),
    make_history_row(
        "deals", "3", {"dealstage": "open", "amount": "tbd"}, day=-20, company_ids=["x"]
    ),
    *[make_engagement("a", -40, [2, 2, None, 9])] * 2,
    make_engagement("b", -28, [3]),
    make_engagement("c", 2, [2]),
    make_engagement("d", 0, [2], archived=True),
    *[make_ticket("1", make_timestamp(days=-28).isoformat(), hs_ticket_priority="low")]
    * 2,
    make_ticket(
        "2",
        make_timestamp(days=-38).isoformat(),
        hs_ticket_priority="LOW",
        hs_pipeline_stage="Closed",
    ),
    make_ticket("3", "junk"),
    make_ticket("4", make_timestamp(days=-99).isoformat(), hs_pipeline_stage="closed"),
]
EXPECTED = {
    "company_deal_totals": (
        "company_id company_name n_deals won_amount open_amount won_rank",
        [("x", "X", 2, 0, 7, 2), ("y", "", 1, Decimal("0.03"), 0, 1)],
    ),
    "deal_stage_transitions": (
        "from_stage to_stage n_moves n_deals mean_days median_days move_share",
        [("open", "", 1, 1, 10, 10, 0.5), ("open", "closed_won", 1, 1, 4, 4, 0.5)],
    ),
    "idle_deals": (
        "deal_id deal_stage amount n_touches last_touch_at",
        [("2", "", 7, 1, make_timestamp(days=-40))],
    ),
    "engagements_by_stage": (
        "engagement_id deal_id deal_stage deal_updated_at",
        [
            ("a", "2", "", make_timestamp(days=-40)),
            ("a", "9", None, None),
            ("b", "3", None, None),
            ("c", "2", "", make_timestamp(days=-40)),
        ],
    ),
    "ticket_backlog": (
        "subtotal_level queue priority n_open n_over_30_days mean_age_days max_age_days",
        [
            (0, "q", "", 1, 0, None, None),
            (0, "q", "LOW", 2, 1, 35, 40),
            (1, "q", "all", 3, 1, 35, 40),
            (2, "all", "all", 3, 1, 35, 40),
        ],
    ),
    "run_change_summary": (
        "resource n_new n_changed n_unchanged n_archived n_restored",
        [
            ("companies", 2, 0, 0, 0, 0),
            ("deals", 3, 2, 2, 0, 1),
            ("engagements", 4, 0, 1, 0, 0),
            ("tickets", 4, 0, 1, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("reports"), record_history=HISTORY)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, name):
    columns, expected = EXPECTED[name]
    assert rows(JOBS[name](spark, data_dir), *columns.split()) == expected
