"""Tests of jobs against hand-computed results, using synthetic tables with ties, nulls, duplicates and invalid values."""

import json
from decimal import Decimal

import pytest

from crm_lake.jobs import JOBS
from tests.support import (
    BASE_TIME,
    RUN,
    TENANT,
    make_timestamp,
    make_batch_id,
    make_commit,
    make_association_page,
    make_page,
    record,
    rows,
    make_run,
    make_history_row,
    make_watermark,
    write_tables,
)

EARLIER = make_timestamp(days=-1)
LATER = make_timestamp(days=0.5)
INVALID_RECORDS = [None, record(None), record("bad") | {"updatedAt": "junk"}]
ENGAGEMENT_HEADER = {
    "id": 2**53 + 1,
    "type": "CALL",
    "ownerId": 7,
    "timestamp": "soon",
    "lastUpdated": 0,
}
STAGES = [{"id": "s", "label": "", "metadata": {"probability": "0.5"}}, None]
PAGES = [
    make_page(
        0,
        [
            *INVALID_RECORDS,
            record("1", None, firstname=" Zoë", email="", phone=None)
            | {"archived": True},
        ],
        resource="contacts",
    ),
    make_page(0, [record("c", name="A", industry={"b": 1})] * 2, resource="companies"),
    make_page(
        0,
        [record("t", subject="Help", content="x" * 50_000, hs_ticket_priority="low")],
        resource="tickets",
    ),
    make_page(
        0, [record("l", quantity="2", price=" 3", amount="1e2")], resource="line_items"
    ),
    make_page(
        0,
        [{"engagement": ENGAGEMENT_HEADER, "associations": {"dealIds": [2, None, 2]}}],
        resource="engagements",
    ),
    make_page(
        0,
        [{"id": "p", "label": "Sales", "stages": STAGES}, {"id": "q"}],
        resource="pipelines",
    ),
    make_page(
        0, [{"id": 5, "email": "O@example.com", "lastName": ""}], resource="owners"
    ),
    make_page(1, [], more=True, resource="owners", request_cursor="c2"),
    make_page(3, [], resource="owners", body="<html>"),
    make_page(
        0,
        [
            record("1", EARLIER, ["c", "c"], amount="tbd", dealname=None),
            record("2", None),
            *INVALID_RECORDS,
        ],
        more=True,
    ),
    make_page(
        1,
        [
            record("3", amount="1.50", custom="x"),
            record("4", LATER) | {"archived": True},
        ],
        request_cursor="other",
    ),
]
DEAL_PROPERTIES = {"dealstage": "open", "pipeline": "p"}
HISTORY = [
    make_history_row(
        "deals", "1", DEAL_PROPERTIES | {"amount": 5}, day=-100, batch_id="a"
    ),
    make_history_row(
        "deals", "1", DEAL_PROPERTIES | {"amount": 5}, day=-90, batch_id="b"
    ),
    *[
        make_history_row(
            "deals",
            "1",
            DEAL_PROPERTIES | {"amount": "0.005", "a.b": ""},
            day=-3,
            batch_id="c",
            company_ids=["x", "y"],
        )
    ]
    * 2,
    make_history_row(
        "deals",
        "1",
        DEAL_PROPERTIES | {"amount": "5"},
        day=-80,
        batch_id="d",
        extracted_at=make_timestamp(days=-2),
    ),
    make_history_row(
        "deals", "2", DEAL_PROPERTIES | {"amount": "-2"}, day=-100, batch_id="a"
    ),
    make_history_row(
        "deals", "2", DEAL_PROPERTIES | {"amount": "-3"}, day=-100, batch_id="a"
    ),
    make_history_row("deals", "3", None, day=-100, batch_id="a"),
    make_history_row(
        "deals", "4", DEAL_PROPERTIES | {"amount": "9"}, day=-100, batch_id="a"
    ),
    make_history_row(
        "deals",
        "4",
        DEAL_PROPERTIES | {"amount": "9"},
        day=-1,
        batch_id=make_batch_id(1),
        archived=True,
    ),
    make_history_row(
        "pipelines",
        "p",
        {"label": "Sales"},
        day=-100,
        batch_id=make_batch_id(0, "pipelines"),
    ),
    make_history_row(
        "line_items",
        "1",
        {"name": "b", "quantity": "2", "price": "3", "amount": "6.01"},
        batch_id="e",
    ),
    make_history_row(
        "line_items",
        "2",
        {"name": "a", "quantity": "1", "price": "3", "amount": "3.02"},
        batch_id="e",
    ),
]
RUNS = [
    make_run(resources=["deals", "pipelines", "owners"]),
    make_run("done", "completed", ["tickets", "deals"]),
    make_run("idle", "completed"),
    make_run("hidden", "completed"),
]
COMMITS = [
    *[
        make_commit(0, 0),
        make_commit(0, 2, more=False, resource="pipelines"),
        make_commit(0, 50, scan_id="hidden"),
    ],
    *[
        make_commit(0, 3, scan_id="done", resource="tickets"),
        make_commit(0, 1, scan_id="done"),
        make_commit(1, 2, scan_id="done"),
    ],
    make_commit(7, 99, scan_id="done", resource="owners"),
]
REMOVALS = [("hidden", TENANT), ("done", "another tenant"), (RUN, TENANT)]

# Job name -> (columns to check, expected rows).
EXPECTED = {
    "scan_contacts": (
        "pos id archived source_time firstname lastname email phone",
        [(3, "1", True, None, " Zoë", None, "", None)],
    ),
    "scan_companies": (
        "pos source_time name domain industry",
        [(pos, BASE_TIME, "A", None, '{"b":1}') for pos in (0, 1)],
    ),
    "scan_tickets": (
        "subject content hs_pipeline hs_ticket_priority",
        [("Help", "x" * 50_000, None, "low")],
    ),
    "scan_line_items": ("name quantity price amount", [(None, 2, None, 100)]),
    "scan_engagements": (
        "id source_time engagement_type owner_id occurred_at deal_ids body",
        [
            (
                "9007199254740993",
                BASE_TIME.replace(year=1970),
                "CALL",
                "7",
                None,
                ["2", "2"],
                None,
            )
        ],
    ),
    "scan_owners": (
        "id source_time updated_at email first_name last_name",
        [("5", None, make_timestamp(days=1), "O@example.com", None, "")],
    ),
    "scan_stage_definitions": (
        "id label stage_no stage_id stage_label probability",
        [
            ("p", "Sales", 0, "s", "", 0.5),
            ("p", "Sales", 1, None, None, None),
            ("q", None, -1, None, None, None),
        ],
    ),
    "scan_deals": (
        "id archived amount_text amount company_ids",
        [
            ("1", False, "tbd", None, ["c", "c", "d", "e"]),
            ("2", False, None, None, []),
            ("3", False, "1.50", 1.5, []),
            ("4", True, None, None, []),
        ],
    ),
    "scan_deals_options": (
        "id out_page property value",
        [
            ("1", 1, "amount", "tbd"),
            ("1", 1, "dealname", None),
            ("3", 1, "amount", "1.50"),
        ],
    ),
    "cursor_audit": (
        "resource page_no problem",
        [
            ("deals", 1, "mismatch"),
            *(
                ("owners", 1, problem)
                for problem in ("after_end", "dangling", "own_cursor")
            ),
            ("owners", 3, "gap"),
        ],
    ),
    "missed_updates": (
        "id source_time stored_at watermark_at",
        [("1", EARLIER, make_timestamp(days=-3), BASE_TIME)],
    ),
    "row_reconciliation": (
        "resource stored_rows n_batches current_rows live_rows repeated_rows",
        [
            ("deals", 10, 5, 4, 3, 2),
            ("line_items", 2, 1, 2, 2, 0),
            ("pipelines", 1, 1, 1, 1, 0),
        ],
    ),
    "deal_stage_totals": (
        "pipeline_id deal_stage pipeline_name n_deals n_priced total_amount",
        [("", "", "", 1, 0, None), ("p", "open", "Sales", 2, 2, Decimal("-2.99"))],
    ),
    "deal_report_changes": (
        "deal_id company_id amount change_type",
        [
            ("1", "", 5, "delete"),
            ("1", "x", 0.005, "insert"),
            ("1", "y", 0.005, "insert"),
            ("4", "", 9, "delete"),
        ],
    ),
    "property_changes": (
        "id changed_at property old_value new_value",
        [
            ("1", make_timestamp(days=-3), "a.b", None, ""),
            ("1", make_timestamp(days=-3), "amount", "5", "0.005"),
        ],
    ),
    "out_of_order_versions": (
        "id updated_at newest_known_at behind_ms",
        [("1", make_timestamp(days=-80), make_timestamp(days=-3), 77 * 86_400_000)],
    ),
    "product_revenue": (
        "product_id product_name n_lines total_quantity total_amount n_mismatched",
        [("", "a", 2, 3, Decimal("9.03"), 1)],
    ),
    "run_results": (
        "scan_id n_resources n_pages n_records finished_at largest_resource",
        [
            ("done", 2, 3, 6, make_timestamp(days=1, seconds=1), "deals"),
            ("idle", 1, 0, 0, None, None),
        ],
    ),
    "tenant_statistics": (
        "status n_runs n_records tenant_runs tenant_records",
        [("completed", 2, 6, 3, 8), ("running", 1, 2, 3, 8)],
    ),
    "resume_points": (
        "resource next_page_no request_cursor batch_id leftover_rows watermark_at",
        [
            ("deals", 1, "c1", make_batch_id(1), 1, BASE_TIME),
            ("owners", 0, None, make_batch_id(0, "owners"), 0, None),
        ],
    ),
}
# Same structure as EXPECTED, for output filtered to resource = 'deals'.
EXPECTED_DEAL_RESULTS = {
    "incremental_dry_run": (
        "n_rejected n_undated n_stale n_equal n_newer n_kept high_water_at",
        [(3, 1, 1, 1, 1, 3, LATER)],
    ),
    "property_catalog": (
        "property n_records n_filled fill_rate",
        [
            ("a.b", 1, 0, 0),
            *((name, 3, 3, 0.75) for name in ("amount", "dealstage", "pipeline")),
        ],
    ),
    "record_versions": (
        "id version_no valid_from valid_to",
        [
            *[
                ("1", 1, make_timestamp(days=-100), make_timestamp(days=-80)),
                ("1", 2, make_timestamp(days=-80), make_timestamp(days=-3)),
                ("1", 3, make_timestamp(days=-3), None),
            ],
            *[
                ("2", 1, make_timestamp(days=-100), None),
                ("3", 1, make_timestamp(days=-100), None),
            ],
            *[("4", 1, make_timestamp(days=-100), EARLIER), ("4", 2, EARLIER, None)],
        ],
    ),
    "commit_reconciliation": (
        "stored_rows committed_rows problem",
        [
            *((0, n, "short") for n in (1, 2, 50)),
            *((n, None, "uncommitted") for n in (1, 1, 1, 2, 5)),
        ],
    ),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        api_pages=PAGES * 2,
        association_pages=[
            make_association_page("1", 1, ["e"]),
            make_association_page("1", 0, ["d"], "a1"),
        ]
        * 2,
        record_history=HISTORY,
        scan_runs=RUNS,
        page_commits=COMMITS * 2,
        sync_watermarks=[make_watermark(BASE_TIME)],
        run_removals=[
            {"scan_id": scan_id, "tenant_id": tenant, "requested_at": LATER}
            for scan_id, tenant in REMOVALS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data, name):
    columns, expected = EXPECTED[name]
    assert rows(JOBS[name](spark, data), *columns.split()) == expected


@pytest.mark.parametrize("name", EXPECTED_DEAL_RESULTS)
def test_job_returns_expected_deal_rows(spark, data, name):
    columns, expected = EXPECTED_DEAL_RESULTS[name]
    assert (
        rows(JOBS[name](spark, data).filter("resource = 'deals'"), *columns.split())
        == expected
    )


def test_reload_replaces_only_matching_batches(spark, data):
    batches = {
        batch_id: tuple(rest)
        for batch_id, *rest in rows(JOBS["replace_batches"](spark, data))
    }
    assert batches[make_batch_id(0)] == (0, 2, "inserted") and batches[
        make_batch_id(1)
    ] == (1, 2, "replaced")
    assert (
        batches["c"] == (2, 2, "untouched")
        and make_batch_id(1, "owners") not in batches
    )


def test_unquoted_json_numbers_preserve_precision(spark, tmp_path, lake_dir):
    numbers = [
        "1.50",
        "12345678.5",
        "99999999999999.99",
        "1e400",
        "-1E+3",
        "1234567890" * 4 + "1",
    ]
    records = [
        f'{{"id": {n}, "updatedAt": 1.5e3, "properties": '
        f'{{"note": "say \\"a\\": 1.50, or so", "amount": {number} , "dealname": [{number}], "dealstage": "{n}"}}}}'
        for n, number in enumerate(numbers)
    ]
    data_dir = write_tables(
        tmp_path,
        api_pages=[make_page(0, [], body=f'{{"results": [{", ".join(records)}]}}')],
    )

    def parse_json(text: str):
        return json.loads(text, parse_float=Decimal)

    normalized_rows = rows(
        JOBS["normalize_records"](spark, data_dir),
        "id",
        "payload",
        "properties",
        "updated_at",
    )
    assert [parse_json(row[1]) for row in normalized_rows] == [
        parse_json(record_json) for record_json in records
    ]
    assert [parse_json(row[2]) for row in normalized_rows] == [
        parse_json(record_json)["properties"] for record_json in records
    ]
    assert {row[3].timestamp() for row in normalized_rows} == {1.5}
    scanned_rows = rows(
        JOBS["scan_deals"](spark, data_dir), "id", "amount_text", "deal_name"
    )
    assert scanned_rows == [
        (str(n), number, f"[{number}]") for n, number in enumerate(numbers)
    ]
    exported_df = JOBS["scan_deals_options"](spark, data_dir, properties=["amount"])
    assert [value for _, value in rows(exported_df, "id", "value")] == numbers

    JOBS["replace_batches"](spark, data_dir, lake_dir)
    totals = [
        total
        for _, total in rows(
            JOBS["deal_stage_totals"](spark, lake_dir), "deal_stage", "total_amount"
        )
    ]
    assert totals == [*map(Decimal, numbers[:3]), None, -1000, None]
