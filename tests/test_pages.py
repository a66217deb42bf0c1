"""Tests for parsing response bodies into records. All records are synthetic, and many are deliberately malformed."""

import json

import pytest

from crm_lake.operators.associations import prune_orphan_continuations
from crm_lake.plans.pages.records import (
    merge_associations,
    normalize_records,
    record_source_times,
    rejected_records,
)
from crm_lake.plans.pages.scans import scan_deals_options
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import QUARANTINED_PAGES, QUARANTINED_RECORDS
from crm_lake.sources.lake import Lake, read_api_pages
from crm_lake.sources.page_files import (
    read_page_files,
    validate_page_files,
    write_page_files,
)
from tests.support import (
    BASE_TIME,
    make_timestamp,
    body,
    make_association_page,
    make_page,
    record,
    rows,
    write_tables,
)


def make_paginated_deal(id: str, companies: list) -> dict:
    """Build a deal whose company associations have a next-page cursor."""
    deal = record(id, companies=companies)
    deal["associations"]["companies"]["paging"] = {"next": {"after": "a0"}}
    return deal


def test_normalizes_all_three_record_formats_to_common_schema(spark, tmp_path):
    records = [
        {
            "id": 1,
            "updatedAt": "2026-01-01T00:00:00Z",
            "properties": {"b": "é", "a": None},
            "archived": True,
        },
        {
            "id": "2",
            "label": "Sales",
            "stages": [{"z": 1, "a": [1.5, {"y": 2, "x": '"'}]}],
            "archived": None,
        },
        {
            "engagement": {"id": 2**60 + 1, "lastUpdated": 1767225600000},
            "metadata": {"body": "Note\n"},
        },
        {"id": "4", "properties": None},
    ]
    data_dir = write_tables(tmp_path, api_pages=[make_page(0, records)] * 2)
    normalized_rows = rows(
        normalize_records(spark, data_dir),
        "pos",
        "id",
        "archived",
        "updated_at",
        "properties",
        "payload",
    )

    extracted_at = make_timestamp(days=1)
    assert [row[1:4] for row in normalized_rows] == [
        ("1", True, BASE_TIME),
        ("2", False, extracted_at),
        (str(2**60 + 1), False, BASE_TIME),
        ("4", False, extracted_at),
    ]
    assert [json.loads(row[4]) for row in normalized_rows] == [
        records[0]["properties"],
        records[1],
        records[2],
        None,
    ]
    json_options = {"sort_keys": True, "ensure_ascii": False, "separators": (",", ":")}
    assert [row[5] for row in normalized_rows] == [
        json.dumps(raw_record, **json_options) for raw_record in records
    ]


def test_source_time_uses_first_populated_field_even_if_invalid(spark, tmp_path):
    fallback_properties = {
        "hs_lastmodifieddate": "2026-01-02",
        "lastmodifieddate": "2026-01-03",
    }
    records = [
        {"updatedAt": "2026-01-01", "properties": fallback_properties},
        {"updatedAt": "", "properties": fallback_properties},
        {
            "updatedAt": 0,
            "properties": fallback_properties | {"hs_lastmodifieddate": None},
        },
        {"updatedAt": "0", "properties": fallback_properties},
        {"updatedAt": "junk", "properties": fallback_properties},
        {"engagement": {"lastUpdated": 0}},
        {"engagement": {"lastUpdated": ""}},
        {"engagement": {"lastUpdated": None}},
    ]
    source_times_df = record_source_times(
        spark, write_tables(tmp_path, api_pages=[make_page(0, records)])
    )
    assert [
        row[1:]
        for row in rows(source_times_df, "pos", "time_field", "is_bad", "iso_text")
    ] == [
        ("updatedAt", False, "2026-01-01T00:00:00.000+00:00"),
        ("hs_lastmodifieddate", False, "2026-01-02T00:00:00.000+00:00"),
        ("lastmodifieddate", False, "2026-01-03T00:00:00.000+00:00"),
        ("updatedAt", False, "1970-01-01T00:00:00.000+00:00"),
        ("updatedAt", True, None),
        ("lastUpdated", False, "1970-01-01T00:00:00.000+00:00"),
        ("lastUpdated", True, None),
        ("none", False, None),
    ]


def test_rejected_records_are_quarantined_once(spark, tmp_path, lake_dir):
    records = [
        {"id": None, "engagement": {"id": 7}},
        {"engagement": {"id": 7}},
        None,
        {"id": "9", "updatedAt": [1]},
    ]
    data_dir = write_tables(tmp_path, api_pages=[make_page(0, records)])
    rejected_records(spark, data_dir, lake_dir)
    rejected_records(spark, data_dir, lake_dir)
    assert rows(
        Lake(spark, lake_dir)[QUARANTINED_RECORDS].read(),
        "pos",
        "id",
        "reason",
        "time_text",
    ) == [
        (0, None, "no_id", None),
        (2, None, "no_id", None),
        (3, "9", "bad_time", "[1]"),
    ]


def test_merge_associations_preserves_order_and_duplicates(spark, tmp_path):
    deals = [
        make_paginated_deal(id, ["1", "1"])
        for id in ("whole", "looping", "open", "cut", "absent")
    ]
    continuations = [
        make_association_page("whole", 1, ["2"]),
        *[make_association_page("whole", 0, [3, None, "1"], after="a1")] * 2,
        make_association_page("looping", 0, ["4"], after="a1"),
        make_association_page("looping", 1, ["5"], after="a0"),
        make_association_page("open", 0, [], after="a1"),
        make_association_page("cut", 0, [], body='{"results": [{"id": "6"}'),
        make_association_page("not listed", 0, ["7"]),
    ]
    data_dir = write_tables(
        tmp_path, api_pages=[make_page(0, deals)], association_pages=continuations
    )
    assert rows(
        merge_associations(spark, data_dir), "pos", "company_ids", "n_pages", "outcome"
    ) == [
        (0, ["1", "1", "3", "1", "2"], 2, "complete"),
        (1, ["1", "1", "4", "5"], 2, "loop"),
        (2, ["1", "1"], 1, "unfinished"),
        (3, ["1", "1"], 1, "unreadable"),
        (4, ["1", "1"], 0, "unfinished"),
    ]


def test_prunes_skewed_orphan_continuations_without_changing_associations(
    spark, tiny_groups, tmp_path
):
    matched_pages = [
        make_association_page("1", i, [i], after=f"a{i + 1}" if i < 7 else None)
        for i in range(8)
    ]
    orphan_pages = [make_association_page(f"stray {i}", 0, ["x"]) for i in range(200)]
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            make_page(0, [make_paginated_deal("1", ["first"])] * 2, more=True),
            make_page(1, [make_paginated_deal("2", ["first"])]),
        ],
        association_pages=[
            *matched_pages,
            *orphan_pages,
            make_association_page("2", 0, ["last"], page_no=1),
        ],
    )
    capture = Capture.read(spark, data_dir)
    assert rows(
        prune_orphan_continuations(capture.continuations, capture.pages), "deal_id"
    ) == [("1",)] * 8 + [("2",)]
    assert rows(
        merge_associations(spark, data_dir), "deal_id", "company_ids", "outcome"
    ) == [
        *[("1", ["first", *"01234567"], "complete")] * 2,
        ("2", ["first", "last"], "complete"),
    ]


def test_filtering_pages_also_filters_continuations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            make_page(0, [], more=True),
            make_page(1, []),
            make_page(0, [], resource="owners"),
        ],
        association_pages=[
            make_association_page("1", 0, [], page_no=page_no) for page_no in (0, 1)
        ],
    )
    capture = Capture.read(spark, data_dir)
    filtered_capture = capture.chosen(
        capture.page_keys().filter("page_no = 1 OR resource = 'owners'")
    )
    assert rows(filtered_capture.continuations, "page_no") == [(1,)]


def test_page_files_round_trip_and_validation_handles_malformed_bodies(
    spark, tmp_path, lake_dir
):
    valid_body = body([record("1")])
    malformed_bodies = [
        None,
        "",
        "<html>\r\n ",
        valid_body[:-1],
        f"{valid_body} junk",
        f"[{valid_body}]",
        '{"results": {}}',
    ]
    cases = [(text, "unreadable") for text in malformed_bodies] + [
        (body([], after="same"), "own_cursor"),
        (body([make_paginated_deal("1", ["1"])]), "associations"),
        (body([{"updatedAt": "junk"}]), "bad_time"),
        (body([record("1"), 5]), "no_id"),
        (body([]), "ok"),
        ('{"results": [{"id": "1", "id": "2"}]}', "ok"),
    ]
    pages = [
        make_page(page_no, [], body=text, request_cursor="same")
        for page_no, (text, _) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path, api_pages=pages)
    pages_dir = str(tmp_path / "files")
    write_page_files(read_api_pages(spark, data_dir), pages_dir)

    assert rows(read_page_files(spark, pages_dir)) == rows(
        read_api_pages(spark, data_dir)
    )
    validation_df = validate_page_files(spark, data_dir, pages_dir, lake_dir)
    assert [row[1] for row in rows(validation_df, "page_no", "verdict")] == [
        verdict for _, verdict in cases
    ]
    quarantined_rows = rows(
        Lake(spark, lake_dir)[QUARANTINED_PAGES].read(), "page_no", "body", "verdict"
    )
    assert [row[1:] for row in quarantined_rows] == [
        case for case in cases if case[1] != "ok"
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {"properties": ["a.b"], "page_size": 2},
            [("1", 1, "x"), ("3", 2, None), ("4", 2, "5")],
        ),
        (
            {"properties": ["a.b"], "page_size": -1, "after": "c1"},
            [("3", 1, None), ("4", 2, "5")],
        ),
        ({"archived": True, "page_size": 1000}, [("9", 1, "Old")]),
    ],
)
def test_deal_export_options(spark, tmp_path, options, expected):
    first_page_records = [
        record("1", **{"a.b": "x"}),
        record("9", dealname="Old") | {"archived": True},
        record("2"),
    ]
    second_page_records = [record("3", **{"a.b": None}), record("4", **{"a.b": 5})]
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            make_page(0, first_page_records, more=True),
            make_page(1, second_page_records),
        ],
    )
    assert (
        rows(scan_deals_options(spark, data_dir, **options), "id", "out_page", "value")
        == expected
    )
