"""Tests that a backfill produces the same result as loading runs sequentially."""

from collections import defaultdict
from datetime import datetime

from crm_lake.plans.ingest.backfill import ingest_runs_in_order
from crm_lake.sources.lake import Lake
from tests.support import (
    make_timestamp,
    make_page,
    run_query,
    record,
    rows,
    make_run,
    write_tables,
)

# One row per page with its records. can_load is false if the page is invalid regardless of the watermark.
PAGES_WITH_RECORDS = """
    SELECT tenant_id, scan_id, resource, page_no, next_cursor, verdict IN ('ok', 'no_id') AS can_load,
           coalesce(list({'id': id, 'time': source_time}) FILTER (pos IS NOT NULL), []) AS records
    FROM judged_pages LEFT JOIN listed_records USING (tenant_id, scan_id, resource, page_no)
    GROUP BY tenant_id, scan_id, resource, page_no, next_cursor, verdict
"""


def simulate_chain_load(
    pages: dict[int, dict], watermark: datetime | None
) -> tuple[int, list[datetime], bool]:
    """Return the loaded record count, the source timestamps seen, and whether pagination completed."""
    n_loaded, timestamps, page_no = 0, [], 0
    while (page := pages.get(page_no)) and page["can_load"]:
        new_records = [
            rec
            for rec in page["records"]
            if not (watermark and rec["time"] and rec["time"] < watermark)
        ]
        if any(rec["id"] is None for rec in new_records):
            break
        n_loaded = n_loaded + len(new_records)
        page_no = page_no + 1
        timestamps += [rec["time"] for rec in page["records"] if rec["time"]]
        if page["next_cursor"] is None:
            return n_loaded, timestamps, True
    return n_loaded, timestamps, False


def simulate_sequential_runs(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the expected row for each run and resource, and the final watermarks."""
    pages_by_run = defaultdict(lambda: defaultdict(dict))
    for page in run_query(data_dir, PAGES_WITH_RECORDS).to_pylist():
        pages_by_run[page["tenant_id"], page["scan_id"]][page["resource"]][
            page["page_no"]
        ] = page
    watermark_rows = run_query(
        data_dir, "SELECT tenant_id, resource, watermark_at FROM sync_watermarks"
    ).to_pylist()
    watermarks = {
        (row["tenant_id"], row["resource"]): row["watermark_at"]
        for row in watermark_rows
    }
    result = []

    for run in run_query(
        data_dir, "SELECT * FROM scan_runs ORDER BY created_at, scan_id"
    ).to_pylist():
        tenant, scan_id, created_at = (
            run["tenant_id"],
            run["scan_id"],
            run["created_at"],
        )
        if (tenant, scan_id) not in pages_by_run:
            continue
        start_watermarks = {
            resource: watermarks.get((tenant, resource))
            for resource in run["resources"]
        }
        loads = {
            resource: simulate_chain_load(
                pages_by_run[tenant, scan_id][resource], watermark
            )
            for resource, watermark in start_watermarks.items()
        }
        completed = all(is_complete for _, _, is_complete in loads.values())
        for resource, (n_loaded, timestamps, _) in loads.items():
            result.append(
                (
                    tenant,
                    scan_id,
                    resource,
                    start_watermarks[resource],
                    n_loaded,
                    completed,
                )
            )
            if completed and timestamps:
                candidate_watermark = min(
                    max(timestamps),
                    created_at.replace(
                        microsecond=created_at.microsecond // 1000 * 1000
                    ),
                )
                watermarks[tenant, resource] = max(
                    candidate_watermark,
                    start_watermarks[resource] or candidate_watermark,
                )
    return sorted(result), sorted(
        (*key, watermark) for key, watermark in watermarks.items()
    )


def assert_matches_sequential_runs(spark, data_dir: str, lake_dir: str) -> list[tuple]:
    expected, watermarks = simulate_sequential_runs(data_dir)
    assert rows(ingest_runs_in_order(spark, data_dir, lake_dir)) == expected
    lake = Lake(spark, lake_dir)
    assert rows(lake.watermarks.read()) == watermarks
    assert lake.history.read().count() == sum(n_loaded for *_, n_loaded, _ in expected)
    return expected


def test_matches_sequential_runs_on_sample_data(spark, sample_dir, lake_dir):
    assert assert_matches_sequential_runs(spark, sample_dir, lake_dir)


def test_matches_sequential_runs_on_edge_cases(spark, awkward_dir, lake_dir):
    assert assert_matches_sequential_runs(spark, awkward_dir, lake_dir)


def test_completes_runs_that_depend_on_earlier_watermarks(
    spark, tiny_groups, tmp_path, lake_dir
):
    days = range(7)
    # From the fifth run on, each has a record with a null ID that only the previous run's watermark filters out.
    records_by_day = [
        [record("1", make_timestamp(days=day))]
        + [record(None, make_timestamp(days=day - 1.5))] * (day > 3)
        for day in days
    ]
    data_dir = write_tables(
        tmp_path,
        scan_runs=[
            make_run(f"run-{day}", created_at=make_timestamp(days=day)) for day in days
        ],
        api_pages=[
            make_page(0, records_by_day[day], scan_id=f"run-{day}") for day in days
        ],
    )
    assert all(
        completed
        for *_, completed in assert_matches_sequential_runs(spark, data_dir, lake_dir)
    )
