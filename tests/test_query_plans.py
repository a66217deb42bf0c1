"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from crm_lake.jobs import JOBS
from crm_lake.operators.loading import parse_for_load, with_null_watermark
from crm_lake.plans.ingest.loads import ingest_full_load
from crm_lake.sources.capture import Capture
from tests.support import settings

LAZY_JOBS = [
    *(
        "normalize_records",
        "scan_deals",
        "scan_engagements",
        "missed_updates",
        "incremental_dry_run",
    ),
    *(
        "deal_report",
        "deal_report_changes",
        "weighted_forecast",
        "owner_activity",
        "broken_references",
    ),
    *(
        "schema_drift",
        "run_status",
        "list_runs",
        "commit_reconciliation",
        "sync_freshness",
    ),
]
PAGE_KEYS = "tenant_id, scan_id, resource, page_no"


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


def get_page_shuffle_keys(plan: str) -> list[str]:
    """Return the keys of each shuffle downstream of the page body scan, which must be the plan's first scan."""
    assert (
        "api_pages" in find_file_scans(plan)[0] and "body#" in find_file_scans(plan)[0]
    )
    downstream_plan = re.sub(r"#\d+L?", "", plan.partition("FileScan")[0])
    return re.findall(r"Exchange \w+\((.*), \d+\)", downstream_plan)[::-1]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_udf_forced_broadcast_cross_join_or_single_partition(
    spark, sample_dir, name
):
    assert not re.search(
        "Python|Broadcast|Cartesian|SinglePartition",
        get_physical_plan(JOBS[name](spark, sample_dir)),
    )


def test_tenant_filter_is_pushed_down_to_every_report_scan(spark, sample_dir):
    scans = find_file_scans(
        get_physical_plan(JOBS["tenant_deals"](spark, sample_dir, tenant="t"))
    )
    assert len(scans) == 3
    assert all(
        "EqualTo(tenant_id,t)" in scan and "EqualTo(resource," in scan for scan in scans
    )


def test_report_changes_scan_each_resource_once(spark, sample_dir):
    scans = find_file_scans(
        get_physical_plan(JOBS["deal_report_changes"](spark, sample_dir))
    )
    assert len(scans) == 3
    assert all("EqualTo(resource," in scan for scan in scans)


def test_lake_history_scans_prune_partitions_by_resource(spark, sample_dir, lake_dir):
    ingest_full_load(spark, sample_dir, lake_dir, resources=["deals", "owners"])
    scans = find_file_scans(get_physical_plan(JOBS["deal_report"](spark, lake_dir)))
    assert all(
        re.search(r"PartitionFilters: \[[^]]*resource#\d+ = ", scan) for scan in scans
    )


def test_superseded_rows_are_dropped_before_the_shuffle(spark, sample_dir):
    plan = get_physical_plan(JOBS["current_records"](spark, sample_dir))
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_bodies_are_shuffled_once_by_page_and_parsed_once(spark, sample_dir):
    plan = get_physical_plan(JOBS["normalize_records"](spark, sample_dir))
    page_exchanges = re.findall(
        r"Exchange hashpartitioning\([^)]*resource#.*\n.*", plan
    )
    assert sum("body#" in exchange for exchange in page_exchanges) == 1
    assert plan.count("parseJson") == len(find_file_scans(plan)) == 2


@pytest.mark.parametrize(
    "name", ["normalize_records", "scan_deals", "merge_associations"]
)
def test_company_association_join_does_not_reshuffle_pages(spark, sample_dir, name):
    assert get_page_shuffle_keys(get_physical_plan(JOBS[name](spark, sample_dir))) == [
        PAGE_KEYS
    ]


def test_load_selects_and_parses_pages_without_reshuffling(spark, sample_dir):
    capture = Capture.read(spark, sample_dir)
    selected = capture.chosen(with_null_watermark(capture.page_keys()))
    assert get_page_shuffle_keys(
        get_physical_plan(parse_for_load(selected.pages, selected.continuations))
    ) == [PAGE_KEYS]


def test_dry_run_counts_records_without_reshuffling_them(spark, sample_dir):
    plan = get_physical_plan(JOBS["incremental_dry_run"](spark, sample_dir))
    assert get_page_shuffle_keys(plan) == [
        PAGE_KEYS,
        "tenant_id, scan_id, resource, watermark_at",
    ]
    assert re.search(r"Exchange.*watermark_at.*\n.*partial_count", plan)


def test_commit_reconciliation_prunes_json_columns(spark, sample_dir):
    scans = find_file_scans(
        get_physical_plan(JOBS["commit_reconciliation"](spark, sample_dir))
    )
    assert not any("payload" in scan or "properties" in scan for scan in scans)
