"""Tenant-facing run reports. Removed runs are excluded, and every report can be filtered by `tenant`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.ordered import OrderedGroups, row_number
from crm_lake.operators.runs import (
    has_status,
    filter_by_values,
    explode_run_resources,
    visible_runs,
    with_progress,
)
from crm_lake.schemas import CHAIN_KEY, RUN_KEY
from crm_lake.sources.catalog import PAGE_COMMITS, RUN_REMOVALS, SCAN_RUNS
from crm_lake.sources.lake import read_tables

MAX_LIST_LIMIT = 100
# Up to this rank, Spark's window group limit optimization prunes each group before the shuffle.
_TRIMMED_RANKS = 1000


def _read_runs_and_commits(
    spark: SparkSession, data_dir: str, tenant: str | None, run: str | None = None
) -> tuple[DataFrame, DataFrame]:
    tables = read_tables(spark, data_dir, SCAN_RUNS, RUN_REMOVALS, PAGE_COMMITS)
    runs, removals, commits = (
        filter_by_values(df, tenant_id=tenant, scan_id=run) for df in tables
    )
    return visible_runs(runs, removals), commits


def progress_by_resource(runs: DataFrame, commits: DataFrame) -> DataFrame:
    """Return progress per run and requested resource, including unstarted ones, with the run's total record count."""
    chains = with_progress(explode_run_resources(runs), commits)
    run_records = (
        F.sum("n_records").over(Window.partitionBy(*RUN_KEY)).alias("run_records")
    )
    progress_cols = ["n_pages", "n_records", "next_cursor", "done", "max_updated_at"]
    return chains.select(*CHAIN_KEY, "status", "error", *progress_cols, run_records)


def run_status(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Report each run's status and its progress on every requested resource.

    A resource without commits has zero counts. A resource is `done` once its last committed page has no next
    cursor. `run_records` is the run's total record count.
    """
    return progress_by_resource(*_read_runs_and_commits(spark, data_dir, tenant, run))


def completed_totals(runs: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per completed run, with its totals and its largest resource by record count."""
    chains = with_progress(
        explode_run_resources(runs.filter(has_status("completed"))), commits
    )
    n_records = col("n_records")
    largest_first = when(n_records > 0, struct((-n_records).alias("size"), "resource"))
    return chains.groupBy(*RUN_KEY, "created_at").agg(
        *alias_columns(
            n_resources=count("*"),
            n_pages=F.sum("n_pages"),
            n_records=F.sum(n_records),
            finished_at=F.max("committed_at"),
            largest_resource=F.min(largest_first)["resource"],
        )
    )


def run_results(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Report the totals of every completed run.

    Each row has the run's page and record counts, its last commit time, and its largest resource by
    record count.
    """
    return completed_totals(*_read_runs_and_commits(spark, data_dir, tenant, run))


def _with_record_totals(runs: DataFrame, commits: DataFrame) -> DataFrame:
    group_cols = [name for name in runs.columns if name != "resources"]
    chains = with_progress(explode_run_resources(runs), commits)
    return chains.groupBy(*group_cols).agg(F.sum("n_records").alias("n_records"))


def paginate_runs(
    runs: DataFrame, commits: DataFrame, offset: int, limit: int
) -> DataFrame:
    """Return each tenant's runs ranked `offset` + 1 to `offset` + `limit`, newest first."""
    if not 1 <= limit <= MAX_LIST_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_LIST_LIMIT}; got {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative; got {offset}")
    sort_cols = [desc("created_at"), "scan_id"]
    max_rank = offset + limit
    if max_rank <= _TRIMMED_RANKS:
        tenant_window = Window.partitionBy("tenant_id").orderBy(*sort_cols)
        numbered = runs.withColumn("list_no", F.row_number().over(tenant_window))
    else:
        numbered = (
            OrderedGroups.of(runs, ["tenant_id"], sort_cols)
            .with_columns(list_no=row_number())
            .rows()
        )
    page = _with_record_totals(
        numbered.filter(col("list_no").between(offset + 1, max_rank)), commits
    )
    report_cols = ["scan_id", "status", "page_size", "created_at", "error", "n_records"]
    return page.select("tenant_id", col("list_no").cast("long"), *report_cols)


def list_runs(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = None,
    offset: int = 0,
    limit: int = 20,
) -> DataFrame:
    """List each tenant's runs, newest first, one page at a time.

    `offset` and `limit` apply per tenant, and `list_no` is the run's 1-based position in the list.
    """
    return paginate_runs(
        *_read_runs_and_commits(spark, data_dir, tenant), offset, limit
    )


def totals_by_status(runs: DataFrame, commits: DataFrame) -> DataFrame:
    """Count runs and records per tenant and status, adding tenant totals to each of the tenant's few rows."""
    run_totals = _with_record_totals(
        runs.select(*RUN_KEY, "status", "resources"), commits
    )
    status_totals = run_totals.groupBy("tenant_id", "status").agg(
        *alias_columns(n_runs=count("*"), n_records=F.sum("n_records"))
    )
    tenant_window = Window.partitionBy("tenant_id")
    return status_totals.withColumns(
        {
            "tenant_runs": F.sum("n_runs").over(tenant_window),
            "tenant_records": F.sum("n_records").over(tenant_window),
        }
    )


def tenant_statistics(
    spark: SparkSession, data_dir: str, tenant: str | None = None
) -> DataFrame:
    """Count each tenant's runs by status and sum the records they loaded.

    Returns one row per tenant and status, which also includes the tenant's overall totals.
    """
    return totals_by_status(*_read_runs_and_commits(spark, data_dir, tenant))
