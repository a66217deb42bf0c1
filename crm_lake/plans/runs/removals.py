"""Soft-delete finished runs at their tenant's request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from crm_lake.functions.numbers import or_zero
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.runs import has_status
from crm_lake.schemas import FINISHED_STATUSES, REMOVED, RUN_KEY, RUNS
from crm_lake.sources.catalog import RUN_REMOVALS, SCAN_RUNS
from crm_lake.sources.lake import Lake, read_history, read_table
from crm_lake.sources.table import create_empty_df


def evaluate_removals(removals: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each requested run's `outcome`: 'removed', 'active', or 'not_found' if the tenant has no such run."""
    requests = removals.groupBy(*RUN_KEY).agg(
        *alias_columns(n_requests=count("*"), first_requested_at=F.min("requested_at"))
    )
    outcome = (
        when(col("status").isNull(), "not_found")
        .when(has_status(*FINISHED_STATUSES, REMOVED), REMOVED)
        .otherwise("active")
    )
    requests_with_status = requests.join(
        runs.select(*RUN_KEY, "status"), RUN_KEY, "left"
    )
    return requests_with_status.withColumn("outcome", outcome).drop("status")


def remove_runs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply removal requests to the run table and report their outcomes.

    A removed run is replaced by a tombstone with only its id and tenant. The id stays reserved, because
    batch ids derive from it. The run's records and watermarks are unchanged.
    """
    lake = Lake(spark, lake_dir).adopt(data_dir, SCAN_RUNS)
    evaluated = evaluate_removals(
        read_table(spark, data_dir, RUN_REMOVALS), lake.runs.read()
    )
    tombstones = evaluated.select(*RUN_KEY, col("outcome").alias("status")).filter(
        has_status(REMOVED)
    )
    lake.runs.upsert(
        create_empty_df(spark, RUNS).unionByName(tombstones, allowMissingColumns=True)
    )

    retained_counts = (
        read_history(spark, data_dir)
        .groupBy(*RUN_KEY)
        .agg(count("*").alias("retained_rows"))
    )
    report = transform_columns(
        evaluated.join(retained_counts, RUN_KEY, "left"), or_zero, "retained_rows"
    )
    report_cols = ["n_requests", "first_requested_at", "outcome", "retained_rows"]
    return report.select("scan_id", "tenant_id", *report_cols)
