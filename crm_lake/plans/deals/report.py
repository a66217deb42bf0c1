"""The deal report and the temporary views that expose it to SQL users."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    size,
    struct,
    when,
)

from crm_lake.functions.numbers import as_number
from crm_lake.functions.text import or_empty
from crm_lake.functions.times import timestamp_literal
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.records import (
    current_rows,
    live_rows,
    live_rows_at_cutoff_and_now,
    filter_resources,
    with_properties,
)
from crm_lake.plans.defaults import EXAMPLE_TENANT, LAST_SNAPSHOT
from crm_lake.schemas import (
    COMPANY_KEY,
    CURRENT_COLUMNS,
    DEAL_KEY,
    PIPELINE_KEY,
    RECORD_KEY,
    REPORT,
)
from crm_lake.session import smaller_splits
from crm_lake.sources.lake import read_history
from crm_lake.sources.scratch import materialize

HISTORY_VIEW = "record_history"
CURRENT_VIEW = "current_records"
REPORT_VIEW = "deal_report"

_RESOURCES = ("deals", "pipelines", "companies")
_TENANT_DEALS_SQL = f"""
    SELECT tenant_id, deal_id, deal_name, amount, company_name, pipeline_name
    FROM {REPORT_VIEW}
    WHERE tenant_id = :tenant
"""


def _select_resource(
    live_df: DataFrame, resource: str, id_alias: str, *keep: str, **properties: str
) -> DataFrame:
    records = with_properties(filter_resources(live_df, resource), **properties)
    return records.select("tenant_id", col("id").alias(id_alias), *keep, *properties)


def select_report_deals(live_df: DataFrame) -> DataFrame:
    """Select live deals with their report columns, defaulting null or empty `company_ids` to ['']."""
    deals = _select_resource(
        live_df,
        "deals",
        "deal_id",
        "company_ids",
        deal_name="dealname",
        amount="amount",
        deal_stage="dealstage",
        pipeline_id="pipeline",
    )
    has_companies = size("company_ids") > 0
    company_ids = when(has_companies, col("company_ids")).otherwise(array(lit("")))
    deals = deals.withColumns(
        {"amount": as_number(col("amount")), "company_ids": company_ids}
    )
    return transform_columns(deals, or_empty, "deal_name", "deal_stage", "pipeline_id")


def select_pipeline_names(live_df: DataFrame) -> DataFrame:
    """Select live sales pipelines with their labels."""
    return _select_resource(live_df, "pipelines", "pipeline_id", pipeline_name="label")


def enrich_report_deals(deals: DataFrame, live_df: DataFrame) -> DataFrame:
    """Join the output of `select_report_deals` to the same tenant's live pipelines and companies.

    Pipelines are joined first, before deals are exploded by company. Both lookups grow with the number
    of tenants, so neither has a broadcast hint: Spark broadcasts a lookup if it is small at runtime, and
    otherwise splits skewed keys such as a tenant's main pipeline.
    """
    companies = _select_resource(
        live_df, "companies", "company_id", company_name="name", company_domain="domain"
    )
    enriched = (
        deals.join(select_pipeline_names(live_df), PIPELINE_KEY, "left")
        .withColumn("company_id", explode_outer("company_ids"))
        .drop("company_ids")
        .join(companies, COMPANY_KEY, "left")
    )
    enriched = transform_columns(
        enriched, or_empty, "pipeline_name", "company_name", "company_domain"
    )
    return enriched.select(*REPORT.names)


def build_report(history: DataFrame, in_one_scan: bool = False) -> DataFrame:
    """Build the report with one row per live deal and `company_ids` entry. Missing text is '', never null.

    Deals, pipelines and companies are scanned separately, so files with mixed resources are read three
    times. With `in_one_scan`, their live rows are eagerly materialized in a single scan, without payloads.
    """
    live_df = live_rows(history)
    if in_one_scan:
        # Each task sorts all rows that pass the filter, so selecting more resources needs smaller input splits.
        with smaller_splits(history.sparkSession, len(_RESOURCES)):
            live_df = materialize(
                filter_resources(live_df, *_RESOURCES).select(
                    *RECORD_KEY, "properties", "company_ids"
                )
            )
    return enrich_report_deals(select_report_deals(live_df), live_df)


def get_history_as_of(history: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return a point-in-time snapshot of the history: the rows extracted before `as_of`."""
    return history.filter(col("extracted_at") < timestamp_literal(as_of))


def compute_report_diff(history: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Return the inserts, updates and deletes, by deal and company, from the report at `cutoff` to the current one."""
    # Joins are scoped by tenant, so adding the snapshot flag to the tenant key builds both reports at once.
    live_df = live_rows_at_cutoff_and_now(
        history, timestamp_literal(cutoff), "properties", "company_ids"
    )
    live_df = live_df.withColumn("tenant_id", struct("tenant_id", "is_now"))
    snapshots = enrich_report_deals(select_report_deals(live_df), live_df)
    snapshots = snapshots.withColumns(
        {name: col("tenant_id")[name] for name in ("tenant_id", "is_now")}
    )

    key = [*DEAL_KEY, "company_id"]
    values = struct(*(name for name in REPORT.names if name not in key))
    old = col("was")
    new = col("now")
    is_now = col("is_now")
    paired = snapshots.groupBy(*key).agg(
        *alias_columns(
            was=F.max(when(~is_now, values)), now=F.max(when(is_now, values))
        )
    )
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changes = paired.filter(~old.eqNullSafe(new)).select(
        *key, coalesce(new, old).alias("values"), change_type.alias("change_type")
    )
    return changes.select("*", "values.*").select(*REPORT.names, "change_type")


def register_current_views(history: DataFrame) -> None:
    """Register the history and its current records as temporary views."""
    history.createOrReplaceTempView(HISTORY_VIEW)
    current_rows(history).select(*CURRENT_COLUMNS).createOrReplaceTempView(CURRENT_VIEW)


def register_views(history: DataFrame, in_one_scan: bool = False) -> None:
    """Register the history, current records and report as temporary views. Idempotent, as no table is written."""
    register_current_views(history)
    build_report(history, in_one_scan).createOrReplaceTempView(REPORT_VIEW)


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest full version of every record, including archived records.

    Versions are ordered by `updated_at`, so a late-arriving older version never replaces a newer one.
    Registers the `current_records` and `record_history` views.
    """
    register_current_views(read_history(spark, data_dir))
    return spark.table(CURRENT_VIEW)


def deal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every live deal with its companies and its sales pipeline.

    A deal with multiple companies has multiple rows, each with the full amount. To avoid double counting,
    use `deal_stage_totals` or `company_deal_totals` for sums.
    """
    register_views(read_history(spark, data_dir))
    return spark.table(REPORT_VIEW)


def tenant_deals(
    spark: SparkSession, data_dir: str, tenant: str = EXAMPLE_TENANT
) -> DataFrame:
    """Query the published report for one tenant. The filter is pushed down to all three scans."""
    register_views(read_history(spark, data_dir))
    return spark.sql(_TENANT_DEALS_SQL, args={"tenant": tenant})


def deal_report_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | str = LAST_SNAPSHOT
) -> DataFrame:
    """Reproduce the deal report as it appeared at a past point in time.

    Only rows extracted before `as_of` are included, regardless of their modification time. This makes
    previously reported figures auditable.
    """
    return build_report(get_history_as_of(read_history(spark, data_dir), as_of))


def deal_report_changes(
    spark: SparkSession, data_dir: str, cutoff: datetime | str = LAST_SNAPSHOT
) -> DataFrame:
    """List the changes needed to bring a report snapshot taken at `cutoff` up to date.

    Rows are matched by tenant, deal and company, and `change_type` is 'insert', 'update' or 'delete'.
    Downstream consumers can apply these incrementally instead of doing a full reload.
    """
    return compute_report_diff(read_history(spark, data_dir), cutoff)
