"""Tables maintained incrementally from the history stream: current records, deal report and stage totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from crm_lake.functions.numbers import as_money, money_sum, or_zero
from crm_lake.functions.text import or_empty
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.records import filter_resources, with_properties
from crm_lake.plans.deals.report import enrich_report_deals, select_report_deals
from crm_lake.schemas import (
    CURRENT_COLUMNS,
    DEAL_KEY,
    LONG,
    MONEY,
    RECORD_KEY,
    VERSION_ORDER,
)
from crm_lake.sources.catalog import (
    CURRENT_RECORDS,
    DEAL_CONTRIBUTIONS,
    DEAL_REPORT,
    DEAL_REPORT_RECORDS,
    RECORD_HISTORY,
    STAGE_TOTALS,
)
from crm_lake.sources.lake import Lake
from crm_lake.sources.scratch import staging
from crm_lake.streaming.runner import run_stream, create_update_writer

_STAGE_KEY = ["tenant_id", "deal_stage"]


def track_latest_records(history: DataFrame) -> DataFrame:
    """Return the latest version of each record. State holds one row per key, so late older versions are ignored."""
    value_cols = [
        name for name in history.columns if name not in (*RECORD_KEY, *VERSION_ORDER)
    ]
    latest_df = history.groupBy(*RECORD_KEY).agg(
        F.max(struct(*VERSION_ORDER, *value_cols)).alias("row")
    )
    return latest_df.select(*RECORD_KEY, "row.*")


def stream_current_records(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest version of every record. Each micro-batch upserts only the affected records."""
    lake = Lake(spark, lake_dir)

    def build_writer(history: DataFrame) -> DataStreamWriter:
        return create_update_writer(
            track_latest_records(history),
            lambda batch_df, _: lake[CURRENT_RECORDS].upsert(batch_df),
        )

    run_stream(
        lake,
        "current_records",
        data_dir,
        [RECORD_HISTORY],
        [CURRENT_RECORDS],
        build_writer,
        every,
    )
    return lake[CURRENT_RECORDS].read().select(*CURRENT_COLUMNS)


def _find_affected_deals(changed_records: DataFrame, report: DataFrame) -> DataFrame:
    """Return the keys of deals that changed or whose report rows reference a changed company or pipeline."""

    def select_changed_ids(resource: str, id_col: str) -> DataFrame:
        return filter_resources(changed_records, resource).select(
            "tenant_id", col("id").alias(id_col)
        )

    affected_keys = select_changed_ids("deals", "deal_id")
    for resource, id_col in (("companies", "company_id"), ("pipelines", "pipeline_id")):
        referencing_rows = report.join(
            select_changed_ids(resource, id_col), ["tenant_id", id_col], "left_semi"
        )
        affected_keys = affected_keys.union(referencing_rows.select(*DEAL_KEY))
    return affected_keys.distinct()


def update_report(lake: Lake, updates_df: DataFrame) -> None:
    """Upsert the updated records and rebuild the report rows of only the affected deals."""
    records_table = lake[DEAL_REPORT_RECORDS]
    report_table = lake[DEAL_REPORT]
    changed_records = records_table.upsert(updates_df)
    active_records = records_table.read_near(changed_records).filter("NOT archived")
    with staging(lake.spark) as stage:
        affected_keys = stage(
            _find_affected_deals(
                changed_records, report_table.read_near(changed_records)
            )
        )
        deals = active_records.join(
            affected_keys.withColumnRenamed("deal_id", "id"),
            ["tenant_id", "id"],
            "left_semi",
        )
        report_table.replace(
            enrich_report_deals(select_report_deals(deals), active_records),
            keys=affected_keys,
        )


def stream_deal_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain the deal report as deals, companies and sales pipelines change.

    The lake's `deal_report` table converges to the batch report, but each micro-batch rewrites only
    the rows of deals that changed or whose company or pipeline changed.
    """
    lake = Lake(spark, lake_dir)

    def build_writer(history: DataFrame) -> DataStreamWriter:
        latest_df = track_latest_records(
            filter_resources(history, "deals", "companies", "pipelines")
        )
        return create_update_writer(
            latest_df, lambda batch_df, _: update_report(lake, batch_df)
        )

    run_stream(
        lake,
        "deal_report",
        data_dir,
        [RECORD_HISTORY],
        [DEAL_REPORT, DEAL_REPORT_RECORDS],
        build_writer,
        every,
    )
    return lake[DEAL_REPORT].read()


def _compute_contributions(deals: DataFrame) -> DataFrame:
    """Compute each current deal's contribution to its stage totals. Archived deals contribute zero."""
    is_active = ~col("archived")
    return with_properties(deals, stage="dealstage", amount="amount").select(
        "tenant_id",
        *alias_columns(
            deal_id=col("id"),
            deal_stage=or_empty("stage"),
            n_deals=is_active.cast(LONG),
            total_amount=or_zero(when(is_active, as_money(col("amount")))).cast(MONEY),
        ),
    )


def update_totals(lake: Lake, updated_deals: DataFrame, micro_batch_id: int) -> None:
    """Retract the updated deals' previous contributions from the totals and add their new ones.

    Each total records the last micro-batch applied to it and is written before the contributions,
    so replaying a micro-batch is idempotent.
    """
    contributions_table = lake[DEAL_CONTRIBUTIONS]
    totals_table = lake[STAGE_TOTALS]
    with staging(lake.spark) as stage:
        new_contributions = stage(_compute_contributions(updated_deals))
        old_contributions = contributions_table.read_near(new_contributions).join(
            new_contributions, DEAL_KEY, "left_semi"
        )
        retractions = old_contributions.withColumns(
            {name: -col(name) for name in ("n_deals", "total_amount")}
        )
        deltas = new_contributions.unionByName(retractions).groupBy(*_STAGE_KEY)
        deltas = deltas.agg(
            *alias_columns(deals=F.sum("n_deals"), amount=money_sum("total_amount"))
        )
        pending_deltas = deltas.join(
            totals_table.read_near(new_contributions), _STAGE_KEY, "left"
        ).filter(coalesce("micro_batch", lit(-1)) < micro_batch_id)
        updated_cols = alias_columns(
            n_deals=or_zero("n_deals") + col("deals"),
            total_amount=or_zero("total_amount") + col("amount"),
            micro_batch=lit(micro_batch_id),
        )
        totals_table.upsert(pending_deltas.select(*_STAGE_KEY, *updated_cols))
        contributions_table.upsert(new_contributions)


def stream_stage_totals(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running deal counts and amounts per stage, moving a deal's contribution when its stage changes.

    Archived deals are retracted from the totals, and stages with no active deals are omitted from the result.
    """
    lake = Lake(spark, lake_dir)

    def build_writer(history: DataFrame) -> DataStreamWriter:
        deals = track_latest_records(
            filter_resources(history, "deals").drop("company_ids", "scan_id")
        )
        return create_update_writer(
            deals,
            lambda batch_df, micro_batch_id: update_totals(
                lake, batch_df, micro_batch_id
            ),
        )

    run_stream(
        lake,
        "stage_totals",
        data_dir,
        [RECORD_HISTORY],
        [STAGE_TOTALS, DEAL_CONTRIBUTIONS],
        build_writer,
        every,
    )
    return lake[STAGE_TOTALS].read().filter("n_deals > 0").drop("micro_batch")
