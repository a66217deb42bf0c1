"""Referential integrity checks for links between records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.records import (
    current_rows,
    live_engagements,
    live_records,
    filter_resources,
)
from crm_lake.operators.skew import skew_safe_join
from crm_lake.schemas import RECORD_KEY
from crm_lake.sources.lake import read_history


def _extract_links(
    records: DataFrame, resource: str, id_column: str, **targets: Column
) -> DataFrame:
    target_id_lists = array(
        *(
            struct(*alias_columns(target_resource=lit(target), ids=array_distinct(ids)))
            for target, ids in targets.items()
        )
    )
    source_cols = alias_columns(resource=lit(resource), id=col(id_column))
    links = records.select("tenant_id", *source_cols, inline(target_id_lists))
    links = links.withColumn("target_id", explode("ids")).drop("ids")
    return links.filter(col("target_id") != "")


def get_dangling_links(history: DataFrame) -> DataFrame:
    """Return the distinct links from live deals and engagements whose target is 'archived' or 'unknown'."""
    deal_links = _extract_links(
        live_records(history, "deals", "deal_id", pipeline_id="pipeline"),
        "deals",
        "deal_id",
        companies=col("company_ids"),
        pipelines=array("pipeline_id"),
    )
    engagement_links = _extract_links(
        live_engagements(history, "owner_id", "deal_ids"),
        "engagements",
        "engagement_id",
        owners=array("owner_id"),
        deals=col("deal_ids"),
    )
    targets = current_rows(
        filter_resources(history, "companies", "pipelines", "owners", "deals")
    ).select(
        "tenant_id",
        *alias_columns(target_resource=col("resource"), target_id=col("id")),
        "archived"
    )
    target_key = ["tenant_id", "target_resource", "target_id"]
    links = skew_safe_join(deal_links.union(engagement_links), targets, target_key)
    problem = when(col("archived"), "archived").when(
        col("archived").isNull(), "unknown"
    )
    checked_links = links.select(
        *RECORD_KEY, "target_resource", "target_id", problem.alias("problem")
    )
    return checked_links.filter(col("problem").isNotNull())


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List links from live deals and engagements to records that are archived or missing in their tenant.

    Deals link to companies and sales pipelines, and engagements to owners and deals. `problem` is
    'archived' or 'unknown'. These links cause missing names in the deal report.
    """
    return get_dangling_links(read_history(spark, data_dir))
