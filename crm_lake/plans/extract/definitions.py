"""Fetch each tenant's deal property definitions, which are used to audit stored deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, lit, transform, try_variant_get

from crm_lake.functions.json_values import text_at, unshielded
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.pages import explode_pages, parse_pages
from crm_lake.operators.skew import first_row_per_group
from crm_lake.plans.extract.cursors import fetch_missing_pages
from crm_lake.schemas import FEED_KEY, FETCHED, LONG, TEXT, columns
from crm_lake.sources.catalog import PROPERTY_DEFINITIONS, SCAN_RUNS
from crm_lake.sources.endpoints import DEAL_PROPERTIES
from crm_lake.sources.fetchers import Fetcher, FetchPage, create_paginated_fetcher
from crm_lake.sources.lake import Lake, read_table
from crm_lake.sources.scratch import new_scratch_path
from crm_lake.sources.table import TableSpec, Table

_LISTINGS = TableSpec(
    "listings", columns(*columns(tenant_id=TEXT, resource=TEXT), *FETCHED), FEED_KEY
)


def parse_property_definitions(responses: DataFrame) -> DataFrame:
    """Return the first definition per tenant and property, ignoring entries without a name or type."""
    options = try_variant_get("record", "$.options", "array<struct<value:string>>")
    fields = alias_columns(
        property=text_at("record", "$.name"),
        label=text_at("record", "$.label"),
        value_type=text_at("record", "$.type"),
        choices=transform(array_compact(options["value"]), unshielded),
    )
    definitions = explode_pages(parse_pages(responses)).select(
        "tenant_id", "step_no", "pos", *fields
    )
    return first_row_per_group(
        definitions.dropna(subset=["property", "value_type"]),
        PROPERTY_DEFINITIONS.key,
        ["step_no", "pos"],
    )


def refresh_definitions(table: Table, tenants: DataFrame, fetch: Fetcher) -> DataFrame:
    """Fetch each tenant's property listing and replace its definitions only if the listing is complete."""
    start_cols = alias_columns(
        resource=lit(DEAL_PROPERTIES),
        step_no=lit(0).cast(LONG),
        request_cursor=lit(None).cast(TEXT),
    )
    page_table = Table(
        table.spark, new_scratch_path(table.spark, "definitions"), _LISTINGS
    )
    listings = fetch_missing_pages(
        page_table, tenants.select("tenant_id", *start_cols).distinct(), fetch
    )
    completed = listings.ends.filter("outcome = 'last'")
    responses = listings.steps.join(completed, "tenant_id", "left_semi")
    return table.replace(
        parse_property_definitions(responses),
        keys=table.read().join(completed, "tenant_id", "left_semi"),
    )


def fetch_property_definitions(
    spark: SparkSession, data_dir: str, provider: FetchPage, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the deal properties of every tenant that has a run, and return the new definitions.

    A tenant keeps its existing definitions if pagination fails, loops or stops early at any page.
    """
    table = Lake(spark, lake_dir).adopt(data_dir, PROPERTY_DEFINITIONS)[
        PROPERTY_DEFINITIONS
    ]
    return refresh_definitions(
        table,
        read_table(spark, data_dir, SCAN_RUNS),
        create_paginated_fetcher(provider),
    )
