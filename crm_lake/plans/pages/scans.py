"""Parse the captured records of each resource into typed columns.

A scan returns every valid record from every readable page, including archived records, without applying
watermarks or page chain rules. Duplicate pages are read once, but records are not deduplicated. Text is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    map_filter,
    posexplode_outer,
)

from crm_lake.functions.json_values import array_at, text_at, unshielded
from crm_lake.functions.numbers import as_number
from crm_lake.operators.associations import records_with_companies
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.ordered import OrderedGroups, row_number
from crm_lake.operators.pages import (
    valid_records,
    is_archived,
    is_valid_record,
    record_properties,
)
from crm_lake.operators.records import engagement_fields, filter_resources
from crm_lake.operators.skew import skew_safe_join
from crm_lake.schemas import MAX_PAGE_SIZE, RUN_KEY
from crm_lake.sources.capture import Capture
from crm_lake.sources.endpoints import (
    DEAL_EXPORT_PROPERTIES,
    ENDPOINTS,
    clamp_page_size,
)
from crm_lake.sources.lake import read_api_pages

_POSITION_COLUMNS = [*RUN_KEY, "page_no", "pos", "id"]


def _read_valid_records(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    return valid_records(filter_resources(read_api_pages(spark, data_dir), resource))


def to_typed_records(
    records: DataFrame, *properties: str, **fields: Column
) -> DataFrame:
    """Select each record's position, id, archived flag and source time, then `properties` as strings and `fields`."""
    if properties:
        fields_ddl = ", ".join(f"{name}: string" for name in properties)
        records = records.withColumn(
            "properties", record_properties(f"struct<{fields_ddl}>")
        )
    property_cols = (
        unshielded(col(f"properties.{name}")).alias(name) for name in properties
    )
    return records.select(
        *_POSITION_COLUMNS,
        is_archived().alias("archived"),
        "source_time",
        *property_cols,
        *alias_columns(**fields),
    )


def scan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read contacts with their names, email, phone and company."""
    return to_typed_records(
        _read_valid_records(spark, data_dir, "contacts"),
        *ENDPOINTS["contacts"].properties,
    )


def scan_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read companies with their name, domain and industry."""
    return to_typed_records(
        _read_valid_records(spark, data_dir, "companies"),
        *ENDPOINTS["companies"].properties,
    )


def scan_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read support tickets with their full text, queue, stage and priority."""
    return to_typed_records(
        _read_valid_records(spark, data_dir, "tickets"),
        *ENDPOINTS["tickets"].properties,
    )


def scan_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read line items, parsing quantity, price and amount as numbers without deriving one from the others."""
    numeric_cols = ["quantity", "price", "amount"]
    items = to_typed_records(
        _read_valid_records(spark, data_dir, "line_items"),
        "name",
        "hs_product_id",
        *numeric_cols,
    )
    return transform_columns(items, as_number, *numeric_cols)


def get_typed_deals(capture: Capture) -> DataFrame:
    """Return the capture's valid deals as typed columns, with their complete lists of company ids."""
    records = records_with_companies(
        filter_resources(capture.pages, "deals"), capture.continuations
    )
    properties = record_properties(
        "struct<dealname: string, amount: string, dealstage: string, pipeline: string>"
    )
    return to_typed_records(
        records.filter(is_valid_record()).withColumn("deal", properties),
        deal_name=unshielded(col("deal.dealname")),
        amount_text=unshielded(col("deal.amount")),
        amount=as_number(unshielded(col("deal.amount"))),
        deal_stage=unshielded(col("deal.dealstage")),
        pipeline_id=unshielded(col("deal.pipeline")),
        company_ids=col("company_ids"),
    )


def scan_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deals with their parsed amount and all company ids, whether embedded or on continuation pages."""
    return get_typed_deals(Capture.read(spark, data_dir))


def scan_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read calls, emails, meetings and notes, which use the legacy nested schema."""
    records = _read_valid_records(spark, data_dir, "engagements")
    body = text_at("record", "$.metadata.body")
    return to_typed_records(records, **engagement_fields("record"), body=body)


def scan_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read owners. They often lack a source timestamp, so `updated_at` falls back to the extraction time."""
    return to_typed_records(
        _read_valid_records(spark, data_dir, "owners"),
        updated_at=coalesce("source_time", "extracted_at"),
        email=text_at("record", "$.email"),
        first_name=text_at("record", "$.firstName"),
        last_name=text_at("record", "$.lastName"),
    )


def scan_stage_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales pipelines, one row per stage. A pipeline without stages gets one row with `stage_no` -1."""
    stages = _read_valid_records(spark, data_dir, "pipelines").select(
        "*", posexplode_outer(array_at("record", "$.stages")).alias("stage_no", "stage")
    )
    return to_typed_records(
        stages,
        label=text_at("record", "$.label"),
        stage_no=coalesce("stage_no", lit(-1)).cast("long"),
        stage_id=text_at("stage", "$.id"),
        stage_label=text_at("stage", "$.label"),
        probability=as_number(text_at("stage", "$.metadata.probability")),
    )


def _filter_from_cursor(pages: DataFrame, cursor: str) -> DataFrame:
    cursor_pages = pages.filter(col("request_cursor") == cursor)
    first_pages = cursor_pages.groupBy(*RUN_KEY).agg(
        F.min("page_no").alias("first_page")
    )
    return (
        skew_safe_join(pages, first_pages, RUN_KEY, "inner")
        .filter("page_no >= first_page")
        .drop("first_page")
    )


def export_deals(
    pages: DataFrame,
    properties: Sequence[str],
    archived: bool,
    after: str | None,
    page_size: int,
) -> DataFrame:
    """Return one row per requested property present on each matching deal, with its output page number."""
    pages = filter_resources(pages, "deals")
    if after is not None:
        pages = _filter_from_cursor(pages, after)
    selected_properties = map_filter(
        record_properties("map<string,string>"), lambda key, _: key.isin(*properties)
    )
    deals = valid_records(pages).filter(is_archived() == archived)
    chains = OrderedGroups.of(
        deals.select(*_POSITION_COLUMNS, selected_properties.alias("wanted")),
        RUN_KEY,
        ["page_no", "pos"],
        sized_by=pages,
        weight=MAX_PAGE_SIZE,
    )
    out_page = ceil(col("place") / clamp_page_size(page_size)).alias("out_page")
    numbered = chains.with_columns(place=row_number()).rows()
    values = numbered.select(
        *_POSITION_COLUMNS, out_page, explode("wanted").alias("property", "value")
    )
    return transform_columns(values, unshielded, "value")


def scan_deals_options(
    spark: SparkSession,
    data_dir: str,
    properties: Sequence[str] = DEAL_EXPORT_PROPERTIES,
    archived: bool = False,
    after: str | None = None,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Export selected properties of live or archived deals, repaginated with a page size from 1 to 100.

    If `after` is set, each page chain starts at the page requested with that cursor. Chains without
    such a page are excluded.
    """
    pages = read_api_pages(spark, data_dir)
    return export_deals(
        pages, properties or DEAL_EXPORT_PROPERTIES, archived, after, page_size
    )
