"""Deal-company links from a stream-stream join of deal pages and association continuation pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, lit, posexplode, transform
from pyspark.sql.streaming import DataStreamWriter

from crm_lake.operators.associations import embedded_entries
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.pages import valid_record_ids, parse_id_pages, parse_pages
from crm_lake.operators.records import filter_resources
from crm_lake.schemas import (
    CONTINUATION_KEY,
    DEAL_PAGE_KEY,
    LISTED_DEAL_KEY,
    LONG,
    RUN,
    TEXT,
    columns,
)
from crm_lake.sources.catalog import API_PAGES, ASSOCIATION_PAGES
from crm_lake.sources.lake import Lake
from crm_lake.streaming.runner import run_stream, get_stream_name, deduplicate_stream

LINKS = columns(
    *RUN,
    page_no=LONG,
    pos=LONG,
    assoc_page_no=LONG,
    entry_no=LONG,
    deal_id=TEXT,
    company_id=TEXT,
)
# Sentinel `assoc_page_no` for associations embedded in the deal record.
EMBEDDED_PAGE_NO = -1


def _parse_embedded_lists(pages: DataFrame) -> DataFrame:
    deals = pages.select(
        *DEAL_PAGE_KEY, posexplode(arrays_zip("deal_ids", "lists")).alias("pos", "deal")
    )
    embedded_cols = alias_columns(
        deal_id=col("deal.deal_ids"),
        assoc_page_no=lit(EMBEDDED_PAGE_NO).cast(LONG),
        ids=col("deal.lists"),
    )
    return deals.select(*DEAL_PAGE_KEY, "pos", *embedded_cols).filter(
        col("deal_id").isNotNull()
    )


def _parse_continuation_lists(pages: DataFrame, continuations: DataFrame) -> DataFrame:
    """Join each continuation to every position (`pos`) where its deal appears in the parent page."""
    deal_positions = pages.select(
        *DEAL_PAGE_KEY, posexplode("deal_ids").alias("pos", "deal_id")
    )
    # The join sends all of a deal's continuations to one task, so repartition before exploding them into links.
    return deal_positions.join(continuations, LISTED_DEAL_KEY).repartition(
        *CONTINUATION_KEY
    )


def build_deal_links(pages: DataFrame, continuations: DataFrame) -> DataFrame:
    """Return one row per company association of each valid deal. Accepts batch or streaming input.

    Either side can be arbitrarily late, so the join keeps both in state. Response bodies are parsed first so
    that only IDs are shuffled and stored in state: one narrow row per listed deal and per continuation.
    """
    id_cols = alias_columns(
        deal_ids=valid_record_ids("records"),
        lists=transform("records", embedded_entries),
    )
    deal_pages = deduplicate_stream(
        parse_pages(filter_resources(pages, "deals")).select(*DEAL_PAGE_KEY, *id_cols),
        DEAL_PAGE_KEY,
    )
    continuation_pages = deduplicate_stream(
        parse_id_pages(continuations).select(*CONTINUATION_KEY, "ids"), CONTINUATION_KEY
    )
    company_lists = _parse_embedded_lists(deal_pages).unionByName(
        _parse_continuation_lists(deal_pages, continuation_pages)
    )
    links = company_lists.select("*", posexplode("ids").alias("entry_no", "company_id"))
    return links.filter(col("company_id").isNotNull()).to(LINKS)


def stream_deal_links(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the deal page and continuation page streams, and write each link exactly once.

    Each link records the deal's position in its page and the company's position in the association list;
    `assoc_page_no` is -1 for embedded associations. Links are written to `deal_links` in the lake, or to
    a new sibling directory whenever the stream starts over with a new input generation.
    """
    lake = Lake(spark, lake_dir)
    inputs = [API_PAGES, ASSOCIATION_PAGES]

    def get_output_path() -> str:
        return f"{lake.root}/{get_stream_name(spark, 'deal_links', data_dir, inputs)}"

    def build_writer(pages: DataFrame, continuations: DataFrame) -> DataStreamWriter:
        return (
            build_deal_links(pages, continuations)
            .writeStream.format("parquet")
            .option("path", get_output_path())
        )

    run_stream(lake, "deal_links", data_dir, inputs, [], build_writer, every)
    return spark.read.schema(LINKS).parquet(get_output_path())
