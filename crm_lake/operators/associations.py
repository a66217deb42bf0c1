"""Build deal-to-company associations from embedded lists and their continuation pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    flatten,
    isnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from crm_lake.functions.json_values import (
    element_ids_at,
    or_empty_array,
    text_at,
    drop_null_elements,
)
from crm_lake.functions.numbers import or_zero
from crm_lake.operators.columns import with_pushdown_barrier, alias_columns
from crm_lake.operators.pages import (
    deduplicate_pages,
    explode_pages,
    page_records,
    parse_id_pages,
    parse_pages,
    record_id,
)
from crm_lake.operators.records import filter_resources
from crm_lake.operators.skew import find_skewed_groups
from crm_lake.schemas import DEAL_PAGE_KEY, LISTED_DEAL_KEY, PAGE_KEY


def embedded_entries(record: Column | str) -> Column:
    """Return the ids in a record's embedded company list, with null for entries without an id."""
    return element_ids_at(record, "$.associations.companies.results")


def _cursor_uses(pages: Column) -> Column:
    """Return the request and next cursors of a deal's pages, sorted by cursor and then page."""

    def extract_cursors(cursor_field: str, is_next_cursor: bool) -> Column:
        return transform(
            pages,
            lambda page, index: struct(
                *alias_columns(
                    cursor=page[cursor_field], place=index, is_offer=lit(is_next_cursor)
                )
            ),
        )

    return sort_array(
        concat(
            extract_cursors("request_cursor", False),
            extract_cursors("next_cursor", True),
        )
    )


def _has_cursor_loop(cursors: Column) -> Column:
    """Check whether a next cursor was already requested. Comparing adjacent entries avoids a search per page."""

    def is_repeated_cursor(entry: Column, next_entry: Column) -> Column:
        return (
            (entry["cursor"] == next_entry["cursor"])
            & ~entry["is_offer"]
            & next_entry["is_offer"]
        )

    return array_contains(
        zip_with(cursors, F.slice(cursors, 2, size(cursors)), is_repeated_cursor), True
    )


def merge_continuations(continuations: DataFrame) -> DataFrame:
    """Aggregate each deal's continuation pages into ordered company `ids`, `n_pages` and an `outcome`.

    Bodies are parsed and deduplicated before the shuffle. Each deal collects only the company ids
    needed for its stored row, plus two cursors per continuation page.
    """
    pages = col("pages")
    page = struct("assoc_page_no", "request_cursor", "next_cursor", "ids")
    deals = parse_id_pages(continuations).groupBy(*LISTED_DEAL_KEY)
    deals = deals.agg(sort_array(collect_set(page)).alias("pages"))
    outcome = (
        when(exists(pages["ids"], isnull), "unreadable")
        .when(_has_cursor_loop(col("uses")), "loop")
        .when(element_at(pages, -1)["next_cursor"].isNotNull(), "unfinished")
        .otherwise("complete")
    )
    ids = drop_null_elements(flatten(array_compact(pages["ids"])))
    summary = alias_columns(ids=ids, n_pages=size(pages).cast("long"), outcome=outcome)
    return deals.withColumn("uses", _cursor_uses(pages)).select(
        *LISTED_DEAL_KEY, *summary
    )


def prune_orphan_continuations(continuations: DataFrame, pages: DataFrame) -> DataFrame:
    """For pages with too many continuations for one task, drop those whose deal is not on the page.

    Orphaned continuations match no record, so results are unaffected. The data collected per page
    is then either within the size limit or restricted to the company lists of its own deals.
    """
    is_skewed = find_skewed_groups(continuations, DEAL_PAGE_KEY)
    if is_skewed is None:
        return continuations
    skewed_pages = parse_pages(
        deduplicate_pages(filter_resources(pages, "deals").filter(is_skewed))
    )
    listed_deals = explode_pages(skewed_pages).select(
        *DEAL_PAGE_KEY, record_id("record").alias("deal_id")
    )
    matched_df = continuations.filter(is_skewed).join(
        listed_deals, LISTED_DEAL_KEY, "left_semi"
    )
    return continuations.filter(~is_skewed).unionByName(matched_df)


def records_with_companies(pages: DataFrame, continuations: DataFrame) -> DataFrame:
    """Return `page_records` for the deduplicated pages, with each record's full company list.

    Adds `company_ids`, `n_embedded`, `n_continuations` and `list_outcome`: 'unreadable', 'loop',
    'unfinished' or 'complete'. Continuations are joined to each page before it is parsed. The join
    reuses the deduplication shuffle, so response bodies are shuffled only once.
    """
    entry = struct("deal_id", struct("ids", "n_pages", "outcome"))
    company_lists = merge_continuations(
        prune_orphan_continuations(continuations, pages)
    )
    # Spark would constant-fold a plain literal out of the join key and reshuffle the bodies on the remaining columns.
    company_lists = with_pushdown_barrier(company_lists, resource=lit("deals"))
    lists_by_page = company_lists.groupBy(*PAGE_KEY).agg(
        map_from_entries(collect_list(entry)).alias("_continued")
    )
    records = page_records(
        parse_pages(deduplicate_pages(pages).join(lists_by_page, PAGE_KEY, "left"))
    )
    records = records.withColumns(
        {
            "_continued": try_element_at("_continued", "id"),
            "_embedded": drop_null_elements(embedded_entries("record")),
        }
    )
    expects_continuation = (
        col("resource") == "deals"
    ) & continuation_cursor().isNotNull()
    default_outcome = when(expects_continuation, "unfinished").otherwise("complete")
    return records.withColumns(
        {
            "company_ids": concat("_embedded", or_empty_array(col("_continued.ids"))),
            "n_embedded": array_size("_embedded").cast("long"),
            "n_continuations": or_zero("_continued.n_pages"),
            "list_outcome": coalesce("_continued.outcome", default_outcome),
        }
    ).drop("_continued", "_embedded")


def continuation_cursor() -> Column:
    """Return the next cursor of a record's company list, or null if the embedded list is complete."""
    return text_at("record", "$.associations.companies.paging.next.after")
