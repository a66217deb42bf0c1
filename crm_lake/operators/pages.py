"""Parse response bodies into records and convert records to history rows.

The provider has three record shapes: objects with `properties`, flat records, and engagements
with a nested header. A record is parsed according to the keys it contains, never its resource.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get_json_object,
    lit,
    posexplode_outer,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from crm_lake.functions.json_values import (
    element_ids_at,
    boolean_at,
    is_object,
    is_string,
    array_at,
    shield_numbers,
    typed_text_at,
    unshielded,
    value_at,
)
from crm_lake.functions.text import batch_id
from crm_lake.functions.times import parse_json_timestamp
from crm_lake.operators.columns import (
    with_pushdown_barrier,
    transform_columns,
    alias_columns,
)
from crm_lake.schemas import PAGE_KEY

# JSON paths that may hold a record's modification time, in order of precedence.
TIME_FIELDS = {
    "updatedAt": "$.updatedAt",
    "hs_lastmodifieddate": "$.properties.hs_lastmodifieddate",
    "lastmodifieddate": "$.properties.lastmodifieddate",
    "lastUpdated": "$.engagement.lastUpdated",
}

_RESULTS_PATH = "$[0].results"


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by key. Map-side deduplication precedes the shuffle, which then distributes parsing."""
    return pages.dropDuplicates(PAGE_KEY)


def _parse_bodies(
    pages: DataFrame, uses_offset: Column, output_column: str, extract_expr: Column
) -> DataFrame:
    """Replace `body` with `next_cursor` and `output_column`, which `extract_expr` computes from `_page`."""
    # Spark's parser ignores anything after the first JSON value. Wrap the body in an array with a
    # trailing sentinel, and treat it as well-formed only if the sentinel is the second element.
    wrapped_body = try_parse_json(concat(lit("["), "body", lit(',"end"]')))
    parsed_df = pages.withColumn("_page", wrapped_body).drop("body")
    parsed_df = parsed_df.withColumn(
        output_column, when(typed_text_at("_page", "$[1]") == "end", extract_expr)
    )
    offset = when(
        boolean_at("_page", "$[0].hasMore"), typed_text_at("_page", "$[0].offset")
    )
    cursor = when(uses_offset, offset).otherwise(
        typed_text_at("_page", "$[0].paging.next.after")
    )
    columns = {
        output_column: col(output_column),
        "next_cursor": when(col(output_column).isNotNull(), cursor),
    }
    return with_pushdown_barrier(parsed_df, **columns).drop("_page")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace `body` with `records`, their count `n_listed`, and `next_cursor`.

    All three are null if the body is unreadable, i.e. not a JSON object with a `results` array.
    """
    uses_offset = col("resource") == "engagements"
    parsed_pages = _parse_bodies(
        transform_columns(pages, shield_numbers, "body"),
        uses_offset,
        "records",
        array_at("_page", _RESULTS_PATH),
    )
    return parsed_pages.withColumn("n_listed", array_size("records").cast("long"))


def parse_page_metadata(pages: DataFrame) -> DataFrame:
    """Like `parse_pages`, for jobs that need only `n_listed` and `next_cursor`."""
    n_listed = array_size(
        try_variant_get("_page", _RESULTS_PATH, "array<struct<>>")
    ).cast("long")
    return _parse_bodies(pages, col("resource") == "engagements", "n_listed", n_listed)


def parse_id_pages(pages: DataFrame) -> DataFrame:
    """Replace `body` with `next_cursor` and the `ids` of its entries. Both are null if it is unreadable."""
    return _parse_bodies(
        pages, lit(False), "ids", element_ids_at("_page", _RESULTS_PATH)
    )


def _has_time_value(record: Column, path: str, blank_counts: bool) -> Column:
    """Check for a value at `path`. Empty strings and numeric 0 are treated as missing unless `blank_counts`."""
    text = typed_text_at(record, path)
    if blank_counts:
        return text.isNotNull()
    is_nonempty_string = (text != "") & is_string(value_at(record, path))
    return ~text.isin("", "0", "0.0", "-0.0") | is_nonempty_string


def _resolve_time_field(record: Column) -> Column:
    """Return the `field`, `path` and `text` of a record's source time, or null if it has none.

    Empty strings and numeric 0 fall through to the next field, but count as values in the last one.
    """
    last_field = list(TIME_FIELDS)[-1]
    candidates = (
        when(
            _has_time_value(record, path, blank_counts=field == last_field),
            struct(
                *alias_columns(
                    field=lit(field), path=lit(path), text=typed_text_at(record, path)
                )
            ),
        )
        for field, path in TIME_FIELDS.items()
    )
    return coalesce(*candidates)


def _source_time(record: Column, time_field: Column) -> Column:
    return parse_json_timestamp(
        time_field["text"], value_at(record, time_field["path"])
    )


# Both time expressions are large and never change, so cache them instead of rebuilding them for every micro-batch.
@cache
def _time_columns() -> tuple[Column, Column]:
    record = col("record")
    return _resolve_time_field(record), _source_time(record, col("stated_time"))


def record_id(record: Column | str) -> Column:
    """Return the record's `id`, falling back to `engagement.id` only if the `id` key is absent."""
    nested_id = when(
        value_at(record, "$.id").isNull(), typed_text_at(record, "$.engagement.id")
    )
    return coalesce(typed_text_at(record, "$.id"), nested_id)


def explode_pages(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per `record` with its `pos`. A page with no records yields one row with both null."""
    exploded_df = parsed_pages.select(
        "*", posexplode_outer("records").alias("pos", "record")
    )
    return exploded_df.drop("records").withColumn("pos", col("pos").cast("long"))


def page_records(parsed_pages: DataFrame) -> DataFrame:
    """Apply `explode_pages` and add each record's `id`, `stated_time`, `source_time` and `bad_time`."""
    stated_time, source_time = _time_columns()
    exploded_df = explode_pages(parsed_pages).withColumn("stated_time", stated_time)
    records = with_pushdown_barrier(
        exploded_df, id=record_id("record"), source_time=source_time
    )
    has_invalid_time = col("stated_time").isNotNull() & col("source_time").isNull()
    return records.withColumn("bad_time", has_invalid_time)


def listed_records(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and return all records, valid or not, from the readable ones."""
    return page_records(parse_pages(deduplicate_pages(pages))).filter(
        col("pos").isNotNull()
    )


def is_valid_record() -> Column:
    """Check that a record has an id and that its timestamp is either valid or absent."""
    return col("id").isNotNull() & ~col("bad_time")


def valid_records(pages: DataFrame) -> DataFrame:
    """Return the valid records from readable pages."""
    return listed_records(pages).filter(is_valid_record())


def valid_record_ids(records: Column | str) -> Column:
    """Map a page's records array to ids, with null for each invalid record."""

    def get_id_if_valid(record: Column, time_field: Column) -> Column:
        return when(
            time_field.isNull() | _source_time(record, time_field).isNotNull(),
            record_id(record),
        )

    return zip_with(records, transform(records, _resolve_time_field), get_id_if_valid)


def is_archived() -> Column:
    """Check whether the provider marks the record as archived."""
    return boolean_at("record", "$.archived")


def record_properties(data_type: str) -> Column:
    """Extract the record's `properties`, or the whole record if that key is absent, as a struct or map.

    String values still carry the `shield_numbers` encoding.
    """
    fallback = when(
        value_at("record", "$.properties").isNull(),
        try_variant_get("record", "$", data_type),
    )
    return coalesce(try_variant_get("record", "$.properties", data_type), fallback)


def with_stored_json(records: DataFrame, only: Column | None = None) -> DataFrame:
    """Add `payload` and `properties` as JSON with sorted keys, for all records or those matching `only`."""
    payload = col("record").cast("string")
    records = records.withColumn(
        "payload", payload if only is None else when(only, payload)
    )
    # JSON serialization is the most expensive step of a load, so extract the properties object
    # from the serialized payload instead of serializing it again.
    extracted_properties = get_json_object("payload", "$.properties")
    properties = when(
        is_object("record", "$.properties"), extracted_properties
    ).otherwise(coalesce(to_json(value_at("record", "$.properties")), "payload"))
    records = records.withColumns({"properties": properties, "archived": is_archived()})
    return transform_columns(records, unshielded, "payload", "properties")


def with_load_metadata(records: DataFrame) -> DataFrame:
    """Add `updated_at` and `batch_id`. Neither depends on the current time, so replays are deterministic."""
    updated_at = coalesce("source_time", "extracted_at")
    return records.withColumns({"updated_at": updated_at, "batch_id": batch_id()})
