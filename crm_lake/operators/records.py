"""Derive current rows, live records and record versions from the load history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    json_tuple,
    lit,
    struct,
    try_parse_json,
    when,
)

from crm_lake.functions.json_values import (
    shield_numbers,
    text_at,
    text_array_at,
    unshielded,
)
from crm_lake.functions.times import timestamp_at
from crm_lake.operators.columns import with_pushdown_barrier, transform_columns
from crm_lake.operators.ordered import OrderedGroups
from crm_lake.operators.skew import first_row_per_group
from crm_lake.schemas import LOST, RECORD_KEY, VERSION_ORDER, WON


def newest_first() -> list[Column]:
    """Return the sort order that puts a record's latest version first."""
    return [desc(name) for name in VERSION_ORDER]


def filter_resources(df: DataFrame, *resources: str) -> DataFrame:
    """Filter to the given resources. The predicate is pushed down to the scan."""
    return df.filter(col("resource").isin(*resources))


def current_rows(history: DataFrame) -> DataFrame:
    """Return each record's latest row in version order, including archived records."""
    return first_row_per_group(history, RECORD_KEY, newest_first())


def live_rows(history: DataFrame) -> DataFrame:
    """Return current rows that are not archived. An archived record never falls back to an older row."""
    return current_rows(history).filter(~col("archived"))


def live_rows_at_cutoff_and_now(
    history: DataFrame, cutoff: Column, *columns: str
) -> DataFrame:
    """Select `columns` from each record's live row before `cutoff` and its current one (`is_now`), in one pass.

    Only the latest row on each side of the cutoff is shuffled, so an unchanged record is shuffled once.
    The two rows differ in `extracted_at`, so they can be ordered without comparing their payloads.
    """
    flagged_df = history.withColumn("was_known", col("extracted_at") < cutoff)
    latest_df = first_row_per_group(
        flagged_df, [*RECORD_KEY, "was_known"], newest_first()
    )
    row = struct("updated_at", "extracted_at", "archived", *columns)
    states = create_map(
        lit(False), F.max(when(col("was_known"), row)), lit(True), F.max(row)
    )
    records = latest_df.groupBy(*RECORD_KEY).agg(states.alias("states"))
    live_df = records.select(
        *RECORD_KEY, explode("states").alias("is_now", "row")
    ).filter("NOT row.archived")
    return live_df.select(*RECORD_KEY, "is_now", *(f"row.{name}" for name in columns))


def with_properties(df: DataFrame, **properties: str) -> DataFrame:
    """Extract stored properties, given as column="property", into string columns in one pass over the JSON."""
    if not properties:
        return df
    property_columns = json_tuple(
        shield_numbers(col("properties")), *properties.values()
    ).alias(*properties)
    return transform_columns(df.select("*", property_columns), unshielded, *properties)


def live_records(
    history: DataFrame, resource: str, id_alias: str, **properties: str
) -> DataFrame:
    """Return the live records of one resource, with `id` renamed and the given properties as strings."""
    live_df = live_rows(filter_resources(history, resource)).withColumnRenamed(
        "id", id_alias
    )
    return with_properties(live_df, **properties)


def is_open_stage(stage_column: str) -> Column:
    """Check whether a deal's stage is neither won nor lost. A null stage counts as open."""
    return coalesce(~col(stage_column).isin(WON, LOST), lit(True))


def engagement_fields(record_column: str) -> dict[str, Column]:
    """Return expressions that extract an engagement's type, owner, timestamp and deal ids from parsed JSON."""
    return {
        "engagement_type": text_at(record_column, "$.engagement.type"),
        "owner_id": text_at(record_column, "$.engagement.ownerId"),
        "occurred_at": timestamp_at(record_column, "$.engagement.timestamp"),
        "deal_ids": text_array_at(record_column, "$.associations.dealIds"),
    }


def live_engagements(history: DataFrame, *fields: str) -> DataFrame:
    """Return live engagements with the selected `engagement_fields`."""
    parsed_df = live_records(history, "engagements", "engagement_id").select(
        "tenant_id", "engagement_id", try_parse_json("payload").alias("record")
    )
    field_exprs = engagement_fields("record")
    return with_pushdown_barrier(
        parsed_df, **{name: field_exprs[name] for name in fields}
    ).drop("record")


def versions(history: DataFrame) -> OrderedGroups:
    """Return each record's latest row per distinct `updated_at`, in chronological order."""
    return OrderedGroups.of(history, RECORD_KEY, VERSION_ORDER).last_of_stretches(
        "updated_at"
    )
