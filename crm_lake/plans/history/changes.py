"""Detect changes between successive versions and loads of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    count_if,
    explode,
    lit,
    map_keys,
    try_element_at,
    unix_millis,
)

from crm_lake.functions.json_values import parse_json_map, or_empty_array
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.ordered import OrderedGroups, lead, row_number, lag, running_max
from crm_lake.operators.records import filter_resources, versions
from crm_lake.schemas import CHAIN_KEY, OBJECT_RESOURCES, RECORD_KEY
from crm_lake.sources.lake import read_history

LOAD_ORDER = ["extracted_at", "updated_at", "batch_id", "payload"]
# Excluded from property diffs because they change with every version.
LAST_MODIFIED_PROPERTIES = ["hs_lastmodifieddate", "lastmodifieddate"]


def build_validity_intervals(history: DataFrame) -> DataFrame:
    """Return one row per version whose payload differs from the previous one, valid until the next change."""
    changes = (
        versions(history.drop("properties", "company_ids"))
        .first_of_stretches("payload")
        .with_columns(version_no=row_number(), after=lead("updated_at"))
        .rows()
    )
    validity_cols = alias_columns(
        valid_from=col("updated_at"), valid_to=col("after.updated_at")
    )
    return changes.select(
        *RECORD_KEY, "version_no", *validity_cols, "archived", "scan_id", "payload"
    )


def record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 validity intervals from the load history, one per payload change of each record.

    A version is valid from `valid_from` until `valid_to`, which is null for the current version. Reloads
    and versions with an unchanged payload do not start a new interval.
    """
    return build_validity_intervals(read_history(spark, data_dir))


def compute_property_diffs(history: DataFrame) -> DataFrame:
    """Return one row per version and property whose string value differs from the previous version."""
    changed = (
        versions(
            filter_resources(history, *OBJECT_RESOURCES).drop("company_ids", "scan_id")
        )
        .with_columns(before=lag("properties"))
        .rows()
        .filter(col("properties") != col("before.properties"))
        .withColumns(
            {
                "old": parse_json_map("before.properties"),
                "new": parse_json_map("properties"),
            }
        )
    )
    property_names = array_union(
        or_empty_array(map_keys("old")), or_empty_array(map_keys("new"))
    )
    properties = changed.withColumn(
        "property", explode(array_except(property_names, lit(LAST_MODIFIED_PROPERTIES)))
    )
    value_cols = alias_columns(
        old_value=try_element_at("old", "property"),
        new_value=try_element_at("new", "property"),
    )
    change_log = properties.select(
        *RECORD_KEY, col("updated_at").alias("changed_at"), "property", *value_cols
    )
    return change_log.filter(~col("old_value").eqNullSafe(col("new_value")))


def property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a field-level change log from successive versions of records.

    Each row has a property's old and new string values at `changed_at`. Missing properties and JSON nulls
    are both treated as null. Only resources with a `properties` object are covered, and last-modified
    timestamps are ignored.
    """
    return compute_property_diffs(read_history(spark, data_dir))


def find_out_of_order_versions(history: DataFrame) -> DataFrame:
    """Return loads whose version is older than a previously extracted version of the same record.

    Ties on `extracted_at` are ordered oldest version first, so tied rows are never out of order with each other.
    """
    timestamp_cols = LOAD_ORDER[:2]
    loads = OrderedGroups.of(
        history.select(*RECORD_KEY, *timestamp_cols), RECORD_KEY, timestamp_cols
    )
    loads = loads.with_columns(newest_known_at=running_max(col("updated_at"))).rows()
    lag_ms = unix_millis("newest_known_at") - unix_millis("updated_at")
    return loads.withColumn("behind_ms", lag_ms).filter("behind_ms > 0").distinct()


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that delivered an older version of a record after a newer one was stored.

    Such loads never become current, but a high count suggests replica lag at the provider.
    `behind_ms` is how much older the version was.
    """
    return find_out_of_order_versions(read_history(spark, data_dir))


def count_changes_by_run(history: DataFrame) -> DataFrame:
    """Compare each row with the record's previous load and count each change type per chain."""
    loads = OrderedGroups.of(
        history.drop("properties", "company_ids"), RECORD_KEY, LOAD_ORDER
    )
    is_archived = col("archived")
    was_archived = col("before.archived")
    is_unchanged = col("payload") == col("before.payload")
    return (
        loads.with_columns(before=lag("payload", "archived"))
        .rows()
        .groupBy(*CHAIN_KEY)
        .agg(
            *alias_columns(
                n_new=count_if(col("before").isNull()),
                n_changed=count_if(~is_unchanged),
                n_unchanged=count_if(is_unchanged),
                n_archived=count_if(is_archived & ~was_archived),
                n_restored=count_if(was_archived & ~is_archived),
            )
        )
    )


def run_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new, changed and unchanged records loaded by each run.

    Each stored row is compared with its record's previous load. Rows are counted per run and resource,
    as are records that the run archived or restored.
    """
    return count_changes_by_run(read_history(spark, data_dir))
