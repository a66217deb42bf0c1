"""Profile schemaless properties, which tenants can add, drop or change the type of at any time."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    lit,
    when,
    xxhash64,
)

from crm_lake.functions.json_values import json_type, parse_json_map
from crm_lake.functions.numbers import as_number, or_zero
from crm_lake.functions.times import parse_timestamp
from crm_lake.operators.columns import (
    with_pushdown_barrier,
    transform_columns,
    alias_columns,
)
from crm_lake.operators.records import current_rows, live_rows, filter_resources
from crm_lake.operators.skew import skew_safe_join
from crm_lake.schemas import FEED_KEY, OBJECT_RESOURCES
from crm_lake.sources.catalog import PROPERTY_DEFINITIONS, RECORD_HISTORY
from crm_lake.sources.lake import read_history, read_tables
from crm_lake.sources.scratch import materialize, staging

# This many counters per potentially frequent value keeps the sketch's error below half the frequency threshold.
_COUNTERS_PER_VALUE = 8


def explode_properties(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode stored properties into one row per `property`, with its `value` as a string."""
    return df.select(
        *keep_cols, explode(parse_json_map("properties")).alias("property", "value")
    )


def catalog_properties(history: DataFrame) -> DataFrame:
    """Count, per feed and property, the current records that have the key and those with a non-empty value."""
    counts = explode_properties(current_rows(history), *FEED_KEY).groupBy(
        *FEED_KEY, "property"
    )
    counts = counts.agg(
        *alias_columns(n_records=count("*"), n_filled=count_if(col("value") != ""))
    )
    feed_sizes = history.groupBy(*FEED_KEY).agg(count_distinct("id").alias("feed_size"))
    fill_rate = col("n_filled") / col("feed_size")
    return (
        skew_safe_join(counts, feed_sizes, FEED_KEY)
        .withColumn("fill_rate", fill_rate)
        .drop("feed_size")
    )


def property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the properties in each tenant's current records, with their fill rates.

    A property is filled unless it is null or empty. `fill_rate` is computed over all the tenant's records
    of the resource, including archived ones, and shows which properties a report can rely on.
    """
    return catalog_properties(read_history(spark, data_dir))


def _infer_property_types(df: DataFrame) -> DataFrame:
    property_map = from_json("properties", "map<string,variant>")
    exploded = df.select(
        *FEED_KEY, "extracted_at", explode(property_map).alias("property", "value")
    )
    return with_pushdown_barrier(exploded, json_type=json_type("value")).filter(
        "json_type IS NOT NULL"
    )


def track_property_types(history: DataFrame) -> DataFrame:
    """Return first and last seen times and schema drift flags per feed, property and JSON type."""
    key = [*FEED_KEY, "property", "json_type"]
    aggregations = {
        "n_rows": count("*"),
        "first_seen_at": F.min("extracted_at"),
        "last_seen_at": F.max("extracted_at"),
    }
    type_stats = (
        _infer_property_types(history).groupBy(*key).agg(*alias_columns(**aggregations))
    )
    current_types = _infer_property_types(current_rows(history)).groupBy(*key)
    type_stats = type_stats.join(
        current_types.agg(lit(True).alias("is_current")), key, "left"
    )
    feed_starts = history.groupBy(*FEED_KEY).agg(
        F.min("extracted_at").alias("feed_began_at")
    )
    return skew_safe_join(type_stats, feed_starts, FEED_KEY).select(
        *key,
        *aggregations,
        *alias_columns(
            is_added=col("first_seen_at") > col("feed_began_at"),
            is_mixed=count("*").over(Window.partitionBy(*FEED_KEY, "property")) > 1,
            is_gone=col("is_current").isNull(),
        ),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when properties are added, are removed or change JSON type in each tenant's records.

    Returns one row per property and JSON type, flagged `is_added` if it appeared after the first load,
    `is_mixed` if the property has had another type, and `is_gone` if no current record has it.
    """
    return track_property_types(read_history(spark, data_dir))


def _violates_declared_type() -> Column:
    declared_type = col("value_type")
    value = col("value")
    return (
        when(declared_type == "number", as_number(value).isNull())
        .when(declared_type == "datetime", parse_timestamp(value).isNull())
        .when(declared_type == "bool", ~value.isin("true", "false"))
        .when(
            declared_type == "enumeration",
            ~array_contains("choices", value).eqNullSafe(True),
        )
    )


def audit_deal_properties(history: DataFrame, definitions: DataFrame) -> DataFrame:
    """Count filled and invalid values per tenant for every deal property that is declared or in use."""
    key = ["tenant_id", "property"]
    values = explode_properties(
        live_rows(filter_resources(history, "deals")), "tenant_id"
    )
    usage = (
        values.filter(col("value") != "")
        .join(definitions, key, "left")
        .groupBy(*key)
        .agg(
            *alias_columns(
                n_filled=count("*"), n_invalid=count_if(_violates_declared_type())
            )
        )
    )
    audit = definitions.select(*key, "value_type").join(usage, key, "full")
    outcome = (
        when(col("value_type").isNull(), "undeclared")
        .when(col("n_filled") == 0, "unused")
        .otherwise("used")
    )
    return transform_columns(audit, or_zero, "n_filled", "n_invalid").withColumn(
        "outcome", outcome
    )


def deal_property_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate live deals against the provider's property definitions.

    `outcome` is 'used', 'unused' or 'undeclared'. `n_invalid` counts values that do not match the
    declared number, datetime, bool or enumeration type.
    """
    tables = read_tables(spark, data_dir, RECORD_HISTORY, PROPERTY_DEFINITIONS)
    return audit_deal_properties(*tables)


def get_frequent_values(history: DataFrame, min_percent: float) -> DataFrame:
    """Return the values that account for at least `min_percent` of a property's non-null values.

    A mergeable frequent-items sketch over value hashes yields a few candidates per property, with no false
    negatives. Only those candidates are counted exactly, which avoids grouping by the many rare and long values.
    """
    if not 0.001 <= min_percent <= 100:
        raise ValueError("min_percent must be from 0.001 to 100")
    key = ["resource", "property"]
    max_frequent = math.ceil(100 / min_percent)
    sketch = expr(
        f"approx_top_k(value_hash, {2 * max_frequent}, {_COUNTERS_PER_VALUE * max_frequent})"
    )

    def meets_threshold(count_col: str, percent: float) -> Column:
        return col(count_col) * 100 >= col("n_values") * percent

    with staging(history.sparkSession) as stage:
        live = stage(
            live_rows(filter_resources(history, *OBJECT_RESOURCES)).select(
                "resource", "properties"
            )
        )
        values = explode_properties(live, "resource").filter(col("value").isNotNull())
        values = values.withColumn("value_hash", xxhash64("value"))
        sketches = values.groupBy(*key).agg(
            *alias_columns(n_values=count("*"), top=sketch)
        )
        estimates = sketches.select(
            *key, "n_values", inline("top").alias("value_hash", "estimate")
        )
        candidates = stage(
            estimates.filter(meets_threshold("estimate", min_percent / 2))
        )
        counts = values.join(candidates, [*key, "value_hash"]).groupBy(
            *key, "value", "n_values"
        )
        return materialize(
            counts.agg(count("*").alias("approx_count")).filter(
                meets_threshold("approx_count", min_percent)
            )
        )


def frequent_property_values(
    spark: SparkSession, data_dir: str, min_percent: float = 2.0
) -> DataFrame:
    """Find each property's frequent values across tenants, to detect placeholders and implicit enumerations.

    A value is listed if it appears in at least `min_percent` of the live records that have the property.
    """
    return get_frequent_values(read_history(spark, data_dir), min_percent)
