"""Spark settings that the jobs rely on, and a session builder for standalone use."""

import math
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of failing to parse the page.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load runs more stages than the default codegen cache holds, so each micro-batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each stream its own class loader, which recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # JSON compresses so well that Spark's default minimum partition size, 1 MB, takes seconds to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session. Called whenever a lake table is read.

    The few helpers that run in Python tasks are pickled by value, so executors do not need
    the package installed.
    """
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a configured session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("crm-lake")
    builder = builder.config(map={**PREFERRED_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return configure_session(spark)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that the user has not set explicitly."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@contextmanager
def smaller_splits(spark: SparkSession, parts: int) -> Iterator[None]:
    """Temporarily divide the maximum input split size (`maxPartitionBytes`) by `parts`."""
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_SETTING, None)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    spark.conf.set(_MAX_PARTITION_BYTES_SETTING, math.ceil(max_partition_bytes / parts))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_SETTING)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_SETTING, original_value)
