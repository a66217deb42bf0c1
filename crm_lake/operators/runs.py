"""Filter runs, track their progress in the commit journal and compute watermark updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    max_by,
    sort_array,
    when,
)

from crm_lake.functions.numbers import or_zero
from crm_lake.functions.times import truncate_to_millis
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.skew import skew_safe_join
from crm_lake.schemas import (
    CHAIN_KEY,
    FEED_KEY,
    FINISHED_STATUSES,
    PAGE_KEY,
    REMOVED,
    RUN_KEY,
)


def has_status(*statuses: str) -> Column:
    """Check whether a run has one of the given statuses."""
    return col("status").isin(*statuses)


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Keep rows whose columns exactly match the given values. Filters set to None are ignored."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == lit(value))
    return df


def visible_runs(runs: DataFrame, removals: DataFrame) -> DataFrame:
    """Exclude removed runs and finished runs whose own tenant has requested their removal."""
    removal_requests = removals.select(
        *(col(name).alias(f"asked_{name}") for name in RUN_KEY)
    ).distinct()
    join_conditions = [col(name) == col(f"asked_{name}") for name in RUN_KEY]
    remaining_runs = runs.filter(~has_status(REMOVED))
    return remaining_runs.join(
        removal_requests,
        [*join_conditions, has_status(*FINISHED_STATUSES)],
        "left_anti",
    )


def explode_run_resources(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per requested `resource`."""
    return runs.withColumn("resource", explode("resources")).drop("resources")


def with_resource_conflicts(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """Return conflicting candidates, with `owned_resources` listing resources held by another unfinished run."""
    owners = explode_run_resources(
        runs.filter(~has_status(*FINISHED_STATUSES, REMOVED))
    ).groupBy(*FEED_KEY)
    owners = owners.agg(*alias_columns(one=F.min("scan_id"), another=F.max("scan_id")))
    chains = skew_safe_join(
        explode_run_resources(candidates), owners, FEED_KEY, "inner"
    )
    conflicts = chains.filter("scan_id != one OR scan_id != another").groupBy(*RUN_KEY)
    return conflicts.agg(sort_array(collect_set("resource")).alias("owned_resources"))


def with_progress(chains: DataFrame, commits: DataFrame) -> DataFrame:
    """Add each chain's progress from the commit journal, ignoring duplicate commits.

    `n_pages`, `n_records`, `max_updated_at` and `committed_at` are aggregated over all its commits.
    `next_page_no`, `next_cursor` and `done` are derived from the commit with the highest page number.
    """
    commit_columns = ["n_records", "next_cursor", "max_updated_at", "committed_at"]
    progress = (
        commits.select(*PAGE_KEY, *commit_columns)
        .distinct()
        .groupBy(*CHAIN_KEY)
        .agg(
            *alias_columns(
                n_pages=count("*"),
                n_records=F.sum("n_records"),
                max_updated_at=F.max("max_updated_at"),
                committed_at=F.max("committed_at"),
                next_page_no=F.max("page_no") + 1,
                next_cursor=max_by("next_cursor", "page_no"),
            )
        )
    )
    joined_df = chains.join(progress, CHAIN_KEY, "left")
    joined_df = transform_columns(
        joined_df, or_zero, "n_pages", "n_records", "next_page_no"
    )
    return joined_df.withColumn(
        "done", (col("n_pages") > 0) & col("next_cursor").isNull()
    )


def candidate_watermark(high_water_column: str) -> Column:
    """Return a completed run's candidate watermark: its high-water mark, capped at `created_at`.

    A record can change after its page was read. The cap keeps such a change ahead of the
    watermark, so that the next run loads it. Returns null if the run saw no source timestamps.
    """
    return when(
        col(high_water_column).isNotNull(),
        least(high_water_column, truncate_to_millis("created_at")),
    )


def compute_watermark_updates(
    completed_chains: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return new or advanced watermarks, based on the completed chains' `high_water_at` and `created_at`."""
    candidates = completed_chains.groupBy(*FEED_KEY).agg(
        F.max(candidate_watermark("high_water_at")).alias("offer")
    )
    should_advance = coalesce(
        col("offer") > col("watermark_at"), col("offer").isNotNull()
    )
    updates = candidates.join(watermarks, FEED_KEY, "left").filter(should_advance)
    return updates.select(*FEED_KEY, col("offer").alias("watermark_at"))
