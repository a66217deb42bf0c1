"""Detect runs whose record volume is far above or below the tenant's baseline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from crm_lake.functions.times import days_between
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.ordered import OrderedGroups, lag
from crm_lake.operators.runs import has_status, explode_run_resources, with_progress
from crm_lake.operators.skew import skew_safe_join
from crm_lake.schemas import CHAIN_KEY, FEED_KEY
from crm_lake.sources.catalog import PAGE_COMMITS, SCAN_RUNS
from crm_lake.sources.lake import read_tables
from crm_lake.sources.scratch import materialize

MIN_RUNS = 4
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which gives Poisson counts a standard deviation of about 1."""
    return 2 * sqrt(count + 3 / 8)


def _load_volumes(runs: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the record count per completed run and resource, and `days` since the feed's previous completed run."""
    run_resources = explode_run_resources(runs.filter(has_status("completed")))
    feeds = OrderedGroups.of(
        with_progress(run_resources, commits),
        FEED_KEY,
        ["created_at", "scan_id"],
        sized_by=run_resources,
    )
    interval_days = days_between("before.created_at", "created_at").alias("days")
    volumes = feeds.with_columns(before=lag("created_at")).rows()
    return volumes.select(*CHAIN_KEY, "created_at", "n_records", interval_days)


def score_volumes(runs: DataFrame, commits: DataFrame, threshold: float) -> DataFrame:
    """Score each completed run and resource against its feed's baseline volume.

    The baseline is the median of the feed's incremental runs, and the standard deviation is estimated
    from their IQR so that outliers cannot mask themselves. The expected range extends from the baseline
    to the baseline prorated by the time since the previous run. `score` is the signed distance outside
    that range, in standard deviations. A feed's first run is a full load and is not scored.
    """
    volumes = materialize(_load_volumes(runs, commits))
    quartiles = percentile_approx("n_records", [0.25, 0.5, 0.75])
    robust_stddev = (
        _anscombe_transform(quartiles[2]) - _anscombe_transform(quartiles[0])
    ) / _IQR_PER_STDDEV
    baselines = volumes.filter(col("days").isNotNull()).groupBy(*FEED_KEY)
    baselines = baselines.agg(
        *alias_columns(
            n_runs=F.count("*"),
            usual_records=quartiles[1],
            usual_days=percentile_approx("days", 0.5),
            spread=greatest(robust_stddev, lit(1.0)),
        )
    )
    actual = col("n_records")
    median = col("usual_records")
    prorated = median * try_divide("days", "usual_days")
    clamped = greatest(
        least(median, prorated), least(actual, greatest(median, prorated))
    )
    score = (_anscombe_transform(actual) - _anscombe_transform(clamped)) / col("spread")
    can_score = col("days").isNotNull() & (col("n_runs") >= MIN_RUNS)
    scored_df = skew_safe_join(volumes, baselines, FEED_KEY).withColumn(
        "score", when(can_score, score)
    )
    verdict = (
        when(col("days").isNull(), "first_load")
        .when(col("score").isNull(), "too_few_runs")
        .when(col("score") >= threshold, "too_many")
        .when(col("score") <= -threshold, "too_few")
        .otherwise("usual")
    )
    return scored_df.select(
        *CHAIN_KEY,
        "created_at",
        "n_records",
        "usual_records",
        "score",
        verdict.alias("verdict")
    )


def run_volume_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Compute a baseline volume per tenant and resource, and flag runs with too many or too few changes.

    High volume suggests a bulk edit or a lost watermark; low volume suggests a watermark that is too far ahead.
    Every completed run and resource gets a `verdict`. `threshold` is measured in robust standard deviations.
    """
    return score_volumes(
        *read_tables(spark, data_dir, SCAN_RUNS, PAGE_COMMITS), threshold
    )
