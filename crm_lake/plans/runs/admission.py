"""Batch admission control for new runs, with the same result as processing the requests sequentially.

A run claims its id permanently, and its tenant's resources until it finishes. Two unfinished runs never share a
resource, because both would advance its watermark. Only the run table is updated; a sync loads the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    explode,
    length,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.runs import has_status, visible_runs
from crm_lake.operators.skew import skew_safe_join
from crm_lake.plans.runs.inbox import read_inbox
from crm_lake.schemas import (
    FINISHED_STATUSES,
    MAX_PAGE_SIZE,
    REMOVED,
    RESOURCES,
    RUN_KEY,
    TEXT,
)
from crm_lake.sources.catalog import RUN_REMOVALS, RUN_REQUESTS, SCAN_RUNS
from crm_lake.sources.lake import Lake
from crm_lake.sources.scratch import materialize

RUN_ID_PATTERN = r"^[A-Za-z0-9_-]{1,64}\z"
MAX_TENANT_LENGTH = 128


def _with_defaults(requests: DataFrame) -> DataFrame:
    """Apply defaults to missing request fields and add `is_valid`."""
    resources = coalesce(
        "resources", when(col("type").isNotNull(), array("type")), lit(list(RESOURCES))
    )
    page_size = coalesce("page_size", lit(MAX_PAGE_SIZE))
    is_valid = (
        col("scan_id").rlike(RUN_ID_PATTERN)
        & length("tenant_id").between(1, MAX_TENANT_LENGTH)
        & page_size.between(1, MAX_PAGE_SIZE)
        & (col("resources").isNull() | col("type").isNull())
        & (size(resources) > 0)
        & (size(array_intersect(resources, lit(list(RESOURCES)))) == size(resources))
    )
    return requests.withColumns(
        {
            "is_valid": is_valid.eqNullSafe(True),
            "resources": resources,
            "page_size": page_size,
        }
    )


def _explode_claims(resources: Column) -> Column:
    """Explode into one claim per tenant resource, plus one for the run id, which has an empty resource."""
    feed_claims = transform(
        resources,
        lambda resource: struct(
            *alias_columns(resource=resource, name=col("tenant_id"))
        ),
    )
    return explode(
        array_append(
            feed_claims, struct(*alias_columns(resource=lit(""), name=col("scan_id")))
        )
    ).alias("claim")


def _get_stored_claims(runs: DataFrame, removals: DataFrame) -> DataFrame:
    """Return the claims of existing runs. `holder` is the tenant, or null if the run was removed."""
    holders = visible_runs(runs, removals).select(
        "scan_id", col("tenant_id").alias("holder")
    )
    owned_resources = when(has_status(*FINISHED_STATUSES, REMOVED), array()).otherwise(
        col("resources")
    )
    return (
        runs.join(holders, "scan_id", "left")
        .select(_explode_claims(owned_resources), "holder")
        .distinct()
    )


def _filter_conflict_free(claims: DataFrame, held_claims: DataFrame) -> DataFrame:
    conflicts = skew_safe_join(
        claims, held_claims.select("claim"), ["claim"], "left_semi"
    )
    return materialize(
        claims.join(conflicts.select("request_id"), "request_id", "left_anti")
    )


def evaluate_requests(
    requests: DataFrame, runs: DataFrame, removals: DataFrame
) -> DataFrame:
    """Return every request with its `outcome`, evaluated against the state of the runs at its `turn`.

    The outcome is 'invalid'; 'duplicate' if the tenant already has the run; 'id_taken' if the id belongs to another
    tenant or a removed run; 'overlap' if a resource is in use; or else 'started'. Rejected requests block no others.

    Each iteration admits the requests that are earliest for all their claims and drops those that conflict with them.
    A tenant can start at most eight runs, so the iteration count stays small regardless of the number of requests.
    """
    requests = materialize(_with_defaults(requests))
    valid_requests = requests.filter("is_valid")
    claims = valid_requests.select(
        "request_id", "turn", "tenant_id", _explode_claims(col("resources"))
    )
    null_turn = lit(None).cast(claims.schema["turn"].dataType)
    held_claims = materialize(_get_stored_claims(runs, removals)).withColumn(
        "since", null_turn
    )
    pending = _filter_conflict_free(claims, held_claims)
    while not pending.isEmpty():
        first_turns = pending.groupBy("claim").agg(F.min("turn").alias("first"))
        blocked_ids = (
            skew_safe_join(pending, first_turns, ["claim"])
            .filter("turn != first")
            .select("request_id")
        )
        granted = materialize(pending.join(blocked_ids, "request_id", "left_anti"))
        held_claims = held_claims.union(granted.select("claim", "tenant_id", "turn"))
        pending = _filter_conflict_free(pending, granted)

    conflict_reason = (
        when(col("claim.resource") != "", "overlap")
        .when(col("holder") == col("tenant_id"), "duplicate")
        .otherwise("id_taken")
    )
    conflicts = skew_safe_join(claims, held_claims, ["claim"], "inner").filter(
        "since IS NULL OR since < turn"
    )
    rejections = conflicts.groupBy("request_id").agg(
        min_by(conflict_reason, "claim.resource").alias("refusal")
    )
    outcome = when(col("is_valid"), coalesce("refusal", lit("started"))).otherwise(
        "invalid"
    )
    return requests.join(rejections, "request_id", "left").withColumn(
        "outcome", outcome
    )


def start_runs(
    spark: SparkSession,
    data_dir: str,
    requests_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Start the requested runs in chronological order and return each request's outcome. Requests are idempotent.

    Requests are read from the `run_requests` table, or from JSON Lines files in `requests_dir`. Each requires
    `scan_id` and `tenant_id`. Optional fields are `resources` or a single `type` (default: all eight resources),
    `page_size` (default: 100) and `requested_at`.
    """
    lake = Lake(spark, lake_dir).adopt(data_dir, SCAN_RUNS, RUN_REMOVALS)
    requests = read_inbox(spark, data_dir, RUN_REQUESTS, requests_dir)
    evaluated = materialize(
        evaluate_requests(requests, lake.runs.read(), lake[RUN_REMOVALS].read())
    )
    new_run_cols = {
        "status": lit("pending"),
        "created_at": col("requested_at"),
        "error": lit(None).cast(TEXT),
    }
    lake.runs.append(evaluated.filter("outcome = 'started'").withColumns(new_run_cols))
    return evaluated.select("request_id", *RUN_KEY, "outcome")
