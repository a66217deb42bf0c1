"""Engagement reports: calls, emails and meetings by owner and by deal."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    trunc,
    unix_date,
)

from crm_lake.functions.numbers import or_zero
from crm_lake.functions.text import or_empty
from crm_lake.functions.times import days_between, timestamp_literal, utc_date
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.ordered import OrderedGroups, last_non_null
from crm_lake.operators.records import (
    current_rows,
    is_open_stage,
    live_engagements,
    filter_resources,
    with_properties,
)
from crm_lake.plans.deals.sales import get_deals_with_amounts
from crm_lake.plans.defaults import REPORTING_TIME
from crm_lake.schemas import DEAL_KEY, VERSION_ORDER
from crm_lake.sources.lake import read_history
from crm_lake.sources.scratch import materialize


def get_deal_engagements(history: DataFrame) -> DataFrame:
    """Return one row per live, timestamped engagement and distinct associated deal."""
    engagements = live_engagements(
        history, "engagement_type", "occurred_at", "deal_ids"
    )
    timestamped = engagements.filter(col("occurred_at").isNotNull())
    return timestamped.withColumn("deal_id", explode(array_distinct("deal_ids"))).drop(
        "deal_ids"
    )


def aggregate_weekly_activity(history: DataFrame) -> DataFrame:
    """Count engagements per owner and UTC week. The rolling total spans calendar weeks, not rows."""
    owner_key = ["tenant_id", "owner_id"]
    engagement_type = col("engagement_type")
    counts = {
        "n_engagements": count("*"),
        "n_calls": count_if(engagement_type == "CALL"),
        "n_emails": count_if(engagement_type == "EMAIL"),
        "n_meetings": count_if(engagement_type == "MEETING"),
    }
    weekly = (
        live_engagements(history, "engagement_type", "owner_id", "occurred_at")
        .filter(col("occurred_at").isNotNull())
        .groupBy(
            "tenant_id",
            *alias_columns(
                owner_id=or_empty("owner_id"),
                week_start=trunc(utc_date("occurred_at"), "week"),
            ),
        )
        .agg(*alias_columns(**counts))
    )
    four_week_window = (
        Window.partitionBy(*owner_key)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    weekly = weekly.withColumn(
        "n_last_4_weeks", F.sum("n_engagements").over(four_week_window)
    )
    owners = with_properties(
        current_rows(filter_resources(history, "owners")), owner_email="email"
    )
    emails = owners.select("tenant_id", col("id").alias("owner_id"), "owner_email")
    return weekly.join(emails, owner_key, "left").select(
        *owner_key, "week_start", "owner_email", *counts, "n_last_4_weeks"
    )


def owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owner's engagements per week, with a four-week rolling total.

    Weeks start on Monday, UTC. Calls, emails and meetings are also counted separately. Engagements with no
    owner are grouped under '', and those without a valid timestamp are excluded.
    """
    return aggregate_weekly_activity(read_history(spark, data_dir))


def get_idle_deals(
    history: DataFrame, as_of: datetime | str, idle_days: float
) -> DataFrame:
    """Return open deals with no engagement in the `idle_days` before `as_of`."""
    as_of_ts = timestamp_literal(as_of)
    activity = (
        get_deal_engagements(history)
        .filter(col("occurred_at") < as_of_ts)
        .groupBy(*DEAL_KEY)
    )
    activity = activity.agg(
        *alias_columns(n_touches=count("*"), last_touch_at=F.max("occurred_at"))
    )
    deals = (
        get_deals_with_amounts(history)
        .filter(is_open_stage("deal_stage"))
        .join(activity, DEAL_KEY, "left")
    )
    is_idle = coalesce(days_between("last_touch_at", as_of_ts) > idle_days, lit(True))
    return deals.filter(is_idle).select(
        *DEAL_KEY,
        *alias_columns(
            deal_stage=or_empty("deal_stage"),
            amount=col("amount").cast("decimal(38,2)"),
            n_touches=or_zero("n_touches"),
        ),
        "last_touch_at",
    )


def idle_deals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | str = REPORTING_TIME,
    idle_days: int = 30,
) -> DataFrame:
    """List open deals with no recent engagement.

    A deal is idle if no live engagement references it in the `idle_days` before `as_of`. Each row includes
    the deal's amount and a summary of past engagements, so the largest idle deals can be prioritized.
    """
    return get_idle_deals(read_history(spark, data_dir), as_of, idle_days)


def join_engagements_to_stages(history: DataFrame) -> DataFrame:
    """Join each engagement to the deal version in effect when it occurred (an as-of join).

    Versions and engagements are unioned into one timeline per deal, and the latest version is
    forward-filled. This needs one sort, whereas a range join would compare every pair within a deal.
    """
    deals = filter_resources(history, "deals").withColumnRenamed("id", "deal_id")
    engagements = materialize(get_deal_engagements(history))
    state = struct(
        *alias_columns(deal_stage=or_empty("stage"), deal_updated_at=col("updated_at"))
    )
    deal_versions = with_properties(deals, stage="dealstage").select(
        *DEAL_KEY, *VERSION_ORDER, *alias_columns(is_touch=lit(False), state=state)
    )
    events = engagements.withColumns(
        {"updated_at": col("occurred_at"), "is_touch": lit(True)}
    )
    timeline = OrderedGroups.of(
        deal_versions.unionByName(events, allowMissingColumns=True),
        DEAL_KEY,
        ["updated_at", "is_touch", *VERSION_ORDER[1:]],
        sized_by=deals.select(*DEAL_KEY).union(engagements.select(*DEAL_KEY)),
    )
    enriched = (
        timeline.with_columns(deal=last_non_null(col("state")))
        .rows()
        .filter("is_touch")
    )
    return enriched.select(
        "tenant_id",
        "engagement_id",
        "deal_id",
        "engagement_type",
        "occurred_at",
        "deal.*",
    )


def engagements_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each engagement with the stage of each associated deal at the time it occurred.

    Returns one row per live, timestamped engagement and associated deal. Stage and `deal_updated_at` are
    null if no version of the deal existed yet. This shows how sales effort is distributed across stages.
    """
    return join_engagements_to_stages(read_history(spark, data_dir))
