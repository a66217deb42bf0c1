"""Support ticket backlog report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    try_parse_json,
    upper,
)

from crm_lake.functions.text import or_empty
from crm_lake.functions.times import days_between, timestamp_literal, timestamp_at
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.records import live_records
from crm_lake.plans.defaults import REPORTING_TIME
from crm_lake.sources.lake import read_history


def backlog_by_queue(history: DataFrame, as_of: datetime | str) -> DataFrame:
    """Aggregate open tickets by queue and priority (level 0), by queue (1) and by tenant (2)."""
    tickets = live_records(
        history,
        "tickets",
        "ticket_id",
        stage="hs_pipeline_stage",
        queue="hs_pipeline",
        priority="hs_ticket_priority",
    )
    tickets = tickets.filter(~col("stage").eqNullSafe("closed")).withColumn(
        "record", try_parse_json("payload")
    )
    ticket_ages = tickets.select(
        "tenant_id",
        *alias_columns(
            queue=or_empty("queue"),
            priority=upper(or_empty("priority")),
            age=days_between(
                timestamp_at("record", "$.createdAt"), timestamp_literal(as_of)
            ),
        ),
    )
    metrics = {
        "n_open": count("*"),
        "n_over_30_days": count_if(col("age") > 30),
        "mean_age_days": avg("age"),
        "max_age_days": F.max("age"),
    }
    group_key = ["tenant_id", "queue", "priority"]
    level = (grouping("queue") + grouping("priority")).cast("int")
    totals = ticket_ages.groupingSets(
        [group_key, group_key[:2], group_key[:1]], *group_key
    )
    totals = totals.agg(*alias_columns(subtotal_level=level, **metrics))
    totals = transform_columns(
        totals, lambda column: coalesce(column, lit("all")), "queue", "priority"
    )
    return totals.select("tenant_id", "subtotal_level", "queue", "priority", *metrics)


def ticket_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime | str = REPORTING_TIME
) -> DataFrame:
    """Report open ticket counts and ages by queue and priority, with subtotals.

    Age is measured in days from ticket creation to `as_of`. `subtotal_level` is 0 for a queue and priority,
    1 for a queue and 2 for a tenant, which distinguishes a subtotal from a queue actually named 'all'.
    """
    return backlog_by_queue(read_history(spark, data_dir), as_of)
