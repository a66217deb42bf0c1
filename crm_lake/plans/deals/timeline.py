"""Deal stage transitions and month-end snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    floor,
    format_string,
    greatest,
    lead,
    lit,
    sequence,
    when,
    year,
)

from crm_lake.functions.numbers import as_money, money_sum
from crm_lake.functions.text import or_empty
from crm_lake.functions.times import days_between, utc_date
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.ordered import OrderedGroups, row_number, lag
from crm_lake.operators.records import (
    newest_first,
    filter_resources,
    versions,
    with_properties,
)
from crm_lake.operators.skew import first_row_per_group, skew_safe_join
from crm_lake.plans.defaults import FIRST_MONTH, LAST_MONTH
from crm_lake.sources.lake import read_history
from crm_lake.sources.scratch import materialize


def _with_stage(rows: DataFrame) -> DataFrame:
    return transform_columns(
        with_properties(rows, stage="dealstage"), or_empty, "stage"
    ).drop("properties")


def get_stage_transitions(history: DataFrame) -> DataFrame:
    """Return one row per deal stage transition, with the `days` spent in the previous stage."""
    stage_entries = (
        versions(filter_resources(history, "deals").drop("company_ids", "scan_id"))
        .transform(_with_stage)
        .first_of_stretches("stage")
        .with_columns(last_stay=lag("stage", "updated_at"))
        .rows()
    )
    return stage_entries.filter(col("last_stay").isNotNull()).select(
        "tenant_id",
        *alias_columns(
            deal_id=col("id"),
            from_stage=col("last_stay.stage"),
            to_stage=col("stage"),
            days=days_between("last_stay.updated_at", "updated_at"),
        ),
    )


def summarize_transitions(transitions: DataFrame) -> DataFrame:
    """Compute transition counts, durations and shares for each pair of stages.

    The median is exact. It is computed by rank because Spark's built-in median would hold all of a
    pair's durations in one task.
    """
    from_key = ["tenant_id", "from_stage"]
    pair_key = ["tenant_id", "from_stage", "to_stage"]
    transitions = materialize(transitions)
    ranked = (
        OrderedGroups.of(transitions, pair_key, ["days"])
        .with_columns(place=row_number())
        .rows()
    )
    ranked = skew_safe_join(
        ranked, transitions.groupBy(*pair_key).count(), pair_key, "inner"
    )
    is_median_row = (2 * col("place")).between(col("count"), col("count") + 2)
    pair_stats = ranked.groupBy(*pair_key).agg(
        *alias_columns(
            n_moves=count("*"),
            n_deals=count_distinct("deal_id"),
            mean_days=avg("days"),
            median_days=avg(when(is_median_row, col("days"))),
        )
    )
    n_exits = F.sum("n_moves").over(Window.partitionBy(*from_key))
    return pair_stats.withColumn("move_share", col("n_moves") / n_exits)


def deal_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deal stage transitions and the time in stage before each one.

    Returns one row per tenant and pair of stages, with the mean and median days in `from_stage` and the
    pair's share of all transitions out of it. Archived deals are included, since their transitions did occur.
    """
    return summarize_transitions(get_stage_transitions(read_history(spark, data_dir)))


def _to_month_index(month: str) -> int:
    first_day = date.fromisoformat(f"{month}-01")
    return first_day.year * 12 + first_day.month - 1


def _format_month_index(number: Column) -> Column:
    return format_string("%04d-%02d", floor(number / 12), number % 12 + 1)


def totals_at_month_ends(
    history: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Count and sum deals per stage at the end of each month (yyyy-MM) in the range.

    Each deal is first deduplicated to its latest state per month, with all earlier history assigned to
    the first month. This leaves at most one row per month, which is forward-filled until the next one.
    """
    first_idx = _to_month_index(first_month)
    last_idx = _to_month_index(last_month)
    updated_date = utc_date("updated_at")
    month_idx = greatest(
        year(updated_date) * 12 + F.month(updated_date) - 1, lit(first_idx)
    )
    rows = (
        filter_resources(history, "deals")
        .withColumn("since", month_idx)
        .filter(col("since") <= last_idx)
    )
    states = first_row_per_group(rows, ["tenant_id", "id", "since"], newest_first())
    states = with_properties(states, deal_stage="dealstage", amount="amount")
    states = transform_columns(
        transform_columns(states, as_money, "amount"), or_empty, "deal_stage"
    )
    deal_window = Window.partitionBy("tenant_id", "id").orderBy("since")
    states = states.withColumn(
        "until", lead("since", default=last_idx + 1).over(deal_window) - 1
    )
    snapshots = states.filter(~col("archived")).withColumn(
        "month", explode(sequence("since", "until"))
    )
    totals = snapshots.groupBy("tenant_id", "month", "deal_stage").agg(
        *alias_columns(n_deals=count("*"), total_amount=money_sum("amount"))
    )
    return transform_columns(totals, _format_month_index, "month")


def month_end_deal_totals(
    spark: SparkSession,
    data_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Report the number and value of deals in each stage at the end of every UTC month.

    Each deal is counted in its month-end state, unless it was archived at that time. States are based on
    modification time, so a late-arriving version restates past months.
    """
    return totals_at_month_ends(read_history(spark, data_dir), first_month, last_month)
