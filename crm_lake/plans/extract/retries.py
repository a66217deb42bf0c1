"""Apply the retry policy to the provider's response log to derive call outcomes and backoff times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    regexp_extract,
    row_number,
    try_make_timestamp,
    unix_micros,
    when,
)

from crm_lake.functions.numbers import as_number
from crm_lake.operators.columns import alias_columns
from crm_lake.schemas import CALL_KEY
from crm_lake.sources.catalog import PROVIDER_REPLIES
from crm_lake.sources.lake import read_table

_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
# HTTP-date format, e.g. "Thu, 01 Jan 2026 00:00:30 GMT".
_HTTP_DATE = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d) (\w{3}) (?!0000)(\d{4}) (\d\d):(\d\d):([0-5]\d) GMT\z"


def _parse_http_date(col_name: str) -> Column:
    day, month, year, *time_parts = (
        regexp_extract(col_name, _HTTP_DATE, group) for group in range(1, 7)
    )
    fields = [year, array_position(lit(_MONTHS), month), day, *time_parts]
    return try_make_timestamp(*(field.try_cast("int") for field in fields), lit("UTC"))


def _retry_after_seconds() -> Column:
    """Return the headers' retry delay in seconds, or null. `interval_ms` applies only if `retry_after` is null."""
    seconds_until_date = (
        unix_micros(_parse_http_date("retry_after")) - unix_micros("replied_at")
    ) / 1e6
    retry_after = coalesce(as_number(col("retry_after")), seconds_until_date)
    delay = when(col("retry_after").isNotNull(), retry_after).otherwise(
        as_number(col("interval_ms")) / 1000
    )
    return when(col("status").isNotNull(), delay)


def resolve_call_outcomes(
    responses: DataFrame, retries: int = 4, first_wait: float = 1.0
) -> DataFrame:
    """Aggregate each call's attempts into one row, up to the first non-retryable response or the retry limit."""
    if retries < 0 or first_wait < 0:
        raise ValueError("retries and first_wait must be 0 or more")
    status = col("status")
    attempt_rank = col("place")
    is_retryable = status.isNull() | (status == 429) | status.between(500, 599)
    call_window = Window.partitionBy(*CALL_KEY).orderBy("attempt_no", "reply_id")
    # Each task emits only a call's first few attempts, so a call with many responses does not skew the shuffle.
    attempts = (
        responses.distinct()
        .withColumn("place", row_number().over(call_window))
        .filter(attempt_rank <= retries + 1)
    )
    prior_terminal_count = count_if(~is_retryable).over(
        call_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_attempts = attempts.withColumn("settled_before", prior_terminal_count).filter(
        "settled_before = 0"
    )

    backoff = greatest(
        coalesce(_retry_after_seconds(), first_wait * F.pow(2, attempt_rank - 1)),
        lit(0.0),
    )
    outcome = (
        when(is_retryable, when(attempt_rank > retries, "exhausted").otherwise("open"))
        .when(status.between(400, 499), "refused")
        .otherwise("answered")
    )
    calls = valid_attempts.groupBy(*CALL_KEY).agg(
        *alias_columns(
            first_reply_id=min_by("reply_id", attempt_rank),
            n_attempts=count("*"),
            last_status=max_by(status, attempt_rank),
            outcome=max_by(outcome, attempt_rank),
            wait_seconds=F.sum(
                when(is_retryable & (attempt_rank <= retries), backoff).otherwise(0.0)
            ),
        )
    )
    return calls.select(
        "first_reply_id",
        *CALL_KEY,
        "n_attempts",
        "last_status",
        "outcome",
        "wait_seconds"
    )


def provider_call_retries(
    spark: SparkSession, data_dir: str, retries: int = 4, first_wait: float = 1.0
) -> DataFrame:
    """Report each provider call's outcome and its total wait due to throttling and outages.

    Connection errors, 429s and 5xxs are retried after the delay in the response headers, or else with
    exponential backoff from `first_wait`. A call is 'exhausted' when its retries run out, 'refused' on any
    other 4xx, 'open' while it can still be retried, and otherwise 'answered'.
    """
    return resolve_call_outcomes(
        read_table(spark, data_dir, PROVIDER_REPLIES), retries, first_wait
    )
