"""Streaming monitors for the commit journal that tolerate late, duplicate and out-of-order entries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    max_by,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from crm_lake.functions.numbers import or_zero
from crm_lake.operators.chains import find_chain_stops
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.skew import skew_safe_join
from crm_lake.schemas import CHAIN_KEY, LONG, PAGE_KEY, RUN_KEY, TEXT
from crm_lake.sources.catalog import (
    LOAD_RATE,
    LOAD_SESSIONS,
    LOAD_SLOTS,
    PAGE_COMMITS,
    RUN_PROGRESS,
    SEEN_COMMITS,
)
from crm_lake.sources.lake import Lake
from crm_lake.sources.table import Table
from crm_lake.streaming.runner import (
    run_stream,
    create_update_writer,
    deduplicate_stream,
)

SESSION_GAP_MS = 10 * 60 * 1000


def _upsert_and_read_groups(
    table: Table, df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Upsert `df` and return all stored rows in the affected groups, as defined by `key_cols`."""
    is_first_write = not table.exists()
    written_df = table.upsert(df)
    return (
        written_df
        if is_first_write
        else skew_safe_join(
            table.read_near(written_df),
            written_df.select(*key_cols).distinct(),
            key_cols,
            "left_semi",
        )
    )


def hourly_rate(commits: DataFrame) -> DataFrame:
    """Aggregate deduplicated commits into page and record counts per UTC hour and resource."""
    hourly_groups = commits.groupBy(
        window("committed_at", "1 hour").start.alias("window_start"), "resource"
    )
    return hourly_groups.agg(
        *alias_columns(
            n_pages=count("*"),
            n_empty_pages=count_if(col("n_records") == 0),
            n_chains_ended=count_if(col("next_cursor").isNull()),
            n_records=F.sum("n_records"),
        )
    )


def stream_load_rate(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor pages and records committed per hour. A late commit updates its event-time window."""
    lake = Lake(spark, lake_dir)

    def build_writer(commits: DataFrame) -> DataStreamWriter:
        rate_df = hourly_rate(deduplicate_stream(commits, PAGE_KEY))
        return create_update_writer(
            rate_df, lambda batch_df, _: lake[LOAD_RATE].upsert(batch_df)
        )

    run_stream(
        lake, "load_rate", data_dir, [PAGE_COMMITS], [LOAD_RATE], build_writer, every
    )
    return lake[LOAD_RATE].read()


def _session_aggregates(start_col: str, end_col: str, n_pages: Column) -> list[Column]:
    return alias_columns(
        started_at=F.min(start_col),
        ended_at=F.max(end_col),
        n_pages=n_pages,
        n_records=F.sum("n_records"),
    )


def aggregate_time_slots(commits: DataFrame) -> DataFrame:
    """Aggregate each run's commits into time slots one session gap wide, so no slot spans two sessions."""
    slot = floor(unix_millis("committed_at") / SESSION_GAP_MS).alias("slot")
    return commits.groupBy(*RUN_KEY, slot).agg(
        *_session_aggregates("committed_at", "committed_at", count("*"))
    )


def sessionize_slots(slots: DataFrame) -> DataFrame:
    """Merge time slots into sessions. A run's window partition has at most 144 rows per day, regardless of volume."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("slot")
    gap_ms = unix_millis("started_at") - unix_millis(lag("ended_at").over(run_window))
    flagged_slots = slots.withColumn("starts_session", gap_ms > SESSION_GAP_MS)
    sessions = flagged_slots.withColumn(
        "session", count_if("starts_session").over(run_window)
    )
    return sessions.groupBy(*RUN_KEY, "session").agg(
        *_session_aggregates("started_at", "ended_at", F.sum("n_pages"))
    )


def stream_load_sessions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each run's commits on gaps of more than ten minutes to detect stalls.

    A late commit can merge two sessions, so all sessions of the affected run are replaced.
    """
    lake = Lake(spark, lake_dir)

    def process_batch(updated_slots: DataFrame, _: int) -> None:
        lake[LOAD_SESSIONS].replace(
            sessionize_slots(
                _upsert_and_read_groups(lake[LOAD_SLOTS], updated_slots, RUN_KEY)
            )
        )

    def build_writer(commits: DataFrame) -> DataStreamWriter:
        return create_update_writer(
            aggregate_time_slots(deduplicate_stream(commits, PAGE_KEY)), process_batch
        )

    run_stream(
        lake,
        "load_sessions",
        data_dir,
        [PAGE_COMMITS],
        [LOAD_SESSIONS, LOAD_SLOTS],
        build_writer,
        every,
    )
    return lake[LOAD_SESSIONS].read()


def compute_contiguous_progress(commits: DataFrame) -> DataFrame:
    """Summarize each chain's contiguous pages from page 0 and count the rest. Expects deduplicated commits."""
    chain_starts = commits.select(*CHAIN_KEY, lit(0).cast(LONG).alias("next_page_no"))
    chain_stops = find_chain_stops(
        commits.withColumn("fault", lit(None).cast(TEXT)), chain_starts
    )
    is_contiguous = col("page_no") < col("stop_at")

    def when_contiguous(col_name: str) -> Column:
        return when(is_contiguous, col(col_name))

    chains = skew_safe_join(commits, chain_stops, CHAIN_KEY, "inner").groupBy(
        *CHAIN_KEY
    )
    return chains.agg(
        *alias_columns(
            n_pages=count_if(is_contiguous),
            n_records=or_zero(F.sum(when_contiguous("n_records"))),
            next_cursor=max_by("next_cursor", when_contiguous("page_no")),
            done=bool_or(col("outcome") == "done"),
            high_water_at=F.max(when_contiguous("max_updated_at")),
            n_waiting=count_if(~is_contiguous),
        )
    )


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each chain's safe restart position. Each micro-batch updates only the affected chains.

    State is kept in a table of the commits seen so far, where upserts deduplicate repeated commits.
    """
    lake = Lake(spark, lake_dir)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        commits = _upsert_and_read_groups(
            lake[SEEN_COMMITS], batch_df.dropDuplicates(PAGE_KEY), CHAIN_KEY
        )
        lake[RUN_PROGRESS].upsert(compute_contiguous_progress(commits))

    outputs = [RUN_PROGRESS, SEEN_COMMITS]
    run_stream(
        lake,
        "run_progress",
        data_dir,
        [PAGE_COMMITS],
        outputs,
        lambda commits: create_update_writer(commits, process_batch),
        every,
    )
    return lake[RUN_PROGRESS].read()
