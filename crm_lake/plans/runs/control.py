"""Pause, resume and cancel runs in batches, with the same result as applying the commands sequentially.

Only the run table is updated. A sync polls it between rounds and stops or resumes work accordingly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    element_at,
    expr,
    inline,
    lit,
    map_from_arrays,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from crm_lake.functions.numbers import or_zero
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.ordered import OrderedGroups, row_number, running_sum
from crm_lake.operators.runs import explode_run_resources, visible_runs
from crm_lake.operators.skew import skew_safe_join
from crm_lake.plans.runs.inbox import read_inbox
from crm_lake.schemas import (
    FEED_KEY,
    FINISHED_STATUSES,
    LOADING_STATUSES,
    RESUMABLE_STATUSES,
    RUN_KEY,
    STOP_TRANSITIONS,
    TEXT,
)
from crm_lake.sources.catalog import RUN_COMMANDS, RUN_REMOVALS, SCAN_RUNS
from crm_lake.sources.lake import Lake
from crm_lake.sources.scratch import materialize

# Allowed state transitions for each command, as a map from current status to next status.
# A worker sends 'settle' once it has finished its in-flight pages.
COMMANDS = {
    "pause": dict.fromkeys(LOADING_STATUSES, "pausing"),
    "resume": dict.fromkeys(RESUMABLE_STATUSES, "pending"),
    "cancel": dict.fromkeys(
        (*LOADING_STATUSES, "pausing", *RESUMABLE_STATUSES), "cancelling"
    ),
    "settle": STOP_TRANSITIONS,
}
# Statuses that at least one command can change.
_MUTABLE_STATUSES = sorted(
    {status for transitions in COMMANDS.values() for status in transitions}
)
# Keep slices small, because replaying one copies the accumulated status array at every step.
_STEPS_PER_SLICE = 128


def _next_status(command: Column, status: Column) -> Column:
    """Return the status after applying the command, or null if the transition is not allowed."""
    entries = [
        (f"{source} {name}", target)
        for name, transitions in COMMANDS.items()
        for source, target in transitions.items()
    ]
    return create_map(*(lit(text) for entry in entries for text in entry))[
        concat(status, lit(" "), command)
    ]


def _owns_resources(status_col: str) -> Column:
    return (~col(status_col).isin(*FINISHED_STATUSES)).cast("int")


def _apply_command(before: Column, step: Column) -> Column:
    return coalesce(
        when(~step["blocked"], _next_status(step["command"], before)), before
    )


def _apply_slice(before: Column, ends: Column) -> Column:
    return coalesce(map_from_arrays(lit(_MUTABLE_STATUSES), ends)[before], before)


def _with_status_before(
    steps: DataFrame, apply_step: Callable[[Column, Column], Column], max_index: int
) -> DataFrame:
    """Add the run's status `before` each `step`. `place` is the zero-based step index, at most `max_index`.

    Steps are split into slices of bounded size. Each slice reduces to a map from start status to end status, so it
    acts as one step of a much shorter sequence. Replaying that sequence recursively gives each slice's start status.
    """

    def append_next_status(statuses: Column, entry: Column) -> Column:
        return array_append(
            statuses, apply_step(element_at(statuses, -1), entry["step"])
        )

    run_cols = [*RUN_KEY, "status"]
    slice_size = _STEPS_PER_SLICE
    slices = steps.groupBy(*run_cols, expr(f"place div {slice_size}").alias("slice"))
    step_struct = struct(
        "place", *(name for name in steps.columns if name not in (*run_cols, "place"))
    )
    slices = slices.agg(sort_array(collect_list(step_struct)).alias("steps"))
    if max_index < slice_size:
        slices = slices.withColumn("start", col("status"))
    else:
        slices = materialize(slices)
        end_statuses = transform(
            lit(_MUTABLE_STATUSES),
            lambda start: aggregate("steps.step", start, apply_step),
        )
        slice_transitions = slices.select(
            *run_cols, *alias_columns(place=col("slice"), step=end_statuses)
        )
        start_statuses = _with_status_before(
            slice_transitions, _apply_slice, max_index // slice_size
        )
        start_statuses = start_statuses.select(
            *RUN_KEY, *alias_columns(slice=col("place"), start=col("before"))
        )
        slices = slices.join(start_statuses, [*RUN_KEY, "slice"])
    slices = slices.withColumn(
        "before", aggregate("steps", array("start"), append_next_status)
    )
    replayed = slices.select(*run_cols, inline(arrays_zip("steps", "before"))).filter(
        "steps IS NOT NULL"
    )
    return replayed.select(*run_cols, "steps.*", "before")


def _replay_commands(commands: DataFrame, max_index: int) -> DataFrame:
    """Add the status `before` and `after` each command, replaying runs independently and skipping `blocked` commands."""
    step = struct("command", "blocked").alias("step")
    steps = commands.select(
        *RUN_KEY, "status", "resources", "place", "turn", "command_id", step
    )
    replayed = _with_status_before(steps, _apply_command, max_index)
    return replayed.select(
        "*", "step.*", _apply_command(col("before"), col("step")).alias("after")
    ).drop("step")


def _find_conflicting_resumes(replayed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the resume commands that need a resource held by another unfinished run at their `turn`."""
    owner_delta = _owns_resources("after") - _owns_resources("before")
    events = explode_run_resources(
        replayed.filter((col("command") == "resume") | (owner_delta != 0))
    )
    events = (
        OrderedGroups.of(events, FEED_KEY, ["turn"])
        .with_columns(gained=running_sum(owner_delta))
        .rows()
    )
    owner_counts = (
        explode_run_resources(runs)
        .groupBy(*FEED_KEY)
        .agg(F.sum(_owns_resources("status")).alias("n_owners"))
    )
    n_other_owners = or_zero("n_owners") + col("gained") - _owns_resources("after")
    conflicts = skew_safe_join(events, owner_counts, FEED_KEY).filter(
        (col("command") == "resume") & (n_other_owners > 0)
    )
    return conflicts.select("command_id", lit(True).alias("is_contested")).distinct()


def evaluate_commands(commands: DataFrame, runs: DataFrame) -> DataFrame:
    """Evaluate commands against the visible `runs` and return each with its `outcome` and resulting run `status`.

    The outcome is 'not_found' if the tenant has no such run, 'refused' if the run's status at that `turn`
    does not allow the command, 'overlap' if resuming would cause a resource conflict, or else 'applied'.

    Runs affect one another only through blocked resumes. Each iteration replays the runs and detects conflicts,
    which resolves at least the earliest undecided resume, so the loop converges to the sequential result.
    """
    commands = materialize(commands)
    numbered = (
        OrderedGroups.of(commands.join(runs, RUN_KEY), RUN_KEY, ["turn"])
        .with_columns(place=row_number())
        .rows()
    )
    replay_input = materialize(
        numbered.withColumns({"place": col("place") - 1, "blocked": lit(False)})
    )
    (max_index,) = replay_input.agg(F.max("place")).first()
    while True:
        replayed = materialize(_replay_commands(replay_input, max_index or 0))
        with_conflicts = materialize(
            replayed.join(
                _find_conflicting_resumes(replayed, runs), "command_id", "left"
            ).fillna(False)
        )
        if with_conflicts.filter("blocked != is_contested").isEmpty():
            break
        replay_input = with_conflicts.withColumn("blocked", col("is_contested"))
    outcome = (
        when(col("before").isNull(), "not_found")
        .when(_next_status(col("command"), col("before")).isNull(), "refused")
        .when(col("blocked"), "overlap")
        .otherwise("applied")
    )
    evaluated = commands.join(
        replayed.select("command_id", "blocked", "before", "after"),
        "command_id",
        "left",
    )
    return evaluated.select(
        "command_id",
        *RUN_KEY,
        "command",
        *alias_columns(outcome=outcome, status=col("after")),
        "turn",
    )


def control_runs(
    spark: SparkSession,
    data_dir: str,
    commands_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Apply commands to runs in chronological order and return each outcome. Data already loaded is retained.

    Commands are read from the `run_commands` table, or from JSON Lines files in `commands_dir`. Each requires
    `scan_id`, `tenant_id` and `command` (pause, resume, cancel or settle). `requested_at` is optional.
    """
    lake = Lake(spark, lake_dir).adopt(data_dir, SCAN_RUNS, RUN_REMOVALS)
    runs = materialize(visible_runs(lake.runs.read(), lake[RUN_REMOVALS].read()))
    evaluated = evaluate_commands(
        read_inbox(spark, data_dir, RUN_COMMANDS, commands_dir), runs
    )
    final_state_cols = alias_columns(
        status=max_by("status", "turn"), error=lit(None).cast(TEXT)
    )
    updates = (
        evaluated.filter("outcome = 'applied'").groupBy(*RUN_KEY).agg(*final_state_cols)
    )
    lake.runs.upsert(runs.drop("status", "error").join(updates, RUN_KEY))
    return evaluated.drop("turn")
