"""Tests that window functions over sliced groups match standard windows, regardless of slice boundaries."""

from random import Random

import pytest
from pyspark.sql.functions import col

from crm_lake.operators.ordered import (
    OrderedGroups,
    lead,
    last_non_null,
    max_before,
    row_number,
    lag,
    running_max,
)
from crm_lake.operators.skew import find_skewed_groups
from tests.support import frame, rows

SCHEMA = "key string, time int, value int"


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    rng = Random(3)
    group_sizes = {"hot": 90, "warm": 12, "small": 3, "single": 1}
    input_rows = [
        (key, time, rng.choice([None, None, None, 1, 1, rng.randrange(50)]))
        for key, size in group_sizes.items()
        for time in range(size)
    ]
    return rng.sample(input_rows, len(input_rows))


def compute_reference_windows(input_rows: list[tuple]) -> list[tuple]:
    expected = []
    for key in sorted({key for key, _, _ in input_rows}):
        group = sorted(row[1:] for row in input_rows if row[0] == key)
        for index, (time, _) in enumerate(group):
            preceding_values = [
                value for _, value in group[:index] if value is not None
            ]
            running_values = [
                value for _, value in group[: index + 1] if value is not None
            ]
            lag_and_lead = (
                time - 1 if index else None,
                time + 1 if index + 1 < len(group) else None,
            )
            aggregates = (
                running_values[-1] if running_values else None,
                max(running_values, default=None),
                max(preceding_values, default=None),
            )
            expected.append((key, time, index + 1, *lag_and_lead, *aggregates))
    return expected


def apply_ordered_windows(
    spark, input_rows: list[tuple]
) -> tuple[OrderedGroups, list[tuple]]:
    value_col = col("value")
    groups = OrderedGroups.of(
        frame(spark, SCHEMA, input_rows), ["key"], ["time"]
    ).with_columns(
        place=row_number(),
        before=lag("time"),
        after=lead("time"),
        latest=last_non_null(value_col),
        top=running_max(value_col),
        former_top=max_before(value_col),
    )
    result_df = groups.rows().withColumns(
        {"before": col("before.time"), "after": col("after.time")}
    )
    return groups, rows(result_df.drop("value"))


def test_small_groups_use_standard_window(spark, values):
    groups, result = apply_ordered_windows(spark, values)
    assert groups.heavy is None
    assert result == compute_reference_windows(values)


def test_skewed_groups_are_split_into_bounded_slices(spark, tiny_groups, values):
    groups, result = apply_ordered_windows(spark, values)
    assert (
        max(count for *_, count in rows(groups.heavy.groupBy("key", "_slice").count()))
        <= 5
    )
    assert result == compute_reference_windows(values)


def test_row_numbers_are_consecutive_in_skewed_group_of_duplicates(spark, tiny_groups):
    groups = OrderedGroups.of(
        frame(spark, SCHEMA, [("hot", 1, 1)] * 40), ["key"], ["time"]
    )
    assert rows(groups.with_columns(place=row_number()).rows(), "place") == [
        (i,) for i in range(1, 41)
    ]


def test_runs_of_equal_values_span_slice_boundaries(spark, tiny_groups):
    input_df = frame(
        spark, SCHEMA, [("hot", time, time // 13 % 2) for time in range(40)]
    )
    groups = OrderedGroups.of(input_df, ["key"], ["time"])
    assert rows(groups.first_of_stretches("value").rows(), "time") == [
        (0,),
        (13,),
        (26,),
        (39,),
    ]
    assert rows(groups.last_of_stretches("value").rows(), "time") == [
        (12,),
        (25,),
        (38,),
        (39,),
    ]


def test_only_groups_over_size_limit_are_skewed(spark, tiny_groups, values):
    input_df = frame(spark, SCHEMA, values)
    assert rows(
        input_df.filter(find_skewed_groups(input_df, ["key"])).select("key").distinct()
    ) == [("hot",), ("warm",)]
