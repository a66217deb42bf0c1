"""Tests for frequent property values when cardinality exceeds the sketch capacity."""

from crm_lake.plans.quality.properties import frequent_property_values
from tests.support import rows, make_history_row, write_tables


def test_counts_value_at_threshold_exactly_and_excludes_value_below(spark, tmp_path):
    cities = (
        [""] * 100
        + ["just below"] * 99
        + ["hot"] * 1700
        + [f"rare {i}" for i in range(3101)]
        + [None] * 50
    )
    history = [
        make_history_row("contacts", str(i), {"city": city})
        for i, city in enumerate(cities)
    ]
    ignored_rows = [
        *history[:200],
        make_history_row("contacts", "0", {"city": "just below"}, day=-1),
        make_history_row("contacts", "gone", {"city": "just below"}, archived=True),
    ]
    result_df = frequent_property_values(
        spark, write_tables(tmp_path, record_history=history + ignored_rows)
    )
    assert rows(result_df) == [
        ("contacts", "city", "", 5000, 100),
        ("contacts", "city", "hot", 5000, 1700),
    ]


def test_empty_history_returns_no_values(spark, tmp_path):
    assert rows(frequent_property_values(spark, write_tables(tmp_path))) == []
