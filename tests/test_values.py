"""Tests for the scalar column functions that handle timestamps, numbers, money and hashes."""

import hashlib
import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, parse_json

from crm_lake.functions.json_values import json_type
from crm_lake.functions.numbers import as_money, as_number
from crm_lake.functions.text import batch_id, tenant_folder
from crm_lake.functions.times import (
    iso_text,
    timestamp_literal,
    timestamp_at,
    utc_month,
)
from tests.support import BASE_TIME, make_batch_id, frame, rows

TIMESTAMP_CASES = [
    (1767225600000, "2026-01-01T00:00:00.000+00:00"),
    ("1767225600000", "2026-01-01T00:00:00.000+00:00"),
    (1767225600000.75, "2026-01-01T00:00:00.000+00:00"),
    ("2026", "1970-01-01T00:00:02.026+00:00"),
    (0, "1970-01-01T00:00:00.000+00:00"),
    (-5, "1969-12-31T23:59:59.995+00:00"),
    ("2026-01-01", "2026-01-01T00:00:00.000+00:00"),
    ("2026-01-01T05:30:00+05:30", "2026-01-01T00:00:00.000+00:00"),
    ("2025-12-31T20:15:00.5-03:45", "2026-01-01T00:00:00.500+00:00"),
    ("2026-01-01T23:00:00+23:00", "2026-01-01T00:00:00.000+00:00"),
    ("2026-01-01T00:00:00.123999Z", "2026-01-01T00:00:00.123+00:00"),
    ("1969-12-31T23:59:59.9999Z", "1969-12-31T23:59:59.999+00:00"),
    # This hour does not exist in the session time zone (DST gap).
    ("2025-03-09 02:30:00", "2025-03-09T02:30:00.000+00:00"),
    ("0001-01-01T00:00:00Z", "0001-01-01T00:00:00.000+00:00"),
    ("9999-12-31T23:59:59.999Z", "9999-12-31T23:59:59.999+00:00"),
]
INVALID_TIMESTAMPS = [
    *(
        "",
        "soon",
        "2026-01",
        "-5",
        "1.5",
        "20260101T000000Z",
        " 2026-01-01",
        "2026-01-01\n",
        "2026-01-01Z",
    ),
    *(
        "2025-02-30T10:00:00Z",
        "2026-01-01T24:00:00",
        "2026-01-01T00:00",
        "2026-01-01T00:00:00.",
    ),
    *(
        "0000-01-01",
        "0001-01-01T00:00:00+01:00",
        "9" * 20,
        253402300800000,
        1e300,
        True,
        [0],
        {"a": 1},
        None,
    ),
]
NUMBER_CASES = {
    "125.50": 125.5,
    "1e3": 1000.0,
    ".5": 0.5,
    "7.": 7.0,
    "+2": 2.0,
    "-0.25": -0.25,
}
INVALID_NUMBERS = [
    "",
    "n/a",
    "1d",
    " 5",
    "5\n",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "1_000",
    "٥",
    ".",
    None,
]
MONEY_CASES = {
    "33.335": Decimal("33.34"),
    "-0.005": Decimal("-0.01"),
    "1.005": Decimal("1.01"),
    "0.0049": Decimal("0.00"),
    "1e-999999999": Decimal("0.00"),
    "1.5e2": Decimal("150.00"),
    "99999999999999.99": Decimal("99999999999999.99"),
    "1e15": None,
}


def apply_to_texts(spark, column_fn, texts: list) -> list:
    """Apply a column function to each string and return the results in input order."""
    indexed_df = frame(spark, "place int, text string", list(enumerate(texts)))
    return [
        value for _, value in rows(indexed_df.select("place", column_fn(col("text"))))
    ]


def parse_timestamps(spark, values: list) -> list:
    texts = [json.dumps(value) for value in values]
    return apply_to_texts(
        spark, lambda text: iso_text(timestamp_at(parse_json(text), "$")), texts
    )


def test_supported_timestamp_formats_parse_to_utc_milliseconds(spark):
    values, expected = zip(*TIMESTAMP_CASES)
    assert parse_timestamps(spark, values) == list(expected)


def test_invalid_timestamps_parse_to_null(spark):
    assert parse_timestamps(spark, INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )


def test_month_is_computed_in_utc(spark):
    assert rows(spark.range(1).select(utc_month(lit(BASE_TIME)))) == [("2026-01",)]


@pytest.mark.parametrize(
    "value", ["2026-01-01", "2026-01-01T01:00:00+01:00", datetime(2026, 1, 1)]
)
def test_timestamp_literal_defaults_to_utc(spark, value):
    assert rows(spark.range(1).select(timestamp_literal(value))) == [
        (datetime(2026, 1, 1, tzinfo=timezone.utc),)
    ]


def test_as_number_accepts_only_finite_decimal_strings(spark):
    expected = [*NUMBER_CASES.values(), *[None] * len(INVALID_NUMBERS)]
    assert (
        apply_to_texts(spark, as_number, [*NUMBER_CASES, *INVALID_NUMBERS]) == expected
    )


def test_as_money_rounds_as_decimal_not_double(spark):
    assert apply_to_texts(spark, as_money, [*MONEY_CASES, *INVALID_NUMBERS]) == [
        *MONEY_CASES.values(),
        *[None] * len(INVALID_NUMBERS),
    ]


def test_json_types(spark):
    texts = ['"5"', "5", "5.5", "5e300", "true", "[]", "{}", "null"]
    expected = [
        "string",
        "number",
        "number",
        "number",
        "boolean",
        "array",
        "object",
        None,
    ]
    assert (
        apply_to_texts(spark, lambda text: json_type(parse_json(text)), texts)
        == expected
    )


def test_batch_ids_and_tenant_folders_are_stable_hashes(spark):
    pages_df = frame(
        spark,
        "tenant_id string, scan_id string, resource string, page_no long",
        [("é/1", "r", "deals", 12)],
    )
    expected = (
        make_batch_id(12, "deals", "r", "é/1"),
        hashlib.sha256("é/1".encode()).hexdigest(),
    )
    assert rows(
        pages_df.select(batch_id().alias("batch"), tenant_folder().alias("folder"))
    ) == [expected]
