"""Parse the provider's timestamp formats and extract UTC date parts.

Nothing here depends on the session's time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    substring,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from crm_lake.functions.json_values import is_string, text_at, value_at

DAY_MS = 86_400_000
# The first millisecond of year 1 and the last of year 9999.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
# Group 1 captures the local date and time, truncated to milliseconds.
_ISO_PATTERN = (
    rf"^({_DATE}(?:\z|[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,3}}|(?!\d))))"
    rf"\d*+(?:Z|[+-]{_HOUR_MINUTE})?\z"
)
_TIMESTAMP_TEMPLATE = "0000-00-00T00:00:00.000Z"


def _parse_iso_millis(text: Column) -> Column:
    local_time = overlay(
        lit(_TIMESTAMP_TEMPLATE), regexp_extract(text, _ISO_PATTERN, 1), 1
    )
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset = when(sign == "+", minutes).when(
        (sign == "-") & (length(text) > 10), -minutes
    )
    return unix_millis(local_time.try_cast("timestamp")) - offset.otherwise(0) * 60_000


def _parse_millis(text: Column) -> Column:
    return when(text.rlike(r"^\d++\z"), text.try_cast("long")).otherwise(
        _parse_iso_millis(text)
    )


def _millis_to_timestamp(millis: Column) -> Column:
    return when(millis.between(FIRST_MS, LAST_MS), timestamp_millis(millis))


def parse_timestamp(text: Column) -> Column:
    """Parse epoch milliseconds (digits only) or an ISO 8601 string, truncating to milliseconds; null if invalid."""
    return _millis_to_timestamp(_parse_millis(text))


def parse_json_timestamp(text: Column, variant: Column) -> Column:
    """Like `parse_timestamp` for the text of a JSON `variant`, but also accept signed and fractional numbers.

    The variant is only inspected in the rare case that its text fails to parse.
    """
    numeric_millis = when(~is_string(variant), floor(text.try_cast("double")))
    return _millis_to_timestamp(coalesce(_parse_millis(text), numeric_millis))


def timestamp_at(variant: Column | str, path: str) -> Column:
    """Return the timestamp at `path` in parsed JSON; null if missing or invalid."""
    return parse_json_timestamp(text_at(variant, path), value_at(variant, path))


def timestamp_literal(value: datetime | str) -> Column:
    """Convert a job's timestamp parameter to a literal, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc))


def truncate_to_millis(time: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return timestamp_millis(unix_millis(time))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional days of 86,400 seconds."""
    return (unix_micros(end) - unix_micros(start)) / (DAY_MS * 1000)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_millis(time) / DAY_MS).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return substring(utc_date(time).cast("string"), 1, 7)


def iso_text(time: Column | str) -> Column:
    """The time written like 2026-01-01T00:00:00.000+00:00, which sorts in time order."""
    millis_of_day = pmod(unix_millis(time), lit(DAY_MS))

    def format_part(unit_ms: int, modulus: int, width: int = 2) -> Column:
        return lpad(
            (floor(millis_of_day / unit_ms) % modulus).cast("string"), width, "0"
        )

    time_text = concat_ws(
        ":", format_part(3_600_000, 24), format_part(60_000, 60), format_part(1_000, 60)
    )
    date_text = utc_date(time).cast("string")
    return concat(
        date_text,
        lit("T"),
        time_text,
        lit("."),
        format_part(1, 1_000, 3),
        lit("+00:00"),
    )
