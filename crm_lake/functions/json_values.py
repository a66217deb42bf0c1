"""Lenient accessors for parsed JSON (variant columns): a type mismatch returns null instead of raising.

Spark's JSON readers parse fractions, exponents and very long integers as doubles, which is lossy.
`shield_numbers` escapes only those numbers as sentinel-delimited strings before parsing, and the accessors
here unescape them, preserving every digit of the source.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    from_json,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from crm_lake.schemas import TEXTS

# Sentinels: two Unicode noncharacters, which are reserved for internal use.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_PRECISION_SENSITIVE_NUMBER = rf"(?=-?(?:\d++[.eE]|\d{{39}})){_NUMBER}(?=\s*+[,}}\]])"
# Ids, cursors and timestamps are parsed according to their JSON type, so they are not escaped.
_TYPED_KEYS = "id|after|offset|updatedAt|hs_lastmodifieddate|lastmodifieddate|lastUpdated|timestamp"
_SAFE_TOKEN = rf'"(?:{_TYPED_KEYS})"\s*+:\s*+{_NUMBER}|"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d{{1,38}}+(?![\d.eE])'

# (pattern, replacement) pairs. Each match starts where the last one ended, so none starts inside a string.
ESCAPE_NUMBERS = (
    rf"\G((?:{_SAFE_TOKEN})*+)({_PRECISION_SENSITIVE_NUMBER})",
    f'$1"{_OPEN}$2{_CLOSE}"',
)
UNESCAPE_NUMBERS = rf'"?{_OPEN}([-+.\deE]++){_CLOSE}"?', "$1"


def shield_numbers(json_text: Column) -> Column:
    """Escape precision-sensitive numbers as sentinel-delimited strings. A cheap pre-check skips JSON with none."""
    may_need_escaping = json_text.rlike(rf"[:,\[]\s*+{_PRECISION_SENSITIVE_NUMBER}")
    return when(
        may_need_escaping, regexp_replace(json_text, *ESCAPE_NUMBERS)
    ).otherwise(json_text)


def unshielded(text: Column) -> Column:
    """Restore escaped numbers in text or JSON to their original representation."""
    return when(
        text.contains(_OPEN), regexp_replace(text, *UNESCAPE_NUMBERS)
    ).otherwise(text)


def value_at(variant: Column | str, path: Column | str) -> Column:
    """Return the JSON value at `path`, or SQL null if it is missing. JSON null counts as a value."""
    return try_variant_get(variant, path, "variant")


def typed_text_at(variant: Column | str, path: str) -> Column:
    """Like `text_at`, but for ids, cursors, timestamps and flags, which are never escaped."""
    return try_variant_get(variant, path, "string")


def text_at(variant: Column | str, path: str) -> Column:
    """Return the string at `path`, or the JSON text of any other type; null if missing or JSON null."""
    return regexp_replace(typed_text_at(variant, path), *UNESCAPE_NUMBERS)


def boolean_at(variant: Column | str, path: str) -> Column:
    """Return whether the value at `path` is true."""
    return typed_text_at(variant, path).eqNullSafe("true")


def array_at(variant: Column | str, path: str) -> Column:
    """Return the array at `path`, or null if there is no array."""
    return try_variant_get(variant, path, "array<variant>")


def text_array_at(variant: Column | str, path: str) -> Column:
    """Return the non-null elements of the array at `path` as strings; empty if there is no array."""
    return transform(
        drop_null_elements(try_variant_get(variant, path, "array<string>")), unshielded
    )


def element_ids_at(variant: Column | str, path: str) -> Column:
    """Return the `id` of each element of the array at `path`, with null for missing ids."""
    return try_variant_get(variant, path, "array<struct<id:string>>")["id"]


def drop_null_elements(strings: Column) -> Column:
    """Remove nulls from a string array. A null array becomes empty."""
    return or_empty_array(array_compact(strings))


def or_empty_array(strings: Column) -> Column:
    """Coalesce a null string array to an empty array."""
    return coalesce(strings, array().cast(TEXTS))


def is_object(variant: Column | str, path: str) -> Column:
    """Return whether there is a JSON object at `path`."""
    return try_variant_get(variant, path, "struct<>").isNotNull()


def is_string(variant: Column) -> Column:
    """Return whether the value is a JSON string, as opposed to a number with the same text."""
    return schema_of_variant(variant) == "STRING"


def json_type(variant: Column | str) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'array' or 'object'; null for JSON null."""
    # Keyed by the first three letters of the Spark type name.
    type_names = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix = create_map(
        *(lit(text) for pair in type_names.items() for text in pair)
    )
    return type_by_prefix[substring(schema_of_variant(variant), 1, 3)]


def parse_json_map(json_text: str) -> Column:
    """Parse a JSON column into a string map of its top-level fields; null if it is not an object."""
    parsed = from_json(shield_numbers(col(json_text)), "map<string,string>")
    return transform_values(parsed, lambda _, text: unshielded(text))
