"""Parsers for JSON arrays that the app stores as strings, some of which are malformed.

Spark's JSON functions accept single quotes and raw control characters, and ignore content after the first value.
These parsers reject such input. Typical arrays take a fast path of a few byte searches; only unusual strings fall
back to the regexes, which never backtrack and so handle arrays of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, expr, from_json, transform, when

_JSON_WHITESPACE = r" \t\r\n"
_STRICT_QUOTING_PATTERN = r'\A(?:[^"\x27]++|"(?:[^"\\\x00-\x1f]++|\\[^\x27])*+")*+\z'
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_INTEGER_ARRAY_PATTERN = (
    rf"\A[{_JSON_WHITESPACE}]*+\[[-0-9,{_JSON_WHITESPACE}]*+\][{_JSON_WHITESPACE}]*+\z"
)


def _ends_at_first_bracket(column: str) -> str:
    return f"endswith({column}, ']') AND octet_length(replace({column}, ']')) = octet_length({column}) - 1"


def _leading_json_size_sql(column: str) -> str:
    return f"coalesce(json_array_length({column}), array_size(array_distinct(json_object_keys({column}))))"


def json_length(column: str) -> Column:
    """Count the elements of a JSON array or the distinct keys of a JSON object; 0 for null or any other input."""
    has_safe_quoting = rf"""NOT (contains({column}, '\'') OR contains({column}, '"') AND {column} RLIKE r'[\x00-\x1f]')"""
    trimmed = f"btrim({column}, '{_JSON_WHITESPACE}')"
    # A string that still parses without its last character has trailing content.
    no_trailing_content = (
        _leading_json_size_sql(f"left({trimmed}, length({trimmed}) - 1)") + " IS NULL"
    )
    size_sql = f"""
        CASE WHEN {column} = '[]' THEN 0
             WHEN {_ends_at_first_bracket(column)} AND {has_safe_quoting} THEN json_array_length({column})
             WHEN {column} RLIKE r'{_STRICT_QUOTING_PATTERN}' AND {no_trailing_content} THEN {_leading_json_size_sql(column)}
        END"""
    return expr(f"bigint(coalesce({size_sql}, 0))")


def parse_id_array(column: str) -> Column:
    """Parse a JSON array of 64-bit integers, preserving duplicates; null for any other input."""
    can_parse = f"{_ends_at_first_bracket(column)} AND NOT contains({column}, 'null') OR {column} RLIKE r'{_INTEGER_ARRAY_PATTERN}'"
    return expr(f"CASE WHEN {can_parse} THEN from_json({column}, 'array<bigint>') END")


def parse_date_array(column: str) -> Column:
    """Parse the valid ``yyyy-MM-dd`` date strings in a non-empty JSON array; null for any other input."""
    days = transform(
        from_json(column, "array<string>"),
        lambda day: when(day.rlike(_DATE_PATTERN), day.try_cast("date")),
    )
    return when(json_length(column) > 0, array_compact(days))
