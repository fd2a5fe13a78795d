"""Strict parsers for raw tracker data. Malformed input yields null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    size,
    transform,
    when,
)

from stopwise.functions.times import UTC, instant_ms

# A plain cast would also accept 'NaN', '12f' and hexadecimal values.
_DECIMAL_CHARACTERS = r"^[0-9. eE+-]*+\z"

# Report times look like 'Mar 1, 2024 8:05:09 PM'; day and hour may have a leading zero.
_REPORT_TIME_PATTERN = r"^[A-Za-z]{3} \d\d?, (?!0000)\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]\z"
_REPORT_TIME_FORMAT = "MMM d, yyyy h:mm:ss a"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "end_of_line"
_NUMERIC_FIELD_PATTERN = r'"\s*:\s*[-0-9]'
# Captures the text from the end of the previous match up to the next unquoted number, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)


def parse_decimal(text: str) -> Column:
    """Parse a finite decimal number. A sign, an exponent and surrounding spaces are allowed."""
    number = (
        f"try_cast(IF({text} RLIKE r'{_DECIMAL_CHARACTERS}', {text}, NULL) AS double)"
    )
    # The difference is NaN on overflow. Otherwise adding it normalizes -0.0 to 0.0, so equal numbers share a hash.
    return expr(f"nanvl({number} + ({number} - {number}), NULL)")


def parse_report_time_ms(text: str, time_zone: str = UTC) -> Column:
    """Parse a report time in ``time_zone`` to epoch milliseconds, regardless of the session time zone."""
    local_ms = f"unix_millis(try_to_timestamp({text} || 'Z', '{_REPORT_TIME_FORMAT}X'))"
    return expr(
        f"IF({text} RLIKE r'{_REPORT_TIME_PATTERN}', {instant_ms(local_ms, time_zone)}, NULL)"
    )


def parse_json_object(text: str, fields: Sequence[str]) -> Column:
    """Parse exactly one JSON object into a struct of string fields, preserving the original text of numbers."""
    line = col(text)
    # Quote numbers first, since the parser would otherwise normalize 1.50 to 1.5.
    quoted = when(
        line.rlike(_NUMERIC_FIELD_PATTERN),
        regexp_replace(line, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(line)
    # The parser stops after one value, so wrap the line in an array ending in a sentinel to detect trailing content.
    # A line could close the array and inject its own sentinel, but not one containing the line's own hash.
    wrapped = concat(
        lit("["), quoted, lit(f',{{"{_SENTINEL_FIELD}":"'), md5(line), lit('"}]')
    )
    schema = ", ".join(f"{field}: string" for field in (*fields, _SENTINEL_FIELD))

    def extract_object(values: Column) -> Column:
        return when(
            (size(values) == 2) & (get(values, 1)[_SENTINEL_FIELD] == md5(line)),
            get(values, 0),
        )

    return transform(
        array(from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)),
        extract_object,
    )[0]
