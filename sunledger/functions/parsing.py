"""Strict parsers for CSV text. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    trim,
    when,
)

# Spark's casts also accept "NaN", "1d", hexadecimal floats, date-only strings and zone offsets,
# so values are validated against these patterns before casting.
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
LOGGER_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?\z"
CATALOG_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Matches a comma and the next field. Captures the quoted part (unterminated in a truncated line) and the remainder.
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'

# Loggers append the channel number to the sensor name, e.g. ac_power__315.
_CHANNEL_SUFFIX_PATTERN = r"__\d+\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    return _cast_if_matches(text, INTEGER_PATTERN, "long")


def parse_number(text: Column) -> Column:
    """Parse a decimal number, returning null if it is malformed or not finite."""
    return nullif(
        nullif(_cast_if_matches(text, DECIMAL_PATTERN, "double"), lit(float("inf"))),
        lit(float("-inf")),
    )


def parse_timestamp(text: Column, pattern: str = LOGGER_TIMESTAMP_PATTERN) -> Column:
    """Parse a TIMESTAMP_NTZ, returning null if the text does not match ``pattern`` or is not a valid timestamp."""
    return _cast_if_matches(text, pattern, "timestamp_ntz")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array.

    A line never contains a newline, so newline is safe to use as a temporary delimiter for lines with quotes.
    """
    unquoted = regexp_replace(concat(lit(","), line), _CSV_FIELD_PATTERN, "\n$1$2")
    newline_delimited = replace(substr(unquoted, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(newline_delimited, "\n")).otherwise(
        split(line, ",")
    )


def sensor_name(column_name: Column) -> Column:
    """Strip the channel suffix, which varies between systems, from a header name."""
    return regexp_replace(column_name, _CHANNEL_SUFFIX_PATTERN, "")


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project ``columns`` behind a predicate pushdown barrier so downstream filters do not re-evaluate the parsing."""
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )
