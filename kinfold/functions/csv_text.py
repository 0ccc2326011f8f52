"""Column expressions for parsing CSV text with strict type casting.

Spark's CSV reader cannot read a column of whole files, rewrites line breaks inside quotes, and
casts leniently (it accepts ``1f`` as a number), so deliveries are parsed with string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    timestamp_seconds,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, TimestampType

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\n]*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE_LINE = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'

# Missing-value markers and the accepted format for each type.
MISSING = ("", "NA")
INTEGER = r"[+-]?[0-9]+"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
EPOCH_SECONDS = r"[0-9]{1,10}"


def strip_bom(text: Column) -> Column:
    """Strip a leading byte order mark (BOM), which some editors add to files."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_records(content: Column) -> Column:
    """Split file content into non-empty records without LF or CRLF endings, preserving quoted line breaks."""
    records = when(
        content.contains('"'), regexp_extract_all(content, lit(_RECORD), 0)
    ).otherwise(split(content, "\n"))
    return array_remove(transform(records, without_carriage_return), "")


def without_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def ends_in_quotes(line: Column, *, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field."""
    normalized_line = concat(lit('"'), line) if starts_in_quotes else line
    return when(
        line.contains('"'), normalized_line.rlike(_UNCLOSED_QUOTE_LINE)
    ).otherwise(starts_in_quotes)


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def is_missing(field: Column) -> Column:
    """Check whether a field is a missing-value marker."""
    return field.isin(*MISSING)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is missing or malformed. Timestamps are UTC."""
    match data_type:
        case StringType():
            return when(~is_missing(field), field)
        case LongType():
            return _null_unless_matches(field, INTEGER).try_cast(data_type)
        case DoubleType():
            return _null_unless_matches(field, NUMBER).try_cast(data_type)
        case TimestampType():
            return concat(_null_unless_matches(field, TIME), lit("Z")).try_cast(
                data_type
            )
    raise TypeError(f"no CSV spelling for {data_type.simpleString()}")


def parse_epoch_seconds(field: Column) -> Column:
    """Parse Unix epoch seconds (at most ten digits) as a timestamp, returning null for any other input."""
    return timestamp_seconds(
        _null_unless_matches(field, EPOCH_SECONDS).try_cast("bigint")
    )


def parse_doubles(fields: Column) -> Column:
    """Parse an array of fields as doubles. The result is null or contains nulls if any field is non-numeric."""
    return when(
        ~array_join(fields, "").rlike(r"[^0-9eE+.\-]"), fields.try_cast("array<double>")
    )


def _null_unless_matches(field: Column, pattern: str) -> Column:
    return when(field.rlike(rf"\A{pattern}\z"), field)
