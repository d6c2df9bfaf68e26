"""Column expressions for parsing CSV fields. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    signum,
    split,
    when,
)

from ledgerlens.model import AMOUNT_TYPE

# Possessive quantifiers keep matching linear-time and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
_TIME_PATTERN = r"\A\s*+(?!0000)(\d{4})/(\d\d?)/(\d\d?)\s++(\d\d?):(\d\d?)\s*+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"

_AMOUNT_LIMIT = 1e18


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line, preserving quotes. Text after the first `num_fields` may stay unsplit."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(
        split(line, ",", num_fields + 1)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def parse_time(text: Column) -> Column:
    """Parse a valid `year/month/day hour:minute` timestamp, with or without padding."""
    iso_text = regexp_replace(text, _TIME_PATTERN, "$1-$2-$3 $4:$5:00")
    return when(text.rlike(_TIME_PATTERN), iso_text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number to the nearest double, rejecting `nan`, `inf` and type suffixes."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """Parse an integer of any length as a boolean, where nonzero is true."""
    return when(text.rlike(_INTEGER_PATTERN), text.rlike("[1-9]"))


def is_valid_amount(number: Column) -> Column:
    """Check whether a parsed number fits the amount type. Never returns null."""
    return number.isNotNull() & (F.abs(number) < _AMOUNT_LIMIT)


def to_amount(number: Column) -> Column:
    """Round a double's exact binary value to the nearest cent, using half-even rounding.

    For example, 2.675 is stored as 2.67499... and rounds to 2.67. Spark's `bround` uses the
    double's shortest decimal representation and would return 2.68. Multiplying by 100 would also
    lose precision, so the fraction is split into high and low parts whose products are exact.
    """
    magnitude = when(is_valid_amount(number), F.abs(number))
    integer_part = floor(magnitude)
    fraction = magnitude - integer_part
    fraction_high = floor(fraction * 2.0**30) / 2.0**30
    cents = floor(fraction_high * 100)
    midpoint_diff = (fraction_high * 100 - cents - 0.5) + (
        fraction - fraction_high
    ) * 100
    carry = when(midpoint_diff == 0, cents % 2).otherwise(
        (midpoint_diff > 0).cast("bigint")
    )
    sign = signum(number).cast("bigint")
    rounded_fraction = (sign * (cents + carry)).cast("decimal(3,0)") * expr("0.01")
    return ((sign * integer_part).cast("decimal(18,0)") + rounded_fraction).cast(
        AMOUNT_TYPE
    )
