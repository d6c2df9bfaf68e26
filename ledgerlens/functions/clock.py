"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Timestamps are represented as *ticks*: microseconds since the start of year 0, one year before the
earliest timestamp a ledger supports. Ticks are never negative, so integer division yields
fixed-width time buckets, and daily buckets start at midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    trunc,
)

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Bucket width as a multiple of the time span. Rows whose span crosses a bucket boundary are
# replicated into the next bucket, so wide buckets keep replication low.
SPANS_PER_WIDE_BUCKET = 8

_MAX_TIMESTAMP_MICROS = 10_000 * 366 * DAY
_EPOCH = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def hours_to_micros(hours: float) -> int:
    """Convert a positive number of hours to microseconds."""
    if hours <= 0:
        raise ValueError(f"a time span must be positive, not {hours} hours")
    return int(hours * HOUR)


def to_micros(time_col: str) -> Column:
    """Convert the named timestamp column to microseconds since year 0."""
    return expr(f"(`{time_col}` - {_EPOCH}) div {_ONE_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since year 0 to a TIMESTAMP_NTZ."""
    return expr(_EPOCH) + expr(_ONE_MICROSECOND) * micros


def bucket_index(value: Column | str, width: int) -> Column:
    """Return the bucket index of `value`, using integer division to avoid a cast to double."""
    return call_function("div", value, lit(width))


def explode_buckets(start: Column, end: Column, width: int) -> Column:
    """Generate one row per bucket overlapping the inclusive range from `start` to `end`."""
    return explode(sequence(bucket_index(start, width), bucket_index(end, width)))


def week_start(time_col: str) -> Column:
    """Return the Monday of the timestamp's calendar week."""
    return trunc(col(time_col).cast("date"), "week")


def ledger_order_key() -> Column:
    """Return the sort key for ledger order: timestamp, with transaction ID as the tiebreaker."""
    return struct("tick", "transaction_id")


def reverse_order_key(micros: Column, transaction_id: Column) -> tuple[Column, Column]:
    """Invert a ledger sort key so it sorts in reverse. Applying this twice restores the key."""
    return _MAX_TIMESTAMP_MICROS - micros, bitwise_not(transaction_id)
