"""Transfer filters written to allow partition pruning and data skipping on a stored ledger."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, desc, expr, lit, unix_date

from ledgerlens.model import AMOUNT_TYPE


def _day_column(transfers: DataFrame) -> Column:
    """Return the transfer date, using the `txn_date` partition column when it is present."""
    return (
        col("txn_date")
        if "txn_date" in transfers.columns
        else col("txn_time").cast("date")
    )


def filter_last_days(transfers: DataFrame, num_days: int) -> DataFrame:
    """Return transfers from the latest `num_days` dates that have data."""
    days = transfers.select(_day_column(transfers).alias("day")).dropna().distinct()
    latest_days = [row.day for row in days.orderBy(desc("day")).take(num_days)]
    return transfers.filter(_day_column(transfers).isin(latest_days))


def filter_between_days(
    transfers: DataFrame, start: date | Column, end: date | Column
) -> DataFrame:
    """Return transfers dated from `start` to `end`, inclusive."""
    return transfers.filter(_day_column(transfers).between(start, end))


def filter_before_day(transfers: DataFrame, day: date) -> DataFrame:
    """Return transfers dated before `day`."""
    return transfers.filter(_day_column(transfers) < day)


def filter_since_day(transfers: DataFrame, day: date | Column) -> DataFrame:
    """Return transfers dated on or after `day`."""
    return transfers.filter(_day_column(transfers) >= day)


def filter_near_days(
    transfers: DataFrame, reference_df: DataFrame, margin_days: int = 0
) -> DataFrame:
    """Return transfers dated within `margin_days` of any date in `reference_df`.

    Distinct dates have low cardinality, so they are collected into a literal filter. A stored
    ledger then reads only those partitions, even when an outlier timestamp is years from the rest.
    """
    reference_days = reference_df.agg(
        collect_set(unix_date(_day_column(reference_df)))
    ).first()[0]
    epoch_days = {
        day + offset
        for day in reference_days
        for offset in range(-margin_days, margin_days + 1)
    }
    dates = [expr(f"date_from_unix_date({day})") for day in sorted(epoch_days)]
    return transfers.filter(_day_column(transfers).isin(dates))


def filter_by_sender(transfers: DataFrame, account_id: str) -> DataFrame:
    """Return transfers sent by the given account."""
    return transfers.filter(col("source_account") == account_id)


def filter_by_recipient(transfers: DataFrame, account_id: str) -> DataFrame:
    """Return transfers received by the given account."""
    return transfers.filter(col("dest_account") == account_id)


def filter_by_amount(
    transfers: DataFrame, at_least: Decimal | int, below: Decimal | int
) -> DataFrame:
    """Return transfers whose sent amount is in the half-open range [`at_least`, `below`)."""
    lower_bound, upper_bound = (
        lit(bound).cast(AMOUNT_TYPE) for bound in (at_least, below)
    )
    return transfers.filter(
        (col("amount_sent") >= lower_bound) & (col("amount_sent") < upper_bound)
    )
