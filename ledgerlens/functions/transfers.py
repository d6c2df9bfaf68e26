"""Transfer-level column expressions shared by all views, reports and detectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from ledgerlens.functions.labels import is_illicit
from ledgerlens.model import TOTAL_TYPE


def is_between_accounts() -> Column:
    """Return true when the source and destination accounts are non-null and differ."""
    return col("source_account") != col("dest_account")


def is_cross_currency() -> Column:
    """Return true when the sent and received currencies are non-null and differ."""
    return col("currency_sent") != col("currency_received")


def cross_currency_flag() -> Column:
    """Return `is_cross_currency` as 1 or 0, never null."""
    return when(is_cross_currency(), 1).otherwise(0)


def type_of_transaction() -> Column:
    """Return 'Deposit' for a self-transfer and 'Transfer' otherwise."""
    return when(~is_between_accounts(), "Deposit").otherwise("Transfer")


def transaction_status() -> Column:
    """Return the sender-facing status, which ignores the label to avoid tipping off a suspect."""
    is_booked = col("txn_time").isNotNull() & col("amount_received").isNotNull()
    return when(is_booked, "Completed").otherwise("Pending")


def legal_status() -> Column:
    """Return the auditor-facing status."""
    return when(is_illicit(), "ILLICIT").otherwise("LEGAL")


def fees() -> Column:
    """Return sent minus received. No FX conversion is applied, so across currencies it is not a true fee."""
    return (col("amount_sent") - col("amount_received")).cast(TOTAL_TYPE)


def exchange_rate() -> Column:
    """Return the units received per unit sent, or null when the amount sent is zero."""
    received = col("amount_received")
    sent = col("amount_sent")
    return try_divide(received.cast("double"), sent.cast("double"))


def is_within_hours(start_hour: int, end_hour: int) -> Column:
    """Check whether the transfer's hour is in `[start_hour, end_hour)`, which may span midnight."""
    hour = F.hour("txn_time")
    if start_hour <= end_hour:
        return (hour >= start_hour) & (hour < end_hour)
    return (hour >= start_hour) | (hour < end_hour)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 when there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
