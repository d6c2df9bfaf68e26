"""Match payments to the receipts that funded them, first in, first out (FIFO).

For each account and currency, receipts map to consecutive intervals of the cumulative amount
received, and so do the funded parts of payments. A receipt funds a payment by the overlap of their
intervals. Running sums compute the intervals and one more pass pairs them, which avoids replaying
the ledger row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, log2, struct, when

from ledgerlens.functions.clock import MINUTE, bucket_index
from ledgerlens.model import AMOUNT_TYPE
from ledgerlens.operators.flows import get_movements, explode_legs
from ledgerlens.plans.frames import union_all
from ledgerlens.plans.running import Order, ledger_order, bind_heavy_groups
from ledgerlens.plans.scratch import materialize
from ledgerlens.plans.skew import find_heavy_groups

_BALANCE_KEY = ("account_id", "currency")
_SLICES_PER_DOUBLING = 1 << 14


def match_payments_to_receipts(transfers: DataFrame) -> DataFrame:
    """Return one row per matched payment and receipt, plus one for any unfunded remainder.

    Only timestamped transfers of positive amounts between two accounts are included, and each
    currency is matched separately. Later receipts never cover an earlier unfunded amount.
    """
    is_sent = col("is_sent")
    amount = col("amount")
    start = col("start")
    entries = explode_legs(get_movements(transfers)).filter(
        (amount > 0) & col("currency").isNotNull()
    )
    entries = entries.select(
        *_BALANCE_KEY, "tick", "transaction_id", "is_sent", "amount", "pattern_id"
    )
    accumulate = bind_heavy_groups(find_heavy_groups(entries, _BALANCE_KEY))

    signed_amount = when(is_sent, -amount).otherwise(amount)
    inflow = when(is_sent, 0).otherwise(amount)
    window_args = _BALANCE_KEY, ledger_order()
    entries = accumulate(
        entries, *window_args, net=(F.sum, signed_amount), received=(F.sum, inflow)
    )
    net_before = col("net") - signed_amount
    entries = accumulate(entries, *window_args, lowest_before=(F.min, net_before))
    balance_before = net_before - col("lowest_before")
    intervals = materialize(
        entries.withColumns(
            {
                "start": col("received")
                - when(is_sent, balance_before).otherwise(amount),
                "length": when(is_sent, least(amount, balance_before)).otherwise(
                    amount
                ),
            }
        ).drop("net", "received", "lowest_before")
    )

    end = (start + col("length")).alias("end")
    interval = struct(end, "transaction_id", "tick", "pattern_id")
    interval_order = Order(
        [start, is_sent], floor(log2(start + 1) * _SLICES_PER_DOUBLING)
    )
    paired = accumulate(
        intervals.filter("length > 0"),
        _BALANCE_KEY,
        interval_order,
        payment=(F.max, when(is_sent, interval)),
        receipt=(F.max, when(~is_sent, interval)),
    )
    funded = paired.filter(col("payment.end") > start).select(
        col("payment.transaction_id").alias("out_transaction_id"),
        col("receipt.transaction_id").alias("in_transaction_id"),
        *_BALANCE_KEY,
        (least("payment.end", "receipt.end") - start).cast(AMOUNT_TYPE).alias("amount"),
        bucket_index(col("payment.tick") - col("receipt.tick"), MINUTE).alias(
            "minutes_held"
        ),
        col("receipt.pattern_id").alias("in_pattern_id"),
    )
    unfunded = intervals.filter("length < amount").select(
        col("transaction_id").alias("out_transaction_id"),
        *_BALANCE_KEY,
        (amount - col("length")).cast(AMOUNT_TYPE).alias("amount"),
    )
    return union_all([funded, unfunded])
