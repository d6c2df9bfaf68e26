"""Compute the share of each account's funds that originates from illicit transfers, pro rata.

The model:

* An illicit transfer delivers fully tainted funds.
* Funds in an account mix evenly, so any other payment carries the same tainted share as the
  balance it is drawn from at that time.
* Opening balances are unknown. Anything an account pays beyond its observed receipts is assumed
  to come from outside the ledger and is clean.
* Currencies with an exchange rate in the ledger share one balance, valued in the base currency.
  Every other currency has a separate balance.

Balances don't depend on taint, so they are computed once. Taint is linear, so it is then propagated
one hop per iteration. It resets when a balance reaches zero, so each iteration processes only the
*pools* reached by the previous hop, where a pool is the entries between two consecutive zero
balances. Payments stay in their partitions, only tainted receipts are shuffled, and a running sum
computes the mixing within each pool.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from ledgerlens.functions.clock import reverse_order_key
from ledgerlens.functions.labels import is_illicit
from ledgerlens.operators.exchange import BASE_CURRENCY, conversion_rates
from ledgerlens.operators.flows import get_movements, explode_legs
from ledgerlens.plans.frames import make_struct, union_all
from ledgerlens.plans.running import (
    ledger_order,
    with_running_aggregates,
    bind_heavy_groups,
    running_unsplit,
)
from ledgerlens.plans.scratch import (
    CompressedScratchTable,
    materialize,
    read_scratch_tables,
)
from ledgerlens.plans.sizing import repartition_by_input_size, estimate_cache_partitions
from ledgerlens.plans.skew import find_heavy_groups, skew_aware_join, repeated_lookup

_BALANCE_KEY = ("account_id", "currency")
_ORDER_COLUMNS = ("tick", "transaction_id")
_RECEIPT_COLUMNS = (*_BALANCE_KEY, "pool", "decay", "remains")
_TIMELINE_COLUMNS = (*_ORDER_COLUMNS, "decay", "taint", "portion", "receipt")

# Decay is split into bands so that its exponential doesn't overflow a double. Funds received two
# bands earlier have decayed to less than e**-200 of their original amount.
_DECAY_BAND_WIDTH = 200.0

# Taint carried by a single payment is dropped if it is below a millionth of a cent.
_MIN_TAINT_CENTS = 1e-6

# Upper bound on the relative floating-point error of adding and then subtracting an amount.
_ROUNDING_TOLERANCE = 1e-12


def compute_tainted_balances(
    transfers: DataFrame, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return total receipts, closing balance and the tainted part of each, per account and currency.

    Only timestamped transfers of positive amounts between two accounts are included. Taint is
    propagated until convergence, so the results match a sequential replay of the ledger.
    """
    entries = CompressedScratchTable(_entries(transfers, base_currency)).rows
    receipts = entries.filter(~col("is_sent"))
    receipt = struct(*_RECEIPT_COLUMNS, "cents").alias("receipt")
    non_illicit_receipts = receipts.filter(~col("is_illicit")).select(
        "transaction_id", receipt
    )
    payments = CompressedScratchTable(
        entries.filter(col("portion").isNotNull())
        .select("pool", *_ORDER_COLUMNS, "decay", "portion")
        .join(non_illicit_receipts, "transaction_id")
    ).rows

    seeds = receipts.filter("is_illicit").select(
        *_RECEIPT_COLUMNS, *_ORDER_COLUMNS, col("cents").alias("taint")
    )
    hops = [CompressedScratchTable(seeds)]
    with _taint_propagator(entries, payments) as propagate:
        while hops[-1].count:
            hops.append(CompressedScratchTable(propagate(hops[-1].rows)))

    def cents_to_amount(cents: Column) -> Column:
        return coalesce(cents / 100, lit(0.0))

    def capped_ratio(numerator: str, denominator: str) -> Column:
        return least(coalesce(try_divide(numerator, denominator), lit(0.0)), lit(1.0))

    return (
        union_all([entries, read_scratch_tables(hops)])
        .groupBy(*_BALANCE_KEY)
        .agg(
            cents_to_amount(F.sum(when(~col("is_sent"), col("cents")))).alias(
                "received"
            ),
            cents_to_amount(F.sum("taint")).alias("tainted_received"),
            cents_to_amount(F.max("closing_balance")).alias("balance"),
            cents_to_amount(F.sum(col("taint") * col("remains"))).alias(
                "tainted_balance"
            ),
        )
        .withColumn("tainted_share", capped_ratio("tainted_balance", "balance"))
        .withColumn(
            "tainted_received_share", capped_ratio("tainted_received", "received")
        )
    )


def _entries(transfers: DataFrame, base_currency: str) -> DataFrame:
    """Return receipts and payments in whole `cents`, with the balance state at each entry."""
    is_valid = (col("amount") > 0) & col("currency").isNotNull()
    rates = materialize(conversion_rates(transfers, base_currency))
    converted_amount = col("amount").cast("double") * coalesce("rate", lit(1.0))
    entries = skew_aware_join(
        explode_legs(get_movements(transfers)).filter(is_valid),
        rates,
        ["currency"],
        "left",
    ).select(
        "account_id",
        when(col("rate").isNull(), col("currency"))
        .otherwise(base_currency)
        .alias("currency"),
        *_ORDER_COLUMNS,
        "is_sent",
        is_illicit().alias("is_illicit"),
        greatest(rint(converted_amount * 100), lit(1.0)).alias("cents"),
    )

    def accumulate_heavy(df: DataFrame, *args, **aggregates) -> DataFrame:
        return with_running_aggregates(materialize(df), *args, **aggregates)

    # Non-skewed balance keys need only one shuffle for all the running aggregates.
    heavy_groups = find_heavy_groups(entries, _BALANCE_KEY)
    regular_entries = repartition_by_input_size(
        entries.filter(~heavy_groups.test) if heavy_groups else entries, _BALANCE_KEY
    )
    states = _with_balance_state(regular_entries, running_unsplit)
    return (
        states.union(
            _with_balance_state(entries.filter(heavy_groups.test), accumulate_heavy)
        )
        if heavy_groups
        else states
    )


def _with_balance_state(
    entries: DataFrame, accumulate: Callable[..., DataFrame]
) -> DataFrame:
    """Add the balance state just before each entry.

    `accumulate` is a variant of `with_running_aggregates`.

    An `era` ends when the balance reaches zero. Within an era, existing funds shrink by the factor
    `exp(-d)` as `decay` increases by `d`. `portion` is the fraction of the balance withdrawn per
    cent of a payment, and `remains` is the fraction of a receipt left in the closing balance.

    `pool` is the id of the era's last non-illicit payment, and null for entries after it. Only
    non-illicit payments from a possibly positive balance have a `portion`. Other payments are
    dropped, unless they are the last entry for their account and currency.
    """
    is_sent = col("is_sent")
    cents = col("cents")
    balance = col("balance")
    signed_cents = when(is_sent, -cents).otherwise(cents)
    era_increment = (is_sent & (balance == 0)).cast("bigint")
    decay_increment = when(is_sent & (balance > 0), log1p(cents / balance)).otherwise(
        0.0
    )
    state = struct(*_ORDER_COLUMNS, "era", "decay", "balance")
    order = ledger_order()

    entries = accumulate(entries, _BALANCE_KEY, order, net=(F.sum, signed_cents))
    entries = accumulate(
        entries, _BALANCE_KEY, order, overdraft=(F.min, least("net", lit(0.0)))
    )
    entries = entries.withColumn("balance", col("net") - col("overdraft"))
    entries = accumulate(
        entries,
        _BALANCE_KEY,
        order,
        era=(F.sum, era_increment),
        decay=(F.sum, decay_increment),
        overdraft_at_receipt=(F.min, when(~is_sent, col("overdraft"))),
    )
    entry_era = col("era") - era_increment
    is_clean_payment = is_sent & ~col("is_illicit")
    descending_key = struct(*reverse_order_key(*map(col, _ORDER_COLUMNS)))
    pool_candidate = when(
        is_clean_payment,
        make_struct(era=entry_era, place=descending_key, id="transaction_id"),
    )
    entries = accumulate(
        entries,
        _BALANCE_KEY,
        order.reversed(),
        closing=(F.max, state),
        outlet=(F.min, pool_candidate),
    )

    net = col("net")
    may_have_balance = net + cents + _ROUNDING_TOLERANCE * (F.abs(net) + cents) >= col(
        "overdraft_at_receipt"
    )
    can_carry_taint = is_clean_payment & may_have_balance
    is_last = col("transaction_id").eqNullSafe(col("closing.transaction_id"))
    remaining_fraction = exp(col("decay") - col("closing.decay"))
    return entries.filter(~is_sent | can_carry_taint | is_last).select(
        *_BALANCE_KEY,
        *_ORDER_COLUMNS,
        is_sent,
        "is_illicit",
        when(~is_sent, cents).alias("cents"),
        when(entry_era == col("outlet.era"), col("outlet.id")).alias("pool"),
        (col("decay") - decay_increment).alias("decay"),
        when(can_carry_taint, 1 / (balance + cents)).alias("portion"),
        when(~is_sent & (entry_era == col("closing.era")), remaining_fraction)
        .otherwise(0.0)
        .alias("remains"),
        col("closing.balance").alias("closing_balance"),
    )


@contextmanager
def _taint_propagator(
    entries: DataFrame, payments: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that propagates tainted receipts by one hop.

    Each non-skewed pool's payments are cached as a single row, and its receipts are shuffled to
    that partition. Only the payments of heavy (skewed) pools are reshuffled, split into slices.
    """
    heavy_pools = find_heavy_groups(entries.dropna(subset="pool"), ["pool"])
    is_regular_pool = col("pool").isNotNull() & (
        ~heavy_pools.test if heavy_pools else lit(True)
    )
    column_types = {**dict(payments.dtypes), "taint": "double"}

    def collect_by_pool(df: DataFrame, output_col: str) -> DataFrame:
        missing_cols = {
            c: lit(None).cast(column_types[c])
            for c in _TIMELINE_COLUMNS
            if c not in df.columns
        }
        partitioned = df.filter(is_regular_pool).repartition(
            estimate_cache_partitions(payments), "pool"
        )
        collected = collect_list(struct(*_TIMELINE_COLUMNS)).alias(output_col)
        return partitioned.withColumns(missing_cols).groupBy("pool").agg(collected)

    def propagate(tainted_receipts: DataFrame) -> DataFrame:
        joined = payments_by_pool.join(
            collect_by_pool(tainted_receipts, "receipts").hint("merge"), "pool"
        )
        timeline = joined.select("pool", inline(concat("receipts", "payments")))
        next_hop = _propagate_taint(timeline, running_unsplit)
        if not heavy_pools:
            return next_hop
        heavy_receipts = tainted_receipts.filter(heavy_pools.test).dropna(subset="pool")
        first_taint_times = materialize(
            heavy_receipts.groupBy("pool").agg(F.min("tick").alias("since"))
        )
        later_payments = skew_aware_join(
            payments.filter(heavy_pools.test), first_taint_times, ["pool"]
        ).filter("tick >= since")
        heavy_timeline = union_all([heavy_receipts, later_payments]).select(
            "pool", *_TIMELINE_COLUMNS
        )
        return next_hop.union(
            _propagate_taint(heavy_timeline, bind_heavy_groups(heavy_pools))
        )

    payments_by_pool = (
        collect_by_pool(payments, "payments").sortWithinPartitions("pool").persist()
    )
    try:
        # Populate the cache first: the optimizer only uses its partitioning once it is materialized.
        payments_by_pool.count()
        yield propagate
    finally:
        payments_by_pool.unpersist()


def _propagate_taint(
    timeline: DataFrame, accumulate: Callable[..., DataFrame]
) -> DataFrame:
    """Compute the taint each payment passes to its recipient from earlier receipts in its pool."""
    first_band = floor(col("decay") / _DECAY_BAND_WIDTH)
    last_band = first_band + col("taint").isNotNull().cast("int")
    scale_factor = exp(col("decay") - col("band") * _DECAY_BAND_WIDTH)
    banded = timeline.withColumn("band", explode(sequence(first_band, last_band)))
    scaled_taint_sum = (F.sum, col("taint") * scale_factor)
    accumulated = accumulate(
        banded, ["pool", "band"], ledger_order(), held=scaled_taint_sum
    )
    outgoing_taint = col("held") / scale_factor * col("portion") * col("receipt.cents")
    return accumulated.filter(outgoing_taint >= _MIN_TAINT_CENTS).select(
        *(f"receipt.{name}" for name in _RECEIPT_COLUMNS),
        *_ORDER_COLUMNS,
        outgoing_taint.alias("taint"),
    )
