"""Approximate distinct counts, quantiles and heavy hitters. Tasks shuffle sketches, not rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from ledgerlens.functions.labels import is_illicit
from ledgerlens.model import Ledger
from ledgerlens.operators.exchange import CURRENCY_PAIR, exchanges
from ledgerlens.operators.flows import explode_legs
from ledgerlens.plans.scratch import materialize
from ledgerlens.plans.sizing import rebalance_for_write
from ledgerlens.plans.skew import skew_aware_join

# 2**15 registers give a standard error of 0.6% in 16 KB.
_HLL_LOG_REGISTERS = 15

# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5_000

_NUM_MERGE_TASKS = 256


def estimate_launderer_counts(ledger: Ledger) -> DataFrame:
    """Estimate distinct active and implicated accounts per home country and time period.

    HyperLogLog sketches are built once per day, then unioned for the monthly and 'all' periods.
    """
    account_countries = skew_aware_join(
        ledger.bank_accounts, ledger.banks.dropna(subset="country"), ["bank_id"]
    )
    legs = explode_legs(ledger.transfers.dropna(subset="txn_time"))
    # Hash the ids because the sketch ignores empty strings, which are valid account ids.
    account_hash = xxhash64("account_id")
    sketch_inputs = {
        "active_accounts": account_hash,
        "launderer_accounts": when(is_illicit(), account_hash),
    }
    day = col("day").cast("string")
    return (
        skew_aware_join(
            legs,
            materialize(account_countries.select("account_id", "country")),
            ["account_id"],
        )
        .groupBy("country", col("txn_time").cast("date").alias("day"))
        .agg(
            *(
                hll_sketch_agg(sketch_inputs[name], _HLL_LOG_REGISTERS).alias(name)
                for name in sketch_inputs
            )
        )
        .withColumn(
            "time_period", explode(array(day, substring(day, 1, 7), lit("all")))
        )
        .groupBy("country", "time_period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            )
        )
    )


def estimate_fx_rate_bands(
    transfers: DataFrame, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Estimate the median and the `low` and `high` quantiles of each currency pair's rate."""
    quantiles = percentile_approx("exchange_rate", [low, 0.5, high], _QUANTILE_ACCURACY)
    column_names = ("low_rate", "median_rate", "high_rate")
    rate_columns = [
        quantiles[index].alias(name) for index, name in enumerate(column_names)
    ]
    grouped_by_pair = exchanges(transfers).groupBy(*CURRENCY_PAIR)
    return grouped_by_pair.agg(count("*").alias("pair_count"), *rate_columns)


def find_large_transfers(
    transfers: DataFrame, quantile: float = 0.99, min_group_size: int = 100
) -> DataFrame:
    """Return transfers at or above the approximate `quantile` per currency and form of payment.

    The sketch uses doubles, which lack the precision to distinguish the largest amounts. The
    `cutoff` is therefore chosen exactly, from the few amounts that cast to the estimated double.
    """
    group_keys = ["currency_sent", "form_of_payment"]
    amount = col("amount_sent")
    amount_double = col("amount_sent").cast("double")
    valid_transfers = transfers.filter(amount > 0).dropna(subset=group_keys)
    valid_transfers = valid_transfers.select(
        "transaction_id", "source_account", *group_keys, amount
    )
    estimates = (
        valid_transfers.groupBy(*group_keys)
        .agg(
            count("*").alias("size"),
            percentile_approx(amount_double, quantile, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .filter(col("size") >= min_group_size)
    )
    candidates = skew_aware_join(
        valid_transfers, materialize(estimates), group_keys
    ).filter(amount_double >= col("estimate"))
    upper_tail = materialize(rebalance_for_write(candidates))

    descending_window = Window.partitionBy(*group_keys).orderBy(
        desc_nulls_first("tied")
    )
    has_enough_rows = col("at_or_above") >= (1 - quantile) * col("size")
    cutoffs = (
        upper_tail.groupBy(
            *group_keys,
            "size",
            when(amount_double == col("estimate"), amount).alias("tied"),
        )
        .count()
        .withColumn("at_or_above", F.sum("count").over(descending_window))
        .groupBy(*group_keys)
        .agg(
            coalesce(F.max(when(has_enough_rows, col("tied"))), F.min("tied")).alias(
                "cutoff"
            )
        )
    )
    flagged = skew_aware_join(upper_tail, materialize(cutoffs), group_keys).filter(
        amount >= col("cutoff")
    )
    return flagged.select(*valid_transfers.columns, "cutoff")


def find_heavy_hitter_accounts(transfers: DataFrame, share: float = 0.001) -> DataFrame:
    """Return accounts that send ('out') or receive ('in') at least `share` of all transfers.

    No account below `share / 2` is returned, and each count is off by at most `share / 4` of the
    total. These bounds are deterministic: a frequent-items sketch with k counters has an error
    below 3.5 / k of the total.
    """
    num_counters = math.ceil(14 / share)
    top_k = math.ceil(2 / share)
    merged_sketch = expr(f"approx_top_k_combine(sketch, {num_counters})")
    return (
        explode_legs(transfers)
        .withColumn("direction", when(col("is_sent"), "out").otherwise("in"))
        # Merge in two stages so that no single task receives every partition's sketch.
        .withColumn("merger", spark_partition_id() % _NUM_MERGE_TASKS)
        .groupBy("direction", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(account_id, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        .groupBy("direction")
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            "direction",
            "total",
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(col("count") >= 0.75 * share * col("total"))
        .select("direction", "item", "count")
        .toDF("direction", "account_id", "transfer_estimate")
    )
