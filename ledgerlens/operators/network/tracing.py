"""Multi-hop tracing of funds and counterparties in the transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode, lit, when

from ledgerlens.functions.clock import (
    bucket_index,
    ledger_order_key,
    hours_to_micros,
    from_micros,
)
from ledgerlens.functions.labels import is_illicit
from ledgerlens.functions.transfers import is_between_accounts
from ledgerlens.model import Ledger
from ledgerlens.operators.flows import (
    ACCOUNT_PAIR,
    get_implicated_accounts,
    get_movements,
    explode_legs,
)
from ledgerlens.plans.scratch import LevelTable, ScratchTable, materialize
from ledgerlens.plans.skew import skew_aware_join, repeated_lookup


def find_pass_through_chains(
    transfers: DataFrame, rapid_movements: DataFrame
) -> DataFrame:
    """Link rapid movements into chains and return each chain's last transfer with its first.

    Uses pointer jumping: each iteration points a transfer at its ancestor's ancestor, so a chain
    of `n` hops takes O(log n) iterations.
    """
    parents = rapid_movements.select(
        col("out_transaction_id").alias("transaction_id"),
        col("in_transaction_id").alias("ancestor"),
        lit(1).alias("steps"),
        lit(False).alias("is_done"),
    )
    unfinished_count = count_if(~col("is_done"))
    state = initial_state = ScratchTable(parents, unfinished=unfinished_count)
    while state.metrics["unfinished"]:
        ancestors = state.rows.toDF("ancestor", "next", "further", "ends")
        updated = skew_aware_join(state.rows, ancestors, ["ancestor"], "left").select(
            "transaction_id",
            coalesce("next", "ancestor").alias("ancestor"),
            (col("steps") + coalesce("further", lit(0))).alias("steps"),
            coalesce("ends", lit(True)).alias("is_done"),
        )
        previous_state = state
        state = ScratchTable(updated, unfinished=unfinished_count)
        if previous_state is not initial_state:
            previous_state.discard()

    parent_ids = initial_state.rows.select(
        col("ancestor").alias("transaction_id")
    ).distinct()
    sources = transfers.select("transaction_id", "source_account", "txn_time")
    destinations = transfers.select("transaction_id", "dest_account", "txn_time")
    chain_ends = state.rows.join(parent_ids, "transaction_id", "left_anti").join(
        destinations.toDF("transaction_id", "final_account", "end_time"),
        "transaction_id",
    )
    origins = sources.toDF("ancestor", "origin_account", "start_time")
    return skew_aware_join(materialize(chain_ends), origins, ["ancestor"]).select(
        col("transaction_id").alias("last_id"),
        col("ancestor").alias("first_id"),
        (col("steps") + 1).alias("hops"),
        "origin_account",
        "final_account",
        "start_time",
        "end_time",
    )


def trace_illicit_funds(transfers: DataFrame, hours: float = 24) -> DataFrame:
    """Return clean transfers that may forward illicit funds, with the minimum `hops` from a source.

    A transfer may forward any transfer that its sender received in the preceding `hours`. To
    avoid a pairwise join of incoming and outgoing transfers, an account's incoming transfers are
    aggregated into time buckets of `hours`. Only the earliest matters for the same bucket, and
    only the latest for the next bucket.
    """
    window_micros = hours_to_micros(hours)
    tick = col("tick")
    txn_bucket = bucket_index("tick", window_micros)
    bucket = col("bucket")
    columns = ["transaction_id", "tick", *ACCOUNT_PAIR]
    movements = get_movements(transfers)
    clean = movements.filter(~is_illicit()).select(*columns, txn_bucket.alias("bucket"))
    illicit = movements.filter(is_illicit()).select(*columns, lit(0).alias("hops"))

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        exposure_windows = (
            frontier.withColumn("bucket", explode(array(txn_bucket, txn_bucket + 1)))
            .groupBy(col("dest_account").alias("source_account"), "bucket")
            .agg(
                F.min(when(txn_bucket == bucket, ledger_order_key())).alias("opens"),
                F.max(when(txn_bucket < bucket, tick + window_micros)).alias("lasts"),
                (F.min("hops") + 1).alias("hops"),
            )
        )
        is_in_window = (ledger_order_key() > col("opens")) | (tick <= col("lasts"))
        return (
            lookup_payments(exposure_windows)
            .filter(is_in_window)
            .select(*columns, "hops")
        )

    with repeated_lookup(clean, ["source_account", "bucket"]) as lookup_payments:
        visited = LevelTable(expand_frontier(illicit))
        while visited.newest.count:
            # Use a left join and a null filter: Spark would push an anti join below the lookup
            # and shuffle all payments.
            visited_ids = visited.rows.select(
                "transaction_id", lit(True).alias("known")
            )
            candidates = expand_frontier(visited.newest.rows).join(
                visited_ids, "transaction_id", "left"
            )
            visited.add(candidates.filter(col("known").isNull()).drop("known"))
    txn_time = from_micros(tick).alias("txn_time")
    return visited.rows.select("transaction_id", txn_time, *ACCOUNT_PAIR, "hops")


def distance_to_illicit(ledger: Ledger) -> DataFrame:
    """Return each account's shortest distance, in hops, to an implicated account.

    Runs a breadth-first search with transfers as undirected edges. Ties for `nearest_account` go
    to the smallest id. It and `distance` are null when no implicated account is reachable.
    """
    edges = explode_legs(ledger.transfers.filter(is_between_accounts())).select(
        "account_id", "counterparty"
    )
    implicated = get_implicated_accounts(ledger.transfers).withColumns(
        {"distance": lit(0), "nearest_account": col("account_id")}
    )
    visited = LevelTable(implicated)
    with repeated_lookup(
        materialize(edges.distinct()), ["account_id"]
    ) as lookup_neighbors:
        while visited.newest.count:
            candidates = (
                lookup_neighbors(visited.newest.rows)
                .groupBy("counterparty")
                .agg(F.min("distance") + 1, F.min("nearest_account"))
                .toDF(*implicated.columns)
            )
            visited.add(candidates.join(visited.rows, "account_id", "left_anti"))
    return ledger.bank_accounts.select("account_id").join(
        visited.rows, "account_id", "left"
    )
