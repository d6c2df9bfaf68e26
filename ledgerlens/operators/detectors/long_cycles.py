"""Detect multi-hop cycles, in which a transfer's money can return to its sender.

Searching from every transfer would fan out at each high-degree account. However, the shortest
cycle visits no account twice, so it has a single highest-ranked (busiest) account, its *apex*.
The search therefore treats each account as an apex, traverses its outgoing transfers forward and
its incoming transfers backward, and only visits lower-ranked accounts. The two halves of a cycle
are then joined at the apex.

The backward search runs as a forward search over a mirrored ledger, in which transfer direction
and time order are reversed. This lets both directions share one loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from ledgerlens.functions.clock import (
    bucket_index,
    explode_buckets,
    reverse_order_key,
    ledger_order_key,
    hours_to_micros,
    from_micros,
)
from ledgerlens.operators.flows import add_mirrored_rows
from ledgerlens.operators.transit import in_transit
from ledgerlens.plans.degrees import with_ranks
from ledgerlens.plans.frames import make_struct, union_all
from ledgerlens.plans.running import ledger_order, with_running_aggregates
from ledgerlens.plans.scratch import ScratchTable, materialize, read_scratch_tables
from ledgerlens.plans.skew import repeated_lookup

_STEP_JOIN_KEYS = ("account", "bucket", "mirrored")


def find_long_cycles(
    transfers: DataFrame, hours: float = 72, max_hops: int = 8
) -> DataFrame:
    """Find transfers that start a cycle of up to `max_hops` transfers completed within `hours`.

    `hops` is the length of the shortest such cycle, and `returned_at` is the earliest time at
    which a cycle of that length completes.
    """
    window_micros = hours_to_micros(hours)
    paths = _find_paths_from_apex(transfers, window_micros, max_hops)
    is_at_apex = col("account") == col("apex")

    # In the original order, a backward path runs from a cycle's first transfer to the apex.
    start_tick, start_id = reverse_order_key(col("tick"), col("transaction_id"))
    arrival_key = reverse_order_key(
        col("departure.tick"), col("departure.transaction_id")
    )
    inbound_paths = paths.filter("mirrored").select(
        "apex", "account", "hops", start_id, start_tick, *arrival_key
    )
    inbound_paths = inbound_paths.toDF(
        "apex", "account", "hops", "opener", "opened", "tick", "transaction_id"
    )
    outbound_paths = paths.filter(~col("mirrored") & ~is_at_apex)

    cycles = union_all(
        [
            inbound_paths.filter(is_at_apex).withColumn(
                "chain", make_struct(hops="hops", returned="tick")
            ),
            _join_at_apex(
                inbound_paths.filter(~is_at_apex),
                outbound_paths,
                window_micros,
                max_hops,
            ),
        ]
    )
    return (
        cycles.filter(col("chain.hops") <= max_hops)
        .groupBy("opener", "account")
        .agg(F.min("chain").alias("chain"))
        .select("opener", "account", "chain.hops", from_micros(col("chain.returned")))
        .toDF("transaction_id", "account_id", "hops", "returned_at")
    )


def _build_steps(transfers: DataFrame, window_micros: int) -> DataFrame:
    """Convert transfers to forward and mirrored steps from `account` to `next_account`."""

    def select_by_direction(forward_column: str, backward_column: str) -> Column:
        return when(col("mirrored"), col(backward_column)).otherwise(
            col(forward_column)
        )

    return add_mirrored_rows(
        materialize(with_ranks(in_transit(transfers, window_micros)))
    ).select(
        "mirrored",
        "tick",
        "transaction_id",
        bucket_index("tick", window_micros).alias("bucket"),
        select_by_direction("source_account", "dest_account").alias("account"),
        select_by_direction("source_rank", "dest_rank").alias("rank"),
        select_by_direction("dest_account", "source_account").alias("next_account"),
        select_by_direction("dest_rank", "source_rank").alias("next_rank"),
    )


def _find_paths_from_apex(
    transfers: DataFrame, window_micros: int, max_hops: int
) -> DataFrame:
    """Find paths from each apex that never exceed its rank, one row per last step and length.

    Each row holds the `account` reached, the last step's `tick` and `transaction_id`, and the
    latest `departure` from the apex that reaches this step as hop number `hops`.
    """
    steps = _build_steps(transfers, window_micros)
    first_steps = (
        steps.filter("next_rank <= rank")
        .withColumnsRenamed({"account": "apex", "rank": "apex_rank"})
        .withColumns({"departure": ledger_order_key(), "hops": lit(1)})
    )

    def materialize_frontier(traversed_steps: DataFrame) -> ScratchTable:
        path_columns = [
            "mirrored",
            "apex",
            "apex_rank",
            "hops",
            "departure",
            "tick",
            "transaction_id",
        ]
        return ScratchTable(
            traversed_steps.select(*path_columns, col("next_account").alias("account"))
        )

    frontiers = [materialize_frontier(first_steps)]
    with repeated_lookup(steps.drop("rank"), _STEP_JOIN_KEYS) as lookup_steps:
        while frontiers[-1].count and len(frontiers) < max_hops:
            frontiers.append(
                materialize_frontier(
                    _extend_paths(frontiers[-1].rows, lookup_steps, window_micros)
                )
            )
    return read_scratch_tables(frontiers)


def _extend_paths(
    paths: DataFrame, lookup_steps: Callable[[DataFrame], DataFrame], window_micros: int
) -> DataFrame:
    """Return the steps that extend a path by one hop, each with the latest departure reaching it."""
    tick = col("tick")
    deadline = col("departure.tick") + window_micros
    reachable_buckets = explode_buckets(tick, deadline, window_micros)
    open_paths = paths.filter("account <> apex").withColumn("bucket", reachable_buckets)
    partition_keys = [*_STEP_JOIN_KEYS, "apex"]
    search_windows = open_paths.groupBy(*partition_keys, "apex_rank", "hops").agg(
        F.min(tick).alias("opens"), F.max(deadline).alias("closes")
    )
    next_steps = lookup_steps(search_windows).filter(
        "next_rank <= apex_rank AND tick BETWEEN opens AND closes"
    )
    timeline = union_all([open_paths, materialize(next_steps.drop("opens", "closes"))])
    return (
        with_running_aggregates(
            timeline,
            partition_keys,
            ledger_order(),
            departure=(F.max, col("departure")),
        )
        .filter(col("next_account").isNotNull() & (tick <= deadline))
        .withColumn("hops", col("hops") + 1)
    )


def _join_at_apex(
    inbound_paths: DataFrame,
    outbound_paths: DataFrame,
    window_micros: int,
    max_hops: int,
) -> DataFrame:
    """Match each inbound path to the shortest subsequent outbound path back to its sender.

    Ties are broken by earliest return. The resulting cycle is stored in `chain`.
    """
    bucket = bucket_index("tick", window_micros)
    departures = outbound_paths.select(
        "apex", "account", "hops", col("tick").alias("returned"), "departure.*"
    ).withColumn("bucket", explode(array(bucket - 1, bucket)))
    timeline = union_all([inbound_paths.withColumn("bucket", bucket), departures])

    hops_by_column = {
        f"returned_in_{hops}": hops for hops in range(1, max(max_hops, 2))
    }
    earliest_returns = {
        name: (F.min, when(col("hops") == hops, col("returned")))
        for name, hops in hops_by_column.items()
    }
    deadline = col("opened") + window_micros
    cycles_within_window = [
        when(col(name) <= deadline, make_struct(hops=col("hops") + hops, returned=name))
        for name, hops in hops_by_column.items()
    ]
    return (
        with_running_aggregates(
            timeline,
            ["apex", "account", "bucket"],
            ledger_order().reversed(),
            **earliest_returns,
        )
        .filter(col("opener").isNotNull())
        .select("opener", "account", coalesce(*cycles_within_window).alias("chain"))
    )
