"""Layering detectors that find pairs of accounts with shared counterparties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    struct,
    when,
)

from ledgerlens.functions.clock import (
    SPANS_PER_WIDE_BUCKET,
    bucket_index,
    explode_buckets,
    ledger_order_key,
    hours_to_micros,
    from_micros,
    week_start,
)
from ledgerlens.functions.transfers import is_between_accounts
from ledgerlens.operators.flows import ACCOUNT_PAIR, get_movements, explode_legs
from ledgerlens.operators.transit import near_payment, near_receipt
from ledgerlens.plans import overlap
from ledgerlens.plans.running import with_next_event
from ledgerlens.plans.scratch import materialize
from ledgerlens.plans.sizing import rebalance_for_write
from ledgerlens.plans.skew import skew_aware_join, with_group_totals


def find_bipartite_pairs(transfers: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find pairs of senders that paid at least `min_shared` common recipients on the same day."""
    day_keys = ["txn_date"]
    payments = get_movements(transfers).select(
        col("txn_time").cast("date"), *ACCOUNT_PAIR
    )
    ranked_items = overlap.rank_items(
        payments.toDF(*day_keys, "owner", "item").distinct(), day_keys, min_shared
    )
    prefix_items = ranked_items.filter(col("rank") >= min_shared)
    return (
        overlap.find_shared_items(
            overlap.generate_candidate_pairs(prefix_items, prefix_items, day_keys),
            ranked_items,
            day_keys,
        )
        .groupBy(*day_keys, *overlap.sort_pair_owners("sender_a", "sender_b"))
        .agg(count("*").alias("shared_recipients"))
        .filter(col("shared_recipients") >= min_shared)
    )


def find_stack_pairs(transfers: DataFrame, min_shared: int = 2) -> DataFrame:
    """Find account pairs sharing at least `min_shared` senders and as many recipients in a week.

    A matching pair overlaps in both directions, so each account only probes for candidates in
    the cheaper one: the direction in which fewer other accounts share its counterparties.
    """
    week_keys = ["week_start"]
    account_keys = ["week_start", "owner"]
    is_sent = col("is_sent")
    legs = explode_legs(
        get_movements(transfers).withColumn("week_start", week_start("txn_time"))
    )
    distinct_legs = legs.select(
        *week_keys, "is_sent", "account_id", "counterparty"
    ).distinct()
    ranked_items = overlap.rank_items(
        distinct_legs.toDF(*week_keys, "is_sent", "owner", "item"),
        [*week_keys, "is_sent"],
        min_shared,
    )
    prefix_items = ranked_items.filter(col("rank") >= min_shared)

    def aggregate_by_direction(agg_func, column: str) -> list[Column]:
        return [
            agg_func(when(direction, col(column))) for direction in (is_sent, ~is_sent)
        ]

    cost_out, cost_in = aggregate_by_direction(F.sum, "holders")
    size_out, size_in = aggregate_by_direction(F.max, "size")
    bidirectional_accounts = (
        prefix_items.groupBy(*account_keys)
        .agg(
            (cost_out < cost_in).alias("probes_sent"),
            (size_out + size_in).alias("size"),
        )
        .dropna()
    )
    index = materialize(
        skew_aware_join(
            prefix_items.drop("size"), materialize(bidirectional_accounts), account_keys
        )
    )
    item_keys = ["item", "is_sent"]
    candidate_pairs = overlap.generate_candidate_pairs(
        index.filter(is_sent == col("probes_sent")), index, week_keys, item_keys
    )
    return (
        overlap.find_shared_items(candidate_pairs, ranked_items, week_keys, item_keys)
        .groupBy(*week_keys, *overlap.sort_pair_owners("account_a", "account_b"))
        .agg(
            count_if(~is_sent).alias("shared_senders"),
            count_if(is_sent).alias("shared_recipients"),
        )
        .filter(least("shared_senders", "shared_recipients") >= min_shared)
    )


def find_similar_senders(
    transfers: DataFrame, min_similarity: float = 0.5, min_recipients: int = 4
) -> DataFrame:
    """Find sender pairs whose recipient sets have Jaccard similarity of at least `min_similarity`."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie above 0 and at most at 1")

    def min_overlap(fraction: float, size_column: str) -> Column:
        return ceil(col(size_column) * fraction - 1e-9)

    payments = transfers.filter(is_between_accounts()).select(*ACCOUNT_PAIR).distinct()
    ranked_items = overlap.rank_items(
        payments.toDF("owner", "item"), [], min_recipients
    )
    # A match must share at least this fraction of the smaller set and `min_similarity` of the larger.
    smaller_set_fraction = 2 * min_similarity / (1 + min_similarity)
    candidate_pairs = overlap.generate_candidate_pairs(
        ranked_items.filter(col("rank") >= min_overlap(smaller_set_fraction, "size")),
        ranked_items.filter(col("rank") >= min_overlap(min_similarity, "size")),
        [],
    ).filter(col("small.size") >= min_overlap(min_similarity, "large.size"))
    intersection_size = col("shared_recipients")
    union_size = col("small.size") + col("large.size") - intersection_size
    return (
        overlap.find_shared_items(candidate_pairs, ranked_items, [])
        .groupBy("small", "large")
        .agg(count("*").alias("shared_recipients"))
        .select(
            *overlap.sort_pair_owners("account_a", "account_b"),
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def find_scatter_gather(
    transfers: DataFrame, hours: float = 72, min_intermediaries: int = 4
) -> DataFrame:
    """Find origin-target pairs with several intermediaries that each forwarded money within `hours`.

    `first_time` is the time of the origin's earliest payment that was forwarded.
    """
    window_micros = hours_to_micros(hours)
    movements = get_movements(transfers).select(*ACCOUNT_PAIR, "tick", "transaction_id")
    inbound = materialize(
        near_payment(movements, movements, before=0, after=window_micros)
    )
    outbound = materialize(
        near_receipt(movements, inbound, before=window_micros, after=0)
    )
    routes = materialize(
        _find_candidate_routes(inbound, outbound, window_micros, min_intermediaries)
    )
    inbound_keys = ["origin_account", "go_between"]
    outbound_keys = ["go_between", "target_account"]

    def filter_to_routes(hop_keys: list[str], payments: DataFrame) -> DataFrame:
        renamed = payments.toDF(*hop_keys, "tick", "transaction_id")
        return skew_aware_join(
            renamed, routes.select(*hop_keys).distinct(), hop_keys, "left_semi"
        )

    # The outbound payments in a bucket match exactly the inbound payments made from `hours` before
    # the first of them until the last. An as-of join per hop finds the earliest match, so the cost
    # of a high-volume hop does not grow with the number of routes that use it.
    match_windows = (
        filter_to_routes(outbound_keys, outbound)
        .groupBy(*outbound_keys, bucket_index("tick", window_micros))
        .agg(F.min("tick") - window_micros, F.max(ledger_order_key()))
        .toDF(*outbound_keys, "bucket", "tick", "last_onward")
    )
    probes = materialize(skew_aware_join(routes, match_windows, outbound_keys))
    return (
        with_next_event(
            probes,
            materialize(rebalance_for_write(filter_to_routes(inbound_keys, inbound))),
            inbound_keys,
        )
        .filter(col("next") < col("last_onward"))
        .groupBy("origin_account", "target_account")
        .agg(
            count_distinct("go_between").alias("go_between_count"),
            from_micros(F.min("next.tick")).alias("first_time"),
        )
        .filter(col("go_between_count") >= min_intermediaries)
    )


def _find_candidate_routes(
    inbound: DataFrame, outbound: DataFrame, window_micros: int, min_intermediaries: int
) -> DataFrame:
    """Return (origin, intermediary, target) routes for pairs that may have enough intermediaries.

    Intermediaries are the intersection of an origin's recipients and a target's senders. The two
    are only joined within a period in which the origin paid the intermediary and the target was
    paid soon after.
    """
    periods = explode_buckets(
        col("tick") - window_micros, col("tick"), SPANS_PER_WIDE_BUCKET * window_micros
    )
    time_bounds = F.min("tick").alias("first"), F.max("tick").alias("last")

    def build_pair_legs(payments: DataFrame) -> DataFrame:
        by_pair = payments.withColumn("period", periods).groupBy(*ACCOUNT_PAIR)
        return explode_legs(
            by_pair.agg(*time_bounds, collect_set("period").alias("periods"))
        )

    endpoint_legs = (
        build_pair_legs(inbound)
        .filter("is_sent")
        .union(build_pair_legs(outbound).filter("NOT is_sent"))
    )
    owner_items = endpoint_legs.select(
        struct("is_sent", "account_id").alias("owner"),
        col("counterparty").alias("item"),
        "first",
        "last",
        "periods",
    )
    ranked_items = overlap.rank_items(owner_items, [], min_intermediaries)
    prefix_items = ranked_items.filter(col("rank") >= min_intermediaries)

    def select_endpoint(name: str, is_sent: bool) -> DataFrame:
        return prefix_items.filter(col("owner.is_sent") == is_sent).select(
            "item",
            "holders",
            overlap.set_key().alias(name),
            struct("first", "last").alias(f"{name}_times"),
            explode("periods").alias("period"),
        )

    candidate_pairs = (
        overlap.join_on_items(
            select_endpoint("origin", True),
            select_endpoint("target", False),
            ["item", "period"],
        )
        .filter(col("origin.owner.account_id") != col("target.owner.account_id"))
        .filter(col("origin_times.first") <= col("target_times.last"))
        .filter(col("target_times.first") - col("origin_times.last") <= window_micros)
        .select(least("origin", "target"), greatest("origin", "target"))
        .toDF("small", "large")
        .distinct()
    )
    # Owners sort by `is_sent` first, so the receiving account (the target) comes first.
    target, origin = overlap.sort_pair_owners("target", "origin")
    routes = overlap.find_shared_items(candidate_pairs, ranked_items, []).select(
        origin, "item", target
    )
    routes = routes.select("origin.account_id", "item", "target.account_id")
    routes = materialize(routes.toDF("origin_account", "go_between", "target_account"))
    routes_with_counts = with_group_totals(
        routes, ["origin_account", "target_account"], ways=count("*")
    )
    return routes_with_counts.filter(col("ways") >= min_intermediaries).drop("ways")
