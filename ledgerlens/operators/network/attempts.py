"""Group flagged transfers into laundering attempts and classify each attempt's pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from ledgerlens.functions.clock import (
    DAY,
    bucket_index,
    explode_buckets,
    hours_to_micros,
    to_micros,
)
from ledgerlens.functions.labels import is_flagged
from ledgerlens.functions.transfers import is_between_accounts
from ledgerlens.model import PATTERN_IDS, Ledger
from ledgerlens.operators.flows import ACCOUNT_PAIR, get_account_activity, explode_legs
from ledgerlens.plans.components import connected_components
from ledgerlens.plans.running import ledger_order, with_running_aggregates
from ledgerlens.plans.scratch import materialize
from ledgerlens.plans.sizing import rebalance_for_write
from ledgerlens.plans.skew import skew_aware_join, with_group_totals

_OUTPUT_COLUMNS = (
    "transaction_id",
    "txn_time",
    *ACCOUNT_PAIR,
    "amount_sent",
    "currency_sent",
)

# At a busy account, the gap between related transfers is capped at the average gap divided by this.
_BUSY_GAP_DIVISOR = 4
_NO_LABEL = -1


def rebuild_attempts(
    ledger: Ledger, gap_hours: float = 48, busy_days: int = 7
) -> DataFrame:
    """Assign each flagged transfer to an attempt, identified by its smallest transaction id.

    Transfers are linked when they have the same label, share an account and are at most
    `gap_hours` apart. An account with flagged transfers on more than `busy_days` days would chain
    unrelated transfers, so there the gap must also be short relative to the account's average. An
    unclassified transfer takes the label of the nearest labelled one within the gap at a non-busy
    account.

    `pattern_id` and `pattern_name` are inferred from the topology of the attempt's graph. They are
    RANDOM if no other pattern matches, and null if only one pair of accounts is involved. They can
    differ from `label`, the stored pattern. `position` numbers an attempt's transfers
    chronologically.
    """
    max_gap = hours_to_micros(gap_hours)
    label = col("pattern_id").alias("label")
    flagged = ledger.transfers.filter(is_flagged()).select(*_OUTPUT_COLUMNS, label)
    flagged = materialize(rebalance_for_write(flagged))
    busy_accounts = materialize(_find_busy_accounts(flagged, busy_days))
    labelled = materialize(_impute_nearest_label(flagged, busy_accounts, max_gap))
    components = connected_components(
        materialize(_build_attempt_edges(labelled, busy_accounts, max_gap))
    )
    grouped = flagged.join(
        components.toDF("transaction_id", "group"), "transaction_id", "left"
    )
    attempt_transfers = materialize(
        with_group_totals(
            materialize(
                grouped.withColumn("group", coalesce("group", "transaction_id"))
            ),
            ["group"],
            attempt_id=F.min("transaction_id"),
            transfer_count=count("*"),
        )
    )
    timestamped = attempt_transfers.withColumn("tick", to_micros("txn_time"))
    numbered = with_running_aggregates(
        timestamped, ["attempt_id"], ledger_order(), position=(F.sum, lit(1))
    )
    patterns = materialize(_classify_attempts(attempt_transfers))
    patterns = skew_aware_join(
        patterns, ledger.laundering_patterns, ["pattern_id"], "left"
    )
    return skew_aware_join(
        materialize(numbered), materialize(patterns), ["attempt_id"]
    ).select(
        "attempt_id",
        "pattern_id",
        "pattern_name",
        "transfer_count",
        "position",
        *_OUTPUT_COLUMNS,
        "label",
    )


def _find_busy_accounts(flagged: DataFrame, busy_days: int) -> DataFrame:
    """Return accounts flagged on more than `busy_days` days, with the `period` those days span."""
    days = (
        get_account_activity(flagged)
        .select("account_id", bucket_index("tick", DAY).alias("day"))
        .distinct()
    )
    period = ((F.max("day") - F.min("day") + 1) * DAY).alias("period")
    account_stats = days.groupBy("account_id").agg(count("*").alias("days"), period)
    return account_stats.filter(col("days") > busy_days).drop("days")


def _impute_nearest_label(
    flagged: DataFrame, busy_accounts: DataFrame, max_gap: int
) -> DataFrame:
    """Fill null labels from the nearest labelled transfer within `max_gap` at a non-busy account."""
    tick, label = col("tick"), col("label")
    activity = get_account_activity(flagged).select(
        "account_id", "tick", "transaction_id", "label"
    )
    label_ranges = (
        activity.filter(label.isNotNull())
        .groupBy(
            "account_id",
            bucket_index(tick, max_gap).alias("bucket"),
            label.alias("near_label"),
        )
        .agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
        .join(busy_accounts, "account_id", "left_anti")
    )
    candidate_buckets = explode_buckets(tick - max_gap, tick + max_gap, max_gap)
    unlabelled = activity.filter(label.isNull()).withColumn("bucket", candidate_buckets)
    distance = greatest(col("first") - tick, tick - col("last"), lit(0))
    nearest_labels = (
        skew_aware_join(unlabelled, label_ranges, ["account_id", "bucket"])
        .filter(distance <= max_gap)
        .groupBy("transaction_id")
        .agg(F.min(struct(distance, "near_label"))["near_label"].alias("near_label"))
    )
    joined = flagged.join(nearest_labels, "transaction_id", "left")
    return joined.withColumn("label", coalesce(label, "near_label", lit(_NO_LABEL)))


def _build_attempt_edges(
    flagged: DataFrame, busy_accounts: DataFrame, max_gap: int
) -> DataFrame:
    """Build a sparse edge list of transaction ids whose connected components are the attempts.

    Within a time bucket as wide as the gap, an account's transfers with the same label all link to
    one anchor transfer. That anchor links to the previous bucket's anchor if the idle time between
    the two buckets is within the gap.
    """
    bucket_keys = ["account_id", "label", "bucket"]
    busy_gap = ceil(col("period") / (_BUSY_GAP_DIVISOR * col("count"))).alias("gap")
    busy_counts = (
        get_account_activity(flagged)
        .groupBy(*bucket_keys[:2])
        .count()
        .join(busy_accounts, "account_id")
    )
    activity = (
        skew_aware_join(
            get_account_activity(flagged),
            materialize(busy_counts.select(*bucket_keys[:2], busy_gap)),
            bucket_keys[:2],
            "left",
        )
        .withColumn("gap", least("gap", lit(max_gap)))
        .withColumn("bucket", expr("tick div gap"))
    )
    anchored = with_group_totals(
        activity.select(*bucket_keys, "gap", "tick", "transaction_id"),
        bucket_keys,
        anchor=F.min("transaction_id"),
        first=F.min("tick"),
        last=F.max("tick"),
    )
    anchored = materialize(anchored)
    bucket_window = Window.partitionBy("account_id", "label").orderBy("bucket")
    is_within_gap = col("first") - lag("last").over(bucket_window) <= col("gap")
    anchor_edges = anchored.filter("transaction_id = anchor").select(
        "anchor", when(is_within_gap, lag("anchor").over(bucket_window))
    )
    return (
        anchored.select("transaction_id", "anchor")
        .union(anchor_edges)
        .toDF("a", "b")
        .filter("a <> b")
    )


def _classify_attempts(attempt_transfers: DataFrame) -> DataFrame:
    """Infer each attempt's `pattern_id` from the in- and out-degrees of its accounts."""
    out_degree = col("pays")
    in_degree = col("paid_by")
    is_sent = col("is_sent")
    edges = attempt_transfers.filter(is_between_accounts()).select(
        "attempt_id", *ACCOUNT_PAIR
    )
    attempt_ids = attempt_transfers.filter("transaction_id = attempt_id").select(
        "attempt_id"
    )
    return (
        explode_legs(edges.distinct())
        .groupBy("attempt_id", "account_id")
        .agg(count_if(is_sent).alias("pays"), count_if(~is_sent).alias("paid_by"))
        .unionByName(attempt_ids, allowMissingColumns=True)
        .groupBy("attempt_id")
        .agg(
            F.sum(out_degree).alias("links"),
            count_if(in_degree == 0).alias("origins"),
            count_if(out_degree == 0).alias("targets"),
            count_if((out_degree > 0) & (in_degree > 0)).alias("middles"),
            F.max(out_degree).alias("widest_out"),
            F.max(in_degree).alias("widest_in"),
            F.max(out_degree + in_degree).alias("busiest"),
        )
        .select("attempt_id", _infer_pattern_id().cast("bigint").alias("pattern_id"))
    )


def _infer_pattern_id() -> Column:
    """Return the first pattern matching an attempt's degree statistics, or null below two edges."""
    has_fan_out = col("widest_out") > 1
    has_fan_in = col("widest_in") > 1
    num_sources = col("origins")
    num_intermediaries = col("middles")
    num_sinks = col("targets")
    is_star = col("busiest") == col("links")
    has_undirected_cycle = col("links") >= num_sources + num_intermediaries + num_sinks
    pattern_rules = {
        "CYCLE": (num_sources == 0) & (num_sinks == 0),
        "GATHER-SCATTER": is_star & has_fan_in & has_fan_out,
        "FAN-IN": is_star & has_fan_in,
        "FAN-OUT": is_star & has_fan_out,
        "BIPARTITE": (num_intermediaries == 0) & has_fan_in & has_fan_out,
        "SCATTER-GATHER": has_undirected_cycle
        & (col("widest_out") + col("widest_in") >= col("links")),
        "STACK": has_undirected_cycle & (num_sources > 1) & (num_sinks > 1),
        "RANDOM": lit(True),
    }
    matches = [
        when(condition, PATTERN_IDS[name]) for name, condition in pattern_rules.items()
    ]
    return when(col("links") > 1, coalesce(*matches))
