"""Exact set-overlap join that avoids a full self-join on items.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two sets that share `n` items still
share one after each drops its `n - 1` most frequent items. Candidate pairs are therefore generated
from the rarer items only, which excludes hot keys, and then verified against the full sets.

Sets are stored as (`owner`, `item`) rows and compared only when their `scope` columns match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerlens.functions.clock import bucket_index
from ledgerlens.plans.frames import make_struct
from ledgerlens.plans.running import Order, with_running_aggregates
from ledgerlens.plans.scratch import materialize
from ledgerlens.plans.sizing import get_shuffle_partitions
from ledgerlens.plans.skew import skew_aware_join, with_group_totals

_OWNERS_PER_TILE = 2_000
_SLICES_PER_FREQUENCY = 1_024


def rank_items(members: DataFrame, scope: Sequence[str], min_size: int) -> DataFrame:
    """Rank the items in each set by frequency and materialize the result.

    Expects distinct `members`. Drops sets with fewer than `min_size` items, then items that appear
    in only one set. Adds the set's full `size`, the number of sets containing the item (`holders`)
    and the item's `rank` within the set, where 1 is the most frequent.
    """
    set_keys = ["owner", *scope]
    item_keys = ["item", *scope]
    sized_df = with_group_totals(materialize(members), set_keys, size=count("*"))
    large_sets_df = materialize(sized_df.filter(col("size") >= min_size))
    shared_items_df = with_group_totals(
        large_sets_df, item_keys, holders=count("*")
    ).filter("holders > 1")
    hash_bucket = pmod(xxhash64("item"), lit(_SLICES_PER_FREQUENCY))
    frequency_order = Order(
        [col("holders"), hash_bucket, col("item")],
        make_struct(holders="holders", spread=hash_bucket),
        descending=True,
    )
    ranked_df = with_running_aggregates(
        materialize(shared_items_df), set_keys, frequency_order, rank=(F.sum, lit(1))
    )
    return materialize(ranked_df)


def set_key() -> Column:
    """Return a (`size`, `owner`) struct that orders sets by size, then by owner."""
    return make_struct(size="size", owner="owner")


def join_on_items(
    left: DataFrame, right: DataFrame, item_keys: Sequence[str]
) -> DataFrame:
    """Join two tables of rare items, salting items with many `holders` across several tasks."""
    max_salts = get_shuffle_partitions(left.sparkSession)
    num_salts = least(bucket_index("holders", _OWNERS_PER_TILE) + 1, lit(max_salts))
    salted_df = left.withColumn("tile", pmod(xxhash64(*left.columns), num_salts) + 1)
    replicated_df = right.withColumn("tile", explode(sequence(lit(1), num_salts))).drop(
        "holders"
    )
    return salted_df.join(replicated_df, [*item_keys, "tile"])


def generate_candidate_pairs(
    probes: DataFrame,
    index: DataFrame,
    scope: Sequence[str],
    item_keys: Sequence[str] = ("item",),
) -> DataFrame:
    """Return distinct pairs of sets that share an item.

    `small` comes from `probes` and `large` from `index`. Both columns hold a `set_key`.
    """
    join_keys = [*item_keys, *scope]
    joined_df = join_on_items(
        probes.select(*join_keys, "holders", set_key().alias("small")),
        index.select(*join_keys, "holders", set_key().alias("large")),
        join_keys,
    )
    return (
        joined_df.filter(col("small") < col("large"))
        .select(*scope, "small", "large")
        .distinct()
    )


def find_shared_items(
    pairs: DataFrame,
    members: DataFrame,
    scope: Sequence[str],
    item_keys: Sequence[str] = ("item",),
) -> DataFrame:
    """Return one row per candidate pair and shared item, expanding only the smaller set."""
    items_df = members.select(*scope, "owner", *item_keys)
    pairs_df = materialize(pairs).withColumn("owner", col("small.owner"))
    expanded_df = skew_aware_join(items_df, pairs_df, ["owner", *scope]).withColumn(
        "owner", col("large.owner")
    )
    return expanded_df.join(items_df, ["owner", *item_keys, *scope], "left_semi").drop(
        "owner"
    )


def sort_pair_owners(first_alias: str, second_alias: str) -> list[Column]:
    """Return the two owner columns of a candidate pair, with the smaller ID first."""
    owners = ("small.owner", "large.owner")
    return [least(*owners).alias(first_alias), greatest(*owners).alias(second_alias)]
