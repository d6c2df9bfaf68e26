"""Skew-aware aggregations and joins.

Regular groups need only a single shuffle by key. Heavy groups (hot keys), such as a hub account or
a transfer duplicated a million times, are detected up front and distributed across many tasks.
Classifying a group as heavy affects only where its rows are processed, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgerlens.plans.scratch import has_known_count_within, materialize
from ledgerlens.plans.sizing import (
    fits_broadcast,
    repartition_by_input_size,
    join_with_sized_partitions,
    get_max_group_rows,
    estimate_cache_partitions,
    get_shuffle_partitions,
)

# Heavy keys are tracked by hash slot to bound memory regardless of how many there are. The few
# regular keys that collide with a heavy key are split as well, which is harmless.
_NUM_HASH_SLOTS = 1 << 18

# Expected number of sampled rows for a group that is exactly at the size limit.
_SAMPLE_HITS = 20

_SHARED_SAMPLE: ContextVar[tuple[str, HeavyGroups | None]] = ContextVar("shared_sample")


@dataclass(frozen=True)
class HeavyGroups:
    """A predicate matching heavy-group rows (`test`) and each row's salt count (`pieces`)."""

    test: Column
    pieces: Column

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a `_salt` column that splits heavy groups deterministically across task retries."""
        hash_cols = (
            ["transaction_id"] if "transaction_id" in rows.columns else rows.columns
        )
        return rows.withColumn(
            "_salt", pmod(xxhash64(*hash_cols), self.pieces).cast("int")
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Add a `_salt` column, replicating each heavy key's rows once per salt value."""
        return lookup_df.withColumn("_salt", explode(sequence(lit(0), self.pieces - 1)))


def find_heavy_groups(rows: DataFrame, keys: Sequence[str]) -> HeavyGroups | None:
    """Detect heavy groups by sampling the keys; return None if every group fits in one task.

    This makes an extra pass over `rows`, so pass a scan or a materialized table. Streams aren't
    sampled because their micro-batches are bounded in size.
    """
    max_group_rows = get_max_group_rows(rows.sparkSession)
    if rows.isStreaming or has_known_count_within(rows, max_group_rows):
        return None
    sampled_key, heavy = _SHARED_SAMPLE.get((None, None))
    if sampled_key in keys:
        return heavy
    fraction = min(1.0, _SAMPLE_HITS / max_group_rows)
    sample_df = rows.select(*keys).sample(fraction=fraction, seed=0)
    return heavy_groups_from_counts(
        sample_df.groupBy(*keys).agg((count("*") / fraction).alias("count")), keys
    )


@contextmanager
def sharing_sample(rows: DataFrame, key: str) -> Iterator[None]:
    """Detect heavy values of `key` once and reuse them for all groupings on it in this context.

    Those groupings must operate on subsets of `rows`, so that no group is larger than estimated.
    """
    token = _SHARED_SAMPLE.set((key, find_heavy_groups(rows, [key])))
    try:
        yield
    finally:
        _SHARED_SAMPLE.reset(token)


def heavy_groups_from_counts(
    counts_df: DataFrame, keys: Sequence[str]
) -> HeavyGroups | None:
    """Identify heavy groups from a DataFrame of group keys and their row `count`."""
    spark = counts_df.sparkSession
    max_group_rows = get_max_group_rows(spark)
    slot_sql = f"int(pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {_NUM_HASH_SLOTS}))"
    heavy_slots = (
        counts_df.filter(col("count") > max_group_rows)
        .groupBy(expr(slot_sql))
        .max("count")
        .collect()
    )
    if not heavy_slots:
        return None
    # Salt buckets needn't be smaller than the share of heavy rows that each task gets anyway.
    rows_per_salt = (
        max(
            max_group_rows,
            sum(size for _, size in heavy_slots) / get_shuffle_partitions(spark),
        )
        / 4
    )
    slots_by_salt_count = defaultdict(list)
    for slot_id, size in heavy_slots:
        slots_by_salt_count[2 ** max(1, round(math.log2(size / rows_per_salt)))].append(
            slot_id
        )

    def build_slot_filter(slot_ids: Iterable[int]) -> str:
        return f"{slot_sql} IN ({', '.join(map(str, sorted(slot_ids)))})"

    cases = [
        f"WHEN {build_slot_filter(slots)} THEN {salt_count}"
        for salt_count, slots in slots_by_salt_count.items()
    ]
    return HeavyGroups(
        test=expr(build_slot_filter(slot_id for slot_id, _ in heavy_slots)),
        pieces=expr(f"CASE {' '.join(cases)} ELSE 1 END"),
    )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    prune: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply `transform`, whose steps all group by a superset of `keys`, with minimal shuffling.

    Regular groups are partitioned by `keys` once, and every step reuses that partitioning; `prune`
    may first drop groups that can't produce a result. Heavy groups aren't co-located, so each step
    pre-aggregates them and shuffles on its own finer-grained key.
    """
    heavy = find_heavy_groups(rows, keys)
    regular_df = transform(
        prune(
            repartition_by_input_size(rows.filter(~heavy.test) if heavy else rows, keys)
        )
    )
    return (
        regular_df.unionByName(transform(rows.filter(heavy.test)))
        if heavy
        else regular_df
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Null keys also form groups.

    Regular groups use a window. Heavy groups are pre-aggregated map-side, and their totals are
    joined back to the rows.
    """
    group_window = Window.partitionBy(*keys)
    window_cols = {
        name: aggregate.over(group_window) for name, aggregate in aggregates.items()
    }
    heavy = find_heavy_groups(rows, keys)
    if heavy is None:
        return rows.withColumns(window_cols)
    heavy_df = rows.filter(heavy.test).withColumn("_group", struct(*keys))
    totals_df = heavy_df.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    joined_df = skew_aware_join(heavy_df, materialize(totals_df), ["_group"]).drop(
        "_group"
    )
    return rows.filter(~heavy.test).withColumns(window_cols).unionByName(joined_df)


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` with `lookup_df`; `how` must be inner or a left join type.

    The lookup table is broadcast if it is known to be small. Otherwise both sides are shuffled,
    and the heavy keys of `rows` are salted.
    """
    return skew_aware_join_all(rows, [(lookup_df, keys)], how)


def skew_aware_join_all(
    rows: DataFrame,
    lookups: Iterable[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
) -> DataFrame:
    """Apply `skew_aware_join` to each lookup table. All join keys must already be in `rows`."""
    joined_df = rows
    for lookup_df, keys in lookups:
        if fits_broadcast(lookup_df):
            joined_df = joined_df.join(broadcast(lookup_df), list(keys), how)
        elif heavy := find_heavy_groups(rows, keys):
            # Without the hint, Spark may underestimate well-compressed `rows` and broadcast them.
            salted_dfs = heavy.scatter(joined_df), heavy.replicate(lookup_df).hint(
                "merge"
            )
            joined_df = join_with_sized_partitions(
                *salted_dfs, [*keys, "_salt"], how
            ).drop("_salt")
        else:
            joined_df = join_with_sized_partitions(joined_df, lookup_df, keys, how)
    return joined_df


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins `rows` with a given lookup table.

    `rows` is salted, partitioned and cached once, so each iteration shuffles only the lookup side.
    The cache preserves lineage, so partitions are recomputed after an executor failure.
    """
    heavy = find_heavy_groups(rows, keys)
    join_keys = [*keys, "_salt"] if heavy else list(keys)
    cached_df = (
        (heavy.scatter(rows) if heavy else rows)
        .repartition(estimate_cache_partitions(rows), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        # The optimizer only reuses a cache's partitioning once the cache is materialized.
        cached_df.count()
        yield lambda lookup_df: cached_df.join(
            heavy.replicate(lookup_df) if heavy else lookup_df, join_keys
        )
    finally:
        cached_df.unpersist()
